"""Removal of personal data, and of terms that give it away.

Mail and IP addresses, card and phone numbers are found by their form. Other
words can reveal them all the same: a name that the corpus hardly ever shows
without a certain phone number says whose text it is, even where the number is
masked. How strongly a term reveals an entity is estimated from the corpus. Of
all the information that naming the entity carries, log2(n(t) / n(e, t)) bits
are left to guess for who sees the term, with n(t) its occurrences and n(e, t)
those near a mention of the entity. A term with too few bits left is generalised
to its first character, or removed if even that would reveal too much.

Copies of one text prove nothing about a term. Mentions are therefore told apart
by a signature of the words around them, the same in most near copies, and a term
needs several contexts: the inverse of the chance that two of its occurrences
near the entity share a signature.

Terms are looked up in documents by an ordinary join. Before it, words pass a
filter of hashed slots, whose size is fixed.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, spare_name, stored
from touchline.llm.pieces import batches_by_size

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]{2,}")

NEAR = 8              # words on either side of a mention that count as near it
REACH = 240           # characters searched for them
SLOTS = 1 << 20
SPANS = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data with a fixed form, by kind and
    start. Time grows with the length of the text, whatever it holds."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        # The part before the @ reaches back as far as its characters do.
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def _without(text: str, spans) -> str:
    """The text in lower case, with the spans blanked out; places stay."""
    lower = text.lower()
    if len(lower) != len(text):                                 # a few letters grow
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        parts += [lower[at:start], " " * (end - max(start, at))]
        at = max(at, end)
    return "".join(parts) + lower[at:]


def _entity(kind: str, value: str) -> str:
    return f"{kind}:{value.lower() if kind == 'email' else value if kind == 'ip' else _digits(value)}"


def near_mentions(text: str):
    """(entity, term, signature) of each word near a mention of an entity."""
    spans = personal_data(text)
    rest = _without(text, spans) if spans else ""
    seen = set()
    for kind, start, end in spans:
        entity, first = _entity(kind, text[start:end]), max(start - REACH, 0)
        before = [m for m in WORD.finditer(rest, first, start) if m.start() > first or not first]
        around = before[-3 * NEAR:] + list(WORD.finditer(rest, end, end + REACH))[:3 * NEAR]
        signature = min((crc32(m.group().encode()) for m in around), default=0)
        for m in around[max(len(before[-3 * NEAR:]) - NEAR, 0):len(before[-3 * NEAR:]) + NEAR]:
            if (entity, m.start()) not in seen:
                seen.add((entity, m.start()))
                yield entity, m.group(), signature


def _general(term: Column) -> Column:
    return F.concat(F.left(term, F.lit(1)), F.lit("*"))


def _slots(terms: DataFrame):
    """Which slots any of the terms falls into, for every task to look up."""
    used = np.zeros(SLOTS, bool)
    slot = F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(SLOTS))
    used[terms.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return terms.sparkSession.sparkContext.broadcast(used)


def disclosing_terms(docs: DataFrame, bits_left: float = 1.0, contexts: float = 3.0) -> DataFrame:
    """Terms that reveal an entity: term and ``replacement``, which is the
    term's first character and a star, or empty. See ``sanitised``."""
    def mentions(batches):
        for batch in batches:
            rows = [row for text in batch["text"] for row in near_mentions(text.as_py() or "")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["entity", "term", "signature"])

    near = stored(docs.select("text").mapInArrow(mentions, "entity string, term string, signature bigint")
                  .groupBy("entity", "term", "signature").agg(F.count("*").alias("n")))
    n = F.col("n").cast("double")
    together = near.groupBy("entity", "term").agg(
        F.sum("n").alias("near"), (F.sum(n) * F.sum(n) / F.sum(n * n)).alias("contexts")).filter(F.col("contexts") >= contexts)
    together = stored(together)
    possible = _slots(together)

    def count(batches):
        for batch in batches:
            for a, b in batches_by_size(batch["text"]):
                words = Counter()
                for text in batch["text"][a:b].to_pylist():
                    if text:
                        words.update(WORD.findall(_without(text, personal_data(text))))
                found = Counter()
                for word, times in words.items():
                    found[word[0] + "*"] += times
                    if possible.value[crc32(word.encode()) % SLOTS]:
                        found[word] += times
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    counted = stored(docs.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n")))

    def revealing(pairs):
        return pairs.join(counted, "term").filter(F.log2(F.col("n") / F.col("near")) <= bits_left)

    general = revealing(near.groupBy("entity", _general(F.col("term")).alias("term")).agg(F.sum("n").alias("near"))) \
        .select("entity", F.col("term").alias("general"), F.lit(True).alias("too_much"))
    found = revealing(together).select("entity", "term", _general(F.col("term")).alias("general")).join(general, ["entity", "general"], "left")
    return found.groupBy("term", "general").agg(F.max(F.coalesce("too_much", F.lit(False))).alias("remove")).select(
        "term", F.when(F.col("remove"), "").otherwise(F.col("general")).alias("replacement"))


def _cleaned(text: str, spans: list[dict]) -> str:
    """The text with every span replaced; overlapping ones by the first."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at:s["start"]], s["replacement"]]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


def sanitised(docs: DataFrame, bits_left: float = 1.0, contexts: float = 3.0) -> DataFrame:
    """``docs`` with personal data and the terms that reveal it replaced.

    The column ``text`` holds the cleaned text, and ``spans`` what was replaced
    in the old one: kind, start, end (in characters, end exclusive) and
    replacement, by kind and start. A term reveals an entity if at most
    ``bits_left`` bits are left to guess, and it was seen near it in at least
    ``contexts`` contexts. Null texts stay null and have no spans, as have empty
    ones; repeated rows count each time. If ``docs`` has a column ``spans``, the
    new one is called ``spans_``. All other columns are kept. An empty table stays empty.
    """
    terms = stored(disclosing_terms(docs, bits_left, contexts))
    possible = _slots(terms)
    # Two hashes over all that matters identify a text; equal texts have equal terms.
    keyed = docs.select("text", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))

    def look_up(batches):
        for batch in batches:
            rows = []
            for text, k1, k2 in zip(*(batch[c].to_pylist() for c in ("text", "k1", "k2"))):
                if text:
                    words = set(WORD.findall(_without(text, personal_data(text))))
                    rows += [(k1, k2, w) for w in words if possible.value[crc32(w.encode()) % SLOTS]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["k1", "k2", "term"])

    held = keyed.mapInArrow(look_up, "k1 bigint, k2 bigint, term string").distinct().join(terms, "term") \
        .groupBy("k1", "k2").agg(F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias("held"))

    @F.arrow_udf(f"struct<spans: {SPANS}, text: string>")
    def replace(texts: pa.Array, held: pa.Array) -> pa.Array:
        rows = []
        for text, terms in zip(texts.to_pylist(), held.to_pylist()):
            base = personal_data(text or "")
            spans = [(kind, start, end, f"<{kind.upper()}>") for kind, start, end in base]
            if terms:
                terms = dict(terms)
                spans += [("term", *m.span(), terms[m.group()]) for m in WORD.finditer(_without(text, base)) if m.group() in terms]
            spans = [dict(zip(("kind", "start", "end", "replacement"), s)) for s in spans]
            rows.append({"spans": spans, "text": None if text is None else _cleaned(text, spans)})
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("text", pa.string())]))

    into, own = spare_name(docs, "spans"), [spare_name(docs, c) for c in ("k1", "k2", "held", "clean")]
    k1, k2, terms_of, clean = own
    marked = docs.withColumns({k1: F.xxhash64("text"), k2: F.xxhash64(F.lit(1), "text")}).join(
        held.toDF(k1, k2, terms_of), [k1, k2], "left").withColumn(clean, replace("text", terms_of))
    return marked.select(*[F.col(clean)["text"].alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         F.col(clean)["spans"].alias(into))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms in every document: counts by kind, and
    the places of all spans."""
    found = sanitised(read_texts(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS[:-1]), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
