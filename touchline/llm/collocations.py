"""Phrases whose words belong together, mined by top-order marginalisation.

Only the longest windows are counted: each word with the words that follow it
in its piece of text, padded where the piece ends. Every shorter phrase starts
exactly one such window, so its count is a sum over windows with that prefix,
and ROLLUP yields the counts of ever shorter phrases and of all words from the
counted windows. The text is never exploded once per length.

Most windows of a corpus occur once, so shuffling them is what costs. They are
counted in slices of text first, and those of a slice that begin with the same
word travel as one text of many lines. Words are written short there: the most
frequent ones as a single character, the others as they are after a tab. No word
has a tab in it, which keeps the two apart.

Being dealt by their first word, windows need no second shuffle for the counts of
their heads, that is all words but the last. Where the first word is among the
``VERY_COMMON`` most frequent ones, windows are dealt in ``PARTS`` by the rest of
their head, and by their last word too if the whole head is made of such words.

A phrase scores by how much of its parts' use it accounts for: cut in two, it
gets a^2 / (l * r) from its own count and those of both parts, and the worst
cut counts. All of this is integer arithmetic.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored
from touchline.llm.pieces import batches_by_size

PIECE_END = r"[.,;:!?\x0A-\x0D]"
NO_LANGUAGE = "und"
SHORT_WORDS = 1 << 18     # a word is written as one character if this is its share of all words, or more
SHORT_LENGTH = 64         # characters of such a word at most, which bounds what is broadcast
VERY_COMMON = 256
PARTS = 64
FIRST, LAST_COMMON = "!", chr(0x21 + VERY_COMMON - 1)


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Lower-case words of each text, with a full stop wherever a piece or the
    text ends. The first and the last word may be empty."""
    closed = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), pa.scalar("."), pa.scalar(" "))
    spaced = pc.replace_substring_regex(closed, PIECE_END, " . ")
    return pc.split_pattern_regex(spaced, r"[ \t]+")


def frequent_words(docs: DataFrame) -> list[str]:
    """Words that make up at least one in ``SHORT_WORDS`` of all that occur
    twice, most frequent first. There can't be more than ``SHORT_WORDS``."""
    def count(batches):
        for batch in batches:
            for a, b in batches_by_size(batch["text"]):
                found = pc.value_counts(_tokens(batch["text"][a:b]).flatten())
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted.filter(f"n > 1 and word not in ('', '.') and length(word) <= {SHORT_LENGTH}"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    found = counted.filter(F.col("n") >= total / SHORT_WORDS).collect()
    return [row["word"] for row in sorted(found, key=lambda row: (-row["n"], row["word"]))]


def _character(i: int) -> str:
    """The i-th character from U+0021 on, without surrogates."""
    return chr(0x21 + i if 0x21 + i < 0xD800 else 0x821 + i)


def _short(words: pa.Array, frequent: list[str]) -> pa.Array:
    at = pc.index_in(words, pa.array(frequent, pa.string()))
    forms = pa.array(map(_character, range(len(frequent))), pa.string())
    return pc.if_else(pc.is_null(at), pc.binary_join_element_wise(pa.scalar(""), words, pa.scalar("\t")), forms.take(at))


def whole_words(phrase: Column, frequent) -> Column:
    """Phrases in short form, spelled out again."""
    @F.arrow_udf("string")
    def spell(phrases: pa.Array) -> pa.Array:
        words = {_character(i): w for i, w in enumerate(frequent.value)}
        return pa.array([" ".join(words.get(w, w[1:]) for w in p.split(" ")) for p in phrases.to_pylist()], pa.string())

    return spell(phrase)


def _distinct(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of columns of small integers, and how often each occurs."""
    codes, first = columns[0], None
    for column in columns[1:]:
        _, first, codes, counts = np.unique(codes * (int(column.max(initial=0)) + 1) + column,
                                            return_index=True, return_inverse=True, return_counts=True)
    return [c[first] for c in columns], counts


def slice_windows(texts: pa.Array, langs: pa.Array, longest: int, frequent: list[str]) -> pa.RecordBatch:
    """Distinct windows of some texts by lang and ``share``, as ``lines`` of
    their count and words. Words that a window lacks are empty."""
    tokens = _tokens(texts)
    coded = tokens.flatten().dictionary_encode()
    words, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    none = len(words)
    ids[pc.is_in(words, pa.array(["", "."])).to_numpy(zero_copy_only=False)[ids]] = none
    langs = langs.dictionary_encode()
    columns = [langs.indices.to_numpy().astype(np.int64)[pc.list_parent_indices(tokens).to_numpy()], ids]
    for ahead in range(1, longest):
        following = np.append(ids[ahead:], np.full(min(ahead, len(ids)), none))
        columns.append(np.where(columns[-1] == none, none, following))
    (lang, *window), counts = _distinct([c[ids != none] for c in columns])

    mixed = np.array([crc32(w.encode()) for w in words.to_pylist()] + [0])
    common = np.append(pc.is_in(words, pa.array(frequent[:VERY_COMMON], pa.string())).to_numpy(zero_copy_only=False), False)
    rest = sum((mixed[w] * (i + 1) for i, w in enumerate(window[1:-1])), np.zeros(len(lang), np.int64))
    rest += np.where(np.all([common[w] for w in window[:-1]], axis=0), mixed[window[-1]] * longest, 0)
    share = mixed[window[0]] * (PARTS + 1) + np.where(common[window[0]], 1 + rest % PARTS, 0)

    order = np.lexsort((share, lang))
    first = np.flatnonzero((np.diff(share[order], prepend=-1) != 0) | (np.diff(lang[order], prepend=-1) != 0))
    forms = pa.concat_arrays([_short(words, frequent), pa.array([""])])
    lines = pc.binary_join_element_wise(pa.array(counts[order]).cast(pa.string()), *[forms.take(pa.array(w[order])) for w in window], " ")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), lines), "\n")
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[order][first])), pa.array(share[order][first]), joined],
                                      ["lang", "share", "lines"])


def phrase_counts(docs: DataFrame, longest: int = 3, at_least: int = 10) -> DataFrame:
    """lang, size, phrase and n of all phrases of 1 to ``longest`` words that
    occur ``at_least`` times, and one row of size 0 per lang with its number of
    words. ``longest`` is 2 or more."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_words(docs))

    def count(batches):
        for batch in batches:
            for a, b in batches_by_size(batch["text"]):
                yield slice_windows(batch["text"][a:b], batch["lang"][a:b], longest, frequent.value)

    rows = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    dealt = rows.mapInArrow(count, "lang string, share bigint, lines string").repartition("share")
    lines = dealt.select("lang", "share", F.explode(F.split("lines", "\n")).alias("line"))
    n = F.sum(F.substring_index("line", " ", 1).cast("bigint")).alias("n")
    window = F.substring_index("line", " ", -longest)
    whole = lines.groupBy("share", "lang", window.alias("window")).agg(n).filter(F.col("n") >= at_least) \
        .select("lang", F.lit(longest).alias("size"), F.split("window", " ").alias("words"), "n")

    # The count of a head is complete unless its windows were split. Rare heads
    # lose their last word here: ROLLUP needs them for shorter phrases only.
    names = [f"w{i}" for i in range(1, longest)]
    heads = lines.groupBy("share", "lang", F.substring_index(window, " ", longest - 1).alias("head")).agg(n)
    parts = F.split("head", " ")
    split = F.forall(parts, lambda w: w.between(FIRST, LAST_COMMON))
    heads = heads.select("lang", "n", *[parts[i].alias(name) for i, name in enumerate(names[:-1])],
                         F.when(split | (F.col("n") >= at_least), parts[longest - 2]).otherwise("").alias(names[-1]))
    columns = ", ".join(names)
    # Each column that is summed over sets one bit of grouping_id, from the right.
    sums = spark.sql(f"select lang, {longest - 1} - bit_count(grouping_id()) as size, array({columns}) as words, sum(n) as n "
                     f"from {{heads}} group by lang, rollup({columns})", heads=heads)
    counts = stored(whole.union(sums).filter((F.col("n") >= at_least) | (F.col("size") == 0)))
    words = F.slice("words", F.lit(1), F.col("size"))
    return counts.filter(~F.array_contains(words, "")).select(
        "lang", "size", whole_words(F.array_join(words, " "), frequent).alias("phrase"), "n")


def _part(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, inside_pct: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; a null text is empty and a null lang ``und``.
    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its worst cut, and
    ``n`` all words of the language; score is floor(10^6 * a^2 / (l * r)). Left
    out are phrases that occur less than ``at_least`` times, and those of whose
    occurrences at least ``inside_pct`` percent lie in one longer phrase.
    Ranks go by score, count and phrase. Repeated rows count each time; a
    table without such phrases, or without rows, gives no rows.
    """
    counts = stored(phrase_counts(docs, longest, at_least))
    known = counts.filter("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    size, k = F.col("size"), F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _part("words", F.lit(1), k).alias("left"), _part("words", k + 1, size - k).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")}
    scored = cuts.select("lang", "phrase", "a", "k", "l", "r", *[v.alias(f"{c}_") for c, v in wide.items()]).withColumn(
        "score", F.expr("a_ * a_ * 1000000 div (l_ * r_)"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The contiguous parts of each phrase, with the count of the phrase around them.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: _part(F.col("words"), i, m))))
    around = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = worst.join(around, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * inside_pct, F.lit(True)))

    # A language may hold most phrases, so its best are found in parts first.
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in ("lang, part", "lang"):
        ranked = ranked.withColumn("rank", F.expr(
            f"row_number() over (partition by {group} order by score desc, a desc, phrase)")).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(read_texts(spark, folder, "documents").select("text", "lang"))
