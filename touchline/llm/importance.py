"""Selection of documents that resemble accepted text, by importance resampling.

Two generative models are fitted for each n-gram order: one of target text
(documents labelled good and not toxic) and one of all raw text, both as counts
of n-grams hashed into a fixed number of buckets. A document's importance
weight is the ratio of its likelihoods under the two, scaled by how target text
itself scores. Selection is a calibrated cut with slight noise, not a draw in
proportion to the weights, which would drop good documents and keep bad ones by
chance: as many documents are kept as score like target text, those with the
largest log weights after a little Gumbel noise, which only moves documents
right at the cut.

Single words carry few but telling differences (insults, markup); pairs of words
show how text is built. Words are also compared between target text and text
that was labelled toxic or poor, where a few documents can tell what a small or
rare difference to all raw text can't. Each ratio counts as far as its own
counts support it: it is multiplied by the probability that the n-gram's rate
differs at all, given how many n-grams do.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored

BUCKETS = 1 << 18
CHUNK = 1 << 12                # buckets summed up by one task
KNOWN_WORDS = 1 << 17          # words whose bucket a Python worker remembers; workers outlive a stage
LABELLED = 100_000             # labelled documents used, at most: so many accepted and so many rejected ones
TOLERANCE = 0.01               # share of target text that may score below the cut, per comparison
TEMPERATURE = 0.02             # of the Gumbel noise; the cut lies at a log weight of -1
TOKEN = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|[^\sa-z0-9\x80-\xff]+")


class _Buckets(dict):
    def __missing__(self, word):
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh32_intdigest(word) % BUCKETS
        return found


_buckets = _Buckets()


def grams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words and symbol runs, and of each pair of them."""
    words = TOKEN.findall((text or b"").lower())
    one = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
    return one, (one[:-1] * 1_000_003 + one[1:] * 7919 + 1) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Counts by bucket over all ``docs``, whose column ``target`` is true for
    target text, false for rejected text and null for any other. Rows: words in
    target text and in all text, pairs in both, and the documents of target
    text and of rejected text that have a word."""
    def count(batches):
        total = np.zeros((6, BUCKETS), np.int64)
        for batch in batches:
            texts, target = batch["text"], batch["target"].to_pylist()
            for first in range(0, len(texts), 500):
                rows = [grams(t.as_py()) for t in texts[first:first + 500]]
                kinds = target[first:first + 500]
                parts = [[r[order] for r, t in zip(rows, kinds) if t or every] for order in (0, 1) for every in (False, True)]
                parts += [[np.unique(r[0]) for r, t in zip(rows, kinds) if t is kind] for kind in (True, False)]
                for i, part in enumerate(parts):
                    if part:
                        total[i] += np.bincount(np.concatenate(part), minlength=BUCKETS)
        parts = total.reshape(-1, CHUNK)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].astype("<i8").tobytes() for i in used], pa.binary())],
                                         ["chunk", "counts"])

    def summed(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in rows["counts"].to_pylist())
        return pa.table({"chunk": rows["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "chunk bigint, counts binary"
    texts = docs.select(F.col("text").cast("binary").alias("text"), "target")
    found = np.zeros((6 * BUCKETS // CHUNK, CHUNK), np.int64)
    for row in texts.mapInArrow(count, kind).groupBy("chunk").applyInArrow(summed, kind).collect():
        found[row["chunk"]] = np.frombuffer(row["counts"], "<i8")
    return found.reshape(6, BUCKETS)


_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _supported(gain: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Probability that each bucket's rate differs. ``gain`` is the log Bayes
    factor for that; the share that differs is estimated from ``seen`` buckets."""
    share, chance = 0.01, np.zeros(len(gain))
    for _ in range(20 if seen.any() else 0):
        chance = 1 / (1 + (1 - share) / share * np.exp(-np.clip(gain, -50, 50)))
        share = min(max(chance[seen].mean(), 1e-4), 0.5)
    return np.where(seen, chance, 0)


def against_raw(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's rate in target text and in all raw text. The
    count is Poisson around the expected one, or around a multiple of it that
    has a wide gamma prior (shape a half)."""
    expected = np.maximum(raw / max(raw.sum(), 1) * target.sum(), 1e-12)
    gain = _log_gamma(target + 0.5) - math.lgamma(0.5) + 0.5 * np.log(0.5) \
        - (target + 0.5) * np.log(expected + 0.5) + expected
    return _supported(gain, raw > 0) * np.log((target + 0.5) / (expected + 0.5))


def against_rejected(target: np.ndarray, rejected: np.ndarray, share: float) -> np.ndarray:
    """Log odds ratio of documents with a word being target text, where
    ``share`` of the labelled ones are. Their number is binomial with that
    share, or with one of its own that has a wide beta prior (a half, a half)."""
    gain = _log_gamma(target + 0.5) + _log_gamma(rejected + 0.5) - _log_gamma(target + rejected + 1) \
        - 2 * math.lgamma(0.5) - target * np.log(share) - rejected * np.log(1 - share)
    ratio = np.log((target + 0.5) / (rejected + 0.5)) - np.log(share / (1 - share))
    return _supported(gain, target + rejected > 0) * ratio


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """Exact k-th largest value of a column without nulls, by histograms that
    close in on it; only the last few thousand values are fetched."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = rows.filter((F.col(column) >= low) & (F.col(column) <= high))
        above = rows.filter(F.col(column) > high).count()
        if inside.count() <= 10_000:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - above - 1]
        step = (high - low) / 4096
        slot = F.floor((F.col(column) - low) / step)
        for row in inside.groupBy(slot.alias("slot")).agg(
                F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("slot")).collect():
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def _gumbel(key: Column) -> Column:
    """Standard Gumbel noise that depends on the key alone."""
    even = (F.pmod(F.xxhash64(key, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(even))


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Importance and selection of every document: doc_id, log_weight, priority
    (with noise) and ``selected``.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic (1 or 0;
    rows with nulls are no target text, and rejected if the other value is bad).
    One half of at most ``LABELLED`` labelled target documents fits the model
    together with as many rejected ones, the other half sets the cut. Texts
    without words weigh 0, above the cut; ties at the cut are all selected, and
    so is everything where no label says what is wanted. Repeated rows get the
    same noise. An empty table gives no rows.
    """
    rated = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.expr("coalesce(quality = 1 and toxic = 0, false)")).alias("wanted"),
        F.max(F.expr("coalesce(quality = 0, false) or coalesce(toxic = 1, false)")).alias("unwanted"))
    # Bounded by 2 * LABELLED rows of two small columns, so it can be broadcast.
    some = [rated.filter(f).orderBy(F.xxhash64("doc_id")).limit(LABELLED) for f in ("wanted", "unwanted and not wanted")]
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    sample = some[0].union(some[1]).select(
        F.col("doc_id").alias("labelled"),
        F.when(~F.col("wanted"), "rejected").when(half, "target").otherwise("held out").alias("role"))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"), "left")
    target = F.when(F.col("role") == "target", True).when(F.col("role") == "rejected", False)
    counts = bucket_counts(marked.withColumn("target", target)).astype(float)
    sizes = {r["role"]: r["count"] for r in sample.groupBy("role").count().collect()}
    fitted, rejected = sizes.get("target", 0), sizes.get("rejected", 0)
    ratios = [(0, against_raw(counts[0], counts[1])), (1, against_raw(counts[2], counts[3])),
              (0, against_rejected(counts[4], counts[5], (fitted + 0.5) / (fitted + rejected + 1)))]
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    names = ["words", "pairs", "labels"]

    @F.arrow_udf("struct<words: double, pairs: double, labels: double>")
    def likeness(texts: pa.Array) -> pa.Array:
        found = np.zeros((len(names), len(texts)))
        for i, text in enumerate(texts.cast(pa.binary())):
            buckets = grams(text.as_py())
            for row, (order, ratio) in enumerate(shared.value):
                found[row, i] = ratio[buckets[order]].sum() / np.sqrt(len(buckets[order]) + 1)
        return pa.StructArray.from_arrays([pa.array(row) for row in found], names)

    scored = stored(marked.select("doc_id", "role", likeness("text").alias("like")).select("doc_id", "role", "like.*"))
    cuts = scored.filter("role = 'held out'").agg(*[F.percentile_approx(c, TOLERANCE, 10_000) for c in names]).first()
    # In each comparison, the cut of target text becomes a log weight of -1.
    scales = [max(-c, 0.05) if c is not None else 1.0 for c in cuts]
    weighed = scored.select("doc_id", F.least(*[F.col(c) / s for c, s in zip(names, scales)]).alias("log_weight"))
    weighed = weighed.withColumn("priority", F.col("log_weight") + TEMPERATURE * _gumbel(F.col("doc_id")))
    size = weighed.filter("log_weight >= -1").count()
    cut = kth_largest(weighed, "priority", size) if size else float("inf")
    return weighed.withColumn("selected", F.col("priority") >= cut)


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and selection of all documents."""
    return resample(read_texts(spark, folder, "documents"), read_texts(spark, folder, "labels"))
