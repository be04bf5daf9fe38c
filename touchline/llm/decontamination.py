"""Benchmark passages inside training documents, found by a prefix-filtered join.

Each benchmark item is cut into windows of a fixed number of words. A document
contains a window only if it contains every word of it, so the window's rarest
word is all that has to be joined: it is the necessary prefix when words are
ordered by rarity in the corpus. Where a document has that word, the window
must lie at the one position that lines both up (positional bound) and inside
the text (length bound), and is then compared word by word.

Before anything is shuffled, document words pass a filter of hashed slots. The
filter has at most ``SLOTS`` integers however many benchmarks there are, which
makes it safe to broadcast; what it lets through by chance, the join drops.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored

# Words are runs of ASCII digits, ASCII letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SLOTS = 1 << 20


def _split(text: Column) -> Column:
    """Words in order, with an empty string where the text begins or ends
    with something else."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def _lowered(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _n_words(words: Column) -> Column:
    outer = (F.element_at(words, 1) == "").cast("bigint") + (F.element_at(words, -1) == "").cast("bigint")
    return F.greatest(F.size(words) - outer, F.lit(0)).cast("bigint")


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def _with_slot_in(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Rows whose ``word`` may be among ``words``, by a bounded broadcast."""
    slots = words.select(_slot(F.col("word")).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), _slot(rows["word"]) == slots["slot"], "left_semi")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, nth, words: every run of ``window`` words of each item, or all
    words of a shorter one. Items without words have no window."""
    words = F.filter(_split(_lowered(F.col("text"))), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("all")).filter(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(window))
    return items.select("item_id", "all", length.alias("n"),
                        F.explode(F.sequence(F.lit(1), F.size("all") - length + 1)).alias("nth")) \
        .select("item_id", "nth", F.slice("all", F.col("nth"), F.col("n")).alias("words"))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``windows`` with their rarest ``word`` over all ``docs`` and its place
    ``at`` in the window. Lower-case spellings are counted; any order of the
    words gives right results, and this one gives few candidates."""
    spelled = windows.select("item_id", "nth", "words", F.posexplode("words").alias("at", "word"))
    counted = _with_slot_in(docs.select(F.explode(_split(F.col("text"))).alias("word")), spelled) \
        .groupBy("word").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), "word", "at")
    return spelled.join(counted, "word", "left") \
        .groupBy("item_id", "nth", "words").agg(F.min(rarity).alias("rarest")) \
        .select("item_id", "words", "rarest.word", "rarest.at")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns one row per document row: doc_id, n_words, n_hit
    (words inside any occurrence of a window) and items (sorted ids, as
    strings, of the items with occurring windows). ASCII case is ignored.
    Null and empty texts have no words and no hits, as items they match
    nothing; rows that repeat a doc_id share their hits.
    """
    anchors = stored(rarest_words(stored(item_windows(benchmark, window)), docs))
    words = docs.filter("doc_id is not null").select("doc_id", _split(_lowered(F.col("text"))).alias("all"))
    spelled = words.select("doc_id", "all", F.posexplode("all").alias("pos", "word"))
    first = F.greatest(F.col("pos") - (window - 1), F.lit(0))
    candidates = _with_slot_in(spelled, anchors).select(
        "doc_id", "word", "pos", (F.col("pos") - first).alias("ahead"),
        F.slice("all", first + 1, F.lit(2 * window - 1)).alias("around"))
    lined_up = F.slice("around", F.greatest(F.col("ahead") - F.col("at"), F.lit(0)) + 1, F.size("words"))
    found = candidates.join(anchors, (candidates["word"] == anchors["word"])
                            & (F.col("ahead") >= F.col("at")) & (lined_up == F.col("words")))
    span = F.struct((F.col("pos") - F.col("at")).alias("first"), F.size("words").alias("n"))
    hits = found.groupBy("doc_id").agg(
        F.collect_set(span).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["first"] + s["n"] - 1)))
    hits = hits.select("doc_id", F.size(F.array_distinct(places)).cast("bigint").alias("n_hit"), "items")
    return docs.select("doc_id", _n_words(_split(F.col("text"))).alias("n_words")) \
        .join(hits, "doc_id", "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least a twentieth of the document's words are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document, with a digest of the items found."""
    found = contamination(read_texts(spark, folder, "documents"), read_texts(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
