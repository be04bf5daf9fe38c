"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last one returns token pieces and their
places in training sequences.

Documents are judged by ``doc_id``: rows that share one stay or go together, and
rows without one always stay. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored, tokenizer_file
from touchline.llm.decontamination import contamination, is_contaminated
from touchline.llm.importance import resample
from touchline.llm.line_dedup import drop_repeated_lines
from touchline.llm.packing import pack, token_pieces
from touchline.llm.simhash import near_duplicates
from touchline.session import scratch_folder


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that don't resemble text labelled good and harmless."""
    judged = resample(docs, read_texts(spark, sf_dir, "labels"))
    return _without(docs, judged.filter("not selected"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document has; the length follows the text."""
    # Under plain names, no column can clash with those that the operator adds.
    names = [c if c in ("doc_id", "text") else f"c{i}" for i, c in enumerate(docs.columns)]
    cleaned = drop_repeated_lines(docs.toDF(*names)).select(names).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return _without(docs, near_duplicates(docs).filter("component_id <> doc_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = contamination(docs, read_texts(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter(is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. What a stage returns is written
    once and read by the next, so a lost executor never repeats a stage."""
    docs = read_texts(spark, sf_dir, "documents")
    with scratch_folder(spark, "pipeline") as folder:
        for name, stage in STAGES[:-1]:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
        return stored(STAGES[-1][1](spark, docs, sf_dir))
