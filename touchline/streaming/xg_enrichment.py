"""Expected goals attached to result lines while both feeds arrive.

A stream-stream outer join would have to wait out a watermark before it
could emit an unmatched result line, and xG records can arrive months late.
Instead both streams are unioned into one query whose micro-batches are
applied to stored tables:

1. the batch's result lines and xG records are appended to their side
   tables (one folder per micro-batch, overwritten if the batch replays);
2. both side tables and the output are partitioned by a hash bucket of the
   match key (date, home_team, away_team); the buckets the batch touched are
   joined again from the side tables and replaced in the output, so an
   unmatched line whose xG just arrived gives way to the new pair.

Result lines with a NULL key part can never pair; they go straight to an
append-only folder. Every step is a function of the stored inputs, so a
replayed micro-batch rewrites the same rows; with the checkpoint, restarts
neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.lookups import standardize_team_names
from touchline.plans.ingest import ingest_matches
from touchline.plans.xg import JOIN_KEY, clean_xg_feed
from touchline.streaming.live_table import parquet_stream

OUTPUT_COLUMNS = ["load_seq", "league", "season", "date", "home_team", "away_team",
                  "home_goals", "away_goals", "result", "home_xg", "away_xg"]
LEFT_COLUMNS = [c for c in OUTPUT_COLUMNS if c not in ("home_xg", "away_xg")]
RIGHT_COLUMNS = [*JOIN_KEY, "home_xg", "away_xg"]
DEFAULT_BUCKETS = 64


def _keyed(df: DataFrame):
    return F.col("date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()


class XgEnrichmentSink:
    """Stored side tables and the bucketed output below one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _has(self, name: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{self.folder}/{name}")))

    def _read(self, name: str, schema: str) -> DataFrame:
        if not self._has(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _bucket(self):
        return F.pmod(F.xxhash64(*JOIN_KEY), F.lit(self.buckets)).cast("int")

    LEFT_SCHEMA = ("load_seq bigint, league string, season string, date date, home_team string, "
                   "away_team string, home_goals int, away_goals int, result string")
    RIGHT_SCHEMA = "date date, home_team string, away_team string, home_xg double, away_xg double"
    OUT_SCHEMA = LEFT_SCHEMA + ", home_xg double, away_xg double"

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        left = batch.where(F.col("_side") == "result").select(*LEFT_COLUMNS)
        right = batch.where(F.col("_side") == "xg").select(*RIGHT_COLUMNS)
        epoch = f"epoch={epoch_id}"
        # Side tables are partitioned by key bucket, so a later batch reads
        # only the buckets its keys fall in.
        for side, rows in (("left", left), ("right", right)):
            (rows.where(_keyed(rows)).withColumn("bucket", self._bucket())
                 .write.mode("overwrite").partitionBy("bucket")
                 .parquet(f"{self.folder}/{side}/{epoch}"))
        (left.where(~_keyed(left)).withColumns({"home_xg": F.lit(None).cast("double"),
                                                "away_xg": F.lit(None).cast("double")})
             .select(*OUTPUT_COLUMNS)
             .write.mode("overwrite").parquet(f"{self.folder}/unkeyed/{epoch}"))

        # At most ``buckets`` values: the partitions to read and rewrite.
        keys = left.where(_keyed(left)).select(*JOIN_KEY).unionByName(right.where(_keyed(right)).select(*JOIN_KEY))
        buckets = [r.bucket for r in keys.select(self._bucket().alias("bucket")).distinct().collect()]
        batch.unpersist()
        if not buckets:
            return
        # Each touched bucket is rebuilt from the side tables alone. A stop while
        # the output is replaced loses nothing: the batch runs again and rebuilds it.
        in_buckets = F.col("bucket").isin(buckets)
        lefts = self._read("left", self.LEFT_SCHEMA + ", bucket int").where(in_buckets)
        rights = self._read("right", self.RIGHT_SCHEMA + ", bucket int").where(in_buckets)
        (lefts.join(rights.drop("bucket"), JOIN_KEY, "left").select(*OUTPUT_COLUMNS, "bucket")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("bucket").parquet(f"{self.folder}/out"))

    def output(self) -> DataFrame:
        keyed = self._read("out", self.OUT_SCHEMA + ", bucket int").select(*OUTPUT_COLUMNS)
        return keyed.unionByName(self._read("unkeyed", self.OUT_SCHEMA).select(*OUTPUT_COLUMNS))


def run_stream_xg_enrichment(spark: SparkSession, match_rows_path: str, xg_rows_path: str,
                             aliases: DataFrame, folder: str,
                             max_files_per_trigger: int | None = None,
                             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Process every available result line and xG record; returns the
    enriched rows so far. A later call resumes from the checkpoint."""
    lines, _ = parquet_stream(spark, match_rows_path, max_files_per_trigger)
    records, _ = parquet_stream(spark, xg_rows_path, max_files_per_trigger)
    results = standardize_team_names(ingest_matches(lines), aliases)
    xg = clean_xg_feed(records)
    unified = (results.select(F.lit("result").alias("_side"), *LEFT_COLUMNS,
                              F.lit(None).cast("double").alias("home_xg"),
                              F.lit(None).cast("double").alias("away_xg"))
               .unionByName(xg.select(F.lit("xg").alias("_side"),
                                      F.lit(None).cast("bigint").alias("load_seq"),
                                      F.lit(None).cast("string").alias("league"),
                                      F.lit(None).cast("string").alias("season"),
                                      *JOIN_KEY,
                                      F.lit(None).cast("int").alias("home_goals"),
                                      F.lit(None).cast("int").alias("away_goals"),
                                      F.lit(None).cast("string").alias("result"),
                                      "home_xg", "away_xg")))
    sink = XgEnrichmentSink(spark, f"{folder}/tables", buckets)
    query = (unified.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(sink.apply).trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.output()
