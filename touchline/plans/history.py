"""History of provider matches over repeated downloads.

A version of a match is an unbroken run of its file's downloads that list it with
the same content. Versions carry the time from which and until which they held,
so any past state of the data can be read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import TableStore

MATCH = ["src_path", "Date", "HomeTeam", "AwayTeam"]
PER_LINE = ["download_id", "downloaded_at", "src_line"]


def match_versions(provider_rows: DataFrame) -> DataFrame:
    """All versions of all matches, with every content column of the downloads
    beside ``version`` (1, 2, ... per match), ``valid_from``, ``valid_to`` (NULL
    for what still holds) and ``n_downloads``.

    Lines without path, date or team are ignored, but their download counts. Of a
    match that a download repeats, the lowest line counts.
    """
    content = [c for c in provider_rows.columns if c not in (*MATCH, *PER_LINE)]
    in_path = Window.partitionBy("src_path").orderBy("downloaded_at", "download_id")
    downloads = (provider_rows.dropna(subset=["src_path"]).groupBy("src_path", "download_id")
                 .agg(F.max("downloaded_at").alias("downloaded_at"))
                 .select("src_path", "download_id", "downloaded_at", F.row_number().over(in_path).alias("turn"),
                         F.lead("downloaded_at").over(in_path).alias("replaced_at")))
    listed = (provider_rows.dropna(subset=MATCH).groupBy(*MATCH, "download_id")
              .agg(F.min_by(F.struct(*content), "src_line").alias("content"))
              .join(downloads, ["src_path", "download_id"]))
    by_turn = Window.partitionBy(*MATCH).orderBy("turn")
    goes_on = (F.lag("turn").over(by_turn) == F.col("turn") - 1) & F.lag("content").over(by_turn).eqNullSafe(F.col("content"))
    versions = (listed.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                .withColumn("version", F.sum("starts").over(by_turn).cast("int")))
    return (versions.groupBy(*MATCH, "version")
            .agg(F.min_by("content", "turn").alias("content"), F.min_by("downloaded_at", "turn").alias("valid_from"),
                 F.max_by("replaced_at", "turn").alias("valid_to"), F.count(F.lit(1)).alias("n_downloads"))
            .select(*MATCH, "version", "content.*", "valid_from", "valid_to", "n_downloads"))


def extend_history(store: TableStore, provider_rows: DataFrame) -> DataFrame:
    """Bring the stored table ``match_history`` up to date and return it.

    Only files with new or changed downloads are worked out again, wherever in
    the order of downloads those belong; the versions of all others are taken over.
    The list of known downloads is stored last, so a stopped run is repeated.
    """
    known = (provider_rows.dropna(subset=["src_path"]).groupBy("src_path", "download_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.sum(F.xxhash64(*provider_rows.columns).cast("decimal(38,0)")).alias("digest")))
    if store.exists("known_downloads"):
        before = store.read("known_downloads")
        changed = (known.unionByName(before).groupBy(*known.columns).count().where("count = 1")
                   .select("src_path").distinct())
        if changed.isEmpty():
            return store.read("match_history")
        again = match_versions(provider_rows.join(changed, "src_path", "left_semi"))
        others = store.read("match_history").join(changed, "src_path", "left_anti")
        store.write("match_history", others.unionByName(again, allowMissingColumns=True))
    else:
        store.write("match_history", match_versions(provider_rows))
    store.write("known_downloads", known)
    return store.read("match_history")
