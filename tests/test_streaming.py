"""Streaming jobs end equal to the batch computation, across restarts and
with expected-goals records arriving after their matches."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.pipeline import Pipeline
from touchline.streaming.live_table import run_live_league_table, standings
from touchline.streaming.xg_enrichment import OUTPUT_COLUMNS, run_stream_xg_enrichment
from touchline.sources.tables import Landing


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files of consecutive ``order_col``
    ranges, named so that file order is arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part_{i:03d}"))


def test_live_table_survives_restart_and_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, root)
    split_into_files(land.match_rows, os.path.join(scratch, "split"), 6, "load_seq")
    incoming = os.path.join(scratch, "incoming")
    folder = os.path.join(scratch, "live")
    # First three files arrive, the job runs and stops; then the rest arrive.
    import glob
    import shutil
    os.makedirs(incoming)
    files = sorted(glob.glob(os.path.join(scratch, "split", "part_*", "*.parquet")))
    for i, f in enumerate(files[:3]):
        shutil.copy(f, os.path.join(incoming, f"f{i:03d}.parquet"))
    run_live_league_table(spark, incoming, land.team_aliases, folder, max_files_per_trigger=1)
    for i, f in enumerate(files[3:], start=3):
        shutil.copy(f, os.path.join(incoming, f"f{i:03d}.parquet"))
    final = run_live_league_table(spark, incoming, land.team_aliases, folder, max_files_per_trigger=2)
    expected = standings(Pipeline(spark, root).standardized)
    assert rows_of(final) == rows_of(expected.select(*final.columns))


def test_late_xg_records_replace_unmatched_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, root)
    split_into_files(land.match_rows, os.path.join(scratch, "m"), 3, "load_seq")
    split_into_files(land.xg_rows, os.path.join(scratch, "x"), 3, "fetched_at")
    import glob
    import shutil
    results, records = os.path.join(scratch, "results"), os.path.join(scratch, "records")
    os.makedirs(results)
    os.makedirs(records)
    mfiles = sorted(glob.glob(os.path.join(scratch, "m", "part_*", "*.parquet")))
    xfiles = sorted(glob.glob(os.path.join(scratch, "x", "part_*", "*.parquet")))
    folder = os.path.join(scratch, "stream")
    # All result lines arrive before any xG record; the records come later,
    # over two separate runs of the job.
    for i, f in enumerate(mfiles):
        shutil.copy(f, os.path.join(results, f"f{i:03d}.parquet"))
    shutil.copy(xfiles[0], os.path.join(records, "f000.parquet"))
    first = run_stream_xg_enrichment(spark, results, records, land.team_aliases, folder, 1)
    assert first.where(F.col("home_xg").isNull()).count() > 0
    for i, f in enumerate(xfiles[1:], start=1):
        shutil.copy(f, os.path.join(records, f"f{i:03d}.parquet"))
    final = run_stream_xg_enrichment(spark, results, records, land.team_aliases, folder, 1)
    expected = rows_of(Pipeline(spark, root).enriched.select(*OUTPUT_COLUMNS))
    assert rows_of(final) == expected

    # A stop while the last batch replaced the output: one bucket is gone and
    # the batch isn't committed. The next run puts every row back.
    shutil.move(sorted(glob.glob(os.path.join(folder, "tables", "out", "bucket=*")))[0],
                os.path.join(scratch, "lost_bucket"))
    last = max(glob.glob(os.path.join(folder, "checkpoint", "commits", "[0-9]*")),
               key=lambda f: int(os.path.basename(f)))
    shutil.move(last, os.path.join(scratch, "lost_commit"))
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    shutil.move(checksum, os.path.join(scratch, "lost_checksum"))
    spark.catalog.clearCache()
    again = run_stream_xg_enrichment(spark, results, records, land.team_aliases, folder, 1)
    assert rows_of(again) == expected
