"""Loads and report writes replace their targets and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clipstat.plans import loads, report
from clipstat.schema import VIDEO_COLUMN_NAMES
from clipstat.sources import sqldump
from clipstat.sources.loader import SOURCE_COLUMN, loaded_files, utc_timestamp
from clipstat.sources.sink import write_report
from clipstat.sources.tables import read_categories, read_dump_lines, read_videos
from tests.conftest import data_dir

LOAD_TIME = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_dump_to_tables_twice_gives_same_tables(spark, scratch):
    lines = read_dump_lines(spark, data_dir("sf0.001"))
    first = counts(loads.dump_to_tables(spark, lines, scratch, LOAD_TIME))
    second = counts(loads.dump_to_tables(spark, lines, scratch, LOAD_TIME))
    assert first == second
    rows, _ = sqldump.read_sql_dump(lines)
    assert first["weekly_videos"] == rows.count()
    assert first["rejects"] == sqldump.dump_rejects(lines).count()
    written = spark.read.parquet(os.path.join(scratch, "weekly_videos"))
    assert written.where(F.col("insert_time").isNull()).count() <= rows.where(F.col("insert_time").isNull()).count()


def _split_files(spark, lines, scratch):
    """Made-up second file: the same lines under another file name."""
    other = lines.withColumn("file_name", F.lit("copy_of_dump.sql"))
    both = lines.unionByName(other)
    path = os.path.join(scratch, "lines")
    both.write.parquet(path)
    return spark.read.parquet(path)


def test_incremental_load_restarts_without_loss_or_copies(spark, scratch):
    lines = _split_files(spark, read_dump_lines(spark, data_dir("sf0.001")), scratch)
    target = os.path.join(scratch, "target")
    rows = sqldump.filled_video_tuples(lines, utc_timestamp(LOAD_TIME)).select(
        *VIDEO_COLUMN_NAMES, F.col("file_name").alias(SOURCE_COLUMN)
    )
    # A run that stopped after writing one file's rows but before recording it.
    first_file = sorted(r[0] for r in lines.select("file_name").distinct().collect())[0]
    rows.where(F.col(SOURCE_COLUMN) == first_file).write.parquet(f"{target}/data/load_id=stopped")
    result = loads.incremental_dump_load(spark, lines, target, LOAD_TIME)
    again = loads.incremental_dump_load(spark, lines, target, LOAD_TIME)
    per_file = {r["file_name"]: r["video_rows"] for r in result.collect()}
    assert per_file == {r["file_name"]: r["video_rows"] for r in again.collect()}
    expected = {r[SOURCE_COLUMN]: r["n"] for r in rows.groupBy(SOURCE_COLUMN).agg(F.count("*").alias("n")).collect()}
    assert per_file == expected
    assert loaded_files(spark, target).count() == 2
    table = loads.incremental_table(spark, target)
    assert table.count() == sum(expected.values())


def test_table_load_is_repeatable(spark, scratch):
    videos = read_videos(spark, data_dir("odd"))
    for _ in range(2):
        loaded = loads.load_video_table(spark, videos, "clipstat_test.videos", scratch)
        assert loaded.count() == videos.count()
    assert loaded.exceptAll(videos).count() == 0 and videos.exceptAll(loaded).count() == 0
    details = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE EXTENDED clipstat_test.videos").collect()}
    assert details["Type"] == "MANAGED"
    comments = {f.name: f.metadata.get("comment") for f in spark.table("clipstat_test.videos").schema.fields}
    assert comments["aid"] == "video id"
    cats = read_categories(spark, data_dir("odd"))
    loaded = loads.load_category_table(spark, cats, "clipstat_test.categories", scratch)
    assert sorted(loaded.collect()) == sorted(cats.collect())


def test_full_report_counts_and_publication(spark, scratch):
    videos = read_videos(spark, data_dir("sf0.001"))
    got = counts(report.run_report(spark, videos, scratch))
    assert set(got) == set(report.REPORT_TABLES)
    assert got["duration_histogram"] == 20 and got["view_forecast"] == 3
    assert got["trend_r2"] == 1 and got["top_creators"] == 10
    table = report.read_report_table(spark, scratch, "category_counts")
    assert table.count() == got["category_counts"]


def test_full_report_on_empty_input(spark, scratch):
    videos = read_videos(spark, data_dir("sf0.001")).limit(0)
    got = counts(report.run_report(spark, videos, scratch))
    assert set(got) == set(report.REPORT_TABLES) and set(got.values()) == {0}


def test_report_sink_formats(spark, scratch):
    videos = read_videos(spark, data_dir("sf0.001"))
    tables = report.build_report(videos)
    expected = {name: df.count() for name, df in tables.items()}
    for fmt in ("parquet", "csv", "json"):
        got = {r["table_name"]: r["row_count"] for r in write_report(spark, tables, os.path.join(scratch, fmt), fmt).collect()}
        assert got == expected


def test_report_after_a_stopped_run_is_whole(spark, scratch):
    videos = read_videos(spark, data_dir("sf0.001"))
    first = counts(report.run_report(spark, videos, scratch))
    # A run that stopped midway: some tables written, nothing published.
    report.build_report(videos)["category_counts"].limit(1).write.parquet(
        os.path.join(scratch, "runs", "stopped", "category_counts")
    )
    assert report.read_report_table(spark, scratch, "category_counts").count() == first["category_counts"]
    second = counts(report.run_report(spark, videos, scratch))
    assert first == second
    assert report.current_run(spark, scratch) != "stopped"
