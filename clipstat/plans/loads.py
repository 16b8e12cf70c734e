"""Loading dump files and tables, restartable after a stop."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.operators import quality
from clipstat.schema import CATEGORY_COLUMNS, VIDEO_COLUMN_NAMES, VIDEO_COLUMNS, VIDEO_SCHEMA
from clipstat.sources import sqldump
from clipstat.sources.loader import (
    SOURCE_COLUMN,
    committed_rows,
    load_files,
    read_back_counts,
    replace_table,
    utc_timestamp,
    write_tables,
)

KEY_VIOLATIONS = "key_violations"


def dump_to_tables(
    spark: SparkSession, lines: DataFrame, folder: str, load_time: datetime | None = None
) -> DataFrame:
    """Load dump lines into ``weekly_videos``, ``video_categories`` and ``rejects``.

    Video rows are the accepted tuples with omitted ``insert_time`` set to
    the load time; categories are the distinct accepted pairs; rejects list
    every refused tuple of both tables.  Rows with a repeated ``aid`` are
    all written, and ``key_violations``, written beside the tables, reports
    them (see ``quality.key_breaks``).  Each table's folder under ``folder`` is replaced, so a
    second run, or one after a stop, leaves the same tables.  The parsed
    tuples are persisted so the text is parsed once for the three writes.
    Returns ``(table_name, row_count)`` read back from the written folders.
    """
    parsed = sqldump.with_load_time(sqldump.parse_tables(lines), utc_timestamp(load_time)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        parsed.count()  # fills the cache once before the writes run side by side
        videos, categories = (sqldump.of_table(parsed, t) for t in (sqldump.VIDEO_TABLE, sqldump.CATEGORY_TABLE))
        tables = {
            "weekly_videos": sqldump.accepted_rows(videos, VIDEO_COLUMNS),
            "video_categories": sqldump.accepted_rows(categories, CATEGORY_COLUMNS).distinct(),
            "rejects": sqldump.rejects_of(parsed),
        }
        breaks = quality.key_breaks(tables["weekly_videos"], "aid", "weekly_videos").unionByName(
            quality.key_breaks(tables["video_categories"], "tid", "video_categories")
        )
        paths = write_tables(tables | {KEY_VIOLATIONS: breaks}, folder)
    finally:
        parsed.unpersist()
    return read_back_counts(spark, {name: paths[name] for name in tables})


def incremental_dump_load(
    spark: SparkSession, lines: DataFrame, target: str, load_time: datetime | None = None
) -> DataFrame:
    """Append the dump files that a video table lacks, each whole or not at all.

    Files recorded in the target's ledger are skipped; the accepted tuples of
    all others are written in one job and then recorded, so any sequence of
    runs, stopped anywhere and restarted, ends with each file loaded exactly
    once.  Returns, per ``file_name`` of ``lines``, ``video_rows``: the
    target's rows from that file.
    """
    moment = utc_timestamp(load_time)

    def rows(pending: DataFrame) -> DataFrame:
        found = sqldump.filled_video_tuples(pending, moment)
        return found.select(*VIDEO_COLUMN_NAMES, F.col("file_name").alias(SOURCE_COLUMN))

    load_files(spark, lines.withColumn(SOURCE_COLUMN, F.col("file_name")), target, rows)
    return loaded_file_counts(spark, lines, target)


def loaded_file_counts(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    per_file = (
        committed_rows(spark, target, VIDEO_SCHEMA)
        .groupBy(SOURCE_COLUMN)
        .agg(F.count(F.lit(1)).alias("video_rows"))
    )
    files = lines.select("file_name").distinct()
    return files.join(
        per_file, files["file_name"] == per_file[SOURCE_COLUMN], "left"
    ).select("file_name", F.coalesce("video_rows", F.lit(0)).cast("bigint").alias("video_rows"))


def incremental_table(spark: SparkSession, target: str) -> DataFrame:
    """The video table built by ``incremental_dump_load``."""
    return committed_rows(spark, target, VIDEO_SCHEMA).select(*VIDEO_COLUMN_NAMES)


def load_video_table(
    spark: SparkSession, videos: DataFrame, name: str, root: str | None = None
) -> DataFrame:
    """Replace table ``name`` with the video rows; returns it read back."""
    return replace_table(spark, videos, name, VIDEO_COLUMNS, root)


def load_category_table(
    spark: SparkSession, categories: DataFrame, name: str, root: str | None = None
) -> DataFrame:
    """Replace table ``name`` with the category rows; returns it read back."""
    return replace_table(spark, categories, name, CATEGORY_COLUMNS, root)
