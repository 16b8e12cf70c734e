"""Continuous versions of the daily, category, creator, latest-row,
forecast and dump-ingest jobs.

Each function drains its source (see ``core.run_until_caught_up``) and
returns the current result table.  Aggregations keep running totals in the
stream's state store with no watermark, so rows arriving late, however old
their publish day, still count; the state holds one entry per group (days,
categories, creators), which does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.functions import publish_day
from clipstat.operators.trend import forecast, index_series
from clipstat.operators.upsert import ORDER_KEYS, current_videos
from clipstat.schema import VIDEO_COLUMN_NAMES, VIDEO_COLUMNS, VIDEO_SCHEMA
from clipstat.sources import sqldump
from clipstat.sources.keyed import ORDER, order_by
from clipstat.streaming.core import (
    KeyedLog,
    latest_by_key,
    read_log,
    run_until_caught_up,
    stream_files,
    write_batch,
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("pubdate_day", T.DateType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("video_count", T.LongType()),
    ]
)


def _running_totals(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    folder: str,
) -> DataFrame:
    """Keep an aggregated stream's groups in an update log; return the current table."""
    log = KeyedLog(spark, f"{folder}/totals", stream.schema, lambda rows: latest_by_key(rows, keys))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    run_until_caught_up(stream, f"{folder}/checkpoint", handle)
    return log.current()


def _daily_aggregate(videos: DataFrame, zone: int | str = 0) -> DataFrame:
    day = publish_day(F.col("pubdate"), zone).alias("pubdate_day")
    return videos.groupBy(day).agg(
        F.sum("view_count").cast("bigint").alias("view_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
        F.count(F.lit(1)).alias("video_count"),
    )


def daily_stats_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Per publish day (UTC): views, likes and rows, kept current."""
    stream = _daily_aggregate(stream_files(spark, source, VIDEO_SCHEMA, max_files))
    return _running_totals(spark, stream, ["pubdate_day"], folder)


def category_counts_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Rows per category (null its own group), kept current."""
    stream = (
        stream_files(spark, source, VIDEO_SCHEMA, max_files)
        .groupBy("tname")
        .agg(F.count(F.lit(1)).alias("video_count"))
    )
    return _running_totals(spark, stream, ["tname"], folder)


def creator_totals_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Views and rows per creator name, kept current."""
    stream = (
        stream_files(spark, source, VIDEO_SCHEMA, max_files)
        .groupBy("owner_name")
        .agg(
            F.sum("view_count").cast("bigint").alias("total_views"),
            F.count(F.lit(1)).alias("video_count"),
        )
    )
    return _running_totals(spark, stream, ["owner_name"], folder)


def latest_videos_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """One current row per video, newest load winning, kept current.

    Each batch is merged into the stored table (``sources.keyed``), which
    rewrites only the buckets it changes.  A late older row never replaces a
    newer one, and a replayed batch is on record and changes nothing.
    """
    stream = stream_files(spark, source, VIDEO_SCHEMA, max_files)
    table = current_videos(spark, f"{folder}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = spark.createDataFrame([(f"batch {batch_id}",)], "load string")
        if not table.lacking(load).isEmpty():
            table.merge(batch.withColumn(ORDER, order_by(ORDER_KEYS, VIDEO_SCHEMA)), load)

    run_until_caught_up(stream, f"{folder}/checkpoint", handle, output_mode="append")
    return table.rows()


def view_forecast_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """The three-day view forecast, recomputed after every batch.

    Daily totals are kept as running aggregates; after each batch the
    forecast is refitted from the current daily table (one row per day) and
    logged under the batch id.  The latest logged forecast is returned.
    """
    stream = _daily_aggregate(stream_files(spark, source, VIDEO_SCHEMA, max_files))
    log = KeyedLog(
        spark, f"{folder}/daily", DAILY_SCHEMA, lambda rows: latest_by_key(rows, ["pubdate_day"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        daily = log.current(upto=batch_id)
        write_batch(forecast(index_series(daily)), f"{folder}/forecast", batch_id, slots=2)

    run_until_caught_up(stream, f"{folder}/checkpoint", handle)
    schema = T.StructType(
        [
            T.StructField("forecast_date", T.DateType()),
            T.StructField("predicted_views", T.DoubleType()),
            T.StructField("predicted_views_label", T.StringType()),
        ]
    )
    log = read_log(spark, f"{folder}/forecast", schema)
    last = log.agg(F.max("batch_id").alias("last"))
    return log.join(last, log["batch_id"] == last["last"]).select(
        "forecast_date", "predicted_views", "predicted_views_label"
    )


DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def dump_ingest_stream(
    spark: SparkSession, source: str, folder: str, max_files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed video rows and rejects from dump lines as they arrive.

    Lines are parsed independently, so each batch is a stateless projection;
    rows and rejects (of both tables) are logged per batch.  Returns
    ``(rows, rejects)``.
    """
    stream = stream_files(spark, source, DUMP_LINE_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = sqldump.parse_tables(batch).persist()
        try:
            videos = sqldump.of_table(parsed, sqldump.VIDEO_TABLE)
            write_batch(sqldump.accepted_rows(videos, VIDEO_COLUMNS), f"{folder}/rows", batch_id)
            write_batch(sqldump.rejects_of(parsed), f"{folder}/rejects", batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(stream, f"{folder}/checkpoint", handle, output_mode="append")
    rows = read_log(spark, f"{folder}/rows", VIDEO_SCHEMA).select(*VIDEO_COLUMN_NAMES)
    reject_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("tuple_no", T.IntegerType()),
            T.StructField("reason", T.StringType()),
            T.StructField("raw", T.StringType()),
        ]
    )
    rejects = read_log(spark, f"{folder}/rejects", reject_schema).drop("batch_id")
    return rows, rejects
