"""The full report: six analyses and the forecast from one pass over the videos."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.operators import distribution, engagement, summary, trend
from clipstat.sources.loader import read_back_counts, write_tables
from clipstat.sources.sink import write_report

# Columns the report reads; the source is pruned to these before caching.
REPORT_COLUMNS = [
    "aid",
    "tname",
    "owner_name",
    "pubdate",
    "duration",
    "view_count",
    "like_count",
    "reply_count",
    "danmaku_count",
    "share_count",
]

PUBLISHED = "_published"

REPORT_TABLES = [
    "category_counts",
    "category_share",
    "category_avg_views",
    "views_vs_likes",
    "views_vs_replies",
    "views_vs_danmaku",
    "views_vs_shares",
    "engagement_log_points",
    "duration_histogram",
    "duration_kde",
    "daily_stats",
    "daily_series",
    "creator_totals",
    "top_creators",
    "trend_fitted",
    "trend_r2",
    "view_forecast",
]


# The tables grouped by category, creator or day, and the trend over days.
GROUPED_TABLES = [
    "category_counts",
    "category_share",
    "category_avg_views",
    "creator_totals",
    "top_creators",
    "daily_stats",
    "daily_series",
    "trend_fitted",
    "trend_r2",
    "view_forecast",
]

# Columns of all report tables in one, and of the grouped tables.
ALL_COLUMNS = (
    "tname string, owner_name string, pubdate_day date, forecast_date date, video_count bigint, "
    "rank int, share_pct double, share_label string, avg_view_count double, total_views bigint, "
    "view_count bigint, like_count bigint, reply_count int, danmaku_count int, share_count int, "
    "aid bigint, metric string, log_views double, log_value double, bin int, bin_start double, "
    "bin_end double, grid_index int, x double, density double, scaled_count double, "
    "actual_views bigint, fitted_views double, n bigint, r2 double, predicted_views double, "
    "predicted_views_label string"
)
GROUPED_COLUMNS = (
    "tname string, owner_name string, pubdate_day date, forecast_date date, x int, "
    "video_count bigint, rank int, share_pct double, share_label string, avg_view_count double, "
    "total_views bigint, view_count bigint, like_count bigint, actual_views bigint, "
    "fitted_views double, n bigint, r2 double, predicted_views double, predicted_views_label string"
)


def build_report(
    videos: DataFrame, zone: int | str = 0, drop_null_keys: bool = False
) -> dict[str, DataFrame]:
    """Every chart's data as named lazy DataFrames over ``videos``.

    With ``drop_null_keys``, rows without a category, creator or day are left
    out of the tables grouped by it, before shares and ranks are taken.
    """
    by_category = by_creator = videos
    daily = summary.daily_stats(videos, zone)
    if drop_null_keys:
        by_category = videos.where("tname IS NOT NULL")
        by_creator = videos.where("owner_name IS NOT NULL")
        daily = daily.where("pubdate_day IS NOT NULL")
    series = trend.index_series(daily)
    model = trend.fit_trend(series)
    return {
        "category_counts": summary.category_counts(by_category),
        "category_share": summary.category_share(by_category),
        "category_avg_views": summary.category_avg_views(by_category),
        "views_vs_likes": engagement.engagement_pairs(videos, "like_count"),
        "views_vs_replies": engagement.engagement_pairs(videos, "reply_count"),
        "views_vs_danmaku": engagement.engagement_pairs(videos, "danmaku_count"),
        "views_vs_shares": engagement.engagement_pairs(videos, "share_count"),
        "engagement_log_points": engagement.engagement_points(videos),
        "duration_histogram": distribution.histogram(videos),
        "duration_kde": distribution.kde(videos),
        "daily_stats": daily,
        "daily_series": series,
        "creator_totals": summary.creator_totals(by_creator),
        "top_creators": summary.top_creators(by_creator),
        "trend_fitted": trend.fitted(series, model),
        "trend_r2": trend.r_squared(series, model),
        "view_forecast": trend.forecast(series),
    }


@contextmanager
def _report_of(
    spark: SparkSession, videos: DataFrame, zone: int | str = 0, drop_null_keys: bool = False
) -> Iterator[dict[str, DataFrame]]:
    """The report's tables over one cached read of the columns they need.

    One count fills the cache before the tables are written side by side, and
    tells whether there is anything to analyse: without rows every table is
    empty.
    """
    pruned = videos.select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = build_report(pruned, zone, drop_null_keys)
        if pruned.count() == 0:
            tables = {name: spark.createDataFrame([], df.schema) for name, df in tables.items()}
        yield tables
    finally:
        pruned.unpersist()


def run_report(
    spark: SparkSession,
    videos: DataFrame,
    folder: str,
    zone: int | str = 0,
    drop_null_keys: bool = False,
    names: list[str] = REPORT_TABLES,
) -> DataFrame:
    """Compute and write the report; return ``(table_name, row_count)``.

    Runs take turns between two folders, so a run replaces the last but one.
    It is published at its end, by appending one record to
    ``<folder>/_published``: readers of the current run never see a mixture of
    runs, and a run that stops midway leaves the previous one current.  One
    run at a time may write to ``folder``.
    """
    folder = folder.rstrip("/")
    run = "b" if current_run(spark, folder) == "a" else "a"
    with _report_of(spark, videos, zone, drop_null_keys) as tables:
        paths = write_tables({name: tables[name] for name in names}, f"{folder}/runs/{run}")
    published = spark.createDataFrame([(run,)], "run_id string")
    published = published.withColumn("published_at", F.current_timestamp())
    published.coalesce(1).write.mode("append").json(f"{folder}/{PUBLISHED}")
    return read_back_counts(spark, paths)


def export_report(spark: SparkSession, videos: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the report's tables in a file format; see ``sink.write_report``."""
    with _report_of(spark, videos) as tables:
        return write_report(spark, tables, folder, fmt)


def current_run(spark: SparkSession, folder: str) -> str | None:
    """The latest published report run in ``folder``; None before the first."""
    try:
        runs = spark.read.schema("run_id string, published_at timestamp").json(
            f"{folder.rstrip('/')}/{PUBLISHED}"
        )
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return runs.orderBy(F.desc("published_at")).first()["run_id"]


def read_report_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the published report run."""
    return spark.read.parquet(f"{folder.rstrip('/')}/runs/{current_run(spark, folder)}/{name}")


def read_report(
    spark: SparkSession, folder: str, names: list[str] = REPORT_TABLES, columns: str = ALL_COLUMNS
) -> DataFrame:
    """The published run's tables as one long table, told apart by ``table_name``.

    Columns that a table doesn't have are null.
    """
    run = f"{folder.rstrip('/')}/runs/{current_run(spark, folder)}"
    return as_one({name: spark.read.parquet(f"{run}/{name}") for name in names}, columns)


def as_one(tables: dict[str, DataFrame], columns: str) -> DataFrame:
    """Tables under each other, told apart by ``table_name``, with nulls where one lacks a column."""
    wanted = T.StructType.fromDDL(columns)
    parts = []
    for name, table in tables.items():
        parts.append(
            table.select(
                F.lit(name).alias("table_name"),
                *[
                    (F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in wanted
                ],
            )
        )
    return reduce(DataFrame.unionAll, parts)
