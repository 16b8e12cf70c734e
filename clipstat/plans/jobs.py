"""Runnable jobs over a folder of tables, one per report or check.

Each job takes a ``SparkSession`` and the folder holding the project's
Parquet tables (``<folder>/<table>.parquet``), and returns a lazy DataFrame
with the job's published columns.  Jobs that write (loads, reports,
continuous jobs) keep their outputs and checkpoints under the shared folder
the session names in ``spark.checkpoint.dir``.

Where a job's result can be stated in plain SQL over the same tables, the
statement ships beside it in ``sql/<job>.sql`` and the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timezone
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat import functions as fn
from clipstat.operators import approx, distribution, engagement, quality, summary, trend
from clipstat.operators.catalogue import catalogue_figures
from clipstat.operators.growth import gains_between_loads
from clipstat.operators.prediction import predict_new_views
from clipstat.operators.topics import topic_trends as trends_of_topics
from clipstat.operators.upsert import merge_loads
from clipstat.plans import history, loads, report, weekly
from clipstat.plans.analysis import prepare, query_view
from clipstat.session import job_folder
from clipstat.sources.dumpwriter import export_dump
from clipstat.sources.loader import utc_timestamp
from clipstat.schema import VIDEO_SCHEMA
from clipstat.sources.tables import conform, read_stored_videos, table_path
from clipstat.streaming import jobs as streams
from clipstat.streaming.core import stream_folder
from clipstat.sources import sqldump
from clipstat.sources.tables import read_categories, read_dump_lines, read_videos

UTC8 = 8

# Load time used for omitted insert_time values by the default-fill check.
DEFAULT_LOAD_TIME = datetime(2025, 3, 7, tzinfo=timezone.utc)


# Continuous jobs that end with the result of another one, and share its statement.
SAME_STATEMENT = {"stream_latest_videos": "video_upsert_latest", "stream_view_forecast": "view_forecast"}


def sql_statement(name: str) -> str | None:
    """The plain-SQL statement of job ``name``, if it has one."""
    path = resources.files("clipstat.plans").joinpath("sql", f"{SAME_STATEMENT.get(name, name)}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def sql_statement_names() -> list[str]:
    folder = resources.files("clipstat.plans").joinpath("sql")
    return sorted([p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")] + list(SAME_STATEMENT))


# Projections and scalar functions.


def analysis_scan(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(read_videos(spark, folder))


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    return query_view(read_videos(spark, folder))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    v = read_videos(spark, folder)
    return v.select("aid", "pubdate", fn.publish_time(F.col("pubdate")).alias("publish_time"))


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    v = read_videos(spark, folder)
    return v.select("aid", "duration", fn.duration_minutes(F.col("duration")).alias("duration_min"))


def publish_day(spark: SparkSession, folder: str) -> DataFrame:
    v = read_videos(spark, folder)
    return v.select(
        "aid",
        "pubdate",
        fn.publish_day(F.col("pubdate")).alias("day_utc"),
        fn.publish_day(F.col("pubdate"), UTC8).alias("day_utc8"),
    )


def wan_label(spark: SparkSession, folder: str) -> DataFrame:
    v = read_videos(spark, folder)
    return v.select("aid", "view_count", fn.wan_label(F.col("view_count")).alias("view_label"))


# Views versus engagement.


def views_vs_likes(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_pairs(read_videos(spark, folder), "like_count")


def views_vs_replies(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_pairs(read_videos(spark, folder), "reply_count")


def views_vs_danmaku(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_pairs(read_videos(spark, folder), "danmaku_count")


def views_vs_shares(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_pairs(read_videos(spark, folder), "share_count")


def engagement_log_points(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_points(read_videos(spark, folder))


# Summaries.


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return summary.row_count(read_videos(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_counts(read_videos(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_share(read_videos(spark, folder))


def category_avg_views(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_avg_views(read_videos(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_summary(read_videos(spark, folder))


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.daily_stats(read_videos(spark, folder))


def daily_stats_utc8(spark: SparkSession, folder: str) -> DataFrame:
    return summary.daily_stats(read_videos(spark, folder), UTC8)


def category_engagement_rates(spark: SparkSession, folder: str) -> DataFrame:
    return summary.engagement_rates(read_videos(spark, folder))


def weekly_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.weekly_loads(read_videos(spark, folder))


def creator_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.creator_totals(read_videos(spark, folder))


def creator_totals_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return summary.creator_totals(read_videos(spark, folder), key="owner_mid")


def top_creators(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_creators(read_videos(spark, folder))


def top_creators_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_creators(read_videos(spark, folder), key="owner_mid")


def approx_top_creators(spark: SparkSession, folder: str) -> DataFrame:
    return approx.summarised_top(read_videos(spark, folder))


# Distributions.


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.histogram(read_videos(spark, folder))


def duration_kde(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.kde(read_videos(spark, folder))


def approx_duration_kde(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_kde(read_videos(spark, folder))


# Trend and forecast.


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return trend.daily_series(read_videos(spark, folder))


def poly_features(spark: SparkSession, folder: str) -> DataFrame:
    return trend.poly_features(trend.daily_series(read_videos(spark, folder)))


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    model = trend.fit_trend(trend.daily_series(read_videos(spark, folder)))
    return model.select("n", "b0", "b1", "b2")


def trend_fitted(spark: SparkSession, folder: str) -> DataFrame:
    return trend.fitted(trend.daily_series(read_videos(spark, folder)))


def trend_r2(spark: SparkSession, folder: str) -> DataFrame:
    return trend.r_squared(trend.daily_series(read_videos(spark, folder)))


def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    future = trend.future_index(trend.daily_series(read_videos(spark, folder)))
    return future.select("step", "forecast_date", "x")


def view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trend.forecast(trend.daily_series(read_videos(spark, folder)))


def view_forecast_utc8(spark: SparkSession, folder: str) -> DataFrame:
    return trend.forecast(trend.daily_series(read_videos(spark, folder), UTC8))


# Checks.


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(read_videos(spark, folder), ["aid"])


def category_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(read_categories(spark, folder), ["tid"])


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_names(read_categories(spark, folder))


def video_tname_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.colliding_video_names(read_videos(spark, folder))


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_violations(read_stored_videos(spark, folder))


def schema_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return conform(quality.schema_valid_rows(read_stored_videos(spark, folder)), VIDEO_SCHEMA)


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.violation_counts(read_stored_videos(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicates(read_videos(spark, folder))


def unknown_categories(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_names(read_videos(spark, folder), read_categories(spark, folder))


def video_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    target = stream_folder(spark, "current_videos", table_path(folder, "weekly_videos"))
    return merge_loads(spark, read_videos(spark, folder), target)


# Dump parsing.


def sql_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = sqldump.read_sql_dump(read_dump_lines(spark, folder))
    return rows


def sql_dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return sqldump.dump_rejects(read_dump_lines(spark, folder))


def category_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return sqldump.category_rows(read_dump_lines(spark, folder))


def default_fill(spark: SparkSession, folder: str) -> DataFrame:
    filled = sqldump.filled_video_tuples(
        read_dump_lines(spark, folder), utc_timestamp(DEFAULT_LOAD_TIME)
    )
    return filled.select("file_name", "line_no", "tuple_no", "aid", "insert_time")


def dump_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return sqldump.load_audit(read_dump_lines(spark, folder))


# Loads and writes.  Outputs live under the session's shared folder.


def dump_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "dump_tables")
    return loads.dump_to_tables(spark, read_dump_lines(spark, folder), out)


def dump_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "dump_lines")
    target = stream_folder(spark, "incremental_videos", source)
    return loads.incremental_dump_load(spark, read_dump_lines(spark, folder), target)


def table_load(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "databases")
    return loads.load_video_table(spark, read_videos(spark, folder), "clipstat.weekly_videos", root)


def category_table_load(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "databases")
    return loads.load_category_table(
        spark, read_categories(spark, folder), "clipstat.video_categories", root
    )


def dump_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "dump_keys")
    loads.dump_to_tables(spark, read_dump_lines(spark, folder), out, DEFAULT_LOAD_TIME)
    return spark.read.parquet(f"{out}/{loads.KEY_VIOLATIONS}")


def weekly_dump_merge(spark: SparkSession, folder: str) -> DataFrame:
    target = stream_folder(spark, "weekly_merge", table_path(folder, "weekly_dumps"))
    lines = read_dump_lines(spark, folder, "weekly_dumps")
    return weekly.load_weekly_dumps(spark, lines, target, DEFAULT_LOAD_TIME)


def dump_to_report(spark: SparkSession, folder: str) -> DataFrame:
    out = stream_folder(spark, "dump_report", table_path(folder, "weekly_dumps"))
    lines = read_dump_lines(spark, folder, "weekly_dumps")
    return weekly.report_on_dumps(spark, lines, out, DEFAULT_LOAD_TIME)


def weekly_video_history(spark: SparkSession, folder: str) -> DataFrame:
    target = stream_folder(spark, "video_history", table_path(folder, "weekly_dumps"))
    lines = read_dump_lines(spark, folder, "weekly_dumps")
    return history.load_history(spark, lines, target, DEFAULT_LOAD_TIME)


def weekly_report_series(spark: SparkSession, folder: str) -> DataFrame:
    out = stream_folder(spark, "report_series", table_path(folder, "weekly_dumps"))
    lines = read_dump_lines(spark, folder, "weekly_dumps")
    return history.report_series(spark, lines, out, DEFAULT_LOAD_TIME)


def merged_dump_export(spark: SparkSession, folder: str) -> DataFrame:
    out = stream_folder(spark, "merged_dump", table_path(folder, "weekly_dumps"))
    lines = read_dump_lines(spark, folder, "weekly_dumps")
    videos = weekly.load_weekly_dumps(spark, lines, f"{out}/loads", DEFAULT_LOAD_TIME)
    return export_dump(spark, videos, weekly.merged_categories(lines), f"{out}/export")


def full_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.run_report(spark, read_videos(spark, folder), job_folder(spark, "report"))


def full_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "report_tables")
    report.run_report(spark, read_videos(spark, folder), out)
    return report.read_report(spark, out)


def full_report_options(
    spark: SparkSession,
    folder: str,
    time_zone: str = "Australia/Adelaide",
    drop_null_keys: bool = True,
) -> DataFrame:
    out = job_folder(spark, "report_options")
    videos, names = read_videos(spark, folder), report.GROUPED_TABLES
    report.run_report(spark, videos, out, time_zone, drop_null_keys, names)
    return report.read_report(spark, out, names, report.GROUPED_COLUMNS)


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    return report.export_report(spark, read_videos(spark, folder), job_folder(spark, "report_files"))


# Trends behind the charts.


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return trend.backtest(trend.daily_series(read_videos(spark, folder)))


def video_growth(spark: SparkSession, folder: str) -> DataFrame:
    return gains_between_loads(read_videos(spark, folder))


def engagement_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_correlation(read_videos(spark, folder))


def engagement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_outliers(read_videos(spark, folder))


def topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends_of_topics(read_videos(spark, folder))


def new_video_views(spark: SparkSession, folder: str) -> DataFrame:
    return predict_new_views(read_videos(spark, folder))


def catalogue_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_figures(read_videos(spark, folder), read_categories(spark, folder))


# Continuous jobs, drained once.


def _stream_job(spark: SparkSession, folder: str, table: str, name: str):
    source = table_path(folder, table)
    return source, stream_folder(spark, name, source)


def stream_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "weekly_videos", "daily_stats")
    return streams.daily_stats_stream(spark, source, out)


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "weekly_videos", "category_counts")
    return streams.category_counts_stream(spark, source, out)


def stream_creator_totals(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "weekly_videos", "creator_totals")
    return streams.creator_totals_stream(spark, source, out)


def stream_latest_videos(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "weekly_videos", "latest_videos")
    return streams.latest_videos_stream(spark, source, out)


def stream_view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "weekly_videos", "view_forecast")
    return streams.view_forecast_stream(spark, source, out)


def stream_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "dump_lines", "dump_ingest")
    rows, _ = streams.dump_ingest_stream(spark, source, out)
    return rows


def stream_dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    source, out = _stream_job(spark, folder, "dump_lines", "dump_ingest")
    _, rejects = streams.dump_ingest_stream(spark, source, out)
    return rejects
