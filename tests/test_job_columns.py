"""Every job keeps its published column names and types."""

from __future__ import annotations

import pytest

from clipstat.plans import jobs
from tests.conftest import data_dir

VIDEO_ROW = (
    "aid bigint, bvid string, title string, tname string, owner_mid bigint, owner_name string, "
    "pubdate bigint, duration int, description string, dynamic string, pic_url string, "
    "view_count bigint, danmaku_count int, reply_count int, favorite_count int, coin_count int, "
    "share_count int, like_count int, cid bigint, dimension_width int, dimension_height int, "
    "short_link string, rcmd_reason string, insert_time timestamp"
)

REPORT_ROW = "table_name string, tname string, owner_name string, pubdate_day date, forecast_date date, video_count bigint, rank int, share_pct double, share_label string, avg_view_count double, total_views bigint, view_count bigint, like_count bigint, reply_count int, danmaku_count int, share_count int, aid bigint, metric string, log_views double, log_value double, bin int, bin_start double, bin_end double, grid_index int, x double, density double, scaled_count double, actual_views bigint, fitted_views double, n bigint, r2 double, predicted_views double, predicted_views_label string"

COLUMNS = {
    "engagement_outliers": "aid bigint, tname string, metric string, log_views double, log_value double, expected_count double, score double",
    "merged_dump_export": "table_name string, id bigint, statement string",
    "new_video_views": "aid bigint, actual_views bigint, predicted_views double",
    "topic_trends": "load_day date, topic string, video_count bigint, total_views bigint, previous_count bigint",
    "weekly_report_series": "as_of string, table_name string, tname string, owner_name string, forecast_date date, video_count bigint, rank int, share_pct double, share_label string, avg_view_count double, total_views bigint, n bigint, r2 double, predicted_views double, predicted_views_label string",
    "weekly_video_history": VIDEO_ROW + ", version int, valid_from string, valid_to string",
    "catalogue_report": "tid int, tname string, video_count bigint, total_views bigint, avg_view_count double",
    "dump_key_violations": "table_name string, id bigint, row_count bigint, distinct_rows bigint",
    "dump_to_report": REPORT_ROW,
    "engagement_correlation": "metric string, scope string, tname string, point_count bigint, correlation double, slope double, intercept double",
    "forecast_backtest": "last_day date, step int, forecast_date date, predicted_views double, actual_views bigint",
    "full_report_options": "table_name string, tname string, owner_name string, pubdate_day date, forecast_date date, x int, video_count bigint, rank int, share_pct double, share_label string, avg_view_count double, total_views bigint, view_count bigint, like_count bigint, actual_views bigint, fitted_views double, n bigint, r2 double, predicted_views double, predicted_views_label string",
    "full_report_tables": REPORT_ROW,
    "video_growth": "aid bigint, load_day date, previous_day date, views_gained bigint, likes_gained bigint, replies_gained bigint, danmaku_gained bigint, shares_gained bigint",
    "weekly_dump_merge": VIDEO_ROW + ", file_name string",
    "analysis_scan": "aid bigint, title string, tname string, owner_name string, pubdate timestamp, duration int, view_count bigint, danmaku_count int, reply_count int, favorite_count int, coin_count int, share_count int, like_count int, duration_min double",
    "approx_duration_kde": "grid_index int, x double, density double, scaled_count double",
    "approx_top_creators": "owner_name string, approx_total_views bigint, rank int",
    "category_avg_views": "tname string, avg_view_count double, rank int",
    "category_counts": "tname string, video_count bigint, rank int",
    "category_dump_ingest": "tid int, tname string",
    "category_engagement_rates": "tname string, video_count bigint, total_views bigint, like_rate double, reply_rate double, danmaku_rate double, share_rate double, favorite_rate double, coin_rate double",
    "category_key_violations": "tid int, row_count bigint",
    "category_share": "tname string, video_count bigint, share_pct double, share_label string",
    "category_summary": "tname string, video_count bigint, share_pct double, avg_view_count double, total_views bigint, total_likes bigint",
    "category_table_load": "tid int, tname string",
    "creator_totals": "owner_name string, total_views bigint, video_count bigint",
    "creator_totals_by_id": "owner_mid bigint, total_views bigint, video_count bigint",
    "daily_series": "pubdate_day date, x int, view_count bigint, like_count bigint, video_count bigint",
    "daily_stats": "pubdate_day date, view_count bigint, like_count bigint, video_count bigint",
    "daily_stats_utc8": "pubdate_day date, view_count bigint, like_count bigint, video_count bigint",
    "default_fill": "file_name string, line_no int, tuple_no int, aid bigint, insert_time timestamp",
    "dump_incremental_load": "file_name string, video_rows bigint",
    "dump_load_audit": "file_name string, line_count bigint, video_rows bigint, category_rows bigint, reject_count bigint, truncated boolean",
    "dump_to_tables": "table_name string, row_count bigint",
    "duration_histogram": "bin int, bin_start double, bin_end double, video_count bigint",
    "duration_kde": "grid_index int, x double, density double, scaled_count double",
    "duration_minutes": "aid bigint, duration int, duration_min double",
    "engagement_log_points": "aid bigint, tname string, metric string, log_views double, log_value double",
    "epoch_to_timestamp": "aid bigint, pubdate bigint, publish_time timestamp",
    "exact_duplicate_rows": "aid bigint, insert_time timestamp, copies bigint",
    "full_report": "table_name string, row_count bigint",
    "future_dates": "step int, forecast_date date, x int",
    "key_violations": "aid bigint, row_count bigint",
    "name_collisions": "name string, names array<string>, tids array<int>",
    "poly_features": "pubdate_day date, x int, f0 double, f1 double, f2 double",
    "publish_day": "aid bigint, pubdate bigint, day_utc date, day_utc8 date",
    "report_sink": "table_name string, format string, row_count bigint",
    "row_count": "row_count bigint",
    "schema_valid_rows": VIDEO_ROW,
    "schema_violations": "aid bigint, insert_time timestamp, reasons array<string>",
    "sql_dump_ingest": VIDEO_ROW,
    "sql_dump_rejects": "table_name string, file_name string, line_no int, tuple_no int, reason string, raw string",
    "sql_view": "view_count bigint, like_count int, tname string",
    "stream_category_counts": "tname string, video_count bigint",
    "stream_creator_totals": "owner_name string, total_views bigint, video_count bigint",
    "stream_daily_stats": "pubdate_day date, view_count bigint, like_count bigint, video_count bigint",
    "stream_dump_ingest": VIDEO_ROW,
    "stream_dump_rejects": "table_name string, file_name string, line_no int, tuple_no int, reason string, raw string",
    "stream_latest_videos": VIDEO_ROW,
    "stream_view_forecast": "forecast_date date, predicted_views double, predicted_views_label string",
    "table_load": VIDEO_ROW,
    "top_creators": "owner_name string, total_views bigint, video_count bigint, rank int",
    "top_creators_by_id": "owner_mid bigint, total_views bigint, video_count bigint, rank int",
    "trend_fit": "n bigint, b0 double, b1 double, b2 double",
    "trend_fitted": "pubdate_day date, x int, actual_views bigint, fitted_views double",
    "trend_r2": "n bigint, r2 double",
    "unknown_categories": "tname string, row_count bigint",
    "video_tname_collisions": "name string, names array<string>, row_count bigint",
    "video_upsert_latest": VIDEO_ROW,
    "view_forecast": "forecast_date date, predicted_views double, predicted_views_label string",
    "view_forecast_utc8": "forecast_date date, predicted_views double, predicted_views_label string",
    "views_vs_danmaku": "view_count bigint, danmaku_count int, tname string",
    "views_vs_likes": "view_count bigint, like_count int, tname string",
    "views_vs_replies": "view_count bigint, reply_count int, tname string",
    "views_vs_shares": "view_count bigint, share_count int, tname string",
    "violation_counts": "reason string, row_count bigint",
    "wan_label": "aid bigint, view_count bigint, view_label string",
    "weekly_load_summary": "load_day date, row_count bigint, video_count bigint, new_videos bigint, reloaded_videos bigint",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_columns(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == COLUMNS[name]
