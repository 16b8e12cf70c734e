"""Jobs on a small made-up table, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clipstat.plans import jobs
from clipstat.schema import CATEGORY_SCHEMA
from tests.fixtures import video_frame

UTC = dt.timezone.utc
DAY_1, DAY_2 = dt.datetime(2025, 1, 3, 8), dt.datetime(2025, 1, 10, 8)
COLUMNS = ["aid", "tname", "pubdate", "duration", "view_count", "like_count", "reply_count", "danmaku_count", "share_count",
           "favorite_count", "coin_count", "insert_time"]
ROWS = [
    (1, "games", 0, 90, 100, 10, 5, 1, 0, 2, 3, DAY_1),
    (1, "games", 0, 90, 300, 30, 5, 1, 0, 2, 3, DAY_2),
    (2, "music", -(2**63), None, 0, 1, 1, 1, 1, 1, 1, None),
    (2, "music", 2**63 - 1, 0, None, None, None, None, None, None, None, DAY_1),
    (3, None, None, 60, 50, 5, 0, 0, 0, 0, 0, None),
    (4, " games", -1, 1, 7, 0, 0, 0, 0, 0, 0, DAY_2),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("worked-out"))
    video_frame(spark, COLUMNS, ROWS).write.parquet(f"{place}/weekly_videos.parquet")
    names = [(1, "games"), (1, "games"), (2, "film"), (1, "Games")]
    spark.createDataFrame(names, CATEGORY_SCHEMA).write.parquet(f"{place}/video_categories.parquet")
    return place


def _found(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns or frame.columns).collect()), key=str)


def test_counts_and_keys(spark, folder):
    assert _found(jobs.row_count(spark, folder)) == [(6,)]
    assert _found(jobs.key_violations(spark, folder)) == [(1, 2), (2, 2)]
    assert _found(jobs.category_key_violations(spark, folder)) == [(1, 3)]
    assert _found(jobs.unknown_categories(spark, folder)) == [(" games", 1), ("music", 1 + 1)]


def test_minutes_and_instants(spark, folder):
    assert _found(jobs.duration_minutes(spark, folder)) == sorted(
        [(1, 90, 1.5), (1, 90, 1.5), (2, None, None), (2, 0, 0.0), (3, 60, 1.0), (4, 1, 1 / 60)], key=str
    )
    seconds = F.unix_seconds("publish_time").alias("seconds")
    expected = sorted([(1, 0), (1, 0), (2, None), (2, None), (3, None), (4, -1)], key=str)
    assert _found(jobs.epoch_to_timestamp(spark, folder), "aid", seconds) == expected
    scanned = jobs.analysis_scan(spark, folder)
    assert _found(jobs.sql_view(spark, folder)) == [(100, 10, "games"), (300, 30, "games"), (50, 5, None)]  # both above 0
    assert _found(scanned, "aid", "view_count", "duration_min") == sorted(
        [(1, 100, 1.5), (1, 300, 1.5), (2, 0, None), (2, None, 0.0), (3, 50, 1.0), (4, 7, 1 / 60)], key=str
    )


def test_categories(spark, folder):
    figures = {r.tname: r.asDict() for r in jobs.category_summary(spark, folder).collect()}
    assert set(figures) == {"games", "music", None, " games"}
    assert figures["games"]["video_count"] == 2 and figures["games"]["avg_view_count"] == 200
    rates = {r.tname: r.asDict() for r in jobs.category_engagement_rates(spark, folder).collect()}
    assert [v for k, v in rates["games"].items() if "like" in k] == [pytest.approx(40 / 400)]


def test_a_load_without_a_time_comes_first(spark, folder):
    day = lambda moment: moment.date()
    assert _found(jobs.weekly_load_summary(spark, folder)) == sorted(
        [(None, 2, 2, 2, 0), (day(DAY_1), 2, 2, 1, 1), (day(DAY_2), 2, 2, 1, 1)], key=str
    )
