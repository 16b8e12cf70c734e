"""Weekly merges, report options and comparisons over time, with worked-out answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clipstat.functions import publish_day
from clipstat.operators import quality, trend
from clipstat.operators.catalogue import catalogue_figures
from clipstat.operators.engagement import engagement_correlation
from clipstat.operators.growth import gains_between_loads
from clipstat.operators.summary import category_counts, daily_stats
from clipstat.plans import report, weekly
from clipstat.sources.tables import read_videos
from clipstat.streaming.core import KeyedLog, latest_by_key
from tests.compare import assert_same_rows
from tests.conftest import data_dir

LOAD_TIME = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize(
    "seconds, zone, day",
    [
        (14 * 3600, "+05:30", "1970-01-01"),
        (18 * 3600 + 1800, "+05:30", "1970-01-02"),
        # Adelaide is 10:30 ahead in January and 9:30 in July.
        (1736517600, "Australia/Adelaide", "2025-01-11"),
        (1752154200, "Australia/Adelaide", "2025-07-10"),
        (1752157800, "Australia/Adelaide", "2025-07-11"),
    ],
)
def test_day_in_a_time_zone(spark, seconds, zone, day):
    got = spark.range(1).select(publish_day(F.lit(seconds), zone).cast("string")).first()[0]
    assert got == day


def test_far_days_in_a_time_zone(spark):
    far = spark.range(1).select(
        (publish_day(F.lit(10**13), "Asia/Shanghai") >= publish_day(F.lit(10**13))).alias("late"),
        publish_day(F.lit(-(10**13)), "Asia/Shanghai").isNotNull().alias("early"),
    )
    assert tuple(far.first()) == (True, True)


def lines(spark, texts):
    """Made-up dump lines from (file, line number, line id, tuples)."""
    head = "INSERT INTO `weekly_videos` (`aid`, `title`, `view_count`) VALUES "
    return spark.createDataFrame(
        [(i, f, n, head + t) for f, n, i, t in texts], "line_id bigint, file_name string, line_no int, line string"
    )


def test_later_files_replace_rows_and_first_tuples_count(spark, scratch):
    first = lines(spark, [("w1.sql", 1, 11, "(1, 'b', 6),(2, 'c', 7);"), ("w1.sql", 1, 10, "(1, 'a', 5),(NULL, 'x', 1);")])
    third = lines(spark, [("w3.sql", 1, 30, "(1, NULL, 9),(3, 'd', 'many');")])
    late = lines(spark, [("w2.sql", 1, 20, "(1, 'old', 8),(2, 'new', 8);")])
    seen = first.unionByName(third)
    weekly.load_weekly_dumps(spark, seen, scratch, LOAD_TIME)
    for _ in range(2):
        current = weekly.load_weekly_dumps(spark, seen.unionByName(late), scratch, LOAD_TIME)
        assert rows(current.select("aid", "title", "view_count", "file_name")) == [
            (1, None, 9, "w3.sql"), (2, "new", 8, "w2.sql"),
        ]
    assert weekly.current_table(spark, scratch).committed().count() == 3
    assert {r["insert_time"] for r in current.select(F.unix_seconds("insert_time").alias("insert_time")).collect()} == {
        int(LOAD_TIME.timestamp())
    }
    refused = weekly.refused_tuples(spark, scratch).select("file_name", "aid", "tuple_no", "reason")
    assert rows(refused) == [
        ("w1.sql", 1, 1, "repeated_key"), ("w1.sql", None, 2, "null_key"), ("w3.sql", 3, 2, "bad_value"),
    ]


def test_report_on_dumps_without_videos_is_empty(spark, scratch):
    none = lines(spark, [("w1.sql", 1, 1, "(NULL, 'x', 1);")])
    assert weekly.report_on_dumps(spark, none, scratch, LOAD_TIME).count() == 0


def test_key_breaks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, None), (2, None), (3, "c"), (None, "d")], "aid bigint, t string")
    assert rows(quality.key_breaks(df, "aid", "v")) == [("v", 1, 2, 1), ("v", 2, 3, 2), ("v", None, 1, 1)]


def test_backtest_is_exact_on_a_quadratic(spark):
    start = dt.date(2025, 1, 1)
    days = [(start + dt.timedelta(x), x, 3 * x * x - 5 * x + 7) for x in range(6)]
    got = trend.backtest(spark.createDataFrame(days, "pubdate_day date, x int, view_count bigint")).collect()
    assert sorted((r["last_day"].day - 1, r["step"]) for r in got) == [(2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (4, 1)]
    for r in got:
        assert r["predicted_views"] == pytest.approx(r["actual_views"], abs=1e-6)


def test_backtest_equals_a_fit_of_the_days_before(spark):
    start = dt.date(2025, 1, 1)
    days = [(start + dt.timedelta(x), x, x * 7919 % 101 * 10**9) for x in range(14)]
    series = spark.createDataFrame(days, "pubdate_day date, x int, view_count bigint")
    got = {(r["last_day"], r["forecast_date"]): r["predicted_views"] for r in trend.backtest(series).collect()}
    for r in trend.forecast(series.where("x <= 9")).collect():
        assert got[start + dt.timedelta(9), r["forecast_date"]] == pytest.approx(r["predicted_views"], rel=1e-9)


def test_gains_between_loads(spark):
    at = lambda day: dt.datetime(2025, 1, day, 12)
    data = [(1, at(1), 5, 1), (1, at(1), 7, None), (1, at(9), 4, 3), (1, at(20), None, 9), (2, at(1), 1, 1), (1, None, 99, 99)]
    df = spark.createDataFrame(data, "aid bigint, insert_time timestamp, view_count bigint, like_count int")
    for name in ("reply_count", "danmaku_count", "share_count"):
        df = df.withColumn(name, F.lit(2))
    got = rows(gains_between_loads(df).select("aid", F.day("load_day"), F.day("previous_day"), "views_gained", "likes_gained", "shares_gained"))
    assert got == [(1, 20, 9, None, 6, 0), (1, 9, 1, -3, 2, 0)]


def test_engagement_correlation(spark):
    data = [(1, "a", 10, 100, 5), (2, "a", 100, 10000, 5), (3, None, 1000, 1000000, None), (4, "b", 0, 4, 4)]
    df = spark.createDataFrame(data, "aid bigint, tname string, view_count bigint, like_count int, reply_count int")
    df = df.withColumn("danmaku_count", F.lit(0)).withColumn("share_count", F.lit(None).cast("int"))
    got = {(r["metric"], r["scope"], r["tname"]): r for r in engagement_correlation(df).collect()}
    assert set(got) == {("like", "all", None), ("like", "category", "a"), ("like", "category", None), ("reply", "all", None), ("reply", "category", "a")}
    line = got["like", "all", None]
    assert (line["point_count"], line["correlation"], line["slope"]) == (3, pytest.approx(1), pytest.approx(2))
    assert line["intercept"] == pytest.approx(0, abs=1e-9)
    assert tuple(got["like", "category", None])[3:] == (1, None, None, None)
    assert (got["reply", "all", None]["correlation"], got["reply", "all", None]["slope"]) == (None, 0.0)


def test_catalogue_figures(spark):
    known = spark.createDataFrame([(3, "Café"), (2, "CAFE"), (5, "Empty")], "tid int, tname string")
    videos = spark.createDataFrame(
        [("　cafe ", 4), ("Café", None), ("CAFÉ", 8), ("ca fe", 1), (None, 2)], "tname string, view_count bigint"
    )
    assert rows(catalogue_figures(videos, known)) == [(2, "CAFE", 3, 12, 6.0), (5, "Empty", 0, None, None), (None, None, 2, 3, 1.5)]


def test_report_in_another_zone_without_null_groups(spark, scratch):
    videos = read_videos(spark, data_dir("odd"))
    report.run_report(spark, videos, scratch, "+05:30", True, report.GROUPED_TABLES)
    written = report.read_report(spark, scratch, report.GROUPED_TABLES, report.GROUPED_COLUMNS)
    expected = category_counts(videos.where("tname IS NOT NULL"))
    got = written.where("table_name = 'category_counts'").select(*expected.columns)
    assert_same_rows(got.toPandas(), expected.toPandas())
    shifted = daily_stats(videos.where("pubdate IS NOT NULL").withColumn("pubdate", F.col("pubdate") + 19800))
    got = written.where("table_name = 'daily_stats'").select(*shifted.columns)
    assert_same_rows(got.toPandas(), shifted.toPandas())


def test_report_runs_take_turns_between_two_folders(spark, scratch):
    videos = read_videos(spark, data_dir("sf0.001"))
    for _ in range(3):
        report.run_report(spark, videos, scratch, names=["category_counts"])
    assert sorted(os.listdir(os.path.join(scratch, "runs"))) == ["a", "b"]
    assert report.current_run(spark, scratch) == "a"


def test_keyed_log_keeps_recent_batches_only(spark, scratch):
    log = KeyedLog(spark, scratch, spark.range(0).withColumn("n", F.lit(0)).schema, lambda r: latest_by_key(r, ["id"]), 3)
    for batch in range(14):
        # Batch 6 is replayed, as after a stop.
        for _ in range(2 if batch == 6 else 1):
            log.append(spark.range(batch, batch + 2).withColumn("n", F.lit(batch)), batch)
    assert rows(log.current()) == sorted([(i, min(i, 13)) for i in range(15)], key=str)
    assert len(os.listdir(f"{scratch}/batches")) == 6 and len(os.listdir(f"{scratch}/snapshots")) == 2
