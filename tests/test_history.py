"""Versions of videos, reports week by week and dump exports, on made-up dump lines."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from clipstat.operators import summary, trend
from clipstat.plans import history, weekly
from clipstat.schema import VIDEO_COLUMN_NAMES
from clipstat.sources import sqldump
from clipstat.sources.dumpwriter import export_dump
from clipstat.sources.tables import read_dump_lines
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import video_frame

LOAD_TIME = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
FILES = {
    "w1.sql": "(1, 'a', 5),(2, 'b', 5),(1, 'again', 6),(NULL, 'x', 1);",
    "w2.sql": "(1, 'a', 9),(3, 'c', 'many');",
    "w3.sql": "(1, 'a', 5),(2, 'b', 5);",
    "w4.sql": "(2, 'B', 5),(1, 'a', 5);",
}


def lines(spark, *names):
    head = "INSERT INTO `weekly_videos` (`aid`, `title`, `view_count`) VALUES "
    rows = [(i, name, 1, head + FILES[name]) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def short(df):
    return sorted(tuple(r) for r in df.select("aid", "version", "title", "view_count", "valid_from", F.coalesce("valid_to", F.lit("-"))).collect())


@pytest.mark.parametrize("order", [[["w1.sql", "w2.sql", "w3.sql", "w4.sql"]], [["w4.sql", "w1.sql"], ["w3.sql"], ["w3.sql", "w2.sql"]]])
def test_versions_do_not_depend_on_the_order_of_loads(spark, scratch, order):
    for names in order:
        found = history.load_history(spark, lines(spark, *names), scratch, LOAD_TIME)
    assert short(found) == [
        (1, 1, "a", 5, "w1.sql", "w2.sql"), (1, 2, "a", 9, "w2.sql", "w3.sql"), (1, 3, "a", 5, "w3.sql", "-"),
        (2, 1, "b", 5, "w1.sql", "w4.sql"), (2, 2, "B", 5, "w4.sql", "-"),
    ]
    refused = history.refused_listings(spark, scratch).select("file_name", "tuple_no", "reason").collect()
    assert sorted(tuple(r) for r in refused) == [("w1.sql", 3, "repeated_key"), ("w1.sql", 4, "null_key"), ("w2.sql", 2, "bad_value")]


def test_any_week_equals_the_merge_up_to_it(spark, scratch):
    dumps = read_dump_lines(spark, data_dir("odd"), "weekly_dumps")
    versions = history.load_history(spark, dumps, f"{scratch}/all", LOAD_TIME)
    files = sorted(r[0] for r in dumps.select("file_name").distinct().collect())
    columns = [c for c in VIDEO_COLUMN_NAMES if c != "insert_time"]
    for file_name in files[1], files[-1]:
        merged = weekly.load_weekly_dumps(spark, dumps.where(F.col("file_name") <= file_name), f"{scratch}/{file_name}", LOAD_TIME)
        assert_same_rows(history.as_of(versions, file_name).select(*columns).toPandas(), merged.select(*columns).toPandas())


def test_report_series_keeps_earlier_weeks_and_renews_later_ones(spark, scratch):
    def table(names):
        rows = history.report_series(spark, lines(spark, *names), scratch, LOAD_TIME).where("table_name = 'category_avg_views'")
        return {r["as_of"]: r["avg_view_count"] for r in rows.collect()}

    assert table(["w1.sql", "w3.sql"]) == {"w1.sql": 5.0, "w3.sql": 5.0}
    first = set(glob.glob(f"{scratch}/reports/*/*.parquet"))
    assert table(["w1.sql", "w2.sql", "w3.sql"]) == {"w1.sql": 5.0, "w2.sql": 7.0, "w3.sql": 5.0}
    assert first < set(glob.glob(f"{scratch}/reports/*/*.parquet"))
    before = set(glob.glob(f"{scratch}/reports/*/*.parquet"))
    assert table(["w1.sql"]) == {"w1.sql": 5.0, "w2.sql": 7.0, "w3.sql": 5.0}
    assert before == set(glob.glob(f"{scratch}/reports/*/*.parquet"))


def test_report_series_ends_with_the_report_on_the_merged_table(spark, scratch):
    dumps = read_dump_lines(spark, data_dir("odd"), "weekly_dumps")
    merged = weekly.load_weekly_dumps(spark, dumps, f"{scratch}/merge", LOAD_TIME)
    series = history.report_series(spark, dumps, f"{scratch}/series", LOAD_TIME)
    last = series.where(F.col("as_of") == series.agg(F.max("as_of")).first()[0])
    days = trend.daily_series(merged)
    for name, expected in {
        "category_share": summary.category_share(merged), "top_creators": summary.top_creators(merged),
        "trend_r2": trend.r_squared(days), "view_forecast": trend.forecast(days),
    }.items():
        assert_same_rows(last.where(F.col("table_name") == name).select(*expected.columns).toPandas(), expected.toPandas())


def weekly_lists(spark, count):
    """Made-up lists of ``count`` weeks: creators come, and their views rise and fall."""
    head = "INSERT INTO `weekly_videos` (`aid`, `tname`, `owner_name`, `pubdate`, `view_count`) VALUES "
    rows = []
    for week in range(count):
        videos = [
            (aid, f"'t{(aid + week // 3) % 4}'" if aid % 7 else "NULL", f"'c{aid % 17}'" if aid % 11 else "NULL",
             1700000000 + 86400 * (aid % 9), (aid * 7919 + week * 104729) % 1000 if aid % 5 else "NULL")
            for aid in range(1, 60) if (aid * 31 + week * 17) % 5 < 2
        ]
        rows.append((week, f"w{week:02d}.sql", 1, head + ",".join(f"({','.join(map(str, v))})" for v in videos) + ";"))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_every_week_of_the_series_equals_the_report_on_that_week(spark, scratch):
    dumps = weekly_lists(spark, 7)
    series = history.report_series(spark, dumps, scratch, LOAD_TIME).toPandas()
    versions = history.versions(spark, f"{scratch}/history").persist()
    for week in range(7):
        videos = history.as_of(versions, f"w{week:02d}.sql")
        days = trend.daily_series(videos)
        for name, expected in {
            "category_share": summary.category_share(videos), "category_avg_views": summary.category_avg_views(videos),
            "top_creators": summary.top_creators(videos), "trend_r2": trend.r_squared(days), "view_forecast": trend.forecast(days),
        }.items():
            own = series[(series.as_of == f"w{week:02d}.sql") & (series.table_name == name)]
            assert_same_rows(own[expected.columns].reset_index(drop=True), expected.toPandas())
    versions.unpersist()


def test_more_weeks_take_no_more_jobs(spark, scratch):
    def jobs(weeks):
        tracker = spark.sparkContext.statusTracker()
        before = set(tracker.getJobIdsForGroup(None))
        history.report_series(spark, weekly_lists(spark, weeks), f"{scratch}/{weeks}", LOAD_TIME)
        return len(set(tracker.getJobIdsForGroup(None)) - before)

    assert jobs(14) < jobs(2) + 12


def test_report_series_without_videos_has_no_rows(spark, scratch):
    none = lines(spark, "w1.sql").withColumn("line", F.lit("-- made-up comment"))
    assert history.report_series(spark, none, scratch, LOAD_TIME).count() == 0
    assert history.report_series(spark, none.where("false"), f"{scratch}/none", LOAD_TIME).count() == 0


def test_exported_dump_reads_back(spark, scratch):
    odd = "quote ' double \" back\\slash \\n line\nend\rtab\t nul\x00 sub\x1a ),( ; 万   NULL"
    at = dt.datetime(2024, 10, 27, 1, 30)
    columns = ["aid", "title", "tname", "view_count", "like_count", "insert_time"]
    videos = video_frame(spark, columns, [(1, odd, "NULL", -(2**63), 7, at), (2, None, "", None, None, None), (-3, "\\", "''", 1, -1, at)])
    videos = videos.withColumn("insert_time", F.when(F.col("insert_time").isNotNull(), F.timestamp_seconds(F.lit(1729992600))))
    categories = spark.createDataFrame([(9, "a'b"), (4, "c")], "tid int, tname string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # An hour that this zone has twice.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        written = export_dump(spark, videos, categories, scratch).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(r["table_name"], r["id"]) for r in written} == {
        ("weekly_videos", 1), ("weekly_videos", 2), ("weekly_videos", -3), ("video_categories", 4), ("video_categories", 9),
    }
    texts = {r["id"]: r["statement"] for r in written}
    assert texts[9] == "INSERT INTO `video_categories` VALUES (9,'a\\'b');"
    assert texts[-3].endswith(",'2024-10-27 01:30:00');")
    lines_of = [line for path in sorted(glob.glob(f"{scratch}/dump/part-*")) for line in open(path, encoding="utf-8", newline="\n").read().split("\n")[:-1]]
    kinds = [line.split("`")[0].strip() + " " + line.split("`")[1] for line in lines_of]
    assert kinds == ["DROP TABLE IF EXISTS video_categories", "CREATE TABLE video_categories"] + ["INSERT INTO video_categories"] * 2 + [
        "DROP TABLE IF EXISTS weekly_videos", "CREATE TABLE weekly_videos"] + ["INSERT INTO weekly_videos"] * 3
    dump = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines_of)], "line_id bigint, file_name string, line_no int, line string")
    back, rejects = sqldump.read_sql_dump(dump)
    assert rejects.count() == 0
    assert_same_rows(back.toPandas(), videos.toPandas())


def test_categories_merge_by_id(spark):
    head = "INSERT INTO `video_categories` VALUES "
    texts = [("b", 1, "(1,'new'),(1,'twice'),(2,NULL);"), ("a", 2, "(1,'old'),(2,'two');"), ("a", 1, "(2,'first'),(NULL,'x');")]
    dump = spark.createDataFrame([(i, f, n, head + t) for i, (f, n, t) in enumerate(texts)], "line_id bigint, file_name string, line_no int, line string")
    assert sorted(tuple(r) for r in weekly.merged_categories(dump).collect()) == [(1, "new"), (2, "first")]
