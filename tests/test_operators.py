"""Operators on a hand-made table with worked-out answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipstat.functions import one_decimal, publish_day, wan_label
from clipstat.operators import approx, distribution, engagement, quality, summary, trend
from clipstat.operators.approx import summarised_top
from clipstat.plans import jobs
from clipstat.sources.tables import read_videos
from tests.conftest import data_dir
from tests.fixtures import edge_videos, video_frame


def rows(df, *cols):
    return sorted(
        (tuple(r[c] for c in cols) for r in df.collect()),
        key=lambda t: tuple((v is None, 0 if v is None else v) for v in t),
    )


def test_category_counts_and_means_keep_null_and_case(spark):
    v = edge_videos(spark)
    counts = {r["tname"]: (r["video_count"], r["rank"]) for r in summary.category_counts(v).collect()}
    assert counts == {"games": (3, 1), "music": (2, 2), "Music": (1, 3), "food": (1, 4), None: (1, 5)}
    means = {r["tname"]: r["avg_view_count"] for r in summary.category_avg_views(v).collect()}
    assert means[None] == 1300 and means["Music"] == 800 and means["music"] == 400
    assert math.isclose(means["games"], 400 / 3) and means["food"] is None
    ranks = {r["tname"]: r["rank"] for r in summary.category_avg_views(v).collect()}
    assert ranks["food"] == 5 and ranks[None] == 1


def test_category_share_sums_to_100(spark):
    share = summary.category_share(edge_videos(spark)).collect()
    assert math.isclose(sum(r["share_pct"] for r in share), 100.0)
    labels = {r["tname"]: r["share_label"] for r in share}
    assert labels["games"] == "37.5%" and labels[None] == "12.5%"


def test_daily_stats_null_sums_and_null_day(spark):
    daily = {r["pubdate_day"]: (r["view_count"], r["like_count"], r["video_count"]) for r in summary.daily_stats(edge_videos(spark)).collect()}
    d = dt.date
    assert daily == {
        d(2024, 1, 1): (400, 10, 2),
        d(2024, 1, 2): (500, 50, 1),
        d(2024, 1, 5): (800, None, 1),
        d(2024, 1, 6): (1600, 115, 3),
        None: (0, 1, 1),
    }


def test_publish_day_uses_fixed_offsets(spark):
    v = edge_videos(spark).where("aid = 2")
    r = v.select(publish_day(F.col("pubdate")).alias("u"), publish_day(F.col("pubdate"), 8).alias("s")).first()
    assert r["u"] == dt.date(2024, 1, 1) and r["s"] == dt.date(2024, 1, 2)


def test_publish_day_before_1970(spark):
    df = spark.createDataFrame([(-1,), (-86400,), (-86401,)], "p long")
    days = [r[0] for r in df.select(publish_day(F.col("p"))).collect()]
    assert days == [dt.date(1969, 12, 31), dt.date(1969, 12, 31), dt.date(1969, 12, 30)]


def test_top_creators_ties_and_nulls(spark):
    top = rows(summary.top_creators(edge_videos(spark)), "rank", "owner_name", "total_views")
    assert top == [(1, None, 1300), (2, "cy", 800), (3, "ann", 600), (4, "bob", 600), (5, "eve", 0), (6, "dee", None)]


def test_engagement_pairs_filter_each_metric_alone(spark):
    v = edge_videos(spark)
    kept = {}
    for metric in ["like_count", "reply_count", "danmaku_count", "share_count"]:
        got = engagement.engagement_pairs(v, metric).join(v.select("aid", "view_count", metric), ["view_count", metric]).select("aid")
        kept[metric] = sorted(r[0] for r in got.distinct().collect())
    assert kept == {
        "like_count": [1, 3, 5, 8],
        "reply_count": [1, 2, 4, 5],
        "danmaku_count": [1, 3, 4, 5, 8],
        "share_count": [2, 3, 4, 5],
    }
    points = engagement.engagement_points(v)
    per_metric = {r["metric"]: r["n"] for r in points.groupBy("metric").agg(F.count("*").alias("n")).collect()}
    assert per_metric == {"like": 4, "reply": 4, "danmaku": 5, "share": 4}


def test_histogram_matches_numpy(spark):
    v = edge_videos(spark)
    hist = rows(distribution.histogram(v), "bin", "video_count")
    minutes = np.array([60, 120, 600, 660, 1260, 60, 90]) / 60
    expected, edges = np.histogram(minutes, bins=20)
    assert [c for _, c in hist] == list(expected)
    assert [b for b, _ in hist] == list(range(20))


def test_histogram_constant_column(spark):
    v = video_frame(spark, ["aid", "duration"], [(1, 300), (2, 300)])
    hist = rows(distribution.histogram(v), "bin", "bin_start", "bin_end", "video_count")
    assert hist[0][1] == 4.5 and hist[-1][2] == 5.5
    assert [c for *_, c in hist] == [0] * 10 + [2] + [0] * 9


def test_histogram_values_on_edges(spark):
    # Durations chosen so that several values fall exactly on bin edges.
    durations = list(range(0, 1201, 60)) + [7, 59, 61, 1199]
    v = video_frame(spark, ["aid", "duration"], [(i, d) for i, d in enumerate(durations)])
    hist = [c for _, c in rows(distribution.histogram(v), "bin", "video_count")]
    expected, _ = np.histogram(np.array(durations) / 60, bins=20)
    assert hist == list(expected)


def _numpy_kde(values, grid=200, bins=20):
    v = np.asarray(values, dtype=float)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    lo, hi = v.min(), v.max()
    x = lo + np.arange(grid) * (hi - lo) / (grid - 1)
    dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return x, dens, dens * n * (hi - lo) / bins, h


def test_kde_matches_direct_sum(spark):
    v = edge_videos(spark)
    got = rows(distribution.kde(v), "grid_index", "x", "density", "scaled_count")
    x, dens, scaled, h = _numpy_kde(np.array([60, 120, 600, 660, 1260, 60, 90]) / 60)
    assert math.isclose(h, 5.160001, rel_tol=1e-6)
    assert len(got) == 200
    for (j, gx, gd, gs), ex, ed, es in zip(got, x, dens, scaled):
        assert math.isclose(gx, ex, rel_tol=1e-12) and math.isclose(gd, ed, rel_tol=1e-9)
        assert math.isclose(gs, es, rel_tol=1e-9)


def test_kde_degenerate_inputs(spark):
    one = video_frame(spark, ["aid", "duration"], [(1, 300)])
    same = video_frame(spark, ["aid", "duration"], [(1, 300), (2, 300)])
    assert distribution.kde(one).count() == 0
    assert distribution.kde(same).count() == 0
    assert distribution.approx_kde(same).count() == 0


def test_approx_kde_within_bound(spark):
    durations = [(i, int(30 + (i * 7919) % 5000 + (i % 13) ** 3)) for i in range(3000)]
    v = video_frame(spark, ["aid", "duration"], durations)
    exact = rows(distribution.kde(v), "grid_index", "x", "density")
    approx = rows(distribution.approx_kde(v), "grid_index", "x", "density")
    peak = max(d for *_, d in exact)
    assert len(approx) == 200
    for (j, x, d), (j2, x2, d2) in zip(exact, approx):
        assert j == j2 and x == x2
        assert abs(d - d2) <= 0.001 * peak


def test_trend_fit_and_forecast(spark):
    series = trend.daily_series(edge_videos(spark))
    model = trend.fit_trend(series).first()
    assert (model["n"], round(model["b0"], 6), round(model["b1"], 6), round(model["b2"], 6)) == (4, 415, -135, 175)
    fitted = [round(r["fitted_views"], 6) for r in trend.fitted(series).orderBy("x").collect()]
    assert fitted == [415, 455, 845, 1585]
    r2 = trend.r_squared(series).first()["r2"]
    assert math.isclose(r2, 0.994930, abs_tol=1e-6)
    fc = [(r["forecast_date"], round(r["predicted_views"], 6), r["predicted_views_label"]) for r in trend.forecast(series).orderBy("forecast_date").collect()]
    assert fc == [
        (dt.date(2024, 1, 7), 2675, "0.3万"),
        (dt.date(2024, 1, 8), 4115, "0.4万"),
        (dt.date(2024, 1, 9), 5905, "0.6万"),
    ]


def _series(spark, ys, start=dt.date(2024, 1, 1), gap=1):
    data = [(start + dt.timedelta(days=gap * i), int(y)) for i, y in enumerate(ys)]
    daily = spark.createDataFrame(data, "pubdate_day date, view_count long").withColumn("like_count", F.lit(None).cast("long")).withColumn("video_count", F.lit(1).cast("long"))
    return trend.index_series(daily)


@pytest.mark.parametrize(
    "ys, expected",
    [([], []), ([100], [100, 100, 100]), ([100, 200], [400, 700, 1100])],
)
def test_short_series(spark, ys, expected):
    got = [round(r["predicted_views"], 6) for r in trend.forecast(_series(spark, ys)).orderBy("forecast_date").collect()]
    assert got == expected


def test_exact_quadratic_recovered_and_matches_polyfit(spark):
    xs = np.arange(40)
    ys = 3 + 2 * xs + 5 * xs**2
    m = trend.fit_trend(_series(spark, ys, gap=2)).first()
    assert math.isclose(m["b0"], 3, abs_tol=1e-6) and math.isclose(m["b1"], 2, rel_tol=1e-9) and math.isclose(m["b2"], 5, rel_tol=1e-9)
    noisy = ys + (xs * 7919 % 101) * 1000
    m = trend.fit_trend(_series(spark, noisy)).first()
    b2, b1, b0 = np.polyfit(xs, noisy.astype(float), 2)
    assert math.isclose(m["b0"], b0, rel_tol=1e-9) and math.isclose(m["b1"], b1, rel_tol=1e-9) and math.isclose(m["b2"], b2, rel_tol=1e-9)


def test_flat_series_r2_is_one(spark):
    assert trend.r_squared(_series(spark, [5, 5, 5, 5])).first()["r2"] == 1.0
    assert trend.r_squared(_series(spark, [5])).first()["r2"] is None


def test_future_dates_follow_calendar(spark):
    fut = trend.future_index(_series(spark, [1, 2, 3], gap=3)).orderBy("step").collect()
    assert [(r["forecast_date"], r["x"]) for r in fut] == [
        (dt.date(2024, 1, 8), 3),
        (dt.date(2024, 1, 9), 4),
        (dt.date(2024, 1, 10), 5),
    ]


@pytest.mark.parametrize(
    "count, label",
    [(12500, "1.2万"), (3500, "0.3万"), (12345600, "1234.6万"), (-400, "-0.0万"), (0, "0.0万"), (None, None)],
)
def test_wan_label(spark, count, label):
    df = spark.createDataFrame([(count,)], "v long")
    assert df.select(wan_label(F.col("v"))).first()[0] == label


def test_one_decimal_matches_python_formatting(spark):
    values = [i / 40 for i in range(-400, 400)] + [0.05, 0.15, 0.25, 0.35, 1.25, 2.675, 1e7 + 0.05]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(one_decimal(F.col("v"))).collect()]
    assert got == [f"{v:.1f}" for v in values]


def test_name_collisions_fold_case_and_accents(spark):
    cats = spark.createDataFrame(
        [(1, "Music"), (2, "music"), (3, "músic"), (4, "food"), (5, "Tech "), (6, "tech"), (7, "Straße"), (8, "STRASSE")],
        "tid int, tname string",
    )
    got = {r["name"]: (tuple(r["names"]), tuple(r["tids"])) for r in quality.duplicate_names(cats).collect()}
    assert got == {
        "Music": (("Music", "music", "músic"), (1, 2, 3)),
        "STRASSE": (("STRASSE", "Straße"), (7, 8)),
    }


def test_schema_rules(spark):
    long_title = "t" * 256
    v = video_frame(
        spark,
        ["aid", "bvid", "title", "description"],
        [(1, "BV1", "ok", "x"), (None, "B" * 21, long_title, "é" * 40000), (3, None, "🎬" * 255, None)],
    )
    bad = {r["aid"]: list(r["reasons"]) for r in quality.schema_violations(v).collect()}
    assert bad == {None: ["aid_missing", "bvid_too_long", "title_too_long", "description_too_long"]}
    assert quality.schema_valid_rows(v).count() == 2
    counts = {r["reason"]: r["row_count"] for r in quality.violation_counts(v).collect()}
    assert counts == {"aid_missing": 1, "bvid_too_long": 1, "title_too_long": 1, "description_too_long": 1}


def test_exact_duplicates_need_every_column(spark):
    v = video_frame(
        spark,
        ["aid", "title", "view_count"],
        [(1, "a", 5), (1, "a", 5), (1, "a", 6), (2, None, None), (2, None, None), (3, "A", 1), (3, "a", 1)],
    )
    got = sorted((r["aid"], r["copies"]) for r in quality.exact_duplicates(v).collect())
    assert got == [(1, 2), (2, 2)]


def test_trend_fit_matches_mllib_normal_equations(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    series = trend.daily_series(read_videos(spark, data_dir("sf0.001")))
    features = VectorAssembler(inputCols=["f1", "f2"], outputCol="features").transform(
        trend.poly_features(series).join(series.select("pubdate_day", "view_count"), "pubdate_day")
    )
    lr = LinearRegression(featuresCol="features", labelCol="view_count", solver="normal", regParam=0.0)
    fit = lr.fit(features)
    ours = trend.fit_trend(series).first()
    assert math.isclose(ours["b0"], fit.intercept, rel_tol=1e-6)
    assert math.isclose(ours["b1"], fit.coefficients[0], rel_tol=1e-6)
    assert math.isclose(ours["b2"], fit.coefficients[1], rel_tol=1e-6)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=100000), min_size=1, max_size=60))
def test_histogram_property(spark, durations):
    v = video_frame(spark, ["aid", "duration"], [(i, d) for i, d in enumerate(durations)])
    got = [c for _, c in rows(distribution.histogram(v), "bin", "video_count")]
    minutes = np.array(durations) / 60
    if minutes.min() == minutes.max():
        expected, _ = np.histogram(minutes, bins=20, range=(minutes.min() - 0.5, minutes.max() + 0.5))
    else:
        expected, _ = np.histogram(minutes, bins=20)
    assert got == list(expected) and sum(got) == len(durations)


def test_results_do_not_depend_on_partitioning(spark):
    v = read_videos(spark, data_dir("odd"))
    for build in (summary.category_share, summary.daily_stats, distribution.histogram):
        one = sorted(map(tuple, build(v.coalesce(1)).collect()), key=repr)
        many = sorted(map(tuple, build(v.repartition(13)).collect()), key=repr)
        assert len(one) == len(many)
        for a, b in zip(one, many):
            for x, y in zip(a, b):
                assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12))


def test_time_conversions_of_extreme_epochs(spark):
    from clipstat.functions import publish_time

    big = 2**62
    df = spark.createDataFrame([(0,), (-(10**10),), (10**11,), (big,), (None,)], "p long")
    got = df.select(
        F.unix_seconds(publish_time(F.col("p"))).alias("s"), publish_day(F.col("p")).alias("d")
    ).collect()
    assert [r["s"] for r in got] == [0, -(10**10), 10**11, None, None]
    assert got[0]["d"] == dt.date(1970, 1, 1) and got[3]["d"] is None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_summarised_top_equals_exact_ranking(spark, folder):
    v = read_videos(spark, data_dir(folder))
    exact = [(r["owner_name"], r["total_views"], r["rank"]) for r in summary.top_creators(v).orderBy("rank").collect()]
    # A summary of few names cuts a lot; the result must stay exact.
    for held in (approx.HELD, 20, 3):
        got = [tuple(r) for r in summarised_top(v, held=held).orderBy("rank").collect()]
        assert got == exact


def test_summarised_top_with_few_names_and_null_totals(spark):
    v = video_frame(
        spark,
        ["aid", "owner_name", "view_count"],
        [(1, "a", 5), (2, None, 7), (3, "b", None), (4, "a", 1)],
    )
    got = [tuple(r) for r in summarised_top(v).orderBy("rank").collect()]
    assert got == [(None, 7, 1), ("a", 6, 2), ("b", None, 3)]
    assert summarised_top(v.limit(0)).count() == 0


def test_negative_views_lower_a_total(spark):
    made = [(1, f"n{i}", 1000 - i) for i in range(40)] + [(2, "n0", -990)]
    v = video_frame(spark, ["aid", "owner_name", "view_count"], made)
    got = [tuple(r) for r in summarised_top(v, k=3).orderBy("rank").collect()]
    assert got == [("n1", 999, 1), ("n2", 998, 2), ("n3", 997, 3)]


def test_summaries_stay_small_with_very_many_names(spark):
    ids = F.col("id")
    name = F.when(ids % 4 == 0, F.concat(F.lit("known"), ids % 48)).otherwise(F.concat(F.lit("n"), ids))
    v = spark.range(0, 1_000_000, 1, 4).select(name.alias("owner_name"), (ids % 7 + 1).alias("view_count"))
    held = 500
    assert approx.summaries(v, "owner_name", "view_count", held).count() <= 4 * (2 * held + 1)  # of 750,012 names
    assert 10 <= approx.candidates(v, "owner_name", "view_count", 10, held).count() <= 4 * held
    exact = v.groupBy("owner_name").agg(F.sum("view_count").alias("t")).orderBy(F.desc("t"), "owner_name").limit(10).collect()
    got = summarised_top(v, held=held).orderBy("rank").collect()
    assert [(r.owner_name, r.approx_total_views) for r in got] == [tuple(r) for r in exact]


def test_video_name_collisions_count_rows(spark):
    v = video_frame(
        spark,
        ["aid", "tname"],
        [(1, "Anime Talk"), (2, "anime talk"), (3, "Animé Talk"), (4, "Anime Talk"), (5, "Anime Talk "), (6, None), (7, "Tech"), (8, "Ｔｅｃｈ")],
    )
    got = {r["name"]: (tuple(r["names"]), r["row_count"]) for r in quality.colliding_video_names(v).collect()}
    assert got == {"Anime Talk": (("Anime Talk", "Animé Talk", "anime talk"), 4)}


def test_publish_day_of_far_years(spark):
    days = spark.createDataFrame([(10**13,), (-(10**13),), (10**15,)], "s long").select(publish_day(F.col("s")).cast("string").alias("d"))
    assert [r.d for r in days.collect()] == ["+318857-05-20", "-314918-08-13", None]


def test_out_of_range_integers_are_reported_before_any_cast(spark, scratch):
    stored = edge_videos(spark).withColumn("like_count", F.when(F.col("aid") == 1, 3_000_000_000).otherwise(1).cast("long"))
    stored.write.parquet(f"{scratch}/weekly_videos.parquet")
    broken = stored.where("aid = 1").count()
    assert broken > 0
    counts = {r.reason: r.row_count for r in jobs.violation_counts(spark, scratch).collect()}
    assert counts["like_count_out_of_range"] == broken
    valid = jobs.schema_valid_rows(spark, scratch)
    assert dict(valid.dtypes)["like_count"] == "int"
    assert valid.where("aid = 1").count() == 0
    assert valid.count() + jobs.schema_violations(spark, scratch).count() == stored.count()


def test_a_missing_column_is_an_error(spark, scratch):
    edge_videos(spark).drop("view_count").write.parquet(f"{scratch}/weekly_videos.parquet")
    with pytest.raises(ValueError, match="view_count"):
        read_videos(spark, scratch)


def test_summarised_top_keeps_names_with_negative_totals(spark):
    df = spark.createDataFrame([("a", 7), ("b", -5), ("b", -1), ("c", None)], "owner_name string, view_count long")
    found = [tuple(r) for r in summarised_top(df).collect()]
    assert found == [("a", 7, 1), ("b", -6, 2), ("c", None, 3)]
    many = spark.createDataFrame([(f"n{i}", i - 20) for i in range(40)], "owner_name string, view_count long")
    assert [r.owner_name for r in summarised_top(many, k=30, held=16).collect()] == [f"n{i}" for i in range(39, 9, -1)]
