"""Physical plans: filters reach the scan, columns are pruned, rankings are
top-k, and no Python runs in the analysis hot paths."""

from __future__ import annotations

from clipstat.operators import distribution, engagement, summary, trend
from clipstat.sources.tables import read_videos
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_engagement_filters_are_pushed_and_columns_pruned(spark):
    v = read_videos(spark, data_dir("sf0.001"))
    text = plan(engagement.engagement_pairs(v, "like_count"))
    assert "PushedFilters: [IsNotNull(view_count), IsNotNull(like_count), GreaterThan(view_count,0), GreaterThan(like_count,0)]" in text
    assert "ReadSchema: struct<tname:string,view_count:bigint,like_count:int>" in text


def test_summaries_read_only_their_columns(spark):
    v = read_videos(spark, data_dir("sf0.001"))
    text = plan(summary.daily_stats(v))
    assert "ReadSchema: struct<pubdate:bigint,view_count:bigint,like_count:int>" in text
    assert "partial_sum" in text


def test_top_creators_is_a_top_k(spark):
    v = read_videos(spark, data_dir("sf0.001"))
    assert "TakeOrderedAndProject" in plan(summary.top_creators(v))


def test_no_python_in_analysis_plans(spark):
    v = read_videos(spark, data_dir("sf0.001"))
    frames = [
        summary.category_share(v),
        summary.creator_totals(v),
        engagement.engagement_points(v),
        distribution.histogram(v),
        distribution.kde(v),
        trend.forecast(trend.daily_series(v)),
    ]
    for df in frames:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_broadcasts_are_bounded_rows(spark):
    v = read_videos(spark, data_dir("sf0.001"))
    text = plan(distribution.kde(v))
    # Only the one-row statistics and the 200-point grid are broadcast.
    assert "BroadcastNestedLoopJoin" in text
    assert "SortMergeJoin" not in text


def test_duplicates_take_one_narrow_shuffle_and_no_join(spark):
    from clipstat.operators import quality

    v = read_videos(spark, data_dir("sf0.001"))
    text = plan(quality.exact_duplicates(v))
    assert "Join" not in text
    assert text.count("Exchange hashpartitioning") == 1 and "sha2" in text


def test_dump_tuples_are_matched_once_for_all_tables(spark):
    from clipstat.sources import sqldump
    from clipstat.sources.tables import read_dump_lines

    lines = read_dump_lines(spark, data_dir("sf0.001"))
    for frame in (sqldump.parse_tables(lines), sqldump.load_audit(lines), sqldump.dump_rejects(lines)):
        assert plan(frame).count("regexp_extract_all(rest") == 1


def test_approximate_density_groups_rows_once(spark):
    v = read_videos(spark, data_dir("sf0.001"))
    density = distribution.approx_kde(v)
    density.collect()
    final = plan(density).split("Initial Plan")[0]
    # The counts by second are shuffled once and read again from there.
    assert final.count("Exchange hashpartitioning(duration") - final.count("ReusedExchange") <= 1
