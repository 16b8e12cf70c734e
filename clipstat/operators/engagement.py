"""Views versus engagement: the point sets behind the log-log scatter charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Engagement metrics drawn against views, as (metric name, count column).
ENGAGEMENT_METRICS = [
    ("like", "like_count"),
    ("reply", "reply_count"),
    ("danmaku", "danmaku_count"),
    ("share", "share_count"),
]


def engagement_pairs(df: DataFrame, metric_col: str) -> DataFrame:
    """``(view_count, <metric_col>, tname)`` where both counts are positive.

    Rows with a null or non-positive value in either count drop out; the
    filter involves these two counts only.  Both comparisons reach the
    Parquet scan as pushed filters.
    """
    return df.where((F.col("view_count") > 0) & (F.col(metric_col) > 0)).select(
        "view_count", metric_col, "tname"
    )


def engagement_points(df: DataFrame, metrics=ENGAGEMENT_METRICS) -> DataFrame:
    """All metric pairs as one long table of base-10 log coordinates.

    One scan feeds every metric: each row with positive views is expanded
    into one ``(metric, value)`` entry per metric and entries with a
    non-positive or null value are dropped, so each metric's rows are
    exactly those of ``engagement_pairs`` for it.
    """
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), F.col(col).cast("bigint").alias("value"))
            for name, col in metrics
        ]
    )
    return (
        df.where(F.col("view_count") > 0)
        .select("aid", "tname", "view_count", F.inline(entries))
        .where(F.col("value") > 0)
        .select(
            "aid",
            "tname",
            "metric",
            F.log10("view_count").alias("log_views"),
            F.log10("value").alias("log_value"),
        )
    )


def engagement_correlation(df: DataFrame) -> DataFrame:
    """How closely and steeply each kind of engagement follows views.

    For the points of each metric, over all videos (scope ``all``) and per
    category (scope ``category``, the null name included): Pearson's
    coefficient and the least-squares line of ``log_value`` on ``log_views``.
    Null where they are undefined: without spread in the views, or for the
    coefficient in the values.
    """
    spread_x = F.min("log_views") < F.max("log_views")
    spread_y = F.min("log_value") < F.max("log_value")
    overall = F.grouping("tname") == 1
    line = (F.col("log_value"), F.col("log_views"))
    # Divided here, as corr() fails on a group without spread.
    spread = F.stddev_pop("log_views") * F.stddev_pop("log_value")
    return (
        engagement_points(df)
        .groupingSets([["metric", "tname"], ["metric"]], "metric", "tname")
        .agg(
            F.when(overall, "all").otherwise("category").alias("scope"),
            F.count(F.lit(1)).alias("point_count"),
            F.when(spread_x & spread_y, F.covar_pop(*line) / spread).alias("correlation"),
            F.when(spread_x & ~spread_y, 0.0).when(spread_x, F.regr_slope(*line)).alias("slope"),
            F.when(spread_x & ~spread_y, F.min("log_value")).when(spread_x, F.regr_intercept(*line)).alias("intercept"),
        )
        .select("metric", "scope", "tname", "point_count", "correlation", "slope", "intercept")
    )


def engagement_outliers(df: DataFrame, spreads: float = 3.0, least: float = 1e-6) -> DataFrame:
    """Points that lie far from the line of their metric and category.

    The line is the least-squares fit of ``log_value`` on ``log_views``; the
    spread is the root of the squared residuals over ``n - 2``.  A point counts
    if its residual exceeds both ``spreads`` spreads and ``least``.  Groups of
    fewer than three points, or without spread in the views, have none.  The
    residuals are taken from the line itself rather than from sums of squares,
    which would lose close fits to rounding.  Only lines and spreads, one row
    per metric and category, meet the points in joins.
    """
    points = engagement_points(df)
    group = ["metric", "tname"]
    slope = F.covar_pop("log_views", "log_value") / F.var_pop("log_views")
    lines = (
        points.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("log_views").alias("mid_views"),
            F.avg("log_value").alias("mid_value"),
            F.when(F.min("log_views") < F.max("log_views"), slope).alias("slope"),
        )
        .where("n >= 3 AND slope IS NOT NULL")
    )
    expected = F.col("mid_value") + F.col("slope") * (F.col("log_views") - F.col("mid_views"))
    fitted = _beside(points, lines, group).withColumn("expected", expected)
    fitted = fitted.withColumn("residual", F.col("log_value") - F.col("expected"))
    squares = F.sum(F.col("residual") * F.col("residual"))
    spread = fitted.groupBy(*group).agg(F.sqrt(squares / (F.first("n") - 2)).alias("spread"))
    far = F.abs("residual") > F.greatest(F.col("spread") * spreads, F.lit(least))
    return _beside(fitted, spread, group).where(far).select(
        "aid",
        "tname",
        "metric",
        "log_views",
        "log_value",
        F.pow(F.lit(10.0), F.col("expected")).alias("expected_count"),
        (F.col("residual") / F.col("spread")).alias("score"),
    )


def _beside(points: DataFrame, figures: DataFrame, group: list[str]) -> DataFrame:
    """``points`` with the figures of their group; a null name is a group too."""
    named = figures.select(*[F.col(c).alias(f"{c}_of") for c in group], *[c for c in figures.columns if c not in group])
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in group]
    return points.join(named, same).drop(*[f"{c}_of" for c in group])
