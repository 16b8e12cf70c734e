"""Counts, shares, means and totals by category, day and creator.

Every grouping is a hash aggregation with a partial step before the shuffle,
so a category or creator holding a large part of the rows is combined on the
map side and sends one row per task across the network.  Rankings are taken
after aggregation: over the (few) groups with a window, or with
``orderBy(...).limit(k)``, which Spark plans as a per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.functions import one_decimal, publish_day


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows; 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def has_rows(df: DataFrame) -> bool:
    """Whether the frame holds any row; stops at the first one found."""
    return not df.isEmpty()


def _rank(order: list[Column], by: tuple[str, ...] = ()) -> Column:
    return F.row_number().over((Window.partitionBy(*by) if by else Window).orderBy(*order))


def category_counts(df: DataFrame, key: str = "tname") -> DataFrame:
    """Rows per category, ranked by count descending then name (nulls last)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("video_count"))
    return counts.select(
        key,
        "video_count",
        _rank([F.desc("video_count"), F.asc_nulls_last(key)]).alias("rank"),
    )


def category_share(df: DataFrame, key: str = "tname") -> DataFrame:
    """Each category's percentage of all rows, with a one-decimal label.

    The null category is a group of its own and part of the denominator.
    """
    return shares(df.groupBy(key).agg(F.count(F.lit(1)).alias("video_count")), key)


def shares(counts: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Each ``video_count`` as a percentage of all, or of those with the same ``by``."""
    total = F.sum("video_count").over(Window.partitionBy(*by))
    pct = F.lit(100.0) * F.col("video_count") / total
    return counts.select(*by, key, "video_count", pct.alias("share_pct")).withColumn(
        "share_label", F.concat(one_decimal(F.col("share_pct")), F.lit("%"))
    )


def category_avg_views(df: DataFrame, key: str = "tname") -> DataFrame:
    """Mean of non-null views per category, ranked descending (nulls last)."""
    return ranked_means(df.groupBy(key).agg(F.avg("view_count").alias("avg_view_count")), key)


def ranked_means(means: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Each ``avg_view_count`` with its rank among all, or among those with the same ``by``."""
    order = [F.desc_nulls_last("avg_view_count"), F.asc_nulls_last(key)]
    return means.select(*by, key, "avg_view_count", _rank(order, by).alias("rank"))


def category_summary(df: DataFrame, key: str = "tname") -> DataFrame:
    """Count, share, mean views and view and like totals per category."""
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("video_count"),
        F.avg("view_count").alias("avg_view_count"),
        F.sum("view_count").cast("bigint").alias("total_views"),
        F.sum("like_count").cast("bigint").alias("total_likes"),
    )
    total = F.sum("video_count").over(Window.partitionBy())
    return grouped.select(
        key,
        "video_count",
        (F.lit(100.0) * F.col("video_count") / total).alias("share_pct"),
        "avg_view_count",
        "total_views",
        "total_likes",
    )


def daily_stats(df: DataFrame, zone: int | str = 0) -> DataFrame:
    """Per publish day: summed views and likes, and the number of rows.

    Days are calendar dates in ``zone`` (see ``publish_day``).  A null publish time is
    its own (null) day; sums are null when every value is null.  Views are
    the lifetime views of the videos published that day.
    """
    day = publish_day(F.col("pubdate"), zone).alias("pubdate_day")
    return df.groupBy(day).agg(
        F.sum("view_count").cast("bigint").alias("view_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
        F.count(F.lit(1)).alias("video_count"),
    )


def creator_totals(df: DataFrame, key: str = "owner_name") -> DataFrame:
    """Total views and row count per creator ``key`` (name by default)."""
    return df.groupBy(key).agg(
        F.sum("view_count").cast("bigint").alias("total_views"),
        F.count(F.lit(1)).alias("video_count"),
    )


def top_creators(df: DataFrame, k: int = 10, key: str = "owner_name") -> DataFrame:
    """The ``k`` creators with most views, with their own video counts.

    Ties go to the smaller key; the null key sorts last but may take a
    place.  ``limit`` after ``orderBy`` is planned as a per-task top-k, so
    only ``k`` rows per task reach the final merge; the rank is numbered
    after the limit, over those ``k`` rows.
    """
    order = by_views(key)
    top = creator_totals(df, key).orderBy(*order).limit(k)
    return top.select(key, "total_views", "video_count", _rank(order).alias("rank"))


def by_views(key: str) -> list[Column]:
    """The order of creators: most views first, then the smaller key."""
    return [F.desc_nulls_last("total_views"), F.asc_nulls_last(key)]


# Engagement counters compared with views, per category.
RATE_METRICS = [
    ("like_rate", "like_count"),
    ("reply_rate", "reply_count"),
    ("danmaku_rate", "danmaku_count"),
    ("share_rate", "share_count"),
    ("favorite_rate", "favorite_count"),
    ("coin_rate", "coin_count"),
]


def engagement_rates(df: DataFrame, key: str = "tname") -> DataFrame:
    """Per category: rows, views, and each counter per view.

    A rate is the sum of the counter over the sum of views, both taken over
    the rows where the two are known; it is null when those views sum to
    nothing or to zero.  One aggregation with a partial step.
    """
    aggs = [
        F.count(F.lit(1)).alias("video_count"),
        F.sum("view_count").cast("bigint").alias("total_views"),
    ]
    for rate, col in RATE_METRICS:
        both = F.col("view_count").isNotNull() & F.col(col).isNotNull()
        aggs.append(F.sum(F.when(both, F.col(col))).alias(f"_{rate}_n"))
        aggs.append(F.sum(F.when(both, F.col("view_count"))).alias(f"_{rate}_d"))
    grouped = df.groupBy(key).agg(*aggs)
    return grouped.select(
        key,
        "video_count",
        "total_views",
        *[
            F.when(F.col(f"_{rate}_d") != 0, F.col(f"_{rate}_n") / F.col(f"_{rate}_d")).alias(rate)
            for rate, _ in RATE_METRICS
        ],
    )
