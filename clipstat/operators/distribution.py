"""Duration histogram and Gaussian density curve, computed on executors.

Both start by counting rows per distinct duration: durations are whole
seconds, so this exact reduction bounds all later work by the number of
distinct lengths rather than the number of rows, and its partial
aggregation absorbs any hot value before the shuffle.  Statistics
(``n``, min, max, standard deviation) are one-row aggregates joined back by
broadcast; the density grid is a 200-row broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions import duration_minutes

HIST_BINS = 20
KDE_GRID = 200


def _minutes_by_value(df: DataFrame, col: str) -> DataFrame:
    """(value, weight): distinct non-null minutes and their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("weight"))
        .select(duration_minutes(F.col(col)).alias("value"), "weight")
    )


def _value_stats(values: DataFrame) -> DataFrame:
    """One row: n, lo, hi (with the constant-column widening) and width."""
    stats = values.agg(
        F.sum("weight").alias("n"),
        F.min("value").alias("raw_lo"),
        F.max("value").alias("raw_hi"),
    ).where(F.col("n") > 0)
    same = F.col("raw_lo") == F.col("raw_hi")
    lo = F.when(same, F.col("raw_lo") - 0.5).otherwise(F.col("raw_lo"))
    hi = F.when(same, F.col("raw_hi") + 0.5).otherwise(F.col("raw_hi"))
    return stats.select("n", lo.alias("lo"), hi.alias("hi"))


def _edge(i: F.Column) -> F.Column:
    """Bin edge ``i * w + lo`` in double arithmetic, as the bins define it."""
    return i.cast("double") * F.col("w") + F.col("lo")


def histogram(
    df: DataFrame, col: str = "duration", bins: int = HIST_BINS
) -> DataFrame:
    """Equal-width bins of ``col / 60`` from min to max, empty bins included.

    Bins are ``[left, right)`` with the last one closed: a value's bin is
    the number of interior edges ``<=`` it.  A first guess from
    ``floor((v - lo) / w)`` is corrected by comparing with the two
    neighbouring edges, computed the same way the edges are, so values
    lying on an edge land exactly where the edge comparison puts them.  A
    constant column uses ``value +- 0.5``.  No rows when there is no value.
    """
    spark: SparkSession = df.sparkSession
    values = _minutes_by_value(df, col)
    stats = _value_stats(values).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    guess = F.least(
        F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(0)),
        F.lit(bins - 1),
    ).cast("int")
    down = (guess > 0) & (F.col("value") < _edge(guess))
    up = (guess < bins - 1) & (F.col("value") >= _edge(guess + 1))
    bin_of = guess - down.cast("int") + up.cast("int")
    counts = (
        values.crossJoin(F.broadcast(stats.select("lo", "w")))
        .groupBy(bin_of.alias("bin"))
        .agg(F.sum("weight").alias("video_count"))
    )
    # ``counts`` holds at most one row per bin.
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(stats.select("lo", "w"))
    )
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            _edge(F.col("bin")).alias("bin_start"),
            _edge(F.col("bin") + 1).alias("bin_end"),
            F.coalesce("video_count", F.lit(0)).cast("bigint").alias("video_count"),
        )
    )


def _kde_stats(df: DataFrame, col: str) -> DataFrame:
    """n, lo, hi, sample standard deviation and Scott's bandwidth."""
    minutes = duration_minutes(F.col(col))
    stats = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(minutes).alias("lo"),
        F.max(minutes).alias("hi"),
        F.stddev_samp(minutes).alias("s"),
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    return stats.withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )


def _grid(spark: SparkSession, stats: DataFrame, points: int) -> DataFrame:
    """``points`` grid positions ``x_j = lo + j * (hi - lo) / (points - 1)``."""
    return (
        spark.range(points)
        .select(F.col("id").cast("int").alias("grid_index"))
        .crossJoin(F.broadcast(stats))
        .withColumn(
            "x",
            F.col("lo")
            + F.col("grid_index").cast("double")
            * (F.col("hi") - F.col("lo"))
            / F.lit(float(points - 1)),
        )
    )


def _density_frame(grid: DataFrame, sums: DataFrame, bins: int) -> DataFrame:
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    density = F.coalesce(F.col("kernel_sum"), F.lit(0.0)) / norm
    # ``sums`` holds at most one row per grid point.
    return grid.join(F.broadcast(sums), "grid_index", "left").select(
        "grid_index",
        "x",
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias(
            "scaled_count"
        ),
    )


def kde(
    df: DataFrame, col: str = "duration", grid: int = KDE_GRID, bins: int = HIST_BINS
) -> DataFrame:
    """Gaussian density of ``col / 60`` on an evenly spaced grid.

    Scott's bandwidth ``h = s * n^(-1/5)``; the grid runs from min to max.
    ``scaled_count`` puts the curve on the count scale of a ``bins``-bin
    histogram.  No rows when ``n < 2`` or the values are all equal.  Work is
    distinct values x grid points, with the grid broadcast.
    """
    spark: SparkSession = df.sparkSession
    stats = _kde_stats(df, col)
    grid_df = _grid(spark, stats, grid)
    values = _minutes_by_value(df, col)
    z = (F.col("x") - F.col("value")) / F.col("h")
    sums = (
        values.crossJoin(F.broadcast(grid_df.select("grid_index", "x", "h")))
        .groupBy("grid_index")
        .agg(F.sum(F.col("weight") * F.exp(-0.5 * z * z)).alias("kernel_sum"))
    )
    return _density_frame(grid_df, sums, bins)


def approx_kde(
    df: DataFrame,
    col: str = "duration",
    grid: int = KDE_GRID,
    bins: int = HIST_BINS,
    per_bandwidth: int = 32,
    cutoff: float = 6.0,
) -> DataFrame:
    """Density curve from bins that are narrow against the bandwidth.

    Rows are grouped once, by their whole seconds; all else works on these
    counts.  Each count is split between the two nearest of the bins,
    ``per_bandwidth`` of which make one bandwidth, and the bins are convolved with the
    kernel: each feeds the grid points within ``cutoff`` bandwidths.
    Splitting linearly errs by at most ``1 / (8 * per_bandwidth ** 2)`` of a
    kernel's height, 0.0002 of it here, and the dropped tails by ``exp(-18)``.
    """
    spark: SparkSession = df.sparkSession
    values = _minutes_by_value(df, col)
    centre = values.agg(
        F.sum("weight").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("mean"),
    )
    apart = F.col("value") - F.col("mean")
    stats = (
        values.crossJoin(F.broadcast(centre)).groupBy("n", "lo", "hi")
        .agg(F.sum(F.col("weight") * apart * apart).alias("squares"))
        .where("n >= 2 AND lo < hi")
        .select("n", "lo", "hi", (F.sqrt(F.col("squares") / (F.col("n") - 1)) * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    )
    step = F.col("h") / per_bandwidth
    place = (F.col("value") - F.col("lo")) / step
    share = place - F.floor(place)
    split = F.array(
        F.struct(F.floor(place).alias("bin"), (F.col("weight") * (1 - share)).alias("weight")),
        F.struct((F.floor(place) + 1).alias("bin"), (F.col("weight") * share).alias("weight")),
    )
    counted = values.crossJoin(F.broadcast(stats)).select(F.inline(split)).groupBy("bin").agg(F.sum("weight").alias("weight"))
    spacing = (F.col("hi") - F.col("lo")) / F.lit(float(grid - 1))
    centre_of = F.col("bin") * step  # from the lowest value
    first = F.greatest(F.ceil((centre_of - cutoff * F.col("h")) / spacing), F.lit(0)).cast("int")
    last = F.least(F.floor((centre_of + cutoff * F.col("h")) / spacing), F.lit(grid - 1)).cast("int")
    z = (F.col("grid_index") * F.col("spacing") - F.col("centre")) / F.col("h")
    sums = (
        counted.crossJoin(F.broadcast(stats)).where(first <= last)
        .select("weight", "h", spacing.alias("spacing"), centre_of.alias("centre"), F.explode(F.sequence(first, last)).alias("grid_index"))
        .groupBy("grid_index").agg(F.sum(F.col("weight") * F.exp(-0.5 * z * z)).alias("kernel_sum"))
    )
    return _density_frame(_grid(spark, stats, grid), sums, bins)
