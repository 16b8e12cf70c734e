"""Quadratic trend of daily views and a short forecast, as lazy DataFrames.

The series is the daily totals without the null day, numbered by position
``x = 0..n-1`` (calendar gaps collapse).  The least-squares fit of
``y = b0 + b1 x + b2 x^2`` uses the discrete orthogonal polynomials of
``x = 0..n-1``::

    u = x - (n - 1) / 2        q = u^2 - (n^2 - 1) / 12

Over the positions ``sum(u) = sum(q) = sum(u q) = 0``, so the fit needs one
aggregation and no solver::

    c0 = mean(y)   c1 = sum(u y) / sum(u^2)   c2 = sum(q y) / sum(q^2)
    b2 = c2        b1 = c1 - c2 (n - 1)       b0 = c0 - c1 (n - 1) / 2 + c2 (n - 1)(n - 2) / 6

All sums are of centred doubles, which avoids the overflow and bad
conditioning of raw power sums up to ``x^4``.  One or two days have no
unique fit; they get the minimum-norm solution: ``n = 1`` gives
``b0 = y0, b1 = b2 = 0`` and ``n = 2`` gives ``b0 = y0, b1 = b2 = (y1 - y0) / 2``.

The series has one row per observed day, so the windows that number it see
at most a few thousand rows after the distributed daily aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstat.functions import wan_label
from clipstat.operators.summary import daily_stats

HORIZON = 3


def index_series(daily: DataFrame) -> DataFrame:
    """Daily totals in day order with the 0-based position ``x``.

    The null day is dropped; a null view sum becomes 0 so the model can be
    fitted; likes keep their nulls.
    """
    order = Window.orderBy("pubdate_day")
    return daily.where(F.col("pubdate_day").isNotNull()).select(
        "pubdate_day",
        (F.row_number().over(order) - 1).cast("int").alias("x"),
        F.coalesce(F.col("view_count"), F.lit(0)).cast("bigint").alias("view_count"),
        "like_count",
        "video_count",
    )


def daily_series(df: DataFrame, zone: int | str = 0) -> DataFrame:
    """The positional daily series of a video table."""
    return index_series(daily_stats(df, zone))


def poly_features(series: DataFrame) -> DataFrame:
    """Quadratic features ``f0 = 1, f1 = x, f2 = x^2`` of each position."""
    x = F.col("x").cast("double")
    return series.select(
        "pubdate_day", "x", F.lit(1.0).alias("f0"), x.alias("f1"), (x * x).alias("f2")
    )


def fit_trend(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row: n, b0, b1, b2 and helpers (last day, mean, sum of squares).

    No rows for an empty series.  With ``by``, ``series`` holds one series for
    each value of these columns, and the result one row for each.
    """
    n_all = F.count(F.lit(1)).over(Window.partitionBy(*by))
    centred = series.select(
        *by,
        "pubdate_day",
        F.col("x").cast("double").alias("x"),
        F.col("view_count").cast("double").alias("y"),
        n_all.cast("double").alias("nd"),
    )
    u = F.col("x") - (F.col("nd") - 1.0) / 2.0
    q = u * u - (F.col("nd") * F.col("nd") - 1.0) / 12.0
    sums = centred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("pubdate_day").alias("last_day"),
        F.avg("y").alias("c0"),
        F.sum(u * F.col("y")).alias("suy"),
        F.sum(u * u).alias("suu"),
        F.sum(q * F.col("y")).alias("sqy"),
        F.sum(q * q).alias("sqq"),
        F.min(F.when(F.col("x") == 0, F.col("y"))).alias("y0"),
        F.min(F.when(F.col("x") == 1, F.col("y"))).alias("y1"),
    ).where(F.col("n") > 0)
    n = F.col("n").cast("double")
    c1 = F.when(F.col("n") >= 2, F.col("suy") / F.col("suu")).otherwise(F.lit(0.0))
    c2 = F.when(F.col("n") >= 3, F.col("sqy") / F.col("sqq")).otherwise(F.lit(0.0))
    half_step = (F.col("y1") - F.col("y0")) / 2.0
    b2 = (
        F.when(F.col("n") == 1, F.lit(0.0))
        .when(F.col("n") == 2, half_step)
        .otherwise(c2)
    )
    b1 = (
        F.when(F.col("n") == 1, F.lit(0.0))
        .when(F.col("n") == 2, half_step)
        .otherwise(c1 - c2 * (n - 1.0))
    )
    b0 = F.when(F.col("n") <= 2, F.col("y0")).otherwise(
        F.col("c0") - c1 * (n - 1.0) / 2.0 + c2 * (n - 1.0) * (n - 2.0) / 6.0
    )
    return sums.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        b0.alias("b0"),
        b1.alias("b1"),
        b2.alias("b2"),
        "last_day",
        F.col("c0").alias("mean_y"),
    )


def _predict(x: F.Column) -> F.Column:
    xd = x.cast("double")
    return F.col("b0") + F.col("b1") * xd + F.col("b2") * xd * xd


def fitted(series: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """Actual and fitted views for each observed day."""
    model = fit_trend(series) if model is None else model
    return series.crossJoin(F.broadcast(model.select("b0", "b1", "b2"))).select(
        "pubdate_day",
        "x",
        F.col("view_count").alias("actual_views"),
        _predict(F.col("x")).alias("fitted_views"),
    )


def r_squared(series: DataFrame, model: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """In-sample ``1 - SSres / SStot``: null for one day, 1.0 for a flat series."""
    model = fit_trend(series, by) if model is None else model
    model = F.broadcast(model.select(*by, "n", "b0", "b1", "b2", "mean_y"))
    joined = series.join(model, list(by)) if by else series.crossJoin(model)
    y = F.col("view_count").cast("double")
    res = y - _predict(F.col("x"))
    dev = y - F.col("mean_y")
    sums = joined.groupBy(*by, "n").agg(
        F.sum(res * res).alias("ss_res"), F.sum(dev * dev).alias("ss_tot")
    )
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("ss_tot") == 0, F.lit(1.0))
        .otherwise(1.0 - F.col("ss_res") / F.col("ss_tot"))
    )
    return sums.select(*by, "n", r2.alias("r2"))


def future_index(
    series: DataFrame, horizon: int = HORIZON, model: DataFrame | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """The ``horizon`` calendar days after the last observed day.

    Positions continue from ``n - 1``; calendar gaps shift positions, not
    dates.  No rows for an empty series.
    """
    model = fit_trend(series, by) if model is None else model
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return model.select(*by, "n", "last_day", "b0", "b1", "b2", steps).select(
        *by,
        F.col("step").cast("int").alias("step"),
        F.date_add("last_day", F.col("step")).alias("forecast_date"),
        (F.col("n") - 1 + F.col("step")).cast("int").alias("x"),
        "b0",
        "b1",
        "b2",
    )


def forecast(series: DataFrame, horizon: int = HORIZON, by: tuple[str, ...] = ()) -> DataFrame:
    """Predicted views for the next ``horizon`` days, with 万 labels.

    Predictions are not clamped and may be negative.
    """
    future = future_index(series, horizon, by=by)
    predicted = _predict(F.col("x"))
    return future.select(
        *by,
        "forecast_date",
        predicted.alias("predicted_views"),
        wan_label(predicted).alias("predicted_views_label"),
    )


def backtest(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The forecasts that past days would have given, beside the real views.

    Every day from the third on is taken as the last one known: the quadratic
    is fitted to the days up to it and extended by 1 to ``horizon`` days.  One
    row per forecast day that the series holds, matched by date.  The fits
    come from running sums of ``y``, ``x*y`` and ``x*x*y``, which are exact
    decimals, so there is one pass over the days instead of a fit for each.
    """
    so_far = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    x, y = F.col("x").cast("decimal(9,0)"), F.col("view_count").cast("decimal(20,0)")
    sums = series.select(
        "pubdate_day",
        "x",
        F.sum(y).over(so_far).alias("s0"),
        F.sum(x * y).over(so_far).alias("s1"),
        F.sum(x * x * y).over(so_far).alias("s2"),
    ).where("x >= 2")
    # Sums of y times the centred first and second polynomial, over 0..x.
    last = F.col("x").cast("decimal(9,0)")
    first = (2 * F.col("s1") - last * F.col("s0")).cast("double") / 2
    second = (6 * F.col("s2") - 6 * last * F.col("s1") + last * (last - 1) * F.col("s0")).cast("double") / 6
    n = F.col("x").cast("double") + 1
    u = (n - 1) / 2 + F.col("step")
    predicted = (
        F.col("s0").cast("double") / n
        + first / (n * (n * n - 1) / 12) * u
        + second / (n * (n * n - 1) * (n * n - 4) / 180) * (u * u - (n * n - 1) / 12)
    )
    forecasts = sums.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        F.col("pubdate_day").alias("last_day"),
        "step",
        F.date_add("pubdate_day", F.col("step")).alias("forecast_date"),
        predicted.alias("predicted_views"),
    )
    real = series.select(F.col("pubdate_day").alias("forecast_date"), F.col("view_count").alias("actual_views"))
    return forecasts.join(real, "forecast_date").select(
        "last_day", "step", "forecast_date", "predicted_views", "actual_views"
    )
