"""Reading a table over JDBC in parallel slices of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstat.schema import VIDEO_SCHEMA
from clipstat.sources.tables import conform


def key_slices(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE predicates that split ``column`` into ``slices`` ranges.

    The ranges cut ``[lower, upper)`` into equal strides; the first slice
    also takes everything below ``lower`` and the NULL keys, the last one
    everything from its start up.  Every row therefore matches exactly one
    predicate, whatever the bounds: they only shape the split.
    """
    slices = max(1, int(slices))
    if upper <= lower or slices == 1:
        return ["1 = 1"]
    stride = max(1, (upper - lower) // slices)
    cuts = [lower + i * stride for i in range(1, slices)]
    cuts = sorted(set(c for c in cuts if lower < c < upper))
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column: str = "aid",
    lower: int | None = None,
    upper: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """The video table read over JDBC, one task per key slice.

    Without bounds, the key's minimum and maximum are fetched first with a
    one-row query.  Without a slice count, the session's default
    parallelism is used.  Credentials come from ``properties``.  The rows
    come back once each, typed as the declared schema.
    """
    properties = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS b", properties=properties
        ).first()
        lower = bounds["lo"] if lower is None else lower
        upper = (bounds["hi"] + 1 if bounds["hi"] is not None else None) if upper is None else upper
    slices = slices or spark.sparkContext.defaultParallelism
    if lower is None or upper is None:
        predicates = ["1 = 1"]
    else:
        predicates = key_slices(column, int(lower), int(upper), slices)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return conform(df, VIDEO_SCHEMA)
