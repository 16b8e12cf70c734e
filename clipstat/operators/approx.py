"""Top creators by views for very many creators, from a mergeable summary.

An exact ``groupBy(name).sum`` shuffles a partial row for each distinct name
and task; with very many creators that is most of the table.  Here:

1. Each task keeps the ``held`` names with the most views it has seen.  When it
   has twice as many, it lowers all totals by the largest one it drops
   (the weighted Misra-Gries summary), so a held total is short of the true one
   by at most the sum of these cuts, and so is 0 for a dropped name.
   Summaries add up, and so do their errors.
2. The ``k``-th largest total of the added summaries is a lower bound of the true
   ``k``-th largest.  Names that can't reach it are out; what is left has a
   proven size.
3. A second scan adds up these candidates exactly.

Only the summaries and the candidates' totals are shuffled.  The bounds hold for any
data, but where views are spread so evenly that they exclude too few names, and
where there are fewer than ``k`` names, the exact ranking answers instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HELD = 1 << 13  # names in a task's summary
_CANDIDATES = 4  # times as many names may be added up in the second scan


def summaries(df: DataFrame, key: str, value: str, held: int = HELD) -> DataFrame:
    """Each task's summary: rows of ``name`` and ``total``, and one row of bounds.

    That row has ``error`` (by how much totals may be short), ``weight`` (all
    positive values) and ``negative`` (all negative ones, which totals leave out);
    they are null in the others.  Null values count as 0.
    """

    def added(rows: pa.Table) -> pa.Table:
        return rows.group_by("name").aggregate([("total", "sum")]).select(["name", "total_sum"]).rename_columns(["name", "total"])

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, error, weight, negative = None, 0, 0, 0
        for batch in batches:
            values = batch.column(1).fill_null(0).to_numpy()
            positive = np.maximum(values, 0)
            weight, negative = weight + int(positive.sum()), negative - int(np.minimum(values, 0).sum())
            own = added(pa.table({"name": batch.column(0), "total": positive}))
            kept = own if kept is None else added(pa.concat_tables([kept, own]))
            if len(kept) > 2 * held:
                totals = kept.column("total").to_numpy()
                cut = int(np.partition(totals, len(totals) - held - 1)[len(totals) - held - 1])
                error += cut
                kept = kept.set_column(1, "total", pa.array(totals - cut)).filter(pa.array(totals > cut))
        if kept is not None:
            none = pa.nulls(len(kept), pa.int64())
            rows = pa.table({"name": kept.column("name"), "total": kept.column("total"), "error": none, "weight": none, "negative": none})
            bounds = {"name": pa.nulls(1, rows.schema.field("name").type), "total": pa.nulls(1, pa.int64())}
            bounds |= {n: pa.array([x], pa.int64()) for n, x in (("error", error), ("weight", weight), ("negative", negative))}
            yield from pa.concat_tables([rows, pa.table(bounds)]).combine_chunks().to_batches()

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("name"), F.col(value).cast("bigint").alias("value")).mapInArrow(
        summary, f"name {kind}, total long, error long, weight long, negative long"
    )


def candidates(df: DataFrame, key: str, value: str, k: int, held: int = HELD) -> DataFrame | None:
    """At most ``4 * held`` names (``name``) among which the ``k`` largest totals are; None if no such set is known."""
    parts = summaries(df, key, value, held).persist()
    try:
        error, weight, negative = parts.agg(F.sum("error"), F.sum("weight"), F.sum("negative")).first()
        totals = parts.where("error IS NULL").groupBy("name").agg(F.sum("total").alias("total"))
        best = totals.orderBy(F.desc("total")).limit(k).collect()
        least = best[-1]["total"] - negative - error if len(best) == k else 0
        # Candidates hold at least ``least`` of ``weight`` each, which bounds their number.
        if least <= 0 or least * _CANDIDATES * held < weight:
            return None
        names = totals.where(F.col("total") >= least).select("name").collect()
    finally:
        parts.unpersist()
    return df.sparkSession.createDataFrame(names, parts.select("name").schema)


def summarised_top(
    df: DataFrame, key: str = "owner_name", value: str = "view_count", k: int = 10, held: int = HELD
) -> DataFrame:
    """``(key, approx_total_views, rank)`` of the ``k`` names with most views.

    The totals are exact.  Null names are a name of their own; a name whose
    values are all null has a null total, ranked last; ties go by name.
    """
    rows = df.select(F.col(key).alias("name"), F.col(value).cast("bigint").alias("value"))
    named = candidates(df, key, value, k, held)
    if named is not None:
        named = named.withColumnRenamed("name", "candidate")
        rows = rows.join(F.broadcast(named), F.col("name").eqNullSafe(F.col("candidate")), "left_semi")
    totals = rows.groupBy("name").agg(F.sum("value").cast("bigint").alias("approx_total_views"))
    order = [F.desc_nulls_last("approx_total_views"), F.asc_nulls_last("name")]
    return totals.orderBy(*order).limit(k).select(
        F.col("name").alias(key), "approx_total_views", F.row_number().over(Window.orderBy(*order)).alias("rank")
    )
