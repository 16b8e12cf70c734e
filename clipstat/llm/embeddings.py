"""Near-duplicate vectors by an exact metric range join.

Unit vectors with a cosine of at least the threshold lie within a fixed
distance.  Pivots split each label's vectors into cells; a vector also visits
every cell whose border is within that distance (the triangle inequality
leaves no other place for a partner), and then each cell finds its links alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.llm.grouped import group_starts, whole_groups
from clipstat.llm.links import components, join_roots
from clipstat.llm.workspace import Workspace

THRESHOLD = 0.98
CELL = 4096  # vectors of one side that a task compares at once
PIVOTS = 64  # at most, for each label


def _units(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    table = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _is_pivot(vector: str, of: str) -> Column:
    """Draws about one pivot for each ``CELL`` of a label's ``of`` vectors, ``PIVOTS`` at most."""
    wanted = F.least(F.lit(PIVOTS), F.ceil(F.col(of) / CELL))
    return F.pmod(F.xxhash64(vector), F.lit(1 << 40)) / F.lit(float(1 << 40)) < wanted / F.col(of)


def linked_vectors(
    vectors: DataFrame, number: str = "vec_id", embedding: str = "embedding", label: str = "label",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``number``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their labels are equal, their vectors equally long and the
    cosine reaches ``threshold``.  Null labels, null, empty and zero vectors
    and vectors with null or non-finite parts link with nothing: such a row is
    its own component.  Equal vectors are compared once and counted in full.
    ``component_id`` is the smallest id that links reach, null only where
    every id there is null; ``kept`` marks the row with that id.
    """
    space = Workspace(vectors.sparkSession, "vectors")
    sound = F.expr(
        f"`{label}` is not null and `{embedding}` is not null and size(`{embedding}`) > 0 "
        f"and forall(`{embedding}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        f"and exists(`{embedding}`, x -> x != 0)"
    )
    kind = F.xxhash64(F.col(label), F.size(embedding))
    rows = vectors.select(
        F.col(number).alias("number"), F.when(sound, F.xxhash64(kind, F.col(embedding))).alias("v"),
        kind.alias("kind"), F.col(embedding).alias("x"),
    )
    points = space.save(
        rows.where("v is not null").groupBy("v", "kind")
        .agg(F.count("*").alias("n"), F.min("number").alias("number"), F.any_value("x").alias("x"))
    )
    # A label that fits one cell needs no pivot, so their number is bounded by the vectors, not the labels.
    share = points.groupBy("kind").agg(F.count("*").alias("of")).where(F.col("of") > CELL)
    drawn = points.join(share, "kind").where(_is_pivot("v", "of"))
    pivots: dict[int, np.ndarray] = {}
    for row in drawn.select("kind", "x").collect():  # about one for each CELL vectors, and PIVOTS for a label, at most
        unit = np.array(row["x"], float)[None]
        pivots[row["kind"]] = np.vstack([*([pivots[row["kind"]]] if row["kind"] in pivots else []), unit / np.linalg.norm(unit)])
    reach = np.sqrt(2 - 2 * threshold) + 1e-9

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            owner, cell, home = [], [], []
            for k in np.unique(kinds):
                at = np.flatnonzero(kinds == k)
                if k not in pivots:
                    owner, cell, home = [*owner, at], [*cell, np.zeros(len(at), int)], [*home, np.ones(len(at), bool)]
                    continue
                centres = pivots[k]
                far = np.maximum(0, 2 - 2 * _units(batch.column("x").take(pa.array(at)), len(at)) @ centres.T)
                nearest = far.argmin(1)
                between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[nearest]
                border = far - far[np.arange(len(at)), nearest][:, None]
                row, place = np.nonzero(border <= 2 * reach * between + 1e-9)
                owner, cell, home = [*owner, at[row]], [*cell, place], [*home, place == nearest[row]]
            if owner:
                part = batch.take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("v", "kind", "n", "x")]
                    + [pa.array(np.concatenate(cell).astype(np.int64)), pa.array(np.concatenate(home))],
                    names=["v", "kind", "n", "x", "cell", "home"],
                )

    schema = points.select("v", "kind", "n", "x", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("home")).schema
    visits = space.save(points.select("v", "kind", "n", "x").mapInArrow(visit, schema))
    sizes = space.save(
        visits.groupBy("kind", "cell").agg(
            F.ceil(F.count_if("home") / CELL).alias("rows"), F.ceil(F.count("*") / CELL).alias("columns")
        )
    )
    cut = visits.join(sizes, ["kind", "cell"]).where("rows > 0")
    left = cut.where("home").select(
        "*", F.expr("pmod(xxhash64(v), rows)").alias("i"), F.explode(F.expr("sequence(0L, columns - 1)")).alias("j"), F.lit(True).alias("left")
    )
    right = cut.select(
        "*", F.explode(F.expr("sequence(0L, rows - 1)")).alias("i"), F.expr("pmod(xxhash64(v), columns)").alias("j"), F.lit(False).alias("left")
    )
    tasks = left.unionByName(right).select(F.xxhash64("kind", "cell", "i", "j").alias("task"), "left", "v", "n", "x")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            starts = group_starts(table.column("task").to_numpy())
            for first, last in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(first, last - first)
                side, v, n = (part.column(c).to_numpy() for c in ("left", "v", "n"))
                units = _units(part.column("x"), len(v))
                a, b = np.flatnonzero(side), np.flatnonzero(~side)
                near = (units[a] @ units[b].T >= threshold) & (v[a][:, None] != v[b])
                nodes, place = np.unique(v, return_inverse=True)
                i, j = np.nonzero(near)
                root = join_roots(np.arange(len(nodes)), place[a[i]], place[b[j]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v[a]), pa.array(near @ n[b]), pa.array(nodes[root[place[a]]])], names=["a", "links", "b"]
                )

    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, links long, b long")
    found = space.save(found)
    roots = components(space, found.where("a != b"))
    others = found.groupBy(F.col("a").alias("v")).agg(F.sum("links").alias("others"))
    placed = points.select("v", "n", "number").join(others, "v", "left").join(roots.withColumnRenamed("node", "v"), "v", "left")
    placed = space.save(placed.withColumn("root", F.coalesce("root", "v")))
    lowest = placed.groupBy("root").agg(F.min("number").alias("component"))
    classes = space.save(
        placed.join(lowest, "root").select("v", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component")
    )
    component = F.when(F.col("n_links").isNull(), F.col("number")).otherwise(F.col("component"))
    return rows.drop("x").join(classes, "v", "left").select(
        F.col("number").alias(number), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("number").eqNullSafe(component).alias("kept"),
    )
