"""Components of links: within one block in memory, across blocks with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm.workspace import Workspace


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots (the smallest place of each component) after linking ``a[i]`` with ``b[i]``."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def components(space: Workspace, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (two long columns ``a`` and ``b``).

    Nodes share a root exactly if links connect them.  Every round lets each
    node join its neighbour with the lowest hash and then contracts the links,
    so their number falls by a constant factor and long chains take few
    rounds.  Links and roots stay in written tables; only whether any link is
    left comes to the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    live = space.save(both.where("a is not null and b is not null").distinct())
    found = None
    while found is None or not live.isEmpty():
        lowest = F.min(F.struct(F.xxhash64("b").alias("h"), "b"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        parents = space.save(
            live.groupBy("a").agg(lowest.alias("m")).select(F.col("a").alias("node"), F.least("m", own)["b"].alias("up"))
        )
        before = found
        if found is None:
            found = parents.withColumnRenamed("up", "root")
        else:
            moved = parents.withColumnRenamed("node", "root")
            found = found.join(moved, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
            found = space.save(found)
        first = parents.select(F.col("node").alias("a"), F.col("up").alias("c"))
        second = parents.select(F.col("node").alias("b"), F.col("up").alias("d"))
        old, live = live, space.save(
            live.join(first, "a").join(second, "b").where("c != d")
            .select(F.col("c").alias("a"), F.col("d").alias("b")).distinct()
        )
        space.drop(old, *([before] if before is not None else []))
    return found
