"""Shuffled output shards: a two-pass external shuffle over keyed shards.

Pass one scatters the records by seeded hashes into buckets of bounded size
within their shard; pass two shuffles every bucket in memory (Fisher-Yates)
and numbers its records.  The shard of a record depends on its key and the
number of shards alone (rendezvous hashing), so that one more shard takes
records only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clipstat.llm.grouped import group_starts, whole_groups
from clipstat.llm.workspace import Workspace

BUCKET_BYTES = 64 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to ``shards - 1`` whose hash with the key is the highest."""
    bids = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(s)), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*bids))["shard"]


def shuffled_shards(
    records: DataFrame,
    key: str,
    size: str | Column,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All records with ``shard`` (int) and ``slot`` (long), the place in the shuffled shard.

    ``size`` is a column with each record's bytes, or its name.  Slots run from 0
    without gaps in every shard, and a rerun gives every record the same slot.
    Every shard has as many buckets as its bytes need.
    Records with a null key share one shard but are spread over its buckets by
    their other columns; only fully equal records are interchangeable.  An
    empty input gives an empty result.  Existing columns named ``shard`` or
    ``slot`` are replaced, all others are kept whatever their names.
    """
    spark = records.sparkSession
    space = Workspace(spark, "shards")
    records = records.withColumn("slot", F.col(size) if isinstance(size, str) else size)
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    shard = shard_of(F.col(f"`{key}`"), shards, seed).alias("shard")
    held = dict(records.groupBy(shard).agg(F.sum(F.col("slot").cast("double"))).collect())  # a row for each shard
    buckets = [int((held.get(s) or 0) // bucket_bytes) + 1 for s in range(shards)]
    first = [sum(buckets[:s]) for s in range(shards)]
    own = lambda numbers: F.array(*(F.lit(n).cast("long") for n in numbers))[F.col("shard")]
    placed = (
        records.select(
            F.struct(*(F.col(f"`{c}`") for c in columns)).alias("record"), shard,
            F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in columns)).alias("content"),
        )
        .withColumn("cell", own(first) + F.pmod("content", own(buckets)))
    )
    counts = space.save(placed.groupBy("shard", "cell").count())
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            starts = group_starts(cells)
            order, place = np.empty(len(cells), np.int64), np.empty(len(cells), np.int64)
            for begin, end in zip(starts[:-1], starts[1:], strict=True):
                draw = np.random.default_rng([seed, int(cells[begin])])
                order[begin:end] = begin + draw.permutation(end - begin)
                place[begin:end] = np.arange(end - begin)
            yield from table.take(order).append_column("place", pa.array(place)).to_batches()

    schema = StructType([*placed.schema.fields, StructField("place", LongType())])
    mixed = placed.repartition(sum(buckets), "cell").sortWithinPartitions("cell", "content").mapInArrow(shuffle, schema)
    return mixed.join(offsets, "cell").select("record.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))
