"""Building blocks of the continuous jobs.

Sources are file streams (new Parquet files in a folder).  Results are kept
as a log of per-batch outputs, ``<folder>/slot=<n>/``: each micro-batch
overwrites its own folder, so a batch replayed after a restart from the
checkpoint replaces its earlier attempt instead of adding to it.  The current table is read from the log by keeping, per key, the row
of the latest batch (merge on read); since every logged row of an
aggregation holds the group's full running value, the latest one is the
current value.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.session import job_folder

BATCH_COLUMN = "batch_id"
SLOT_COLUMN = "slot"


def stream_files(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, or one file).

    A single file is streamed through its folder with a name filter, since
    file streams watch folders.  The store that holds the path says which of
    the two it is.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(place).isFile():
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output and checkpoint place of ``job`` reading ``source``.

    Keyed by the source path alone, so running the job again on the same
    source, in a later session or with a later release, resumes its
    checkpoint, while another source has its own state.
    """
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return job_folder(spark, "streams", job, key)


def write_batch(df: DataFrame, folder: str, batch_id: int, slots: int | None = None) -> None:
    """Write one micro-batch's output to its own folder, replacing a replay.

    With ``slots``, batches take turns in that many folders, so a batch also
    replaces the one ``slots`` batches before it.
    """
    slot = batch_id % slots if slots else batch_id
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").parquet(f"{folder}/{SLOT_COLUMN}={slot}")


def read_log(
    spark: SparkSession, folder: str, schema: T.StructType, slot: int | None = None
) -> DataFrame:
    """Every logged row (of one slot) with its ``batch_id``; empty before the first batch."""
    kept = T.StructType([f for f in schema.fields] + [T.StructField(BATCH_COLUMN, T.LongType())])
    full = T.StructType(kept.fields + [T.StructField(SLOT_COLUMN, T.LongType())])
    try:
        log = spark.read.schema(full).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], kept)
        raise
    if slot is not None:
        log = log.where(F.col(SLOT_COLUMN) == slot)
    return log.drop(SLOT_COLUMN)


def latest_by_key(log: DataFrame, keys: list[str], upto: int | None = None) -> DataFrame:
    """Per key, the row of the latest batch (up to batch ``upto``)."""
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    packed = F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])
    best = log.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


class KeyedLog:
    """A per-batch log of keyed rows with periodic snapshots.

    ``append`` writes a batch's rows; every ``compact_every`` batches the
    current table is also written, as a snapshot.  ``current`` reads the
    latest snapshot plus the batches after it.  Two snapshots and the batches
    since the older one are kept, which later ones replace, so storage and
    reading stay proportional to the table and the recent batches.
    ``reduce`` turns logged rows (with their ``batch_id``) into the current
    table; it must give the same result for a snapshot plus later batches as
    for all batches.  With ``compact_every`` 0 every batch is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: T.StructType,
        reduce: Callable[[DataFrame], DataFrame],
        compact_every: int = 20,
    ) -> None:
        self.spark = spark
        self.batches = f"{folder}/batches"
        self.snapshots = f"{folder}/snapshots"
        self.schema = schema
        self.reduce = reduce
        self.compact_every = compact_every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        every = self.compact_every
        write_batch(rows, self.batches, batch_id, 2 * every)
        if every and batch_id > 0 and batch_id % every == 0:
            # The snapshot before this one is in the other slot, so that none is read while replaced.
            table = self._table(batch_id - every, batch_id)
            number = batch_id // every % 2
            table.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                f"{self.snapshots}/{SLOT_COLUMN}={number}"
            )

    def current(self, upto: int | None = None) -> DataFrame:
        """The table as of batch ``upto`` (all batches when None)."""
        if not self.compact_every:
            return self._table(0, upto)
        snaps = read_log(self.spark, self.snapshots, self.schema)
        if upto is not None:
            snaps = snaps.where(F.col(BATCH_COLUMN) <= upto)
        return self._table(snaps.agg(F.max(BATCH_COLUMN)).first()[0] or 0, upto)

    def _table(self, snapshot: int, upto: int | None) -> DataFrame:
        """The snapshot of batch ``snapshot`` (0: none) with the batches after it."""
        rows = read_log(self.spark, self.batches, self.schema)
        if upto is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= upto)
        if snapshot:
            slot = snapshot // self.compact_every % 2
            base = read_log(self.spark, self.snapshots, self.schema, slot)
            rows = base.where(F.col(BATCH_COLUMN) == snapshot).unionByName(
                rows.where(F.col(BATCH_COLUMN) > snapshot)
            )
        return self.reduce(rows)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now, batch by batch, then stop.

    The same query runs continuously with a processing-time trigger; this
    form drains the source and returns, which is how scheduled runs and
    tests use it.  Progress and state live in ``checkpoint``.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
