"""A stored table with a primary key that loads are merged into.

The rows lie in buckets by a hash of their key.  A load rewrites only the
buckets in which it replaces or adds a row; all others keep their files.  Each
bucket has two places that take turns, so readers of the current one are never
disturbed.  A load counts from the moment its line is in the ledger: that one
line names the loads it covers and where every bucket now lies.  A run that
stops before it leaves the table as it was, and a load on record is never
merged again.  One run may write at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.session import run_id

BUCKETS = 16
ORDER = "row_order"  # a struct: of the rows of a key the one with the largest stays
_BUCKET, _PLACE = "bucket", "place"
_LEDGER = "version long, run string, loads array<string>, places array<int>"


class KeyedTable:
    """The table in ``folder``, one row for each value of the column ``key``.

    ``schema`` has the rows' columns, ``order`` the type of ``row_order``.
    ``buckets`` counts for a new table only; choose it so that a bucket of the
    grown table suits one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: T.StructType, key: str, order: str, buckets: int = BUCKETS
    ) -> None:
        self.spark, self.folder, self.schema, self.key = spark, folder, schema, key
        self.order = T.StructField(ORDER, T.StructType.fromDDL(order))
        self.buckets = buckets

    def _ledger(self) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.folder}/ledger", "json", T.StructType.fromDDL(_LEDGER))

    def _places(self) -> tuple[int, list[int]]:
        """The version, and which of its two places each bucket is in (-1: still empty)."""
        last = self._ledger().orderBy(F.desc("version")).select("version", "places").first()
        return tuple(last) if last else (0, [-1] * self.buckets)

    def committed(self) -> DataFrame:
        """The runs (``run``) and loads (``load``) that the table holds."""
        return self._ledger().select("run", F.explode("loads").alias("load"))

    def lacking(self, loads: DataFrame) -> DataFrame:
        """Those of the names in ``loads.load`` that are not in the table yet."""
        return loads.select("load").distinct().join(self.committed(), "load", "left_anti")

    def rows(self) -> DataFrame:
        """The current row of every key."""
        return self._held(self._places()[1]).select(*self.schema.names)

    def _held(self, places: list[int]) -> DataFrame:
        kept = T.StructType([*self.schema.fields, self.order])
        places_of = [T.StructField(_PLACE, T.IntegerType()), T.StructField(_BUCKET, T.IntegerType())]
        stored = _read_or_empty(self.spark, f"{self.folder}/rows", "parquet", T.StructType(kept.fields + places_of))
        return stored.where(F.array(*map(F.lit, places))[F.col(_BUCKET)] == F.col(_PLACE))

    def merge(self, rows: DataFrame, loads: DataFrame, run: str | None = None) -> None:
        """Merge ``rows`` (with ``row_order``) and put the names in ``loads.load`` on record.

        A row replaces the current one of its key if its order is larger, so
        equal and older rows change nothing.  Rows with a null key are left out.
        """
        run = run or run_id()
        version, places = self._places()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(places))).cast("int")
        newest = F.row_number().over(Window.partitionBy(self.key).orderBy(F.desc(ORDER)))
        load = (
            rows.where(F.col(self.key).isNotNull()).select(*self.schema.names, ORDER)
            .withColumn("newest", newest).where("newest = 1").drop("newest").withColumn(_BUCKET, bucket)
        )
        held = self._held(places)
        known = held.select(self.key, F.col(ORDER).alias("known"))
        load = load.join(known, self.key, "left").where(F.col("known").isNull() | (F.col(ORDER) > F.col("known"))).drop("known")
        staged = f"{self.folder}/staged/{run}"
        load.write.parquet(staged)
        winning = self.spark.read.schema(load.schema).parquet(staged)
        touched = [r[0] for r in winning.select(_BUCKET).distinct().collect()]  # at most one for each bucket
        if touched:
            places = [1 - max(p, 0) if b in touched else p for b, p in enumerate(places)]
            stay = held.where(F.col(_BUCKET).isin(touched)).drop(_PLACE).join(winning.select(self.key), self.key, "left_anti")
            merged = stay.unionByName(winning).withColumn(_PLACE, F.array(*map(F.lit, places))[F.col(_BUCKET)])
            (
                merged.repartition(_BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(_PLACE, _BUCKET).parquet(f"{self.folder}/rows")
            )
        line = loads.agg(F.sort_array(F.collect_set("load")).alias("loads")).select(
            F.lit(version + 1).cast("long").alias("version"), F.lit(run).alias("run"), "loads",
            F.array(*map(F.lit, places)).alias("places"),
        )
        line.coalesce(1).write.mode("append").json(f"{self.folder}/ledger")
        remove_own(self.spark, staged)


def order_by(columns: list[str], schema: T.StructType) -> Column:
    """``row_order`` by these columns, nulls lowest; rows equal in them by a digest of the others."""
    others = [F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in schema.names if c not in columns]
    return F.struct(*columns, F.md5(F.concat_ws("|", *others)).alias("digest")).alias(ORDER)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run has made itself."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def _read_or_empty(spark: SparkSession, folder: str, fmt: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).format(fmt).load(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
