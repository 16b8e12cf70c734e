"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clipstat.session import shared_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Workspace:
    """A fresh folder for one run's intermediate tables.

    ``save`` cuts the lineage: a lost executor costs at most the tasks since
    the last saved table.  The shuffle files behind a saved table are released
    as soon as it is written, so the disk holds one step at a time.  ``drop``
    deletes tables that this workspace wrote and nothing reads any more; any
    other table is left alone.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/clipstat-llm/{purpose}-{uuid.uuid4().hex}"
        self._saved = 0
        self._written: dict[int, str] = {}  # by the table's identity

    def save(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self._saved}"
        self._saved += 1
        with _setting(self.spark, _SHUFFLE_CLEANUP, "true"):
            frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self._written[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            place = self._written.pop(id(table), None)
            if place:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(place)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
