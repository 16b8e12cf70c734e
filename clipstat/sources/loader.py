"""Writing tables: managed-table replacement, folder tables and file-by-file loads.

All writes replace or add whole units so a run that stops midway can simply
be run again:

* ``replace_table`` and ``write_tables`` overwrite the target, so a second
  run leaves exactly one copy of the input;
* ``load_files`` appends the rows of new source files under a fresh load id
  and then records the files in a ledger.  Readers only see loads the ledger
  names, so a file is in the table whole or not at all, and a restarted run
  skips files already recorded.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.schema import ddl
from clipstat.session import run_id
from clipstat.sources.tables import conform


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    columns: list[tuple[str, T.DataType, str]],
    root: str | None = None,
) -> DataFrame:
    """Replace the contents of the managed table ``name`` with ``df``.

    A missing table is created with the declared types and comments; an
    existing one gets today's comments, and must have the declared columns.
    ``INSERT OVERWRITE`` then replaces its rows, so a second run, or one after
    a stop, leaves the input rows once.  A missing database is created in a
    fresh folder under ``root``: a catalog that ends with its session can't
    take over the folders an earlier session left.  Returns the table read back.
    """
    if "." in name:
        place = f" LOCATION '{root.rstrip('/')}/{run_id()}'" if root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`{place}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(columns)}) USING parquet")
    held = spark.table(name).schema
    if [(f.name, f.dataType) for f in held] != [(n, t) for n, t, _ in columns]:
        raise ValueError(f"table {name} has other columns than declared; drop it first")
    for field, (column, _, comment) in zip(held, columns):
        if field.metadata.get("comment", "") != (comment or ""):
            text = comment.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT '{text}'")
    schema = T.StructType([T.StructField(n, t, True) for n, t, _ in columns])
    conform(df, schema).write.insertInto(name, overwrite=True)
    return spark.table(name)


def write_tables(
    tables: dict[str, DataFrame], folder: str, fmt: str = "parquet", parallel: int = 4
) -> dict[str, str]:
    """Write each frame to ``<folder>/<name>/``, replacing what was there.

    The writes are independent jobs; up to ``parallel`` of them are
    submitted at once so small tables do not leave the cluster idle while
    they wait their turn.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        writer = tables[name].write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    return paths


def read_back_counts(
    spark: SparkSession, paths: dict[str, str], fmt: str = "parquet", schemas=None
) -> DataFrame:
    """One row per written table: ``table_name`` and the rows read back."""
    out = None
    for name, path in paths.items():
        reader = spark.read.format(fmt)
        if fmt == "csv":
            # A quoted value may hold line breaks.
            reader = reader.option("header", "true").option("multiLine", "true")
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        counted = reader.load(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def utc_timestamp(moment: datetime | None = None) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    moment = datetime.now(timezone.utc) if moment is None else moment
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(round(moment.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


LEDGER = "_ledger"
DATA = "data"
SOURCE_COLUMN = "source_file"
LOAD_COLUMN = "load_id"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The ledger: one row per loaded file with the load id holding it."""
    schema = T.StructType(
        [
            T.StructField(SOURCE_COLUMN, T.StringType()),
            T.StructField(LOAD_COLUMN, T.StringType()),
        ]
    )
    try:
        return spark.read.schema(schema).json(f"{target}/{LEDGER}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def committed_rows(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows of the loads named in the ledger, with their source file.

    The join is on the folder's partition column, so loads missing from the
    ledger (left by a run that stopped) are pruned before they are read.
    """
    ledger = loaded_files(spark, target)
    full = T.StructType(
        list(schema.fields)
        + [T.StructField(SOURCE_COLUMN, T.StringType()), T.StructField(LOAD_COLUMN, T.StringType())]
    )
    try:
        data = spark.read.schema(full).parquet(f"{target}/{DATA}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], full)
        raise
    return data.join(ledger, [SOURCE_COLUMN, LOAD_COLUMN], "left_semi")


def load_files(
    spark: SparkSession, source: DataFrame, target: str, rows_of: Callable[[DataFrame], DataFrame]
) -> None:
    """Append the rows of every file of ``source`` that ``target`` lacks.

    ``source`` names each record's file in ``source_file``; ``rows_of`` turns
    the records of the pending files into rows, ``source_file`` among them.
    One job writes the rows of all pending files under a new load id; one
    ledger append then names the files, which is the commit.  The list of
    pending files is written first, so both steps see the same files.
    """
    load = run_id()
    names = source.select(SOURCE_COLUMN).distinct()
    listed = f"{target}/pending/{LOAD_COLUMN}={load}"
    names.join(loaded_files(spark, target), SOURCE_COLUMN, "left_anti").write.parquet(listed)
    pending = spark.read.schema(f"{SOURCE_COLUMN} string").parquet(listed)
    if pending.isEmpty():
        return
    rows = rows_of(source.join(pending, SOURCE_COLUMN, "left_semi"))
    rows.write.parquet(f"{target}/{DATA}/{LOAD_COLUMN}={load}")
    entries = pending.select(SOURCE_COLUMN, F.lit(load).alias(LOAD_COLUMN))
    entries.coalesce(1).write.mode("append").json(f"{target}/{LEDGER}")
