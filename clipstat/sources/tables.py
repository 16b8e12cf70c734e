"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.schema import CATEGORY_SCHEMA, VIDEO_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` each."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    A cast is only added where the stored type differs, so a matching file
    keeps a plain column reference and its pruning and pushdown.  A missing
    column is an error: nulls in its place would pass for data.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name in schema.fieldNames() if name not in stored]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if stored[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def read_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The ``weekly_videos`` table of a folder, in declared column order."""
    return conform(spark.read.parquet(table_path(folder, "weekly_videos")), VIDEO_SCHEMA)


def read_stored_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The ``weekly_videos`` table in the types of its files, for checks before any cast."""
    stored = spark.read.parquet(table_path(folder, "weekly_videos"))
    return stored.select(*VIDEO_SCHEMA.fieldNames())


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ``video_categories`` catalogue of a folder."""
    return conform(
        spark.read.parquet(table_path(folder, "video_categories")), CATEGORY_SCHEMA
    )


def read_dump_lines(spark: SparkSession, folder: str, table: str = "dump_lines") -> DataFrame:
    """A table with one row per text line of a dump file."""
    return spark.read.parquet(table_path(folder, table)).select(
        "line_id", "file_name", "line_no", "line"
    )
