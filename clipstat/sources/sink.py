"""Report output: one folder per table in a chosen file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.sources.loader import read_back_counts, write_tables

FORMATS = ("parquet", "csv", "json")


def _flat(df: DataFrame, fmt: str) -> DataFrame:
    """CSV holds no arrays; arrays are written as JSON text there."""
    if fmt != "csv":
        return df
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(cols)


def write_report(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, fmt: str = "parquet"
) -> DataFrame:
    """Write every table to ``<folder>/<name>/`` and confirm by reading back.

    Each folder is replaced.  CSV gets a header line, JSON one object per
    line.  Returns ``(table_name, format, row_count)`` with the row counts
    read back from the written folders; empty tables are written and read
    back as 0 rows.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    flat = {name: _flat(df, fmt) for name, df in tables.items()}
    paths = write_tables(flat, folder, fmt)
    schemas = {name: df.schema for name, df in flat.items()} if fmt != "parquet" else None
    counts = read_back_counts(spark, paths, fmt, schemas)
    return counts.select("table_name", F.lit(fmt).alias("format"), "row_count")
