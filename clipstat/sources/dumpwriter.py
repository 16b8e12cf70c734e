"""Tables written as a SQL dump: text files with one statement per line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.schema import CATEGORY_COLUMNS, VIDEO_COLUMNS
from clipstat.sources.loader import write_tables
from clipstat.sources.sqldump import CATEGORY_TABLE, VIDEO_TABLE

# Characters written as a backslash pair; the backslash itself comes first.
ESCAPED = {"\\": "\\\\", "\x00": "\\0", "\n": "\\n", "\r": "\\r", "'": "\\'", '"': '\\"', "\x1a": "\\Z"}

# Text takes the longest type, as loaded values may exceed the declared lengths.
DATABASE_TYPES = {T.LongType(): "bigint", T.IntegerType(): "int", T.StringType(): "longtext", T.TimestampType(): "datetime"}


def literal(column: Column, dtype: T.DataType) -> Column:
    """A value as dump text: ``NULL``, plain decimals, or quoted and escaped text.

    Timestamps are written in UTC, whatever the session's time zone.
    """
    if isinstance(dtype, T.TimestampType):
        since = F.make_dt_interval(secs=F.unix_seconds(column).cast("decimal(18,6)"))
        text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    else:
        text = column.cast("string")
    if isinstance(dtype, T.StringType):
        text = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPED.items(), text)
    if isinstance(dtype, (T.StringType, T.TimestampType)):
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(rows: DataFrame, table: str, columns: list[tuple[str, T.DataType, str]]) -> DataFrame:
    """``(table_name, id, statement)``: one INSERT per row, the first column being the id."""
    values = F.concat_ws(",", *[literal(F.col(name), dtype) for name, dtype, _ in columns])
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col(columns[0][0]).cast("bigint").alias("id"),
        F.concat(F.lit(f"INSERT INTO `{table}` VALUES ("), values, F.lit(");")).alias("statement"),
    )


def table_definition(table: str, columns: list[tuple[str, T.DataType, str]]) -> list[str]:
    """The statements that make an empty table with its primary key, the first column."""
    fields = ", ".join(f"`{name}` {DATABASE_TYPES[dtype]}" for name, dtype, _ in columns)
    return [
        f"DROP TABLE IF EXISTS `{table}`;",
        f"CREATE TABLE `{table}` ({fields}, PRIMARY KEY (`{columns[0][0]}`)) DEFAULT CHARSET=utf8mb4;",
    ]


def export_dump(spark: SparkSession, videos: DataFrame, categories: DataFrame, folder: str) -> DataFrame:
    """Write both tables to ``<folder>/dump``, replacing an earlier export; return its INSERTs.

    The text files, read in the order of their names, are one dump: each
    table's definition, then its rows by id.  The rows are sorted over all
    tasks, so a file holds one range of them.
    """
    parts = {CATEGORY_TABLE: (categories, CATEGORY_COLUMNS), VIDEO_TABLE: (videos, VIDEO_COLUMNS)}
    heads = [(t, i, s) for t, (_, columns) in parts.items() for i, s in enumerate(table_definition(t, columns))]
    lines = spark.createDataFrame(heads, "table_name string, step int, statement string").withColumn("id", F.lit(None).cast("bigint"))
    for table, (rows, columns) in parts.items():
        lines = lines.unionByName(insert_statements(rows, table, columns).withColumn("step", F.lit(len(heads))))
    path = write_tables({"dump": lines.orderBy("table_name", "step", "id").select("statement")}, folder, "text")["dump"]
    written = spark.read.option("lineSep", "\n").text(path).where(F.col("value").startswith("INSERT INTO "))
    start = r"^INSERT INTO `(\w+)` VALUES \((-?\d+)"
    return written.select(
        F.regexp_extract("value", start, 1).alias("table_name"),
        F.regexp_extract("value", start, 2).cast("bigint").alias("id"),
        F.col("value").alias("statement"),
    )
