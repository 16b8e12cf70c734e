"""Weekly dump files merged into one current table with a primary key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.plans import report
from clipstat.schema import CATEGORY_COLUMNS, VIDEO_COLUMN_NAMES, VIDEO_SCHEMA
from clipstat.session import run_id
from clipstat.sources import sqldump
from clipstat.sources.keyed import ORDER, KeyedTable, remove_own
from clipstat.sources.loader import utc_timestamp, write_tables

_FILE = T.StructField("file_name", T.StringType())
_REFUSED = "file_name string, line_no int, tuple_no int, aid long, reason string, raw string, run string"


def current_table(spark: SparkSession, target: str) -> KeyedTable:
    """The stored table of current videos, ``file_name`` being the file each row came from."""
    order = "file_name string, line_no int, line_id long, tuple_no int"
    return KeyedTable(spark, target, T.StructType([*VIDEO_SCHEMA.fields, _FILE]), "aid", order)


def load_weekly_dumps(
    spark: SparkSession, lines: DataFrame, target: str, load_time: datetime
) -> DataFrame:
    """Merge the files that ``target`` lacks; return the current row of every video.

    Loaded files are on record, and each is in whole or not at all, so runs
    may stop anywhere and repeat.  Within a file the first tuple of an ``aid``
    counts; a file whose name sorts later replaces the whole row of an earlier
    one, in whatever order they were loaded.  The tuples left out are written
    beside the table, see ``refused_tuples``.
    """
    table, run = current_table(spark, target), run_id()
    parsed = f"{target}/parsed/{run}"
    files = f"{target}/files/{run}"
    table.lacking(lines.select(F.col("file_name").alias("load"))).write.parquet(files)
    pending = spark.read.schema("load string").parquet(files)
    if not pending.isEmpty():
        tuples = video_tuples(lines.join(pending, lines["file_name"] == pending["load"], "left_semi"), load_time)
        tuples.write.parquet(parsed)
        tuples = spark.read.schema(tuples.schema).parquet(parsed)
        _refused(tuples).write.parquet(f"{target}/refused/run={run}")
        first = F.struct("file_name", *[(-F.col(c)).alias(c) for c in ("line_no", "line_id", "tuple_no")])
        accepted = tuples.where("reason IS NULL").withColumn(ORDER, first)
        table.merge(accepted, pending, run)
        remove_own(spark, parsed)
    remove_own(spark, files)
    return table.rows()


def video_tuples(lines: DataFrame, load_time: datetime) -> DataFrame:
    """Every video tuple with its file and place there, and the text of those that can't load."""
    parsed = sqldump.parse_table(_with_line_id(lines), sqldump.VIDEO_TABLE)
    return sqldump.with_load_time(parsed, utc_timestamp(load_time)).select(
        *VIDEO_COLUMN_NAMES, "file_name", "line_no.line_no", "line_no.line_id", "tuple_no", "reason",
        F.when(F.col("reason").isNotNull() | F.col("aid").isNull(), F.col("raw")).alias("raw"),
    )


def _with_line_id(lines: DataFrame) -> DataFrame:
    """The line's id travels with its number, as numbers may repeat."""
    return lines.withColumn("line_no", F.struct("line_no", "line_id"))


def merged_categories(lines: DataFrame) -> DataFrame:
    """One row per ``tid``: the first complete tuple of the last file that has one."""
    parsed = sqldump.parse_table(_with_line_id(lines), sqldump.CATEGORY_TABLE)
    place = [-F.col(c) for c in ("line_no.line_no", "line_no.line_id", "tuple_no")]
    newest = F.max_by("tname", F.struct("file_name", *[p.alias(f"place{i}") for i, p in enumerate(place)]))
    return parsed.where("reason IS NULL AND tid IS NOT NULL AND tname IS NOT NULL").groupBy("tid").agg(newest.alias("tname"))


def _refused(tuples: DataFrame) -> DataFrame:
    """Rejected tuples, and accepted ones whose key is null or was in the file before."""
    columns = "file_name", "line_no", "tuple_no", "aid", "reason", "raw"
    bad = tuples.where("reason IS NOT NULL OR aid IS NULL").withColumn("reason", F.coalesce("reason", F.lit("null_key")))
    earlier = Window.partitionBy("file_name", "aid").orderBy("line_no", "line_id", "tuple_no")
    keyed = tuples.where("reason IS NULL AND aid IS NOT NULL").select("file_name", "line_no", "line_id", "tuple_no", "aid", "raw")
    repeated = keyed.withColumn("place", F.row_number().over(earlier)).where("place > 1").withColumn("reason", F.lit("repeated_key"))
    return bad.select(*columns).unionByName(repeated.select(*columns))


def refused_tuples(spark: SparkSession, target: str) -> DataFrame:
    """Video tuples not loaded, with file, line, position and reason.

    Besides the reasons of ``sqldump``: ``null_key`` for a tuple without an
    ``aid`` and ``repeated_key`` for one whose ``aid`` its file had before.
    """
    runs = current_table(spark, target).committed().select("run").distinct()
    if runs.isEmpty():
        return spark.createDataFrame([], _REFUSED).drop("run")
    return spark.read.schema(_REFUSED).parquet(f"{target}/refused").join(runs, "run", "left_semi").drop("run")


def report_on_dumps(spark: SparkSession, lines: DataFrame, folder: str, load_time: datetime) -> DataFrame:
    """From dump files to every report table: load, check, write, report.

    Writes the current videos, the categories and the refused tuples under
    ``<folder>/tables``, then the report on the current videos, and returns
    the written report (see ``report.read_report``).
    """
    loads, tables = f"{folder}/loads", f"{folder}/tables"
    categories = sqldump.parse_tables(lines, {sqldump.CATEGORY_TABLE: CATEGORY_COLUMNS}).persist()
    try:
        paths = write_tables(
            {
                "weekly_videos": load_weekly_dumps(spark, lines, loads, load_time),
                "video_categories": sqldump.accepted_rows(categories, CATEGORY_COLUMNS).distinct(),
                "refused_videos": refused_tuples(spark, loads),
                "refused_categories": sqldump.rejects_of(categories),
            },
            tables,
        )
    finally:
        categories.unpersist()
    report.run_report(spark, spark.read.parquet(paths["weekly_videos"]), f"{folder}/report")
    return report.read_report(spark, f"{folder}/report")
