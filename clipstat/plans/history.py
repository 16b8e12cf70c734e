"""Every version of each video in the weekly dump files, and the report of each week."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.operators import running
from clipstat.plans import report, weekly
from clipstat.schema import VIDEO_COLUMN_NAMES, VIDEO_SCHEMA
from clipstat.sources.loader import SOURCE_COLUMN, committed_rows, load_files, loaded_files

_LISTED = T.StructType(VIDEO_SCHEMA.fields[:])
for _name, _type in {"line_no": T.IntegerType(), "tuple_no": T.IntegerType(), "reason": T.StringType(), "raw": T.StringType()}.items():
    _LISTED.add(_name, _type)

_RECORD = "reported"  # the reports that are written in full
SERIES_TABLES = ["category_share", "category_avg_views", "top_creators", "trend_r2", "view_forecast"]
SERIES_COLUMNS = (
    "tname string, owner_name string, forecast_date date, video_count bigint, rank int, share_pct double, "
    "share_label string, avg_view_count double, total_views bigint, n bigint, r2 double, "
    "predicted_views double, predicted_views_label string"
)


def load_history(spark: SparkSession, lines: DataFrame, target: str, load_time: datetime) -> DataFrame:
    """Load the files that ``target`` lacks; return every version of every video.

    What a file lists is stored as it is, under its name, and never rewritten:
    a load costs no more than its own rows, a file on record is skipped, and
    one that comes late finds its place between the versions by its name.  The
    tuples left out are stored with their reason, see ``refused_listings``.
    """
    source = lines.withColumn(SOURCE_COLUMN, F.col("file_name"))
    load_files(spark, source, target, lambda pending: _listings(pending, load_time))
    return versions(spark, target)


def _listings(lines: DataFrame, load_time: datetime) -> DataFrame:
    """The tuples of each file; of those with the same ``aid`` only the first has no reason to be refused."""
    tuples = weekly.video_tuples(lines, load_time)
    place = ["line_no", "line_id", "tuple_no"]
    # Tuples that can't load stand alone, so that many of them don't gather in one group.
    alone = F.when(F.col("reason").isNotNull() | F.col("aid").isNull(), F.struct(*place))
    first = F.row_number().over(Window.partitionBy("file_name", "aid", alone).orderBy(*place)) == 1
    reason = F.coalesce("reason", F.when(F.col("aid").isNull(), "null_key").when(~first, "repeated_key"))
    return tuples.withColumn("reason", reason).select(*_LISTED.names, F.col("file_name").alias(SOURCE_COLUMN))


def refused_listings(spark: SparkSession, target: str) -> DataFrame:
    """The video tuples that are in no version, with file, line, position and reason."""
    refused = committed_rows(spark, target, _LISTED).where("reason IS NOT NULL")
    return refused.select(F.col(SOURCE_COLUMN).alias("file_name"), "line_no", "tuple_no", "aid", "reason", "raw")


def versions(spark: SparkSession, target: str) -> DataFrame:
    """One row for each state a video was listed in, with the files that started and ended it.

    A file starts a version if its row differs from the one listed before in any
    column but ``insert_time``.  All steps share one shuffle by ``aid``.
    """
    listed = committed_rows(spark, target, _LISTED).where("reason IS NULL")
    order = Window.partitionBy("aid").orderBy("valid_from")
    content = F.struct(*[c for c in VIDEO_COLUMN_NAMES if c != "insert_time"])
    started = (
        listed.select(*VIDEO_COLUMN_NAMES, F.col(SOURCE_COLUMN).alias("valid_from"))
        .withColumn("before", F.lag(content).over(order))
        .where(~content.eqNullSafe(F.col("before")))
    )
    return started.select(
        *VIDEO_COLUMN_NAMES,
        F.row_number().over(order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def as_of(history: DataFrame, file_name: str) -> DataFrame:
    """The current row of every video once all files up to ``file_name`` are loaded."""
    ended = F.col("valid_to") <= file_name
    return history.where((F.col("valid_from") <= file_name) & ~F.coalesce(ended, F.lit(False)))


def report_series(spark: SparkSession, lines: DataFrame, folder: str, load_time: datetime) -> DataFrame:
    """The report's main tables as they stood after each file, told apart by ``as_of``.

    Each file's tables are written once and kept.  A file that comes late
    changes what the files after it show: a report is on record with the number
    of files it covers, so those are written anew and all others stay.  All
    missing reports come from one pass over the versions.  Only file names, one
    for each week, pass through the driver.
    """
    loads = f"{folder}/history"
    history = load_history(spark, lines, loads, load_time)
    names = sorted(r[0] for r in loaded_files(spark, loads).select(SOURCE_COLUMN).distinct().collect())
    files = [(n, f, _report_name(f, n + 1)) for n, f in enumerate(names)]
    done = {r["name"] for r in _written(spark, folder).collect()}
    missing = [f for f in files if f[2] not in done]
    if missing:
        wanted = spark.createDataFrame(missing, "number int, as_of string, report string")
        states = running.numbered(history, names).persist()
        try:
            tables = running.tables_by_file(states, wanted.select("number"), len(names))
            rows = report.as_one({t: tables[t] for t in SERIES_TABLES}, f"number int, {SERIES_COLUMNS}")
            rows = rows.join(F.broadcast(wanted), "number").select("report", "as_of", *rows.drop("number").columns)
            writer = rows.repartition("report").write.partitionBy("report").mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/reports")
        finally:
            states.unpersist()
        entries = wanted.select(F.col("report").alias("name"))
        entries.coalesce(1).write.mode("append").json(f"{folder}/{_RECORD}")
    schema = f"as_of string, table_name string, {SERIES_COLUMNS}"
    reader = spark.read.schema(f"{schema}, report string").option("basePath", f"{folder}/reports")
    try:
        rows = reader.parquet(f"{folder}/reports/report=*")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    return rows.where(F.col("report").isin([name for _, _, name in files])).drop("report")


def _report_name(file_name: str, covered: int) -> str:
    return f"{hashlib.sha1(file_name.encode('utf-8')).hexdigest()[:16]}-{covered}"


def _written(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema("name string").json(f"{folder}/{_RECORD}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "name string")
        raise
