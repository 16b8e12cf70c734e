"""The newest version of each row.

A row replaces another when its ``insert_time`` is later (a null time is
older than any time); on equal times the larger ``view_count`` wins (null
lowest), and remaining ties are broken by a digest of the other columns.  The choice
doesn't depend on the order in which rows arrive, or on how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.schema import VIDEO_COLUMN_NAMES, VIDEO_SCHEMA
from clipstat.sources.keyed import ORDER, KeyedTable, order_by

ORDER_KEYS = ["insert_time", "view_count"]


def latest_per_key(rows: DataFrame, key: str = "aid", order_keys: list[str] = ORDER_KEYS) -> DataFrame:
    """One row per ``key``: the newest version, every column from that row."""
    packed = F.max_by(F.struct(*rows.columns), order_by(order_keys, rows.schema)).alias(ORDER)
    return rows.groupBy(F.col(key).alias("key")).agg(packed).select(f"{ORDER}.*")


def current_videos(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored table of each video's newest row."""
    return KeyedTable(spark, folder, VIDEO_SCHEMA, "aid", "insert_time timestamp, view_count long, digest string")


def merge_loads(spark: SparkSession, videos: DataFrame, folder: str) -> DataFrame:
    """Merge the weekly loads that the table in ``folder`` lacks; return the current row of every video.

    Rows of one load day are one load.  Its name has the day, the number of
    rows and a sum over their ids, load times and views, so a day that has
    changed since is merged again, which adds only what is new.
    """
    day = F.coalesce(F.to_date("insert_time").cast("string"), F.lit("undated"))
    content = F.sum(F.xxhash64("aid", *ORDER_KEYS).cast("decimal(20, 0)"))
    loads = videos.groupBy(day.alias("day")).agg(F.count("*").alias("rows"), content.alias("content"))
    loads = loads.select("day", F.concat_ws("/", "day", "rows", "content").alias("load"))
    table = current_videos(spark, folder)
    pending = [r.load for r in table.lacking(loads).collect()]  # a name for each day
    if pending:
        days = sorted({load.split("/")[0] for load in pending})
        rows = videos.where(day.isin(days)).select(*VIDEO_COLUMN_NAMES, order_by(ORDER_KEYS, VIDEO_SCHEMA))
        table.merge(rows, spark.createDataFrame([(x,) for x in pending], "load string"))
    return table.rows()
