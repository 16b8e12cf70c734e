"""Report tables as they stood after each of many files, from one pass over the versions.

A version of a video adds its figures with the file that starts it and takes
them back with the file that ends it.  These changes are summed by key and
file and then added up in the order of the files, so the work grows with the
versions and not with versions times files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstat.functions import publish_day
from clipstat.operators import summary, trend

BY = ("number",)


def numbered(versions: DataFrame, files: list[str]) -> DataFrame:
    """What the tables need of each version, with its first file's number and that of the file that ended it."""
    numbers = versions.sparkSession.createDataFrame(list(enumerate(files)), "n int, file string")
    since = F.broadcast(numbers.select(F.col("n").alias("since"), F.col("file").alias("valid_from")))
    until = F.broadcast(numbers.select(F.col("n").alias("until"), F.col("file").alias("valid_to")))
    return versions.join(since, "valid_from").join(until, "valid_to", "left").select(
        "tname", "owner_name", publish_day(F.col("pubdate"), 0).alias("pubdate_day"), "view_count", "since", "until"
    )


def totals(states: DataFrame, key: str, files: int) -> DataFrame:
    """Videos and views of each ``key``, one row for each run of files (``since`` to before ``until``) they hold for."""
    both = F.array(F.struct(F.col("since").alias("n"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("n"), F.lit(-1).alias("sign")))
    changes = states.select(key, "view_count", F.inline(both)).where("n IS NOT NULL")
    views = F.col("view_count").cast("decimal(20,0)") * F.col("sign")
    changes = changes.groupBy(key, "n").agg(
        F.sum("sign").alias("videos"),
        F.sum(F.when(F.col("view_count").isNotNull(), F.col("sign")).otherwise(0)).alias("known"),
        F.coalesce(F.sum(views), F.lit(0)).alias("views"),
    )
    order = Window.partitionBy(key).orderBy("n")
    return changes.select(
        key,
        F.col("n").alias("since"),
        F.coalesce(F.lead("n").over(order), F.lit(files)).alias("until"),
        F.sum("videos").over(order).alias("video_count"),
        F.sum("known").over(order).alias("known"),
        F.sum("views").over(order).alias("views"),
    ).where("video_count > 0").withColumn("views", F.when(F.col("known") > 0, F.col("views")))


def _each_file(found: DataFrame, wanted: DataFrame) -> DataFrame:
    every = found.withColumn("number", F.explode(F.expr("sequence(since, until - 1)")))
    return every.join(F.broadcast(wanted), "number", "left_semi")


def top_by_file(found: DataFrame, wanted: DataFrame, key: str, files: int, k: int = 10) -> DataFrame:
    """The ``k`` keys with most views after each wanted file.

    A run of files is cut into blocks of 1, 2, 4, ... files that start at a
    multiple of their size, at most two of each size.  Only the best ``k`` of
    a block can be among the best of a file in it, so keys are never listed
    file by file.
    """
    sizes = F.explode(F.sequence(F.lit(0), F.lit(files.bit_length()))).alias("size")
    blocks = found.select(key, F.col("views").cast("bigint").alias("total_views"), "video_count", "since", "until", sizes)
    blocks = blocks.withColumn("first", F.expr("shiftright(since + shiftleft(1, size) - 1, size)"))
    blocks = blocks.withColumn("end", F.expr("shiftright(until, size)")).where("first < end")
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1))
    blocks = blocks.withColumn("block", F.explode(ends)).where("block IS NOT NULL")
    order = summary.by_views(key)
    place = F.row_number().over(Window.partitionBy("size", "block").orderBy(*order))
    best = blocks.withColumn("place", place).where(F.col("place") <= k)
    around = wanted.select("number", sizes).withColumn("block", F.expr("shiftright(number, size)"))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(*order))
    ranked = best.join(F.broadcast(around), ["size", "block"]).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("number", key, "total_views", "video_count", "rank")


def tables_by_file(states: DataFrame, wanted: DataFrame, files: int) -> dict[str, DataFrame]:
    """The report's main tables after each file whose ``number`` is in ``wanted``."""
    categories = _each_file(totals(states, "tname", files), wanted)
    means = categories.withColumn("avg_view_count", F.col("views").cast("double") / F.nullif("known", F.lit(0)))
    days = _each_file(totals(states.where("pubdate_day IS NOT NULL"), "pubdate_day", files), wanted)
    series = days.select(
        "number",
        "pubdate_day",
        (F.row_number().over(Window.partitionBy("number").orderBy("pubdate_day")) - 1).alias("x"),
        F.coalesce(F.col("views").cast("bigint"), F.lit(0)).alias("view_count"),
    )
    return {
        "category_share": summary.shares(categories, "tname", BY),
        "category_avg_views": summary.ranked_means(means, "tname", BY),
        "top_creators": top_by_file(totals(states, "owner_name", files), wanted, "owner_name", files),
        "trend_r2": trend.r_squared(series, by=BY),
        "view_forecast": trend.forecast(series, by=BY),
    }
