"""Video figures by the categories of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.functions import fold_name


def _matching_name(name: Column) -> Column:
    """A name without outer white space (any of Unicode), case and accents."""
    return fold_name(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def catalogue_figures(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Videos, total and mean views per catalogue category, spellings merged.

    Catalogue rows whose names match form one category, shown by its smallest
    ``tid`` and that row's name; categories without videos stay.  A row with
    null ``tid`` and ``tname`` holds the videos that match none, if any.
    Videos are counted per exact name first, so names are folded and joined
    once each, however many videos hold them.
    """
    known = (
        categories.withColumn("_name", _matching_name(F.col("tname")))
        .where(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(F.min(F.struct("tid", "tname")).alias("_first"))
    )
    used = (
        videos.groupBy(F.col("tname").alias("_used"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("view_count").alias("views"),
            F.count("view_count").alias("counted"),
        )
        .withColumn("_name", _matching_name(F.col("_used")))
    )
    total = F.sum("views").cast("bigint")
    return (
        known.join(used, "_name", "full")
        .groupBy(F.col("_first.tid").alias("tid"), F.col("_first.tname").alias("tname"))
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("video_count"),
            total.alias("total_views"),
            F.when(F.sum("counted") > 0, total.cast("double") / F.sum("counted")).alias("avg_view_count"),
        )
    )
