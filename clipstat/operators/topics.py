"""Topics that creators tag their feed posts with, load by load."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.functions import publish_day

TOPIC = "#([^#]+)#"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@F.pandas_udf(T.StringType())
def _plain(topics: pd.Series) -> pd.Series:
    """Without surrounding white space and after full case folding, which Spark lacks."""
    return topics.map(lambda t: t.strip(WHITE_SPACE).casefold(), na_action="ignore")


def topic_trends(videos: DataFrame) -> DataFrame:
    """Per load and topic: videos, their views, and the videos of the load before.

    A load is a UTC day of ``insert_time``; rows without one are left out.  A
    topic stands in ``dynamic`` between two ``#``.  A video counts once per load
    and topic with the largest of its views in that load, whichever row has
    them; so every row also adds an entry without a topic.  Topics are folded
    after rows have combined per video, load and spelling.
    """
    day = publish_day(F.unix_seconds("insert_time")).alias("load_day")
    dated = videos.where("insert_time IS NOT NULL").select("aid", day, "view_count", "dynamic")
    spelt = F.coalesce(F.regexp_extract_all("dynamic", F.lit(TOPIC), 1), F.array().cast("array<string>"))
    entries = dated.select(
        "aid", "load_day", "view_count", F.explode(F.concat(F.array(F.lit(None).cast("string")), spelt)).alias("topic")
    )
    per_spelling = entries.groupBy("aid", "load_day", "topic").agg(F.max("view_count").alias("views"))
    of_video = Window.partitionBy("aid", "load_day")
    tagged = (
        per_spelling.withColumn("views", F.max("views").over(of_video))
        .where("topic IS NOT NULL")
        .withColumn("topic", _plain("topic"))
        .where("topic != ''")
        .groupBy("aid", "load_day", "topic")
        .agg(F.first("views").alias("views"))
    )
    counts = tagged.groupBy("load_day", "topic").agg(
        F.count(F.lit(1)).alias("video_count"), F.sum("views").cast("bigint").alias("total_views")
    )
    # One row per load: few, however many videos.
    loads = dated.select("load_day").distinct()
    loads = loads.select("load_day", F.lag("load_day").over(Window.orderBy("load_day")).alias("day_before"))
    earlier = Window.partitionBy("topic").orderBy("load_day")
    listed = F.lag("load_day").over(earlier) == F.col("day_before")
    return counts.join(loads, "load_day").select(
        "load_day",
        "topic",
        "video_count",
        "total_views",
        F.when(listed, F.lag("video_count").over(earlier)).otherwise(0).cast("bigint").alias("previous_count"),
    )
