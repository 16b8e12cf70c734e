"""What videos gained between the weekly loads that list them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstat.functions import publish_day

COUNTERS = {
    "view_count": "views_gained",
    "like_count": "likes_gained",
    "reply_count": "replies_gained",
    "danmaku_count": "danmaku_gained",
    "share_count": "shares_gained",
}


def gains_between_loads(videos: DataFrame) -> DataFrame:
    """Per video and load but its first: each counter less its value one load before.

    A load is a UTC day of ``insert_time``; rows without one are left out.  A
    counter's value in a load is its largest, so repeated rows change nothing;
    a gain is null where either value is.  Rows combine per video and load
    before the shuffle.
    """
    day = publish_day(F.unix_seconds("insert_time")).alias("load_day")
    loads = (
        videos.where(F.col("insert_time").isNotNull())
        .groupBy("aid", day)
        .agg(*[F.max(c).cast("bigint").alias(c) for c in COUNTERS])
    )
    order = Window.partitionBy("aid").orderBy("load_day")
    return loads.select(
        "aid",
        "load_day",
        F.lag("load_day").over(order).alias("previous_day"),
        *[(F.col(c) - F.lag(c).over(order)).alias(gain) for c, gain in COUNTERS.items()],
    ).where(F.col("previous_day").isNotNull())
