"""The analysis frame and its SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.functions import duration_minutes, publish_time
from clipstat.schema import ANALYSIS_COLUMNS

VIEW_NAME = "videos"

# The project's own statement on the analysis view: views against likes.
VIEWS_VS_LIKES_STATEMENT = (
    "SELECT view_count, like_count, tname FROM videos "
    "WHERE view_count > 0 AND like_count > 0"
)


def prepare(videos: DataFrame) -> DataFrame:
    """The thirteen analysis columns, publish time as a timestamp, plus minutes.

    A lazy projection: a later aggregation over it still reads only the
    columns it uses from the scan.
    """
    cols = [
        publish_time(F.col(c)).alias(c) if c == "pubdate" else F.col(c)
        for c in ANALYSIS_COLUMNS
    ]
    return videos.select(*cols, duration_minutes(F.col("duration")).alias("duration_min"))


def register(df: DataFrame, name: str = VIEW_NAME) -> str:
    """Name ``df`` as a session temp view so SQL can query it."""
    df.createOrReplaceTempView(name)
    return name


def query_view(videos: DataFrame, statement: str = VIEWS_VS_LIKES_STATEMENT) -> DataFrame:
    """Register the analysis frame as ``videos`` and run ``statement`` on it."""
    register(prepare(videos))
    return videos.sparkSession.sql(statement)
