"""Small hand-made inputs with known answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstat.schema import VIDEO_COLUMN_NAMES, VIDEO_SCHEMA

# Eight made-up videos covering null keys, case-variant names, null and zero
# counters, repeated creators and a missing publish time.
EDGE_COLUMNS = [
    "aid", "tname", "owner_name", "pubdate", "duration",
    "view_count", "like_count", "reply_count", "danmaku_count", "share_count",
]
EDGE_ROWS = [
    (1, "games", "ann", 1704103200, 60, 100, 10, 1, 5, 0),
    (2, "games", "bob", 1704126600, 120, 300, 0, 2, 0, 3),
    (3, "music", "ann", 1704189600, 600, 500, 50, 0, 7, 4),
    (4, "Music", "cy", 1704448800, 660, 800, None, 3, 8, 5),
    (5, None, None, 1704535200, 1260, 1300, 90, 4, 9, 6),
    (6, "food", "dee", 1704535200, None, None, 5, 5, 1, 7),
    (7, "games", "eve", None, 60, 0, 1, 1, 1, 1),
    (8, "music", "bob", 1704535200, 90, 300, 20, None, 2, None),
]


def video_frame(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    """A video table with the given columns set and the rest null."""
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(c) for c in VIDEO_COLUMN_NAMES))
    return spark.createDataFrame(full, VIDEO_SCHEMA)


def edge_videos(spark: SparkSession) -> DataFrame:
    return video_frame(spark, EDGE_COLUMNS, EDGE_ROWS)
