"""Declared schemas of the two source tables, with their column comments,
string length limits and integer ranges.

The values follow the tables' DDL: the video table has 24 columns keyed by
``aid``; the category catalogue is ``(tid, tname)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Video table columns in DDL order: (name, Spark type, comment).
VIDEO_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("aid", T.LongType(), "video id"),
    ("bvid", T.StringType(), "public video code"),
    ("title", T.StringType(), "video title"),
    ("tname", T.StringType(), "category name"),
    ("owner_mid", T.LongType(), "creator id"),
    ("owner_name", T.StringType(), "creator name"),
    ("pubdate", T.LongType(), "publish time, epoch seconds"),
    ("duration", T.IntegerType(), "length in seconds"),
    ("description", T.StringType(), "video description"),
    ("dynamic", T.StringType(), "feed post text"),
    ("pic_url", T.StringType(), "cover image URL"),
    ("view_count", T.LongType(), "views"),
    ("danmaku_count", T.IntegerType(), "on-screen comments"),
    ("reply_count", T.IntegerType(), "comments"),
    ("favorite_count", T.IntegerType(), "favourites"),
    ("coin_count", T.IntegerType(), "coins"),
    ("share_count", T.IntegerType(), "shares"),
    ("like_count", T.IntegerType(), "likes"),
    ("cid", T.LongType(), "content id"),
    ("dimension_width", T.IntegerType(), "frame width in pixels"),
    ("dimension_height", T.IntegerType(), "frame height in pixels"),
    ("short_link", T.StringType(), "short URL"),
    ("rcmd_reason", T.StringType(), "reason for featuring"),
    ("insert_time", T.TimestampType(), "load time of the row"),
]

CATEGORY_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("tid", T.IntegerType(), "category id"),
    ("tname", T.StringType(), "category name"),
]

# Columns the DDL declares NOT NULL.
VIDEO_REQUIRED = ["aid"]
CATEGORY_REQUIRED = ["tid", "tname"]

# VARCHAR(n) limits of the video table, in characters (code points).
VIDEO_CHAR_LIMITS = {
    "bvid": 20,
    "title": 255,
    "tname": 50,
    "owner_name": 100,
    "pic_url": 255,
    "short_link": 100,
    "rcmd_reason": 255,
}

# TEXT columns hold at most 65535 bytes of UTF-8.
VIDEO_BYTE_LIMITS = {"description": 65535, "dynamic": 65535}

INT_RANGE = (-2147483648, 2147483647)
BIGINT_RANGE = (-9223372036854775808, 9223372036854775807)

# Columns a load fills with the load time when an INSERT omits them.
LOAD_TIME_DEFAULTS = ["insert_time"]


def _struct(columns: list[tuple[str, T.DataType, str]]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t, True, {"comment": c}) for n, t, c in columns]
    )


VIDEO_SCHEMA = _struct(VIDEO_COLUMNS)
CATEGORY_SCHEMA = _struct(CATEGORY_COLUMNS)
VIDEO_COLUMN_NAMES = [n for n, _, _ in VIDEO_COLUMNS]
CATEGORY_COLUMN_NAMES = [n for n, _, _ in CATEGORY_COLUMNS]

# The thirteen columns the analyses read.
ANALYSIS_COLUMNS = [
    "aid",
    "title",
    "tname",
    "owner_name",
    "pubdate",
    "duration",
    "view_count",
    "danmaku_count",
    "reply_count",
    "favorite_count",
    "coin_count",
    "share_count",
    "like_count",
]


def ddl(columns: list[tuple[str, T.DataType, str]]) -> str:
    """Column list for CREATE TABLE, with a comment per column."""
    parts = []
    for name, dtype, comment in columns:
        text = comment.replace("'", "\\'")
        parts.append(f"`{name}` {dtype.simpleString().upper()} COMMENT '{text}'")
    return ", ".join(parts)
