"""Load-time checks: keys, names, schema rules and repeated rows.

Parquet tables do not enforce primary keys, NOT NULL or column lengths, so
these operators report what the table's DDL would have refused.  All are
aggregations or per-row expressions; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.functions import fold_name, publish_day
from clipstat.schema import (
    INT_RANGE,
    VIDEO_BYTE_LIMITS,
    VIDEO_CHAR_LIMITS,
    VIDEO_COLUMNS,
    VIDEO_COLUMN_NAMES,
    VIDEO_REQUIRED,
)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count``.

    Exact repeated rows count separately.  The partial aggregation absorbs a
    hot key before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def key_breaks(df: DataFrame, key: str, table: str) -> DataFrame:
    """Ids that break a table's primary key: repeated ones and the null id.

    Per id, the rows that hold it and how many of them differ in any column
    (nulls equal, text exact); one distinct row means mere repeats.  Rows are
    compared by a 256-bit digest, so whole rows stay where they are.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    digest = F.sha2(F.to_json(F.struct(*df.columns), options), 256)
    return (
        df.groupBy(F.col(key).cast("bigint").alias("id"), digest.alias("_digest"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("id")
        .agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where("row_count > 1 OR id IS NULL")
        .select(F.lit(table).alias("table_name"), "id", "row_count", "distinct_rows")
    )


def _collision_classes(counted: DataFrame, name: str, extra: list[Column]) -> DataFrame:
    """Group distinct names by their folded form; keep classes of 2+ names."""
    folded = counted.withColumn("_folded", fold_name(F.col(name)))
    classes = folded.groupBy("_folded").agg(
        F.min(name).alias("name"),
        F.array_sort(F.collect_set(name)).alias("names"),
        *extra,
    )
    return classes.where(F.size("names") >= 2).drop("_folded")


def duplicate_names(categories: DataFrame, name: str = "tname", key: str = "tid") -> DataFrame:
    """Catalogue names that are equal once case and accents are ignored.

    One row per class of two or more distinct names: the smallest name by
    code points, the sorted distinct names and the sorted ids of their rows.
    The folding (a pandas UDF) runs on the catalogue's rows only.
    """
    rows = categories.where(F.col(name).isNotNull()).select(name, key)
    return _collision_classes(
        rows, name, [F.array_sort(F.collect_list(key)).alias("tids")]
    ).select("name", "names", "tids")


def colliding_video_names(videos: DataFrame, name: str = "tname") -> DataFrame:
    """Category names used by videos that differ only in case or accents.

    Rows are first counted per exact name on the JVM, so the folding UDF
    sees each distinct name once, however many rows hold it.
    """
    counted = (
        videos.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _collision_classes(
        counted, name, [F.sum("rows").cast("bigint").alias("row_count")]
    ).select("name", "names", "row_count")


def _violation_reasons(df: DataFrame) -> Column:
    """Broken DDL rules of a row, in column order, as an array of names."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    lo, hi = INT_RANGE
    for name, dtype, _ in VIDEO_COLUMNS:
        if name not in stored:
            continue
        col = F.col(name)
        if name in VIDEO_REQUIRED:
            checks.append(F.when(col.isNull(), F.lit(f"{name}_missing")))
        if name in VIDEO_CHAR_LIMITS:
            limit = VIDEO_CHAR_LIMITS[name]
            checks.append(F.when(F.char_length(col) > limit, F.lit(f"{name}_too_long")))
        if name in VIDEO_BYTE_LIMITS:
            limit = VIDEO_BYTE_LIMITS[name]
            checks.append(F.when(F.octet_length(col) > limit, F.lit(f"{name}_too_long")))
        if isinstance(dtype, T.IntegerType) and not isinstance(
            stored[name], (T.IntegerType, T.ShortType, T.ByteType)
        ):
            wide = col.cast("decimal(38,0)")
            checks.append(
                F.when((wide < lo) | (wide > hi), F.lit(f"{name}_out_of_range"))
            )
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def with_violations(df: DataFrame) -> DataFrame:
    """The rows with a ``reasons`` column listing the rules they break."""
    return df.withColumn("reasons", _violation_reasons(df))


def schema_violations(df: DataFrame) -> DataFrame:
    """Rows breaking at least one rule: aid, insert_time and the reasons."""
    return (
        with_violations(df)
        .where(F.size("reasons") > 0)
        .select("aid", "insert_time", "reasons")
    )


def schema_valid_rows(df: DataFrame) -> DataFrame:
    """Rows breaking no rule, all columns unchanged."""
    cols = df.columns
    return with_violations(df).where(F.size("reasons") == 0).select(*cols)


def violation_counts(df: DataFrame) -> DataFrame:
    """Number of rows breaking each rule; a row can count under several."""
    return (
        schema_violations(df)
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def exact_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows loaded more than once with identical values, with their copies.

    Two rows are the same when every column is equal, a null equal to a
    null, text compared exactly.  Whole rows (long descriptions included)
    stay where they are read: one scan counts the rows per video, load time
    and 256-bit digest of all columns, written so that no two different rows
    read the same.  Copies combine before the shuffle, however many there are.
    """
    columns = VIDEO_COLUMN_NAMES if columns is None else columns
    row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return (
        df.groupBy("aid", "insert_time", F.sha2(row, 256).alias("_digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("aid", "insert_time", "copies")
    )


def unknown_names(videos: DataFrame, categories: DataFrame, name: str = "tname") -> DataFrame:
    """Non-null names used by videos that the catalogue does not hold exactly.

    Both sides are reduced to distinct names before the anti join, so the
    join sees one row per name; adaptive execution broadcasts the smaller
    side when its measured size allows and keeps a sort-merge join
    otherwise.
    """
    used = (
        videos.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = categories.select(name).where(F.col(name).isNotNull()).distinct()
    return used.join(known, name, "left_anti").select(name, "row_count")


def weekly_loads(videos: DataFrame) -> DataFrame:
    """Per load day (UTC date of ``insert_time``): rows, videos, new and reloaded.

    A video is new on the day of its first load and reloaded on any later
    load; rows without a load time form the null day, which is before all others.  Rows are first
    counted per (video, day), so the later steps see one row per video and
    load, and a video loaded many times is combined before the shuffle.
    """
    day = publish_day(F.unix_seconds(F.col("insert_time"))).alias("load_day")
    per_video_day = videos.groupBy("aid", day).agg(F.count(F.lit(1)).alias("rows"))
    dated = F.struct(F.col("load_day").isNotNull(), "load_day")
    first = per_video_day.groupBy("aid").agg(F.min(dated)["load_day"].alias("first_day"))
    marked = per_video_day.join(first, "aid").withColumn(
        "is_new", F.col("load_day").eqNullSafe(F.col("first_day")).cast("long")
    )
    return marked.groupBy("load_day").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("video_count"),
        F.sum("is_new").cast("bigint").alias("new_videos"),
        (F.count(F.lit(1)) - F.sum("is_new")).cast("bigint").alias("reloaded_videos"),
    )
