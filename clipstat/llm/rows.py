"""Small helpers that every operator on documents shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(number: str, text: str) -> Column:
    """A 64-bit key of a document's id and text.

    Rows that agree in both share the key, and get the same decision.
    """
    return F.xxhash64(F.col(number), F.col(text))


def packed(documents: DataFrame) -> Column:
    """All columns as one struct ``document``, out of the way of an operator's own columns."""
    return F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")


def fold(number: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from its id alone."""
    return F.crc32(F.coalesce(F.col(number).cast("string"), F.lit(""))) % folds


def keep_by_key(documents: DataFrame, number: str, text: str, kept: DataFrame, how: str) -> DataFrame:
    """Documents whose key is (``left_semi``) or isn't (``left_anti``) in ``kept._row``."""
    keyed = documents.select(packed(documents), row_key(number, text).alias("row"))
    return keyed.join(kept.select(F.col("_row").alias("row")), "row", how).select("document.*")
