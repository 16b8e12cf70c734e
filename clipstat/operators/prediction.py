"""Views that a new video will reach, from what is known when it appears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.session import checkpointed

# What a video is known by at publication, from the broadest to the narrowest.
TRAITS = {
    "category": "min(tname)",
    "length": "floor(log2(greatest(min(duration), 0) + 1D))",
    "creator": "min(owner_mid)",
}


def predict_new_views(videos: DataFrame, share: float = 0.8) -> DataFrame:
    """Predicted and actual views of the latest videos, learned from the others.

    Videos are ordered by publish time and id; the first ``share`` of them are
    learned from.  The prediction is additive in ``log10(1 + views)``: the mean
    of all, then for each trait in turn the mean of what is left over among
    the videos that share its value, shrunk towards 0 by how much of the
    variance the trait explains.  So a trait that says nothing adds nothing, and
    one that decides the views counts in full.  Only publish-time columns enter;
    where the rows of a video differ in one, its smallest value counts.
    """
    known = checkpointed(
        videos.groupBy("aid")
        .agg(F.max("view_count").alias("actual_views"), F.min("pubdate").alias("pubdate"), *[F.expr(t).alias(n) for n, t in TRAITS.items()])
        .where("actual_views >= 0 AND pubdate IS NOT NULL")
    )
    last = _last_learned(known, share)
    if last is None:
        return _result(known.where("false"), F.lit(0.0))
    # Views as a double, so that the largest count can take one more.
    left = F.log10(F.col("actual_views").cast("double") + 1)
    end = F.struct(*[F.lit(last[c]).cast("bigint").alias(c) for c in ("pubdate", "aid")])
    rows = known.withColumn("learned", F.struct("pubdate", "aid") <= end)
    mean = rows.where("learned").agg(F.avg(left)).first()[0]
    rows = rows.withColumn("left", left - mean).withColumn("predicted", F.lit(mean))
    for trait in TRAITS:
        effects = _effects(rows.where("learned"), trait)
        if effects is not None:
            effect = F.coalesce("effect", F.lit(0.0))
            rows = rows.join(effects, F.col(trait).eqNullSafe(F.col("value")), "left")
            rows = rows.withColumn("left", F.col("left") - effect).withColumn("predicted", F.col("predicted") + effect)
            rows = rows.drop("value", "effect")
    return _result(rows.where("NOT learned"), F.col("predicted"))


def _result(rows: DataFrame, predicted: Column) -> DataFrame:
    views = F.greatest(F.pow(F.lit(10.0), predicted) - 1, F.lit(0.0))
    return rows.select("aid", "actual_views", views.alias("predicted_views"))


def _last_learned(known: DataFrame, share: float):
    """The video at the end of the first ``share``, or None if that holds none.

    The videos are sorted over all tasks.  One count for each partition tells
    where the wanted place lies, so no task sees more than its own part.
    """
    place = F.monotonically_increasing_id()  # the partition above 33 bits, the row below
    ordered = known.select("pubdate", "aid").orderBy("pubdate", "aid").withColumn("place", place).persist()
    try:
        parts = ordered.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect()
        ahead = int(sum(p["count"] for p in parts) * round(share * 1000)) // 1000 - 1
        if ahead < 0:
            return None
        for part in parts:
            if ahead < part["count"]:
                return ordered.where(F.col("place") == (part["part"] << 33) + ahead).first()
            ahead -= part["count"]
    finally:
        ordered.unpersist()


def _effects(learned: DataFrame, trait: str) -> DataFrame | None:
    """The shrunk mean of ``left`` for each value of a trait; None if it explains nothing.

    The variance between the values and within them is estimated from their
    counts, means and squares, as in a one-way analysis of variance.
    """
    groups = learned.groupBy(F.col(trait).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("left").alias("mean"), (F.var_pop("left") * F.count(F.lit(1))).alias("squares")
    )
    whole = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum("squares").alias("within"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("between"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"),
        F.sum(F.col("n") * F.col("mean")).alias("total"),
    ).first()
    free = whole["n"] - whole["groups"]
    if whole["groups"] < 2 or free < 1:
        return None
    within = whole["within"] / free
    between = whole["between"] - whole["total"] ** 2 / whole["n"] - (whole["groups"] - 1) * within
    between /= whole["n"] - whole["n_squares"] / whole["n"]
    if between <= 1e-12:
        return None
    return groups.select("value", (F.col("mean") * F.col("n") / (F.col("n") + within / between)).alias("effect"))
