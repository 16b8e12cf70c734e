"""Prepares a text corpus for training, stage by stage.

Each stage reads what the one before it kept, written as Parquet in the shared
folder, and returns documents again; the last one adds the output shard and
the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm import decontamination, languages, mixing, near_duplicates, sharding
from clipstat.llm.rows import keep_by_key, packed
from clipstat.llm.workspace import Workspace

SHARDS = 24
NEAR = 0.8  # similarity from which documents are near copies


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language stays unknown or uncertain."""
    space = Workspace(spark, "known-language")
    found = languages.identify(docs, "doc_id", "text", "lang", "source")
    rejected = space.save(found.where(~F.col("accepted")).select("_row").distinct())
    return keep_by_key(docs, "doc_id", "text", rejected, "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, one with the lowest id.

    Rows are told apart by their place in a written copy, so repeated rows and
    rows that share an id, or have none, count one by one.
    """
    space = Workspace(spark, "one-of-each")
    placed = space.save(docs.select(packed(docs), F.monotonically_increasing_id().alias("place")))
    order = F.struct(F.col("document.doc_id").isNull().alias("unknown"), "document.doc_id", "place")
    found = near_duplicates.groups(placed.select(order.alias("order"), "document.text"), "order", share=NEAR)
    dropped = space.save(found.where(~F.col("kept")).select("order.place"))
    return placed.join(dropped, "place", "left_anti").select("document.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item."""
    space = Workspace(spark, "uncontaminated")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = space.save(decontamination.contamination(docs, benchmark).select("_row"))
    return keep_by_key(docs, "doc_id", "text", leaks, "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix by target weights: each row is the part of a document that one block takes."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    pieces = mixing.mixed_pieces(docs, "doc_id", "text", "source", others).where("taken > 0")
    own = {c: F.col("document").getField(c) for c in others}
    own |= {"text": F.col("piece"), "n_chars": F.length("piece").cast("long")}
    return pieces.select(*(own[c].alias(c) for c in docs.columns))


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into shuffled output shards."""
    return sharding.shuffled_shards(docs, "doc_id", F.octet_length(F.coalesce("text", F.lit(""))), SHARDS)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("mixing", mixed_sources),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of the folder."""
    space = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, space.save(stage(spark, docs, sf_dir))
        space.drop(before)
    return docs
