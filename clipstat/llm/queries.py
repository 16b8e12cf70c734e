"""One runnable job per operator over a folder of tables.

Each takes a session and the folder with ``documents.parquet`` and its
companions, works on every row, and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm import (
    decontamination, divergence, embeddings, language_model, languages, mixing, near_duplicates, quality,
    repeated_passages, repeated_strings, sharding, token_alignment, url_rules,
)
from clipstat.llm.rows import fold, row_key
from clipstat.llm.workspace import Workspace

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; its source stands for its host."""
    documents = _table(spark, folder, "documents")
    return languages.identify(documents, "doc_id", "text", "lang", "source").drop("_row")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, its ``html lang`` and its address."""
    unseen = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>"
    pages = _table(spark, folder, "pages").select(
        "page_id",
        F.regexp_replace("html", unseen, " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z-]+)", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit("")).alias("host"),
    )
    return languages.identify(pages, "page_id", "text", "declared", "host").drop("_row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 1, 2, 3 takes, and its output shards with them."""
    pieces = mixing.mixed_pieces(_table(spark, folder, "documents"), "doc_id", "text", "source", ["doc_id"])
    shard = F.when(F.col("taken") > 0, F.col("shard"))
    return (
        pieces.groupBy("id", "part", "place", "document.doc_id", "size", "source_size", "target")
        .agg(F.sum(mixing.word_count("piece")).alias("words"), F.sort_array(F.collect_set(shard)).alias("shards"))
        .select("doc_id", "size", "source_size", "target", F.col("words").alias("taken"), "shards")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again."""
    found = repeated_strings.without_repeats(_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return embeddings.linked_vectors(_table(spark, folder, "embeddings"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.groups(_table(spark, folder, "documents")).drop("_row")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    documents = _table(spark, folder, "documents")
    space = Workspace(spark, "leaks")
    found = space.save(decontamination.contamination(documents, _table(spark, folder, "benchmark")))
    every = documents.select("doc_id", row_key("doc_id", "text").alias("_row"), decontamination.word_count("text").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return every.join(found, "_row", "left").select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under models of four fifths of the documents."""
    held_out = fold("doc_id", 5) == 1
    found = language_model.scores(_table(spark, folder, "documents"), "doc_id", "text", ~held_out)
    return found.withColumn("held_out", held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from two thirds of the labels.

    A document that several label rows describe counts with each of them.
    """
    space = Workspace(spark, "quality")
    described = space.save(quality.with_statistics(_table(spark, folder, "documents"), "text", ["doc_id"]))
    held_out = fold("doc_id", 3) == 1
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit(described.where(~held_out).join(labels, "doc_id"), "quality")
    scored = quality.with_score(described, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The output shard of every document and its place in the shuffled shard."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long").alias("size")
    placed = sharding.shuffled_shards(_table(spark, folder, "documents").select("doc_id", "text", size), "doc_id", "size", SHARDS)
    return placed.select(
        "doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each apart."""
    return divergence.audit(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for hosts and paths."""
    rules = spark.sql(
        "select * from values ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), "
        "('com', '/fr/', 'allow'), ('com', '/de/', 'block') as rules(host, path, verdict)"
    )
    return url_rules.verdicts(_table(spark, folder, "pages"), rules)


def token_groups(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Aligned tokens of every document under two tokenizers.

    Their files are in the folder ``tokenizers``, by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    return token_alignment.alignment(_table(spark, folder, "documents"), *files)
