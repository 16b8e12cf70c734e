"""Scores of documents under language models learnt from the corpus itself.

Counts cover every training document, and both models keep all of them: what
they learn grows with the corpus.  Common words and byte grams are looked up
where the text is read, all others meet their values in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.llm import textbytes as tb
from clipstat.llm.byte_model import CommonGrams, framed, grams, log_probabilities
from clipstat.llm.workspace import Workspace

COMMON_GRAMS = 1 << 20
COMMON_WORDS = 1 << 16
_PIECE = 8 << 20  # bytes counted at once


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = tb.words(data, offsets)
    return tb.SpanHasher(data)(starts, ends), first


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    begins = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return values[begins], np.diff(np.append(begins, len(values)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words to learn and all byte grams, with how often they are learnt, for each piece of text."""
    for batch, data, offsets in tb.slices(batches, "text", _PIECE):
        data = tb.lower(data)
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        words, first = _word_hashes(data, offsets)
        learnt = np.repeat(learn, np.diff(offsets) + 1).astype(np.uint64)
        marked, times = _tally(grams(*framed(data, offsets)) << np.uint64(1) | learnt)
        seen = marked >> np.uint64(1), times * (marked & np.uint64(1)).astype(np.int64)
        for word, (keys, n) in ((True, _tally(words[np.repeat(learn, np.diff(first))])), (False, seen)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), word)), pa.array(keys.view(np.int64)), pa.array(n)], names=["word", "key", "n"]
            )


def _most_frequent(counts: DataFrame, total: str, most: int) -> Column:
    """Condition on ``total`` that at most ``most`` rows of ``counts`` meet, the highest ones.

    The driver sees one row per different total, in steps of a few percent.
    """
    step = F.floor(F.log(F.col(total)) * 32)
    levels = sorted(((r["level"], r["rows"]) for r in counts.where(F.col(total) > 0).groupBy(step.alias("level")).agg(F.count("*").alias("rows")).collect()), reverse=True)
    kept, least = 0, float("inf")
    for level, rows in levels:
        kept += rows
        if kept > most:
            break
        least = level
    return step >= F.lit(least)


def _columns(rows: DataFrame, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a table of bounded size."""
    table = rows.select("key", value).toArrow()
    return table.column("key").to_numpy(), table.column(value).to_numpy()


def scores(
    documents: DataFrame, number: str, text: str, learn: Column, common_grams: int = COMMON_GRAMS, common_words: int = COMMON_WORDS
) -> DataFrame:
    """``number``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` of every document.

    Both models learn from the documents where ``learn`` holds.  Text counts in
    lower case (A-Z); its tokens are the words between white space and one end.
    ``base_score`` is the log10 probability under word counts with half a count
    added, ``score`` the one of all bytes and the end under the byte model.
    Null and empty texts consist of their end.  One row per input row.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "language-model")
    source = documents.select(F.col(number).alias("number"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    training = source.where("learn")
    counts = source.select("learn", "text").mapInArrow(_count, "word boolean, key long, n long")
    counts = space.save(counts.groupBy("word", "key").agg(F.sum("n").alias("n")))
    known = counts.where("word").select("key", "n")
    texts = training.count()
    row = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = row[0] + texts, row[1] + (texts > 0)

    word_keys, word_counts = _columns(known.where(_most_frequent(known, "n", common_words)).orderBy("key"))
    likely = log_probabilities(space, counts.where("not word").select("key", "n"))
    gram_keys, gram_scores = _columns(likely.where(_most_frequent(likely, "n", common_grams)).orderBy("key"), "score")
    shared = spark.sparkContext.broadcast((gram_keys, gram_scores, word_keys, word_counts))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_keys, gram_scores, word_keys, word_counts = shared.value
        common = CommonGrams(gram_keys.view(np.uint64), gram_scores)
        for batch, data, offsets in tb.slices(batches, "text"):
            data = tb.lower(data)
            hashes, first = _word_hashes(data, offsets)
            hashes = hashes.view(np.int64)
            logs, known_words, rare = np.zeros(len(hashes)), np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
            if len(word_keys):
                at = np.minimum(np.searchsorted(word_keys, hashes), len(word_keys) - 1)
                rare = word_keys[at] != hashes
                logs = np.where(rare, 0, np.log10(word_counts[at] + 0.5))
                known_words = (~rare).astype(np.int64)
            frame, moved = framed(data, offsets)
            codes = grams(frame, moved)
            each, unusual = common(codes)
            ends = offsets + np.arange(len(offsets))

            def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                sums = np.concatenate(([0], np.cumsum(values, dtype=values.dtype if values.dtype == np.int64 else float)))
                return sums[bounds[1:]] - sums[bounds[:-1]]

            left = np.concatenate(([0], np.cumsum(rare)))[first].astype(np.int32)
            left_grams = np.concatenate(([0], np.cumsum(unusual)))[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), pa.array(np.diff(first) + 1), pa.array(total(known_words, first)),
                 pa.array(total(logs, first)), pa.array(total(each, ends)), pa.ListArray.from_arrays(left, hashes[rare]),
                 pa.ListArray.from_arrays(left_grams, codes[unusual].view(np.int64))],
                names=["number", "n_tokens", "n_known", "logs", "common", "rare", "grams"],
            )

    kind = dict(source.dtypes)["number"]
    weighed = source.select("number", "text").mapInArrow(
        weigh, f"number {kind}, n_tokens long, n_known long, logs double, common double, rare array<long>, grams array<long>"
    )
    weighed = space.save(weighed.withColumn("place", F.monotonically_increasing_id()))
    rare = weighed.select("place", F.explode("rare").alias("key")).join(known, "key", "left")
    rare = rare.select("place", F.col("n").isNotNull().cast("long").alias("more"), F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("rest"), F.lit(0.0).alias("bytes"))
    unusual = weighed.select("place", F.explode("grams").alias("key")).join(likely, "key")
    rare = rare.union(unusual.select("place", F.lit(0), F.lit(0.0), "score"))
    rare = rare.groupBy("place").agg(*(F.sum(c).alias(c) for c in ("more", "rest", "bytes")))
    end_log = float(np.log10(texts + 0.5))
    unit = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return weighed.drop("rare", "grams").join(rare, "place", "left").select(
        F.col("number").alias(number), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rest", F.lit(0.0)) + end_log - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("common") + F.coalesce("bytes", F.lit(0.0))).alias("score"),
    )
