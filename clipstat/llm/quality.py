"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each document becomes a short vector of transformed statistics.  Labelled
documents give one mean and one covariance per class; the covariances shrink
towards the pooled one and a small diagonal.  The score is the difference of
the two log densities (Mahalanobis distances from cached Cholesky factors)
plus the log prior odds, as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm import textbytes as tb

FEATURES = (
    "words", "word_bytes", "capitals", "digits", "marks", "rare_marks", "beyond_ascii",
    "distinct_words", "distinct_lines", "line_bytes", "marked_words", "short_words", "spread",
)
SHRINK = 0.1
RIDGE = 1e-3


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of distinct hashes among each text's own."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.diff(tb.distinct(hashes, owner, len(first) - 1)[1])


_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_DIGIT & ~_LETTER
_RARE_MARK = _MARK & ~np.isin(_BYTES, [ord(c) for c in ".,;:!?'\"()-"])


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero counts for an empty text."""
    size = np.diff(offsets).astype(float)
    starts, ends, first = tb.words(data, offsets)
    words = np.diff(first).astype(float)
    hashes = tb.SpanHasher(data)
    breaks = data == 10
    breaks[offsets[1:][size > 0] - 1] = True
    line_ends = np.flatnonzero(breaks) + 1
    line_first = np.searchsorted(line_ends, offsets, "right")
    line_starts = np.concatenate(([0], line_ends[:-1])) if len(line_ends) else line_ends
    lines = np.diff(line_first).astype(float)
    marks = np.concatenate(([0], np.cumsum(_MARK[data], dtype=np.int64)))
    letters = _counts(_LETTER[data], offsets)
    codes = np.bincount(
        np.repeat(np.arange(len(size)), np.diff(offsets)) * 256 + data, minlength=256 * len(size)
    ).reshape(-1, 256)
    shares = codes / np.maximum(size, 1)[:, None]
    entropy = -(shares * np.log(np.where(shares > 0, shares, 1))).sum(1)
    return np.column_stack([
        np.log1p(words),
        np.log1p(_share(size, words)),
        np.sqrt(_share(_counts(_CAPITAL[data], offsets), letters)),
        np.sqrt(_share(_counts(_DIGIT[data], offsets), size)),
        np.sqrt(_share(_counts(_MARK[data], offsets), size)),
        np.sqrt(_share(_counts(_RARE_MARK[data], offsets), size)),
        np.sqrt(_share(_counts(data > 127, offsets), size)),
        _share(_distinct(hashes(starts, ends), first), words),
        _share(_distinct(hashes(line_starts, line_ends), line_first), lines),
        np.log1p(_share(size, lines)),
        np.sqrt(_share(_per_text(marks[ends] - marks[starts] > 1, first), words)),
        _share(_per_text(ends - starts <= 3, first), words),
        entropy,
    ])


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def with_statistics(documents: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document and ``features``, an array of doubles."""
    source = documents.select(*keep, F.col(text).alias("_text"))
    schema = documents.select(*keep, F.array(F.lit(0.0)).alias("features")).schema

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches, "_text"):
            table = statistics(data, offsets)
            array = pa.ListArray.from_arrays(
                np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel()
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], array], names=[*keep, "features"])

    return source.mapInArrow(describe, schema)


@dataclass(frozen=True)
class Discriminant:
    """Per class: log weight, mean and inverse Cholesky factor of its covariance."""

    weights: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1; the prior alone where a class was never seen."""
        logs = [
            w - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) + np.log(np.diag(f)).sum()
            for w, m, f in zip(self.weights, self.means, self.factors, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, label: str, shrink: float = SHRINK, ridge: float = RIDGE) -> Discriminant:
    """Fits both classes from sums that Spark gathers over all labelled rows.

    ``label`` is 0 or 1; rows with another value or null are left out.  The
    sums have one row per class, whatever the number of documents.
    """
    d = len(FEATURES)
    x = [F.col("features")[i] for i in range(d)]
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(x)]
    sums += [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(d) for j in range(i, d)]
    known = labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("_label"))
    found = {row["_label"]: row for row in known.agg(F.count("*").alias("n"), *sums).collect()}
    count, mean, spread = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for c, row in found.items():
        count[c] = row["n"]
        mean[c] = [row[f"s{i}"] / row["n"] for i in range(d)]
        for i in range(d):
            for j in range(i, d):
                spread[c, i, j] = spread[c, j, i] = row[f"s{i}_{j}"] / row["n"] - mean[c, i] * mean[c, j]
    total = max(count.sum(), 1)
    pooled = (count[:, None, None] * spread).sum(0) / total
    if not count.all():  # one class only: both densities cancel and the prior decides
        mean[:], spread[:] = mean[count.argmax()], spread[count.argmax()]
    floor = ridge * np.diag(np.diag(pooled) + ridge)
    factors = [np.linalg.inv(np.linalg.cholesky((1 - shrink) * s + shrink * pooled + floor)) for s in spread]
    return Discriminant(np.log((count + 1) / (total + 2)), mean, np.array(factors))


def with_score(described: DataFrame, model: Discriminant) -> DataFrame:
    """Replaces ``features`` by ``score``, the probability of class 1."""
    keep = [c for c in described.columns if c != "features"]
    schema = described.select(*keep, F.lit(0.0).alias("score")).schema

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            columns = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.score(rows))], names=[*keep, "score"])

    return described.mapInArrow(rate, schema)
