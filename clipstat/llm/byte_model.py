"""Prediction by partial matching over bytes.

A context predicts the bytes that followed it by their counts and leaves an
escape share, as large as the number of different bytes it has seen, to the
next shorter context, from which the bytes already considered are excluded.
Counts and probabilities of all contexts are tables, so the model grows with
the text it learns from; ``CommonGrams`` looks up the frequent ones in memory.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstat.llm.workspace import Workspace

ORDER = 5
_SLOTS = 21  # bits of the look-up table's size


def framed(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Texts with ``order`` zero bytes before each and one as its end, and new offsets.

    Zero bytes within a text read as ones.
    """
    texts = len(offsets) - 1
    moved = offsets + (order + 1) * np.arange(texts + 1)
    frame = np.zeros(int(moved[-1]), np.uint8)
    frame[np.arange(len(data)) + np.repeat((order + 1) * np.arange(texts) + order, np.diff(offsets))] = np.maximum(data, 1)
    return frame, moved


def grams(frame: np.ndarray, moved: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each byte of the texts, end included, behind its ``order`` bytes of context, as one number."""
    if not len(frame):
        return np.zeros(0, np.uint64)
    codes = np.zeros(len(frame) - order, np.uint64)
    for i in range(order + 1):
        codes = (codes << np.uint64(8)) | frame[i : len(frame) - order + i]
    inside = np.ones(len(codes), bool)
    for i in range(order):  # what would run from one text into the next
        inside[moved[1:-1] - 1 - i] = False
    return codes[inside]


def log_probabilities(space: Workspace, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``key``, ``n`` and ``score`` (log10 probability of the last byte) of every gram.

    ``counts`` has each gram to score once, with ``n``, how often it was
    learnt, 0 included.  A context that was never learnt leans on the next
    shorter one; without any count all bytes are equally likely.
    """
    levels = [counts]
    for length in range(order, 0, -1):
        shorter = F.col("key").bitwiseAND((1 << 8 * length) - 1)
        levels.append(space.save(levels[-1].groupBy(shorter.alias("key")).agg(F.sum("n").alias("n"))))
    found = None
    for length, own in enumerate(reversed(levels)):
        if found is None:
            joined = own.withColumns({"n_below": F.lit(1), "total_below": F.lit(256), "score_below": F.lit(-math.log10(256))})
        else:
            below = found.select(F.col("key").alias("short"), *(F.col(c).alias(f"{c}_below") for c in ("n", "total", "score")))
            joined = own.join(below, F.col("key").bitwiseAND((1 << 8 * length) - 1) == F.col("short"))
        context = Window.partitionBy(F.shiftright("key", 8))  # at most 256 rows
        learnt = F.col("n") > 0
        found = (
            joined.withColumn("kinds", F.count_if(learnt).over(context))
            .withColumn("seen", F.sum("n").over(context))
            .withColumn("taken", F.sum(F.when(learnt, F.col("n_below")).otherwise(0)).over(context))
            .withColumn("escape", F.when(F.col("kinds") < 256, F.col("kinds")).otherwise(0))
            .withColumn("total", F.col("seen") + F.col("escape"))
        )
        spare = (F.col("total_below") - F.col("taken")) / F.col("total_below")
        score = (
            F.when(learnt, F.log10(F.col("n") / F.col("total")))
            .when(F.col("seen") == 0, F.col("score_below"))
            .otherwise(F.col("score_below") + F.log10(F.col("escape") / F.col("total") / spare))
        )
        found = found.select("key", "n", "total", score.alias("score"))
    return space.save(found.select("key", "n", "score"))


class CommonGrams:
    """Scores of the frequent grams, for look-ups of many grams at once."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray) -> None:
        """From sorted keys and their scores."""
        self._keys, self._scores = keys, scores
        self._slots = np.zeros(1 << _SLOTS, np.int32)
        self._slots[self._slot(keys)] = np.arange(len(keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, 0 where it isn't a frequent one, and which ones aren't."""
        if not len(self._keys):
            return np.zeros(len(codes)), np.ones(len(codes), bool)
        row = self._slots[self._slot(codes)]
        missed = np.flatnonzero(self._keys[row] != codes)
        row[missed] = np.minimum(np.searchsorted(self._keys, codes[missed]), len(self._keys) - 1)
        rare = self._keys[row] != codes
        return np.where(rare, 0, self._scores[row]), rare
