"""Likelihoods against word counts in plain Python and held-out text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipstat.llm import byte_model, language_model
from clipstat.llm.workspace import Workspace
from tests.llm.made import SCHEMA, invented


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("common_words", [0, 50, 1 << 17])
def test_scores_match_plain_counts_and_contexts_help_on_held_out_text(spark, common_words):
    rows = invented(21, 150) + [(None, None, None, None, 0), (900, "same same", None, None, 9), (900, "same same", None, None, 9)]
    held = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1 for i, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if not held[i] for w in [*_words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    learn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 != 1
    found = language_model.scores(frame, "doc_id", "text", learn, common_words=common_words).collect()
    expected = Counter()
    for i, t, *_ in rows:
        tokens = [*_words(t), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        expected[i, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    letters = Counter(b for i, t, *_ in rows if not held[i] for b in [*" ".join(_words(t)).encode(), None])
    share = {b: math.log10(n / sum(letters.values())) for b, n in letters.items()}
    alone = sum(share[b] for i, t, *_ in rows if held[i] for b in [*" ".join(_words(t)).encode(), None])
    assert sum(r.score for r in found if held[r.doc_id]) > 0.8 * alone  # contexts save a fifth over letters alone


def test_counts_of_very_frequent_words_stay_exact(spark):
    keys, counts = language_model._columns(spark.createDataFrame([(7, 6_400_000_000)], "key long, n long"))
    assert keys.tolist() == [7] and counts.tolist() == [6_400_000_000]


def test_no_documents_give_no_scores(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model.scores(empty, "doc_id", "text", F.lit(True)).count() == 0


def test_nothing_learnt_makes_all_bytes_alike(spark):
    found = language_model.scores(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), "doc_id", "text", F.lit(False)).first()
    assert found.score == pytest.approx(-4 * math.log10(256), abs=0.01) and found.n_known == 0 and found.train_tokens == 0


def test_probabilities_after_each_context_add_up_to_one(spark):
    data = np.frombuffer(b"abracadabraabracadabra", np.uint8)
    grams = byte_model.grams(*byte_model.framed(data, np.array([0, 11, 11, 22])))
    assert len(grams) == len(data) + 3
    learnt = Counter(grams.tolist())
    contexts = {g >> 8 for g in learnt} | {int.from_bytes(b"xyzra"), int.from_bytes(b"vwxyz")}
    rows = [(c << 8 | b, learnt[c << 8 | b]) for c in contexts for b in range(256)]
    found = byte_model.log_probabilities(Workspace(spark, "test"), spark.createDataFrame(rows, "key long, n long")).collect()
    sums = Counter()
    for r in found:
        sums[r.key >> 8] += 10**r.score
    assert set(sums) == contexts and all(total == pytest.approx(1, abs=1e-9) for total in sums.values())
    assert {r.key: r.score for r in found}[int(grams[0])] > math.log10(1 / 3)


def test_every_context_counts_however_few_grams_are_kept_in_memory(spark):
    draw = np.random.default_rng(12)
    texts = ["".join(map(chr, draw.integers(97, 123, 3000))) for _ in range(60)]  # about 180,000 contexts, each seen once
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [language_model.scores(frame, "doc_id", "text", F.lit(True), **most).collect() for most in ({}, {"common_grams": 0}, {"common_grams": 500})]
    scores = [{r.doc_id: r.score for r in rows} for rows in found]
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(scores[2])
    assert min(scores[0].values()) > -3001 * 0.4  # a context seen once gives its byte half
