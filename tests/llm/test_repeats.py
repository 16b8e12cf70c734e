"""Removal of repeated strings against plain searches."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipstat.llm import repeated_passages, repeated_strings
from clipstat.llm.fm_index import FMIndex
from clipstat.llm.textbytes import SpanHasher
from tests.llm.made import SCHEMA, invented


def _without(texts, length):
    """Kept bytes and removed runs of each text, by listing all strings."""
    places = defaultdict(list)
    for i, t in enumerate(texts):
        for at in range(len(t) - length + 1):
            places[t[at : at + length]].append((i, at))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at : at + length] = b"\1" * length
    return [
        (len(t), sum(g), sum(b and not (k and g[k - 1]) for k, b in enumerate(g)), bytes(b for b, x in zip(t, g, strict=True) if not x))
        for t, g in zip(texts, gone, strict=True)
    ]


@pytest.mark.parametrize("length", [200, 60])
def test_kept_bytes_match_a_plain_search(spark, length):
    rows = invented(31, 150, words=80)
    draw = random.Random(4)
    passage = "".join(draw.choices("xyz é", k=230))
    for i in range(0, 60, 3):  # a passage inside other text, sometimes cut a little
        rows[i] = (i, "".join(draw.choices("pqrs ", k=draw.randint(0, 300))) + passage[draw.randint(0, 40) :] + "end", *rows[i][2:])
    rows += [(900, "a" * 450, None, None, 0), (901, passage, None, None, 0), (901, passage, None, None, 0), (None, None, None, None, 0)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("kept", F.lit(1))
    found = repeated_strings.without_repeats(frame, length=length).collect()
    expected = _without([(t or "").encode() for _, t, *_ in rows], length)
    assert sum(e[1] > 0 for e in expected) > 20
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter(
        (i, *e) for (i, *_), e in zip(rows, expected, strict=True)
    )


def test_strings_that_share_only_their_first_half_stay(spark):
    # Invented bytes: two different endings whose hashes agree in the upper 32 bits.
    endings = np.random.default_rng(8).integers(97, 123, (400_000, 100), dtype=np.uint8)
    begins = np.arange(0, 10_000_000, 100)
    hashes = np.concatenate([SpanHasher(part.ravel())(begins, begins + 100) for part in np.split(endings, 4)]) >> np.uint64(32)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])[0]
    one, two = (endings[i].tobytes().decode() for i in order[same : same + 2])
    assert one != two
    draw = random.Random(9)
    heads = ["".join(draw.choices("abcdefgh", k=100)) for _ in range(40)]
    rows = [(i, head + end) for i, (head, end) in enumerate((h, e) for h in heads for e in (one, two))]
    found = repeated_strings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 80 and not any(r.n_removed for r in found)


def test_many_equal_rows_lose_all_that_a_string_covers(spark):
    draw = random.Random(3)
    text, other, short = ("".join(draw.choices("abcdefgh", k=n)) for n in (310, 500, 199))
    same = spark.range(20_000).select(F.lit(7).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    near = [(7, text + "!"), (8, other[:100] + text[50:260] + other[100:]), (9, other), (5, short), (5, short), (5, None), (5, None), (6, ""), (6, "")]
    found = repeated_strings.without_repeats(same.union(spark.createDataFrame(near, "doc_id long, text string")))
    rows = [(7, text), (7, text), *near]  # two copies decide alike
    expected = Counter((i, *e) for (i, _), e in zip(rows, _without([(t or "").encode() for _, t in rows], 200), strict=True))
    expected[7, 310, 310, 1, b""] += 20_000 - 2
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == expected


def test_no_documents_have_no_repeats(spark):
    assert repeated_strings.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shard", [20_000, 5])
def test_kept_words_match_a_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    rows = invented(41, 200, words=60)
    draw = random.Random(5)
    passage = draw.choices(["u", "v", "w", "uv", "vw"], k=25)
    for i in range(1, 90, 3):
        rows[i] = (i, " ".join([*draw.choices("pqrs", k=draw.randint(0, 30)), *passage[draw.randint(0, 9) :], str(i)]), *rows[i][2:])
    rows += [(None, rows[1][1], None, None, 0), (901, "la " * 40, None, None, 0), (902, "la " * 14, None, None, 0), (902, "la " * 14, None, None, 0)]
    draw.shuffle(rows)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    lowest = {}
    for (i, *_), words in zip(rows, texts, strict=True):
        for at in range(len(words) - 12):
            key = tuple(words[at : at + 13])
            lowest[key] = min(lowest.get(key, 1e9), 1e9 if i is None else i)
    expected = Counter()
    for (i, *_), words in zip(rows, texts, strict=True):
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if lowest[tuple(words[at : at + 13])] < (1e9 if i is None else i):
                gone[at : at + 13] = [True] * 13
        expected[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)] += 1
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit(1))
    found = repeated_passages.without_repeats(frame).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found) == expected
    assert sum(r.n_removed > 0 for r in found) > 30
    assert repeated_passages.without_repeats(frame.limit(0)).count() == 0


def test_many_equal_rows_are_searched_once(spark):
    words = [f"w{k}" for k in range(30)]
    text = " ".join(words)
    same = spark.range(20_000).select(F.lit(7).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    others = [(3, " ".join(words[5:20])), (9, text), (9, text), (7, None), (7, None), (7, ""), (7, "")]
    found = repeated_passages.without_repeats(same.union(spark.createDataFrame(others, "doc_id long, text string")))
    kept = " ".join(words[:5] + words[20:])
    assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found.collect()) == {
        (7, 30, 15, kept): 20_000, (3, 15, 0, " ".join(words[5:20])): 1, (9, 30, 30, ""): 2, (7, 0, 0, ""): 4,
    }


def test_a_very_frequent_passage_fills_no_shard(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", 5)
    look_up = repeated_passages._look_up

    def bounded(length):
        search = look_up(length)

        def checked(batches):
            batches = list(batches)
            sizes = Counter(s for b in batches for s in b.column("shard").to_pylist())
            if max(sizes.values(), default=0) > 20:
                raise ValueError("too many contexts in one shard")
            yield from search(iter(batches))

        return checked

    monkeypatch.setattr(repeated_passages, "_look_up", bounded)
    passage = [f"p{k}" for k in range(13)]
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(20)), *passage, *(f"b{i}x{k}" for k in range(20))])) for i in range(80)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {i: 13 if i else 0 for i in range(80)}


def test_index_finds_every_match():
    draw = np.random.default_rng(6)
    symbols = np.append(draw.integers(0, 5, 400), 0)
    index = FMIndex(symbols)
    patterns = draw.integers(1, 5, (60, 3))
    for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
        expected = [i for i in range(399) if (symbols[i : i + 3] == pattern).all()]
        assert sorted(index.order[low:high]) == expected
