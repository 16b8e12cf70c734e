"""Sharding, mixing, decontamination, quality and language against plain Python answers."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipstat.llm import languages, mixing, quality, queries, sharding
from tests.llm.made import SCHEMA, invented

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture()
def folder(spark, scratch):
    """A folder with invented documents and a benchmark that some of them repeat."""

    def write(rows, benchmark=(), labels=()):
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(benchmark), "item_id long, text string").write.mode("overwrite").parquet(
            f"{scratch}/benchmark.parquet"
        )
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(
            f"{scratch}/labels.parquet"
        )
        return scratch

    return write


ODD = [(None, None, None, None, None), (None, "a b", None, None, 3), (900, "same", "en", "a", 4), (900, "same", "en", "a", 4)]


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark, folder):
    rows = invented(1, 300) + ODD
    found = queries.document_shards(spark, folder(rows)).collect()
    assert Counter((r.doc_id, r.text_crc32, r.size) for r in found) == Counter(
        (i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for i, t, *_ in rows
    )
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, queries.SHARDS)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    again = queries.document_shards(spark, folder(rows)).collect()
    assert Counter(found) == Counter(again)


def test_mix_takes_target_words_and_at_most_three_passes(spark, folder):
    rows = [r for r in invented(2, 400) if r[3] != "b"] + [(901, "tiny source", None, "b", 11)] + ODD
    found = queries.source_mix(spark, folder(rows)).collect()
    sizes = defaultdict(int)
    for _, t, _, s, _ in rows:
        sizes[s] += len(SPACED.findall(t or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, full = {}, set()
    while True:  # reshare what the full sources can't take
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        unit = rest / sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else unit * weight[s] for s in order}
        over = {s for s in order if target[s] > 3 * sizes[s]} - full
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    source = {i: s for i, _, _, s, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[s]
        assert r.target == pytest.approx(target[s])
    assert {s: taken[s] for s in order} == pytest.approx(target, abs=1)


def test_shards_and_mix_describe_the_texts_they_put_out(spark, folder, monkeypatch):
    place, deal = folder(invented(8, 30)), queries.sharding.shuffled_shards
    monkeypatch.setattr(queries.sharding, "shuffled_shards", lambda *a: deal(*a).withColumn("text", F.lit("xy")))
    assert {(r.size, r.text_crc32) for r in queries.document_shards(spark, place).collect()} == {(10, zlib.crc32(b"xy"))}
    mix = mixing.mixed_pieces
    monkeypatch.setattr(mixing, "mixed_pieces", lambda *a: mix(*a).withColumn("piece", F.lit("")))
    assert {r.taken for r in queries.source_mix(spark, place).collect()} == {0}


def test_mixed_pieces_give_back_the_words_they_name(spark):
    rows = [(i, t, None, "a", 0) for i, t, *_ in invented(3, 80)]
    pieces = mixing.mixed_pieces(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source", ["doc_id", "text"], block=32)
    for r in pieces.where("taken > 0").collect():
        text = r.document.text
        assert SPACED.findall(r.piece) == SPACED.findall(text)[r.begin : r.begin + r.taken]
        assert r.piece in text and (r.piece == text or r.taken < r.size)


def test_items_that_share_a_window_are_all_listed(spark, folder):
    rows = [(1, "word " * 3000, "en", "a", 0), (2, "none", "en", "a", 0)]
    found = queries.benchmark_leaks(spark, folder(rows, [(i, "Word") for i in range(1000)])).collect()
    listed = hashlib.sha256(",".join(sorted(str(i) for i in range(1000))).encode()).hexdigest()
    assert {(r.doc_id, r.n_hit, r.n_items) for r in found} == {(1, 3000, 1000), (2, 0, 0)}
    assert {r.items_sha256 for r in found if r.contaminated} == {listed}


def test_documents_are_cut_before_they_meet_the_slots(spark):
    texts = [" ".join(f"w{i}" for i in range(n)) + " \n" for n in (500, 1, 31, 33)] + [None, ""]
    sizes = [len(SPACED.findall(t or "")) for t in texts]
    rows = [(i, t, size, 7 * i) for i, (t, size) in enumerate(zip(texts, sizes, strict=True))]
    cut = mixing._cut(spark.createDataFrame(rows, "n long, text string, size long, start long"), 32)
    assert "text" not in cut.columns
    found = defaultdict(list)
    for r in cut.orderBy("n", "block").collect():
        words = SPACED.findall(r.piece or "")
        assert len(words) == r.high - r.low <= 32
        found[r.n] += words
    assert [found[i] for i in range(len(texts))] == [SPACED.findall(t or "") for t in texts]


def test_a_shard_with_most_bytes_gets_more_buckets(spark):
    rows = spark.createDataFrame([(None, i) for i in range(500)] + [(i, i) for i in range(20)], "id long, n long")
    found = sharding.shuffled_shards(rows, "id", F.lit(10), 4, bucket_bytes=100).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values()) and len(found) == 520
    assert Counter((r.id, r.n) for r in found) == Counter(map(tuple, rows.collect()))


def _leaks(text, items):
    words = ALNUM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for number, item in items:
        own = ALNUM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i : i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(str(number))
    return len(words), len(hit), sorted(ids)


def test_leaks_match_a_plain_search(spark, folder):
    rows = invented(4, 120) + ODD
    texts = [t for _, t, *_ in rows if t and len(t.split()) > 30]
    benchmark = [(i, " ".join(texts[i].split()[5 + i : 20 + i]).title()) for i in range(12)]
    benchmark += [(20, "one"), (21, ""), (22, None), (3, "aa, aa!"), (23, "never seen words here")]
    found = queries.benchmark_leaks(spark, folder(rows, benchmark)).collect()
    leaks = [(i, *_leaks(t, benchmark)) for i, t, *_ in rows]
    expected = Counter((i, words, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest()) for i, words, hit, ids in leaks)
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found) == expected
    assert sum(r.contaminated for r in found) > 5


def test_digests_are_of_the_texts_that_stay(spark, folder):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    shared = " ".join(f"wörd{k}" for k in range(40))
    place = folder([(1, f"{shared} end", None, None, 0), (2, f"{shared}  öther words", None, None, 0), (3, None, None, None, 0)])
    found = {r.doc_id: r.kept_sha256 for r in queries.repeated_words(spark, place).collect()}
    assert found == {1: digest(f"{shared} end"), 2: digest("öther words"), 3: digest("")}
    found = {r.doc_id: r.kept_sha256 for r in queries.repeated_bytes(spark, place).collect()}
    assert found == {1: digest("end"), 2: digest(" öther words"), 3: digest("")}


def test_no_benchmark_means_no_leaks(spark, folder):
    found = queries.benchmark_leaks(spark, folder(invented(5, 20))).collect()
    assert len(found) == 20 and not any(r.contaminated for r in found)


def test_quality_ranks_held_out_documents(spark, folder):
    # Invented junk: the same made-up words with marks after each of them.
    rows = [(i, t if i % 3 else re.sub(r"(?<=\S)(?=\s|$)", "%%%", t or ""), *r) for i, t, *r in invented(6, 400)]
    labels = [(i, int(i % 3 > 0), 0) for i, t, *_ in rows if t and t.strip() and i % 2]
    found = {r.doc_id: r for r in queries.document_quality(spark, folder(rows + ODD[:2], [], labels)).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found.values())
    held = [(r.predicted, i % 3 > 0) for i, t, *_ in rows if len((t or "").split()) > 5 and (r := found[i]).held_out]
    assert np.mean([bool(p) == q for p, q in held]) > 0.95
    assert found[0].held_out == (zlib.crc32(b"0") % 3 == 1)


def test_quality_without_labels_scores_every_document_alike(spark, folder):
    found = queries.document_quality(spark, folder(invented(7, 20))).collect()
    assert {r.score for r in found} == {0.5}


def test_declared_language_and_host_decide_short_texts(spark):
    words = {"en": "the and that with have this from they", "de": "der und dass mit haben dies von sie"}
    # Invented pages: long ones teach the letters, the word "info" fits either language.
    rows = [(i, f"{words[t]} " * 9, t, f"{t}.example.{t}") for i, t in enumerate(["en", "de"] * 40)]
    rows += [(100, "info", "de", "de.example.de"), (101, "info", "en", "en.example.en"), (102, "info", None, "new.example.de")]
    rows += [(103, None, None, None), (104, "12 %%", "en", "en.example.en"), (105, words["de"] * 3, "en", "en.example.en"), (106, "A.", "en", "en.example.en")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string").withColumn("tag", F.lit(1))
    found = {r.doc_id: r for r in languages.identify(pages, "doc_id", "text", "lang", "host", ("de", "en")).collect()}
    assert len(found) == len(rows)
    assert [found[i].language for i in (100, 101, 102, 105, 106)] == ["de", "en", "de", "de", "en"]
    assert not found[103].accepted and not found[104].accepted


def test_empty_tables_give_empty_results(spark, folder):
    place = folder([])
    for job in (queries.document_shards, queries.source_mix, queries.benchmark_leaks, queries.document_quality, queries.document_languages):
        assert job(spark, place).count() == 0


def test_statistics_count_each_text_apart():
    data = np.frombuffer(b"ab ab\nab abxyz!", np.uint8)
    table = quality.statistics(data, np.array([0, 8, 8, 15]))
    assert np.expm1(table[:, 0]).round().tolist() == [3, 0, 1]
    assert table[:, 7].round(3).tolist() == [0.333, 0, 1]


