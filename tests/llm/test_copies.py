"""Near copies of documents and vectors against comparisons of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clipstat.llm import embeddings, near_duplicates
from clipstat.llm.links import components
from clipstat.llm.workspace import Workspace
from tests.llm.made import SCHEMA, invented

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(ids, linked):
    """Smallest id that each of ``ids`` reaches, by plain search."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                a_top, b_top = top(a), top(b)
                root[max(a_top, b_top)] = min(a_top, b_top)
    return {i: top(i) for i in ids}


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_document_groups_match_all_pairs(spark):
    rows = invented(11, 260, words=90)
    sets = {i: _shingles(t) for i, t, *_ in rows}
    expected = _components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert len(set(expected.values())) < len(rows) - 40
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("x")).withColumn("v", F.lit(1))
    found = near_duplicates.groups(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    test_document_groups_match_all_pairs(spark)


def test_null_ids_repeated_rows_and_no_rows(spark):
    same = "one two three four five six seven"
    rows = [(None, same), (4, same), (4, same), (None, None), (5, ""), (None, "alone in the world"), (6, None)]
    found = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        [(None, 4, False), (4, 4, True), (4, 4, True), (None, None, True), (5, 5, True), (None, None, True), (6, 6, True)]
    )
    assert near_duplicates.groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 8))
    rows = []
    for i in range(500):
        vector = centres[draw.integers(30)] + draw.normal(size=8) * draw.choice([0, 0.05, 0.12, 0.3])
        rows.append((i, [float(np.float32(x)) for x in vector * draw.choice([1, 2])], int(draw.choice([1, 1, 2]))))
    rows += [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] * 8, 1), (503, [None, 1.0], 1), (504, rows[0][1], None), (505, [], 1)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, k in rows[:500]}
    label = {i: k for i, _, k in rows}
    linked = lambda a, b: a in units and b in units and label[a] == label[b] and units[a] @ units[b] >= 0.98
    ids = [r[0] for r in rows]
    expected = _components(ids, linked)
    links = {a: sum(a != b and linked(a, b) for b in ids) for a in ids}
    assert sum(links.values()) > 500
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("n", F.lit(1))
    found = embeddings.linked_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (links[i], expected[i], expected[i] == i) for i in ids
    }
    assert embeddings.linked_vectors(frame.limit(0)).count() == 0


def test_few_pivots_are_drawn_from_a_very_large_label(spark):
    vectors = spark.range(200_000).withColumn("of", F.lit(1 << 31))
    assert vectors.where(embeddings._is_pivot("id", "of")).count() <= 2
    cells = spark.range(200_000).withColumn("of", F.lit(200_000))
    assert 20 < cells.where(embeddings._is_pivot("id", "of")).count() < 90  # 49 on average


def test_components_of_a_long_chain(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(1000, 1001), (1001, 1002), (2000, 2000)], "a long, b long")
    found = components(Workspace(spark, "test"), chain.union(apart)).collect()
    groups = Counter(r.root for r in found)
    assert sorted(groups.values()) == [1, 3, 501]
