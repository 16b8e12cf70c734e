"""How far the word use of a corpus's sources lies apart, language by language.

The distance of two sources is a sum over all terms of their language, most of
which at least one of them lacks.  A term-major index lists the sources that
have each term.  For each source the terms it has are scattered through that
index into a dense accumulator with a cell for every peer.  The cells start from
what the sum would be if the peers had none of these terms; the index then
corrects those that do.  Pairs of postings are never written out: a block of
the index leaves one partial sum for each pair of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.llm.workspace import Workspace

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
_SCALE = 1_000_000_000
_HELD = 1 << 18  # counts that a task holds before it passes them on
_ROWS = 256  # documents counted between two looks at that
_PIECE = 1 << 22  # bytes of a text whose words are listed at once
_BLOCK = 1 << 16  # postings in a block of the index
_MOST = 1 << 20  # postings in a block, and cells of its accumulators, at most
_LETTERS = bytes(range(65, 91)), bytes(range(97, 123))
_TO_WORDS = bytes(
    b if b >= 128 or b in _LETTERS[1] else b + 32 if b in _LETTERS[0] else 32 for b in range(256)
)  # A-Z as a-z, all other ASCII as a space


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    plain, begin = text.translate(_TO_WORDS), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + _PIECE)
        end = len(plain) if end < 0 else end
        yield plain[begin:end].split()
        begin = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up as far as memory allows."""

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, own in occurrences.items() for term, n in own.items()]
        lang, source, terms, times, held = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(source), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()),
             pa.array(held, pa.int64())],
            names=["lang", "source", "term", "n", "documents"],
        )

    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, len(b), _ROWS)):
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            seen: set[bytes] = set()
            for words in _word_lists(text.as_py()):
                occurrences[lang, source].update(words)
                seen.update(words)
            documents[lang, source].update(seen)
        if sum(map(len, occurrences.values())) > _HELD:
            yield counted()
            occurrences.clear()
            documents.clear()
    if any(occurrences.values()):
        yield counted()


def _share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, at least 1; exact at any count."""
    return F.expr(
        f"if({terms} = 0, 1L, 1L + ({_SCALE} * cast({count} + 2 as decimal(20, 0))) div ({total} + 2 * {terms}))"
    )


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The distance of two shares; the square stays below 2 ** 63."""
    return (p - q) ** 2 // (p + q)


def _accumulate(block: pa.Table) -> pa.Table:
    """Partial distances of the block's own sources to every peer of their language.

    Rows without a term are the peers with the share that a missing term has;
    the other rows are postings.
    """
    column = lambda name: block.column(name).to_numpy()
    is_peer = column("documents") == 0
    names = block.column("source").combine_chunks().dictionary_encode()
    # Peers by their order of names, so that each pair has one direction.
    order = np.argsort(np.array(names.dictionary.to_pylist(), object), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    peer = rank[names.indices.to_numpy()]
    missing, own, every = (np.zeros(len(order), np.int64) for _ in range(3))
    missing[peer[is_peer]] = column("p")[is_peer]
    own[peer[is_peer]] = column("own")[is_peer]
    every[peer[is_peer]] = column("terms")[is_peer]

    term = block.column("term").combine_chunks().filter(pa.array(~is_peer)).dictionary_encode().indices.to_numpy()
    by_term = np.argsort(term, kind="stable")
    term, holder, share = term[by_term], peer[~is_peer][by_term], column("p")[~is_peer][by_term]
    begins = np.searchsorted(term, np.arange(term[-1] + 2 if len(term) else 1))
    by_holder = np.argsort(holder, kind="stable")
    rows = np.searchsorted(holder[by_holder], np.arange(len(order) + 1))

    low, high, value = [], [], []
    for g in np.flatnonzero(own):
        mine = by_holder[rows[g]:rows[g + 1]]
        cells = np.zeros(len(order), np.int64)
        cells[g + 1:] = every[g] * _apart(missing[g], missing[g + 1:])  # as if neither had any term
        for p, times in zip(*np.unique(share[mine], return_counts=True), strict=True):
            cells += times * (_apart(p, missing) - _apart(missing[g], missing))  # as if no peer had g's terms
        first, last = begins[term[mine]], begins[term[mine] + 1]
        width = last - first
        at = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
        p = np.repeat(share[mine], width)
        later = holder[at] > g
        at, p = at[later], p[later]
        h, q = holder[at], share[at]
        np.add.at(cells, h, _apart(p, q) - _apart(p, missing[h]) - _apart(missing[g], q) + _apart(missing[g], missing[h]))
        others = np.delete(np.arange(len(order)), g)
        low.append(np.minimum(others, g))
        high.append(np.maximum(others, g))
        value.append(cells[others])
    listed = names.dictionary.take(pa.array(order))
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    low, high, value = joined(low), joined(high), joined(value)
    return pa.table({
        "lang": pa.repeat(block.column("lang")[0], len(low)), "low": listed.take(pa.array(low)),
        "high": listed.take(pa.array(high)), "value": pa.array(value),
    })


def audit(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Terms are runs of letters (any character beyond ASCII counts as one; A-Z as
    a-z) that occur in at least ``LEAST_DOCUMENTS`` documents of the language.
    A source's share ``p`` of a term is smoothed and taken in billionths; two
    shares lie ``(p - q) ** 2 / (p + q)`` apart, rounded down.  The result has ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (largest value
    first, then by item): part ``pair`` has every other source of the language
    with the distance over all terms, part ``term`` the ``TOP_TERMS`` terms
    furthest above their share in the whole language.

    Nulls count as empty strings.  Sources without any term still have their
    pairs; in a language without terms all distances are 0.  Each row counts as
    a document, repeated ones too.  An empty table gives no rows.
    """
    space = Workspace(documents.sparkSession, "divergence")
    plain = documents.select(*(
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))
    ))
    counts = (
        plain.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    same_term = Window.partitionBy("lang", "term")
    index = space.save(
        counts.withColumn("everywhere", F.sum("n").over(same_term))
        .withColumn("first", F.min("source").over(same_term) == F.col("source"))
        .withColumn("held", F.sum("documents").over(same_term))
        .where(F.col("held") >= LEAST_DOCUMENTS).drop("held")
    )
    languages = index.groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"), F.count("*").alias("postings")
    )
    groups = plain.select("lang", "source").distinct()
    size = F.greatest(F.lit(_BLOCK), F.least(F.col("sources") * F.col("sources"), F.lit(_MOST)))
    groups = space.save(
        groups.join(index.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
        .join(languages, "lang", "left").na.fill(0)
        .withColumn("blocks", F.ceil(F.col("postings") / size) + 1)
        .withColumn("parts", F.ceil(F.col("sources") * F.col("sources") / _MOST))
    )
    weighted = index.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    everyone = F.explode(F.expr("sequence(0L, parts - 1)"))
    peers = (
        groups.withColumn("part", everyone).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            "lang", "part", "block", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("documents"),
            _share("0", "total", "terms").alias("p"),
            (F.pmod(F.xxhash64("source"), "parts") == F.col("part")).cast("long").alias("own"),
            F.when(F.col("block") == 0, F.col("terms")).otherwise(0).alias("terms"),
        )
    )
    postings = weighted.withColumn("part", everyone).select(
        "lang", "part", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "documents", "p",
        F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("terms"),
    )
    sums = (
        peers.unionByName(postings).groupBy("lang", "part", "block")
        .applyInArrow(_accumulate, "lang string, low string, high string, value long")
        .groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    )
    both = F.explode(F.array(
        F.struct(F.col("low").alias("source"), F.col("high").alias("item")),
        F.struct(F.col("high").alias("source"), F.col("low").alias("item")),
    ))
    pairs = sums.select("lang", both.alias("x"), "value").select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    terms = (
        weighted.withColumn("q", _share("everywhere", "lang_total", "terms")).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
