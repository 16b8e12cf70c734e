"""Removal of word passages that an earlier document already has.

Passages that can repeat are dealt to shards by the run of words that anchors
them (see ``repeats``), so equal ones meet in one shard.  Each shard builds a
compressed FM-index and looks every passage up by backward search; the
matches' lowest document id decides.  An anchor with more passages than a shard
takes has no shard: the lowest id of each of its strings is an aggregate, which
stays small however often one string occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm import textbytes as tb
from clipstat.llm.fm_index import FMIndex
from clipstat.llm.grouped import group_starts, whole_groups
from clipstat.llm.repeats import CONTEXTS, contexts, covered, cut, one_of_each, span, suspects
from clipstat.llm.rows import row_key
from clipstat.llm.workspace import Workspace

LENGTH = 13
GRAM = 5
SHARD = 20_000  # contexts that a shard indexes, about
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LAST = (1 << 63) - 1


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = tb.words(data, offsets)
    return tb.SpanHasher(data)(starts, ends), first


def _contexts(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = min(GRAM, length)
        for batch, data, offsets in tb.slices(batches, "text"):
            words, bounds = _hashed_words(data, offsets)
            grams = tb.runs_of(words, gram)
            text, first, last, anchor = contexts(grams, bounds, length, gram)
            whole = tb.mix(tb.SpanHasher(words)(first, last + length) + (anchor - first).astype(np.uint64))
            columns = [batch.column(c).to_numpy()[text] for c in ("rank", "row")]
            place = bounds[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[anchor].view(np.int64)), pa.array(whole.view(np.int64)), *map(pa.array, columns),
                 pa.array((first - place).astype(np.int32)), pa.array((last - place).astype(np.int32))],
                names=["g", "c", "rank", "row", "first", "last"],
            )

    return find


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Text, anchor, first start and number of starts of the contexts in ``open``."""
    places = batch.column("open")
    g, spans = (c.to_numpy() for c in places.flatten().flatten())
    owner = np.repeat(np.arange(batch.num_rows), np.asarray(places.value_lengths()))
    return owner, g, spans >> 32, spans & ((1 << 32) - 1)


def _passages(length: int, shards: int):
    """The words of every open context, for the shard of its anchor."""

    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches, "text"):
            words, bounds = _hashed_words(data, offsets)
            owner, g, first, size = _listed(batch)
            size = size + length - 1
            own = words[tb.ranges(first + bounds[owner], size)].view(np.int64)
            ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(g % shards), *(pa.array(batch.column(c).to_numpy()[owner]) for c in ("rank", "row")),
                 pa.array(first.astype(np.int32)), pa.ListArray.from_arrays(ends, own)],
                names=["shard", "rank", "row", "first", "words"],
            )

    return list_


def _strings(length: int):
    """The hash of every string of the open contexts."""

    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches, "text"):
            words, bounds = _hashed_words(data, offsets)
            owner, g, first, size = _listed(batch)
            at, context = tb.ranges(first, size), np.repeat(np.arange(len(size)), size)
            owner = owner[context]
            hashes = tb.runs_of(words, length)[at + bounds[owner]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(g[context]), pa.array(hashes.view(np.int64)),
                 *(pa.array(batch.column(c).to_numpy()[owner]) for c in ("rank", "row")), pa.array(at.astype(np.int32))],
                names=["g", "string", "rank", "row", "at"],
            )

    return list_


def _look_up(length: int):
    """Strings of a shard that also start in a document of lower rank."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            bounds = group_starts(table.column("shard").to_numpy())
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                shard = table.slice(low, high - low).combine_chunks()
                lists = shard.column("words").combine_chunks()
                size = np.asarray(lists.value_lengths()).astype(np.int64)
                words = lists.flatten().to_numpy()
                symbols = np.zeros(len(words) + len(size), np.int64)  # 0 ends each passage
                begins = np.cumsum(size + 1) - size - 1
                symbols[tb.ranges(begins, size)] = np.unique(words, return_inverse=True)[1] + 1
                index = FMIndex(symbols)
                count = size - length + 1
                at, owner = tb.ranges(begins, count), np.repeat(np.arange(len(size)), count)
                rank = shard.column("rank").to_numpy()
                ranks = rank[np.searchsorted(begins, index.order, "right") - 1]
                first, end = index.search(symbols[at[:, None] + np.arange(length)])
                places, which = np.unique(first, return_inverse=True)
                ends = np.zeros(len(places), np.int64)
                ends[which] = end
                edges = np.column_stack([places, ends]).ravel()
                lowest = np.minimum.reduceat(np.append(ranks, _LAST), edges)[::2] if len(edges) else edges
                later = np.flatnonzero(lowest[which] < rank[owner])
                place = shard.column("first").to_numpy()[owner] + at - begins[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.column("row").to_numpy()[owner[later]]), pa.array(place[later].astype(np.int32))], names=["row", "at"]
                )

    return search


def without_repeats(documents: DataFrame, number: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``number``, ``n_words``, ``n_removed`` and ``kept`` (bytes) of every document.

    A word goes if a passage of ``length`` words over it also starts in a
    document with a lower id; passages are judged on the input.  ``kept`` has
    the other words, joined by one space.  A null id comes after all others,
    and documents with equal ids don't repeat each other.  Null texts have no
    words.  Equal rows are searched once, however many there are.
    """
    space = Workspace(documents.sparkSession, "repeated-passages")
    rank = F.coalesce(F.col(number).cast("long"), F.lit(_LAST))
    source = documents.select(
        F.col(number).alias("number"), rank.alias("rank"), row_key(number, text).alias("row"), F.col(text).alias("text")
    )
    _, once = one_of_each(space, source.select("rank", "row", "text"))
    table = space.save(once.mapInArrow(_contexts(length), CONTEXTS))
    found = space.save(suspects(table, earlier=True))
    space.drop(table)
    open_ = found.where("open")
    shards = int(open_.count() // SHARD) + 1
    heavy = open_.groupBy("g").agg(F.count("*").alias("of")).where(F.col("of") > SHARD)
    heavy = space.save(heavy.select("g"))

    def with_texts(chosen: DataFrame) -> DataFrame:
        place = F.struct("g", span("first", "last - first + 1").alias("span"))
        listed = chosen.groupBy("row").agg(F.collect_set(place).alias("open"))
        return once.join(listed, "row").select("rank", "row", "text", "open")

    strings = with_texts(open_.join(heavy, "g", "left_semi"))
    strings = space.save(strings.mapInArrow(_strings(length), "g long, string long, rank long, row long, at int"))
    lowest = strings.groupBy("g", "string").agg(F.min("rank").alias("lowest"), F.max("rank").alias("highest"))
    lowest = space.save(lowest.where("lowest < highest").drop("highest"))
    frequent = space.save(strings.join(lowest, ["g", "string"]).where("rank > lowest").select("row", "at"))
    passages = with_texts(open_.join(heavy, "g", "left_anti")).mapInArrow(
        _passages(length, shards), "shard long, rank long, row long, first int, words array<long>"
    )
    later = space.save(passages.repartition("shard").sortWithinPartitions("shard").mapInArrow(_look_up(length), "row long, at int"))
    spans = found.where("settled").select("row", span("first", f"last - first + {length}").alias("span"))
    spans = spans.union(later.union(frequent).select("row", span("at", str(length)).alias("span")))

    def describe(data: bytes, own: np.ndarray) -> tuple:
        words = _WORD.findall(data)
        if not len(own):
            return len(words), 0, b" ".join(words)
        gone = covered(own, len(words))
        return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])

    result = cut(source, spans, "n_words long, n_removed long, kept binary", describe)
    return result.withColumnRenamed("number", number)
