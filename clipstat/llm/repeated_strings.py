"""Removal of long repeated byte strings by sorting suffixes.

Suffixes compare by their first ``LENGTH`` bytes.  Sampled splitters
range-partition them by leading token, each partition is sorted, and equal
neighbours repeat each other, across partition borders too.  Only suffixes
that can repeat are sorted (see ``repeats``).  The leading token is a 32-bit
fingerprint of a string's first half, the second one a 64-bit fingerprint of
the whole string, so strings that share a half are still told apart by 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm import textbytes as tb
from clipstat.llm.repeats import CONTEXTS, contexts, covered, cut, one_of_each, span, suspects
from clipstat.llm.rows import row_key
from clipstat.llm.workspace import Workspace

LENGTH = 200
GRAM = 64
_SLICE = 1 << 19  # bytes of text that are hashed at once
_WHOLE = -1  # in place of the spans of a row that occurs again


def _contexts(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = min(GRAM, length)
        for batch, data, offsets in tb.slices(batches, "text", _SLICE):
            if len(data) < length:
                continue
            hashed = tb.SpanHasher(data)
            begins = np.arange(len(data) - gram + 1)
            text, first, last, anchor = contexts(hashed(begins, begins + gram), offsets, length, gram)
            whole = tb.mix(hashed(first, last + length) + (anchor - first).astype(np.uint64))
            rows = batch.column("row").to_numpy()[text]
            place = offsets[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed(anchor, anchor + gram).view(np.int64)), pa.array(whole.view(np.int64)), pa.array(np.zeros(len(rows), np.int64)),
                 pa.array(rows), pa.array((first - place).astype(np.int32)), pa.array((last - place).astype(np.int32))],
                names=["g", "c", "rank", "row", "first", "last"],
            )

    return find


def _suffixes(length: int):
    """Tokens of the suffixes of every open context."""

    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches, "text", _SLICE):
            hashed = tb.SpanHasher(data)
            spans = batch.column("spans")
            packed = spans.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.asarray(spans.value_lengths()))
            size = packed & ((1 << 32) - 1)
            at = tb.ranges((packed >> 32) + offsets[owner], size)
            owner = np.repeat(owner, size)
            lead = (hashed(at, at + length // 2) >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead.view(np.int32)), pa.array(hashed(at, at + length).view(np.int64)),
                 pa.array(batch.column("row").to_numpy()[owner]), pa.array((at - offsets[owner]).astype(np.int32))],
                names=["t1", "t2", "row", "at"],
            )

    return list_


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes equal to a neighbour, and the first and last suffix of the partition.

    ``edge`` is 1 for the partition's first row, 2 for its last, 3 for both.
    """
    names = ["t1", "t2", "row", "at"]
    held, before, edge = None, False, 1
    for batch in batches:
        if not batch.num_rows:
            continue
        table = {k: batch.column(k).to_numpy() for k in names}
        if held is not None:
            table = {k: np.concatenate([held[k], table[k]]) for k in names}
        same = (table["t1"][1:] == table["t1"][:-1]) & (table["t2"][1:] == table["t2"][:-1])
        equal = np.concatenate(([before], same)) | np.append(same, False)
        before = bool(same[-1]) if len(same) else before
        held = {k: v[-1:] for k, v in table.items()}
        edges = np.zeros(len(equal), np.int32)
        edges[0] = edge
        keep = np.flatnonzero((equal | (edges > 0))[:-1])
        if len(equal) > 1:
            edge = 0
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(table[k][keep]) for k in names), pa.array(equal[keep]), pa.array(edges[keep])], names=[*names, "equal", "edge"]
        )
    if held is not None:
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(held[k]) for k in names), pa.array([before]), pa.array([edge + 2], pa.int32())], names=[*names, "equal", "edge"]
        )


def _across_borders(edges: list) -> list[tuple[int, int]]:
    """Edge suffixes equal to the next partition's first or the previous one's last."""
    edges = sorted(edges, key=lambda r: (r.t1, r.t2, r.row, r.at))
    found = []
    for one, two in zip(edges[:-1], edges[1:], strict=True):
        if (one.t1, one.t2) == (two.t1, two.t2):
            found += [(one.row, one.at), (two.row, two.at)]
    return found


def without_repeats(documents: DataFrame, number: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``number``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every document.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in the same document or another; strings are judged on the input and
    never cross documents.  Null texts are empty.  Repeated rows repeat each
    other.  ``n_spans`` counts the removed runs.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "repeated-strings")
    source = documents.select(F.col(number).alias("number"), row_key(number, text).alias("row"), F.col(text).alias("text"))
    # Rows that occur again repeat all of their strings; one of each is searched, for the sake of the others.
    copied, once = one_of_each(space, source.select("row", "text"))
    table = space.save(once.mapInArrow(_contexts(length), CONTEXTS))
    found = space.save(suspects(table, earlier=False))
    space.drop(table)
    listed = found.where("open").groupBy("row").agg(F.collect_list(span("first", "last - first + 1")).alias("spans"))
    suffixes = once.join(listed, "row").select("row", "text", "spans")
    suffixes = space.save(suffixes.mapInArrow(_suffixes(length), "t1 int, t2 long, row long, at int"))
    order = ["t1", "t2", "row", "at"]
    ranked = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    equal = space.save(
        ranked.mapInArrow(_equal_neighbours, "t1 int, t2 long, row long, at int, equal boolean, edge int")
    )
    space.drop(suffixes)
    borders = _across_borders(equal.where("edge > 0").collect())  # two rows for each partition
    spans = (
        found.where("settled").select("row", span("first", f"last - first + {length}").alias("span"))
        .union(equal.where("equal").select("row", span("at", str(length)).alias("span")))
        .union(spark.createDataFrame(borders, "row long, at int").select("row", span("at", str(length)).alias("span")))
        .join(copied, "row", "left_anti")
        .union(copied.select("row", F.lit(_WHOLE).alias("span")))
    )

    def describe(data: bytes, own: np.ndarray) -> tuple:
        if not len(own):
            return len(data), 0, 0, data
        whole = own[0] == _WHOLE
        gone = np.full(len(data), len(data) >= length) if whole else covered(own, len(data))
        runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        return len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()

    result = cut(source, spans, "n_bytes long, n_removed long, n_spans long, kept binary", describe)
    return result.withColumnRenamed("number", number)
