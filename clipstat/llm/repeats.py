"""Finding repeated strings without comparing every position of the corpus.

Every string of a fixed length holds an anchor: the short run with the lowest
hash in it.  Equal strings have equal anchors at equal places, so strings
that share an anchor position form one context, and only contexts whose anchor
run occurs again can hold a repeated string.  Contexts are sorted by anchor;
equal ones settle each other, and what remains is a small part of the corpus
that an exact search then looks at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm.grouped import group_starts
from clipstat.llm.workspace import Workspace

CONTEXTS = "g long, c long, rank long, row long, first int, last int"
SUSPECTS = "row long, g long, first int, last int, settled boolean, open boolean"


def contexts(grams: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Contexts of all strings of ``length`` units: text, first and last start, anchor.

    ``grams`` has the hash of the ``gram`` units from each unit on, and
    ``bounds`` where each text's units begin.  Starts are places in ``grams``.
    """
    width = length - gram + 1
    count = int(bounds[-1]) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:count], low[width - span : width - span + count])
    starts = np.arange(count)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    inside = starts + length <= bounds[1:][owner]
    starts, owner, anchor = starts[inside], owner[inside], (low[inside] & np.uint64((1 << 32) - 1)).astype(np.int64)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    return owner[new], starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]


def suspects(table: DataFrame, earlier: bool) -> DataFrame:
    """Contexts that hold a repeated string, or may.

    Sampled splitters range-partition the contexts by anchor, and each
    partition is sorted.  ``settled`` contexts repeat in full; ``open`` ones
    need the exact search, one for each different context of a shared anchor.
    With ``earlier``, only a context of lower ``rank`` settles another.
    Anchors at the edge of a batch or partition stay open, as their
    neighbours may be on the other side.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            g, c, rank = (batch.column(k).to_numpy() for k in ("g", "c", "rank"))
            by_anchor = group_starts(g)
            new = np.concatenate(([True], (g[1:] != g[:-1]) | (c[1:] != c[:-1])))
            run = np.cumsum(new) - 1
            starts = np.flatnonzero(new)
            size = np.diff(np.append(starts, len(g)))
            anchor = np.repeat(np.arange(len(by_anchor) - 1), np.diff(by_anchor))
            kinds = np.add.reduceat(new.astype(np.int64), by_anchor[:-1])
            kinds[[0, -1]] = 2
            lead = rank == rank[starts][run] if earlier else new
            settled = ~lead if earlier else size[run] > 1
            open_ = lead & (kinds[anchor] > 1)
            keep = np.flatnonzero(settled | open_)
            part = batch.take(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in ("row", "g", "first", "last")), pa.array(settled[keep]), pa.array(open_[keep])],
                names=["row", "g", "first", "last", "settled", "open"],
            )

    order = ["g", "c", "rank", "row", "first"]
    return table.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(classify, SUSPECTS)


def one_of_each(space: Workspace, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that occur again (``row``), and ``source`` with one row of each.

    Equal rows get equal results, so one of them is searched for all; only the
    texts of repeated rows are shuffled for that.
    """
    copied = space.save(source.groupBy("row").count().where("count > 1").select("row"))
    others = [c for c in source.columns if c != "row"]
    first = source.join(copied, "row", "left_semi").groupBy("row").agg(*[F.first(c).alias(c) for c in others])
    return copied, source.join(copied, "row", "left_anti").select("row", *others).union(first)


def span(first: str, size: str) -> F.Column:
    """Start and length of a span as one number, as ``cut`` reads it."""
    return F.expr(f"shiftleft(cast({first} as long), 32) + cast({size} as long)")


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places any of the spans covers."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, spans >> 32, 1)
    np.add.at(change, (spans >> 32) + (spans & ((1 << 32) - 1)), -1)
    return np.cumsum(change[:-1]) > 0


def cut(
    documents: DataFrame, spans: DataFrame, schema: str, describe: Callable[[bytes, np.ndarray], tuple]
) -> DataFrame:
    """Applies ``describe(text, spans)`` to every document; ``spans`` has ``row`` and ``span``."""
    own = spans.groupBy("row").agg(F.collect_list("span").alias("spans"))
    joined = documents.join(own, "row", "left").select("number", F.col("text").cast("binary").alias("text"), "spans")
    none = np.zeros(0, np.int64)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(",")]
        for batch in batches:
            places = batch.column("spans")
            found = [
                describe(text.as_py() or b"", np.asarray(s.values) if s.is_valid else none)
                for text, s in zip(batch.column("text"), places, strict=True)
            ]
            columns = [pa.array(v) for v in zip(*found, strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("number"), *columns], names=["number", *names])

    kind = dict(documents.dtypes)["number"]
    return joined.mapInArrow(apply, f"number {kind}, {schema}")
