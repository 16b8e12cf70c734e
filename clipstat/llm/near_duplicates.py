"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A signature holds ``POSITIONS`` minima of 16 bits.  Two documents within a
distance of differing positions have, by the pigeonhole principle, one of the
chunks with at most one difference if there are more than half as many chunks;
listing each chunk once per position left out therefore brings every such pair
together under a common key.  Documents that signatures connect are then
compared on their full shingle sets, so a link depends on the sets alone.

The distance follows from the similarity asked for: at most one in 100,000
pairs of sets at the threshold differs in more positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm import textbytes as tb
from clipstat.llm.grouped import group_starts, whole_groups
from clipstat.llm.links import components, join_roots
from clipstat.llm.rows import row_key
from clipstat.llm.workspace import Workspace

SHINGLE = 5
POSITIONS = 64
MISSED = 1e-5  # share of pairs at the threshold that signatures may miss
BLOCK = 2048  # documents of a group that a task compares with as many others

_draw = np.random.default_rng(5)
_FLIPS = _draw.integers(0, 1 << 32, POSITIONS, dtype=np.uint32)
_FACTORS = _draw.integers(0, 1 << 32, POSITIONS, dtype=np.uint32) | np.uint32(1)
_WEIGHTS = _draw.integers(1, 1 << 63, POSITIONS, dtype=np.uint64) | np.uint64(1)
_SEEDS = _draw.integers(1, 1 << 63, POSITIONS, dtype=np.uint64)


def reach(share: float) -> int:
    """Positions in which the signatures of two sets with similarity ``share`` may differ."""
    chances = [comb(POSITIONS, k) * (1 - share) ** k * share ** (POSITIONS - k) for k in range(POSITIONS + 1)]
    return next(d for d in range(POSITIONS + 1) if sum(chances[d + 1 :]) <= MISSED)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin.

    Words are lower-cased (A-Z).  A text with fewer words than a shingle has
    its whole sequence as the one shingle; one without words has none.
    """
    data = tb.lower(data)
    starts, ends, first = tb.words(data, offsets)
    hashes = tb.SpanHasher(data)(starts, ends)
    count = np.diff(first)
    texts = len(count)
    per = np.where(count >= SHINGLE, count - SHINGLE + 1, 0)
    long = tb.runs_of(hashes, SHINGLE)[tb.ranges(first[:-1], per)]
    owner = np.repeat(np.arange(texts), per)
    for length in range(1, SHINGLE):
        brief = np.flatnonzero(count == length)
        if len(brief):
            long = np.concatenate([long, tb.runs_of(hashes, length, 0x9FB21C651E98DF25 + 2 * length)[first[brief]]])
            owner = np.concatenate([owner, brief])
    hashes, place = tb.distinct(long, owner, texts)
    return tb.mix(hashes), place


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The low 16 bits of each permutation's minimum, for texts with shingles."""
    narrow = (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(first) - 1, POSITIONS), np.uint16)
    for i in range(POSITIONS):
        found[:, i] = np.minimum.reduceat((narrow ^ _FLIPS[i]) * _FACTORS[i], first[:-1]).astype(np.uint16)
    return found


def _keys(signs: np.ndarray, distance: int) -> np.ndarray:
    """One key per position: the rest of its chunk."""
    chunks = distance // 2 + 1
    chunk_of = np.arange(POSITIONS) % chunks
    parts = signs * _WEIGHTS
    whole = np.zeros((len(signs), chunks), np.uint64)
    for i in range(POSITIONS):
        whole[:, chunk_of[i]] += parts[:, i]
    return tb.mix(whole[:, chunk_of] - parts + _SEEDS)


def _signed(documents: DataFrame, distance: int) -> DataFrame:
    """For each document its number of shingles, the digest of its set, signature and keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches, "text"):
            hashes, first = shingles(data, offsets)
            count = np.diff(first)
            full = np.flatnonzero(count)
            digest = np.zeros(len(count), np.uint64)
            signs = np.zeros((len(full), POSITIONS), np.uint16)
            if len(full):
                begins = first[:-1][full]
                digest[full] = tb.mix(np.add.reduceat(tb.mix(hashes), begins) + count[full].astype(np.uint64))
                signs = signatures(hashes, np.append(begins, len(hashes)))
            empty = pa.array(count == 0)
            lengths = np.concatenate(([0], np.cumsum(count > 0)))
            keys = pa.ListArray.from_arrays(
                (lengths * POSITIONS).astype(np.int32), _keys(signs, distance).ravel().view(np.int64) if len(full) else np.zeros(0, np.int64)
            )
            blob = pa.Array.from_buffers(
                pa.binary(), len(count), [None, pa.py_buffer((lengths * POSITIONS * 2).astype(np.int32)), pa.py_buffer(signs.tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), batch.column("row"), pa.array(count.astype(np.int64)),
                 pa.array(digest.view(np.int64), mask=empty.to_numpy(zero_copy_only=False)), blob, keys],
                names=["number", "row", "n", "v", "sign", "keys"],
            )

    kind = dict(documents.dtypes)["number"]
    return documents.mapInArrow(sign, f"number {kind}, row long, n long, v long, sign binary, keys array<long>")


def _in_blocks(members: DataFrame, group: str, space: Workspace) -> DataFrame:
    """Members with a ``task`` for each block of pairs of their group, groups of one left out.

    A group of up to ``BLOCK`` members is one task.  A larger one is cut into
    parts, and every two parts meet in one task, so no task holds more than
    two parts however large the group is.
    """
    sizes = members.groupBy(F.col(group).alias("of")).agg(F.count("*").alias("m")).where("m > 1")
    sizes = space.save(sizes.select("of", F.ceil(F.col("m") / BLOCK).alias("parts")))
    part = F.expr("pmod(xxhash64(v), parts)")
    return (
        members.join(sizes, F.col(group) == F.col("of")).withColumn("part", part)
        .withColumn("with", F.explode(F.expr("sequence(0L, greatest(parts - 1, 0L))")))
        .where("parts <= 2 or with != part or part = 0")
        .withColumn("task", F.xxhash64("of", F.least("part", "with"), F.greatest("part", "with")))
        .drop("of", "parts", "part", "with")
    )


def _apart(signs: np.ndarray, one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (signs[one] != signs[others]).sum(-1)


def _connect(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sets that a chain of signatures within the distance connects, group by group."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", least=4096):
            task, v = table.column("task").to_numpy(), table.column("v").to_numpy()
            signs = np.frombuffer(b"".join(table.column("sign").to_pylist()), np.uint16).reshape(-1, POSITIONS)
            root, at, step = np.arange(len(v)), np.arange(len(v)), 1
            while len(at):
                at = at[at + step < len(v)]
                at = at[task[at] == task[at + step]]
                new = at[root[at] != root[at + step]]
                new = new[_apart(signs, new, new + step) <= distance]
                root = join_roots(root, new, new + step)
                step += 1
            moved = np.flatnonzero(v != v[root])
            yield pa.RecordBatch.from_arrays([pa.array(v[moved]), pa.array(v[root[moved]])], names=["a", "b"])

    return connect


def _confirm(share: float, distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of documents whose full sets reach the similarity, as one tree per component of a task."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", least=64):
            v, task = table.column("v").to_numpy(), table.column("task").to_numpy()
            signs = np.frombuffer(b"".join(table.column("sign").to_pylist()), np.uint16).reshape(-1, POSITIONS)
            hashes, sizes = [], []
            for _, data, offsets in tb.slices(iter(table.select(["text"]).to_batches()), "text"):
                own, first = shingles(data, offsets)
                hashes.append(own)
                sizes.append(np.diff(first))
            sizes = np.concatenate(sizes)
            codes = np.unique(np.concatenate(hashes), return_inverse=True)[1]
            begins = np.cumsum(sizes) - sizes
            marked = np.zeros(int(codes.max(initial=0)) + 1, bool)
            root = np.arange(len(v))
            starts = group_starts(task)
            for low, high in zip(starts[:-1], starts[1:], strict=True):
                for one in range(low, high - 1):
                    others = np.arange(one + 1, high)
                    others = others[root[others] != root[one]]
                    small, large = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
                    others = others[small >= share * large - 1e-9]
                    others = others[_apart(signs, one, others) <= distance]
                    if not len(others):
                        continue
                    own = codes[begins[one] : begins[one] + sizes[one]]
                    marked[own] = True
                    hits = marked[codes[tb.ranges(begins[others], sizes[others])]]
                    both = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                    marked[own] = False
                    near = others[100 * both >= round(100 * share) * (sizes[others] + sizes[one] - both)]
                    root = join_roots(root, np.full(len(near), one), near)
            moved = np.flatnonzero(v != v[root])
            yield pa.RecordBatch.from_arrays([pa.array(v[moved]), pa.array(v[root[moved]])], names=["a", "b"])

    return confirm


def groups(documents: DataFrame, number: str = "doc_id", text: str = "text", share: float = 0.85) -> DataFrame:
    """``number``, ``_row``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents link when their sets of ``SHINGLE``-word runs share at least
    ``share`` (in whole hundredths, 0.8 or more) of their union.
    ``component_id`` is the smallest id that links reach, itself included,
    and null only where every id there is null; ``kept`` marks that document.
    Null texts and texts without words have no shingle and link with nothing.
    Documents with equal sets are compared once.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    distance = reach(share)
    source = documents.select(F.col(number).alias("number"), row_key(number, text).alias("row"), F.col(text).alias("text"))
    signed = space.save(_signed(source, distance))
    listed = signed.select("v", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low != high")
    shared = space.save(shared.select("key"))
    members = space.save(listed.join(shared, "key", "left_semi").distinct())
    faces = signed.join(members.select("v").distinct(), "v", "left_semi")
    faces = space.save(faces.groupBy("v").agg(F.min(F.struct("row", "sign")).alias("face")).select("v", "face.*"))
    tasks = _in_blocks(members, "key", space).join(faces.select("v", "sign"), "v").select("task", "v", "sign")
    near = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_connect(distance), "a long, b long")
    rough = components(space, near)
    chosen = space.save(_in_blocks(rough.select(F.col("node").alias("v"), "root"), "root", space).join(faces, "v"))
    texts = source.select("row", "text").join(chosen, "row").select("task", "v", "sign", "text")
    links = texts.repartition("task").sortWithinPartitions("task").mapInArrow(_confirm(share, distance), "a long, b long")
    roots = components(space, links)
    ids = signed.select("number", "row", "n", "v").join(roots.withColumnRenamed("node", "v"), "v", "left")
    ids = space.save(ids.withColumn("root", F.coalesce("root", "v")))
    lowest = space.save(ids.where("root is not null").groupBy("root").agg(F.min("number").alias("component")))
    component = F.when(F.col("root").isNull(), F.col("number")).otherwise(F.col("component"))
    return ids.join(lowest, "root", "left").select(
        F.col("number").alias(number), F.col("row").alias("_row"), F.col("n").alias("n_shingles"),
        component.alias("component_id"), F.col("number").eqNullSafe(component).alias("kept"),
    )
