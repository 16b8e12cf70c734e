"""Aligns two tokenizers' tokens of the same texts by the bytes they cover.

Tokens are cut into the smallest groups after which both tokenizers end at the
same byte.  ``align`` finds them by running along a diagonal: as long as both
lists of token ends agree at the current shift between their indexes, tokens
match one to one, and stretches of doubling length are compared at once.  Where
they part, the next common end is searched token by token and gives the new
shift.

Neither tokenizer joins text across a space between two other characters, so
texts are cut there, and each distinct piece is encoded and aligned once per
task.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstat.llm.workspace import Workspace

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # of byte-level BPE
FREQUENT = 1 << 20  # pairs whose counts are sent to every task, at most
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_PIECES = 1 << 18  # distinct pieces that a task remembers
_PART = 1 << 20  # characters of a text that are worked on at once
_B = 1 << 32  # a pair of ids in one number: a * _B + b


@cache
def _byte_of() -> dict[str, int]:
    """The byte behind each character that byte-level vocabularies are written in.

    Printable Latin-1 stands for itself; the other bytes follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _ByteLevel:
    """A byte-level BPE tokenizer from its JSON file, with the vocabulary's order as merge order."""

    def __init__(self, file: bytes) -> None:
        described = json.loads(file)
        special = {t["content"] for t in described.get("added_tokens", [])}
        merges = described["model"]["merges"]
        vocabulary = described["model"]["vocab"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(map(_byte_of().__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.bytes = {i: t for t, i in ranks.items()}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)


class _Pieces:
    """A SentencePiece tokenizer, which puts a space before each text."""

    def __init__(self, file: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that go on after a space")
        self.bytes = {
            i: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        }

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Index after each group in both lists of token ends, which rise and end alike."""
    cuts: list[tuple[int, int]] = []
    i, shift, size = 0, 0, len(a)
    while i < size:
        begin, width = i, 1
        while i < size and a[i:i + width] == b[i + shift:i + shift + width]:
            i, width = i + width, 2 * width
        while width := width // 2:  # the first difference lies within the last width
            if i < size and a[i:i + width] == b[i + shift:i + shift + width]:
                i += width
        i = min(i, size)
        cuts += zip(range(begin + 1, i + 1), range(begin + 1 + shift, i + 1 + shift), strict=True)
        if i < size:  # an irregular group
            j = i + shift
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            i += 1
            shift = j + 1 - i
            cuts.append((i, j + 1))
    return cuts


class _Text:
    """What is known of a text so far."""

    def __init__(self) -> None:
        self.digest, self.sizes, self.linked, self.changed = hashlib.sha256(), np.zeros(3, np.int64), [], False

    def result(self) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Number of tokens a and b and of groups, digest of the groups, linked pairs and how often each occurs."""
        if self.changed or not self.linked:
            return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs, at = np.unique(np.concatenate([p for p, _ in self.linked]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, at, np.concatenate([n for _, n in self.linked]))
        return *map(int, self.sizes), self.digest.hexdigest(), pairs, times


class _Aligner:
    """Groups of texts under both tokenizers; remembers the pieces it has seen.

    Pieces neither begin nor end with white space, except at the edges of a
    text, so a list of them joined by spaces is encoded piece by piece, too.
    """

    def __init__(self, a: bytes, b: bytes) -> None:
        self.a, self.b = _ByteLevel(a), _Pieces(b)
        self._lengths = [np.array([len(t.bytes.get(i, b"")) for i in range(max(t.bytes) + 1)]) for t in (self.a, self.b)]
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._groups: list[str] = []  # of each piece; '' if a tokenizer changes its bytes
        self._sizes = np.zeros((0, 3), np.int64)
        self._links = np.zeros(0, np.int64)
        self._begins = np.zeros(0, np.int64)  # of each piece's links

    def _remember(self, pieces: set[str]) -> None:
        edges = [p for p in pieces if p[0].isspace() or p[-1].isspace()]  # only at the edges of texts
        learnt = [x for own in ([p] for p in edges) for x in self._aligned(own)]
        if inner := list(pieces.difference(edges)):
            learnt += self._aligned(inner)
        for own, groups, _, _ in learnt:
            self._number.update(zip(own, range(len(self._groups), len(self._groups) + len(own)), strict=True))
            self._groups += groups
        self._sizes = np.concatenate((self._sizes, *(x[2] for x in learnt)))
        self._links = np.concatenate((self._links, *(x[3] for x in learnt)))
        self._begins = np.cumsum(self._sizes[:, 2]) - self._sizes[:, 2]

    def _aligned(self, pieces: list[str]) -> list[tuple[list[str], list[str], np.ndarray, np.ndarray]]:
        """Encodes and aligns the pieces as one text; gives them with their groups, sizes and links."""
        text = " ".join(pieces)
        whole = (" " + text).encode()
        a, b = self.a.encode(" " + text), self.b.encode(text)
        if not b"".join(map(self.a.bytes.__getitem__, a)) == b"".join(map(self.b.bytes.__getitem__, b)) == whole:
            if len(pieces) == 1:
                return [(pieces, [""], np.zeros((1, 3), np.int64), np.zeros(0, np.int64))]
            half = len(pieces) // 2
            return self._aligned(pieces[:half]) + self._aligned(pieces[half:])
        as_a, as_b, groups, i, j = [*map(str, a)], [*map(str, b)], [], 0, 0
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        cuts = align(ends_a.tolist(), ends_b.tolist())
        for k, m in cuts:
            groups.append(f"{as_a[i]}|{as_b[j]}" if k - i == m - j == 1 else f"{','.join(as_a[i:k])}|{','.join(as_b[j:m])}")
            i, j = k, m
        after_a, after_b = np.fromiter((x for cut in cuts for x in cut), np.int64, 2 * len(cuts)).reshape(-1, 2).T
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        last = np.searchsorted(ends_a[after_a - 1], ends) + 1  # groups up to the end of each piece
        counts = np.stack((after_a[last - 1], after_b[last - 1], last), axis=1)
        at = [0, *last.tolist()]
        own = [";".join(groups[x:y]) for x, y in zip(at, at[1:], strict=False)]
        return [(pieces, own, np.diff(counts, axis=0, prepend=0), a[after_a - 1] * _B + b[after_b - 1])]

    def _add(self, texts: list[_Text], parts: list[tuple[int, list[str]]]) -> None:
        if len(self._groups) > _PIECES:
            self._forget()
        if new := set().union(*(pieces for _, pieces in parts)).difference(self._number):
            self._remember(new)
        for place, pieces in parts:
            text = texts[place]
            numbers = [*map(self._number.__getitem__, pieces)]
            groups = [*map(self._groups.__getitem__, numbers)]
            text.changed |= "" in groups
            text.digest.update((";" * bool(text.linked) + ";".join(groups)).encode())
            distinct, times = np.unique(numbers, return_counts=True)
            text.sizes += times @ self._sizes[distinct]
            begins, width = self._begins[distinct], self._sizes[distinct, 2]
            at = np.repeat(begins - np.cumsum(width) + width, width) + np.arange(width.sum())
            text.linked.append((self._links[at], np.repeat(times, width)))

    def describe(self, texts: list[str | None]) -> list[_Text]:
        found, parts, held = [_Text() for _ in texts], [], 0
        for place, text in enumerate(texts):
            begin, size = 0, len(text or "")
            while begin < size:
                cut = _BETWEEN.search(text, begin + _PART) if size - begin > _PART else None
                end = cut.start() if cut else size
                parts.append((place, _BETWEEN.split(text[begin:end])))
                held += end - begin
                begin = end + 1
                if held >= _PART:
                    self._add(found, parts)
                    parts, held = [], 0
        self._add(found, parts)
        return found


def groups(documents: DataFrame, a: str, b: str, number: str = "doc_id", text: str = "text") -> DataFrame:
    """Token groups of each text under the tokenizers in the files ``a`` and ``b``.

    ``a`` is a byte-level BPE tokenizer (JSON), ``b`` a SentencePiece model.
    Both encode the text with a space before it; strings of special tokens are
    plain text.  Columns: ``number``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``, ids in order) and
    ``links``: the pairs of tokens that end together, as structs of ``pair``
    (id in ``a`` times 2**32 plus id in ``b``) and ``times``.

    Null and empty texts, and texts whose bytes a tokenizer changes, have zeros,
    an empty string and no links.  Each row counts, repeated ones too; an empty
    table gives no rows.  Files are read where the job is started and sent along, so
    executors need not have them.
    """
    files = []
    for path in (a, b):
        with open(path, "rb") as file:
            files.append(file.read())

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*files)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                own = batch.slice(begin, 1000)
                found = [t.result() for t in aligner.describe(own.column(1).to_pylist())]
                n_a, n_b, n_groups, digests, pairs, times = zip(*found, strict=True)
                ends = np.concatenate(([0], np.cumsum([*map(len, pairs)]))).astype(np.int32)
                links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(digests),
                     pa.ListArray.from_arrays(pa.array(ends), links)],
                    names=[number, "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )

    kind = documents.schema[number].dataType.simpleString()
    return documents.select(number, text).mapInArrow(
        described,
        f"`{number}` {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<pair: long, times: long>>",
    )


def alignment(documents: DataFrame, a: str, b: str, number: str = "doc_id", text: str = "text") -> DataFrame:
    """``groups`` with each text's links weighed by how common they are in all texts.

    Instead of ``links``: ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its id in ``b``, ties included) and ``count_sum`` (the
    frequencies of the links' pairs, added up).
    """
    space = Workspace(documents.sparkSession, "alignment")
    own = documents.select(F.col(number).alias("number"), F.col(text).alias("text"))
    rows = space.save(groups(own, a, b, "number", "text").withColumn("row", F.monotonically_increasing_id()))
    linked = rows.select("row", F.inline("links"))
    counts = linked.groupBy("pair").agg(F.sum("times").alias("count"))
    same_b = Window.partitionBy(F.col("pair") % _B)
    counts = space.save(counts.withColumn("best", F.col("count") == F.max("count").over(same_b)))
    # At most FREQUENT pairs can each have a FREQUENT-th of all links.
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("count") * FREQUENT >= total))
    others = counts.where(F.col("count") * FREQUENT < total)
    weighed = (
        linked.join(frequent, "pair")
        .unionByName(linked.join(frequent, "pair", "left_anti").join(others, "pair"))
        .groupBy("row").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"),
        )
    )
    return rows.join(weighed, "row", "left").select(
        F.col("number").alias(number), "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")),
        "groups_sha256",
    )
