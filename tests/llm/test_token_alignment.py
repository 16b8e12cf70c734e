"""Token groups against both tokenizers' own output on whole texts, and a plain merge of their ends."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers

from clipstat.llm import token_alignment
from tests.llm.made import SCHEMA, invented

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [
    None, "", " ", "   ", "a  b   c ", " a", "\n\na \t b\r\n", "x" * 3000, "日本語 のテキスト", "naïve café ﬁ é", "emoji 👩‍👩‍👧 👍🏽!",
    "it's <|endoftext|> <s> </s> <unk> <0x0A>", "has ▁ in it", "\x00 \x1c \x85 　   end", "12345 6,789.00", "can't  won't",
]


@pytest.fixture(scope="module")
def plainly():
    """Each row's expected result, from the whole texts."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printable}))}

    def groups(text):
        if not text:
            return []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        as_a = [bytes(table[c] for c in first.id_to_token(i)) for i in a]
        as_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(as_a) == b"".join(as_b) == (" " + text).encode():
            return []
        ends_a, ends_b = list(accumulate(map(len, as_a))), list(accumulate(map(len, as_b)))
        found, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            found.append((a[i:k], b[j:m]))
            i, j = k, m
        return found

    def table_of(texts):
        every = [groups(t) for t in texts]
        counts = Counter((a[-1], b[-1]) for own in every for a, b in own)
        best = Counter()
        for (_, b), n in counts.items():
            best[b] = max(best[b], n)
        rows = []
        for own in every:
            linked = [(a[-1], b[-1]) for a, b in own]
            written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
            rows.append((
                sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
                sum(counts[x] == best[x[1]] for x in linked), sum(counts[x] for x in linked),
                hashlib.sha256(written.encode()).hexdigest() if own else "",
            ))
        return rows

    return table_of


def _aligned(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [tuple(r)[1:] for r in token_alignment.alignment(rows, *FILES).orderBy("doc_id").collect()]


def _texts():
    draw = random.Random(4)
    letters = "aeionrst ABC 019 ,.'-é ß\n\t  日🙂"
    return ODD + ["".join(draw.choices(letters, k=draw.randint(1, 200))) for _ in range(60)] + [r[1] for r in invented(4, 60)]


def test_groups_and_counts_match_whole_texts(spark, plainly):
    texts = _texts()
    assert _aligned(spark, texts) == plainly(texts)


def test_rare_pairs_are_joined_alike(spark, plainly, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT", 20)
    texts = _texts()
    assert _aligned(spark, texts) == plainly(texts)


def test_long_texts_in_parts(plainly, monkeypatch):
    monkeypatch.setattr(token_alignment, "_PART", 50)
    monkeypatch.setattr(token_alignment, "_PIECES", 10)
    aligner = token_alignment._Aligner(*(open(f, "rb").read() for f in FILES))
    texts = _texts()
    for text, found in zip(texts, aligner.describe(texts), strict=True):
        n_a, n_b, n_groups, digest, pairs, times = found.result()
        expected = plainly([text])[0]
        assert (n_a, n_b, n_groups, times.sum(), digest) == (*expected[:4], expected[-1])
        assert len(set(pairs)) == len(pairs)


def test_diagonals_find_every_common_end():
    draw = random.Random(6)
    for _ in range(300):
        size = draw.randint(1, 80)
        dense = draw.random()
        a, b = (sorted({size, *(x for x in range(1, size) if draw.random() < max(dense, 0.1) or x % 9 < 4)}) for _ in range(2))
        common = sorted({*a} & {*b})
        assert token_alignment.align(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in common]
    assert token_alignment.align([], []) == []


def test_repeats_clashing_names_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b", 1)] * 3, "row long, links string, pair int")
    found = token_alignment.alignment(rows, *FILES, "row", "links").collect()
    assert [(r.row, r.n_links, r.n_best, r.count_sum) for r in found] == [(None, 2, 2, 6)] * 3
    assert token_alignment.alignment(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_merges_out_of_order_are_refused():
    vocabulary = {"a": 0, "b": 1, "ab": 3, "ba": 2}
    made = {"model": {"vocab": vocabulary, "merges": ["a b", "b a"]}}
    with pytest.raises(ValueError, match="order"):
        token_alignment._ByteLevel(json.dumps(made).encode())
