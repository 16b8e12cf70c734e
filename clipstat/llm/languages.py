"""Language identification by Bayesian fusion of evidence.

Three kinds of evidence meet in one posterior per document: the likelihood of
its letters under each language, the language its markup declares (weighed by
how often declarations agree with the text), and a prior for its host.  Host
priors come from grouped sums over all documents and are smoothed in steps:
a host with few documents leans on its address suffix, a rare suffix on the
whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.llm import textbytes as tb
from clipstat.llm.rows import row_key
from clipstat.llm.workspace import Workspace

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
CELLS = 1 << 15  # hashed letter triples, a fixed model size
EVIDENCE = 200  # triples after which more text adds no more certainty
PRIOR_WEIGHT = 20.0  # documents of the wider group that a host's own are weighed against
CONFIDENCE = 0.5

_LETTER = r"[A-Za-z\x{80}-\x{10FFFF}]"
_LETTERS = np.full(256, 32, np.uint32)
for _code in [*range(ord("a"), ord("z") + 1), *range(128, 256)]:
    _LETTERS[_code] = _code
for _code in range(ord("A"), ord("Z") + 1):
    _LETTERS[_code] = _code + 32


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples of letters at each byte, and which of them count.

    Whatever is no letter reads as a space; a triple with two spaces in a row
    or one that crosses texts doesn't count.
    """
    letters = _LETTERS[data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    codes = ((a << 16 | b << 8 | c) * np.uint32(0x9E3779B1)) >> np.uint32(17)
    valid = (b != 32) | ((a != 32) & (c != 32))
    valid &= ~((a == 32) & (b == 32)) & ~((b == 32) & (c == 32))
    for edge in (1, 2):
        last = offsets[1:-1] - edge
        valid[last[(last >= 0) & (last < len(valid))]] = False
    return codes.astype(np.int64), valid


def letter_model(documents: DataFrame, text: str, declared: str, languages: tuple[str, ...]) -> np.ndarray:
    """Log likelihood of each triple by language, with an even one for ``UNKNOWN`` last.

    Learns from every document that declares one of the languages; each task
    hands over one count per language and triple at most.
    """
    names = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(names) * CELLS, np.int64)
        for batch, data, offsets in tb.slices(batches, "text"):
            codes, valid = _triples(data, offsets)
            if len(codes):
                known = np.array([names.get(v, -1) for v in batch.column("declared").to_pylist()])
                language = np.repeat(known, np.diff(offsets))[: len(codes)]
                valid = valid & (language >= 0)
                sums += np.bincount(language[valid] * CELLS + codes[valid], minlength=len(sums))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "n"])

    source = documents.select(F.col(text).alias("text"), F.lower(F.substring(declared, 1, 2)).alias("declared"))
    totals = source.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(len(names) * CELLS, 0.5)
    table[totals["cell"].to_numpy(np.int64)] += totals["n"].to_numpy(float)
    table = table.reshape(len(names), CELLS)
    return np.vstack([np.log(table / table.sum(1, keepdims=True)), np.full(CELLS, -np.log(CELLS))])


def _with_likelihoods(documents: DataFrame, text: str, model: np.ndarray) -> DataFrame:
    """Replaces the text by ``letters``, its log likelihood by language, tempered by length."""
    keep = [c for c in documents.columns if c != text]
    schema = documents.select(*keep, F.array(F.lit(0.0)).alias("letters")).schema
    shared = documents.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for batch, data, offsets in tb.slices(batches, text):
            codes, valid = _triples(data, offsets)
            at = np.minimum(offsets, len(codes))
            counts = np.concatenate(([0], np.cumsum(valid)))
            counts = (counts[at[1:]] - counts[at[:-1]]).astype(float)
            found = np.empty((batch.num_rows, len(logs)))
            for i, row in enumerate(logs):
                sums = np.concatenate(([0.0], np.cumsum(np.where(valid, row[codes], 0), dtype=float)))
                found[:, i] = sums[at[1:]] - sums[at[:-1]]
            found /= (1 + counts / EVIDENCE)[:, None]
            array = pa.ListArray.from_arrays(
                np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel()
            )
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), array], names=[*keep, "letters"])

    return documents.mapInArrow(weigh, schema)


def _shares(logs: list[Column]) -> list[Column]:
    """Probabilities from log weights."""
    most = F.greatest(*logs)
    total = sum((F.exp(v - most) for v in logs), F.lit(0.0))
    return [F.exp(v - most) / total for v in logs]


def identify(
    documents: DataFrame, number: str, text: str, declared: str, host: str,
    languages: tuple[str, ...] = LANGUAGES, confidence: float = CONFIDENCE,
) -> DataFrame:
    """Each document's language: ``number``, ``_row``, ``declared``, ``host``, ``language``, ``probability``, ``accepted``.

    ``languages`` are the two-letter codes to tell apart; ``UNKNOWN`` competes
    with them for text that fits none.  ``declared`` may hold null or any tag
    ("en-GB" counts as "en", others as undeclared).  ``host`` may be null; its
    suffix is what follows the last dot.  A document is accepted when its best
    language isn't ``UNKNOWN`` and reaches ``confidence``; null texts and
    texts without letters are never accepted.  Where there are too few letters
    to weigh, the declared language and the host decide.  One row per input row; repeated
    rows get equal results.
    """
    space = Workspace(documents.sparkSession, "languages")
    classes = [*languages, UNKNOWN]
    model = letter_model(documents, text, declared, languages)
    tag = F.lower(F.substring(declared, 1, 2))
    source = documents.select(
        F.col(number).alias("number"), row_key(number, text).alias("_row"), F.col(declared).alias("declared"),
        F.when(tag.isin(*languages), tag).otherwise("").alias("tag"), F.col(host).alias("host"),
        F.regexp_extract(F.coalesce(F.col(host), F.lit("")), r"\.([^.]+)$", 1).alias("suffix"),
        (~F.coalesce(F.col(text).rlike(_LETTER), F.lit(False))).alias("blank"), F.col(text).alias("text"),
    )
    weighed = space.save(_with_likelihoods(source, "text", model))
    logs = [F.col("letters")[i] for i in range(len(classes))]
    soft = weighed.select("tag", "host", "suffix", *(s.alias(f"t{i}") for i, s in enumerate(_shares(logs))))

    sums = [F.sum(f"t{i}").alias(f"h{i}") for i in range(len(classes))]
    hosts = space.save(soft.groupBy("suffix", "host").agg(*sums))
    every = Window.partitionBy()

    def smoothed(own: list[Column], wider: list[Column]) -> list[Column]:
        total = sum(own, F.lit(0.0))
        return [(o + PRIOR_WEIGHT * w) / (total + PRIOR_WEIGHT) for o, w in zip(own, wider, strict=True)]

    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"h{i}").alias(f"s{i}") for i in range(len(classes))))
    overall = [F.sum(f"s{i}").over(every) for i in range(len(classes))]
    even = [F.lit(1 / len(classes))] * len(classes)
    suffixes = suffixes.select("suffix", *(F.col(f"s{i}") for i in range(len(classes))),
                               *(g.alias(f"g{i}") for i, g in enumerate(smoothed(overall, even))))
    by_suffix = smoothed([F.col(f"s{i}") for i in range(len(classes))], [F.col(f"g{i}") for i in range(len(classes))])
    suffixes = suffixes.select("suffix", *(p.alias(f"s{i}") for i, p in enumerate(by_suffix)))
    by_host = smoothed([F.col(f"h{i}") for i in range(len(classes))], [F.col(f"s{i}") for i in range(len(classes))])
    priors = space.save(
        hosts.join(suffixes, "suffix")
        .select(F.col("host").alias("of"), F.array(*(F.log(p) for p in by_host)).alias("prior"))
    )

    agreed = {r["tag"]: r for r in soft.groupBy("tag").agg(*sums).collect()}  # one row per language
    counts = np.array([[agreed[t][f"h{i}"] if t in agreed else 0 for i in range(len(classes))] for t in ["", *languages]])
    given = np.log((counts + 1) / (counts + 1).sum(0))
    tags = F.create_map(*(
        x for t, row in zip(["", *languages], given, strict=True)
        for x in (F.lit(t), F.array(*(F.lit(float(v)) for v in row)))
    ))
    fused = weighed.join(priors, weighed.host.eqNullSafe(priors.of)).withColumn("told", tags[F.col("tag")])
    total = [F.col("letters")[i] + F.col("prior")[i] + F.col("told")[i] for i in range(len(classes))]
    best = F.array_max(F.array(*(F.struct(s.alias("p"), F.lit(c).alias("c")) for s, c in zip(_shares(total), classes, strict=True))))
    fused = fused.withColumn("best", best)
    language = F.when(F.col("blank"), UNKNOWN).otherwise(F.col("best.c"))
    return fused.select(
        F.col("number").alias(number), "_row", "declared", "host", language.alias("language"),
        F.when(F.col("blank"), 0.0).otherwise(F.col("best.p")).alias("probability"),
        (~F.col("blank") & (F.col("best.c") != UNKNOWN) & (F.col("best.p") >= confidence)).alias("accepted"),
    )
