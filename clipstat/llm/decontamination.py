"""Benchmark decontamination by winnowed fingerprints, with built-in functions only.

Every run of ``WINDOW`` consecutive words that a document shares with a
benchmark item contains a common fingerprint: both sides keep the minimum hash
of the ``GRAM``-word runs in each window.  A join on fingerprints finds the
documents to look at, and the hits are then extended to every word that an
occurrence of an item's window covers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.llm.rows import row_key
from clipstat.llm.workspace import Workspace

WINDOW = 10
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lowered(text: str) -> Column:
    return F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: str) -> Column:
    """Number of words as the windows see them; 0 for null."""
    return F.coalesce(F.regexp_count(_lowered(text), F.lit(WORD)), F.lit(0)).cast("long")


def _words(text: str) -> Column:
    return F.filter(F.split(_lowered(text), SEPARATORS), lambda w: w != "")


def _word_hashes(text: str) -> Column:
    return F.coalesce(F.transform(_words(text), lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _grams(hashes: str, length: int) -> Column:
    """Hash of each run of ``length`` words, by position."""
    run = ", ".join(f"{hashes}[i + {k}]" for k in range(length))
    return F.expr(
        f"if(size({hashes}) < {length}, cast(array() as array<bigint>), "
        f"transform(sequence(0, size({hashes}) - {length}), i -> xxhash64({length}, {run})))"
    )


def _winnowed(grams: str) -> Column:
    """The distinct minima over the runs of each window."""
    width = WINDOW - GRAM + 1
    run = ", ".join(f"{grams}[i + {k}]" for k in range(width))
    return F.expr(
        f"if(size({grams}) < {width}, cast(array() as array<bigint>), "
        f"array_distinct(transform(sequence(0, size({grams}) - {width}), i -> least({run}))))"
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, number: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each distinct contaminated document (id and text).

    Columns: ``_row`` (key of the document), ``n_hit`` (words inside any
    occurrence of a benchmark window) and ``items`` (ids of the items with such
    windows, sorted as strings).  A window is ``WINDOW`` consecutive words of
    an item, or all words of a shorter one; an item without words has none.
    A-Z count as a-z.  Documents without a hit, null and empty texts have no
    row.  Items with a null id cause hits but are not listed.
    """
    space = Workspace(documents.sparkSession, "decontamination")
    items = space.save(
        benchmark.select(F.col(item).cast("string").alias("item"), _word_hashes(item_text).alias("w")).where("size(w) > 0")
    )
    short = [r[0] for r in items.where(F.size("w") < WINDOW).select(F.size("w")).distinct().collect()]

    def windows(length: int) -> DataFrame:
        own = items.where(F.size("w") >= length if length == WINDOW else F.size("w") == length)
        return own.select("item", F.explode(_grams("w", length)).alias("window"))

    targets = windows(WINDOW)
    for length in short:
        targets = targets.union(windows(length))
    targets = space.save(targets.distinct())
    known = targets.select("window").distinct()  # so that items which share a window don't multiply its occurrences
    prints = items.withColumn("g", _grams("w", GRAM)).select(F.explode(_winnowed("g")).alias("print"))
    for length in short:
        prints = prints.union(windows(length).select("window"))
    prints = space.save(prints.distinct())

    hashed = documents.select(row_key(number, text).alias("_row"), _word_hashes(text).alias("w"))
    candidates = F.concat(_winnowed("g"), *(F.array_distinct(_grams("w", length)) for length in short))
    found = (
        hashed.withColumn("g", _grams("w", GRAM))
        .select("_row", F.explode(candidates).alias("print"))
        .join(prints, "print")
        .select("_row")
        .distinct()
    )
    found = space.save(found)

    suspects = documents.withColumn("_row", row_key(number, text)).join(found, "_row", "left_semi")
    suspects = suspects.dropDuplicates(["_row"]).select("_row", _word_hashes(text).alias("w"))
    hits = None
    for length in [WINDOW, *short]:
        places = suspects.select("_row", F.posexplode(_grams("w", length)).alias("at", "window"))
        part = places.join(known, "window").select("_row", "window", "at", F.lit(length).alias("length"))
        hits = part if hits is None else hits.union(part)
    hits = space.save(hits)
    covered = (
        hits.select("_row", "at", "length").distinct()
        .select("_row", F.explode(F.expr("sequence(at, at + length - 1)")).alias("word"))
        .distinct().groupBy("_row").agg(F.count("*").alias("n_hit"))
    )
    own = hits.select("_row", "window").distinct().join(targets, "window").select("_row", "item").distinct()
    listed = own.groupBy("_row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return covered.join(listed, "_row")
