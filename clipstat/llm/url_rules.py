"""URL filtering by host and path rules, with built-in functions only.

Every URL is expanded into the pairs of host suffix and path prefix that a rule
could have.  These expressions meet the rules in an equi-join on the first 32
bits of their SHA-256 digests; the full digest then confirms a hit, and of the
confirmed rules the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNLISTED = "allow"  # a list of rules only changes what it names


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _after_scheme(url: str) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")


def host(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z as a-z; '' without one."""
    return _lowered(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def path(url: str) -> Column:
    """From the host to the next ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _prefix(digest: str) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long")


def _expressions(shapes: list[tuple[int, int]]) -> Column:
    """The URL's expressions (host suffix, path prefix) among the lengths that rules have.

    A suffix starts at the host's start or after a dot.
    """
    by_host: dict[int, list[int]] = {}
    for host_length, path_length in shapes:
        by_host.setdefault(host_length, []).append(path_length)
    lengths = F.array(*(
        F.struct(F.lit(h).alias("h"), F.array(*map(F.lit, sorted(paths))).alias("paths"))
        for h, paths in sorted(by_host.items())
    )) if by_host else F.expr("cast(array() as array<struct<h: int, paths: array<int>>>)")
    fitting = F.filter(lengths, lambda x: (x["h"] == F.length("host")) | (
        (x["h"] < F.length("host")) & (F.col("host").substr(F.length("host") - x["h"], F.lit(1)) == ".")
    ))
    return F.flatten(F.transform(fitting, lambda x: F.transform(
        F.filter(x["paths"], lambda n: n <= F.length("path")),
        lambda n: F.concat(F.col("host").substr(F.length("host") - x["h"] + 1, x["h"]), F.lit("\n"), F.col("path").substr(F.lit(1), n)),
    )))


def verdicts(pages: DataFrame, rules: DataFrame, number: str = "page_id", url: str = "url") -> DataFrame:
    """One row for each row of ``pages``: ``number``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits URLs of its
    host and all subdomains whose path starts with the rule's path, at any
    character.  The longest rule (host and path together) wins; of equally long
    ones the one with the longer host, then the larger verdict in byte order, so
    ``block`` beats ``allow``.  ``rule`` is null where none fits, and the
    verdict then ``allow``.  Null URLs and those without ``://`` have an empty
    host and path.  Rules with a null field or an empty host fit nothing.
    Repeated rows are judged one by one; an empty table gives no rows.  Of
    ``pages`` only the two named columns are read.
    """
    known = rules.select(_lowered(F.col("host")).alias("host"), "path", "verdict").where(
        "host != '' and path is not null and verdict is not null"
    )
    # At most 253 host lengths times the lengths of paths: what URLs can hold, however many rules there are.
    shapes = known.select(F.length("host"), F.length("path")).distinct().collect()
    listed = (
        known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(
            _digest(F.concat("host", F.lit("\n"), "path")).alias("rule_digest"),
            F.struct(
                (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                F.concat("host", "path").alias("rule"), "verdict",
            ).alias("found"),
        )
        .withColumn("prefix", _prefix("rule_digest"))
    )
    expanded = (
        pages.select(F.col(number).alias("number"), host(url).alias("host"), path(url).alias("path"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("expression", F.explode_outer(_expressions([tuple(s) for s in shapes])))
        .withColumn("digest", _digest(F.col("expression"))).withColumn("prefix", _prefix("digest")).drop("expression")
    )
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))
    return (
        expanded.join(listed, "prefix", "left")
        .groupBy("row", "number", "host", "path").agg(F.max(confirmed).alias("best"))
        .select(
            F.col("number").alias(number), "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict"),
        )
    )
