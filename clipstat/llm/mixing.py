"""Mixing sources to target weights, with built-in functions only.

Every source's documents stand one after another in a seeded order and are cut
into blocks of equally many words.  The mix draws blocks: slot ``i`` of a
source takes the block that a pseudorandom permutation of its blocks has at
``i``, a new permutation for each pass over the source.  Slots fall into
output shards at random, so each shard's counts by source are a multinomial
draw by the target weights while every source's total is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.llm.rows import row_key
from clipstat.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
MAX_REPEATS = 3
SHARDS = 64
_PARTS = 1024  # parts of a source whose running sums are taken side by side
_ROUNDS = 32  # of the permutation
_SLOTS = 1 << 16  # slots listed by one row


def word_count(text: str) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``words``) with each source's ``id`` and ``target`` words.

    Sources in order of code points, null last, weigh ``weights``, repeating,
    and share all words.  No target exceeds ``repeats`` times its source: the
    excess goes to the others by weight.  Taking sources in order of the share
    at which they fill up makes that one running sum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ids = sizes.withColumn("id", F.row_number().over(by_name) - 1)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ids = ids.withColumn("weight", cycle[F.col("id") % len(weights)]).withColumn("most", repeats * F.col("words"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "id")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    ids = (
        ids.withColumn("total", F.sum("words").over(Window.partitionBy()))
        .withColumn("rest", F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share", F.col("rest") / F.col("open"))
        .withColumn("full", F.col("most") <= F.col("share") * F.col("weight"))
    )
    share = F.max(F.when(~F.col("full"), F.struct(-F.col("most") / F.col("weight"), -F.col("id"), "share")))
    level = share.over(Window.partitionBy())["share"]  # the first source that doesn't fill up
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(level * F.col("weight"))
    return ids.select("source", "id", "words", target.alias("target"))


def _permuted(place: str, count: str, *salt: str) -> Column:
    """Place after a seeded permutation of ``0 .. count - 1`` (swap-or-not rounds)."""
    seeds = ", ".join(salt)
    return F.expr(
        f"aggregate(sequence(1, {_ROUNDS}), {place}, (x, r) -> "
        f"aggregate(array(pmod(pmod(xxhash64({seeds}, r), {count}) - x, {count})), x, (own, other) -> "
        f"if(xxhash64({seeds}, -r, greatest(own, other)) & 1 = 1, other, own)))"
    )


def draw_slots(plan: DataFrame, block: int, shards: int, seed: int) -> DataFrame:
    """The mix as slots: source ``id``, ``block``, the ``used`` words of it, ``shard``."""
    slots = (
        plan.withColumn("wanted", F.round("target").cast("long")).where("wanted > 0")
        .withColumn("whole", F.expr(f"words div {block}"))
        .withColumn("each", F.expr(f"(words + {block - 1}) div {block}"))
        .withColumn("n", F.expr(f"(wanted div words) * each + (wanted % words + {block - 1}) div {block}"))
        .withColumn("chunk", F.explode(F.expr(f"sequence(0L, (n - 1) div {_SLOTS})"))).repartition("id", "chunk")
        .withColumn("i", F.explode(F.expr(f"sequence(chunk * {_SLOTS}, least(n, (chunk + 1) * {_SLOTS}) - 1)")))
        .withColumn("turn", F.expr("i div each")).withColumn("j", F.expr("i % each"))
    )
    block_at = F.when(F.col("j") < F.col("whole"), _permuted("j", "whole", str(seed), "id", "turn")).otherwise(F.col("j"))
    return slots.select(
        "id", block_at.alias("block"), F.expr(f"least({block}, wanted - turn * words - j * {block})").alias("used"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "id", "i"), F.lit(shards)).cast("int").alias("shard"),
    )


def _cut(placed: DataFrame, block: int) -> DataFrame:
    """One row for each block that a document has words in, with these words only as ``piece``.

    A document within one block, or without words, keeps its text as it is.
    """
    start, end = F.col("start"), F.col("start") + F.col("size")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))

    def pieces(found: Column) -> Column:
        def piece(number: Column) -> Column:
            low, high = F.greatest(start, number * block), F.least(end, (number + 1) * block)
            text = F.array_join(F.slice(found, (low - start + 1).cast("int"), (high - low).cast("int")), "")
            return F.struct(number.alias("block"), low.alias("low"), high.alias("high"), text.alias("piece"))

        return F.transform(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}")), piece)

    number = F.when(F.col("size") > 0, F.expr(f"start div {block}")).otherwise(-1)
    whole = F.array(F.struct(number.alias("block"), start.alias("low"), end.alias("high"), F.col("text").alias("piece")))
    within = F.expr(f"size = 0 or start div {block} = (start + size - 1) div {block}")
    # The words are bound to a lambda's argument, so that they are found once and not for every block.
    cut = F.when(within, whole).otherwise(F.transform(F.array(words), pieces)[0])
    return placed.select(*(c for c in placed.columns if c != "text"), F.inline(cut))


def _first_words(text: str, count: str) -> Column:
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(words, 1, F.col(count).cast("int")), "")


def mixed_pieces(
    documents: DataFrame, number: str, text: str, source: str, carry: list[str], weights: tuple[int, ...] = (1, 2, 3),
    block: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0,
) -> DataFrame:
    """The mix as pieces of documents, and the documents it leaves out.

    For each document and each slot that takes words of it one row:
    ``document`` (a struct of the ``carry`` columns), ``piece`` (the words taken, with the white
    space before each; the text itself if it is taken whole), ``begin`` and
    ``taken`` (the first of these words and their number), ``size`` (words of the document),
    ``source_size``, ``target``, ``shard``, ``part`` and ``place`` (which with ``id``, the
    source's number, name the document's row).  Blocks that no slot takes have ``taken`` 0 and no
    piece, and so have documents without words.  A document is taken at most
    ``MAX_REPEATS`` times.  Null texts and texts without words have size 0; a null source is a
    source of its own.  Repeated rows are documents of their own; an empty
    input gives no rows.
    """
    space = Workspace(documents.sparkSession, "mix")
    own = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in carry)).alias("document"), F.col(text).alias("text"), F.col(source).alias("source"),
        word_count(text).alias("size"), row_key(number, text).alias("key"),
    ).withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(_PARTS)))
    parts = space.save(own.groupBy("source", "part").agg(F.sum("size").alias("words")))
    plan = space.save(targets(parts.groupBy("source").agg(F.sum("words").alias("words")), weights))
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    same = plan.select(F.col("source").alias("name"), "id", F.col("words").alias("source_size"), "target")
    starts = space.save(
        parts.join(same, parts.source.eqNullSafe(same.name))
        .select("id", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    )
    order = Window.partitionBy("id", "part").orderBy("key")
    placed = (
        own.join(same, own.source.eqNullSafe(same.name)).drop("source", "name")
        .withColumn("place", F.row_number().over(order))
        .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(starts, ["id", "part"])
        .withColumn("start", F.col("offset") + F.col("before")).drop("key", "offset", "before")
    )
    # Slots grow with the documents, so both sides are shuffled at any size.
    drawn = _cut(placed, block).join(draw_slots(plan, block, shards, seed).hint("merge"), ["id", "block"], "left")
    taken = F.expr(f"if(used is null, 0L, greatest(0L, least(high, block * {block} + used) - low))")
    piece = F.when(F.col("taken") == F.col("high") - F.col("low"), F.col("piece")).otherwise(_first_words("piece", "taken"))
    return drawn.withColumn("taken", taken).select(
        "document", F.when(F.col("taken") > 0, piece).alias("piece"), (F.col("low") - F.col("start")).alias("begin"), "taken",
        "size", "source_size", "target", "shard", "id", "part", "place",
    )
