"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of each source are put in a fixed random order and read as one stream of words, cut
into blocks of equal length. The mix is a sequence of slots, each taking the next block of one
source. Slots are dealt to sources by van der Corput points: the points 0, 1/2, 1/4, 3/4, ... fall
into the sources' shares of the unit interval, so every stretch of the mix, short or long, holds
the sources close to their weights. A source whose target exceeds its size starts over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import arrange_rows, text_key
from tillroll.operators.ordering import number_sorted_rows

WORD = r"[^\x20\x09-\x0D]+"
#: Running totals are taken within this many pieces of a key, so that no key is held by one task.
PIECES_LOG2 = 10
SLOTS_AT_ONCE = 10_000


def _running_total(df: DataFrame, key: str, piece: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``key``.

    ``piece`` must not decrease along ``order``. Rows are ordered within pieces only; totals of
    whole pieces are added from a table with one row for each.
    """
    earlier = Window.partitionBy(key).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(key, piece).agg(F.sum(value).alias("_total"))
    offsets = totals.select(key, piece, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    summed = within.join(offsets, [key, piece])
    return summed.withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words that each source should give to the mix.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order,
    NULL last, take ``weights`` in turn and divide ``share`` times all words by them. No target
    exceeds ``most`` times the source's size; what that leaves over is divided again by weight
    among the others. Adds ``source_no`` (from 0), ``weight`` and ``target``.
    """
    numbered = number_sorted_rows(sizes, [F.col("source").asc_nulls_last()], "source_no")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (
        numbered.withColumn("source_no", F.col("source_no") - 1)
        .withColumn("weight", turn)
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .checkpoint()
    )
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    full, per_weight = -1, 0.0
    while True:
        reached = F.col("ceiling") <= F.col("weight") * F.lit(per_weight)
        now, held, free = sources.agg(
            F.count_if(reached),
            F.coalesce(F.sum(F.when(reached, F.col("ceiling"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~reached, F.col("weight"))), F.lit(0.0)),
        ).first()
        if now == full or not free:
            break
        full, per_weight = now, max(per_weight, (share * words - held) / free)
    return sources.withColumn("target", F.least("ceiling", F.col("weight") * F.lit(per_weight))).drop("ceiling")


def _bits_reversed(number: Column, bits: int) -> Column:
    if not bits:
        return F.lit(0).cast("bigint")
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("bigint")


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot`` (its place in the mix), ``source_no``, ``block``, ``block_words``.

    ``block`` is the block of the source's stream that the slot takes, ``block_words`` how many of
    its words; a source's last slot ends where its target is met.
    """
    size, quota = F.col("source_size"), F.round("target").cast("bigint")
    needed = (
        targets.where("source_size > 0")
        .withColumn("quota", quota)
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn(
            "slots",
            F.floor(F.col("quota") / size) * F.col("blocks") + F.ceil(F.col("quota") % size / block_words),
        )
        .where("slots > 0")
        .withColumns({"_all": F.lit(0), "_piece": F.floor(F.col("source_no") / SLOTS_AT_ONCE)})
    )
    placed = _running_total(needed, "_all", "_piece", ["source_no"], "slots", "first_slot").checkpoint()
    slots = placed.agg(F.sum("slots")).first()[0] or 0
    bits = max(0, (slots - 1).bit_length())
    points = 1 << bits
    bound = lambda at: F.ceil(at.cast("decimal(38,0)") * points / max(1, slots)).cast("bigint")
    dealt = (
        placed.withColumns({"low": bound(F.col("first_slot")), "high": bound(F.col("first_slot") + F.col("slots")) - 1})
        .withColumn("low", F.explode(F.sequence("low", "high", F.lit(SLOTS_AT_ONCE))))
        .repartition("source_no", "low")
        .withColumn("point", F.explode(F.sequence("low", F.least("high", F.col("low") + SLOTS_AT_ONCE - 1))))
        .withColumn("slot", _bits_reversed(F.col("point"), bits))
        .withColumns({"one": F.lit(1), "_piece": F.shiftright("slot", max(0, bits - PIECES_LOG2))})
    )
    ranked = _running_total(dealt, "source_no", "_piece", ["slot"], "one", "turn").where("turn < slots")
    block = F.col("turn") % F.col("blocks")
    before = F.floor(F.col("turn") / F.col("blocks")) * size + block * block_words
    left = F.least(F.lit(block_words), size - block * block_words, F.col("quota") - before)
    return ranked.select("slot", "source_no", block.alias("block"), left.alias("block_words"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes from each document.

    The first table lists the mix in pieces: ``slot``, ``doc_id``, ``first_word`` (from 0) and
    ``words``; a document that crosses the end of a block has a piece in each. The second has a
    row per row of ``docs``: ``doc_id``, ``text_key``, ``size`` in words, ``source_no``,
    ``source_size``, ``target`` of its source, ``taken``, the words taken, repeats counted, and
    ``slots``, those that take its first word, in order.

    See :func:`source_targets` for the targets. The order of documents depends on their ids alone,
    so reruns agree. NULL texts and texts without words have size 0 and are never taken; a NULL
    source is a source of its own. An empty table gives empty results.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        text_key(text_col).alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    ).checkpoint()
    slots = slot_schedule(targets, block_words)

    numbers = targets.select(F.col("source").alias("_source"), "source_no")
    shuffled = (
        sized.join(numbers, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("place", F.xxhash64("doc_id"))
        .withColumn("_piece", F.shiftright("place", 64 - PIECES_LOG2))
    )
    streams = _running_total(shuffled, "source_no", "_piece", ["place", "doc_id", "text_key"], "size", "start")
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    pieces = (
        streams.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))))
        .withColumn("from_word", F.greatest(F.lit(0), F.col("start") - F.col("block") * block_words))
        .withColumn("to_word", F.least(F.lit(block_words), F.col("start") + F.col("size") - F.col("block") * block_words))
        .join(slots, ["source_no", "block"], "left")
        .withColumn(
            "words",
            F.when(F.col("slot").isNull(), 0).otherwise(
                F.greatest(F.lit(0), F.least("to_word", "block_words") - F.col("from_word"))
            ),
        )
    )
    mixed = pieces.where("words > 0").select(
        "slot", "doc_id", (F.col("block") * block_words + F.col("from_word") - F.col("start")).alias("first_word"), "words"
    )
    begins = F.when((F.col("words") > 0) & (F.col("block") * block_words + F.col("from_word") == F.col("start")), F.col("slot"))
    taken = (
        pieces.groupBy("row", "doc_id", "text_key", "size", "source_no")
        .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"), F.array_sort(F.collect_list(begins)).alias("slots"))
        .join(targets.select("source_no", "source_size", "target"), "source_no")
        .select("doc_id", "text_key", "size", "source_no", "source_size", "target", "taken", "slots")
    )
    return mixed, taken


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: object) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: as often and in its order, whole texts only.

    Each copy stands where the mix takes its first word, so long stretches of the result hold the
    sources near their weights. The one document where a source's share ends is rounded to the
    nearer whole.
    """
    _, taken = mix(docs, id_col, text_col, **settings)
    whole = F.round(F.try_divide("taken", "size")).cast("int")
    places = taken.where("size > 0").select("doc_id", "text_key", F.explode(F.slice("slots", F.lit(1), whole)).alias("place"))
    return arrange_rows(docs, places, id_col, text_col)
