"""Exact deduplication that treats very frequent texts apart.

Two texts are copies when they are identical after deleting all ASCII white space. Documents are
reduced to a digest once; everything after that moves digests, never texts.

A text copied into a large share of the corpus would send all its rows to one task. So a
Misra-Gries summary (Spark's ``freqItems``) first names the few digests that may hold more than
``min_share`` of the rows. Exact counts and winners of those candidates are aggregated with
map-side combining and broadcast: at most ``1 / min_share`` rows, whatever the corpus size. Their
documents are decided where they lie, without a shuffle; all other digests are grouped and joined
by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import keep_rows, text_key

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` with every space, tab, line feed, vertical tab, form feed and return deleted."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def duplicate_decisions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = 0.001
) -> DataFrame:
    """One row per row of ``docs``: which copy stays.

    Columns: ``doc_id``; ``keep_id``, the id of the copy that stays (most code points in the
    original text, then smallest id); ``group_size``, the number of copies; ``kept``;
    ``text_sha256`` of the text without white space; ``text_key`` (see
    :func:`tillroll.llm.rows.text_key`).

    A NULL text counts as empty, and all empty texts are copies of each other. Rows that repeat
    both id and text are copies too, and exactly one of them stays. A NULL id sorts first. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(without_white_space(text), 256)).alias("digest"),
        F.struct(
            (-F.char_length(text)).alias("shorter"),
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("rank"),
        text_key(text).alias("text_key"),
    ).checkpoint()

    best = [F.min("rank").alias("winner"), F.count(F.lit(1)).alias("group_size")]
    # As text, since the summary tells byte arrays apart by identity.
    spelled = digests.select(F.hex("digest").alias("hex")).freqItems(["hex"], min_share)
    frequent = spelled.select(F.explode("hex_freqItems").alias("hex")).select(F.unhex("hex").alias("digest")).distinct()
    # The summary may name other candidates when run again, so its outcome is fixed here.
    winners = digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*best).checkpoint()
    decided = digests.join(F.broadcast(winners), "digest", "left")
    hot = decided.where("winner IS NOT NULL")
    rest = decided.where("winner IS NULL").drop("winner", "group_size")
    grouped = rest.join(rest.groupBy("digest").agg(*best), "digest")
    return hot.unionByName(grouped).select(
        "doc_id",
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("rank.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when every group of copies keeps one row."""
    decisions = duplicate_decisions(docs, id_col, text_col)
    return keep_rows(docs, decisions.withColumn("copies", F.col("kept").cast("int")), id_col, text_col)
