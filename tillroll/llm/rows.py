"""Keeping the rows of a table that another table's decisions name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_key(text: Column | str) -> Column:
    """64-bit hash that tells apart the texts of rows sharing an id (NULL counts as empty)."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _named_rows(docs: DataFrame, named: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` (as ``_row``, whatever their columns are called) that ``named`` lists, each once.

    ``named`` has one row for each ``doc_id`` and ``text_key``. A NULL id is an id like any other.
    """
    keyed = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), text_key(text_col).alias("_key"))
    met = keyed.join(named, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
    repeats = Window.partitionBy("_id", "_key").orderBy("doc_id")
    return met.withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1")


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (``doc_id``, ``text_key``, ``copies``), with the columns of ``docs``.

    A document appears ``copies`` times, summed over the rows of ``kept`` that name it, however
    often ``docs`` repeats it. The texts are shuffled once.
    """
    named = kept.groupBy("doc_id", "text_key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    once = _named_rows(docs, named, id_col, text_col)
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def arrange_rows(docs: DataFrame, places: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` in the order of ``places`` (``doc_id``, ``text_key``, ``place``), with the columns of ``docs``.

    A document appears once for each row of ``places`` that names it, however often ``docs`` repeats it.
    """
    named = places.groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places"))
    once = _named_rows(docs, named, id_col, text_col)
    return once.select("_row", F.explode("places").alias("_place")).orderBy("_place").select("_row.*")
