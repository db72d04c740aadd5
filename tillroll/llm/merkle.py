"""Merkle trees over a dataset: one per group of rows, joined under one root.

The root pins every value of every row. Whoever holds it can check a single row with nothing but
the row's *path*: its siblings' digests, level by level. A group's own root (*subroot*) changes
only when one of its rows does, so two versions of a dataset can be compared group by group.

Trees are built by slot pivots. Nodes are numbered within their tree; every ``fanout`` consecutive
ones form a run, and conditional aggregates spread a run's digests into one column per slot. All
columns in a row give the parent's digest, all but a node's own column give its siblings. A level
is one grouping of rows that hold digests only; texts are read once and never moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATH = "array<struct<before string, after string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256, in hex, of a row's ``values``.

    Each value counts as text with its length in bytes before it, a NULL as ``-``, so rows that
    differ never read alike.
    """

    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, values)), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, along ``order``) within each ``tree``, and ``width``, the tree's nodes.

    Nodes are sorted over all tasks; a small table with a row per task and tree says where each
    task's share of a tree begins. So the nodes of a huge tree never meet in one task.
    """
    ordered = nodes.orderBy("tree", *order).checkpoint()
    marked = ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    shares = marked.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(
        "tree", "part",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("start"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("width"),
    )
    return marked.join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("row")).drop("part", "row", "start")


def _climb(nodes: DataFrame, kept: list[str], fanout: int, widest: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node's ``tree``, ``place``, ``digest`` and ``kept`` columns with what ``top`` says of its tree.

    ``top`` receives the one node left of each tree and returns its ``tree``, its ``place``, a
    ``path``, which is extended downwards here, and any further columns.
    """
    slots = [F.when(F.col("place") % fanout == slot, F.struct("digest", *kept)) for slot in range(fanout)]
    runs = (
        nodes.groupBy("tree", "width", F.floor(F.col("place") / fanout).alias("place"))
        .agg(*[F.first(slot, ignorenulls=True).alias(f"slot_{i}") for i, slot in enumerate(slots)])
        .checkpoint()
    )
    digests = [F.col(f"slot_{i}.digest") for i in range(fanout)]
    parents = runs.select(
        "tree", "place", F.ceil(F.col("width") / fanout).alias("width"),
        F.when(F.col("width") == 1, digests[0]).otherwise(F.sha2(F.concat_ws("", *digests), 256)).alias("digest"),
    )
    above = top(parents) if widest <= fanout else _climb(parents, [], fanout, -(-widest // fanout), top).drop("digest")
    said = [name for name in above.columns if name not in ("tree", "place", "path")]
    each = (
        runs.join(above, ["tree", "place"])
        .withColumn("run", F.array(*digests))
        .select("tree", "place", "width", "path", "run", *said, F.posexplode(F.array(*[f"slot_{i}" for i in range(fanout)])).alias("slot", "node"))
        .where("node IS NOT NULL")
    )
    step = F.struct(
        F.array_join(F.slice("run", F.lit(1), F.col("slot")), "").alias("before"),
        F.array_join(F.slice("run", F.col("slot") + 2, F.lit(fanout)), "").alias("after"),
    )
    return each.select(
        "tree", (F.col("place") * fanout + F.col("slot")).alias("place"), "node.*", *said,
        F.when(F.col("width") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path")).alias("path"),
    )


def _rooted(nodes: DataFrame, order: list[str], fanout: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The trees over ``nodes`` (``tree``, ``digest`` and further columns), see :func:`_climb`."""
    placed = _placed(nodes, order).checkpoint()
    widest = placed.agg(F.max("width")).first()[0] or 0
    return _climb(placed, [name for name in nodes.columns if name not in ("tree", "digest")], fanout, widest, top)


def manifest(
    rows: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "source", fanout: int = 16, also: Column | None = None
) -> DataFrame:
    """One row per row of ``rows``: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and ``also``.

    ``digest`` gives a row's leaf (see :func:`row_digest`). The leaves of a group, in order of their
    ids, form its tree: while more than one node is left, every ``fanout`` consecutive ones, or
    what remains of them, become the digest of their digests. Subroots, in the order of their
    groups' names as UTF-8 bytes, NULL first, form the root in the same way. A tree of one leaf is
    that leaf. ``also`` is a text computed from each row while it is read, and handed on.

    Rows that repeat an id are ordered by their leaves; a NULL id comes first. An empty table gives
    an empty result.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), digest.alias("digest"), (F.lit(None) if also is None else also).cast("string").alias("also"),
    ).checkpoint()

    def root(left: DataFrame) -> DataFrame:
        return left.select("tree", "place", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))

    def subroots(left: DataFrame) -> DataFrame:
        groups = left.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
        met = _rooted(groups, ["group"], fanout, root)
        return met.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "root", "path")

    found = _rooted(leaves, ["id", "digest"], fanout, subroots)
    return found.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "path", "also")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; the dataset's own root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests on ``path`` in one text, level by level, each level from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
