"""Global line numbers for a sorted DataFrame without funnelling it through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead, after a global sort (range-partitioned, so partition
``i`` holds the ``i``-th key range), each partition counts its rows; a
running sum over those counts -- one row per partition, a table whose size is
bounded by the partition count -- gives every partition its first line
number, and each row adds its offset inside the partition.

The rows and the counts are two reads of the same sorted data, so the sorted
data is checkpointed first (to the session's shared checkpoint folder): both
reads then see identical partitions in identical order, however a recomputed
shuffle would have ordered or bounded them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_sorted_rows(df: DataFrame, order: list[Column | str], name: str = "line_no") -> DataFrame:
    """Sort ``df`` by ``order`` and add 1-based ``name`` in that order (BIGINT)."""
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first_row", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(
        name, (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_row", "_first_row", "_before")


def next_in_key_order(
    df: DataFrame, key: str, order: str, values: list[str], prefix: str = "next_", piece: int = 1_000_000
) -> DataFrame:
    """Add ``<prefix><value>`` columns holding the next row's values within the same ``key``.

    "Next" is by ``order`` (an integer, unique within a key); the last row of a key gets NULLs. A
    plain ``lead`` over a window partitioned by ``key`` sends every row of a key to one task, so a
    key holding a large share of the rows becomes a straggler. Here a key is cut wherever ``order``
    passes a multiple of ``piece``, which depends on the row alone, so every read of the rows cuts
    them alike. ``lead`` runs within each piece, and the last row of a piece takes the first row of
    the key's next piece from a small table with one row per (piece, key).
    """
    pieces = df.withColumn("_piece", F.floor(F.col(order) / piece))
    within = Window.partitionBy("_piece", key).orderBy(order)
    stepped = pieces.withColumns(
        {f"_lead_{v}": F.lead(F.col(v)).over(within) for v in values}
        | {"_has_next": F.lead(F.col(order)).over(within).isNotNull()}
    )
    firsts = pieces.groupBy("_piece", key).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_first")
    )
    following = Window.partitionBy(key).orderBy("_piece")
    bridges = firsts.select(
        "_piece", key, F.lead(F.col("_first")).over(following).alias("_bridge")
    )
    joined = stepped.join(bridges, ["_piece", key], "left")
    out = joined.withColumns(
        {
            f"{prefix}{v}": F.when(F.col("_has_next"), F.col(f"_lead_{v}")).otherwise(
                F.col(f"_bridge.{v}")
            )
            for v in values
        }
    )
    return out.drop("_piece", "_has_next", "_bridge", *[f"_lead_{v}" for v in values])
