"""Exact search for the largest inner products with a pivot-distance index.

One more component gives all vectors the same length, which turns the largest inner product into
the smallest distance. Every vector is filed under its nearest pivot and its distance to it, which
cuts the space into annuli. By the triangle inequality, an annulus from ``low`` to ``high`` around
a pivot at distance ``d`` holds nothing closer than ``d - high`` or ``low - d``.

A query first looks into the annuli that may hold its nearest vectors. The k-th best score found
there bounds the rest: only annuli that could hold a better one are opened. Annuli are stored in
blocks of bounded size, so a vector repeated very often does not make one large task. A block moves
only if a query opens it, once for every few thousand that do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: There are at least this many pivots, and one for every PIVOT_SHARE in the square root of the number of vectors:
#: 1,250 for a hundred million.
PIVOTS = 16
PIVOT_SHARE = 8
RINGS = 8
BLOCK_VECTORS = 4096
QUERIES_AT_ONCE = 4096
#: Rows whose distances to all pivots or annuli are held in memory together.
ROWS_AT_ONCE = 256


def quantised(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL where a component is NULL or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(F.forall(vector, finite), whole)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _in_slices(rows: pd.Series | pd.DataFrame) -> list:
    return [rows.iloc[start : start + ROWS_AT_ONCE] for start in range(0, max(1, len(rows)), ROWS_AT_ONCE)]


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` largest inner products of each query with all ``vectors`` but its own.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Ties go to the smaller id. A
    query's own vector is the one with its id. Components must be whole numbers, so that scores
    are exact up to 2**53; missing last components count as zero. NULL vectors take no part, and an
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    own = lambda frame: frame.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")
    )
    vectors, queries = own(vectors).checkpoint(), own(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest, count = vectors.agg(F.max(F.size("vector")), F.max(square), F.count(F.lit(1))).first()
    result = "query_id bigint, vec_id bigint, score bigint"
    if not width:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(max(PIVOTS, int(count**0.5) // PIVOT_SHARE))
    pivots = _matrix([row[0] for row in drawn.select("vector").collect()], width)
    lift = lambda x: np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))
    pivot_lift, pivot_square = lift(pivots), np.full(len(pivots), longest)
    ring_width = 2 * np.sqrt(longest) / RINGS or 1.0

    def distances(x: np.ndarray, lifted: np.ndarray) -> np.ndarray:
        squares = (x**2).sum(axis=1) + lifted**2
        return np.sqrt(np.maximum(0, squares[:, None] + pivot_square - 2 * (x @ pivots.T + np.outer(lifted, pivot_lift))))

    @F.pandas_udf("pivot int, distance double")
    def nearest_pivot(vector: pd.Series) -> pd.DataFrame:
        found = []
        for some in _in_slices(vector):
            x = _matrix(some, width)
            far = distances(x, lift(x))
            found.append(pd.DataFrame({"pivot": far.argmin(axis=1).astype(np.int32), "distance": far.min(axis=1)}))
        return pd.concat(found, ignore_index=True)

    filed = (
        vectors.withColumn("at", nearest_pivot("vector"))
        .select("vec_id", "vector", "at.pivot", "at.distance", F.floor(F.col("at.distance") / float(ring_width)).cast("int").alias("ring"))
        .checkpoint()
    )
    annuli = filed.groupBy("pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count(F.lit(1)).alias("n"))
    annuli = annuli.toPandas()  # at most RINGS + 1 rows for each pivot
    annuli["blocks"] = -(-annuli["n"] // BLOCK_VECTORS)
    sizes = spark.createDataFrame(annuli[["pivot", "ring", "blocks"]])
    blocks = filed.join(F.broadcast(sizes), ["pivot", "ring"]).select(
        "pivot", "ring", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector"
    )
    annulus_of = annuli[["pivot", "ring", "blocks"]].to_dict("records")

    def chosen(x: np.ndarray, least: np.ndarray, first: bool) -> np.ndarray:
        """Which annuli each query opens: the likeliest ones ``first``, then all others that may matter."""
        away = distances(x, np.zeros(len(x)))[:, annuli["pivot"]]
        near = np.maximum(0, np.maximum(away - annuli["high"].to_numpy(), annuli["low"].to_numpy() - away))
        best = ((x**2).sum(axis=1)[:, None] + longest - near**2) / 2
        best += np.abs(best) * 1e-9 + 1e-3
        order = np.argsort(-best, axis=1, kind="stable")
        held = annuli["n"].to_numpy()[order]
        early = np.zeros(best.shape, bool)
        np.put_along_axis(early, order, np.cumsum(held, axis=1) - held <= 20 * k, axis=1)
        return early if first else ~early & (best >= least[:, None])

    def visits(asked: DataFrame, first: bool) -> DataFrame:
        """Each query beside every block that it opens."""

        @F.pandas_udf("array<struct<pivot:int, ring:int, blocks:bigint>>")
        def opened(vector: pd.Series, least: pd.Series) -> pd.Series:
            rows = [row for x, bound in zip(_in_slices(vector), _in_slices(least)) for row in chosen(_matrix(x, width), bound.to_numpy(), first)]
            return pd.Series([[annulus_of[i] for i in np.flatnonzero(row)] for row in rows], dtype=object)

        return (
            asked.withColumn("annulus", F.explode(opened("vector", "least")))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("annulus.blocks") - 1)))
            .select("annulus.pivot", "annulus.ring", "block", "vec_id", "vector", "least")
        )

    def scored(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        stored = stored.sort_values("vec_id")
        ids, x = stored["vec_id"].to_numpy(), _matrix(stored["vector"], width)
        out = []
        for start in range(0, len(asked), 256):
            some = asked.iloc[start : start + 256]
            score = _matrix(some["vector"], width) @ x.T
            score[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            value = np.take_along_axis(score, best, axis=1)
            row, column = np.nonzero((value >= some["least"].to_numpy()[:, None]) & (value > -np.inf))
            out.append(pd.DataFrame({
                "query_id": some["vec_id"].to_numpy()[row], "vec_id": ids[best[row, column]], "score": value[row, column].astype(np.int64),
            }))
        return pd.concat(out)

    place = ["pivot", "ring", "block"]

    def search(asked: DataFrame) -> DataFrame:
        """The best matches of each query within each block; a block is copied once for every few thousand queries."""
        asked = asked.checkpoint()
        parts = asked.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / QUERIES_AT_ONCE).alias("parts"))
        dealt = asked.join(parts, place).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
        copied = blocks.join(parts, place).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
        return dealt.groupBy(*place, "part").cogroup(copied.groupBy(*place, "part")).applyInPandas(scored, result)

    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top = lambda found: found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)

    early = top(search(visits(queries.withColumn("least", F.lit(float("-inf"))), True))).drop("rank").checkpoint()
    bound = early.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n"))
    least = F.when(F.col("n") >= k, F.col("score").cast("double")).otherwise(float("-inf"))
    late = queries.join(bound, "vec_id", "left").select("vec_id", "vector", least.alias("least"))
    return top(early.unionByName(search(visits(late, False)))).select("query_id", "rank", "vec_id", "score")
