"""Passages that documents share, nearly word for word, found through common anchors.

A passage is similar to another if their sets of five-word shingles are. Every edit costs both sides
at least four shingles, so two similar passages cannot be edited everywhere: some run of words is the
same in both, 25 words for passages of 50 words and a similarity of 0.8. Each document is described
by anchors, short word runs picked so that every stretch of that length holds one: the smallest hash
in each window. Equal stretches pick equal anchors, so similar passages always meet in one.

Rows that meet are linked to the first document among them rather than to each other, which keeps a
passage found in very many documents linear. Linked anchors are joined to intervals, widened to hold
the whole passage around them, and the shingles of both intervals are then compared in full.

Similar passages form classes, directly or through others that are similar to both. The first document may
hold only a part of a passage that later ones share in full, and a passage unlike the first one may be like one
of the others. Where rows that meet are still in several classes, they are described anew, by the rarest shingles
of each window, of which similar windows always share one. A line that very many documents have says nothing
then unless what surrounds it is shared too: documents with only a shorter line in common are not compared with
each other. Rows are linked to the first ones of other classes, four times as many in every turn, until one class
is left or each has been among the first itself. Members of one class are not compared any more, which keeps
a passage that very many documents have edited differently from being compared for every pair of them. A copy
needs no more links: the passage it repeats has them.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.plans.storage import new_run_folder

SHINGLE_WORDS = 5
#: An odd multiplier that mixes the hashes of neighbouring shingles.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A number for every byte, from which shingles are hashed.
BYTE_NUMBERS = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
BLOCK_SHINGLES = 1 << 16
RESULT_COLUMNS = ["doc_id", "first_word", "end_word", "of_doc_id", "of_first_word", "of_end_word", "similarity"]


@functools.lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of every run of five words.

    Each is the difference of two running sums over the text, moved to where the text begins.
    """
    count = len(words) - SHINGLE_WORDS + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[: count - 1] + 1]
    room = 1 << len(letters).bit_length()
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_NUMBERS[letters] * _powers(int(MIX), room)[: len(letters)])]
    hashes = (sums[ends[SHINGLE_WORDS - 1 :]] - sums[starts]) * _powers(pow(int(MIX), -1, 1 << 64), room)[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def _sliding_minimum(ranks: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima within pieces of that width."""
    padded = np.full(-(-len(ranks) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranks)] = ranks
    pieces = padded.reshape(-1, width)
    forward = np.minimum.accumulate(pieces, axis=1).ravel()
    backward = np.minimum.accumulate(pieces[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(ranks) - width + 1
    return np.minimum(backward[:windows], forward[width - 1 : width - 1 + windows])


def common_run(width: int, similarity: float) -> int:
    """Shingles in the longest equal run that two similar passages of ``width`` shingles or more have at least.

    ``breaks`` edits leave one more run than there are edits, and fit only into passages long enough.
    """
    needed = 4 * (1 + similarity) / max(1e-9, 1 - similarity)
    runs = [-(-(max(width, math.ceil(needed * breaks - 1e-6)) - 4 * breaks) // (breaks + 1)) for breaks in range(width)]
    return max(1, min(runs))


def anchors(hashes: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors such that every ``run`` shingles hold one, with the first and last place of each.

    An anchor covers about a third of a run. One that repeats from window to window, as in a
    text that says the same over and over, is listed once with the places where that begins and ends.
    """
    length = run // 3 + 1
    width = run - length + 1
    found = []
    for start in range(0, len(hashes) - run + 1, BLOCK_SHINGLES):
        block = hashes[start : start + BLOCK_SHINGLES + run - 1]
        ranks = np.zeros(len(block) - length + 1, np.uint64)
        for offset in sorted({*range(0, length, SHINGLE_WORDS - 1), length - 1}):
            ranks = (ranks ^ (ranks >> np.uint64(29)) ^ block[offset : offset + len(ranks)]) * MIX
        least = _sliding_minimum(ranks, width)
        begins = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[begins[1:], len(least)] - 1
        inside = np.arange(width)
        first = begins + np.argmax(ranks[begins[:, None] + inside] == least[begins, None], axis=1)
        last = ends + width - 1 - np.argmax(ranks[ends[:, None] + inside[::-1]] == least[begins, None], axis=1)
        found.append((least[begins], first + start, last + start))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def shorter_windows(width: int, similarity: float) -> list[tuple[int, int]]:
    """Window lengths, and how many shingles a window may miss, for the shorter of two similar passages.

    The shorter passage misses a smaller share of its shingles than ``1 - similarity``. Cut into pieces of
    ``width`` to twice that, one piece misses no more than this share, whichever of its shingles they are.
    """
    missing = lambda length: math.floor(length * (1 - similarity) / (1 + similarity) + 1e-9)
    return [(length, missing(length)) for length in range(width, 2 * width) if length == width or missing(length) > missing(length - 1)]


def rare_shingles(at: np.ndarray, rank: np.ndarray, width: int, misses: int) -> np.ndarray:
    """Which of a document's common shingles are among the rarest of a window that lacks at most ``misses``.

    ``at`` holds the places of the shingles that other documents have, ``rank`` orders them by rarity
    (from 1). Of one more shingle than a window may miss, a similar window always has one.
    """
    places = np.zeros(at.max() + width, np.int64)
    places[at] = rank
    common = np.cumsum(np.r_[0, places > 0])
    starts = np.flatnonzero(common[width:] - common[:-width] >= width - misses)
    chosen = np.zeros(len(places), bool)
    for first in range(0, len(starts), BLOCK_SHINGLES >> 4):
        inside = starts[first : first + (BLOCK_SHINGLES >> 4), None] + np.arange(width)
        ranks = places[inside]
        chosen[inside[ranks <= np.partition(ranks, misses, axis=1)[:, misses, None]]] = True
    return chosen[at]


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def shared_stretches(shared: np.ndarray, width: int, share: float) -> Iterator[tuple[int, int]]:
    """Stretches (first, end) of at least ``width`` shingles of which at least ``share`` are ``shared``.

    Neighbouring runs of common shingles are joined while the joined range still has that share; only
    joined ranges must reach the width. Gaps as long as the shortest passage are never bridged.
    """
    edges = np.flatnonzero(np.diff(np.r_[False, shared, False].astype(np.int8))).tolist()
    joined: list[tuple[int, int, float]] = []
    for first, end in zip(edges[::2], edges[1::2]):
        balance = (end - first) * (1 - share)
        while joined and (gap := first - joined[-1][1]) < width:
            together = joined[-1][2] + balance - gap * share
            if together < -1e-9:
                break
            first, balance = joined.pop()[0], together
        joined.append((first, end, balance))
    yield from ((first, end) for first, end, _ in joined if end - first >= width)


def compare_intervals(
    mine: np.ndarray, other: np.ndarray, width: int, similarity: float
) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages that two intervals share, as shingle ranges of both, and their similarity.

    A range can be similar only if ``similarity`` of its shingles are common. Where such a range fails
    because the other side differs too, ranges within it with a higher share are tried.
    """
    even = 2 * similarity / (1 + similarity)
    shares = [similarity, even, (1 + even) / 2, 1.0]
    shared = np.isin(mine, other)
    ranges = [(first, end, 0) for first, end in shared_stretches(shared, width, shares[0])]
    while ranges:
        first, end, level = ranges.pop()
        own, met = np.unique(mine[first:end]), np.isin(other, mine[first:end])
        best = (0.0, 0, 0)
        for of_first, of_end in {found for share in shares for found in shared_stretches(met, width, share)}:
            others = np.unique(other[of_first:of_end])
            common = len(np.intersect1d(own, others, assume_unique=True))
            best = max(best, (common / (len(own) + len(others) - common), -of_first, of_end))
        if best[0] >= similarity:
            yield first, end, -best[1], best[2], best[0]
        elif level + 1 < len(shares):
            inner = shared_stretches(shared[first:end], width, shares[level + 1])
            ranges += [(first + a, first + b, level + 1) for a, b in inner]


def _in_several(rows: DataFrame, *of: str) -> DataFrame:
    """The ``rows`` whose signature is found with more than one value in each of the columns ``of``."""
    ends = [end(name).alias(f"{word}_{name}") for name in of for word, end in (("least", F.min), ("most", F.max))]
    several = rows.groupBy("signature").agg(*ends).where(" and ".join(f"least_{name} < most_{name}" for name in of))
    return rows.join(several.select("signature"), "signature")


def _own_class() -> Column:
    return F.struct("doc_id", F.lit(-1).cast("bigint").alias("word"))


def _linked(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """The ``rows`` beside each earlier one of the ``heads`` that has their signature and is in another class."""
    return rows.join(heads, "signature").where("doc_id > of_doc_id and class != of_class")


def _heads(rows: DataFrame, several: int) -> DataFrame:
    """The first ``several`` documents with each signature; ``after`` is the last of them."""
    own = rows.groupBy("signature", "doc_id").agg(F.min(F.struct("first", "last", "class")).alias("at"))
    in_order = Window.partitionBy("signature").orderBy("doc_id")
    # Spark keeps only the first rows of each signature before it moves them.
    return own.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= several).select(
        "signature", F.max("doc_id").over(Window.partitionBy("signature")).alias("after"), F.col("doc_id").alias("of_doc_id"),
        F.col("at.first").alias("of_first"), F.col("at.last").alias("of_last"), F.col("at.class").alias("of_class"),
    )


def _similar_around(
    linked: DataFrame, shift: Column, texts: DataFrame, run: int, least_words: int, similarity: float, folder: str
) -> DataFrame:
    """The similar passages around linked rows. Rows near each other make one interval if their ``shift`` is equal."""
    width = least_words - SHINGLE_WORDS + 1
    side_by_side = Window.partitionBy("doc_id", "of_doc_id", "shift").orderBy("first", "last")
    reached = F.max("last").over(side_by_side.rowsBetween(Window.unboundedPreceding, -1))
    intervals = _stored(
        linked.withColumn("shift", shift)
        .withColumn("apart", F.coalesce(F.col("first") > reached + least_words, F.lit(True)).cast("int"))
        .withColumn("interval", F.sum("apart").over(side_by_side.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "of_doc_id", "shift", "interval")
        .agg(*[
            edge.alias(name)
            for side, first, last in (("", "first", "last"), ("of_", "of_first", "of_last"))
            for name, edge in (
                (f"{side}first_word", F.greatest(F.lit(0), F.min(first) - least_words)),
                (f"{side}end_word", F.max(last) + run + least_words),
            )
        ])
        .drop("shift", "interval"),
        f"{folder}/intervals",
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                hashes = shingles(text.as_py().lower().split()).astype(np.uint32).view(np.int32)
                for first, end in (span.values() for span in spans):
                    rows.append((doc_id, first, end, hashes[first : max(0, end - SHINGLE_WORDS + 1)]))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.record_batch(list(map(pa.array, zip(*rows), kinds)), names=["doc_id", "first", "end", "parts"])

    sides = intervals.select("doc_id", F.col("first_word").alias("first"), F.col("end_word").alias("end")).union(
        intervals.select("of_doc_id", "of_first_word", "of_end_word")
    )
    wanted = sides.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    # Half a hash is enough between two intervals. Few intervals are sent to the texts, not the reverse:
    # Spark knows the size of the stored table.
    sets = _stored(
        texts.join(wanted, "doc_id")
        .mapInArrow(cut_out, "doc_id bigint, first bigint, end bigint, parts array<int>")
        .dropDuplicates(["doc_id", "first", "end"]),
        f"{folder}/sets",
    )
    mine = sets.toDF("doc_id", "first_word", "end_word", "parts")
    other = sets.toDF("of_doc_id", "of_first_word", "of_end_word", "of_parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            doc_id, first_word, of_doc_id, of_first_word = (batch.column(i).to_pylist() for i in range(4))
            for row, (parts, of_parts) in enumerate(zip(batch.column(4), batch.column(5))):
                sides = parts.values.to_numpy(), of_parts.values.to_numpy()
                for first, end, of_first, of_end, alike in compare_intervals(*sides, width, similarity):
                    mine = first_word[row] + first, first_word[row] + end + SHINGLE_WORDS - 1
                    other = of_first_word[row] + of_first, of_first_word[row] + of_end + SHINGLE_WORDS - 1
                    rows.append((doc_id[row], *mine, of_doc_id[row], *other, alike))
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), names=RESULT_COLUMNS)

    return _stored(
        intervals.join(mine, ["doc_id", "first_word", "end_word"])
        .join(other, ["of_doc_id", "of_first_word", "of_end_word"])
        .select("doc_id", "first_word", "of_doc_id", "of_first_word", "parts", "of_parts")
        .mapInArrow(compare, ", ".join(f"{name} bigint" for name in RESULT_COLUMNS[:-1]) + ", similarity double")
        .distinct(),
        f"{folder}/found",
    )


def _not_copied(rows: DataFrame, found: DataFrame, words: int) -> DataFrame:
    """The ``rows``, each of so many ``words``, that lie in no passage ``found`` to be a copy of an earlier one."""
    passages = found.where("similarity = 1").groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("passages"))
    holds = lambda passage: (passage["first_word"] <= F.col("first")) & (passage["end_word"] >= F.col("last") + words)
    return rows.join(passages, "doc_id", "left").where(~F.coalesce(F.exists("passages", holds), F.lit(False))).drop("passages")


def _joined(links: DataFrame, classes: DataFrame, to: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``links`` (``a``, ``b``) that remain between ``classes``, and these, after each went over ``to`` another."""
    left = links.join(to.toDF("a", "to_a"), "a").join(to.toDF("b", "to_b"), "b").where("to_a != to_b")
    moved = classes.join(to.toDF("class", "to"), "class", "left").withColumn("class", F.coalesce("to", "class")).drop("to")
    return left.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), moved


def _classes(found: DataFrame, folder: str, whole: bool = False) -> DataFrame:
    """Every passage ``found``, on either side, with its ``class``: the earliest document and word of it.

    Passages of a document that overlap are one ``place`` and in one class. Unless the ``whole`` classes are
    asked for, long chains of places may still be in several, which only costs comparisons.
    """
    own = found.select("doc_id", "first_word", "end_word")
    each = own.union(found.select("of_doc_id", "of_first_word", "of_end_word")).distinct()
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("first_word") >= reached, F.lit(True)), F.col("first_word"))
    placed = _stored(
        each.withColumn("begins", begins)
        .select("doc_id", "first_word", "end_word", F.struct("doc_id", F.max("begins").over(in_order).alias("word")).alias("place")),
        f"{folder}/places",
    )
    links = found.join(placed.withColumnRenamed("place", "a"), ["doc_id", "first_word", "end_word"]).join(
        placed.toDF("of_doc_id", "of_first_word", "of_end_word", "b"), ["of_doc_id", "of_first_word", "of_end_word"]
    )
    links, classes = links.select("a", "b").distinct(), placed.withColumn("class", F.col("place"))
    for step in range(2 if whole else 1):
        links = _stored(links, f"{folder}/links-{step}")
        ends = links.union(links.select("b", "a"))
        nearest = _stored(ends.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")), f"{folder}/nearest-{step}")
        for _ in range(2):
            nearest = nearest.join(nearest.toDF("b", "next"), "b").select("a", F.col("next").alias("b"))
        links, classes = _joined(links, classes, nearest)
    if whole:
        members = connected_components(links)
        earliest = members.groupBy("component").agg(F.min("node").alias("class"))
        _, classes = _joined(links, classes, members.join(earliest, "component").select("node", "class"))
    return _stored(classes, f"{folder}/classes")


def _still_apart(rows: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """The ``rows``, each of so many ``words``, whose signature is in several documents and classes.

    Rows outside all passages are in a class that only their document has.
    """
    ends = F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    whole = classes.groupBy("doc_id", "place", "class").agg(*ends)
    places = whole.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word", "class")).alias("places"))
    holds = lambda place: (place["first_word"] <= F.col("first")) & (place["end_word"] >= F.col("last") + words)
    classed = rows.join(places, "doc_id", "left").select(
        "signature", "doc_id", "first", "last", F.coalesce(F.get(F.filter("places", holds), F.lit(0))["class"], _own_class()).alias("class")
    )
    return _in_several(classed, "doc_id", "class")


def _described_by_rarity(rows: DataFrame, texts: DataFrame, run: int, least_words: int, similarity: float, folder: str) -> DataFrame:
    """The surroundings of ``rows`` described by their rarest common shingles, in the columns of ``rows``.

    One of two similar passages is the shorter, which shares more of its shingles. Signatures that no
    document has in such a passage are left out, as those of a frequent line between unrelated words.
    """
    width = least_words - SHINGLE_WORDS + 1
    misses = width - math.ceil(similarity * width - 1e-9)
    shorter = shorter_windows(width, similarity)
    places = rows.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("places"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, near in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                hashes = shingles(text.as_py().lower().split())
                inside = np.zeros(len(hashes), bool)
                for first, last in (place.values() for place in near):
                    inside[max(0, first - least_words) : last + run + least_words] = True
                at = np.flatnonzero(inside)
                columns = [np.full(len(at), doc_id, np.int64), hashes[at].view(np.int64), at]
                yield pa.record_batch(list(map(pa.array, columns)), names=["doc_id", "signature", "at"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, listed in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, count, signature = (listed.values.field(i).to_numpy() for i in range(3))
                rank = (np.minimum(count, 1 << 30) << 32) | (signature & 0xFFFFFFFF)
                asking = np.logical_or.reduce([rare_shingles(at, rank, *window) for window in shorter])
                chosen = asking | rare_shingles(at, rank, width, misses)
                columns = [signature[chosen], np.full(chosen.sum(), doc_id, np.int64), at[chosen], at[chosen], asking[chosen]]
                yield pa.record_batch(list(map(pa.array, columns)), names=["signature", "doc_id", "first", "last", "asking"])

    listed = _stored(
        texts.join(places, "doc_id").mapInArrow(surroundings, "doc_id bigint, signature bigint, at bigint").distinct(),
        f"{folder}/surroundings",
    )
    counts = listed.select("signature", "doc_id").distinct().groupBy("signature").count().where("count > 1")
    described = _stored(
        listed.join(counts, "signature")
        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "count", "signature")).alias("listed"))
        .mapInArrow(rarest, "signature bigint, doc_id bigint, first bigint, last bigint, asking boolean"),
        f"{folder}/described",
    )
    return described.join(described.where("asking").select("signature").distinct(), "signature", "left_semi").drop("asking")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Passages of at least ``least_words`` words that earlier documents also have.

    A passage is listed with as many similar ones in earlier documents as it takes to connect all that are
    similar, directly or through others; :func:`with_classes` names what is connected.

    Columns: ``doc_id``, ``first_word``, ``end_word`` (exclusive), the same for the earlier
    document as ``of_doc_id``, ``of_first_word`` and ``of_end_word``, and the ``similarity`` of
    their shingle sets. Earlier means a smaller id. Words are separated by ASCII white space, A-Z
    lower-cased. Repeats within a document do not count; rows that share an id are one document.
    Rows with a NULL id or text and shorter texts take no part.
    """
    width = least_words - SHINGLE_WORDS + 1
    run = common_run(width, similarity)
    folder = new_run_folder(docs.sparkSession, "passages")
    own = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [anchors(shingles(text.as_py().lower().split()), run) for text in batch.column(1)]
            signature, first, last = map(np.concatenate, zip(*found))
            doc_id = np.repeat(batch.column(0).to_numpy(), [len(own_runs[0]) for own_runs in found])
            columns = [doc_id, signature.view(np.int64), first, last]
            yield pa.record_batch(list(map(pa.array, columns)), names=["doc_id", "signature", "first", "last"])

    runs = _stored(own.mapInArrow(described, "doc_id bigint, signature bigint, first bigint, last bigint"), f"{folder}/runs")
    shared = _stored(_in_several(runs, "doc_id").withColumn("class", _own_class()), f"{folder}/shared")
    linked = _stored(_linked(shared, _heads(shared, 1)), f"{folder}/linked")
    passages = _similar_around(linked, F.col("of_first") - F.col("first"), own, run, least_words, similarity, folder)
    classes = _classes(passages, folder)
    words = run // 3 + SHINGLE_WORDS
    open_rows = _stored(_still_apart(_not_copied(linked.select(*shared.columns), passages, words), classes, words), f"{folder}/open")
    texts = _stored(own.join(open_rows.select("doc_id").distinct(), "doc_id", "left_semi"), f"{folder}/texts")
    described_anew = _described_by_rarity(open_rows, texts, run, least_words, similarity, folder)
    rows = _stored(_still_apart(described_anew, classes, SHINGLE_WORDS), f"{folder}/rare")
    for turn in itertools.count():
        if rows.isEmpty():
            return passages.distinct()
        heads = _stored(_heads(rows, 4 ** (turn + 1)), f"{folder}/{turn}/heads")
        found = _similar_around(_linked(rows, heads), F.lit(0), texts, run, least_words, similarity, f"{folder}/{turn}")
        passages = passages.union(found).distinct()
        classes = _classes(passages, f"{folder}/{turn}")
        later = rows.join(heads.select("signature", "after").distinct(), "signature").where("doc_id > after").select(*rows.columns)
        rows = _stored(_still_apart(_not_copied(later, found, SHINGLE_WORDS), classes, SHINGLE_WORDS), f"{folder}/{turn}/rows")


def with_classes(found: DataFrame) -> DataFrame:
    """The result of :func:`repeated_passages` with the class of each passage.

    A class holds all passages that are similar, directly or through others, and is named by the document and
    word where it first begins, ``class_doc_id`` and ``class_first_word``. Passages of a document that overlap
    are in one class.
    """
    classes = _classes(found, new_run_folder(found.sparkSession, "passage-classes"), whole=True)
    place = F.col("class.doc_id").alias("class_doc_id"), F.col("class.word").alias("class_first_word")
    return found.join(classes, ["doc_id", "first_word", "end_word"]).select(*RESULT_COLUMNS, *place)
