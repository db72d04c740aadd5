"""Near-duplicate documents by SimHash fingerprints and an index on byte positions.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most three bits differ in
at most three bytes, so they are guaranteed to share at least five bytes at the same positions.

Lists for single bytes would each hold a 256th of the corpus, and tallying shared bytes would mean
writing out their pairs. The index therefore has one list for every choice of five positions and
the five bytes found there (56 choices): two fingerprints reach the guaranteed count exactly when
they meet in some list. Only fingerprints that meet are verified by their differing bits.

Fingerprints are made distinct first, so exact copies cost nothing here. A list then holds at most
2**24 entries (the three free bytes), and it is walked rather than paired: each entry looks up the
entries near it that no earlier one has reached, which yields at most one link per entry and
exactly the connected groups of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.rows import keep_rows, text_key

BYTES = 8
SEED = 42
#: Words handled at a time, so that very long texts need no more memory than others.
BLOCK_WORDS = 100_000
#: Lists up to this length are compared entry by entry; longer ones by looking up near values.
SCAN_LENGTH = 20_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z are lower-cased. Every run of
    ``shingle_words`` words, repeats included, votes with its XXH64; a bit is set when more than
    half the votes have it. Fewer words make one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for first in range(0, shingles, BLOCK_WORDS):
        count = min(BLOCK_WORDS, shingles - first)
        block = words[first : first + count + shingle_words - 1]
        joined = b" ".join(block)
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1)
        starts = np.concatenate(([0], ends[: count - 1])).tolist()
        stops = (ends[-count:] - 1).tolist()
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, count
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > shingles, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (BIGINT) and ``text_key`` of every row; a NULL text counts as empty."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        of_texts(text.cast("binary")).alias("fingerprint"),
        text_key(text).alias("text_key"),
    )


def _near_masks(free_bits: list[int], max_bits: int) -> np.ndarray:
    return np.array(
        [sum(1 << b for b in some) for n in range(1, max_bits + 1) for some in combinations(free_bits, n)],
        np.uint64,
    )


def links_in_list(values: np.ndarray, free_bits: list[int], max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected among sorted distinct ``values``.

    Values are linked when they differ in at most ``max_bits`` bits, all among ``free_bits``. Each
    value is reached at most once, so there are fewer links than values.
    """
    masks = _near_masks(free_bits, max_bits) if len(values) > SCAN_LENGTH else None
    waiting = np.ones(len(values), bool)
    for seed in range(len(values)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            if masks is None:
                rest = np.flatnonzero(waiting)
                near = rest[np.bitwise_count(values[rest] ^ values[at]) <= max_bits]
            else:
                sought = values[at] ^ masks
                near = np.searchsorted(values, sought)
                near = near[(near < len(values)) & (values[np.minimum(near, len(values) - 1)] == sought)]
                near = near[waiting[near]]
            if len(near):
                waiting[near] = False
                reached.extend(near.tolist())
                yield at, near


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` linking the distinct ``fingerprint`` values that lie near each other.

    Not every near pair is listed, but any two near fingerprints are connected by listed pairs.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must lie between 0 and 7")
    choices = [set(some) for some in combinations(range(BYTES), BYTES - max_bits)]
    masks = [sum(0xFF << (8 * byte) for byte in some) for some in choices]
    free = [[8 * byte + bit for byte in range(BYTES) if byte not in some for bit in range(8)] for some in choices]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in _with_end(batches):
            if batch is not None:
                now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                kept = tuple(np.concatenate(both) for both in zip(kept, now))
            if not len(kept[0]):
                continue
            position, shared, value = kept
            starts = np.flatnonzero(np.r_[True, (position[1:] != position[:-1]) | (shared[1:] != shared[:-1])])
            if batch is not None:  # the last list may go on in the next batch
                kept = tuple(column[starts[-1] :] for column in kept)
                stops = starts[1:]
                starts = starts[:-1]
            else:
                stops = np.r_[starts[1:], len(value)]
            sizes = stops - starts
            pairs = starts[sizes == 2]
            near = np.bitwise_count(value[pairs].view(np.uint64) ^ value[pairs + 1].view(np.uint64)) <= max_bits
            a, b = [value[pairs[near]]], [value[pairs[near] + 1]]
            for start, stop in zip(starts[sizes > 2].tolist(), stops[sizes > 2].tolist()):
                entries = np.sort(value[start:stop].view(np.uint64))
                for at, found in links_in_list(entries, free[position[start]], max_bits):
                    a.append(np.full(len(found), entries[at]).view(np.int64))
                    b.append(entries[found].view(np.int64))
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.record_batch([np.minimum(a, b), np.maximum(a, b)], names=["a", "b"])

    return (
        distinct.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask"))
        .select("positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")
        .repartition("positions", "shared")
        .sortWithinPartitions("positions", "shared")
        .mapInArrow(linked, "a bigint, b bigint")
        .distinct()
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group of near-duplicates.

    Columns: ``doc_id``, ``fingerprint`` (BIGINT), ``component_id`` (the smallest id reachable over
    links of at most ``max_bits`` differing bits, the document itself included) and ``text_key``.
    Texts without words have fingerprint zero and are linked like any other; a NULL text counts as
    empty. Repeated rows stay rows of their own. An empty table gives an empty result.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_bits))
    placed = (
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
        .checkpoint()
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key")


def hex_fingerprint(value: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near-duplicates keeps its smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = groups.where(stays).select("doc_id", "text_key", F.lit(1).alias("copies")).distinct()
    return keep_rows(docs, kept, id_col, text_col)
