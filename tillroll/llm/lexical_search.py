"""Ranked search by words with the Best Position Algorithm.

A document's score is the sum of its terms' impacts, as in BM25 but in whole numbers. Documents
are searched in shards. In a shard every term has an impact list: the documents that hold it, best
first. A query reads its terms' lists from the top and looks up, by direct access, all impacts of
each document it meets. That also reveals places further down the lists. The *best position* of a
list is the last one up to which every place has been seen, and no document still unseen can score
more than the impacts at the best positions together. Reading stops once that sum falls strictly
below the k-th best score, so that ties are complete.

A task searches its shards one after another and takes its k-th best score along, so later shards
are left sooner. Only the best of each task are shuffled, never postings or texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text as terms: ASCII letters in lower case, digits and all non-ASCII bytes; others part terms.
TERM_BYTES = bytes(byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
#: Bytes of a text that are cut into terms at a time.
TEXT_WINDOW = 4 << 20
#: Terms that queries searched together may have, and postings of a shard.
BLOCK_TERMS = 200_000
SHARD_POSTINGS = 2_000_000
#: Places that are read from each list before the first look at the best positions.
FIRST_READ = 64
POSTINGS = "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    spaced, counts, at = text.translate(TERM_BYTES), Counter(), 0
    while at < len(spaced):
        end = spaced.find(b" ", at + TEXT_WINDOW)
        end = len(spaced) if end < 0 else end
        counts.update(spaced[at:end].split())
        at = end
    return counts


class Shard:
    """Impact lists over some documents. Postings are given by document, in ascending order."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        by_term = np.argsort(terms, kind="stable")
        self.doc_ids, self.docs, self.impacts = doc_ids, docs[by_term], impacts[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.best_first = np.lexsort((-self.impacts, terms[by_term]))
        self.places = np.empty(len(terms), np.int64)
        self.places[self.best_first] = np.arange(len(terms))

    def search(self, terms: list[int], k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and of ``best``: scores, best first, and document ids."""
        lists = [(a, b, np.zeros(b - a, bool)) for a, b in zip(self.starts[terms], self.starts[np.add(terms, 1)]) if a < b]
        positions = [0] * len(lists)
        score, met = np.zeros(len(self.doc_ids), np.int64), np.zeros(len(self.doc_ids), bool)
        read, step = 0, FIRST_READ
        while lists:
            read_now = [self.docs[self.best_first[a + read : min(a + read + step, b)]] for a, b, _ in lists]
            fresh = np.unique(np.concatenate(read_now))
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            beyond = 0  # what a document not yet met can score at most
            for i, (a, b, seen) in enumerate(lists):
                at = a + np.searchsorted(self.docs[a:b], fresh)
                at = at[self.docs[np.minimum(at, b - 1)] == fresh]
                score[self.docs[at]] += self.impacts[at]
                seen[self.places[at] - a] = True
                unseen = np.flatnonzero(~seen[positions[i] :])
                if len(unseen):
                    positions[i] += int(unseen[0])
                    beyond += int(self.impacts[self.best_first[a + positions[i] - 1]])
                else:
                    positions[i] = b - a
            best = best_of(k, best, (score[fresh], self.doc_ids[fresh]))
            if not beyond or len(best[0]) == k and beyond < best[0][-1]:
                break
            read, step = read + step, 2 * step
        return best


def best_of(k: int, *found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of several ``(scores, document ids)``, equal scores by ascending id."""
    scores, doc_ids = map(np.concatenate, zip(*found))
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, doc_ids = scores[enough], doc_ids[enough]
    order = np.lexsort((doc_ids, -scores))[:k]
    return scores[order], doc_ids[order]


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: list[bytes]) -> DataFrame:
    """Length of every document and how often it holds each term of ``vocabulary``, by number."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term: i for i, term in enumerate(shared.value)}
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                found = count_terms(text.as_py() or b"")
                held = [term for term in found if term in numbers]
                lengths.append(found.total())
                terms.append([numbers[term] for term in held])
                counts.append([found[term] for term in held])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "length", "terms", "counts"])

    own = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return own.mapInArrow(counted, POSTINGS).checkpoint()


def _search_block(docs: DataFrame, queries: list[set[bytes]], k: int, id_col: str, text_col: str) -> DataFrame:
    """Each task's ``k`` best documents for every query: ``query`` (its place in ``queries``), ``doc_id``, ``score``."""
    vocabulary = sorted(set().union(*queries))
    postings = _postings(docs, id_col, text_col, vocabulary)
    n_docs, n_terms = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_by = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weigh = lambda df: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    weights = np.array([weigh(held_by.get(term, 0)) for term in range(len(vocabulary))], np.int64)
    numbers = {term: i for i, term in enumerate(vocabulary)}
    numbered = [[i for i in sorted(map(numbers.__getitem__, query)) if i in held_by and weights[i] > 0] for query in queries]
    shared = docs.sparkSession.sparkContext.broadcast((weights, numbered))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, numbered = shared.value
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(numbered)
        for part in (part for batch in batches for part in _shares(batch)):
            sizes = np.diff(part.column(2).offsets.to_numpy())
            rows = np.repeat(np.arange(len(sizes)), sizes)
            terms = part.column(2).flatten().to_numpy(zero_copy_only=False)
            counts = part.column(3).flatten().to_numpy(zero_copy_only=False)
            lengths = part.column(1).to_numpy()[rows]
            damping = 10 + 90 * lengths * n_docs // max(1, n_terms)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping))
            shard = Shard(part.column(0).to_numpy(), rows, terms, impacts, len(weights))
            best = [shard.search(own, k, so_far) if own else so_far for own, so_far in zip(numbered, best)]
        query = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, doc_ids = (np.concatenate([nothing, *column]) for column in zip(*best))
        yield pa.record_batch([pa.array(query), pa.array(doc_ids), pa.array(scores)], names=["query", "doc_id", "score"])

    known = postings.where("doc_id IS NOT NULL AND size(terms) > 0")
    return known.mapInArrow(searched, "query bigint, doc_id bigint, score bigint")


def _shares(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most about ``SHARD_POSTINGS`` postings."""
    ends = batch.column(2).offsets.to_numpy()[1:].astype(np.int64)
    cuts = np.flatnonzero(np.diff((ends - ends[:1]) // SHARD_POSTINGS)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)]):
        if start < stop:
            yield batch.slice(start, stop - start)


def _blocks(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Queries with their terms, as many at a time as ``BLOCK_TERMS`` allows."""
    block, size = [], 0
    for query_id, text in queries.toLocalIterator():
        terms = set(count_terms(bytes(text)))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((query_id, terms))
        size += len(terms)
    yield block


def best_matches(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased. With N
    documents that have terms, L terms in all of them and n in one, a term in df documents weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))). Occurring tf times, it adds to the document's score
    w (10^9 tf div (1000 tf + 8 m)), where m = 10 + 90 n N div L. Each term of a query counts once.

    Equal scores are ordered by document id. Documents that score 0 are left out, so a query can
    have fewer than ``k`` or none. Query rows that share an id, NULL included, are one query. A NULL
    text has no terms. Documents without an id count in N, L and df but are not returned.
    """
    own = queries.select(F.col(query_id_col).alias("item_id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text"))
    joined = own.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").cast("binary").alias("text"))
    ids = own.select("item_id").schema
    found = None
    for block in _blocks(joined):
        hits = _search_block(docs, [terms for _, terms in block], k, id_col, text_col)
        named = docs.sparkSession.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], f"query bigint, item_id {ids[0].dataType.simpleString()}")
        hits = hits.join(F.broadcast(named), "query")
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
