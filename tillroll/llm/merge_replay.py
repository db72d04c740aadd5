"""Byte-level BPE by replaying the merges over all words of a batch at once.

Tokenising word by word looks up the same pairs again and again. Here the distinct words that a
task has not met before lie side by side in one string of bytes, and an inverted index maps every
mergeable pair, by the rank of what it merges into, to the positions where it stands. The merges
are then replayed in rank order: each visits its own positions only, and only the pairs left and
right of a merged one are looked up anew. A word of any length costs in proportion to its bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import PIECE

#: Bytes of text tokenised at a time, and characters of a text that are cut into words at a time.
BATCH_BYTES = 8 << 20
BLOCK_CHARS = 1 << 20
#: Distinct words a task remembers, and the longest of them in characters.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ids by their bytes, from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def _pairs_of_bytes(data: bytes, starts_word: bytearray, ranks: dict[bytes, int]) -> dict[int, list[int]]:
    """Positions of all mergeable pairs of single bytes within words, by rank."""
    of_pair = np.full(1 << 16, -1, np.int64)
    for token, rank in ranks.items():
        if len(token) == 2:
            of_pair[token[0] << 8 | token[1]] = rank
    spelled = np.frombuffer(data, np.uint8).astype(np.int64)
    found = of_pair[spelled[:-1] << 8 | spelled[1:]]
    starts = np.flatnonzero((found >= 0) & (np.frombuffer(starts_word, np.uint8)[1 : len(found) + 1] == 0))
    starts = starts[np.argsort(found[starts], kind="stable")]
    present, firsts = np.unique(found[starts], return_index=True)
    return dict(zip(present.tolist(), (part.tolist() for part in np.split(starts, firsts[1:]))))


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word, whose bytes all have a rank.

    Within a word the pair of lowest rank merges first, the leftmost of equals. Where a merge makes
    a pair possible that comes before it, the rest of that word waits until that pair has merged.
    """
    data = b"".join(words)
    ends = np.cumsum([0, *map(len, words)]).tolist()
    starts_word = bytearray(len(data) + 1)
    for end in ends:
        starts_word[end] = 1
    after = list(range(1, len(data) + 2))  # by position of a token, the next one's; 0 once merged away
    before = list(range(-1, len(data)))
    standing = _pairs_of_bytes(data, starts_word, ranks)
    waiting = sorted(standing)
    rank_of = ranks.get
    while waiting:
        rank = heappop(waiting)
        held = 0  # end of a word whose other pairs have to wait
        for start in sorted(standing.pop(rank)):
            middle = after[start]
            if start < held:
                touched = (start,)
            elif not middle or starts_word[middle] or rank_of(data[start : after[middle]]) != rank:
                continue  # a merge since then took one of its tokens
            else:
                end = after[start] = after[middle]
                after[middle] = 0
                before[end] = start
                touched = (start,) if starts_word[start] else (before[start], start)
            for other in touched:
                middle = after[other]
                if not middle or starts_word[middle]:
                    continue
                made = rank_of(data[other : after[middle]])
                if made is None:
                    continue
                if made in standing:
                    standing[made].append(other)
                else:
                    standing[made] = [other]
                    heappush(waiting, made)
                if made <= rank and start >= held:
                    held = starts_word.index(1, start + 1)
    found = []
    for start, end in zip(ends, ends[1:]):
        tokens = []
        while start < end:
            tokens.append(ranks[data[start : after[start]]])
            start = after[start]
        found.append(tokens)
    return found


class Tokeniser:
    """Texts to token ids and back, remembering the tokens of words already met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = regex.compile(PIECE)
        self.known: dict[str, bytes] = {}
        spelled = {i: token for token, i in ranks.items()}
        self.token_bytes = [spelled.get(i, b"") for i in range(max(spelled, default=-1) + 1)]

    def _blocks(self, text: str) -> Iterator[list[str]]:
        """The words of ``text``, in lists of bounded length."""
        found = self.words.finditer(text)
        while block := [match[0] for match in islice(found, BLOCK_CHARS // 4)]:
            yield block

    def _packed(self, blocks: list[list[str]]) -> list[bytes]:
        """The tokens of each block's words as packed 32-bit integers."""
        met = set().union(*blocks)
        new = list(met.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(met)
        spelled = [word.encode() for word in new]
        whole = [self.ranks.get(word) for word in spelled]
        replayed = iter(replay_merges([word for word, rank in zip(spelled, whole) if rank is None], self.ranks))
        self.known.update(
            (word, np.array(next(replayed) if rank is None else [rank], "<i4").tobytes()) for word, rank in zip(new, whole)
        )
        packed = [b"".join(map(self.known.__getitem__, words)) for words in blocks]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return packed

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        found = self._packed([self.words.findall(text) if len(text) <= BLOCK_CHARS else [] for text in texts])
        for at, text in enumerate(texts):
            if len(text) > BLOCK_CHARS:
                found[at] = b"".join(self._packed([block])[0] for block in self._blocks(text))
        return [np.frombuffer(ids, "<i4") for ids in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        blocks = (ids[at : at + BLOCK_CHARS].tolist() for at in range(0, len(ids), BLOCK_CHARS))
        return b"".join(b"".join(map(self.token_bytes.__getitem__, block)) for block in blocks)


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids) of every row; with ``decoded``, also ``content``, the ids' bytes.

    ``ranks`` is broadcast: its size is that of the vocabulary. There are no special tokens. A NULL
    text counts as empty and has no tokens; repeated rows stay rows of their own; an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    own = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser = Tokeniser(shared.value)
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for some in (batch.slice(at, rows) for at in range(0, batch.num_rows, rows)):
                ids = tokeniser.encode(some.column(1).to_pylist())
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                columns = [some.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))]
                if decoded:
                    columns.append(pa.array(map(tokeniser.decode, ids), pa.binary()))
                yield pa.record_batch(columns, names=["doc_id", "ids", "content"][: len(columns)])

    return own.mapInArrow(encoded, f"doc_id {kind}, ids array<int>" + ", content binary" * decoded)
