"""Byte-level BPE as a bounded-lookahead transducer, and decoding as a state machine.

A byte-level BPE merges neighbouring tokens in the order of its merge list. Text that has not been
seen yet can only change tokens near the end of what has: appended text may take part in a merge
across the end, the next change then lies one token further left and needs a later merge whose
right part starts with that token, and so on. The merge list holds only finitely long chains of
this kind. The longest one, measured in bytes, is the sufficient lookahead
(:meth:`Merges.lookahead`): a token ending that far before the end of a window is final, whatever
follows, and merging may start afresh right behind it.

The encoder reads a long text in windows, emits tokens once they are stable and keeps only the unstable
rest, so what it needs beside the text and its tokens does not grow with a text or with a single
endless word. The merges of a window's new words run together as array operations.
"""

from __future__ import annotations

import codecs
import json
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How vocabularies of this family cut text into pieces before merging.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Appended text can lengthen a piece that ends this close to the end ("'r" to "'re").
OPEN_END = 2
#: Characters of a text cut into pieces at a time.
TEXT_WINDOW = 1 << 18
#: Bytes of a piece merged at a time, beside the lookahead.
PIECE_WINDOW = 256
#: Distinct words a task remembers, UTF-8 bytes of text it encodes and tokens it decodes at a time.
REMEMBERED = 400_000
ANSWERED_BYTES = 4 << 20
DECODED_TOKENS = 1 << 16
#: A space behind visible text, where a new word begins, and a space behind another white space.
BEFORE_WORD = re.compile(r"(?<=\S) ")
SPACES = re.compile(r"\s ")


def _bytes_by_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = (byte for byte in range(256) if byte not in plain)
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(moved)}


class Merges:
    """A merge list with its vocabulary: merges byte strings into token ids."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        spelled = {i: token for token, i in vocabulary.items()} | {i: mark.encode() for mark, i in special.items()}
        self.token_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.of_byte = np.array([vocabulary[bytes([byte])] for byte in range(256)], np.int64)
        parts = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = parts[:, 0] << 32 | parts[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks, self.merged = keys[order], order, parts[:, 2]
        self.parts = parts

    @classmethod
    def from_json(cls, content: str) -> Merges:
        """The byte-level BPE that a ``tokenizer.json`` file describes."""
        described = json.loads(content)
        model = described["model"]
        as_byte = _bytes_by_character()
        spelled = lambda token: bytes(as_byte[char] for char in token)
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        vocabulary = {spelled(token): i for token, i in model["vocab"].items() if token not in special}
        return cls(vocabulary, [(spelled(a), spelled(b)) for a, b in merges], special)

    @cached_property
    def lookahead(self) -> int:
        """Bytes before the end of a window within which later text can still change tokens."""
        starts_with: dict[int, int] = {}  # a merged token's left part
        reach: dict[int, int] = {}  # by left part of the merges so far, the longest chain's bytes
        for left, right, merged in self.parts.tolist():
            farther, head = 0, right
            while head is not None:
                farther, head = max(farther, reach.get(head, 0)), starts_with.get(head)
            reach[left] = max(reach.get(left, 0), len(self.token_bytes[left]) + farther)
            starts_with[merged] = left
        return max(reach.values(), default=0)

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list, or its length where the pair never merges."""
        if not len(self.pairs):
            return np.zeros(left.shape, np.int64)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], len(self.pairs))

    def merge_equal_lengths(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge byte strings of one length, a row each; yields finished ``(row numbers, tokens)``."""
        tokens, number = self.of_byte[rows], np.arange(len(rows))
        ranks = self._ranked(tokens[:, :-1], tokens[:, 1:])
        while len(number):
            if tokens.shape[1] == 1:
                yield number, tokens
                return
            first = ranks.argmin(axis=1)
            best = ranks[np.arange(len(number)), first]
            done = best == len(self.pairs)
            if done.any():
                yield number[done], tokens[done]
                tokens, ranks, number, first, best = (x[~done] for x in (tokens, ranks, number, first, best))
                if not len(number):
                    return
            row = np.arange(len(number))
            tokens[row, first] = self.merged[best]
            others = np.ones(tokens.shape, bool)
            others[row, first + 1] = False
            tokens = tokens[others].reshape(len(row), -1)
            others = np.ones(ranks.shape, bool)
            others[row, first] = False
            ranks = ranks[others].reshape(len(row), -1)
            for at in (first - 1, first):  # the pairs that the merged token is now part of
                some = np.flatnonzero((at >= 0) & (at < ranks.shape[1]))
                ranks[some, at[some]] = self._ranked(tokens[some, at[some]], tokens[some, at[some] + 1])

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids (packed 32-bit integers) of each byte string.

        Strings longer than a window are merged window by window.
        """
        found = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        window = PIECE_WINDOW + self.lookahead
        for length in np.unique(lengths[(lengths > 0) & (lengths <= window)]).tolist():
            same = np.flatnonzero(lengths == length)
            for some in np.array_split(same, -(-len(same) * length // (1 << 20))):
                rows = np.frombuffer(b"".join([words[i] for i in some.tolist()]), np.uint8).reshape(-1, length)
                for number, tokens in self.merge_equal_lengths(rows):
                    packed, width = tokens.astype("<i4").tobytes(), 4 * tokens.shape[1]
                    for at, i in enumerate(some[number].tolist()):
                        found[i] = packed[at * width : (at + 1) * width]
        for i in np.flatnonzero(lengths > window).tolist():
            found[i] = np.fromiter(self.stream([words[i]]), "<i4").tobytes()
        return found

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one byte string that arrives in ``chunks``, each emitted once it is stable."""
        window, held = PIECE_WINDOW + self.lookahead, b""
        for chunk in chunks:
            held, at = held + chunk, 0
            while len(held) - at > window:
                stable = at + window - self.lookahead
                for token in np.frombuffer(self.merge([held[at : at + window]])[0], "<i4").tolist():
                    if at + len(self.token_bytes[token]) > stable:
                        break
                    at += len(self.token_bytes[token])
                    yield token
            held = held[at:]
        yield from np.frombuffer(self.merge([held])[0], "<i4").tolist()


class Encoder:
    """Texts to token ids, remembering the tokens of words already met.

    No piece runs on from visible text into a space, so a text falls apart before every such space,
    and each of these words always gives the same tokens.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[str, bytes] = {}
        self.piece = regex.compile(PIECE)
        longest_first = sorted(filter(None, merges.special), key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of ``text``, a window of it at a time."""
        start, window = 0, TEXT_WINDOW
        while start < len(text):
            end = start + window
            found = self.piece.findall(text, start, end)
            if end < len(text):
                open_chars = 0
                while found and open_chars < OPEN_END:
                    open_chars += len(found.pop())
                end -= open_chars
                window = TEXT_WINDOW if found else 2 * window
            if found:
                start = end
                yield found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. A special token spelled out in a text gets its own id."""
        special = {mark: np.array([i], "<i4").tobytes() for mark, i in self.merges.special.items()}
        parts = [self.marks.split(text) if self.marks else [text] for text in texts]
        plain = {part for own in parts for part in own if part not in special}
        short = [part for part in plain if len(part) <= TEXT_WINDOW]
        coded = special | dict(zip(short, self._short(short)))
        answers = []
        for own in parts:
            packed = [coded[part] if part in coded else b"".join(map(self._merged, self.pieces(part))) for part in own]
            answers.append(np.frombuffer(b"".join(packed), "<i4"))
        return answers

    def _short(self, texts: list[str]) -> list[bytes]:
        """Packed tokens of each text, put together from those of its words."""
        cut = [BEFORE_WORD.split(text) if SPACES.search(text) else text.split(" ") for text in texts]
        firsts, words = [own[0] for own in cut], [own[1:] for own in cut]  # all but the first lack their leading space
        distinct = list(set(firsts))
        begun = dict(zip(distinct, self._tokens(distinct, distinct)))
        met = set().union(*words)
        new = met.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = met
        # White space at the end of a word, which only a text's last one can have, would run on into the next.
        closed = [word for word in new if not word[-1:].isspace() and word]
        open_ended = [word for word in new if word[-1:].isspace() or not word]
        spaced = [" " + word for word in closed]
        self.known.update(zip(closed, self._tokens(spaced, ["".join(spaced)])))
        spaced = [" " + word for word in open_ended]
        self.known.update(zip(open_ended, self._tokens(spaced, spaced)))
        return [begun[first] + b"".join(map(self.known.__getitem__, own)) for first, own in zip(firsts, words)]

    def _merged(self, pieces: list[str]) -> bytes:
        """Packed tokens of ``pieces`` in a row."""
        distinct = list(set(pieces))
        merged = dict(zip(distinct, self.merges.merge([piece.encode() for piece in distinct])))
        return b"".join(map(merged.__getitem__, pieces))

    def _tokens(self, words: list[str], texts: Iterable[str]) -> list[bytes]:
        """Packed tokens of each word. ``texts`` are the words, joined where no piece spans two."""
        if not words:
            return []
        pieces = list(chain.from_iterable(chain.from_iterable(map(self.pieces, texts))))
        distinct = list(set(pieces))
        merged = dict(zip(distinct, self.merges.merge([piece.encode() for piece in distinct])))
        tokens = [b"", *map(merged.__getitem__, pieces)]
        packed = b"".join(tokens)
        read = np.cumsum([0, *map(len, pieces)])
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        stops = ends[np.searchsorted(read, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))].tolist()
        return [packed[start:stop] for start, stop in zip([0, *stops], stops)]


def decode(token_bytes: list[bytes], ids: np.ndarray) -> str:
    """Text of token ids, read in blocks; bytes of an unfinished character wait for the next block.

    Bytes that are no UTF-8 become U+FFFD. Unknown ids raise ``IndexError``.
    """
    to_text = codecs.getincrementaldecoder("utf-8")("replace")
    blocks = (ids[at : at + DECODED_TOKENS].tolist() for at in range(0, len(ids), DECODED_TOKENS))
    parts = [to_text.decode(b"".join(map(token_bytes.__getitem__, block))) for block in blocks]
    return "".join(parts) + to_text.decode(b"", final=True)


def encode_documents(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids) of every row; with ``decoded``, also the ids' ``text``.

    ``tokenizer_json`` is the content of a byte-level BPE's ``tokenizer.json``. It is broadcast: its
    size is that of the vocabulary. Special tokens are never added, but one that is spelled out in
    a text gets its own id. A NULL text counts as empty and has no tokens; repeated rows stay rows
    of their own.
    """
    # Pickled with its classes, so that executors need not have this package.
    encoder = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(Encoder(Merges.from_json(tokenizer_json))))
    own = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(encoder.value)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // ANSWERED_BYTES)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)]):
                some = batch.slice(start, stop - start)
                ids = known.encode(some.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate([np.empty(0, np.int32), *ids])
                columns = [some.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))]
                if decoded:
                    columns.append(pa.array([decode(known.merges.token_bytes, of_text) for of_text in ids], pa.string()))
                yield pa.record_batch(columns, names=["doc_id", "ids", "text"][: len(columns)])

    return own.mapInArrow(encoded, f"doc_id {kind}, ids array<int>" + ", text string" * decoded)
