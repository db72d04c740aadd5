"""Merge replay, ranked search and Merkle proofs against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import bpe, lexical_search, merge_replay, merkle, queries

#: Made-up texts: empty, repeated, very long, odd white space, several scripts.
TEXTS = [
    None, "", " \t\n", "The cat's here.", "the CAT", "ab", "ab", "x" * 20_000, "é👩 the 12 cats\x85  b\x1c\x00c", "cat " * 3000,
    "first line1 \nsecond1 ends1\n", "don't  we'll 3.14159 #!? <|endoftext|>", "cat dog bird", "dog", "the the the dog", "ÀÉ àé ÀÉ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["a", "b", None, ""][i * i % 4], "en", i, "x") for i, text in enumerate(TEXTS * 8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, `doc.id` string")


def library() -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=bpe.PIECE.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                             mergeable_ranks=queries.tokenizer_ranks(), special_tokens={})


def test_replayed_tokens_equal_the_tiktoken_library(docs):
    found = merge_replay.encode_documents(docs, queries.tokenizer_ranks(), decoded=True).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    wanted = library()
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == wanted.encode_ordinary(texts[row.doc_id]) and bytes(row.content).decode() == texts[row.doc_id]
    assert merge_replay.encode_documents(docs.where("false"), queries.tokenizer_ranks(), decoded=True).count() == 0


def test_replayed_tokens_of_random_texts():
    """Random characters, in blocks of every size, so that words meet all kinds of neighbours."""
    draw, wanted = random.Random(5), library()
    tokeniser = merge_replay.Tokeniser(queries.tokenizer_ranks())
    alphabets = ["etaoins ", "ab \n\t", "'streldm ", "0123 .,-", "äöü漢字é👩 x", "\x85 　 a1."]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(400))) for _ in range(3000)]
    assert [ids.tolist() for ids in tokeniser.encode(texts)] == wanted.encode_ordinary_batch(texts)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(merge_replay, "BLOCK_CHARS", 20)
    tokeniser, text = merge_replay.Tokeniser(queries.tokenizer_ranks()), "It's  a long   text, with 1234 words\n\n and more. " * 5
    ids = tokeniser.encode([text, "short"])[0]
    assert ids.tolist() == library().encode_ordinary(text) and tokeniser.decode(ids).decode() == text


def test_a_merge_can_make_an_earlier_one_possible():
    """A made-up vocabulary in which 'xab' comes before 'ab', yet is only reached through it."""
    ranks = {bytes([b]): b for b in range(256)} | {b"xab": 300, b"ab": 301, b"aba": 302, b"bx": 303}
    words = [b"xabab", b"ababa", b"xabxab", b"abxaab", b"aaabbbxxx", b"b"] + [bytes(random.Random(i).choices(b"abx", k=12)) for i in range(300)]
    wanted = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    found = merge_replay.Tokeniser(ranks).encode([word.decode() for word in words])
    assert [ids.tolist() for ids in found] == [wanted.encode_ordinary(word.decode()) for word in words]


def brute_force_matches(texts: dict, items: dict, k: int) -> set[tuple]:
    """Scores of every document for every item, straight from the formula."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    cut = {i: term.findall((text or "").translate(lower)) for i, text in texts.items()}
    total, held = sum(map(len, cut.values())), sum(map(bool, cut.values()))
    found = set()
    for item_id, text in items.items():
        scores = {}
        for i, words in cut.items():
            for t in set(term.findall((text or "").translate(lower))) & set(words):
                df, tf = sum(t in other for other in cut.values()), words.count(t)
                weight = math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1)))
                scores[i] = scores.get(i, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * len(words) * held // total)))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        found |= {(item_id, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("shard, read", [(2_000_000, 64), (50, 1)])
def test_best_matches_equal_brute_force(spark, docs, monkeypatch, shard, read):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(lexical_search, "FIRST_READ", read)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 5)
    items = {1: "the cat", 2: None, 3: "Dog dog bird zebra", 4: "é àé ÀÉ", 5: "xyz", None: "12 cats s", 7: "the dog cat bird x ab don we"}
    draw = random.Random(3)
    more = [(1000 + i, " ".join(draw.choices("the cat dog bird ab x é 12 of".split(), k=draw.randrange(1, 30)))) for i in range(400)]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id bigint, text string"))
    asked = spark.createDataFrame([*items.items(), (1, "the cat")], "item_id bigint, text string")
    found = {tuple(row) for row in lexical_search.best_matches(rows, asked, 7).collect()}
    assert found == brute_force_matches(dict(rows.collect()), items, 7)


def test_searches_of_and_in_empty_tables(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert lexical_search.best_matches(docs.where("false"), items).count() == 0
    assert lexical_search.best_matches(docs, items.where("false")).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def test_every_row_leads_to_the_root(docs):
    row = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), text)
    found = merkle.manifest(docs, row(F.col("text")), fanout=3, also=row(F.upper("text")))
    found = found.select("*", merkle.folded(F.col("leaf"), F.col("path")).alias("up"), merkle.folded(F.col("also"), F.col("path")).alias("altered"))
    spelled = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups: dict = {}
    texts = {r.doc_id: r for r in docs.orderBy("doc_id").collect()}
    for r in texts.values():
        groups.setdefault(r.source, []).append(digest(*map(spelled, (r.doc_id, r.source, r.text))))
    roots = {source: root_of(leaves, 3) for source, leaves in groups.items()}
    root = root_of([roots[source] for source in sorted(roots, key=lambda s: (s is not None, s))], 3)
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        assert r.leaf in groups[own.source] and (r.subroot, r.root, r.up) == (roots[own.source], root, root)
        assert (r.altered == root) == (own.text is None or own.text.upper() == own.text)


def test_trees_of_one_row_and_of_none(docs):
    one = merkle.manifest(docs.where("doc_id = 3"), merkle.row_digest(F.col("text"))).first()
    assert one.leaf == one.subroot == one.root == digest("15:The cat's here.") and not one.path
    assert merkle.manifest(docs.where("false"), merkle.row_digest(F.col("text"))).count() == 0
