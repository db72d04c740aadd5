"""Corpus operators against brute-force statements of what they return, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, exact_dedup, language_id, mixture, passages, queries, sanitise, simhash, url_rules, vector_search, warc

TEXTS = [
    None, "", " \t\n", "a b", "a  b", "ab", "ab", "é👩 x", "The cat sat on the mat. " * 40, "the cat sat on the mat. " * 40,
    "The cat sat on the mat. " * 39 + "The dog sat on the mat.", "x" * 3000, "1 2 3 " * 500, "<|endoftext|> it's\r\n we'll  go",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with repeats, NULLs and a column named like one of the results."""
    rows = [(i, text, ["a", "b", None][i % 3], "size") for i, text in enumerate(TEXTS)]
    rows += [(None, "no id", "a", "size"), (5, "ab", "c", "size")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")


def empty(docs):
    return docs.where("false")


def test_exact_copies_keep_the_longest_then_first(docs):
    found = exact_dedup.duplicate_decisions(docs).collect()
    groups: dict = {}
    for row in docs.collect():
        text = row.text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), -1 if row.doc_id is None else row.doc_id))
    assert len(found) == docs.count() and sum(row.kept for row in found) == len(groups)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): sorted(rows) for text, rows in groups.items()}
    for row in found:
        rows = by_digest[row.text_sha256]
        assert row.group_size == len(rows)
        assert (-1 if row.keep_id is None else row.keep_id) == rows[0][1]
    assert exact_dedup.without_copies(docs).count() == len(groups)
    assert exact_dedup.without_copies(docs).columns == docs.columns
    assert exact_dedup.duplicate_decisions(empty(docs)).count() == 0


def test_fingerprints_follow_their_definition():
    for text in filter(None, TEXTS):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == want


@pytest.mark.parametrize("scan_length", [20_000, 10])
def test_links_in_a_list_connect_what_is_near(monkeypatch, scan_length):
    monkeypatch.setattr(simhash, "SCAN_LENGTH", scan_length)
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 24, 1500).astype(np.uint64) & np.uint64(0xFF0F3F))
    parent = {int(v): int(v) for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    links = 0
    for at, found in simhash.links_in_list(values, list(range(24)), 3):
        for other in found:
            assert (int(values[at]) ^ int(values[other])).bit_count() <= 3
            assert top(int(values[at])) != top(int(values[other]))
            parent[top(int(values[other]))] = top(int(values[at]))
            links += 1
    assert links < len(values)
    for i, v in enumerate(values):
        near = values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ v) <= 3]
        assert all(top(int(v)) == top(int(other)) for other in near)


def test_near_duplicates_are_grouped_by_reachability(docs):
    found = simhash.near_duplicate_groups(docs.where("doc_id IS NOT NULL")).collect()
    marks = {row.doc_id: row.fingerprint % (1 << 64) for row in found}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {row.doc_id: row.component_id for row in found} == group
    assert simhash.near_duplicate_groups(empty(docs)).count() == 0


def test_mix_meets_its_targets(docs):
    mixed, taken = mixture.mix(docs, block_words=16)
    rows = taken.collect()
    assert len(rows) == docs.count()
    by_source: dict = {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        by_source.setdefault(row.source_no, []).append(row)
    for own in by_source.values():
        assert sum(row["size"] for row in own) == own[0].source_size
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
    assert mixed.agg(F.sum("words")).first()[0] == sum(row.taken for row in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix(docs.repartition(5), block_words=16)[1].collect()))
    assert mixture.mix(empty(docs))[1].count() == 0


def test_documents_leave_in_the_order_of_the_mix(spark):
    """Made-up documents of ten words; sources weigh 3, 1 and 2, and one has columns with awkward names."""
    rows = [(i, " ".join(f"w{i}" for _ in range(10)), "abc"[i % 3], i) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, `a.b` bigint").withColumn("_copies", F.lit(1))
    mixed = mixture.mixed_documents(docs, block_words=20)
    assert mixed.columns == docs.columns
    order = [row.source for row in mixed.collect()]
    assert abs(len(order) - 2250) <= 3
    shares = [order.count(source) / len(order) for source in "abc"]
    for start in range(0, len(order) - 300, 300):
        part = order[start : start + 300]
        assert all(abs(part.count(source) / 300 - share) < 0.05 for source, share in zip("abc", shares))


def test_tokens_equal_the_tokenizers_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    found = bpe.encode_documents(docs, queries.tokenizer_json(), decoded=True).collect()
    texts = [row.text or "" for row in docs.collect()]
    want = [coded.ids for coded in library.encode_batch(texts, add_special_tokens=False)]
    assert sorted(map(str, (row.ids for row in found))) == sorted(map(str, want))
    assert sorted(row.text for row in found) == sorted(texts)


@pytest.mark.parametrize("window", [bpe.TEXT_WINDOW, 16])
def test_tokens_of_random_texts_with_mixed_white_space(monkeypatch, window):
    monkeypatch.setattr(bpe, "TEXT_WINDOW", window)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    draw, encoder = random.Random(window), bpe.Encoder(bpe.Merges.from_json(queries.tokenizer_json()))
    alphabets = [["line", "1", " ", "\n", "end"], [" ", "\t", "\r\n", "a", "b's"], ["\x85", "\xa0", "\x1c", " ", "é", "漢", "'", "ll"], ["x", " ", "  ", "<|endoftext|>", "."]]
    for _ in range(20):
        texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(200)]
        assert [ids.tolist() for ids in encoder.encode(texts)] == [coded.ids for coded in library.encode_batch(texts, add_special_tokens=False)]


def test_the_encoder_travels_without_its_package():
    packed = cloudpickle.dumps(bpe.Encoder(bpe.Merges.from_json(queries.tokenizer_json())))
    lone = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer).encode(['one two three'])[0]), 'tillroll' in sys.modules)"
    ran = subprocess.run([sys.executable, "-I", "-c", lone], input=packed, capture_output=True, cwd="/")
    assert ran.stdout.split() == [b"3", b"False"], ran.stderr


def test_streamed_tokens_are_final():
    merges = bpe.Merges.from_json(queries.tokenizer_json())
    word = bytes(np.random.default_rng(2).choice(list(b"aeinrsthgo"), 5000).tolist())
    chunks = [word[i : i + 37] for i in range(0, len(word), 37)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    assert list(merges.stream(chunks)) == library.encode(word.decode(), add_special_tokens=False).ids


def test_languages_of_unseen_texts(spark):
    """Made-up texts from a few frequent words of each language."""
    words = {
        "en": "the of and with this that from have are was", "de": "der die und mit nicht das ist ein auf für",
        "fr": "le les des est une dans pour que avec sur", "es": "el los del una para que con por las como",
    }
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(draw.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(list(words) * 40)]
    texts = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 :-)", "en")], "doc_id bigint, text string, lang string")
    model = language_id.train(texts.where("doc_id < 100"))
    found = language_id.identify(texts.where("doc_id >= 100"), model).collect()
    assert all(row.identified.lang == (row.lang if row.doc_id < 900 else "und") for row in found)
    assert all(0 <= row.identified.score <= 1 for row in found)
    named = texts.withColumnsRenamed({"lang": "identified"})
    assert language_id.with_known_language(named, model).columns == named.columns
    assert language_id.with_known_language(named, model).count() == len(rows)


def test_personal_data_by_pattern_and_by_company(spark):
    """All persons, addresses and numbers here are made up for the test."""
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111", "+1 (988) 555-2485", "é👩 a@b.co", "", None, "7" * 50_000]
    near = [f"Wilhelmine {word} wrote from w@x.example {word}" for word in ("alpha", "beta", "gamma", "delta")]
    rows = spark.createDataFrame(list(enumerate(texts + near)), "doc_id bigint, text string")
    found = {row.doc_id: row.s for row in sanitise.personal_data(rows).select("doc_id", sanitise.spans_text(F.col("spans")).alias("s")).collect()}
    assert [found[i] for i in range(8)] == [
        "email:0:5,email:5:11", "ip:0:7,ip:8:15", "card:0:19", "phone:0:17", "email:3:9", "", "", "",
    ]
    assert all("term:0:10" in found[i] for i in range(8, 12))
    assert sanitise.sanitised(rows.where("doc_id = 4")).first().text == "é👩 [email]"


def test_revealing_terms_are_marked_wherever_they_occur(spark):
    """Made-up people: one name stands far from its address, in other documents alone; copies prove nothing."""
    draw = random.Random(1)
    filler = lambda: " ".join("".join(draw.choices("aeioubdgklmnrst", k=4)) for _ in range(60))
    texts = [f"Quirinius {filler()} q@x.example {filler()}" for _ in range(6)]
    texts += [f"{filler()} QUIRINIUS, quiriniusx", f"Quirinius. {filler()}"[:40], *[f"Zenobia z@x.example {'then and there ' * 4} copy {name}" for name in ("one", "two", "three")], None]
    rows = spark.createDataFrame([*enumerate(texts + [filler() for _ in range(30)])], "doc_id bigint, text string")
    found = {row.doc_id: {(s.kind, s.start, s.end) for s in row.spans} for row in sanitise.personal_data(rows, threshold=0.9).collect()}
    at = texts[6].index("QUIRINIUS")
    assert all(("term", 0, 9) in found[i] and len(found[i]) == 2 for i in range(6))
    assert found[6] == {("term", at, at + 9)} and found[7] == {("term", 0, 9)}
    assert all({kind for kind, _, _ in found[i]} == {"email"} for i in (8, 9, 10)) and not any(found[i] for i in range(11, 42))
    assert sanitise.personal_data(rows.where("false")).count() == 0


def test_similar_passages_always_share_an_anchor():
    """Made-up numbers as words: a 50-word passage with one word changed, between unrelated words."""
    random = np.random.default_rng(1)
    run = passages.common_run(46, 0.8)
    for changed in [*range(50)] * 10:
        passage = random.integers(0, 10**6, 50)
        edited = np.where(np.arange(50) == changed, -1, passage)
        texts = [np.r_[random.integers(10**7, 10**8, 60), words, random.integers(10**7, 10**8, 60)] for words in (passage, edited)]
        mine, other = (passages.anchors(passages.shingles([b"%d" % word for word in words]), run)[0] for words in texts)
        assert np.intersect1d(mine, other).size


def test_exact_passages_of_the_least_length_are_all_found(spark):
    """Made-up numbers as words: each pair of documents has 50 words in common and nothing else."""
    random = np.random.default_rng(2)
    rows = []
    for pair in range(150):
        passage = random.integers(0, 10**6, 50)
        for doc_id in (pair, 1000 + pair):
            around = random.integers(10**7, 10**8, (2, 60))
            rows.append((doc_id, " ".join(map(str, [*around[0], *passage, *around[1]]))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(1000 + pair, 60, 110, pair, 60, 110, 1.0) for pair in range(150)]


def test_passages_are_found_behind_documents_that_hold_only_parts(spark):
    """Made-up words: two earlier documents each have most of a passage that the two last ones share."""
    run = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    texts = [
        (1, f"{run(1000, 1060)} {run(0, 40)} {run(1100, 1160)}"), (2, f"{run(1200, 1260)} {run(12, 52)} {run(1300, 1360)}"),
        (3, f"{run(1400, 1460)} {run(0, 52)} {run(1500, 1560)}"), (4, f"{run(1600, 1660)} {run(0, 52)} {run(1700, 1760)}"),
    ]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert [tuple(row) for row in found if row.of_doc_id == 3] == [(4, 60, 112, 3, 60, 112, 1.0)]


def test_differently_edited_passages_are_all_linked(spark):
    """Made-up numbers as words: one passage with another word changed in every document, and a copy of the third."""
    random = np.random.default_rng(7)
    passage = random.integers(0, 10**6, 120)
    rows = []
    for doc_id, changed in enumerate([10, 30, 50, 70, 90, 110, 50]):
        around = random.integers(10**7, 10**8, (2, 60))
        rows.append((doc_id, " ".join(map(str, [*around[0], *np.where(np.arange(120) == changed, -1 - doc_id, passage), *around[1]]))))
    rows[6] = (6, rows[2][1])
    found = passages.with_classes(passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert {(row.doc_id, row.class_doc_id, row.class_first_word) for row in found} == {(later, 0, 60) for later in range(1, 7)}
    assert (6, 2) in {(row.doc_id, row.of_doc_id) for row in found}


def test_passages_like_a_later_member_only_are_in_its_class(spark):
    """Made-up numbers as words: every document changes three more words of one passage, so distant ones are not similar."""
    random = np.random.default_rng(8)
    passage = random.integers(0, 10**6, 150)
    rows = []
    for doc_id in range(6):
        around = random.integers(10**7, 10**8, (2, 60))
        rows.append((doc_id, " ".join(map(str, [*around[0], *passage, *around[1]]))))
        passage[[5 + 8 * doc_id, 55 + 8 * doc_id, 100 + 8 * doc_id]] = -1 - doc_id
    found = passages.with_classes(passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert {(row.doc_id, row.class_doc_id) for row in found} == {(later, 0) for later in range(1, 6)}


def test_members_of_a_class_are_not_all_compared(spark, monkeypatch):
    """Made-up numbers as words: one passage with another word changed in every document."""
    pairs = []
    similar_around = passages._similar_around

    def counted(linked, *args):
        pairs.append(linked.select("doc_id", "of_doc_id").distinct().count())
        return similar_around(linked, *args)

    monkeypatch.setattr(passages, "_similar_around", counted)
    random = np.random.default_rng(9)
    passage = random.integers(0, 10**6, 120)
    around = random.integers(10**7, 10**8, (80, 2, 60))
    edited = [np.where(np.arange(120) == 20 + i, -1 - i, passage) for i in range(80)]
    rows = [(i, " ".join(map(str, [*before, *words, *after]))) for i, (words, (before, after)) in enumerate(zip(edited, around))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.doc_id for row in found} == set(range(1, 80))
    assert sum(pairs) <= 3 * 80


def test_url_rules(spark):
    urls = ["http://a.example.org/es/1", "http://EXAMPLE.org/en/12", "http://example.org?x", "https://b.com/de/", "https://b.com/fr/x#y", None, "b.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_rules.judge_urls(pages, queries.URL_RULES).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "", None, "allow"), 3: ("b.com", "/de/", "com/de/", "block"), 4: ("b.com", "/fr/x", "com/fr/", "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_archives_return_what_was_written(spark, scratch):
    pages = [(1, "http://x/ü\r\n", "a" * 2000), (2, None, "a" * 2000), (3, "http://y", "a"), (4, "http://z", "a"), (5, "http://n", None)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {row.record_id: row for row in warc.archive_pages(rows, f"{scratch}/archives").collect()}
    assert len(found) == 5 and not any(row.fault for row in found.values())
    for page_id, _, html in pages:
        row = found[f"urn:page:{page_id}"]
        assert (row.payload_bytes, row.payload_sha1) == (len(html or ""), hashlib.sha1((html or "").encode()).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:2") if page_id == 1 else ("response", None))
    assert warc.read_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")[-1] == "no warc-record-id"
    assert warc.archive_pages(rows.where("false"), f"{scratch}/none").count() == 0


def test_damaged_archives_become_rows_that_say_so(spark, scratch):
    """A made-up archive whose second of three records is overwritten, and one that ends too early."""
    pages = [(f"urn:page:{i}", "http://x", b"page" * 9, hashlib.sha1(b"page" * 9).hexdigest(), None) for i in range(3)]
    frames = [zstandard.ZstdCompressor(write_checksum=True).compress(warc.warc_record(*page, "1970-01-01T00:00:00Z")) for page in pages]
    broken = frames[1][:-4] + bytes(4)
    assert [damage and damage.split(" at ")[0] for _, damage in warc.records(frames[0] + broken + frames[2])] == [None, "damaged frame", None]
    os.mkdir(f"{scratch}/archives")
    with open(f"{scratch}/archives/cut.warc.zst", "wb") as file:
        file.write(frames[0] + frames[1][:20])
    found = [(row.record_id, row.fault) for row in warc.read_archives(spark, f"{scratch}/archives").collect()]
    assert found == [("urn:page:0", None), (None, f"no whole frame at byte {len(frames[0])}")]


def test_copies_refer_to_the_largest_id_also_without_ids(spark, scratch):
    rows = spark.createDataFrame([*[(i, "u", "y" * 1500) for i in range(50)], (None, "u", "y" * 1500), (7, "u", "y" * 1500)], "page_id bigint, url string, html string")
    found = warc.archive_pages(rows, f"{scratch}/archives").collect()
    assert len(found) == 52 and sum(row.record_type == "response" for row in found) == 2
    assert {row.refers_to for row in found} == {None, "urn:page:49"}


@pytest.mark.parametrize("block, at_once, share", [(4096, 4096, 8), (16, 3, 1)])
def test_largest_inner_products(spark, monkeypatch, block, at_once, share):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(vector_search, "ROWS_AT_ONCE", at_once)
    monkeypatch.setattr(vector_search, "PIVOT_SHARE", share)
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(100)]
    rows = spark.createDataFrame([*vectors, (500, None), (501, [float("nan")] * 8)], "vec_id bigint, x array<double>")
    whole = rows.select("vec_id", vector_search.quantised("x").alias("vector"))
    found = {tuple(row) for row in vector_search.top_inner_products(whole, whole.where("vec_id % 50 = 0")).collect()}
    x = np.floor(np.array([v for _, v in vectors]) * 256)
    want = set()
    for i in range(0, 400, 50):
        score = x @ x[i]
        best = [j for j in np.lexsort((np.arange(400), -score)) if j != i][:5]
        want |= {(i, rank, int(j), int(score[j])) for rank, j in enumerate(best, 1)}
    assert found == want


def test_largest_inner_products_may_all_be_negative(spark):
    """Queries that point away from all vectors; their best scores are far below zero."""
    draw = np.random.default_rng(6)
    x, asked = draw.integers(10**5, 10**6, (200, 4)).astype(float), -draw.integers(10**5, 10**6, (9, 4)).astype(float)
    table = lambda rows, first: spark.createDataFrame([(first + i, row.tolist()) for i, row in enumerate(rows)], "vec_id bigint, vector array<double>")
    found = {tuple(row) for row in vector_search.top_inner_products(table(x, 0), table(asked, 1000), 3).collect()}
    score = asked @ x.T
    best = np.argsort(-score, axis=1, kind="stable")[:, :3]
    assert found == {(1000 + i, rank, int(j), int(score[i, j])) for i, row in enumerate(best) for rank, j in enumerate(row, 1)}
    assert vector_search.top_inner_products(table(x, 0).where("false"), table(asked, 1000)).count() == 0
    assert vector_search.top_inner_products(table(x, 0), table(asked, 1000).where("false")).count() == 0


def test_shared_passages_are_cut_to_what_is_shared(spark):
    run = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    texts = [(1, run(0, 200)), (2, f"{run(900, 990)} {run(50, 130)} {run(800, 850)}"), (3, run(0, 200).upper()), (4, run(60, 100)), (5, None), (None, run(0, 200))]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {(row.doc_id, row.of_doc_id) for row in found} == {(2, 1), (3, 1)}
    assert all(row.first_word >= 90 and row.end_word <= 170 for row in found if row.doc_id == 2)


def test_stretches_of_shared_shingles_bridge_edits_but_not_gaps():
    shared = np.array([1] * 30 + [0] * 5 + [1] * 30 + [0] * 40 + [1] * 50 + [0] * 3 + [1] * 2, bool)
    assert list(passages.shared_stretches(shared, 46, 0.8)) == [(0, 65), (105, 160)]
    assert not list(passages.shared_stretches(np.zeros(100, bool), 46, 0.8))
    assert not list(passages.shared_stretches(np.ones(45, bool), 46, 0.8))


def test_passages_edited_in_the_middle_are_compared_as_a_whole():
    mine = np.arange(86)
    other = np.r_[0:40, 1000:1006, 46:86]
    assert list(passages.compare_intervals(mine, other, 46, 0.8)) == [(0, 86, 0, 86, 80 / 92)]
    apart = np.r_[0:60, 1000:1600, 70:110]
    assert list(passages.compare_intervals(np.arange(110), apart, 46, 0.8)) == [(0, 60, 0, 60, 1.0)]


def test_documents_with_a_common_line_are_not_all_compared(spark, monkeypatch):
    """Made-up numbers as words: all documents have one line, too short to be a passage, and nothing else in common."""
    pairs = []
    similar_around = passages._similar_around

    def counted(linked, *args):
        pairs.append(linked.select("doc_id", "of_doc_id").distinct().count())
        return similar_around(linked, *args)

    monkeypatch.setattr(passages, "_similar_around", counted)
    random = np.random.default_rng(3)
    line = random.integers(0, 10**6, 42)
    compared = []
    for count in (60, 120):
        pairs.clear()
        around = random.integers(10**7, 10**9, (count, 2, 60))
        rows = [(i, " ".join(map(str, [*before, *line, *after]))) for i, (before, after) in enumerate(around)]
        assert passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0
        compared.append(sum(pairs))
    assert compared[0] <= 2 * 60 and compared[1] <= 2 * 120


def test_edited_passages_are_found_beside_a_common_line(spark):
    """Made-up numbers as words: passages with random edits, each behind a line that all documents have.

    Two texts hold a passage in common if the sets of its five-word shingles are similar enough.
    """
    random = np.random.default_rng(5)
    line = random.integers(0, 10**6, 30)
    parts = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    rows, similar = [], set()
    for pair in range(120):
        passage = random.integers(10**6, 10**7, random.integers(50, 120)).tolist()
        edited = list(passage)
        for at in random.integers(0, len(passage), random.integers(0, 3)):
            edited[at : at + random.integers(0, 3)] = random.integers(10**7, 10**8, random.integers(0, 3)).tolist()
        mine, other = parts(passage), parts(edited)
        if len(edited) >= 50 and len(mine & other) >= 0.8 * len(mine | other):
            similar.add((1000 + pair, pair))
        for doc_id, words in ((pair, passage), (1000 + pair, edited)):
            around = random.integers(10**8, 10**9, (2, 40))
            rows.append((doc_id, " ".join(map(str, [*around[0], *line, *words, *around[1]]))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(similar) > 60
    assert len(similar & {(row.doc_id, row.of_doc_id) for row in found}) >= 0.98 * len(similar)
    assert all(row.doc_id == row.of_doc_id + 1000 for row in found)


def test_windows_of_the_shorter_passage():
    assert passages.shorter_windows(46, 0.8) == [(46, 5), (54, 6), (63, 7), (72, 8), (81, 9), (90, 10)]
    assert passages.shorter_windows(46, 1.0) == [(46, 0)]
