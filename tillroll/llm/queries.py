"""The operators applied to a folder of corpus tables, with production settings.

Each function takes a session and the folder and reads the whole table it is meant for.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, exact_dedup, language_id, lexical_search, merge_replay, merkle, mixture, passages, sanitise, simhash, url_rules,
    vector_search, warc,
)
from tillroll.plans.storage import new_run_folder

TOKENIZER = "byte_bpe_50k.json"
TOKENIZER_RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the documents, which language identification never learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Token ids by their bytes, from the rank file in ``folder`` (see :func:`tokenizer_json`)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_RANKS), "rb") as file:
        return merge_replay.read_ranks(file.read())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted from its text: ``doc_id, held_out, lang_pred, score``."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out())))
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("identified.lang").alias("lang_pred"), F.col("identified.score").alias("score")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that also occur, nearly word for word, in an earlier document, and their classes."""
    return passages.with_classes(passages.repeated_passages(_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding: ``query_id, rank, vec_id, score``."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.quantised("embedding").alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them."""
    coded = bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_json(), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates: ``doc_id, fingerprint, component_id``."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.hex_fingerprint("fingerprint").alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rules' verdict on every page: ``page_id, host, path, rule, verdict``."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    _, taken = mixture.mix(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives written here, without its payload."""
    archived = warc.archive_pages(_table(spark, folder, "pages"), f"{new_run_folder(spark, 'archives')}/pages")
    page = lambda urn: F.substring_index(urn, ":", -1).try_cast("bigint")
    return archived.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.duplicate_decisions(_table(spark, folder, "documents")).drop("text_key")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    marked = sanitise.personal_data(_table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")
    identifiers = F.filter("spans", lambda span: span["kind"] != sanitise.TERM)
    return marked.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in sanitise.KINDS],
        F.sha2(sanitise.spans_text(identifiers), 256).alias("base_sha256"),
        sanitise.spans_text(F.col("spans")).alias("spans"),
    )


def replayed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens by rank file, and of the bytes decoded from them."""
    coded = merge_replay.encode_documents(_table(spark, folder, "documents"), tokenizer_ranks(), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best: ``item_id, rank, doc_id, score``."""
    return lexical_search.best_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree per source, and whether it still leads to the root.

    A fixed fifth of the documents is checked with its text in lower case, as if it had been altered.
    """
    docs = _table(spark, folder, "documents")
    row = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    proven = merkle.manifest(docs, row(F.col("text")), also=F.when(altered, row(lowered)))
    folded = proven.withColumn("folded_root", merkle.folded(F.coalesce("also", "leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
