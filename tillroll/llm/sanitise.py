"""Finding personal data, and the terms that would still reveal it.

Four kinds of identifiers are found by their form: e-mail and IP addresses, card and telephone
numbers. Removing them is not enough where a term, a name for instance, stands for the same person.
How much a term *t* reveals of an identifier *e* is measured by how often documents hold both:

    disclosure(t, e) = log(p(t, e) / (p(t) p(e))) / -log p(e)

It is 1 when the term never occurs without the identifier, so that reading it tells all, and 0 when
the two are independent. Terms above a threshold are marked wherever they occur, in documents
without the identifier too.

Everything is DataFrame functions. Texts are read where they lie; matches and word counts are
shuffled, and texts only where they hold revealing terms too many to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import text_key

#: Each kind's pattern. "\G" and the look-behind start a match at the head of a run only (or where
#: the last match ended) and possessive quantifiers never step back; neither changes what matches,
#: and both keep endless runs of letters or digits from taking quadratic time.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
#: Words that count as terms: letters that are no part of an address.
LETTERS = r"(?<![\p{L}@._%+])\p{L}{3,}+(?![@._%+][\p{L}0-9])"
#: Documents without personal data that are taken as read beforehand, so that in a small corpus an
#: identifier does not pass for a common one.
PRIOR_DOCUMENTS = 1000
#: Characters on each side of an identifier by which its surroundings are told apart.
NEARBY = 40
#: Rows up to which a table is broadcast; beyond, Spark joins it by a shuffle.
BROADCAST_ROWS = 200_000


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, at: Column) -> Column:
        value = digit.cast("int") * (1 + at % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    worths = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), worth)
    return F.aggregate(worths, F.lit(0), lambda total, value: total + value) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its form suggests."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "ip", F.regexp_like(value, F.lit(rf"^{byte}(?:\.{byte}){{3}}$")))
        .when(kind == "card", F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(rows: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """Every match in the ``text`` of ``rows`` (with a ``row`` number) with its ``kind`` and place.

    Rows without any keep one row of NULLs. Places are sums over the gaps between matches, so a
    text with very many is never searched twice.
    """
    found = rows.select("*", *[F.regexp_extract_all("text", pattern, F.lit(0)).alias(kind) for kind, pattern in patterns.items()])
    by_kind = [
        F.when(
            F.size(kind) > 0,
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("values"), F.split("text", pattern, -1).alias("gaps")),
        )
        for kind, pattern in patterns.items()
    ]
    matches = lambda of: F.transform(
        of["values"],
        lambda value, at: F.struct(
            at.alias("at"), value.alias("value"), F.char_length(F.get(of["gaps"], at)).alias("gap"),
            F.xxhash64(F.right(F.get(of["gaps"], at), F.lit(NEARBY)), F.left(F.get(of["gaps"], at + 1), F.lit(NEARBY))).alias("context"),
        ),
    )
    listed = found.select("row", "doc_id", "text_key", F.explode_outer(F.array_compact(F.array(*by_kind))).alias("of"))
    each = listed.select("row", "doc_id", "text_key", "of.kind", F.explode_outer(matches(F.col("of"))).alias("match"))
    so_far = Window.partitionBy("row", "kind").orderBy("match.at")
    end = F.sum(F.col("match.gap") + F.char_length("match.value")).over(so_far)
    return each.withColumn("end", end).select(
        "row", "doc_id", "text_key", "kind", (F.col("end") - F.char_length("match.value")).alias("start"), "end",
        "match.value", "match.context",
    )


def _if_small(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast if it is small enough for that."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _terms(text: Column) -> Column:
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(LETTERS), F.lit(0))))


def _revealing(texts: DataFrame, identifiers: DataFrame, threshold: float, contexts: int) -> DataFrame:
    """The terms whose disclosure of some identifier reaches ``threshold``.

    An identifier must stand in ``contexts`` different surroundings before it can count, and so must
    those of its mentions that share a text with the term. So documents copied wholly or nearly
    prove nothing. Neither does what chance would bring about: among all terms, fewer than one may
    be expected to keep an identifier company so often.
    """
    named = identifiers.where("valid").select("row", "text_key", F.struct("kind", "value").alias("identifier"), "context")
    mentions = (
        named.groupBy("identifier", "context", "row").agg(F.first("text_key").alias("text_key"))
        .groupBy("identifier", "context", "text_key").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    )
    recurring = (
        mentions.groupBy("identifier", "context").agg(F.sum("rows").alias("rows"))
        .groupBy("identifier").agg(F.sum("rows").alias("with_identifier"), F.count(F.lit(1)).alias("surroundings"))
        .where(F.col("surroundings") >= contexts).drop("surroundings").checkpoint()
    )
    if recurring.isEmpty():
        return recurring.select(F.lit("").alias("term"))
    holders = mentions.join(_if_small(recurring), "identifier").select("text_key", "identifier", "context", "with_identifier").checkpoint()
    together = (
        texts.join(_if_small(holders), "text_key").select("identifier", "context", "with_identifier", _terms(F.col("text")).alias("term"))
        .groupBy("identifier", "with_identifier", "term", "context").count()
        .groupBy("identifier", "with_identifier", "term").agg(F.sum("count").alias("both"), F.count(F.lit(1)).alias("surroundings"))
        .where(F.col("surroundings") >= contexts)
    )
    counts = texts.select(_terms(F.col("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term")).checkpoint()
    rarity = F.log(F.col("with_identifier") / F.lit(float(texts.count() + PRIOR_DOCUMENTS)))
    told = 1 - F.log(F.least(F.lit(1.0), F.col("both") / F.col("with_term"))) / rarity
    by_chance = F.lit(math.log(max(1, counts.count()))) + F.col("surroundings") * rarity
    return together.join(counts, "term").where((told >= threshold) & (by_chance < 0)).select("term").distinct().checkpoint()


def _term_spans(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """The places of all ``revealing`` terms, in whatever case, in each text that holds some: ``text_key, terms``."""
    held = (
        texts.select("text_key", _terms(F.col("text")).alias("term")).join(_if_small(revealing), "term")
        .groupBy("text_key").agg(F.array_join(F.collect_set("term"), "|").alias("any")).checkpoint()
    )
    searched = texts.join(_if_small(held), "text_key").dropDuplicates(["text_key"])
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "any", F.lit(r")(?!\p{L})"))
    found = _matches(searched.withColumns({"row": F.monotonically_increasing_id(), "doc_id": F.lit(None)}), {TERM: pattern})
    return found.where("kind IS NOT NULL").groupBy("text_key").agg(F.collect_list(_span(F.col("kind"))).alias("terms"))


def _span(kind: Column) -> Column:
    order = F.array_position(F.array(*map(F.lit, [*KINDS, TERM])), kind)
    return F.when(kind.isNotNull(), F.struct("start", order.alias("order"), "end", kind.alias("kind")))


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.95, contexts: int = 3
) -> DataFrame:
    """One row per row of ``docs`` with the ``spans`` of personal data in its text.

    ``spans`` holds structs of ``start``, ``kind`` and ``end`` in code points, end exclusive, by
    start and then kind in the order of ``KINDS``; kind ``term`` marks a revealing word (see
    :func:`_revealing` for ``threshold`` and ``contexts``). Also returns ``doc_id`` and ``text_key``.
    A NULL text counts as empty and has no spans; repeated rows stay rows of their own; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text_key(text).alias("text_key"), text.alias("text"))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text_key(text).alias("text_key"), text.alias("text")
    )
    found = _matches(rows, {kind: F.lit(pattern) for kind, pattern in KINDS.items()})
    identifiers = found.withColumn("valid", F.col("kind").isNotNull() & _valid(F.col("kind"), F.col("value"))).checkpoint()
    marked = identifiers.groupBy("row", "doc_id", "text_key").agg(F.collect_list(_span(F.when(F.col("valid"), F.col("kind")))).alias("spans"))
    revealing = _revealing(texts, identifiers, threshold, contexts)
    if not revealing.isEmpty():
        terms = _if_small(_term_spans(texts, revealing).checkpoint())
        inside = lambda term: F.exists("spans", lambda span: (span["start"] <= term["start"]) & (term["end"] <= span["end"]))
        others = F.filter(F.coalesce("terms", F.array()), lambda term: ~inside(term))
        marked = marked.join(terms, "text_key", "left").withColumn("spans", F.concat("spans", others))
    return marked.select("doc_id", "text_key", F.array_sort("spans").alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: object) -> DataFrame:
    """``docs`` with identifiers generalised to their kind, as in ``[email]``, and revealing terms removed.

    Where spans overlap, the first decides. Texts without personal data stay as they are.
    """
    marked = personal_data(docs, id_col, text_col, **settings).where(F.size("spans") > 0)
    marked = marked.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    met = docs.join(
        marked.dropDuplicates(["_id", "_key"]), docs[id_col].eqNullSafe(F.col("_id")) & (text_key(text_col) == F.col("_key")), "left"
    )
    piece = lambda start, length: F.substring(F.col(text_col), (start + 1).cast("int"), length.cast("int"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    shown = lambda span: F.when(span["kind"] == TERM, "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
    step = lambda done, span: F.when(span["start"] < done["at"], done).otherwise(
        F.struct(span["end"].alias("at"), F.concat(done["text"], piece(done["at"], span["start"] - done["at"]), shown(span)).alias("text"))
    )
    rest = lambda done: F.concat(done["text"], piece(done["at"], F.char_length(text_col)))
    cleaned = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(F.aggregate("_spans", start, step, rest))
    return met.withColumn(text_col, cleaned).select(*docs.columns)
