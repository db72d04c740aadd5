"""Allowing and blocking URLs by pattern rules, indexed by their rarest literal token.

A long rule list cannot be tried on every URL. Each rule is filed under one of the literal tokens
that any URL it fits must contain, the one that is rarest among the URLs at hand. The tokens of a
URL then fetch the few rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = r"[^./:@&=_-]+"
#: Rule lists up to this many rows are broadcast; longer ones are joined by a shuffle.
BROADCAST_RULES = 100_000


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _indexed(spark, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule and token that is complete in it: neither end can be part of a longer token."""
    frame = spark.createDataFrame(
        [(i, rule.host.lower() + rule.path, rule.verdict, rule.host.lower(), rule.path) for i, rule in enumerate(rules)],
        "rule_no int, rule string, rule_verdict string, rule_host string, rule_path string",
    )
    quoted = lambda text: F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), quoted("rule_host"), quoted("rule_path"))
    in_path = F.regexp_extract_all(F.regexp_replace("rule_path", TOKEN + "$", ""), F.lit(TOKEN), F.lit(0))
    tokens = F.array_union(F.regexp_extract_all("rule_host", F.lit(TOKEN), F.lit(0)), in_path)
    return frame.select(
        "rule_no", "rule", "rule_verdict", pattern.alias("pattern"), F.explode_outer(tokens).alias("token")
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased;
    the path from there up to ``?``, ``#`` or the end. Both are empty for a NULL URL or one without
    ``://``. Of the rules that fit, the longest decides (of equals, the first given). Where none
    fits, ``rule`` is NULL and the verdict is ``otherwise``. Repeated rows stay rows of their own.
    """
    address = F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    ascii_lower = F.translate(
        F.substring_index("address", "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    parts = (
        pages.select(F.col(id_col).alias("page_id"), address.alias("address"))
        .withColumn("host", ascii_lower)
        .select("page_id", "host", F.expr("substring(address, char_length(host) + 1)").alias("path"))
    )
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    urls = parts.groupBy("host", "path").count()
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))
    by_token = urls.select("host", "path", F.explode(F.array_append(tokens, F.lit(""))).alias("token"))
    sized = F.broadcast if len(rules) <= BROADCAST_RULES else lambda frame: frame

    options = _indexed(pages.sparkSession, rules).withColumn("token", F.coalesce("token", F.lit("")))
    met = by_token.join(sized(options.select("token").distinct()), "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    filed = (
        options.join(met, "token", "left")
        .groupBy("rule_no", "rule", "rule_verdict", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
        .checkpoint()
    )
    fits = by_token.join(sized(filed), "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    decided = fits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.char_length("rule"), -F.col("rule_no"))).alias("best")
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"),
    )
