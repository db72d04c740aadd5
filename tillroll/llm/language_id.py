"""Language identification in two steps: the family first, then the language within it.

Texts become profiles: shares of hashed letter trigrams over the whole text. Linear support vector
machines, one for every two classes, separate the language families; others, trained on one family
alone, separate its closely related languages.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Families of widely used languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
FEATURES_LOG2 = 11
BLOCK_BYTES = 1 << 20
#: Bytes as trigrams see them: ASCII characters other than letters are all a space.
SEEN = np.array([byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint32)


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, a vector of length 1."""
    letters = f" {text.lower()} ".encode()
    counts = np.zeros(1 << FEATURES_LOG2, np.int64)
    for start in range(0, len(letters) - 2, BLOCK_BYTES):
        seen = SEEN[np.frombuffer(letters[start : start + BLOCK_BYTES + 2], np.uint8)]
        mixed = seen[:-2] * np.uint32(0x9E3779B1) ^ seen[1:-1] * np.uint32(0x85EBCA77) ^ seen[2:] * np.uint32(0xC2B2AE3D)
        mixed *= np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed >> np.uint32(32 - FEATURES_LOG2), minlength=len(counts))
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class Separator:
    """Machines for every two of ``classes``; a positive margin speaks for the second."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class number with the best mean support against each other one, and that support."""
        support = np.zeros((len(profiles), len(self.classes)))
        if len(self.classes) == 1:
            return np.zeros(len(profiles), int), np.ones(len(profiles))
        second = 1 / (1 + np.exp(-np.clip(4 * (profiles @ self.weights + self.offsets), -50, 50)))
        for at, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            support[:, a] += 1 - second[:, at]
            support[:, b] += second[:, at]
        best = support.argmax(axis=1)
        return best, support[np.arange(len(best)), best] / (len(self.classes) - 1)


def _separator(samples: DataFrame, label: str, classes: list[str]) -> Separator:
    machines = []
    for a, b in combinations(classes, 2):
        two = samples.where(F.col(label).isin(a, b)).select("features", (F.col(label) == b).cast("double").alias("label"))
        machines.append(LinearSVC(maxIter=12, regParam=1e-4, standardization=False).fit(two))
    weights = np.array([machine.coefficients.toArray() for machine in machines], np.float32)
    return Separator(classes, weights.reshape(len(machines), -1).T, np.array([m.intercept for m in machines]))


@dataclass
class LanguageModel:
    """A separator of families and one for the languages of each family."""

    families: Separator
    languages: dict[str, Separator]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score`` (support of the family times support of the language)."""
        profiles = np.stack([profile(text) for text in texts]) if len(texts) else np.zeros((0, 1 << FEATURES_LOG2))
        family, score = self.families.predict(profiles)
        lang = np.empty(len(texts), object)
        for number, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == number)
            if len(own):
                language, support = self.languages[name].predict(profiles[own])
                lang[own] = np.array(self.languages[name].classes, object)[language]
                score[own] *= support
        return pd.DataFrame({"lang": lang, "score": score})


def _has_letters(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 500,
    family_of: Mapping[str, str] = FAMILY_OF,
) -> LanguageModel | None:
    """Fit the machines on about ``rows_per_language`` texts of each language, picked by a hash of the id.

    Rows without a language or without letters take no part. None if no row is left.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & _has_letters(F.col(text_col))).select(
        F.xxhash64(id_col).alias("pick"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, rows_per_language / size).otherwise(share)

    @F.pandas_udf("array<float>")
    def profiles(texts: pd.Series) -> pd.Series:
        return texts.map(profile)

    family = F.col("lang")
    for lang in sizes:
        family = F.when(F.col("lang") == lang, family_of.get(lang, lang)).otherwise(family)
    samples = (
        usable.where(F.pmod("pick", F.lit(1 << 30)) < share * (1 << 30))
        .select("lang", family.alias("family"), array_to_vector(profiles("text")).alias("features"))
        .checkpoint()
        .coalesce(1)
    )
    members: dict[str, list[str]] = {}
    for lang in sorted(row["lang"] for row in samples.select("lang").distinct().collect()):
        members.setdefault(family_of.get(lang, lang), []).append(lang)
    return LanguageModel(
        _separator(samples, "family", sorted(members)),
        {name: _separator(samples, "lang", languages) for name, languages in members.items()},
    )


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``identified``: a struct of ``lang`` and ``score`` (0 to 1).

    Texts that are NULL or have no letter, and all texts if there is no model, are ``und`` with
    score 0. Only the text decides. A column of that name in ``docs`` is replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("identified", unknown)
    found = predicted(F.coalesce(F.col(text_col), F.lit("")))
    return docs.withColumn("identified", F.when(_has_letters(F.col(text_col)), found).otherwise(unknown))


def with_known_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language can be told, with the columns of ``docs``, whatever their names."""
    found = identify(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model)
    return found.where(found["identified.lang"] != UNDETERMINED).select("row.*")
