"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.rows import map_rows

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Labelled documents that the model learns from, about, for each language.
PER_LANGUAGE = 2000
SMOOTHING = 0.5
#: What a text without letters is called.
UNDETERMINED = "und"
#: Characters looked at in one go, to bound the memory for very long texts.
_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How many 1-, 2- and 3-character n-grams of a text fall in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _CHUNK):
        part = text[max(0, start - max(ORDERS) + 1):start + _CHUNK].lower()
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32).astype(np.uint64)
        mixed = np.zeros(len(codes), np.uint64)
        for order in range(1, max(ORDERS) + 1):
            mixed = (mixed[:len(codes) - order + 1] + codes[order - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            if order in ORDERS:
                counts += np.bincount((mixed >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Log probabilities: a row for each bucket, a column for each language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        if not text or not _LETTER.search(text) or not self.languages:
            return UNDETERMINED, 0.0
        counts = ngram_counts(text)
        seen = np.flatnonzero(counts)
        score = self.log_prior + counts[seen] @ self.log_likelihood[seen]
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def fit_language_model(
    labelled: DataFrame, per_language: int = PER_LANGUAGE, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Learn from whole texts with a language, from about ``per_language`` documents of each.

    The documents are chosen by a hash of their id, so a repeated fit learns the same model.
    Rows without text or language are left out.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    ).where("text is not null and language is not null")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k])))) if languages else F.lit(None)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.element_at(share, F.col("language")) * (1 << 30)) if languages else rows.limit(0)

    def start() -> Callable[..., list[tuple]]:
        totals: dict[str, np.ndarray] = {}

        def one(text: str | None, language: str | None, last: bool = False) -> list[tuple]:
            if last:
                return [(k, b, n) for k, v in totals.items() for b, n in enumerate(v.tolist()) if n]
            if language in totals:
                totals[language] += ngram_counts(text)
            else:
                totals[language] = ngram_counts(text)
            return []

        return one

    counts = map_rows(chosen.select("text", "language"), start, "language string, bucket int, n long", flush=True)
    summed = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[summed["bucket"], [languages.index(x) for x in summed["language"]]] += summed["n"]
    seen = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(seen / seen.sum()), np.log(table / table.sum(axis=0)))


def predict_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language and its probability for each whole text, one row per input row.

    A null text, or one without a letter, gets ``und`` and probability 0. Only the id and
    the text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[..., list[tuple]]:
        predict = shared.value.predict
        return lambda doc_id, text: [(doc_id, *predict(text))]

    return map_rows(docs.select(id_column, text_column), start, f"{id_column} long, language string, probability double")
