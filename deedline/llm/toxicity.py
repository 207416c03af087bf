"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.rows import map_rows

BUCKETS = 1 << 22
#: Labelled documents that the model learns from, about.
SAMPLE = 20_000
#: Terms that the model may keep: those whose share differs most between the two classes.
TERMS = 2048
#: Shares of these terms and penalties on large weights, of which the best are chosen.
SHARES, DECAYS = (1 / 16, 1 / 4, 1), (1e-4, 1e-3)
FACTORS = 4
#: Leading characters that count as terms of their own, so that endings don't matter.
STEMS = (4, 5)
_SHOWN = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def word_terms(word: bytes) -> list[int]:
    """Buckets of a word and of its beginnings."""
    text = word.decode()
    return [zlib.crc32(word) % BUCKETS] + [zlib.crc32(b"^" + text[:n].encode()) % BUCKETS for n in STEMS if len(text) >= n]


def words_of(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a text."""
    return set((text or "").lower().encode().translate(_SHOWN).split())


@dataclass
class FactorizationMachine:
    """Logit of a text: ``bias``, the weights of its terms and the products of their factors."""

    buckets: np.ndarray
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        place = {b: i for i, b in enumerate(self.buckets.tolist())}
        known: dict[bytes, list[int]] = {}

        def score(text: str | None) -> float:
            if len(known) > 1_000_000:
                known.clear()
            terms: set[int] = set()
            for word in words_of(text):
                at = known.get(word)
                if at is None:
                    at = known[word] = [place[b] for b in word_terms(word) if b in place]
                if at:
                    terms.update(at)
            own = sorted(terms)
            f = self.factor[own]
            pairs = 0.5 * float((f.sum(axis=0) ** 2 - (f**2).sum(axis=0)).sum())
            return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[own].sum() + pairs, -50, 50))))

        return score


def train(x: np.ndarray, y: np.ndarray, factors: int = FACTORS, steps: int = 1000, batch: int = 256, rate: float = 0.02, decay: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that minimise the log loss, by Adam over shuffled batches."""
    random = np.random.default_rng(7)
    rows, terms = x.shape
    positive = min(max(y.mean(), 1e-3), 1 - 1e-3) if rows else 0.5
    values = np.concatenate([np.zeros((terms, 1)), random.normal(0, 0.05, (terms, factors))], axis=1)
    bias = float(np.log(positive / (1 - positive)))
    first, second = np.zeros_like(values), np.zeros_like(values)
    step = 0
    while rows and step < steps:
        order = random.permutation(rows)
        for at in range(0, rows, batch):
            part, want = x[order[at:at + batch]].astype(np.float64), y[order[at:at + batch]]
            sums = part @ values
            squares = part @ (values[:, 1:] ** 2)
            logit = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2) - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - want) / len(want)
            slope = np.empty_like(values)
            slope[:, 0] = part.T @ error
            slope[:, 1:] = part.T @ (error[:, None] * sums[:, 1:]) - (part.T @ error)[:, None] * values[:, 1:]
            slope += decay * values
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            bias -= rate * float(error.sum())
    return bias, values[:, 0], values[:, 1:]


def best_settings(x: np.ndarray, y: np.ndarray) -> tuple[int, float]:
    """Number of terms (columns of ``x``, the most telling first) and decay that predict best.

    Every fifth row of either class is held back from learning, and the log loss on these rows
    decides. More terms catch rarer words but fit chance where labelled rows are few.
    """
    order = np.argsort(y, kind="stable")
    held = order[::5]
    rest = np.setdiff1d(order, held)
    if not 0 < y[held].mean() < 1:
        return x.shape[1], DECAYS[0]
    loss = {}
    for terms in sorted({max(1, int(x.shape[1] * share)) for share in SHARES}):
        for decay in DECAYS:
            bias, weight, factor = train(x[rest, :terms], y[rest], steps=400, decay=decay)
            own = x[held, :terms].astype(float)
            logit = bias + own @ weight + 0.5 * ((own @ factor) ** 2 - own @ factor**2).sum(axis=1)
            loss[terms, decay] = np.logaddexp(0, np.where(y[held] == 1, -logit, logit)).mean()
    return min(loss, key=loss.get)


def fit_toxicity_model(labelled: DataFrame, sample: int = SAMPLE, terms: int = TERMS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> FactorizationMachine:
    """Learn from whole labelled texts, from about ``sample`` of them, chosen by a hash of the id.

    Terms are counted by Spark; only the documents' kept terms (``terms`` at most) reach the
    driver, where :func:`best_settings` chooses among them and the machine is trained. Rows without a label are left out. If all labels
    are equal, or there are none, every text gets the same score.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    total = rows.count()
    rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, sample / max(total, 1)) * (1 << 30)))

    def start() -> Callable[..., list[tuple]]:
        return lambda text, label: [(label, sorted({b for w in words_of(text) for b in word_terms(w)}))]

    documents = map_rows(rows.select("text", "label"), start, "label int, terms array<int>").persist()
    classes = {r["label"]: r["count"] for r in documents.groupBy("label").count().collect()}
    positive, negative = classes.get(1, 0), classes.get(0, 0)
    with_term = documents.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("label").alias("p"), F.count("*").alias("n")).where("n >= 3")
    gap = F.abs(F.sqrt(F.col("p") / max(positive, 1)) - F.sqrt((F.col("n") - F.col("p")) / max(negative, 1)))
    kept = np.array([r["term"] for r in with_term.orderBy(gap.desc(), "term").limit(terms).collect()], np.int64)
    own = F.array_intersect("terms", F.lit(kept.tolist()).cast("array<int>"))
    small = documents.select("label", own.alias("terms")).toPandas()
    documents.unpersist()
    place = {b: i for i, b in enumerate(kept.tolist())}
    x = np.zeros((len(small), len(kept)), np.uint8)
    for i, own_terms in enumerate(small["terms"]):
        x[i, [place[b] for b in own_terms]] = 1
    y = small["label"].to_numpy(float)
    most, decay = best_settings(x, y) if len(kept) and len(y) else (0, DECAYS[0])
    return FactorizationMachine(kept[:most], *train(x[:, :most], y, decay=decay))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability that each whole text is toxic, one row per input row.

    A null or empty text gets the score of a text without known terms. Only the id and the
    text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[..., list[tuple]]:
        score = shared.value.scorer()
        return lambda doc_id, text: [(doc_id, score(text))]

    return map_rows(docs.select(id_column, text_column), start, f"{id_column} long, score double")
