"""Text quality learned from trusted good texts and unlabelled ones.

Labels of bad texts are rare and biased, so none are used. The classifier minimises
the non-negative unbiased risk of positive-unlabelled learning: the loss of unlabelled
texts as negatives, less the part that hidden positives contribute, never below zero.
The share of hidden positives comes from the best-bin estimate: no score band can hold
fewer unlabelled texts than the positives among them. Scores are then shifted so that
the threshold keeps all but a documented share of the trusted texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambista.llm.storage import staged

FEATURES = ("chars", "words", "word_length", "distinct_words", "repeated_words", "upper", "digits", "signs", "stops",
            "non_ascii", "lines", "repeated_lines", "plain_words", "longest_word")
POSITIVES, UNLABELLED = 20_000, 40_000
BINS, STEPS, RATE, DECAY = 12, 400, 0.1, 1e-3
THRESHOLD = 0.3
#: Share of trusted texts that may fall below the threshold.
LOST = 0.005
_STOPS = [ord(c) for c in ".,;:!?'\"()-"]


def measures(text: str | None) -> list[float]:
    """The features of a whole text, in the order of ``FEATURES``; all zero for an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits, high = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum(), seen[128:].sum()
    blank = seen[9:14].sum() + seen[32]
    stops, n, size = seen[_STOPS].sum(), len(words), len(raw)
    lines = raw.split(b"\n")
    return [np.log1p(size), np.log1p(n), (size - blank) / n, len(set(words)) / n ** 0.8,
            sum(map(bytes.__eq__, words, words[1:])) / n, upper / max(1, upper + lower), digits / size,
            (size - blank - upper - lower - digits - high - stops) / size, stops / n, high / size, len(lines) / n,
            1 - len(set(lines)) / len(lines), sum(map(bytes.isalpha, words)) / n, np.log1p(max(map(len, words)))]


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([measures(t.as_py()) for t in batch.column(1)], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<float>")


@dataclass
class Model:
    """Additive scores over feature bins. Without bins, every text scores one half."""

    edges: np.ndarray
    weights: np.ndarray

    def bins(self, rows: np.ndarray) -> np.ndarray:
        at = [np.searchsorted(e, column, "right") + i * (BINS + 1) for i, (e, column) in enumerate(zip(self.edges, rows.T))]
        return np.stack(at, axis=1) + 1

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not len(self.edges):
            return np.full(len(rows), 0.5)
        return 1 / (1 + np.exp(-(self.weights[self.bins(rows)].sum(1) + self.weights[0])))


def _descend(good: np.ndarray, other: np.ndarray, size: int, prior: float | None) -> np.ndarray:
    """Weights by gradient steps on binned rows; ``prior=None`` separates the two sets plainly."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)

    def slope(rows: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        out = np.bincount(rows.ravel(), np.repeat(by_row, rows.shape[1]), size) / len(rows)
        out[0] = by_row.mean()
        return out

    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-(weights[rows].sum(1) + weights[0]))) for rows in (good, other))
        if prior is None:
            change = slope(good, p - 1) + slope(other, u)
        else:
            hidden = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            negative = slope(other, u) - prior * slope(good, p)
            change = prior * slope(good, p - 1) + negative if hidden >= 0 else -negative
        change += DECAY * weights
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def class_prior(good: np.ndarray, other: np.ndarray) -> float:
    """Share of positives among unlabelled rows from the scores of both (held out from fitting)."""
    cuts = np.unique(np.quantile(good, np.linspace(0.02, 0.98, 97)))
    p = (good[:, None] >= cuts).mean(0)
    u = (other[:, None] >= cuts).mean(0)
    slack = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(other) ** -0.5)
    best = np.argmin((u + slack) / p)
    return float(np.clip(u[best] / p[best], 0.05, 0.95))


def fit(good: np.ndarray, other: np.ndarray) -> Model:
    """Fit on feature rows of trusted positives and of unlabelled texts."""
    if not len(good) or not len(other):
        return Model(np.zeros((0, 0)), np.zeros(1))
    edges = np.quantile(np.concatenate([good, other]), np.linspace(0, 1, BINS + 1)[1:], axis=0).T
    model = Model(edges, np.zeros(1))
    good, other = model.bins(good), model.bins(other)
    size = len(edges) * (BINS + 1) + 1
    prior = 0.5
    if len(good) > 1 and len(other) > 1:
        first = _descend(good[::2], other[::2], size, None)
        prior = class_prior(first[good[1::2]].sum(1), first[other[1::2]].sum(1))
    model.weights = _descend(good, other, size, prior)
    lowest = np.quantile(model.weights[good].sum(1), LOST)
    model.weights[0] = np.log(THRESHOLD / (1 - THRESHOLD)) - lowest
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)``, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``;
    other columns are ignored whatever their names. Only texts are judged: ids and
    labels enter no score. Training reads at most ``positives`` trusted texts and
    ``unlabelled`` others, chosen by a hash of their ids outside the held-out fifth.

    Null and empty texts have all features zero and are scored like any other. Without
    a trusted text to learn from every score is one half. Repeated rows stay repeated;
    labels repeated for an id count once and only if none says otherwise.
    """
    rows = staged(measured(docs), "quality-features")
    train = rows.where(~held_out(F.col("doc_id")))
    trusted = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")).where("quality = 1")

    def sample(of: DataFrame, most: int, salt: int) -> np.ndarray:
        found = of.orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(most).select("features").toArrow()
        return np.array(found.column(0).to_pylist(), float).reshape(-1, len(FEATURES))

    model = fit(sample(train.join(trusted.select("doc_id"), "doc_id", "left_semi"), positives, 1), sample(train, unlabelled, 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return (rows.mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
