"""Quality classifier: a linear model on n-gram indicators scaled by naive Bayes.

Every n-gram of a text counts once, weighted by the log of how much more often
it occurs in good than in poor training texts.  A linear hinge-loss model is
fitted on these vectors by dual coordinate descent and calibrated on texts that
the fit didn't see.

Defined results: a null or empty text has no n-grams and gets the score of the
model's offset; repeated rows get equal scores; if the labels hold one class
only, every score is 1 or 0 as that class is, and 0.5 without any labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.calibration import fit_logistic, logistic
from strata.llm.texts import held_out, labelled_sample, map_texts, read_table, text_value

# Lengths of the byte n-grams, and the size of the table their hashes index.
NGRAMS = (2, 4)
TABLE_BITS = 18
# At most so many texts of either class, and of so many bytes each, train the model.
SAMPLE_PER_CLASS = 3000
SAMPLE_LONGEST = 50_000


class Indicators:
    """Distinct n-grams of a text as table slots."""

    def __init__(self) -> None:
        self._last = np.zeros(1 << TABLE_BITS, np.int32)

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32) if text else np.zeros(0, np.uint32)
        found = []
        for n in NGRAMS:
            count = len(data) - n + 1
            if count > 0:
                code = np.full(count, n, np.uint32)
                for k in range(n):
                    code = code * np.uint32(0x9E3779B1) + data[k : k + count]
                code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                found.append(code >> np.uint32(32 - TABLE_BITS))
        if not found:
            return np.zeros(0, np.uint32)
        slots = np.concatenate(found)
        order = np.arange(len(slots), dtype=np.int32)
        self._last[slots] = order
        return slots[self._last[slots] == order]


@dataclass(frozen=True)
class QualityModel:
    """Per table slot the log-count ratio and the ratio times its fitted weight; the offset; the calibration."""

    ratio: np.ndarray
    weighted: np.ndarray
    offset: float
    slope: float
    intercept: float

    def margin(self, slots: np.ndarray) -> float:
        ratio = self.ratio[slots]
        return float(self.weighted[slots].sum() / (np.sqrt(ratio @ ratio) or 1.0) + self.offset)

    def score(self, slots: np.ndarray) -> float:
        return logistic(self.slope * self.margin(slots) + self.intercept)


def log_count_ratio(vectors: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << TABLE_BITS))
    for slots, label in zip(vectors, labels):
        counts[int(label), slots] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def hinge_weights(
    vectors: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0, passes: int = 10
) -> np.ndarray:
    """Weights (the last one for the constant 1) that minimise hinge loss, by dual coordinate descent.

    Both classes weigh the same in total, whatever their numbers.
    """
    sign = np.where(labels > 0, 1.0, -1.0)
    limit = np.where(labels > 0, cost * len(labels) / 2 / (labels > 0).sum(), cost * len(labels) / 2 / (labels == 0).sum())
    index = [np.append(slots, len(ratio)).astype(np.int64) for slots in vectors]
    values = [np.append(ratio[slots] / (np.linalg.norm(ratio[slots]) or 1.0), 1.0) for slots in vectors]
    square = [v @ v for v in values]
    weights, dual = np.zeros(len(ratio) + 1), np.zeros(len(vectors))
    random = np.random.default_rng(7)
    for _ in range(passes):
        for i in random.permutation(len(vectors)):
            slack = sign[i] * (weights[index[i]] @ values[i]) - 1
            moved = min(max(dual[i] - slack / square[i], 0.0), limit[i])
            if moved != dual[i]:
                weights[index[i]] += (moved - dual[i]) * sign[i] * values[i]
                dual[i] = moved
    return weights


def fit_quality(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Fit on four of five texts and calibrate on the fifth."""
    y = np.array(labels)
    if len(set(labels)) < 2:
        zeros = np.zeros(1 << TABLE_BITS, np.float32)
        return QualityModel(zeros, zeros, 0.0, 0.0, 0.0 if not labels else 30.0 * (2 * labels[0] - 1))
    indicators = Indicators()
    vectors = [indicators(t) for t in texts]
    turn = np.zeros(len(y), int)
    for label in (0, 1):  # both classes take part in both steps
        turn[y == label] = np.arange((y == label).sum()) % 5
    fit, rest = np.flatnonzero(turn != 4), np.flatnonzero(turn == 4)
    ratio = log_count_ratio([vectors[i] for i in fit], y[fit])
    weights = hinge_weights([vectors[i] for i in fit], y[fit], ratio)
    model = QualityModel(ratio.astype(np.float32), (ratio * weights[:-1]).astype(np.float32), float(weights[-1]), 1.0, 0.0)
    seen = rest if len(set(y[rest])) == 2 else fit
    slope, intercept = fit_logistic(np.array([model.margin(vectors[i]) for i in seen]), y[seen])
    return QualityModel(model.ratio, model.weighted, model.offset, slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (key columns and ``text``) with ``score`` in place of the text."""
    start = _scorer(docs, model)

    def rows():
        score = start()
        return lambda text: (score(text),)

    return map_texts(docs, rows, {"score": pa.float64()})


def _scorer(docs: DataFrame, model: QualityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model, indicators = shared.value, Indicators()
        return lambda text: model.score(indicators(text))

    return start


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, columns unchanged."""
    return docs.filter(text_value(_scorer(docs, model), pa.float64()) >= threshold)


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learnt from the labels outside the held-out fold."""
    known = labels.filter(~held_out(F.col("doc_id")))
    return fit_quality(*labelled_sample(docs, known, "quality", SAMPLE_PER_CLASS, SAMPLE_LONGEST))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score and verdict of every document, with the held-out fold marked for measuring the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
