"""Document quality by naive-Bayes support vectors.

Indicators of n-grams (of words and of word shapes) are scaled by the log ratio of their frequency in
good and in bad documents; a linear hinge-loss model over the scaled indicators is fitted by dual
coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from gridlens.llm.tables import bounded
from gridlens.llm.text import CACHED_WORDS, map_text, mix

#: Hashed n-gram indicators.
FEATURES = 1 << 18
_SHAPES = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0")]


class _Runs(dict):
    """Hashes of a run of non-space characters and of its shape, as the parts of one complex number."""

    def __missing__(self, run: bytes) -> complex:
        if len(self) >= CACHED_WORDS // 2:
            self.clear()
        shape = run
        for found, mark in _SHAPES:
            shape = found.sub(mark, shape)
        value = self[run] = complex(xxhash.xxh32_intdigest(run.lower()), xxhash.xxh32_intdigest(shape))
        return value


def indicators(runs: _Runs, body: bytes | None) -> np.ndarray:
    """The distinct features of a text: words, word pairs, shapes, shape pairs and triples, and repeats."""
    found = (body or b"").split()
    both = np.fromiter(map(runs.__getitem__, found), complex, len(found))
    word, shape = both.real.astype(np.uint64), both.imag.astype(np.uint64)
    second, third = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    views = [word, word[:-1] * second + word[1:], shape, shape[:-1] * second + shape[1:],
             shape[:-2] * third + shape[1:-1] * second + shape[2:], np.unique(word[1:] == word[:-1]).astype(np.uint64)]
    hashed = np.concatenate([mix(x + np.uint64(k << 40)) for k, x in enumerate(views, 1)]) % np.uint64(FEATURES)
    return np.unique(hashed).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """For each feature the log of its share among good documents' features over that among bad ones'."""
    counts = [np.full(FEATURES, smoothing) for _ in range(2)]
    for x, y in zip(rows, good, strict=True):
        counts[int(y)][x] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, cost: float = 1.0,
                            passes: int = 8) -> np.ndarray:
    """Weights (the last one is the bias) of the L2-regularised hinge-loss model."""
    weights, alpha, order = np.zeros(FEATURES + 1), np.zeros(len(rows)), np.random.default_rng(7)
    squares = [float(v @ v) + 1 for v in values]
    for _ in range(passes):
        for k in order.permutation(len(rows)).tolist():
            side = 1.0 if good[k] else -1.0
            gradient = side * (weights[rows[k]] @ values[k] + weights[-1]) - 1
            new = min(max(alpha[k] - gradient / squares[k], 0.0), cost)
            if new != alpha[k]:
                step = (new - alpha[k]) * side
                weights[rows[k]] += step * values[k]
                weights[-1] += step
                alpha[k] = new
    return weights


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from margins to probabilities, by Newton's method.

    The targets are smoothed by the class sizes, which keeps the curve finite for separable classes.
    """
    up, down = int(good.sum()), int((~good).sum())
    target = np.where(good, (up + 1) / (up + 2), 1 / (down + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * beta)
        beta = beta + np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


class QualityModel:
    """Weights over hashed indicators, and the calibration of the margin."""

    def __init__(self, weights: np.ndarray, slope: float, intercept: float):
        self.weights, self.slope, self.intercept = weights, slope, intercept

    def scorer(self):
        weights, bias, runs = self.weights[:-1], self.weights[-1], _Runs()

        def score(body: bytes | None) -> tuple[float]:
            x = indicators(runs, body)
            margin = (weights[x].sum() / np.sqrt(max(1, len(x))) + bias) * self.slope + self.intercept
            return (float(1 / (1 + np.exp(-np.clip(margin, -30, 30)))),)

        return score


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows, calibrate on the rest.  With one class only, its share is the score."""
    if not len(rows) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES + 1, np.float32), 1.0, float(np.log(share / (1 - share))))
    held = np.random.default_rng(3).random(len(rows)) < 0.2
    if len({*good[held]}) < 2 or len({*good[~held]}) < 2:  # too few rows to hold any out
        held[:] = False
    own = np.flatnonzero(~held)
    ratios = log_count_ratios([rows[k] for k in own], good[own])
    scaled = lambda k: ratios[rows[k]] / np.sqrt(max(1, len(rows[k])))
    weights = dual_coordinate_descent([rows[k] for k in own], [scaled(k) for k in own], good[own])
    check = np.flatnonzero(held) if held.any() else own
    margins = np.array([weights[rows[k]] @ scaled(k) + weights[-1] for k in check])
    return QualityModel(np.append(weights[:-1] * ratios, weights[-1]).astype(np.float32), *calibrate(margins, good[check]))


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          max_documents: int = 8_000) -> QualityModel:
    """Fit on the labelled documents, on about ``max_documents`` of them at most.

    The bound keeps the indicators of the sample (about 60 MB) in one task.  Rows whose label is null
    teach nothing; documents with several labels, or none, count once for each label they have.
    """
    known = bounded(labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("good")), key, max_documents)
    sample = documents.select(key, F.col(text).alias("body")).join(known, key)

    def make():
        runs = _Runs()
        return lambda body: (indicators(runs, body).tobytes(),)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, good = [], []
        for batch in batches:
            good += [x > 0 for x in batch.column(0).to_pylist()]
            rows += [np.frombuffer(x.as_py(), np.int32) for x in batch.column(1)]
        order = sorted(range(len(rows)), key=lambda k: (rows[k].tobytes(), good[k]))  # the same model for any row order
        model = fit([rows[k] for k in order], np.array([good[k] for k in order], bool))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "slope": [model.slope], "intercept": [model.intercept]})

    features = map_text(sample, [StructField("features", BinaryType())], make, "body", ["good"])
    fitted = features.select("kept.good", "features").repartition(1).mapInArrow(learn, "weights binary, slope double, intercept double").first()
    return QualityModel(np.frombuffer(bytes(fitted["weights"]), np.float32), fitted["slope"], fitted["intercept"])


def grade(documents: DataFrame, model: QualityModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The probability that a document is good: ``kept`` (struct of ``keep``) and ``score``.

    Null and empty texts get the score of a text without indicators; every input row gives one row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_text(documents, [StructField("score", DoubleType())], lambda: shared.value.scorer(), text, keep)
