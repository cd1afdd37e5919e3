"""Text quality by positive-unlabelled learning.

Trusted good documents are known, bad ones are not: other web text is a mix of both. The classifier
minimises the non-negative unbiased risk: the loss of calling good documents good, plus the loss of
calling the mix bad less the part of it that good documents cause, which may not fall below zero. That
needs the share of good documents in the mix, which is estimated from the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.llm.samples import pick, texts_of
from perinatal.llm.words import SPACED, byte_codes, hash_words, text_slices

TRUSTED = 6000
UNLABELLED = 12000

_LINES = byte_codes(b"\n\r")


def _byte_kinds() -> np.ndarray:
    """Kind of every byte: each ASCII punctuation mark its own, then digits, capitals, other letters, the rest."""
    kinds, marks = np.zeros(256, np.int64), 0
    for b in range(256):
        c = chr(b)
        if b < 128 and c.isprintable() and not c.isalnum() and c != " ":
            marks += 1
            kinds[b] = marks
        elif b >= 128:
            kinds[b] = -1
        elif c.isalnum():
            kinds[b] = -2 if c.isdigit() else -3 if c.isupper() else -4
        elif c == "\n":
            kinds[b] = -5
    return np.where(kinds < 0, marks - kinds, kinds)


_KINDS = _byte_kinds()
_COUNT = int(_KINDS.max()) + 1


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of each text of a slice (texts x features): shares of byte kinds, word lengths, repetition."""
    texts = len(offsets) - 1
    size = np.diff(offsets)
    text_of = np.repeat(np.arange(texts) * _COUNT, size)
    shares = np.bincount(text_of + _KINDS[data], minlength=texts * _COUNT).reshape(texts, _COUNT) / np.maximum(size, 1)[:, None]
    columns = [np.sqrt(shares)]
    for codes in (SPACED, _LINES):
        hashes, _, bounds = hash_words(data, offsets, codes)
        count = np.diff(bounds)
        keys = hashes ^ np.repeat(np.arange(texts, dtype=np.uint64) << np.uint64(40), count)
        order = np.argsort(keys)
        first = np.ones(len(keys), bool)
        first[1:] = keys[order][1:] != keys[order][:-1]
        distinct = np.bincount(np.repeat(np.arange(texts), count)[order[first]], minlength=texts)
        columns += [np.log1p(count)[:, None], (distinct / np.maximum(count, 1))[:, None], np.log1p(size / np.maximum(count, 1))[:, None]]
    return np.hstack(columns)


@dataclass
class QualityModel:
    """Logistic weights over standardised features and their squares; ``prior`` is the estimated share of good text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.spread, -6, 6)
        return np.hstack([x, x**2 / 4, np.ones((len(x), 1))])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -40, 40)))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.03) -> np.ndarray:
    """Weights of least non-negative unbiased risk with logistic loss (Adam steps over all rows).

    Where calling the mix bad costs less than its good part alone must, the step goes the other way,
    as that can only come from fitting the unlabelled rows one by one.
    """
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, rounds + 1):
        of_good, of_mixed = good @ weights, mixed @ weights
        rest = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        slope_rest = mixed.T @ sigmoid(of_mixed) / len(mixed) - prior * (good.T @ sigmoid(of_good)) / len(good)
        slope = -prior * (good.T @ sigmoid(-of_good)) / len(good) + slope_rest if rest >= 0 else -slope_rest
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good rows in the mix, from scores that rank good rows high.

    Above any score the mix holds at least its good rows, so its share there over that of the good
    rows bounds the prior from above. The lower quartile of these bounds is taken, as the least one
    is low by chance.
    """
    levels = np.quantile(good, np.linspace(0.02, 0.8, 40))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), levels) / len(scores)
    return float(np.clip(np.quantile(above(mixed) / np.maximum(above(good), 1e-9), 0.25), 0.05, 0.98))


def fit(documents: DataFrame, labels: DataFrame, unlabelled: DataFrame, trusted: int = TRUSTED, others: int = UNLABELLED) -> QualityModel:
    """Fit on at most ``trusted`` documents with quality 1 in ``labels`` and ``others`` of the ids in ``unlabelled``.

    Labels other than 1 are never used. Without trusted documents every text scores 0.5.
    """
    good = pick(labels.where("quality = 1").select("doc_id"), trusted).select("doc_id", F.lit(1).alias("good"))
    mixed = pick(unlabelled.select("doc_id"), others).select("doc_id", F.lit(0).alias("good"))
    rows = texts_of(documents, good.unionAll(mixed)).select("good", "text").mapInArrow(_features_of("good"), "good int, features array<double>").toArrow()
    width = _COUNT + 6
    is_good = rows.column("good").to_numpy() == 1
    if not is_good.any() or is_good.all():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1), 0.5)
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(len(rows), width)
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros(0), 0.5)
    x = model.inputs(features)
    for _ in range(2):  # a first fit ranks the rows well enough to estimate the prior
        model.weights = minimise_risk(x[is_good], x[~is_good], model.prior)
        model.prior = estimate_prior(x[is_good] @ model.weights, x[~is_good] @ model.weights)
    model.weights = minimise_risk(x[is_good], x[~is_good], model.prior)
    return model


def _features_of(column: str):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                features = text_features(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(features) + 1) * features.shape[1], pa.int32()), pa.array(features.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(column).slice(first, end - first), lists], [column, "features"])

    return compute


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole ``text`` from 0 (bad) to 1 (good): (doc_id, score).

    A null text counts as an empty one, and empty texts score by the same features as others.
    Each input row gives one row, repeated ones too.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(model.score(text_features(data, offsets)))],
                    ["doc_id", "score"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(apply, "doc_id long, score double")
