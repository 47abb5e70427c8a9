"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import rowwise, texts, written
from meterflow.llm.ngrams import bounded_sample, ngram_buckets, ngram_shares

SIZES = (5,)
BITS = 18
# Labelled rows used to fit; every n-gram bucket takes part.
SAMPLE_ROWS = 12_000
RIDGE = 1e-5
# Share of an evenly spread text that each labelled row adds to a class's n-gram shares.
SMOOTHING = 0.05


def scaled_ngrams(text: bytes, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams in ascending order, and their counts times ``ratios``, scaled to length one."""
    parts = list(ngram_buckets(text, SIZES, BITS))
    buckets, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int64), return_counts=True)
    values = counts * ratios[buckets]
    return buckets, values / (float(np.sqrt(values @ values)) or 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Per bucket the log-count ratio and the classifier's weight, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        buckets, values = scaled_ngrams(text, self.ratios)
        return float(1 / (1 + np.exp(-np.clip(values @ self.weights[buckets] + self.intercept, -500, 500))))


def _class_shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function over (toxic, text): the sum of shares per label and bucket."""
    sums = np.zeros((2, 1 << BITS))
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[toxic] += ngram_shares(text.as_py(), SIZES, BITS)
    labels, buckets = np.nonzero(sums)
    yield pa.RecordBatch.from_arrays(
        [pa.array(labels.astype(np.int32)), pa.array(buckets), pa.array(sums[labels, buckets])], ["toxic", "bucket", "share"]
    )


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """The naive Bayes log-count ratio of every bucket, from labelled texts (toxic, text).

    That is the logarithm of a bucket's smoothed share of all n-grams in toxic
    texts against that in clean ones.  What reaches the driver is bounded by
    the number of buckets.
    """
    sums = sample.select("toxic", "text").mapInArrow(_class_shares, "toxic int, bucket long, share double")
    table = sums.groupBy("toxic", "bucket").agg(F.sum("share").alias("share")).toPandas()
    shares = np.zeros((2, 1 << BITS))
    shares[table["toxic"], table["bucket"]] = table["share"]
    shares += SMOOTHING * max(shares.sum(), 1.0) / (1 << BITS)
    clean, toxic = np.log(shares / shares.sum(axis=1, keepdims=True))
    return toxic - clean


def fit_logistic(buckets: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """A weight per bucket and the intercept of a ridge-penalised logistic regression.

    Row i holds the next ``sizes[i]`` of ``buckets`` and ``values``.  Newton's
    method, whose steps are found by conjugate gradients, so that no matrix of
    bucket pairs is needed.
    """
    filled, count = np.flatnonzero(sizes), len(labels)
    starts = (np.cumsum(sizes) - sizes)[filled]
    penalty = np.r_[np.full(1 << BITS, ridge * count), 1e-9]

    def times(weights: np.ndarray) -> np.ndarray:
        sums = np.full(count, weights[-1])
        if len(filled):
            sums[filled] += np.add.reduceat(values * weights.astype(np.float32)[buckets], starts, dtype=np.float64)
        return sums

    def transposed(rows: np.ndarray) -> np.ndarray:
        spread = np.repeat(rows.astype(np.float32), sizes)
        spread *= values
        return np.r_[np.bincount(buckets, spread, 1 << BITS), rows.sum()]

    found = np.zeros((1 << BITS) + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(times(found), -30, 30)))
        left = transposed(labels - chance) - penalty * found
        if np.sqrt(left @ left) < 1e-4 * count:
            break
        curve, step, direction, size = chance * (1 - chance) + 1e-9, np.zeros_like(found), left, left @ left
        enough = 1e-3 * size
        for _ in range(50):
            curved = transposed(curve * times(direction)) + penalty * direction
            length = size / (direction @ curved)
            step += length * direction
            left = left - length * curved
            size, before = left @ left, size
            if size < enough:
                break
            direction = left + size / before * direction
        found += step
    return found


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic 0/1) marks.

    Of more than ``sample_rows`` labels a random sample of about that size is
    used.  Rows with a null text or label are left out.  With labels of one
    class only, every text scores near that class; with none, 0.5.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = written(bounded_sample(known, sample_rows, seed), "toxicity-labels")
    sample = written(
        docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id"),
        "toxicity-sample",
    )
    classes = {row["toxic"] for row in sample.select("toxic").distinct().collect()}
    if len(classes) < 2:
        sure = 0.0 if not classes else 20.0 if 1 in classes else -20.0
        return ToxicityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), sure)
    ratios = log_count_ratios(sample)
    shared = sample.sparkSession.sparkContext.broadcast(ratios)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, rows = [], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            for text in batch.column(1):
                buckets, values = scaled_ngrams(text.as_py(), shared.value)
                rows.append((buckets.astype(np.int32), values.astype(np.float32)))
        sizes = np.array([len(buckets) for buckets, _ in rows])
        fitted = fit_logistic(*map(np.concatenate, zip(*rows)), sizes, np.array(labels, float))
        yield pa.RecordBatch.from_arrays([pa.array([fitted.tobytes()])], ["weights"])

    # One task fits: the sample is bounded, and the driver gets only the weights.
    fitted = np.frombuffer(sample.select("toxic", "text").coalesce(1).mapInArrow(fit, "weights binary").first()["weights"])
    return ToxicityModel(ratios, fitted[:-1], float(fitted[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document: 0 to 1, higher for likelier toxic, over its whole text.

    A null or empty text, or one without letters, gets the score that the
    classifier gives to no evidence.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return texts(docs).mapInArrow(rowwise(lambda text: (model.score(text),), [("score", pa.float64())]), schema)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; a null text counts as empty."""
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def clean(text: pa.Array) -> pa.Array:
        return pa.array([weights.value.score(one.as_py() or b"") < threshold for one in text], pa.bool_())

    return docs.where(clean(F.col("text").cast("binary")))
