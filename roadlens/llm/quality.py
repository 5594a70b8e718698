"""Grading documents with an ordinal regression over hashed text.

Ratings are grades on an ordered scale. A cumulative-link model gives every
document one score, the weighted mean of its hashed words, and places ordered
thresholds on that scale: ``P(grade > k) = sigmoid(score - threshold[k])``. All
thresholds share the weights, so a document's expected grade and its chance to
reach a wanted grade come from the same score.

The model is fitted on a bounded sample of rated documents in a single task and
has a fixed size. Grading reads every document once and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import null_as_empty, text_blocks
from roadlens.llm.words import tokens

BUCKETS = 1 << 18
SAMPLE_ROWS = 12_000
STEPS = 200
L2 = 1e-5
LEAST_TEXTS = 5  # a bucket met in fewer sampled texts gets no weight

_REPEATED = 0  # the bucket that counts words said twice in a row


def hashed_tokens(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and every run of marks, and the text it belongs to.

    A word that follows itself is counted in a bucket of its own, which makes
    stuttering texts stand out whatever they repeat.
    """
    keys, rows, words = tokens(data, offsets)
    found = (keys % np.uint64(buckets - 1)).astype(np.int64) + 1
    said, said_in = keys[words], rows[words]
    again = np.flatnonzero((said[1:] == said[:-1]) & (said_in[1:] == said_in[:-1]))
    return np.append(found, np.full(len(again), _REPEATED)), np.append(rows, said_in[again])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(found: np.ndarray, rows: np.ndarray, grades: np.ndarray, top: int, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades`` in 0..``top``.

    Each step moves along the gradient, scaled by the gradients seen so far.
    Thresholds are kept in order.
    """
    cells, counts = np.unique(rows * buckets + found, return_counts=True)
    row, token = cells // buckets, cells % buckets
    share = np.sqrt(counts / np.maximum(np.bincount(rows, minlength=len(grades)), 1)[row])
    common = np.bincount(token, minlength=buckets) >= LEAST_TEXTS
    row, token, share = row[common[token]], token[common[token]], share[common[token]]
    above = (grades[:, None] > np.arange(top)).astype(float)
    telling = np.zeros(buckets)  # how far a bucket's texts lean to one side of a threshold
    for high in above.T > 0:
        inside = np.bincount(token[high[row]], minlength=buckets) + 1.0
        outside = np.bincount(token[~high[row]], minlength=buckets) + 1.0
        lean = np.log(inside / (high.sum() + 2)) - np.log(outside / ((~high).sum() + 2))
        telling = np.maximum(telling, np.abs(lean))
    share = share * telling[token]
    weights, thresholds = np.zeros(buckets), np.linspace(-1, 1, top) if top > 1 else np.zeros(1)
    seen_w, seen_t = np.full(buckets, 1e-8), np.full(top, 1e-8)
    for _ in range(STEPS):
        score = np.bincount(row, weights[token] * share, len(grades))
        error = _sigmoid(score[:, None] - thresholds) - above
        slope = np.bincount(token, error.sum(1)[row] * share, buckets) / len(grades) + L2 * weights
        slope_t = -error.mean(0)
        seen_w += slope**2
        seen_t += slope_t**2
        weights -= 0.7 * slope / np.sqrt(seen_w)
        thresholds = np.sort(thresholds - 0.3 * slope_t / np.sqrt(seen_t))
    return weights * telling, thresholds


def scores(found: np.ndarray, rows: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """The latent score of each of ``n`` texts; 0 for a text without words."""
    cells, counts = np.unique(rows * len(weights) + found, return_counts=True)
    row, token = np.divmod(cells, len(weights))
    share = np.sqrt(counts / np.maximum(np.bincount(rows, minlength=n), 1)[row])
    return np.bincount(row, weights[token] * share, n)


class GradeModel(NamedTuple):
    """Weights by bucket and the ordered thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit(docs: DataFrame, ratings: DataFrame, top: int, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit the model on at most ``sample_rows`` rated documents.

    ``ratings`` holds ``key`` and ``grade`` (0 to ``top``); a document rated more
    than once has its lowest grade, ratings without a key, a grade or a document
    are passed over. The sample is taken by a hash of the key, so it is the same
    in every run and its size does not grow with the corpus. Without any rated
    document the model lets every text reach the highest grade.
    """
    rated = ratings.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_rated")).agg(F.min("grade").alias("_grade"))
    rated = rated.where(F.col("_grade").isNotNull()).orderBy(F.xxhash64("_rated"), "_rated").limit(sample_rows)
    sample = docs.select(F.col(key).alias("_key"), null_as_empty(text).alias("_text")).join(
        F.broadcast(rated), F.col("_key") == F.col("_rated")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, grades = [], [], []
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(0)):
                buckets, owner = hashed_tokens(data, offsets)
                found.append(buckets)
                rows.append(owner + sum(map(len, grades)))
                grades.append(batch.column(1).slice(first, end - first).to_numpy())
        if grades:
            model = fit_ordinal(np.concatenate(found), np.concatenate(rows), np.concatenate(grades), top)
            packed = [pa.array([x.astype("<f8").tobytes()], pa.binary()) for x in model]
            yield pa.RecordBatch.from_arrays(packed, names=["weights", "thresholds"])

    one_task = sample.select("_text", F.col("_grade").cast("long")).repartition(1)
    model = one_task.mapInArrow(train, "weights binary, thresholds binary").first()
    if model is None:
        return GradeModel(np.zeros(BUCKETS), np.full(top, -40.0))
    return GradeModel(*(np.frombuffer(x, "<f8") for x in model))


def grade(docs: DataFrame, model: GradeModel, text: str = "text") -> Column:
    """A column with the text's ``score``, its ``expected_grade`` and ``tails``, its chances to exceed each grade.

    NULL counts as empty, and an empty text has the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("score double, expected_grade double, tails array<double>")
    def graded(texts: pa.Array) -> pa.Array:
        weights, thresholds = shared.value
        score = np.zeros(len(texts))
        for first, end, data, offsets in text_blocks(texts):
            score[first:end] = scores(*hashed_tokens(data, offsets), end - first, weights)
        tails = _sigmoid(score[:, None] - thresholds)
        listed = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(thresholds), pa.array(tails.reshape(-1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array(tails.sum(1)), listed], names=["score", "expected_grade", "tails"]
        )

    return graded(null_as_empty(text))
