"""Score the quality of texts by quadratic discriminant analysis.

A text becomes a short vector of statistics: length, shares of kinds of characters, and how
far words and word runs repeat. Good and bad texts are each described by a mean and a
covariance over all labelled rows; the covariances are shrunk towards the common one and a
multiple of the identity, so that they stay invertible with few rows. The score is the
probability of the good class, from the two log densities by Mahalanobis distance.

Null and empty texts have the statistics of a text without characters and get a score like
any other. Rows without a label teach nothing. With only one class (or none) in the labels
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.words import SPACED, in_parts, split_words, windows

SHRINKAGE = 0.3
#: Words in the runs whose repetition is measured.
RUN = 5
KINDS = ("small", "capital", "digit", "space", "line", "stop", "symbol", "other")
FEATURES = 11


def _kinds() -> np.ndarray:
    kind = np.full(256, KINDS.index("symbol"), np.int64)
    for name, members in (("small", range(97, 123)), ("capital", range(65, 91)), ("digit", range(48, 58)), ("space", b" \t\r\v\f"), ("line", b"\n"), ("stop", b".,;:?'\"()-"), ("other", range(128, 256))):
        kind[list(members)] = KINDS.index(name)
    return kind


_KIND_OF = _kinds()


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` numbers for each text; shares enter as the arcsine of their root."""
    words = split_words(texts, SPACED)
    runs, whole = windows(words, RUN)
    n, length = len(texts), np.diff(words.offsets)
    kinds = np.zeros((n, len(KINDS)))
    distinct, repeated = np.ones(n), np.zeros(n)
    for i in range(n):
        kinds[i] = np.bincount(_KIND_OF[words.data[words.offsets[i] : words.offsets[i + 1]]], minlength=len(KINDS))
        first, last = words.bounds[i], words.bounds[i + 1]
        if last > first:
            distinct[i] = len(np.unique(words.hashes[first:last])) / (last - first)
            own = runs[first:last][whole[first:last]]
            repeated[i] = 1 - len(np.unique(own)) / len(own) if len(own) else 0
    size = np.maximum(length, 1)
    letters = np.maximum(kinds[:, 0] + kinds[:, 1], 1)
    angle = lambda share: np.arcsin(np.sqrt(np.clip(share, 0, 1)))
    return np.column_stack(
        [
            np.log1p(length),
            np.log1p(length / np.maximum(words.counts, 1)),
            angle(kinds[:, 1] / letters),
            *(angle(kinds[:, k] / size) for k in range(2, 8)),
            angle(distinct),
            angle(repeated),
        ]
    )


class Model(NamedTuple):
    """By class (bad, good): mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        if not len(self.means):
            return np.full(len(x), 0.5)
        far = np.stack([(((x - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors)])
        odds = (self.offsets[:, None] - far / 2)[1] - (self.offsets[:, None] - far / 2)[0]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def class_sums(docs: DataFrame, labels: DataFrame) -> list:
    """Per class: rows, sum and sum of products of the statistics. Takes (doc_id, text) and (doc_id, label)."""

    @F.arrow_udf("array<double>")
    @in_parts
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            x = np.array(batch.column("x").to_pylist(), float).reshape(len(label), FEATURES)
            for k in np.unique(label).tolist():
                own = x[label == k]
                sums = np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(sums), pa.int32()), pa.array(range(len(sums)), pa.int32()), pa.array(sums)], ["label", "cell", "value"])

    return (
        docs.select("doc_id", measured(F.col("text")).alias("x"))
        .join(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")), "doc_id")
        .select("label", "x")
        .mapInArrow(add_up, "label int, cell int, value double")
        .groupBy("label", "cell")
        .agg(F.sum("value").alias("value"))
        .collect()
    )


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Model:
    """Fit on every row of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names."""
    sums = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for row in class_sums(docs, labels):
        sums[row.label, row.cell] = row.value
    n = sums[:, 0]
    if n.min() < 2:
        return Model(*(np.zeros(0),) * 3)
    means = sums[:, 1 : 1 + FEATURES] / n[:, None]
    spread = np.stack([s[1 + FEATURES :].reshape(FEATURES, FEATURES) / k - np.outer(m, m) for s, k, m in zip(sums, n, means)])
    common = (spread * n[:, None, None]).sum(0) / n.sum()
    floor = np.eye(FEATURES) * max(np.trace(common) / FEATURES, 1e-9)
    factors, offsets = [], []
    for k in range(2):
        own = (1 - shrinkage) * spread[k] + shrinkage * (0.9 * common + 0.1 * floor)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
    return Model(means, np.stack(factors), np.array(offsets))


def quality_score(model: Model, text: Column) -> Column:
    """The probability, 0 to 1, that the text is a good one."""

    @F.arrow_udf("double")
    @in_parts
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return score.asNondeterministic()(text)  # evaluated once, though filters look at it too
