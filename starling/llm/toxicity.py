"""Find toxic passages and score texts by them.

Labelled texts tell how much more often a word stands in toxic texts than in others. That is the
word's score, a log-odds ratio under a Dirichlet prior: a word leans towards what is known of
its beginning, and a beginning towards the average, so inflected forms that were never seen are
judged by their stem. Words that tell nothing cost a little.

In a text's sequence of scores a passage is toxic if its sum can't be raised by making it longer
or shorter. One scan finds all such passages, in time proportional to the text. High sums occur by
chance, too, and more so in long texts: by extreme-value theory a text of ``n`` harmless words has
a passage of sum ``s`` or more with a probability of about ``K * n * exp(-s)``. ``K`` is fitted to
the texts labelled as harmless. What the sums exceed that by is the text's evidence, which becomes
a probability by logistic regression on the labels.

Null and empty texts have no passages and get the probability that goes with no evidence. Copies
of one text teach once, with the label of their majority. Rows without a label teach nothing.
If the labels don't hold both kinds, no text has passages and every score is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.words import ALPHANUMERIC, Words, beginnings, in_parts, parts, split_words
from starling.operators.rows import materialize

#: Labelled texts to learn from, at most (nearly; they are chosen by a hash of their ids).
LESSONS = 100_000
#: Entries that are learned, at most: those that tell most. Bounds what is broadcast.
ENTRIES = 1 << 17
#: Bytes in the beginnings of words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Observations that the next shorter beginning's share counts as.
PRIOR = 5
#: Observations that an entry needs.
LEAST = 3
#: Score of words without an entry.
QUIET = -0.1
#: Keys for words that have no beginning of a length, and for what all words have in common.
NONE, ROOT = np.uint64(0), np.uint64(1)
PASSAGES = "struct<n_words: bigint, passages: array<struct<first: bigint, last: bigint, score: double>>>"


def entries(words: Words) -> np.ndarray:
    """A row for each length of beginnings, one for whole words: hashes, ``NONE`` where a word is too short."""
    return np.stack([*beginnings(words, BEGINNINGS), words.hashes ^ np.uint64(1)])


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """First word, last word (excluded) and sum of every passage that no change of its ends can raise.

    Passages in the making lie on a stack, with the sums of all scores before and up to their ends.
    ``lower`` leads from each to the nearest one below it that began at a lower sum, so that the
    search for what a new passage can be joined to passes over each only once.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum up to the end, first, last, lower
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    at = np.flatnonzero(scores > 0)
    for place, before, upto in zip(at.tolist(), sums[at].tolist(), sums[at + 1].tolist()):
        first = place
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][0] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= upto:
                break
            before, first = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((before, upto, first, place + 1, lower))
    return [(first, last, upto - before) for before, upto, first, last, _ in found]


class Model(NamedTuple):
    hashes: np.ndarray  # ascending
    scores: np.ndarray
    chance: float  # log of K
    intercept: float
    slope: float

    def word_scores(self, words: Words) -> np.ndarray:
        """Each word's score: that of its longest known beginning, the whole word first."""
        out = np.full(len(words.hashes), QUIET)
        if len(self.hashes):
            for row in entries(words):
                place = np.minimum(np.searchsorted(self.hashes, row), len(self.hashes) - 1)
                known = self.hashes[place] == row
                out[known] = self.scores[place[known]]
        return out


def chosen_labels(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """One row for each distinct labelled text: doc_id, text_hash, label. ``most`` rows at most, nearly."""
    labels = labels.where("label in (0, 1)").select("doc_id", "label")
    share = min(1.0, most / max(1, labels.count()))
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    known = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(F.broadcast(some), "doc_id")
    return known.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), (F.avg("label") >= 0.5).cast("int").alias("label"))


def learn_entries(lessons: DataFrame) -> DataFrame:
    """The entries that tell most: key, score. Takes text and label.

    Among ``m`` entries that tell nothing, the one furthest from its expected share is about
    ``sqrt(2 log m)`` standard deviations away, so an entry must be further. A text's repetitions of a word count less and less, as one text may repeat what it likes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, label in parts(batch.column("text"), batch.column("label")):
                words, toxic = split_words(texts, ALPHANUMERIC), label.to_numpy()
                owner = np.repeat(np.arange(len(texts)), words.counts)
                shorter = np.zeros(len(owner), np.uint64)
                for row in (np.full(len(owner), ROOT), *entries(words)):
                    own = np.flatnonzero(row != NONE)
                    key, first, kind = np.unique(row[own], return_index=True, return_inverse=True)
                    pair, n = np.unique(kind * len(texts) + owner[own], return_counts=True)
                    kind, text = np.divmod(pair, len(texts))
                    sums = [np.bincount(kind, np.log2(1 + n) * side, len(key)) for side in (toxic[text], 1 - toxic[text])]
                    columns = [key.view(np.int64), shorter[own][first].view(np.int64), *sums]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "parent", "toxic", "other"])
                    shorter[own] = row[own]

    counted = lessons.select("text", "label").mapInArrow(count, "key bigint, parent bigint, toxic double, other double")
    sums = counted.groupBy("key", "parent").agg(F.sum("toxic").alias("toxic"), F.sum(F.col("toxic") + F.col("other")).alias("n"))
    known = materialize(sums.where(F.col("n") >= LEAST), "entries")
    root = known.where(F.col("key") == int(ROOT)).first()
    if root is None or not 0 < root.toxic < root.n:
        return known.select("key", F.lit(0.0).alias("score")).where("false")
    average = root.toxic / root.n
    share = lambda toxic, n, prior: (toxic + PRIOR * prior) / (n + PRIOR)
    odds = lambda p: F.log(p / (1 - p))
    above = known.select(F.col("key").alias("parent"), share(F.col("toxic"), F.col("n"), average).alias("above"))
    found = known.where(F.col("key") != int(ROOT)).join(above, "parent").withColumn("share", share(F.col("toxic"), F.col("n"), F.col("above")))
    surprise = F.abs(F.col("share") - F.col("above")) * F.sqrt(F.col("n") / (F.col("above") * (1 - F.col("above"))))
    return (
        found.select("key", (odds(F.col("share")) - odds(F.lit(average))).alias("score"), surprise.alias("surprise"))
        .where(F.col("surprise") > math.sqrt(2 * math.log(known.count())))
        .orderBy(F.desc("surprise"), "key")
        .limit(ENTRIES)
        .select("key", "score")
    )


def find_passages(model: Model, text: Column) -> Column:
    """The text's number of words and its toxic passages: places of words (end excluded) and scores."""

    @F.arrow_udf(PASSAGES)
    @in_parts
    def found(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        scores = model.word_scores(words)
        own = [passages(scores[first:last]) for first, last in zip(words.bounds[:-1], words.bounds[1:])]
        rows = [{"n_words": n, "passages": [dict(zip(("first", "last", "score"), p)) for p in ps]} for n, ps in zip(words.counts.tolist(), own)]
        passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("passages", pa.list_(passage))]))

    return found.asNondeterministic()(text)  # evaluated once, though several columns come from it


def evidence(found: Column, chance: float) -> Column:
    """By how much the sums of a text's passages exceed what chance explains, together."""
    expected = F.log(F.greatest(found["n_words"], F.lit(1))) + chance
    return F.aggregate(found["passages"], F.lit(0.0), lambda total, p: total + F.greatest(p["score"] - expected, F.lit(0.0)))


def fit_odds(x: np.ndarray, label: np.ndarray, steps: int = 25) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton's method with a slight pull to zero."""
    design, b = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        bend = design.T * (p * (1 - p)) @ design + np.diag([1e-3, 1e-3])
        b += np.linalg.solve(bend, design.T @ (label - p) - 1e-3 * b)
    return float(b[0]), float(b[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LESSONS) -> Model:
    """Learn from the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names."""
    chosen = F.broadcast(chosen_labels(docs, labels, most))
    lessons = docs.withColumn("text_hash", F.xxhash64("text")).join(chosen, ["doc_id", "text_hash"]).select("text", "label")
    learned = learn_entries(lessons).toArrow()
    hashes = learned["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = Model(hashes[order], learned["score"].to_numpy()[order], 0.0, 0.0, 0.0)
    if not len(hashes):
        return model
    found = materialize(lessons.select("label", find_passages(model, F.col("text")).alias("found")), "lessons")
    best = F.coalesce(F.array_max(F.transform("found.passages", lambda p: p["score"])), F.lit(0.0))
    harmless = found.where("label = 0").agg(F.count("*").alias("texts"), F.sum(F.col("found.n_words") * F.exp(-best)).alias("sum")).first()
    model = model._replace(chance=float(np.log(harmless.texts / harmless.sum)))
    judged = found.select(evidence(F.col("found"), model.chance).alias("x"), "label").toArrow()
    intercept, slope = fit_odds(judged["x"].to_numpy(), judged["label"].to_numpy())
    return model._replace(intercept=intercept, slope=slope)


def toxicity_score(model: Model, found: Column) -> Column:
    """The probability, 0 to 1, of being toxic for a text with these passages (of ``find_passages``)."""
    return 1 / (1 + F.exp(-(model.intercept + model.slope * evidence(found, model.chance))))
