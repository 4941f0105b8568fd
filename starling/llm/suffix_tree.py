"""Score texts with a probabilistic suffix tree over words.

The model predicts each token (a word, or a text's end) from the longest context it knows:

- The root has every training word with add-one smoothing, and room for one unknown word.
- A context of up to ``DEPTH`` words has a state of its own if the tokens seen after it differ from
  what its shorter suffix predicts by more than chance explains (a likelihood-ratio test).
- A state holds the tokens that follow it more than once, smoothed towards the suffix; all other
  tokens share what is left in proportion to their probability under the suffix. So each state's
  probabilities sum to one.

A text's log probability is a sum: the root's share for each token, plus what each state on the way
to the longest one adds. Those numbers form a table of entries that grows with the corpus: a context
needs ``CONTEXT_LEAST`` occurrences, however large the corpus is. The ``FREQUENT`` entries that occur
most are broadcast; the others are joined to the texts' keys. Filters of a fixed size leave out most
keys without an entry, so that few are shuffled in vain; they never lose one that has an entry.

Null and empty texts consist of their end. Ids may be null or repeat. Words and contexts are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starling.llm.counts import most_frequent
from starling.llm.words import SPACED, in_parts, mixed, parts, split_words
from starling.operators.rows import freed_shuffles, materialize, materialized_for_now

DEPTH = 3
FREQUENT = 1 << 20
#: Occurrences that a context needs, and a token after it.
CONTEXT_LEAST, STEP_LEAST = 20, 2
#: Standard deviations by which a state's likelihood ratio must exceed its expectation.
SURPRISE = 4
#: Observations that the prediction of the suffix counts as.
PRIOR = 5
FILTER_BITS = 29
BUCKET_BITS = 20
#: Rounds in which rare keys meet their entries; each needs that share of the disk for its shuffle.
ROUNDS = 4
#: Keys that a task holds before it passes them on.
HELD = 1 << 20
_END = np.uint64(0xE2D)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
#: The bits of a context by which its steps are kept together.
_BEGINNING = np.uint64(0xFFFFFF0000000000)
#: Tells a state's key from that of the same words as a step.
_STATE = 0x5DEECE66D


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and where each text's tokens start (and the last ones end)."""
    words = split_words(texts, SPACED)
    return np.insert(words.hashes, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds))


class Steps(NamedTuple):
    """Every token that has a context of one length, as keys of runs of tokens."""

    key: np.ndarray  # context and token
    context: np.ndarray
    suffix: np.ndarray  # the same without the first word


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the run of tokens that starts as ``context`` and ends as ``suffix``."""
    return mixed(context * _FACTOR + suffix)


def steps(hashed: np.ndarray, bounds: np.ndarray, depth: int) -> list[Steps]:
    """The steps of contexts of 1 to ``depth`` words."""
    place = np.arange(len(hashed)) - np.repeat(bounds[:-1], np.diff(bounds))
    found, shorter = [], hashed
    for length in range(1, depth + 1):
        at = np.flatnonzero(place >= length)
        key = np.zeros(len(hashed), np.uint64)
        key[at] = joined(shorter[at - 1], shorter[at])
        found.append(Steps(key[at], shorter[at - 1], shorter[at]))
        shorter = key
    return found


class Filter(NamedTuple):
    """Says no only for keys that a table doesn't hold."""

    bits: np.ndarray

    @staticmethod
    def of(keys: DataFrame) -> Filter:
        """Takes key. About 16 bits a key, but no more than 2**``FILTER_BITS``, whatever the table's size."""
        size = 1 << min(FILTER_BITS, max(6, (16 * keys.count()).bit_length()))
        word = F.shiftright(F.col("key").bitwiseAND(F.lit(size - 1)), 6).cast("int")
        with freed_shuffles(keys.sparkSession):
            found = keys.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
        bits = np.zeros(size // 64, np.uint64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return Filter(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word = self.bits[(keys & np.uint64(64 * len(self.bits) - 1)) >> np.uint64(6)]
        return (word >> (keys & np.uint64(63))) & np.uint64(1) != 0


def counted(texts: DataFrame, keys: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """How often each key occurs in all texts: key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for part in parts(batch.column(0)):
                held.append(keys(*part))
                size += len(held[-1])
                if size > HELD:
                    yield rows()
                    held, size = [], 0
        yield rows()

    return texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def counted_steps(texts: DataFrame, length: int, contexts: Broadcast) -> DataFrame:
    """How often each step of a context of ``length`` words occurs: context, suffix, n. Leaves out most other contexts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            context, suffix, key = np.concatenate([np.zeros((3, 0), np.uint64), *held], 1)
            # Steps of one context stay together, so that shuffle files compress well.
            own = (context & _BEGINNING) | (key >> np.uint64(24))
            _, at, n = np.unique(own, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(suffix[at].view(np.int64)), pa.array(n)], ["context", "suffix", "n"])

        for batch in batches:
            for (part,) in parts(batch.column(0)):
                own = steps(*tokens(part), length)[-1]
                held.append(np.stack([own.context, own.suffix, own.key])[:, contexts.value.may_hold(own.context)])
                size += held[-1].shape[1]
                if size > HELD:
                    yield rows()
                    held, size = [], 0
        yield rows()

    return texts.mapInArrow(count, "context bigint, suffix bigint, n bigint").groupBy("context", "suffix").agg(F.sum("n").alias("n"))


@F.arrow_udf(LongType())
def step_key(context: pa.Array, suffix: pa.Array) -> pa.Array:
    return pa.array(joined(context.to_numpy().view(np.uint64), suffix.to_numpy().view(np.uint64)).view(np.int64))


def judge(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The steps ``found`` (key, n, p, and more if their context has a state) and the states (context, occurs, rest)."""
    left = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-12))
    states = found.groupBy("context").agg(
        F.max("occurs").alias("occurs"),
        F.count("*").alias("kinds"),
        F.sum(F.col("n") * F.log(F.col("p") / F.col("below"))).alias("gain"),
        F.greatest(F.max("occurs") - F.sum("n"), F.lit(0)).alias("others"),
        (left("p") / left("below")).alias("rest"),
    )
    ratio = 2 * (F.col("gain") + F.col("others") * F.log("rest"))
    states = states.where(ratio > F.col("kinds") + SURPRISE * F.sqrt(2 * F.col("kinds"))).select("context", "occurs", "rest")
    states = materialize(states, "states")
    # Steps of contexts without a state stay, as longer contexts are made of them; they keep the suffix's probability.
    more = F.log10(F.col("p") / F.col("below") / F.col("rest"))
    judged = found.join(states.select("context", "rest"), "context", "left").select(
        "key", "n", F.when(F.col("rest").isNull(), F.col("below")).otherwise(F.col("p")).alias("p"), more.alias("more")
    )
    return materialize(judged, "judged"), states


def grow(texts: DataFrame, shorter: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The steps of contexts of ``length`` words (key, n, p) and the entries of their states (key, n, more).

    ``shorter`` holds the steps of contexts with one word less: key, n and p, their probability.
    """
    known = shorter.where(F.col("n") >= CONTEXT_LEAST)
    contexts = texts.sparkSession.sparkContext.broadcast(Filter.of(known))
    found = (
        counted_steps(texts, length, contexts)
        .where(F.col("n") >= STEP_LEAST)
        .join(known.select(F.col("key").alias("context"), F.col("n").alias("occurs")), "context")
        .join(shorter.where(F.col("n") >= STEP_LEAST).select(F.col("key").alias("suffix"), F.col("p").alias("below")), "suffix")
    )
    p = (F.col("n") + PRIOR * F.col("below")) / (F.col("occurs") + PRIOR)
    found = found.select(step_key("context", "suffix").alias("key"), "context", "n", "occurs", "below")
    # Once judged, the steps themselves are no longer needed.
    with materialized_for_now(found, "steps") as written:
        contexts.destroy()  # what needed it is written
        judged, states = judge(written.withColumn("p", p))
    rest = states.select(F.col("context").bitwiseXOR(F.lit(_STATE)).alias("key"), F.col("occurs").alias("n"), F.log10("rest").alias("more"))
    return judged.select("key", "n", "p"), judged.where("more is not null").select("key", "n", "more").unionByName(rest)


class Tree(NamedTuple):
    total: int  # training tokens
    space: int  # training tokens + distinct ones + 1
    entries: DataFrame  # key, n, base (log10 of a word's count + 1, else 0), more (log10 of what a state adds)


def learn_tree(texts: DataFrame, depth: int = DEPTH) -> Tree:
    """The tree of the training ``texts`` (one column)."""
    words = materialize(counted(texts, lambda part: tokens(part)[0]), "words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    space = size.n + size.words + 1
    entries = [words.select("key", "n", F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("more"))]
    shorter = words.select("key", "n", ((F.col("n") + 1) / F.lit(float(space))).alias("p"))
    for length in range(1, depth + 1):
        shorter, own = grow(texts, shorter, length)
        entries.append(own.select("key", "n", F.lit(0.0).alias("base"), "more"))
    return Tree(size.n, space, reduce(DataFrame.unionByName, entries))


class Frequent(NamedTuple):
    """The entries that are broadcast, ascending by key, and a filter for all others."""

    keys: np.ndarray
    starts: np.ndarray  # where the keys with each beginning of ``BUCKET_BITS`` start; hashes spread evenly over them
    base: np.ndarray
    more: np.ndarray
    filter: Filter

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of ``keys``, or -1."""
        bucket = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        place, end = self.starts[bucket], self.starts[bucket + 1]
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        while len(left := left[place[left] < end[left]]):
            same = self.keys[place[left]] == keys[left]
            found[left[same]] = place[left[same]]
            left = left[~same]
            place[left] += 1
        return found


def text_keys(hashed: np.ndarray, bounds: np.ndarray, depth: int, filter: Filter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys that may have an entry which adds to a text's score, with the places of their tokens."""

    def kept(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        maybe = np.flatnonzero(filter.may_hold(keys))
        return keys[maybe], at[maybe]

    place = np.arange(len(hashed)) - np.repeat(bounds[:-1], np.diff(bounds))
    yield kept(hashed, np.arange(len(hashed)))
    for length, own in enumerate(steps(hashed, bounds, depth), 1):
        at = np.flatnonzero(place >= length)
        states = own.context ^ np.uint64(_STATE)
        # Only contexts with a state have entries for their steps.
        known = np.flatnonzero(filter.may_hold(states))
        yield states[known], at[known]
        yield kept(own.key[known], at[known])


def rare_sums(scored: DataFrame, entries: DataFrame) -> DataFrame:
    """What the entries of each row's ``rare`` keys add up to: row, _base, _more, _known.

    There are many times more keys than entries, so the entries are hashed and the keys aren't sorted.
    """
    sums = []
    for i in range(ROUNDS):
        own = F.pmod("key", F.lit(ROUNDS)) == i
        found = scored.select("row", F.explode("rare").alias("key")).where(own).join(entries.where(own).select("key", "base", "more").hint("shuffle_hash"), "key")
        found = found.groupBy("row").agg(F.sum("base").alias("_base"), F.sum("more").alias("_more"), F.count_if(F.col("base") > 0).alias("_known"))
        sums.append(materialize(found, "rare_sums"))
    return reduce(DataFrame.unionByName, sums).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("_base", "_more", "_known")])


def score_texts(docs: DataFrame, training: Column, *, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Per document: doc_id, training, n_tokens, n_known, train_tokens, base_score (root only), score; log10 both.

    The model learns from the rows for which ``training`` holds.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    tree = learn_tree(docs.where("training").select("text"), depth)
    keys, base, more = most_frequent(tree.entries, FREQUENT, "base", "more")
    starts = np.append(np.searchsorted(keys, np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)), len(keys))
    shared = docs.sparkSession.sparkContext.broadcast(Frequent(keys, starts, base.astype(np.float32), more.astype(np.float32), Filter.of(tree.entries)))

    @F.arrow_udf("struct<n_tokens: bigint, known: bigint, base: double, more: double, rare: array<bigint>>")
    @in_parts
    def score(texts: pa.Array) -> pa.Array:
        hashed, bounds = tokens(texts)
        model, sums, rare, owners = shared.value, np.zeros((3, len(hashed))), [], []
        for keys, at in text_keys(hashed, bounds, depth, model.filter):
            place = model.find(keys)
            here = place >= 0
            sums[0, at[here]] += model.base[place[here]] > 0
            sums[1, at[here]] += model.base[place[here]]
            sums[2, at[here]] += model.more[place[here]]
            rare.append(keys[~here])
            owners.append(at[~here])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner[order], bounds), pa.int32()), pa.array(np.concatenate(rare)[order].view(np.int64))
        )
        totals = np.add.reduceat(sums, bounds[:-1], axis=1) if len(texts) else sums
        columns = [pa.array(np.diff(bounds)), pa.array(totals[0].astype(np.int64)), pa.array(totals[1]), pa.array(totals[2]), lists]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "known", "base", "more", "rare"])

    scored = docs.select("doc_id", "training", score.asNondeterministic()("text").alias("s"))
    scored = materialize(scored.select("doc_id", "training", "s.*", F.monotonically_increasing_id().alias("row")), "scores")
    shared.destroy()  # each executor has a copy on its disk
    rare = rare_sums(scored.select("row", "rare"), tree.entries)
    both = lambda c: F.col(c) + F.coalesce(f"_{c}", F.lit(0))
    root = both("base") - F.col("n_tokens") * F.lit(math.log10(tree.space))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        both("known").alias("n_known"),
        F.lit(tree.total).cast("bigint").alias("train_tokens"),
        root.alias("base_score"),
        (root + both("more")).alias("score"),
    )
