"""Group the spelling variants of words that a corpus uses, by pivotal grams.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Comparing all words with all others is out of the question, so pairs are found by pairs of
letters (bigrams) that an edit leaves alone:

- Bigrams are ranked by how many words have them. A word's prefix is its three rarest ones. Two of
  them that don't overlap are its pivots; dynamic programming picks the rarest such two.
- One edit can't touch both pivots. So of two near words, the one whose prefix ends with the more
  frequent bigram has a pivot of the other in its prefix.
- The pivot stands as far from the start of both words (if the edit comes after it) or as far from
  their ends (if before). All text on that side of it is equal, and so is one half of the rest.
  Only words that agree in all this are compared letter by letter.

A word's form is its near word with most occurrences, if it occurs ``often`` times as often as the
word itself. Forms of forms lead to the word's root.

Tables here grow with the words, and their compressed files tell little of their size in memory. So
they are joined by sorting, never by sending one of them to every task through the driver's memory.

Null and empty texts have no words. Rows that repeat an id count as often as they stand there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.rows import materialize

#: Runs of letters up to U+00FF.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_COUNT = 2
OFTEN = 10
#: Characters of a gram, and rarest grams that hold two without overlap.
GRAM, PREFIX = 2, 3


def small_letters(word: Column) -> Column:
    """``word`` with A-Z in lower case; few words need the slow way."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, CAPITALS, SMALL))


def count_words(runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words that are long and frequent enough: word, n. Takes a row for each occurrence, column ``word``."""
    long_enough = runs.where(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def find_pivots(word: str, ranks: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of the word's pivots and of its prefix (with all grams that tie with its last one)."""
    rank = [ranks[word[i : i + GRAM]] for i in range(len(word) - GRAM + 1)]
    last = sorted(rank)[PREFIX - 1]
    prefix = [i for i, r in enumerate(rank) if r <= last]
    # rarest[i]: the rarest gram among the first i of the prefix; best: the rarest two so far
    best, rarest, ended = None, [None], 0
    for k, i in enumerate(prefix):
        while prefix[ended] + GRAM <= i:
            ended += 1
        before = rarest[ended]
        if before is not None and (best is None or before[0] + rank[i] < best[0]):
            best = before[0] + rank[i], [before[1], i]
        rarest.append(min(filter(None, (rarest[k], (rank[i], i)))))
    return best[1], prefix


def unchanged_parts(word: str, at: int) -> Iterator[str]:
    """What near words have in common if the gram at ``at`` isn't changed, written as text.

    The shorter word's length fixes where the rest beside the gram is halved, so a word gives its
    parts once as the shorter (or equally long) one and once as the longer one.
    """
    end, length = at + GRAM, len(word)
    for short in (length, length - 1):
        if (rest := short - end) >= 0:  # the edit comes after the gram
            half = rest // 2
            yield f"{short}>{at}>{word[: end + half]}>"
            if rest:
                yield f"{short}>{at}>{word[:end]}>{word[length - rest + half :]}"
        if (rest := short - length + at) >= 0:  # the edit comes before it
            half = rest // 2
            yield f"{short}<{length - at}<{word[at - half :]}<"
            if rest:
                yield f"{short}<{length - at}<{word[at:]}<{word[: rest - half]}"


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words with one edit between them, each in both orders: word, near. Takes ``word``, each once.

    Words need as many characters as the prefix has without overlaps, six.
    """
    grams = words.select(F.explode(F.expr(f"transform(sequence(1, length(word) - {GRAM - 1}), i -> substring(word, i, {GRAM}))")).alias("gram"))
    # of letters up to U+00FF there are at most 90 squared
    counts = sorted((r["count"], r.gram) for r in grams.groupBy("gram").count().collect())
    ranks = words.sparkSession.sparkContext.broadcast({gram: rank for rank, (_, gram) in enumerate(counts)})

    @F.arrow_udf("struct<pivots: array<string>, prefix: array<string>>")
    def parts(batch: pa.Array) -> pa.Array:
        rows = []
        for word in batch.to_pylist():
            rows.append([sorted({part for at in places for part in unchanged_parts(word, at)}) for places in find_pivots(word, ranks.value)])
        texts = pa.list_(pa.string())
        return pa.StructArray.from_arrays([pa.array(column, texts) for column in zip(*rows)] if rows else [pa.array([], texts)] * 2, ["pivots", "prefix"])

    found = words.select("word", parts.asNondeterministic()("word").alias("parts"))
    keyed = lambda side, name: found.select(F.explode(F.transform(f"parts.{side}", lambda part: F.xxhash64(part))).alias("part"), F.col("word").alias(name))
    pairs = keyed("pivots", "a").join(keyed("prefix", "b").hint("merge"), "part").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select(F.col("pair.a").alias("word"), F.col("pair.b").alias("near")).distinct()


def find_roots(forms: DataFrame, most: int) -> DataFrame:
    """Where the forms of each word lead to: word, root. Takes word and form; ``most`` is the longest way.

    Each join doubles the way that is covered.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, most - 1).bit_length()):
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onwards.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_variants(words: DataFrame, often: int = OFTEN) -> DataFrame:
    """Per word: word, form, root, n, n_near, form_n. Takes word and n, each word once."""
    words = materialize(words.select("word", "n"), "words")
    pairs = near_pairs(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    known = F.col("form_n") >= often * F.col("n")
    found = words.join(best.hint("merge"), "word", "left").select(
        "word",
        F.when(known, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(known, F.col("form_n")).alias("form_n"),
    )
    found = materialize(found, "forms")
    forms = found.where("form is not null").select("word", "form")
    steps, n = 0, words.agg(F.max("n")).first()[0] or 0
    while n >= often > 1:  # each form occurs ``often`` times as often as the one before
        steps, n = steps + 1, n // often
    roots = find_roots(forms, steps)
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
