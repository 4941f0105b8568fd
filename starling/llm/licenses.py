"""Find licence names and notices in documents by diagonal voting.

Every pair of neighbouring words of every document is hashed and joined to the places where
the pair stands in the templates. A document place minus a template place is the diagonal on
which the two texts line up. Pairs on one diagonal are votes for a match that starts there.

- A phrase is found where its diagonal has all of its pairs: its words stand consecutively.
- A notice may be changed or cut a little: votes on diagonals up to ``DRIFT`` apart are put
  together. With enough of them the span is compared with the notice: the match holds if pairs
  that follow one another in both texts cover enough of the notice. Repeated words count once.
  Short notices must have all of theirs.

Only the templates are broadcast; they are constants of this module or arguments. Null and
empty texts have no words and no labels. A document is an id with a text: rows that repeat
both are reported once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.words import ALPHANUMERIC, in_parts, split_words, windows

#: Names that count wherever they stand, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Names with their version or kind, and passages that no other common licence has, with their labels.
NOTICES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license v2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license v3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license version 2 0": "apache-2.0",
    "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "may be used to endorse or promote products derived from this software without specific prior written permission": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "mozilla public license version 2 0": "mpl",
    "made available under the terms of the eclipse public license": "epl",
    "eclipse public license version 2 0": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "boost software license version 1 0": "bsl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
}
#: Notices with fewer word pairs than this must be found whole, as versions differ in one word.
SHORT = 8
#: Words that may have been added or lost between two parts of one notice.
DRIFT = 3
#: Share of a longer notice's word pairs that must be found.
LEAST_COVER = 0.75
#: Joins every document to one row that stands for no template, so that none is lost.
_MARK = 0


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word pairs end to end, the first one of each text, and each text's words."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, whole = windows(words, 2)
    kept = np.concatenate([[0], np.cumsum(whole)])
    return hashes[whole].view(np.int64), kept[words.bounds], words.counts


def template_places(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word pair of each template: pair, template, label, exact, place, pairs."""
    rows = [(_MARK, -1, None, False, 0, 0)]
    for k, (text, label, exact) in enumerate([(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()]):
        pairs = word_pairs(pa.array([text]))[0].tolist()
        if not pairs:
            raise ValueError(f"a template needs two words at least: {text!r}")
        rows += [(pair, k, label, exact, place, len(pairs)) for place, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair bigint, template int, label string, exact boolean, place int, pairs int")


def longest_match(diagonals: list[dict], pairs: int, drift: int) -> int:
    """Most places of a template of ``pairs`` pairs that a document has in the same order.

    ``diagonals`` have ``first`` and the ``places`` found there. From one place to the next the
    diagonal may change by ``drift``.
    """
    start = min(d["first"] for d in diagonals)
    width = max(d["first"] for d in diagonals) - start + 1
    found = np.zeros((pairs, width), bool)
    for d in diagonals:
        found[d["places"], d["first"] - start] = True
    # best[p, drift + d]: the longest match that ends on diagonal d before place p
    best = np.zeros((pairs + 1, width + 2 * drift), np.int32)
    for p in range(pairs):
        # on a later diagonal a place must lie further back to come first in the document as well
        before = np.max([best[max(p - max(j, 0), 0), drift + j : drift + j + width] for j in range(-drift, drift + 1)], axis=0)
        best[p + 1] = best[p]
        own = best[p + 1, drift : drift + width]
        np.maximum(own, np.where(found[p], before + 1, 0), out=own)
    return int(best[-1].max())


def _labels(kept: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")


def license_matches(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    drift: int = DRIFT,
    least_cover: float = LEAST_COVER,
) -> DataFrame:
    """Matches: doc_id, text_hash, n_words, label, exact, first (word), places, cover; label is null in one row of each document."""

    @F.arrow_udf("struct<n_words: bigint, pairs: array<bigint>>")
    @in_parts
    def hashed(texts: pa.Array) -> pa.Array:
        pairs, bounds, counts = word_pairs(texts)
        # each text's list ends with the mark
        pairs = np.insert(pairs, bounds[1:], _MARK)
        ends = bounds + np.arange(len(bounds))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], ["n_words", "pairs"])

    @F.arrow_udf("int")
    def in_order(diagonals: pa.Array, pairs: pa.Array) -> pa.Array:
        return pa.array([d and longest_match(d, n, drift) for d, n in zip(diagonals.to_pylist(), pairs.to_pylist())], pa.int32())

    rows = (
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), hashed.asNondeterministic()(F.col(text)).alias("h"))
        .select("doc_id", "text_hash", "h.n_words", F.posexplode("h.pairs").alias("at", "pair"))
    )
    templates = F.broadcast(template_places(docs.sparkSession, phrases, notices))
    document = ["doc_id", "text_hash", "n_words"]
    diagonal = F.when(F.col("template") >= 0, F.col("at") - F.col("place")).otherwise(0)
    votes = (
        rows.join(templates, "pair")
        .groupBy(*document, "template", "label", "exact", "pairs", diagonal.alias("first"))
        .agg(F.collect_set("place").alias("places"))
    )
    # Neighbouring diagonals of a notice are one match; those of a phrase stay apart.
    along = Window.partitionBy(*document, "template").orderBy("first")
    apart = F.coalesce(F.col("exact") | (F.col("first") - F.lag("first").over(along) > drift), F.lit(True))
    runs = votes.withColumn("run", F.sum(F.when(apart, 1).otherwise(0)).over(along))
    needed = F.when(F.col("template") < 0, 0.0).when(F.col("exact") | (F.col("pairs") < SHORT), 1.0).otherwise(least_cover)
    notice = ~F.col("exact") & (F.col("template") >= 0)
    cover = F.when(F.col("pairs") > 0, F.coalesce("ordered", "votes") / F.col("pairs")).otherwise(0.0)
    return (
        runs.groupBy(*document, "template", "label", "exact", "pairs", "run")
        .agg(F.min("first").alias("first"), F.sum(F.size("places")).alias("votes"), F.collect_list(F.when(notice, F.struct("first", "places"))).alias("diagonals"))
        .where(F.col("votes") >= needed * F.col("pairs"))
        .withColumn("ordered", in_order(F.when(notice, F.col("diagonals")), "pairs"))
        .withColumn("cover", cover)
        .where(F.col("cover") >= needed)
        .select(*document, "label", "exact", F.greatest("first", F.lit(0)).alias("first"), "cover")
    )


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, n_words, n_base (phrase places), first_word, last_word, base_labels, labels, score.

    ``score`` is the best cover of any template, 0 without a match. Options: see ``license_matches``.
    """
    phrase = F.col("exact") & F.col("label").isNotNull()
    return (
        license_matches(docs, **options)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("first"))).cast("bigint").alias("first_word"),
            F.max(F.when(phrase, F.col("first"))).cast("bigint").alias("last_word"),
            _labels(phrase).alias("base_labels"),
            _labels(F.lit(True)).alias("labels"),
            F.max("cover").alias("score"),
        )
        .drop("text_hash")
    )
