"""Find benchmark passages in training documents.

The benchmark's word n-grams are hashed and broadcast; every window of every document is
looked up in them, and each hit is compared word by word with the n-gram it stands for.

The broadcast is bounded: a benchmark is taken in blocks of at most ``BLOCK_CHARS``
characters, each of which makes one pass over the documents. The usual benchmark is one
block and needs no shuffle; with more, the passes' hits are put together by a key that each
row gets first, so ids may repeat or be null.

Null and empty texts have no words, no hits and count as clean. Repeated items, and items
that share passages, are each reported. Columns besides the named ones are ignored.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.words import ALPHANUMERIC, in_parts, split_words, windows
from starling.operators.rows import materialize

WINDOW = 13
#: A block's n-grams take about 160 bytes a character on the driver and 16 in each worker.
BLOCK_CHARS = 2_000_000
#: A document is contaminated if at least one in so many of its words is a benchmark word.
ONE_IN = 20
HITS = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


class Ngrams(NamedTuple):
    """The distinct n-grams of one length, by ascending hash."""

    size: int
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[str]]
    filter: np.ndarray  # whether any hash ends in these bits

    @staticmethod
    def of(size: int, found: dict[int, tuple[bytes, set[str]]]) -> Ngrams:
        hashes = np.array(sorted(found), np.uint64)
        bits = np.zeros(1 << 20, bool)
        bits[hashes & np.uint64(len(bits) - 1)] = True
        return Ngrams(size, hashes, [found[h][0] for h in hashes.tolist()], [sorted(found[h][1]) for h in hashes.tolist()], bits)


def benchmark_ngrams(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[Ngrams]:
    """All n-grams of ``window`` words; an item of fewer words is one n-gram of its own length."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    by_size: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
    hashed = {size: windows(words, size)[0] for size in {min(int(n), window) for n in words.counts if n}}
    for i, (item, _) in enumerate(items):
        first, last = int(words.bounds[i]), int(words.bounds[i + 1])
        size = min(last - first, window)
        for at in range(first, last - size + 1 if size else first):
            found = by_size.setdefault(size, {}).setdefault(int(hashed[size][at]), (words.text(at, at + size), set()))
            if item is not None:
                found[1].add(item)
    return [Ngrams.of(size, found) for size, found in sorted(by_size.items())]


def _hits(texts: pa.Array, ngrams: list[Ngrams]) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    owners = np.repeat(np.arange(len(texts)), words.counts)
    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    for g in ngrams:
        hashes, whole = windows(words, g.size)
        maybe = np.flatnonzero(whole & g.filter[hashes & np.uint64(len(g.filter) - 1)])
        place = np.minimum(np.searchsorted(g.hashes, hashes[maybe]), len(g.hashes) - 1)
        same = g.hashes[place] == hashes[maybe]
        for at, k in zip(maybe[same].tolist(), place[same].tolist()):
            if words.text(at, at + g.size) == g.words[k]:
                text = int(owners[at])
                first = at - int(words.bounds[text])
                spans.setdefault(text, []).append((first, first + g.size))
                items.setdefault(text, set()).update(g.items[k])
    return pa.array(
        [
            {"n_words": n, "spans": merged(spans.get(i, [])), "items": sorted(items.get(i, ()))}
            for i, n in enumerate(words.counts.tolist())
        ],
        pa.struct(
            [
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                ("items", pa.list_(pa.string())),
            ]
        ),
    )


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans (end excluded) without overlaps, in order."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> list[DataFrame]:
    """The benchmark's items, dealt into blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    return [items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b) for b in range(blocks)]


def find_passages(docs: DataFrame, block: DataFrame, text: str = "text", window: int = WINDOW, name: str = "hits") -> DataFrame:
    """``docs`` with a column ``name``: words, hit word spans and hit items of each text.

    ``block`` (item, text) is read to the driver; see ``benchmark_blocks`` for its bound.
    """
    ngrams = docs.sparkSession.sparkContext.broadcast(benchmark_ngrams([tuple(r) for r in block.collect()], window))

    @F.arrow_udf(HITS)
    @in_parts
    def look_up(texts: pa.Array) -> pa.Array:
        return _hits(texts, ngrams.value)

    return docs.withColumn(name, look_up.asNondeterministic()(F.col(text)))


def _judged(found: DataFrame, one_in: int) -> DataFrame:
    hit = F.aggregate("hits.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("hits.n_words"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    one_in: int = ONE_IN,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Per document: id, n_words, n_hit, spans (words, end excluded), items, contaminated."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = benchmark_blocks(benchmark, item_id, text, block_chars)
    if len(blocks) == 1:
        found = find_passages(docs, blocks[0], window=window)
    else:
        docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "keyed")
        passes = [find_passages(docs, block, window=window).select("row", "doc_id", "hits") for block in blocks]

        @F.arrow_udf("array<struct<first: bigint, last: bigint>>")
        def merge(spans: pa.Array) -> pa.Array:
            return pa.array([merged([(s["first"], s["last"]) for s in x]) for x in spans.to_pylist()], spans.type)

        found = reduce(DataFrame.unionByName, passes).groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.max("hits.n_words").alias("n_words"),
            F.flatten(F.collect_list("hits.spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("hits.items"))).alias("items"),
        ).select("doc_id", F.struct("n_words", merge("spans").alias("spans"), "items").alias("hits"))
    return _judged(found, one_in).select("doc_id", "hits.n_words", "n_hit", "hits.spans", "hits.items", "contaminated")


def without_passages(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the words of ``spans`` cut out of their text, all else left as it stands."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        out = []
        for i, these in enumerate(found.to_pylist()):
            at, first, parts = int(words.offsets[i]), int(words.bounds[i]), []
            for s in these or []:
                parts.append(words.data[at : words.starts[first + s["first"]]].tobytes())
                at = int(words.ends[first + s["last"] - 1])
            parts.append(words.data[at : words.offsets[i + 1]].tobytes())
            out.append(b"".join(parts).decode() if texts[i].is_valid else None)
        return pa.array(out, pa.string())

    return docs.withColumn(text, cut(F.col(text), F.col(spans)))
