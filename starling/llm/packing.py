"""Pack token sequences of documents into training sequences with as little waste as possible.

Each document becomes token ids with an end mark; one longer than a sequence is cut into full
pieces, its first piece taking the remainder. What matters for packing is only how many pieces
of each length there are: a table of at most ``capacity`` numbers. Over it the driver solves
the configuration linear program, whose columns are all ways to fill one sequence:

1. Each length has a price. Knapsack dynamic programming finds the dearest fills, and every length
   gets the dearest one that holds it, for its share of the pieces.
2. Multiplicative weights lower the price of lengths that get used more than they occur and
   raise the others', until the fills use all lengths as they occur. The mean prices are kept.
3. Rounding: the longest piece left gets the dearest fill that the pieces left allow, as often
   as they last. So the program's prices place every piece.

The plan says which pieces of each length, counted from 0, go where. Pieces are numbered within
their length on the executors, so the placing is a join-free lookup, whatever the corpus size.

Null and empty texts are one end mark. Columns besides id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tokens import RANKS, SPECIAL, encode, vocabulary_file
from starling.operators.rows import materialize

CAPACITY = 1024
END = 2
ROUNDS = 150
RATE = 0.1


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``length`` tokens; only the first may be short."""
    first = length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def pieces(docs: DataFrame, doc_id: str, text: str, capacity: int, end: int, ranks_file: str | None) -> DataFrame:
    """Each piece with its number among those of its length in its partition (``part``, ``place``)."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary_file(ranks_file, RANKS)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            owners, rows = [], []
            for i, value in enumerate(batch.column("text")):
                ids = np.append(encode(value.as_py() or "", ranks, tuple(SPECIAL)), end).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    owners.append(i)
                    rows.append((k, start, length, crc32(ids[start : start + length].tobytes()), part, seen[length]))
                    seen[length] += 1
            if rows:
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.mapInArrow(tokenize, f"doc_id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint, part bigint, place bigint")


def dearest_fills(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room, the highest total price of a fill and the first length of that fill (0: leave it empty).

    Take a length, subtract it from the room and look again: that is the whole fill. On ties it is the longest.
    """
    lengths = np.flatnonzero(price > 0)
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]) if len(lengths) else capacity + 1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        total = price[fits] + value[room - fits]
        k = len(total) - 1 - int(total[::-1].argmax())
        value[room], choice[room] = total[k], fits[k]
    return value, choice


def learn_prices(counts: np.ndarray, capacity: int, rounds: int = ROUNDS, rate: float = RATE) -> np.ndarray:
    """What a piece of each length is worth, as a part of a sequence."""
    some, sizes = np.flatnonzero(counts), np.arange(capacity + 1)
    share = counts / max(1, counts.sum())
    weight, mean = (counts > 0).astype(float), np.zeros(capacity + 1)
    for k in range(rounds if len(some) else 0):
        value, choice = dearest_fills(sizes * weight, capacity)
        used = share.copy()
        for length in some.tolist():
            room = capacity - length
            while choice[room]:
                used[choice[room]] += share[length]
                room -= choice[room]
        surplus = np.log(np.maximum(used[some] / used.sum() / share[some], 1e-3))
        weight[some] *= np.exp(-rate / np.sqrt(k + 1) * np.clip(surplus, -2, 2))
        weight *= capacity / value[capacity]
        mean += weight
    return sizes * mean / capacity / max(1, rounds)


def dearest_left(first: int, price: np.ndarray, value: np.ndarray, left: np.ndarray, capacity: int) -> list[int]:
    """The dearest fill that begins with ``first`` and takes no more pieces of a length than are left."""
    fill, room = [first], capacity - first
    while room:
        fits = np.flatnonzero(left[: room + 1])
        total = price[fits] + value[room - fits]
        for length in set(fill):  # those that this fill has used up
            if length <= room and left[length] <= fill.count(length):
                total[fits == length] = -1
        if not len(total) or total.max() < 0:
            break
        fill.append(int(fits[len(total) - 1 - int(total[::-1].argmax())]))
        room -= fill[-1]
    return fill


def plan_fills(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[np.ndarray, int]]:
    """Fills and how often each is used, together taking ``counts[l]`` pieces of each length ``l``."""
    left, fills = counts.astype(np.int64).copy(), []
    price = learn_prices(np.append(left[:capacity], 0), capacity)
    value = None
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        fill = dearest_left(longest, price, value, left, capacity) if value is not None else []
        if not fill or price[fill[1:]].sum() < value[capacity - longest] - 1e-9:  # prices of lengths that have run out
            value, _ = dearest_fills(np.where(left > 0, price, 0), capacity)
            fill = dearest_left(longest, price, value, left, capacity)
        lengths, each = np.unique(fill, return_counts=True)
        times = int((left[lengths] // each).min())
        left[lengths] -= times * each
        fills.append((np.array(fill), times))
    return fills


class Places(NamedTuple):
    """Runs of pieces of one length that share a fill; ``key`` is length * 2**44 + number of the first."""

    key: np.ndarray
    sequence: np.ndarray  # of the first piece; the next piece is in the next sequence
    offset: np.ndarray

    @staticmethod
    def of(fills: list[tuple[np.ndarray, int]]) -> Places:
        used: dict[int, int] = {}
        rows, sequence = [], 0
        for fill, times in fills:
            offset = 0
            for length in fill.tolist():
                rows.append(((length << 44) + used.get(length, 0), sequence, offset))
                used[length] = used.get(length, 0) + times
                offset += length
            sequence += times
        return Places(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack_documents(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end: int = END,
    ranks_file: str | None = None,
) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``ranks_file`` is the vocabulary, ``RANKS`` in the folder ``TOKENIZER_DIR`` by default.
    """
    cut_up = materialize(pieces(docs, doc_id, text, capacity, end, ranks_file), "pieces")
    by_part = cut_up.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = docs.sparkSession.sparkContext.broadcast(Places.of(plan_fills(counts, capacity)))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        key = (length.to_numpy() << 44) + number.to_numpy()
        run = np.searchsorted(places.value.key, key, "right") - 1
        sequence = places.value.sequence[run] + key - places.value.key[run]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(places.value.offset[run])], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (
        cut_up.join(firsts, ["length", "part"])
        .withColumn("at", place("length", F.col("before") + F.col("place")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
    )
