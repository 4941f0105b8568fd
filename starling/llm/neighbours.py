"""Find each query vector's nearest neighbours by inner product, scanning dimensions adaptively.

Vectors are dealt into lists around centres learned from a sample; a query visits the lists
whose centres are nearest, as many as the sample needs for ``RECALL``. Inside a list all vectors are rotated at random, so that any first
few dimensions estimate a whole distance. Candidates are compared in blocks of dimensions, and
one is given up as soon as its partial distance is too large for it to be among the nearest
still, by a hypothesis test whose error ``CAUTION`` sets. What is left gets its exact score.

A further dimension makes all vectors equally long, which turns the largest inner product into
the smallest distance.

- Equal vectors are searched once. Of each group the ``k + 1`` smallest ids can be among a
  query's nearest ones, and only they are carried along.
- Large lists are cut into blocks of vectors and of queries, so that a task's work is bounded.
- Every vector is in the index; only the centres come from a sample of ``SAMPLE`` vectors.

Vectors that are null, zero, of another length than most, or hold a null, NaN or infinity take
no part, neither as queries nor as candidates. Ties go to the smaller id. Ids must be unique.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.rows import materialize

SAMPLE = 20_000
MOST_LISTS = 1_000
#: Share of the sample's true neighbours that must lie in the lists which a query visits.
RECALL = 0.97
CAUTION = 2.1
DIMENSIONS_AT_ONCE = 16
BLOCK = 20_000
QUERY_BLOCK = 2_000
#: More than asked for, as the scan works in single precision.
SPARE = 8


class Index(NamedTuple):
    """Longest vector's length, rotation, rotated centres, and how many lists a query visits."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int = 1

    def vectors(self, x: np.ndarray) -> np.ndarray:
        """Rotated, after a dimension was added that makes all equally long."""
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1, keepdims=True), 0))
        return (np.hstack([x, rest]) @ self.rotation).astype(np.float32)

    def queries(self, x: np.ndarray) -> np.ndarray:
        """Rotated and scaled to the same length; that does not change the order of their neighbours."""
        x = x * (self.longest / np.linalg.norm(x, axis=1, keepdims=True))
        return (np.hstack([x, np.zeros((len(x), 1))]) @ self.rotation).astype(np.float32)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of one to all rows of the other."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def needed_probes(index: Index, sample: np.ndarray, k: int, recall: float, tests: int = 300) -> int:
    """Lists to visit until they hold ``recall`` of the true neighbours of the sample's first vectors."""
    queries, x = index.queries(sample[:tests]), index.vectors(sample)
    own = distances(x, index.centres).argmin(1)
    place = distances(queries, index.centres).argsort(1).argsort(1)  # how soon each list is visited
    nearest = distances(queries, x)
    nearest[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    nearest = np.argpartition(nearest, min(k, len(x) - 1), axis=1)[:, :k]
    return int(np.quantile(np.take_along_axis(place, own[nearest], 1), recall)) + 1


def fit_index(sample: np.ndarray, longest: float, lists: int, k: int, recall: float = RECALL, seed: int = 7, rounds: int = 12) -> Index:
    """Centres by k-means over the sample, and the number of lists to visit."""
    random = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    index = Index(longest, np.linalg.qr(random.normal(size=(size, size)))[0], np.zeros((0, size), np.float32))
    x = index.vectors(sample)
    centres = x[random.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        own = distances(x, centres).argmin(1)
        counts = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(counts)
        centres[filled] = np.add.reduceat(x[order], (np.cumsum(counts) - counts)[filled]) / counts[filled, None]
    index = index._replace(centres=centres)
    return index._replace(probes=needed_probes(index, sample, k, recall))


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, caution: float = CAUTION, tile: int = 4096) -> list[np.ndarray]:
    """For each query the rows of about the ``k`` nearest vectors, by partial distances."""
    size = vectors.shape[1]
    found = [(np.zeros(0, np.float32), np.zeros(0, np.int64)) for _ in queries]
    worst = np.full(len(queries), np.inf, np.float32)
    for at in range(0, len(vectors), tile):
        part = vectors[at : at + tile]
        q, v, far = None, None, None
        for first in range(0, size, DIMENSIONS_AT_ONCE):
            last = min(first + DIMENSIONS_AT_ONCE, size)
            if far is None:
                grid = distances(queries[:, :last], part[:, :last])
            else:
                far = far + ((queries[q, first:last] - part[v, first:last]) ** 2).sum(1)
            limit = worst * (last / size * (1 + caution / np.sqrt(last)) ** 2 if last < size else 1)
            if far is None:
                q, v = np.nonzero(grid <= limit[:, None])
                far = grid[q, v]
            else:
                kept = far <= limit[q]
                q, v, far = q[kept], v[kept], far[kept]
        bounds = np.searchsorted(q, np.arange(len(queries) + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(bounds[i], bounds[i + 1])
            d, rows = np.concatenate([found[i][0], far[own]]), np.concatenate([found[i][1], v[own] + at])
            if len(d) > k:
                nearest = np.argpartition(d, k - 1)[:k]
                d, rows = d[nearest], rows[nearest]
                worst[i] = d.max()
            found[i] = d, rows
    return [rows for _, rows in found]


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Ids and vectors that can be searched."""
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual.n if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, *, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 20, recall: float = RECALL
) -> DataFrame:
    """For each row that ``queries`` holds for: query_id, rank (from 1), vec_id, score of its ``k`` nearest others."""
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, embedding)
    asked = usable(vectors.where(queries), vec_id, embedding)
    by_vector = Window.partitionBy("v").orderBy("id")
    distinct = materialize(
        rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("own", F.col("ids")[0]),
        "vectors",
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    total = distinct.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    if not total.n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = np.array([r.v for r in distinct.select("v", "own").orderBy(F.xxhash64("own"), "own").limit(SAMPLE).collect()])
    index = spark.sparkContext.broadcast(fit_index(sample, total.longest, int(min(MOST_LISTS, max(1, total.n**0.5))), k, recall))

    @F.arrow_udf("int")
    def own_list(v: pa.Array) -> pa.Array:
        return pa.array(distances(index.value.vectors(matrix(v)), index.value.centres).argmin(1), pa.int32())

    listed = materialize(distinct.withColumn("list", own_list("v")), "lists")
    sizes = np.zeros(len(index.value.centres), np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row.list] = row["count"]

    @F.arrow_udf("array<int>")
    def near_lists(v: pa.Array) -> pa.Array:
        order = distances(index.value.queries(matrix(v)), index.value.centres).argsort(1)
        # as many lists as asked for, or more if those hold too few vectors
        enough = np.maximum((np.cumsum(sizes[order], 1) <= k).sum(1) + 1, index.value.probes)
        return pa.array([o[:n] for o, n in zip(order.astype(np.int32), enough)], pa.list_(pa.int32()))

    # Queries with equal vectors are one search.
    searches = asked.join(distinct.select("v", "own"), "v").select("id", "own")
    searched = materialize(
        distinct.join(searches.select("own").distinct(), "own").select("own", "v", F.explode(near_lists("v")).alias("list")), "searches"
    )
    per_list = (
        listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        .join(searched.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "list")
    )
    dealt = lambda df: df.join(F.broadcast(per_list), "list")  # a row for each list, of which there are MOST_LISTS at most
    block = lambda n: F.pmod(F.xxhash64("own"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = dealt(searched).select("list", block("query_blocks").alias("a"), every("blocks").alias("b"), "own", "v")
    right = dealt(listed).select("list", every("query_blocks").alias("a"), block("blocks").alias("b"), "own", "v", "ids")

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "ids": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            q, v, own = matrix(queries["v"]), matrix(vectors["v"]), vectors["own"].to_numpy()
            names, ids = queries["own"].to_pylist(), vectors["ids"].combine_chunks()
            taken = []
            for i, near in enumerate(scan(index.value.queries(q), index.value.vectors(v), k + 1 + SPARE)):
                score = v[near] @ q[i]
                best = np.lexsort((own[near], -score))[: k + 1]
                taken.append(near[best])
                out["query"] += [names[i]] * len(best)
                out["score"] += score[best].tolist()
            out["ids"] = ids.take(pa.array(np.concatenate(taken)))
        return pa.table(out, pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    key = ["list", "a", "b"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query bigint, ids array<bigint>, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    nearest = found.select("query", "score", F.explode("ids").alias("vec_id"))
    nearest = nearest.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1).drop("n")
    others = searches.join(nearest, searches.own == nearest.query).where("id != vec_id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
