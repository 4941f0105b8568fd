"""Sampling operators with hashed, partition-independent draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.draws import uniform
from starling.operators.pool import number_pool


def _uniform_lambda(seed: int, purpose: str, *parts: Column) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(float(2**52))


def sample_distinct(keys: DataFrame, key: str, draws: int, seed: int, purpose: str = "sample") -> DataFrame:
    """Draw ``draws`` keys uniformly with replacement; return each drawn key once."""
    numbered, size = number_pool(keys, key)
    if size == 0:
        return keys.select(key).limit(0)
    spark = keys.sparkSession
    picks = spark.range(draws).select(
        (F.floor(uniform(seed, purpose, "id") * F.lit(size)) + 1).cast("bigint").alias("_pool_index")
    ).distinct()
    return picks.join(numbered, "_pool_index").select(key)


def floyd_indices(k: int, n: int, seed: int, purpose: str, *row_keys: Column) -> Column:
    """k distinct indices from 1..n, a uniformly random subset (Floyd's algorithm).

    Runs as one JVM-side ``aggregate`` over k steps: step j (from n-k+1 to n)
    draws t uniformly from 1..j and adds t, or j when t was already taken.
    """
    if k <= 0 or n <= 0:
        return F.array().cast("array<bigint>")
    steps = F.sequence(F.lit(n - k + 1).cast("bigint"), F.lit(n).cast("bigint"))

    def step(acc, j):
        t = (F.floor(_uniform_lambda(seed, purpose, *row_keys, j) * j) + 1).cast("bigint")
        return F.array_append(acc, F.when(F.array_contains(acc, t), j).otherwise(t))

    return F.aggregate(steps, F.array().cast("array<bigint>"), step)


def sample_per_key(
    rows: DataFrame, row_key: str, pool: DataFrame, pool_key: str, k: int, seed: int, purpose: str = "per_key"
) -> DataFrame:
    """For each row, ``min(k, p)`` distinct pool keys drawn uniformly without replacement.

    No row-by-pool product is formed: each row draws its k indices, which are
    exploded and joined to the numbered pool.
    """
    numbered, size = number_pool(pool, pool_key)
    take = min(k, size)
    picks = rows.select(
        F.col(row_key), F.explode(floyd_indices(take, size, seed, purpose, F.col(row_key))).alias("_pool_index")
    )
    return picks.join(numbered, "_pool_index").select(row_key, pool_key)
