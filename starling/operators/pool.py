"""Uniform draws from a pool of rows, reproducible under any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.draws import uniform
from starling.operators.ids import assign_dense_ids

def number_pool(pool: DataFrame, key: str, index_col: str = "_pool_index") -> tuple[DataFrame, int]:
    """Distinct pool keys numbered 1..p in key order, with p. The planner decides how to join them."""
    keys = pool.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = assign_dense_ids(keys, [key], index_col, name="pool")
    return numbered, numbered.count()


def assign_from_numbered(
    rows: DataFrame, numbered: DataFrame, size: int, pool_key: str, out_col: str, seed: int, purpose: str, row_keys: list[str]
) -> DataFrame:
    """Attach one key of an already numbered pool (see ``number_pool``) to each row."""
    if size == 0:
        return rows.withColumn(out_col, F.lit(None).cast("bigint"))
    pick = (F.floor(uniform(seed, purpose, *row_keys) * F.lit(size)) + 1).cast("bigint")
    chosen = numbered.select(F.col("_pool_index"), F.col(pool_key).alias(out_col))
    return rows.withColumn("_pick", pick).join(chosen, F.col("_pick") == F.col("_pool_index"), "left").drop(
        "_pick", "_pool_index"
    )


def assign_from_pool(
    rows: DataFrame,
    pool: DataFrame,
    pool_key: str,
    out_col: str,
    seed: int,
    purpose: str,
    row_keys: list[str],
) -> DataFrame:
    """Attach to each row one pool key drawn uniformly and independently.

    The draw for a row is hashed from ``seed``, ``purpose`` and ``row_keys``;
    an empty pool gives null.
    """
    numbered, size = number_pool(pool, pool_key)
    return assign_from_numbered(rows, numbered, size, pool_key, out_col, seed, purpose, row_keys)
