"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest, so it is built from DataFrame pieces:

1. A pool of at most ``trees * max_samples`` rows is taken in hashed order
   (a top-k, no full sort). Tree ``t`` uses the ``m`` pool positions starting
   at ``t * m`` (wrapping), so each tree sees ``m = min(max_samples, n)``
   distinct rows and, with a full pool, the subsamples are disjoint.
2. Each tree is grown in its own group with ``applyInPandas``: at every node
   a random non-constant feature and a uniform split point, up to depth
   ``ceil(log2 m)``. The generator is seeded from the seed and tree id and the
   rows are sorted by key, so the forest does not depend on row order.
3. The trees (at most ``2^(depth+1) - 1`` nodes each) are broadcast and every
   row is scored by a vectorised NumPy ``pandas_udf``:
   ``score = 2^(-mean path length / c(m))``.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starling.functions.draws import uniform

# The tree-growing and scoring code runs in Python workers; ship it by value so
# executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_SCHEMA = "tree_id int, feature array<int>, threshold array<double>, left array<int>, right array<int>, size array<int>"
EULER_GAMMA = 0.5772156649015329


def average_path(n):
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _grow_tree(pdf: pd.DataFrame, features: list[str], key: str, seed: int, max_depth: int) -> pd.DataFrame:
    pdf = pdf.sort_values(key, kind="mergesort")
    tree_id = int(pdf["tree_id"].iloc[0])
    rng = np.random.default_rng([seed, tree_id])
    x = pdf[features].to_numpy(dtype=float)
    feature, threshold, left, right, size = [], [], [], [], []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node = len(feature)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(candidates[rng.integers(len(candidates))])
        t = float(rng.uniform(lo[f], hi[f]))
        if t <= lo[f]:
            t = float(np.nextafter(lo[f], hi[f]))
        feature[node], threshold[node] = f, t
        go_left = sub[:, f] < t
        stack.append((idx[~go_left], depth + 1, node, True))
        stack.append((idx[go_left], depth + 1, node, False))
    return pd.DataFrame(
        {"tree_id": [tree_id], "feature": [feature], "threshold": [threshold], "left": [left], "right": [right], "size": [size]}
    )


def fit_forest(df: DataFrame, features: list[str], key: str, trees: int = 100, max_samples: int = 256, seed: int = 42):
    """Grow the forest; returns (trees as plain lists, m). Only the trees reach the Spark driver."""
    n = df.count()
    if n == 0:
        return [], 0
    m = min(max_samples, n)
    pool_size = min(n, trees * m)
    ranked = df.select(key, *[F.col(f).cast("double").alias(f) for f in features]).withColumn(
        "_u", uniform(seed, "forest_pool", key)
    )
    pool = ranked.orderBy("_u", key).limit(pool_size)
    # The pool holds at most trees * max_samples rows, so numbering it in one task is bounded.
    pool = pool.withColumn("_pos", F.row_number().over(Window.orderBy("_u", key)) - 1)
    members = F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.pmod(F.col("_pos") - t * m, F.lit(pool_size)) < m
    )
    assigned = pool.select(F.explode(members).alias("tree_id"), key, *features)
    max_depth = max(1, math.ceil(math.log2(m))) if m > 1 else 1

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return _grow_tree(pdf, features, key, seed, max_depth)

    grown = assigned.groupBy("tree_id").applyInPandas(grow, TREE_SCHEMA)
    forest = [
        {k: np.asarray(r[k]) for k in ("feature", "threshold", "left", "right", "size")}
        for r in sorted(grown.collect(), key=lambda r: r["tree_id"])
    ]
    return forest, m


def path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    """Path length of each row of ``x`` in one tree, leaf adjustment included."""
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=float)
    feature, threshold, left, right = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    active = feature[node] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        f = feature[node[rows]]
        go_left = x[rows, f] < threshold[node[rows]]
        node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
        depth[rows] += 1.0
        active = feature[node] >= 0
    return depth + average_path(tree["size"][node])


def score_forest(df: DataFrame, features: list[str], forest: list[dict], m: int, score_col: str = "anomaly_score") -> DataFrame:
    """Adds the anomaly score in (0, 1]; higher is more isolated."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(forest)
    norm = float(average_path([m])[0]) or 1.0

    @pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        trees = shared.value
        total = np.zeros(len(x))
        for tree in trees:
            total += path_lengths(x, tree)
        mean_path = total / max(len(trees), 1)
        return pd.Series(np.power(2.0, -mean_path / norm))

    return df.withColumn(score_col, score(*[F.col(f).cast("double") for f in features]))


def flag_top(scored: DataFrame, score_col: str = "anomaly_score", contamination: float = 0.05) -> DataFrame:
    """Adds ``is_anomaly``: the highest scores, as many as hold at most ``contamination`` of all rows.

    Rows with equal scores are flagged together or not at all. Scores are counted first: a forest
    tells apart no more values than its splits do, however many rows there are.
    """
    counts = scored.where(F.col(score_col).isNotNull()).groupBy(score_col).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc(score_col)))
    most = F.lit(contamination) * F.lit(scored.count())
    cut = counts.withColumn("above", above).where(F.col("above") <= most).agg(F.min(score_col).alias("c")).first()["c"]
    flag = F.lit(False) if cut is None else F.coalesce(F.col(score_col) >= F.lit(cut), F.lit(False))
    return scored.withColumn("is_anomaly", flag)


def detect_anomalies(
    df: DataFrame, features: list[str], key: str, contamination: float = 0.05, seed: int = 42, trees: int = 100,
    max_samples: int = 256,
) -> DataFrame:
    """Fit a forest on ``features`` and add ``anomaly_score`` and ``is_anomaly``
    (see ``flag_top``)."""
    from starling.operators.rows import materialize

    forest, m = fit_forest(df, features, key, trees, max_samples, seed)
    # Scores are written once, so the quantile and the flags read the same
    # numbers and the Python scorer runs a single time per row.
    scored = materialize(score_forest(df, features, forest, m), "anomaly_scores")
    return flag_top(scored, contamination=contamination)


def summarize_anomalies(flagged: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: rows analysed, anomalies, their percentage, mean and largest anomalous amount."""
    hit = F.col("is_anomaly")
    return flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(hit).alias("anomaly_count"),
        F.try_divide(F.count_if(hit) * 100.0, F.count(F.lit(1))).cast("double").alias("anomaly_percent"),
        F.avg(F.when(hit, F.col(amount).cast("double"))).alias("mean_anomaly_amount"),
        F.max(F.when(hit, F.col(amount))).alias("max_anomaly_amount"),
    )
