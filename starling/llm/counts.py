"""Counts of keys over a whole corpus, and the most frequent ones within a bound."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int, *values: str) -> tuple[np.ndarray, ...]:
    """Keys (ascending, unsigned) and ``values`` of the most frequent ``most`` of all, or nearly as many. Takes key and n."""
    band = F.floor(F.log2("n") * 16)
    left, least = most, None
    for row in counts.groupBy(band.alias("band")).agg(F.count("*").alias("keys")).orderBy(F.desc("band")).collect():
        if row["keys"] > left:
            break
        left, least = left - row["keys"], row.band
    found = counts.where(band >= least if least is not None else F.lit(False)).select("key", *values).toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], *(found[c].to_numpy()[order] for c in values)
