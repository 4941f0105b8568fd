"""Reproducible random draws.

``rand(seed)`` depends on how rows are partitioned, so a repaired value would
change with the cluster layout. Every draw here is instead a uniform number
hashed from the seed, a purpose label and the row's key: the same input gives
the same draws on any number of executors, in any row order.

``u = int(first 13 hex digits of md5("seed|purpose|key...")) / 2^52``, in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform double in [0, 1) determined by seed, purpose and key columns."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(_SCALE)


def uniform_int(lo: int, hi: int, u: Column) -> Column:
    """An integer drawn uniformly from lo..hi inclusive."""
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("bigint")


def uniform_choice(values: list, u: Column) -> Column:
    """One of ``values`` drawn uniformly."""
    index = (F.floor(u * F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def uniform_cents(lo, hi, u: Column) -> Column:
    """An amount drawn uniformly from the cents in [lo, hi], as decimal(12,2).

    ``lo`` and ``hi`` are columns or numbers in currency units.
    """
    lo_c = F.round(_col(lo) * 100).cast("bigint") if not isinstance(lo, (int, float)) else F.lit(int(round(lo * 100)))
    hi_c = F.round(_col(hi) * 100).cast("bigint") if not isinstance(hi, (int, float)) else F.lit(int(round(hi * 100)))
    cents = lo_c + F.floor(u * (hi_c - lo_c + 1)).cast("bigint")
    return (cents.cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")
