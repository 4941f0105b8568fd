"""Activity-feed hygiene: versions, re-sent rows, late arrivals, upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.dates import date_of_key
from starling.operators.rows import keep_latest

DAY_SECONDS = 86400
LATE_AFTER_DAYS = 8


def duplicate_stats(feed: DataFrame, name: str, key: str) -> DataFrame:
    """Rows, distinct ids, exact re-sent rows and ids with differing versions.

    Two partial aggregations: identical rows collapse inside each task before
    the first shuffle (by the whole row), and per-id counts are combined
    before the second, so an id holding a large share of the feed never
    lands whole in one task.
    """
    cols = feed.columns
    versions = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_id.agg(
        F.lit(name).alias("feed"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.col(key)).cast("bigint").alias("distinct_ids"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_versions"), F.lit(0))).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col(key).isNotNull() & (F.col("_versions") > 1)).cast("bigint").alias("changed_ids"),
    )


def late_arrivals(feed: DataFrame, name: str, arrival_col: str) -> DataFrame:
    """Per business month: rows, rows arriving 8 or more days after the business
    day began, and the longest delay in whole days."""
    # Seconds since the business day began at 00:00 UTC, whatever the session time zone.
    start_seconds = F.unix_date(date_of_key(F.col("date_key"))).cast("bigint") * DAY_SECONDS
    delay = F.unix_seconds(F.col(arrival_col)) - start_seconds
    key = F.col("date_key")
    return feed.groupBy(
        F.lit(name).alias("feed"),
        (key / 10000).cast("int").alias("year"),
        ((key / 100).cast("int") % 100).cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= LATE_AFTER_DAYS * DAY_SECONDS).cast("bigint").alias("late_rows"),
        F.floor(F.max(delay) / DAY_SECONDS).cast("int").alias("max_delay_days"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, version_col: str) -> DataFrame:
    """Upsert ``batch`` into ``current``: per key, the row with the greatest version wins.

    Ids absent from the batch keep their row untouched; a batch row replaces
    the current one only when its version is newer; new ids are inserted.
    Merging the same rows again changes nothing.
    """
    incoming = keep_latest(batch, [key], version_col)
    if current is None:
        return incoming
    existing = current.select(F.col(key), F.col(version_col).alias("_current_version"))
    newer = incoming.join(existing, key, "left").where(
        F.col("_current_version").isNull() | (F.col(version_col) > F.col("_current_version"))
    ).drop("_current_version")
    kept = current.join(newer.select(key), key, "left_anti")
    return kept.unionByName(newer)


def watermark_lag(feed: DataFrame, name: str, arrival_col: str) -> DataFrame:
    """Per clock hour of arrival (UTC): rows, and how many hours they trail the start of their business day.

    Rows whose date key names no day are counted but have no lag.
    """
    hour = 3_600_000_000  # microseconds
    arrival = F.unix_micros(arrival_col)
    lag = arrival - F.unix_date(date_of_key("date_key")).cast("bigint") * F.lit(24 * hour)
    return (
        feed.groupBy(F.timestamp_micros(F.floor(arrival / F.lit(hour)) * F.lit(hour)).alias("arrival_hour"))
        .agg(F.count(F.lit(1)).alias("rows"), (F.avg(lag) / hour).alias("mean_lag_hours"), (F.max(lag) / hour).alias("max_lag_hours"))
        .select(F.lit(name).alias("feed"), "arrival_hour", "rows", "mean_lag_hours", "max_lag_hours")
    )
