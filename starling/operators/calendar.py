"""Calendar construction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.dates import calendar_columns, date_key_of

CALENDAR_COLUMNS = ["year", "quarter", "month", "week", "day", "weekday", "is_weekend", "semester"]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with every calendar attribute.

    The span is split into yearly slices so that a long span spreads over
    several tasks instead of exploding in one.
    """
    years = spark.range(start.year, end.year + 1).select(F.col("id").cast("int").alias("y"))
    lo = F.greatest(F.make_date(F.col("y"), F.lit(1), F.lit(1)), F.lit(start))
    hi = F.least(F.make_date(F.col("y"), F.lit(12), F.lit(31)), F.lit(end))
    days = years.select(F.explode(F.sequence(lo, hi)).alias("date"))
    parts = calendar_columns("date")
    return days.select(date_key_of("date").alias("date_key"), "date", *[parts[c].alias(c) for c in CALENDAR_COLUMNS])


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days between the first and last calendar day that have no calendar row."""
    bounds = calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return calendar.sparkSession.createDataFrame([], "date_key int, date date, weekday string")
    spine = date_spine(calendar.sparkSession, bounds["lo"], bounds["hi"])
    present = calendar.select("date").where(F.col("date").isNotNull()).distinct()
    return spine.join(present, "date", "left_anti").select("date_key", "date", "weekday")
