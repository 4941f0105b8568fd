"""Lasting changes in what departments spend, and payments split to stay under the approval limit."""

from __future__ import annotations

from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.dates import date_of_key

#: The largest payment that needs no approval, and the days over which payments are added up.
APPROVAL_LIMIT, WINDOW_DAYS = 20_000, 7
#: Months that a level lasts at least, and typical monthly changes that a further level must save.
LEAST_MONTHS, LEVEL_COST = 3, 10


def split_payments(postings: DataFrame, accounts: DataFrame, approval_limit: int = APPROVAL_LIMIT) -> DataFrame:
    """Vendors and days whose last seven days hold payments within the limit that sum to more than it.

    Takes one row per posting. Payments are summed per vendor and day first, so a vendor's window holds a
    row per day at most, however many payments there are.
    """
    expense = accounts.where(F.col("account_type") == "Expense").select("account_id")
    paid = (
        postings.where(F.col("vendor_id").isNotNull() & (F.col("base_amount") > 0) & (F.col("base_amount") <= approval_limit))
        .join(F.broadcast(expense), "account_id", "left_semi")
        .select("vendor_id", "department_id", "base_amount", date_of_key("date_key").alias("day"))
        .where(F.col("day").isNotNull())
    )
    days = paid.groupBy("vendor_id", "day").agg(
        F.count("*").alias("n"), F.sum("base_amount").alias("amount"), F.collect_set("department_id").alias("departments")
    )
    week = Window.partitionBy("vendor_id").orderBy(F.unix_date("day")).rangeBetween(1 - WINDOW_DAYS, 0)
    return days.select(
        "vendor_id",
        F.col("day").alias("window_end"),
        F.sum("n").over(week).alias("payments"),
        F.size(F.array_distinct(F.flatten(F.collect_list("departments").over(week)))).cast("bigint").alias("departments"),
        F.sum("amount").over(week).cast("decimal(25,2)").alias("total"),
    ).where(F.col("total") > approval_limit)


def middle(numbers: list[int]) -> int:
    """The median of even numbers, exactly."""
    ordered, half = sorted(numbers), len(numbers) // 2
    return ordered[half] if len(numbers) % 2 else (ordered[half - 1] + ordered[half]) // 2


def cut_levels(months: list[int]) -> list[int]:
    """Where the levels of a series start, for the least cost (see ``spend_level_shifts``).

    Takes even numbers, so that medians are whole and costs are exact. Ties: fewest levels, then the
    earliest start where the cuts first differ.
    """
    n = len(months)
    if n < 2 * LEAST_MONTHS:
        return [0]
    level = LEVEL_COST * middle([abs(b - a) for a, b in zip(months, months[1:])])
    best = [None] * n + [(0, 0, n)]  # the cheapest cut from each month on: cost, levels, start of the next level
    for start in range(n - LEAST_MONTHS, -1, -1):
        own, choices = [], []
        for end in range(start + 1, n + 1):
            insort(own, months[end - 1])
            if end - start >= LEAST_MONTHS and best[end]:
                half = len(own) // 2
                apart = sum(own[-half:]) - sum(own[:half])
                choices.append((apart + level + best[end][0], best[end][1] + 1, end))
        best[start] = min(choices)
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def spend_level_shifts(facts: DataFrame) -> DataFrame:
    """Per department, the levels its monthly expense kept for three months or more, and the change to each.

    The series is cut where that costs least: the distances of all months from their level's median, plus
    ten times the typical change between months for each level. A single extreme month starts no level.
    Months are summed first; a department's series has one number a month.
    """
    month = F.floor(F.col("date_key") / 100).cast("int")
    spent = (
        facts.where((F.col("transaction_type") == "Expense") & F.col("amount").isNotNull() & (month % 100).between(1, 12))
        .groupBy("department_id", month.alias("month"))
        .agg((F.sum("amount") * 100).cast("bigint").alias("cents"))
    )

    def levels(series: pa.Table) -> pa.Table:
        number = lambda m: m // 100 * 12 + m % 100 - 1
        known = {number(m): c for m, c in zip(series["month"].to_pylist(), series["cents"].to_pylist())}
        first, last = min(known), max(known)
        months = [2 * known.get(m, 0) for m in range(first, last + 1)]
        starts, rows, before = cut_levels(months), [], None
        for level, (start, end) in enumerate(zip(starts, [*starts[1:], len(months)]), 1):
            own = middle(months[start:end])
            named = [(first + m) // 12 * 100 + (first + m) % 12 + 1 for m in (start, end - 1)]
            rows.append((series["department_id"][0].as_py(), level, *named, own / 200, None if before is None else (own - before) / 200))
            before = own
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
        names = ["department_id", "level", "first_month", "last_month", "monthly_expense", "change"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spent.groupBy("department_id").applyInArrow(
        levels, "department_id bigint, level int, first_month int, last_month int, monthly_expense double, change double"
    )
