"""Double entries, instructors' effects, spending levels and split payments against plain versions of their rules."""

import datetime as dt
import itertools
import random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F
from starling.operators.spending import cut_levels, spend_level_shifts, split_payments
from starling.plans import academic
from starling.plans.warehouse import Warehouse
from tests.conftest import data_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_pairs(rows):
    found, rows = set(), [(i, f.lower(), n.lower(), f"{d:%Y%m%d}") for i, f, n, d in rows if None not in (f, n, d)]
    for a, b in itertools.combinations(sorted(rows), 2):
        names = edits(a[1], b[1]) + edits(a[2], b[2])
        digits = sum(x != y for x, y in zip(a[3], b[3]))
        if names <= 2 and digits <= 1:
            found.add((a[0], b[0], names, digits == 0))
    return found


PEOPLE = "student_id long, first_name string, last_name string, birth_date date"


def check_effects(facts, found):
    """The equations that the effects must solve, and an average of 0 in each group."""
    facts = [f for f in facts if f[1] is not None and f[2] is not None]
    by = {r.employee_id: r for r in found}
    assert set(by) == {f[1] for f in facts} and len(by) == len(found)
    student = {s: fmean(float(g) - by[e].effect for t, e, g in facts if t == s) for s in {f[0] for f in facts}}
    for e, r in by.items():
        own = [(s, float(g)) for s, t, g in facts if t == e]
        assert r.facts == len(own) and r.avg_grade == pytest.approx(fmean(g for _, g in own))
        assert abs(fmean(g - student[s] - r.effect for s, g in own)) < 0.001
        linked = {t for s, t, _ in facts if s in {x for x, _ in own}}
        assert {by[t].group_id for t in linked} == {r.group_id} and r.group_id <= e
    for group in {r.group_id for r in found}:
        assert group in by and abs(fmean(r.effect for r in found if r.group_id == group)) < 1e-6


FACTS = "student_id long, employee_id long, grade decimal(5,2)"


def test_effects_over_stored_facts(spark):
    facts = Warehouse(spark, data_dir("sf0.001")).academic_rows.select("student_id", "employee_id", "grade")
    check_effects([tuple(r) for r in facts.collect()], academic.instructor_effect(spark, data_dir("sf0.001")).collect())


def plain_cut(series):
    """The cheapest of all cuts, tried one by one."""
    n = len(series)
    typical = median(abs(b - a) for a, b in zip(series, series[1:])) if n > 1 else 0
    tried = []
    for k in range(n // 3 or 1):
        for inner in itertools.combinations(range(1, n), k):
            starts = [0, *inner]
            parts = [series[a:b] for a, b in zip(starts, [*inner, n])]
            if k == 0 or min(map(len, parts)) >= 3:
                tried.append((sum(abs(x - median(p)) for p in parts for x in p) + 10 * typical * len(parts), len(parts), starts))
    return min(tried)[2]


@pytest.mark.parametrize("seed", range(60))
def test_levels_are_the_cheapest_cut(seed):
    rng = random.Random(seed)
    series = [2 * (rng.choice([0, 40, 90]) * (i // 4 % 2) + rng.randint(0, rng.choice([0, 1, 5]))) for i in range(rng.randint(1, 13))]
    assert cut_levels(series) == plain_cut(series)


def test_planted_level_shift_and_idle_months(spark):
    month = lambda i: (2020 + i // 12) * 10000 + (i % 12 + 1) * 100 + 5
    rows = [(1, month(i), "Expense", 100 if i < 10 else 900) for i in range(24)]
    rows += [(2, month(i), "Expense", 5000 if i == 9 else 100) for i in range(24)]  # one extreme month
    rows += [(3, month(0), "Expense", 7), (3, month(2), "Expense", 9), (3, month(2), "Revenue", 500), (3, month(5), "Expense", None)]
    facts = spark.createDataFrame(rows, "department_id long, date_key int, transaction_type string, amount long").withColumn("amount", F.col("amount").cast("decimal(15,2)"))
    found = sorted(tuple(r) for r in spend_level_shifts(facts).collect())
    assert found == [
        (1, 1, 202001, 202010, 100.0, None), (1, 2, 202011, 202112, 900.0, 800.0), (2, 1, 202001, 202112, 100.0, None), (3, 1, 202001, 202003, 7.0, None)
    ]


def test_split_payments_at_the_edges_of_window_and_limit(spark):
    rows = [
        (1, 20240101, 1, 5, 12000), (2, 20240107, 1, 6, 8001),  # seven days, above the limit
        (3, 20240101, 2, 5, 12000), (4, 20240108, 2, 5, 12000),  # eight days
        (5, 20240228, 3, 5, 10000), (6, 20240301, 3, 5, 10000),  # equal to the limit
        (7, 20240101, 4, 5, 20001), (8, 20240101, 4, 5, 10), (9, 20240230, 4, 5, 20000), (10, 20240101, 4, 5, -5),  # one large payment, no real date, a reversal
        (11, 20240101, None, 5, 20000), (12, 20240101, None, 5, 20000), (13, 20240101, 5, 5, 20000), (14, 20240101, 5, 5, 20000),
    ]
    postings = spark.createDataFrame([(*r[:4], 1, r[4]) for r in rows], "posting_id long, date_key int, vendor_id long, department_id long, account_id long, base_amount long")
    accounts = spark.createDataFrame([(1, "Expense")], "account_id long, account_type string")
    found = sorted(tuple(r) for r in split_payments(postings.withColumn("base_amount", F.col("base_amount").cast("decimal(15,2)")), accounts).collect())
    assert found == [(1, dt.date(2024, 1, 7), 2, 2, 20001), (5, dt.date(2024, 1, 1), 2, 1, 40000)]
