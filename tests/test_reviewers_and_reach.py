"""Ratings beside those of all managers above, and students reached over spans of terms."""

import itertools
import os
import random
from statistics import fmean, pstdev

import pytest

from starling.operators import reach, reviewers
from starling.operators.hierarchy import manager_chains
from starling.plans import academic
from starling.plans.warehouse import Warehouse
from tests.conftest import data_dir


def above(manager, person):
    found, at = [], manager.get(person)
    while at and at in manager and at not in found:
        found.append(at)
        at = manager[at]
    return set(found) - {person}


def plain_habits(reviews, authors, manager):
    written = {}
    for review, (employee, rating) in reviews.items():
        author = authors.get(review)
        if author is not None and rating is not None and author != employee:
            written.setdefault(author, []).append(float(rating))
    out = {}
    for author, own in written.items():
        others = above(manager, author)
        ratings = [r for m in others for r in written.get(m, [])]
        mean = fmean(ratings) if ratings else None
        out[author] = (len(own), fmean(own), pstdev(own), len(others), mean, None if mean is None else fmean(own) - mean)
    return out


def check(found, expected):
    assert {r.reviewer_id for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert tuple(r)[1:] == tuple(None if x is None else pytest.approx(x, abs=1e-9) for x in expected[r.reviewer_id])


@pytest.mark.parametrize("seed", range(3))
def test_managers_above_count_once_even_in_loops(spark, seed):
    rng, n = random.Random(seed), 60
    manager = {i: rng.choice([0, 999, None, *range(1, n)]) if i > 40 else i - 1 for i in range(1, n)}  # a chain of 40 and tangles
    manager |= {1: [0, 40, 17][seed], 50: 50, 51: 52, 52: 51}
    reviews = {i: (rng.randrange(1, n), rng.choice([None, 1, 2, 3.5, 5])) for i in range(400)}
    authors = {i: rng.choice([None, 777, *range(1, n)]) for i in range(390)}
    found = reviewers.reviewer_rating_habits(
        spark.createDataFrame([(i, e, r and str(r)) for i, (e, r) in [*reviews.items(), *list(reviews.items())[:9]]], "review_id long, employee_id long, base_rating string").selectExpr(
            "review_id", "employee_id", "cast(base_rating as decimal(5,3)) base_rating"
        ),
        spark.createDataFrame(list(authors.items()), "review_id long, reviewer_id long"),
        spark.createDataFrame(list(manager.items()), "employee_id long, manager_id long"),
    )
    check(found.collect(), plain_habits(reviews, authors, manager))


def test_long_chains_are_no_loops(spark):
    rows = [(i, i - 1) for i in range(1, 71)] + [(100, 101), (101, 100)]
    found = {r.employee_id: (r.top_manager_id, r.depth, r.cyclic) for r in manager_chains(spark.createDataFrame(rows, "employee_id long, manager_id long")).collect()}
    assert found == {i: (1, i - 1, False) for i in range(1, 71)} | {100: (None, None, True), 101: (None, None, True)}


def plain_reach(rows):
    """Takes department, term and student."""
    out = {}
    for department in {d for d, _, _ in rows}:
        by_term = {}
        for d, term, student in rows:
            if d == department:
                by_term.setdefault(term, set()).add(student)
        for a, b in itertools.combinations_with_replacement(sorted(by_term), 2):
            reached = set().union(*(s for t, s in by_term.items() if a <= t <= b))
            out[department, a, b] = (len(reached), len(by_term[a] & by_term[b]), len(by_term[a] | by_term[b]))
    return out


def test_reach_is_near_the_exact_counts(spark, monkeypatch):
    exact = plain_reach([("A", t, s) for t in range(1, 5) for s in range(t * 2000, t * 2000 + 5000)] + [("B", 2, 1), ("B", 4, 1), ("B", 4, None)])
    assert exact["A", 1, 2][:2] == (7000, 3000)
    days = spark.createDataFrame([(t, 2020 + t // 3, [1, 6, 9][t % 3]) for t in range(1, 5)], "date_key int, year int, month int")
    facts = spark.range(20_000).selectExpr("id % 4 + 1 as date_key", "(id % 4 + 1) * 2000 + id div 4 as student_id", "1L as course_id")
    facts = facts.unionByName(spark.createDataFrame([(2, 1, 2), (4, 1, 2), (4, 1, 2)], "date_key long, student_id long, course_id long"))
    courses = spark.createDataFrame([(1, "A"), (2, "B")], "course_id long, department string")
    for entries, slack in ((14, 0.0), (11, 0.05)):
        monkeypatch.setattr(reach, "LOG_ENTRIES", entries)
        found = reach.student_reach(reach.summarize_terms(facts, courses, days)).collect()
        for r in found:
            term = lambda number: number - 6060
            if r.department == "A":
                students, stayed, both = exact["A", term(r.first_term), term(r.last_term)]
                assert abs(r.students - students) <= slack * students and abs(r.stayed - stayed) <= slack * both
            else:
                assert (r.students, r.stayed) == (1, 1)
        assert len(found) == 10 + 3


def test_a_new_term_leaves_stored_summaries_alone(spark, scratch_dir):
    source, folder = data_dir("sf0.001"), os.path.join(scratch_dir, "terms")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in academic.student_reach(spark, source, folder).collect()}
    wh = Warehouse(spark, source)
    facts = reach.with_terms(wh.academic_rows, wh.dim_date_unique).join(wh.dim_course.select("course_id", "department"), "course_id")
    exact = plain_reach([tuple(r) for r in facts.select("department", "term", "student_id").collect()])
    assert found == {key: value[:2] for key, value in exact.items()}

    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet") and "term=1" not in d}
    before = files()
    reach.store_terms(spark.read.parquet(folder).where("term = 6070").selectExpr("department", "1 as term", "students"), folder)
    assert files() == before and spark.read.parquet(folder).where("term = 1").count() > 0
