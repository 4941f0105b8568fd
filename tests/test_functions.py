"""Column expressions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from starling.functions.dates import calendar_columns, parse_iso_date
from starling.functions.draws import uniform, uniform_choice, uniform_int
from starling.functions.text import clean_email, clean_name, strip_space
from starling.operators.cleanse import repair_by_band
from starling.operators.conform import DEFAULT_SALARY_BAND, SALARY_BANDS, course_level, parse_flag


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_name(spark):
    rows = one_col(spark, ["\to'neil-ray", "ACME LLC", None, "  Quingre ", "", "smith-jones llc, & co"])
    got = [r[0] for r in rows.select(clean_name("v")).collect()]
    assert got == ["O'Neil-Ray", "Acme Llc", None, "Quingre", "", "Smith-Jones Llc, & Co"]


def test_strip_and_email(spark):
    rows = one_col(spark, ["  A.B@X.ORG \t", None])
    assert [r[0] for r in rows.select(strip_space("v")).collect()] == ["A.B@X.ORG", None]
    assert [r[0] for r in rows.select(clean_email("v")).collect()] == ["a.b@x.org", None]


def test_parse_iso_date(spark):
    rows = one_col(spark, ["2024-02-29", "2024-02-30", "2024-03-01 10:00:00", "03/01/2024", "N/A", "", None])
    got = [r[0] for r in rows.select(parse_iso_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 3, 1), None, None, None, None]


def test_calendar_columns(spark):
    rows = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 4, 30),), (dt.date(2024, 5, 1),), (None,)], "d date")
    parts = calendar_columns("d")
    got = rows.select(parts["week"], parts["year"], parts["semester"], parts["weekday"], parts["is_weekend"]).collect()
    assert tuple(got[0]) == (1, 2024, "Fall 2024", "Monday", False)
    assert got[1][2] == "Spring 2024" and got[2][2] == "Summer 2024"
    assert tuple(got[3]) == (None, None, None, None, False)


def test_course_level(spark):
    rows = one_col(spark, ["A199", "A200", "A399", "A400", "A1B500", "ABC", None])
    got = [r[0] for r in rows.select(course_level(F.col("v"))).collect()]
    assert got == ["Introductory", "Intermediate", "Intermediate", "Advanced", "Introductory", "Unknown", "Unknown"]


def test_flags(spark):
    rows = one_col(spark, ["1", "0", "True", "FALSE", "yes", "1.0", None])
    assert [r[0] for r in rows.select(parse_flag("v")).collect()] == [True, False, True, False, None, None, None]


def test_salary_band_repair(spark):
    rows = spark.createDataFrame(
        [(1, "Lecturer", "40000"), (2, "Lecturer", "60000"), (3, "Lecturer", "60000.01"), (4, "Lecturer", None),
         (5, "Lecturer", "75,000"), (6, "Lecturer", ""), (7, None, "125000"), (8, "Dean", "20000")],
        "id int, title string, salary string",
    )
    bands = {t: (lo * 1000, hi * 1000) for t, (lo, hi) in SALARY_BANDS.items()}
    default = (DEFAULT_SALARY_BAND[0] * 1000, DEFAULT_SALARY_BAND[1] * 1000)
    repaired = repair_by_band(rows, "salary", "title", bands, default, "id", 42)
    assert repaired.columns == ["id", "title", "salary"]
    got = {r.id: r.salary for r in repaired.collect()}
    assert float(got[1]) == 40000 and float(got[2]) == 60000
    assert 40000 <= float(got[3]) <= 60000 and float(got[3]) != 60000.01
    assert got[4] is None and got[6] is None
    assert 40000 <= float(got[5]) <= 60000
    assert 30000 <= float(got[7]) <= 120000 and 30000 <= float(got[8]) <= 120000


def test_draws_are_reproducible_and_partition_free(spark):
    base = spark.range(5000).withColumn("u", uniform(42, "x", "id"))
    a = {r.id: r.u for r in base.collect()}
    b = {r.id: r.u for r in base.repartition(7).collect()}
    assert a == b
    values = list(a.values())
    assert all(0 <= v < 1 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.03
    picks = spark.range(3000).select(uniform_choice([2, 3, 4], uniform(1, "c", "id")).alias("c"), uniform_int(2019, 2025, uniform(1, "y", "id")).alias("y"))
    counts = {r.c: r["count"] for r in picks.groupBy("c").count().collect()}
    assert set(counts) == {2, 3, 4} and min(counts.values()) > 850
    years = {r.y for r in picks.select("y").distinct().collect()}
    assert years == set(range(2019, 2026))


def test_texts_without_a_date_need_no_exception(spark):
    texts = ["2024-02-29", "2024-03-01 10:20:30.5", "2021-02-30", "2021-13-01", "0000-01-01", "03/01/2024", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t").alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2024, 2, 29), dt.date(2024, 3, 1)] + [None] * 7
    # Parsing with a pattern raises and catches one for each such text, which takes most of the time.
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString()
