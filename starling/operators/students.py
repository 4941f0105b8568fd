"""What students' results over time tell: retention, transcripts, an anonymous extract and early warnings."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.text import strip_space
from starling.operators.reports import PASS_GRADE, mean, term_number

#: An enrolment's estimate counts the rate of others like it as this many earlier results of the student.
PRIOR_RESULTS = 50


def with_terms(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Facts with the number of their term; those without a dated calendar day drop."""
    days = calendar_unique.select("date_key", term_number().alias("term")).where(F.col("term").isNotNull())
    return facts.join(F.broadcast(days), "date_key")


def cohort_retention(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Per entry term and number of terms later: the students active then, as a share of the cohort.

    Terms in which nobody of the cohort was active are listed too, up to the latest term with facts.
    """
    terms = with_terms(facts, calendar_unique).groupBy("student_id").agg(F.collect_set("term").alias("terms"))
    entry = F.array_min("terms")
    active = terms.select(entry.alias("entry_term"), F.explode(F.transform("terms", lambda t: t - entry)).alias("terms_later"))
    counts = active.groupBy("entry_term", "terms_later").agg(F.count("*").alias("students"))
    # From here on there is at most one row for each pair of terms.
    everything = Window.partitionBy(F.lit(1))
    latest = counts.withColumn("latest", F.max(F.col("entry_term") + F.col("terms_later")).over(everything))
    cohorts = latest.groupBy("entry_term", "latest").agg(F.map_from_entries(F.collect_list(F.struct("terms_later", "students"))).alias("by_term"))
    listed = cohorts.select("entry_term", "by_term", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("entry_term"))).alias("terms_later"))
    students = F.element_at("by_term", F.lit(0))
    still = F.coalesce(F.try_element_at("by_term", F.col("terms_later")), F.lit(0).cast("bigint"))
    return listed.select(
        "entry_term",
        "terms_later",
        students.alias("entry_students"),
        still.alias("active_students"),
        (still.cast("double") / students.cast("double")).alias("retention"),
    )


def student_transcripts(facts: DataFrame, students: DataFrame, courses: DataFrame, order: str = "enrolment_id") -> DataFrame:
    """Per student with results: all of them in time order (ties by ``order``), courses passed and mean grade."""
    named = facts.join(courses.select("course_id", "course_code", "course_name"), "course_id")
    per_student = named.groupBy("student_id").agg(
        F.array_sort(F.collect_list(F.struct("date_key", order, "course_code", "course_name", "grade"))).alias("_results"),
        F.size(F.collect_set(F.when(F.col("grade") >= PASS_GRADE, F.col("course_id")))).cast("bigint").alias("courses_passed"),
        mean("grade").alias("avg_grade"),
    )
    results = F.transform("_results", lambda r: F.struct(r["date_key"].alias("date_key"), r["course_code"].alias("course_code"), r["course_name"].alias("course_name"), r["grade"].alias("grade")))
    return per_student.join(students, "student_id").select(
        "student_id", "first_name", "last_name", "program", results.alias("results"), "courses_passed", "avg_grade"
    )


def keyed_pseudonym(c: str, key: bytes) -> Column:
    """HMAC-SHA-256 of a value's text: steady under one key, and not to be traced back without it.

    The key travels inside the function, as query plans and event logs would show a literal.
    """

    @F.arrow_udf("string")
    def pseudonym(values: pa.Array) -> pa.Array:
        return pa.array([v and hmac.new(key, v.encode(), "sha256").hexdigest() for v in values.to_pylist()], pa.string())

    return pseudonym(F.col(c).cast("string"))


def research_extract(
    facts: DataFrame, students: DataFrame, courses: DataFrame, calendar_unique: DataFrame, key: bytes, k: int = 5
) -> DataFrame:
    """Results without names, ids or exact ages, of students who share program, gender and age band with k - 1 others or more.

    Only students with results count towards a group.
    """
    band = (F.col("age") - 16).cast("int") - (F.col("age") - 16).cast("int") % 5 + 16
    traits = ["program", "gender", "age_band"]
    people = students.join(facts.select("student_id").distinct(), "student_id", "left_semi").select(
        "student_id",
        "program",
        F.lower(strip_space("gender")).alias("gender"),
        F.concat_ws("-", band, band + 4).alias("age_band"),
    )
    large = people.groupBy(*traits).agg(F.count("*").alias("_n")).where(F.col("_n") >= k).select(*[F.col(t).alias(f"_{t}") for t in traits])
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits]
    published = people.join(large, same[0] & same[1] & same[2], "left_semi").withColumn("pseudonym", keyed_pseudonym("student_id", key))
    return (
        facts.join(published, "student_id")
        .join(courses.select("course_id", "course_level"), "course_id")
        .join(F.broadcast(calendar_unique.select("date_key", "semester")), "date_key")
        .select("pseudonym", *traits, "semester", "course_level", "grade", "attendance_percent")
    )


def early_failure_warning(facts: DataFrame, students: DataFrame, courses: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """The chance that each enrolment of the latest term is failed, judged by earlier terms alone.

    Enrolments are compared with earlier ones of the same course level and age; the student's own
    earlier results move that rate, the more so the more there are. Without earlier terms there is
    no estimate and no row.
    """
    rows = (
        with_terms(facts.where(F.col("grade").isNotNull()), calendar_unique)
        .join(courses.select("course_id", "course_level"), "course_id")
        .join(students.select("student_id", (F.col("age") > 25).alias("mature")), "student_id")
        .withColumn("failed", (F.col("grade") < PASS_GRADE).cast("int"))
    )
    latest = rows.agg(F.max("term")).first()[0]
    earlier, current = rows.where(F.col("term") < latest), rows.where(F.col("term") == latest)
    overall = earlier.agg(F.avg("failed")).first()[0]
    if overall is None:
        current, overall = current.limit(0), 0.0
    alike = earlier.groupBy("course_level", "mature").agg(F.avg("failed").alias("_rate"))
    own = earlier.groupBy("student_id").agg(F.sum("failed").alias("_failed"), F.count("*").alias("_results"))
    rate = F.coalesce("_rate", F.lit(overall)) * PRIOR_RESULTS
    zero = F.lit(0)
    chance = (F.coalesce("_failed", zero) + rate) / (F.coalesce("_results", zero) + PRIOR_RESULTS)
    return (
        current.join(F.broadcast(alike), ["course_level", "mature"], "left")
        .join(own, "student_id", "left")
        .select("record_id", "student_id", "course_id", "failed", chance.alias("fail_probability"))
    )
