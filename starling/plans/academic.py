"""Academic reports: jobs of (spark, source_dir) over the staged tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from starling.operators import instructors, reach, students
from starling.operators import reports as R
from starling.operators.facts import latest_enrolments
from starling.operators.rows import materialize
from starling.plans.warehouse import Warehouse
from starling.session import run_folder


def grade_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of academic facts per exact grade value, ascending."""
    return R.grade_distribution(Warehouse(spark, source_dir).academic_rows)


def grade_by_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean grade and enrolment count per semester label, sorted as text."""
    wh = Warehouse(spark, source_dir)
    return R.grade_by_semester(wh.academic_rows, wh.dim_date_unique)


def grade_by_semester_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean grade and enrolment count per semester in time order."""
    wh = Warehouse(spark, source_dir)
    return R.grade_by_semester_chronological(wh.academic_rows, wh.dim_date_unique)


def grade_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Academic facts in twenty equal-width grade bins on 0 to 100."""
    return R.grade_histogram(Warehouse(spark, source_dir).academic_rows)


def student_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student: facts, distinct courses, mean grade and attendance, total fees."""
    return R.student_scorecard(Warehouse(spark, source_dir).academic_rows)


def course_level_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course level: facts, distinct students, mean grade and pass rate."""
    wh = Warehouse(spark, source_dir)
    return R.course_level_outcomes(wh.academic_rows, wh.dim_course)


def instructor_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per instructor and semester: facts taught, distinct students, mean grade."""
    wh = Warehouse(spark, source_dir)
    return R.instructor_load(wh.academic_rows, wh.dim_date_unique)


def course_popularity_by_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five courses with the most academic facts in each semester."""
    wh = Warehouse(spark, source_dir)
    return R.course_popularity_by_semester(wh.academic_rows, wh.dim_date_unique, wh.dim_course)


def fee_revenue_by_program(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fees paid and academic facts per student program and calendar year."""
    wh = Warehouse(spark, source_dir)
    return R.fee_revenue_by_program(wh.academic_rows, wh.dim_student)


def attendance_grade_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation between grade and attendance per course level."""
    wh = Warehouse(spark, source_dir)
    return R.attendance_grade_correlation(wh.academic_rows, wh.dim_course)


def approx_distinct_students_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct students per course over the whole enrolment feed."""
    return R.approx_distinct_students_per_course(Warehouse(spark, source_dir).raw("enrolments"))


def approx_grade_quantiles_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile grade per course level."""
    wh = Warehouse(spark, source_dir)
    return R.approx_grade_quantiles_by_level(wh.academic_rows, wh.dim_course)


def top_instructors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen professors or instructors whose students earn the best mean grades."""
    wh = Warehouse(spark, source_dir)
    return R.top_instructors(wh.dim_employee, wh.academic_rows, wh.departments_by_id)


def course_load_by_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per semester, the number of students taking each number of courses."""
    wh = Warehouse(spark, source_dir)
    return R.course_load_by_semester(wh.academic_rows, wh.dim_date_unique)


def correction_grade_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected enrolments per course level and how far corrections moved their grades."""
    wh = Warehouse(spark, source_dir)
    return R.correction_grade_shift(wh.raw("enrolments"), wh.dim_course)


def instructor_course_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per instructor and semester, distinct courses and departments taught."""
    wh = Warehouse(spark, source_dir)
    return R.instructor_course_spread(wh.academic_rows, wh.dim_date_unique, wh.dim_course)


def course_completion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and semester, how many enrolments were completed, withdrawn or are still open."""
    wh = Warehouse(spark, source_dir)
    return R.course_completion_rates(latest_enrolments(wh.raw("enrolments")), wh.raw("enrolment_status"), wh.dim_date_unique)


def course_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per semester and pair of courses, how many students take both."""
    wh = Warehouse(spark, source_dir)
    return R.course_clashes(wh.academic_rows, wh.dim_date_unique)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entry term, the share of students still active in each later term."""
    wh = Warehouse(spark, source_dir)
    return students.cohort_retention(wh.academic_rows, wh.dim_date_unique)


def student_transcripts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write one JSON transcript per student, by default to a new folder, and return them as written."""
    wh = Warehouse(spark, source_dir)
    transcripts = students.student_transcripts(wh.academic_rows, wh.dim_student, wh.dim_course)
    path = target or run_folder(spark, "student_transcripts")
    transcripts.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(transcripts.schema).json(path)


def publish_research_extract(
    spark: SparkSession, source_dir: str, target: str | None = None, key: bytes | None = None, k: int = 5
) -> DataFrame:
    """Write academic results for outside researchers, without names or ids, and return them.

    Pseudonyms stay the same under the same secret ``key``; without one, each run draws its own.
    """
    wh = Warehouse(spark, source_dir)
    facts = materialize(wh.academic_rows, "academic_rows")
    secret = key or secrets.token_bytes(32)
    extract = students.research_extract(facts, wh.dim_student, wh.dim_course, wh.dim_date_unique, secret, k)
    return materialize(extract, "research_extract", target)


def early_failure_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of failing for each enrolment of the latest term, learned from earlier terms."""
    wh = Warehouse(spark, source_dir)
    return students.early_failure_warning(wh.fact_academics, wh.dim_student, wh.dim_course, wh.dim_date_unique)


def student_reach(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Different students each department reached over any span of terms, from summaries stored in ``folder``."""
    wh = Warehouse(spark, source_dir)
    folder = folder or run_folder(spark, "term_summaries")
    reach.store_terms(reach.summarize_terms(wh.academic_rows, wh.dim_course, wh.dim_date_unique), folder)
    return reach.student_reach(reach.stored_terms(spark, folder))


def instructor_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each instructor raises or lowers grades once their students' strength is taken out."""
    return instructors.instructor_effects(Warehouse(spark, source_dir).academic_rows)
