"""Dashboard reports over the warehouse tables.

Means of decimal columns are computed as ``sum / count`` in double precision:
the decimal sum is exact, so the mean does not depend on how rows were split
across tasks. Every top-k breaks ties on the group key, so the kept rows are
fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.dates import date_of_key, season_of_month
from starling.functions.text import strip_space

PASS_GRADE = 50


def mean(c) -> Column:
    """Mean of the non-null values, null when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def spread(joined: DataFrame) -> DataFrame:
    """``joined`` dealt out evenly, for groups by the key of its last join.

    Grouping would otherwise take over the join's partitions, and adaptive execution couldn't split
    those of students or instructors with very many facts. Behind this exchange it can, and each
    task sums up its own part of them first.
    """
    return joined.hint("rebalance")


def term_number() -> Column:
    """Terms counted through the years: year * 3 plus 0 for Spring, 1 for Summer, 2 for Fall."""
    season = season_of_month(F.col("month"))
    return (F.col("year") * 3 + F.when(season == "Spring", 0).when(season == "Summer", 1).otherwise(2)).cast("int")


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in ``order`` (a TakeOrderedAndProject, no full sort)."""
    return df.orderBy(*order).limit(k)


# Academic ---------------------------------------------------------------------


def grade_distribution(facts: DataFrame) -> DataFrame:
    """Facts per exact non-null grade, ascending."""
    return facts.where(F.col("grade").isNotNull()).groupBy("grade").agg(F.count(F.lit(1)).alias("count")).orderBy("grade")


def _semester_facts(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    days = calendar_unique.select("date_key", "semester", "year", "month")
    return facts.where(F.col("grade").isNotNull()).join(F.broadcast(days), "date_key")


def grade_by_semester(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Mean grade and facts per semester label, ordered by the label as text."""
    return (
        _semester_facts(facts, calendar_unique)
        .groupBy("semester")
        .agg(mean("grade").alias("avg_grade"), F.count(F.lit(1)).alias("enrollment"))
        .orderBy("semester")
    )


def grade_by_semester_chronological(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Mean grade and facts per year and season, in time order (term = year * 3 + season)."""
    season = season_of_month(F.col("month"))
    return (
        _semester_facts(facts, calendar_unique)
        .groupBy(F.col("year").cast("int").alias("year"), season.alias("season"), term_number().alias("term"))
        .agg(mean("grade").alias("avg_grade"), F.count(F.lit(1)).alias("enrollment"))
        .orderBy("term")
    )


def grade_histogram(facts: DataFrame, bins: int = 20, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Facts counted in ``bins`` equal-width grade bins on [lo, hi]; hi falls in the last bin.

    Every bin is reported, empty ones with count 0.
    """
    grade = F.col("grade")
    index = F.least(F.floor((grade - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = (
        facts.where(grade.isNotNull() & grade.between(lo, hi))
        .groupBy(index.alias("_bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    width = (hi - lo) / bins
    edges = facts.sparkSession.range(bins).select(F.col("id").cast("int").alias("_bin"))
    return (
        edges.join(F.broadcast(counts), "_bin", "left")
        .select(
            (F.lit(lo) + F.col("_bin") * F.lit(width)).cast("double").alias("bin_lo"),
            (F.lit(lo) + (F.col("_bin") + 1) * F.lit(width)).cast("double").alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin_lo")
    )


def student_scorecard(facts: DataFrame) -> DataFrame:
    """Per student: facts, distinct courses, mean grade and attendance, total fees."""
    return spread(facts).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("course_id").alias("courses"),
        mean("grade").alias("avg_grade"),
        mean("attendance_percent").alias("avg_attendance"),
        F.sum("fee_paid").cast("decimal(20,2)").alias("total_fees"),
    )


def _with_level(facts: DataFrame, courses: DataFrame) -> DataFrame:
    return facts.join(courses.select("course_id", "course_level"), "course_id")


def course_level_outcomes(facts: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course level: facts, distinct students, mean grade, share of grades at least 50."""
    grade = F.col("grade")
    return _with_level(facts, courses).groupBy("course_level").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("student_id").alias("students"),
        mean(grade).alias("avg_grade"),
        F.try_divide(F.count(F.when(grade >= PASS_GRADE, 1)).cast("double"), F.count(grade).cast("double")).alias(
            "pass_rate"
        ),
    )


def instructor_load(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Per instructor and semester: facts, distinct students, mean grade."""
    days = calendar_unique.select("date_key", "semester")
    return (
        facts.where(F.col("employee_id").isNotNull())
        .join(F.broadcast(days), "date_key")
        .groupBy("employee_id", "semester")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_distinct("student_id").alias("students"),
            mean("grade").alias("avg_grade"),
        )
    )


def course_popularity_by_semester(facts: DataFrame, calendar_unique: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    """The k courses with the most facts per semester (ties by course id)."""
    days = calendar_unique.select("date_key", "semester")
    counts = facts.join(F.broadcast(days), "date_key").groupBy("semester", "course_id").agg(F.count(F.lit(1)).alias("facts"))
    w = Window.partitionBy("semester").orderBy(F.col("facts").desc(), F.col("course_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(courses.select("course_id", "course_code"), "course_id", "left").select(
        "semester", "rank", "course_id", "course_code", "facts"
    )


def fee_revenue_by_program(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Facts and fees per student program and calendar year of the business date."""
    return (
        facts.join(students.select("student_id", "program"), "student_id")
        .groupBy("program", (F.col("date_key") / 10000).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("fee_paid").cast("decimal(20,2)").alias("total_fees"))
    )


def attendance_grade_correlation(facts: DataFrame, courses: DataFrame) -> DataFrame:
    """Pearson correlation of grade and attendance per course level (null below
    two pairs or with a constant side)."""
    g, a = F.col("grade").cast("double"), F.col("attendance_percent").cast("double")
    pairs = _with_level(facts, courses).where(F.col("grade").isNotNull() & F.col("attendance_percent").isNotNull())
    agg = pairs.groupBy("course_level").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(g, a).alias("_r"),
        F.min(g).alias("_gmin"),
        F.max(g).alias("_gmax"),
        F.min(a).alias("_amin"),
        F.max(a).alias("_amax"),
    )
    constant = (F.col("_gmin") == F.col("_gmax")) | (F.col("_amin") == F.col("_amax"))
    return agg.select(
        "course_level",
        "pairs",
        F.when((F.col("pairs") < 2) | constant, F.lit(None).cast("double")).otherwise(F.col("_r")).alias("correlation"),
    )


def approx_distinct_students_per_course(enrolments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per course, with exact row counts.

    Each task keeps a fixed-size sketch per course, so a course holding a
    large share of the feed costs no more memory than any other.
    """
    return enrolments.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd).alias("students"), F.count(F.lit(1)).alias("rows")
    )


def approx_grade_quantiles_by_level(facts: DataFrame, courses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile grade per course level (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("grade"), [0.5, 0.9], accuracy)
    return (
        _with_level(facts, courses)
        .where(F.col("grade").isNotNull())
        .groupBy("course_level")
        .agg(F.count(F.lit(1)).alias("graded"), q.alias("_q"))
        .select(
            "course_level",
            "graded",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


# Demographics ---------------------------------------------------------------


def gender_distribution(students: DataFrame) -> DataFrame:
    """Students per gender value exactly as stored; null is a group."""
    return students.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))


def top_programs(students: DataFrame, k: int = 10) -> DataFrame:
    """The k programs with the most students (ties by program, null last)."""
    counts = students.groupBy("program").agg(F.count(F.lit(1)).alias("student_count"))
    return top_k(counts, k, [F.col("student_count").desc(), F.col("program").asc_nulls_last()])


def student_age_distribution(students: DataFrame) -> DataFrame:
    """Students per program and age."""
    return students.groupBy("program", "age").agg(F.count(F.lit(1)).alias("students"))


# HR -------------------------------------------------------------------------


def salary_by_department(employees: DataFrame, departments_by_id: DataFrame) -> DataFrame:
    """Mean salary and headcount per department name, highest mean first."""
    names = departments_by_id.select("department_id", "department_name")
    return (
        employees.join(F.broadcast(names), "department_id")
        .groupBy("department_name")
        .agg(mean("salary").alias("avg_salary"), F.count(F.lit(1)).alias("employee_count"))
        .orderBy(F.col("avg_salary").desc_nulls_last(), F.col("department_name").asc_nulls_last())
    )


def top_job_titles(employees: DataFrame, k: int = 8) -> DataFrame:
    """The k most common job titles as stored (ties by title, null last)."""
    counts = employees.groupBy("job_title").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("job_title").asc_nulls_last()])


def headcount_by_employment_type(employees: DataFrame) -> DataFrame:
    """Employees and mean tenure per employment type and benefits flag."""
    return employees.groupBy("employment_type", "benefits_eligible").agg(
        F.count(F.lit(1)).alias("employees"), mean("tenure_years").alias("avg_tenure")
    )


def _titled_hr(hr_facts: DataFrame, employees: DataFrame) -> DataFrame:
    return hr_facts.join(employees.select("employee_id", "job_title"), "employee_id", "left")


def hr_rating_trend(hr_facts: DataFrame, employees: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Reviews and mean rating per job title, year and quarter."""
    days = calendar_unique.select("date_key", "year", "quarter")
    return (
        _titled_hr(hr_facts, employees)
        .join(F.broadcast(days), "date_key")
        .groupBy("job_title", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("reviews"), mean("performance_rating").alias("avg_rating"))
    )


def bonus_by_title(hr_facts: DataFrame, employees: DataFrame) -> DataFrame:
    """Reviews, total bonus and mean rating per job title."""
    return _titled_hr(hr_facts, employees).groupBy("job_title").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("bonus_amount").cast("decimal(25,2)").alias("total_bonus"),
        mean("performance_rating").alias("avg_rating"),
    )


# Tenure bands: (label, lower bound inclusive); the first band takes everything below 2.
TENURE_BANDS = [("under 2", None), ("2 to 5", 2), ("5 to 10", 5), ("10 and over", 10)]


def tenure_band(c) -> Column:
    t = F.col(c) if isinstance(c, str) else c
    band = F.lit(TENURE_BANDS[0][0])
    for label, lower in TENURE_BANDS[1:]:
        band = F.when(t >= lower, F.lit(label)).otherwise(band)
    return band


def tenure_band_performance(employees: DataFrame, hr_facts: DataFrame) -> DataFrame:
    """Employees, rated employees and mean rating per tenure band."""
    ratings = hr_facts.groupBy("employee_id").agg(
        F.sum("performance_rating").alias("_sum"), F.count("performance_rating").alias("_n"), F.count(F.lit(1)).alias("_facts")
    )
    joined = employees.select("employee_id", tenure_band("tenure_years").alias("tenure_band")).join(
        ratings, "employee_id", "left"
    )
    return joined.groupBy("tenure_band").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct(F.when(F.col("_facts") > 0, F.col("employee_id"))).alias("rated"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("avg_rating"),
    )


def budget_vs_performance(departments: DataFrame, employees: DataFrame, hr_facts: DataFrame) -> DataFrame:
    """Per department name and budget: mean rating of its employees' reviews and headcount.

    Employees are reached through their own department id, not the fact's;
    unrated employees count in the headcount; groups without ratings drop.
    Staff are summed per department before they meet the departments, which
    may be listed more than once.
    """
    ratings = hr_facts.groupBy("employee_id").agg(
        F.sum("performance_rating").alias("_sum"), F.count("performance_rating").alias("_n")
    )
    staff = employees.select("employee_id", F.col("department_id").alias("_dept")).join(ratings, "employee_id", "left")
    teams = staff.groupBy("_dept").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.count("employee_id").alias("_heads")
    )
    joined = departments.select("department_id", "department_name", "budget").join(
        teams, F.col("department_id") == F.col("_dept"), "left"
    )
    listed = joined.groupBy("department_name", "budget", "department_id").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.max("_heads").alias("_heads")
    )
    out = listed.groupBy("department_name", "budget").agg(
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("avg_performance"),
        F.sum("_heads").alias("employee_count"),
    )
    return out.where(F.col("avg_performance").isNotNull())


def top_instructors(
    employees: DataFrame, facts: DataFrame, departments_by_id: DataFrame, k: int = 15,
    patterns: tuple[str, ...] = ("professor", "instructor"),
) -> DataFrame:
    """The k professors or instructors (title match ignoring case) whose students
    earn the best mean grade; namesakes with equal title and department merge."""
    title = F.lower(F.col("job_title"))
    match = F.lit(False)
    for p in patterns:
        match = match | title.contains(p.lower())
    staff = employees.where(match).select(
        "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("instructor_name"),
        "job_title",
        "department_id",
    )
    taught = facts.join(staff.select("employee_id"), "employee_id", "left_semi")
    per_employee = spread(taught).groupBy("employee_id", "student_id").agg(
        F.sum("grade").alias("_sum"), F.count("grade").alias("_n")
    )
    joined = per_employee.join(staff, "employee_id").join(
        F.broadcast(departments_by_id.select("department_id", "department_name")), "department_id"
    )
    grouped = joined.groupBy("instructor_name", "job_title", "department_name").agg(
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("avg_grade"),
        F.count_distinct("student_id").alias("students_taught"),
    )
    return top_k(
        grouped.where(F.col("avg_grade").isNotNull()),
        k,
        [
            F.col("avg_grade").desc(),
            F.col("instructor_name").asc_nulls_last(),
            F.col("job_title").asc_nulls_last(),
            F.col("department_name").asc_nulls_last(),
        ],
    )


# Finance --------------------------------------------------------------------


def _signed_sums(kind: str = "transaction_type") -> list[Column]:
    amount = F.col("amount")
    return [
        F.coalesce(F.sum(F.when(F.col(kind) == "Revenue", amount)), F.lit(0)).cast("decimal(25,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col(kind) == "Expense", amount)), F.lit(0)).cast("decimal(25,2)").alias("expense"),
    ]


def monthly_revenue_expense(finance: DataFrame, calendar_unique: DataFrame, k: int = 12, latest: bool = False) -> DataFrame:
    """Revenue and expense per month for the earliest (or latest) k months with facts."""
    days = calendar_unique.select("date_key", "year", "month")
    monthly = finance.join(F.broadcast(days), "date_key").groupBy("year", "month").agg(*_signed_sums())
    order = [F.col("year").desc(), F.col("month").desc()] if latest else [F.col("year").asc(), F.col("month").asc()]
    kept = top_k(monthly, k, order)
    return kept.select(
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("int").alias("year"),
        "revenue",
        "expense",
        F.concat(F.col("month").cast("string"), F.lit("-"), F.col("year").cast("string")).alias("period"),
    ).orderBy("year", "month")


def totals_by_type(finance: DataFrame) -> DataFrame:
    """Total amount per transaction type."""
    return finance.groupBy("transaction_type").agg(F.sum("amount").cast("decimal(25,2)").alias("total_amount"))


def department_spend_by_semester(finance: DataFrame, calendar_unique: DataFrame, departments_by_id: DataFrame) -> DataFrame:
    """Revenue and expense per department and semester."""
    days = calendar_unique.select("date_key", "semester")
    spend = finance.join(F.broadcast(days), "date_key").groupBy("department_id", "semester").agg(*_signed_sums())
    names = departments_by_id.select("department_id", "department_name")
    return spend.join(F.broadcast(names), "department_id", "left").select(
        "department_id", "department_name", "semester", "revenue", "expense"
    )


def vendor_spend_ranking(finance: DataFrame, vendors_by_id: DataFrame, k: int = 20) -> DataFrame:
    """The k vendors with the largest total expense, ranked 1..k (ties by vendor id)."""
    spend = (
        finance.where((F.col("transaction_type") == "Expense") & F.col("vendor_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("vendor_id")
        .agg(F.sum("amount").cast("decimal(25,2)").alias("expense_total"), F.count(F.lit(1)).alias("postings"))
    )
    kept = top_k(spend, k, [F.col("expense_total").desc(), F.col("vendor_id").asc()])
    w = Window.orderBy(F.col("expense_total").desc(), F.col("vendor_id").asc())
    ranked = kept.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.join(vendors_by_id.select("vendor_id", "vendor_name"), "vendor_id", "left").select(
        "rank", "vendor_id", "vendor_name", "expense_total", "postings"
    ).orderBy("rank")


def department_budget_utilisation(departments: DataFrame, finance: DataFrame, year: int = 2025) -> DataFrame:
    """Each department document's budget against its department's expense in ``year``."""
    spend = (
        finance.where(
            (F.col("transaction_type") == "Expense") & F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231)
        )
        .groupBy("department_id")
        .agg(F.sum("amount").alias("_spend"))
    )
    joined = departments.join(F.broadcast(spend), "department_id", "left")
    expense = F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(25,2)")
    budget = F.col("budget")
    return joined.select(
        "department_id",
        "department_name",
        "budget",
        expense.alias("expense_2025"),
        F.when(budget.isNull() | (budget == 0), F.lit(None).cast("double"))
        .otherwise(expense.cast("double") / budget.cast("double"))
        .alias("utilisation"),
    )


# Shares ---------------------------------------------------------------------


def share_of_total(report: DataFrame, value: str) -> DataFrame:
    """Add ``share``: each row's value over the sum of value over all rows
    (null when that sum is 0). Meant for small, already aggregated reports."""
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return report.withColumn("share", F.try_divide(F.col(value).cast("double"), total.cast("double")))


# Added analyses ---------------------------------------------------------------


def course_load_by_semester(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Per semester, how many students took 1, 2, 3... courses (facts) that semester.

    Counts per (semester, student) are combined before the shuffle, so a very
    active student adds one row per task, not one per fact.
    """
    days = calendar_unique.select("date_key", "semester")
    per_student = facts.join(F.broadcast(days), "date_key").groupBy("semester", "student_id").agg(
        F.count(F.lit(1)).alias("courses_taken")
    )
    return per_student.groupBy("semester", "courses_taken").agg(F.count(F.lit(1)).alias("students"))


def department_expense_running_total(finance: DataFrame, calendar_unique: DataFrame, departments_by_id: DataFrame) -> DataFrame:
    """Monthly expense per department with the year-to-date running total.

    The running total is a window partitioned by department and year over the
    monthly aggregate (at most twelve rows per partition).
    """
    days = calendar_unique.select("date_key", "year", "month")
    monthly = (
        finance.where(F.col("transaction_type") == "Expense")
        .join(F.broadcast(days), "date_key")
        .groupBy("department_id", "year", "month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("expense"))
    )
    w = Window.partitionBy("department_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = departments_by_id.select("department_id", "department_name")
    return monthly.withColumn("expense_to_date", F.sum("expense").over(w).cast("decimal(25,2)")).join(
        F.broadcast(names), "department_id", "left"
    ).select("department_id", "department_name", F.col("year").cast("int"), F.col("month").cast("int"), "expense", "expense_to_date")


def correction_grade_shift(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """How corrections moved base grades, per course level.

    An enrolment is corrected when it arrived with two or more load times.
    Its shift is the latest base grade minus the first one. ``min_by`` and
    ``max_by`` combine inside each task, so an enrolment re-sent many times
    never crowds one task.
    """
    per_id = enrolments.groupBy("enrolment_id").agg(
        F.count_distinct("loaded_at").alias("_versions"),
        F.min_by("base_grade", "loaded_at").alias("_first"),
        F.max_by("base_grade", "loaded_at").alias("_latest"),
        F.max_by("course_id", "loaded_at").alias("course_id"),
    )
    shifted = per_id.where(F.col("_versions") > 1).withColumn("_shift", F.col("_latest") - F.col("_first"))
    return (
        shifted.join(courses.select("course_id", "course_level"), "course_id")
        .groupBy("course_level")
        .agg(
            F.count(F.lit(1)).alias("corrected_enrolments"),
            mean("_shift").alias("avg_shift"),
            F.max(F.abs("_shift")).cast("decimal(8,3)").alias("max_abs_shift"),
        )
    )


def vendor_concentration(facts: DataFrame) -> DataFrame:
    """Per department: expense, vendors, and the shares of its largest and three largest vendors.

    Postings without a vendor count in the expense only. Shares are null unless the expense is positive.
    """
    paid = facts.where((F.col("transaction_type") == "Expense") & F.col("amount").isNotNull())
    per_vendor = paid.groupBy("department_id", "vendor_id").agg(F.sum("amount").alias("amount"))
    totals = per_vendor.groupBy("department_id").agg(
        F.sum("amount").cast("decimal(25,2)").alias("expense_total"), F.count("vendor_id").alias("vendors")
    )
    largest = Window.partitionBy("department_id").orderBy(F.col("amount").desc(), F.col("vendor_id").asc())
    top = per_vendor.where(F.col("vendor_id").isNotNull()).withColumn("_rank", F.row_number().over(largest)).where(F.col("_rank") <= 3)
    first = F.col("_rank") == 1
    tops = top.groupBy("department_id").agg(
        F.max(F.when(first, F.col("vendor_id"))).alias("top_vendor_id"),
        F.max(F.when(first, F.col("amount"))).alias("_first"),
        F.sum("amount").alias("_three"),
    )

    def share(part: str) -> Column:
        return F.when(F.col("expense_total") > 0, F.col(part).cast("double") / F.col("expense_total").cast("double"))

    return totals.join(tops, "department_id", "left").select(
        "department_id", "expense_total", "vendors", "top_vendor_id",
        share("_first").alias("top_vendor_share"), share("_three").alias("top3_share"),
    )


def instructor_course_spread(facts: DataFrame, calendar_unique: DataFrame, courses: DataFrame) -> DataFrame:
    """Per instructor and semester: distinct courses taught and distinct departments of these courses."""
    days = calendar_unique.select("date_key", "semester")
    taught = (
        facts.where(F.col("employee_id").isNotNull())
        .join(F.broadcast(days), "date_key")
        .select("employee_id", "semester", "course_id")
        .distinct()
    )
    return taught.join(courses.select("course_id", "department"), "course_id").groupBy("employee_id", "semester").agg(
        F.count(F.lit(1)).alias("courses"), F.count_distinct("department").alias("departments")
    )


def suspected_duplicate_payments(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expense postings that repeat the one before them to the same vendor over the same amount.

    Takes one row per posting. Reversals, postings without a vendor and those without a real date don't count.
    """
    expense = accounts.where(F.col("account_type") == "Expense").select("account_id")
    day = date_of_key("date_key")
    paid = (
        postings.where(F.col("vendor_id").isNotNull() & (F.col("base_amount") > 0))
        .join(F.broadcast(expense), "account_id", "left_semi")
        .select("posting_id", "vendor_id", "base_amount", day.alias("_day"))
        .where(F.col("_day").isNotNull())
    )
    same = Window.partitionBy("vendor_id", "base_amount").orderBy("_day", "posting_id")
    return (
        paid.withColumn("previous_posting_id", F.lag("posting_id").over(same))
        .withColumn("days_apart", F.date_diff("_day", F.lag("_day").over(same)))
        .where(F.col("previous_posting_id").isNotNull())
        .select("posting_id", "previous_posting_id", "vendor_id", "base_amount", "days_apart")
    )


def month_close_restatement(facts: DataFrame, arrivals: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per business month: revenue and expense as known at its close, the same today, and late facts.

    A month closes ``grace_days`` after it ends, at 00:00 UTC. ``arrivals`` has posting_id and posted_at, copies allowed.
    """
    posted = arrivals.groupBy("posting_id").agg(F.min("posted_at").alias("_posted"))
    month = F.floor(F.col("date_key") / 100).cast("int")
    close = F.date_add(F.add_months(date_of_key(month * 100 + 1), 1), grace_days)
    late = F.unix_micros("_posted") >= F.unix_date(close).cast("bigint") * F.lit(86_400_000_000)
    rows = facts.join(posted, "posting_id").withColumn("_late", late)

    def total(kind: str, known: Column) -> Column:
        amount = F.sum(F.when((F.col("transaction_type") == kind) & known, F.col("amount")))
        return F.coalesce(amount, F.lit(0)).cast("decimal(25,2)")

    in_time, ever = ~F.col("_late"), F.lit(True)
    return rows.groupBy(F.floor(month / 100).cast("int").alias("year"), (month % 100).alias("month")).agg(
        total("Revenue", in_time).alias("revenue_at_close"),
        total("Expense", in_time).alias("expense_at_close"),
        total("Revenue", ever).alias("revenue"),
        total("Expense", ever).alias("expense"),
        F.count_if("_late").alias("late_facts"),
    )


def course_completion_rates(enrolments: DataFrame, changes: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Per course and semester: enrolments by outcome, with completion and dropout rates.

    The latest change decides an enrolment's outcome; without one it is open. Takes one row per enrolment.
    """
    status = F.lower(strip_space("status"))
    outcome = (
        changes.select("enrolment_id", "changed_at", status.alias("_status"))
        .where(F.col("_status").isin("completed", "withdrawn"))
        .groupBy("enrolment_id")
        .agg(F.max_by("_status", "changed_at").alias("_outcome"))
    )
    days = F.broadcast(calendar_unique.select("date_key", "semester"))
    rows = enrolments.select("enrolment_id", "course_id", "date_key").join(days, "date_key").join(outcome, "enrolment_id", "left")
    counts = rows.groupBy("course_id", "semester").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count_if(F.col("_outcome") == "completed").alias("completed"),
        F.count_if(F.col("_outcome") == "withdrawn").alias("withdrawn"),
        F.count_if(F.col("_outcome").isNull()).alias("still_open"),
    )
    ended = F.col("completed") + F.col("withdrawn")
    return counts.select(
        "*", F.try_divide("completed", ended).alias("completion_rate"), F.try_divide("withdrawn", ended).alias("dropout_rate")
    )


def course_clashes(facts: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """Per semester and pair of courses: students who take both, so that they don't meet in the timetable.

    Pairs form within a student's own courses of a semester, never within a course.
    """
    days = F.broadcast(calendar_unique.select("date_key", "semester"))
    taken = facts.join(days, "date_key").groupBy("student_id", "semester").agg(F.array_sort(F.collect_set("course_id")).alias("courses"))
    first = taken.select("semester", "courses", F.posexplode("courses").alias("_at", "course_a"))
    pairs = first.select("semester", "course_a", F.explode(F.slice("courses", F.col("_at") + 2, F.size("courses"))).alias("course_b"))
    return pairs.groupBy("semester", "course_a", "course_b").agg(F.count(F.lit(1)).alias("students"))
