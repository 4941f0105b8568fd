"""The star schema, built lazily from a folder of staged tables.

``Warehouse`` reads each staged table once with its declared schema and
exposes the conformed dimensions and the fact rows as lazy DataFrames, so a
report only pulls in the tables it needs and Catalyst prunes and pushes down
the rest. Facts with dense record ids are materialised on first use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import conform as C
from starling.operators import facts as FX
from starling.operators.rows import materialize
from starling.sources.documents import flatten_department_docs, select_fields
from starling.sources.staging import read_staged


class Warehouse:
    """Conformed dimensions and facts over the staged tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = C.AS_OF, seed: int = C.SEED):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.seed = seed
        self._load_time = None

    @classmethod
    def from_written(cls, spark: SparkSession, warehouse_dir: str) -> "Warehouse":
        """The star schema as written by ``refresh_warehouse``: reports then read the
        stored tables instead of deriving them from the staged inputs again."""
        wh = cls(spark, warehouse_dir)
        for name in ("dim_date", "dim_department", "dim_employee", "dim_student", "dim_course", "dim_account", "dim_vendor"):
            wh.__dict__[name] = spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{name}")
        facts = {"academic_rows": "fact_academics", "hr_rows": "fact_hr_metrics", "finance_rows": "fact_finance"}
        for attr, name in facts.items():
            table = spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{name}")
            wh.__dict__[attr] = table
            wh.__dict__[name] = table
        return wh

    def raw(self, name: str) -> DataFrame:
        return read_staged(self.spark, self.source_dir, name)

    # Dimensions -------------------------------------------------------------

    @cached_property
    def department_docs_flat(self) -> DataFrame:
        return flatten_department_docs(self.raw("department_docs"))

    @cached_property
    def dim_department(self) -> DataFrame:
        return C.conform_departments(self.department_docs_flat, self.raw("staff_raw"))

    @cached_property
    def dim_student(self) -> DataFrame:
        return C.conform_students(self.raw("student_raw"), self.as_of, self.seed)

    @cached_property
    def dim_employee(self) -> DataFrame:
        departments = select_fields(self.raw("department_docs"), [("department_id", "bigint")])
        return C.conform_employees(self.raw("staff_raw"), departments, self.as_of, self.seed)

    @cached_property
    def dim_course(self) -> DataFrame:
        return C.conform_courses(self.raw("course_raw"), self.seed)

    @cached_property
    def dim_account(self) -> DataFrame:
        return C.conform_accounts(self.raw("account_raw"))

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return C.conform_vendors(self.raw("vendor_raw"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return C.conform_calendar(self.raw("calendar_raw"))

    @cached_property
    def dim_date_unique(self) -> DataFrame:
        """One calendar row per date key, for joins that must not repeat facts."""
        return C.one_day_per_key(self.dim_date)

    @cached_property
    def departments_by_id(self) -> DataFrame:
        """One stripped name (and budget) per department id."""
        return C.one_department_per_id(self.dim_department)

    def materialize_dimensions(self) -> "Warehouse":
        """Write the seven conformed dimensions to the shared working folder once, so
        that facts, checks and loads read them instead of deriving them again."""
        for name in self.dimensions():
            self.__dict__[name] = materialize(getattr(self, name), name)
        for derived in ("dim_date_unique", "departments_by_id", "academic_rows", "hr_rows", "finance_rows"):
            self.__dict__.pop(derived, None)
        return self

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_student": self.dim_student,
            "dim_employee": self.dim_employee,
            "dim_course": self.dim_course,
            "dim_department": self.dim_department,
            "dim_account": self.dim_account,
            "dim_vendor": self.dim_vendor,
            "dim_date": self.dim_date,
        }

    # Facts ------------------------------------------------------------------

    @cached_property
    def academic_rows(self) -> DataFrame:
        """Academic facts keyed by enrolment_id, without record ids (for reports)."""
        return FX.academic_fact_rows(self.raw("enrolments"), self.dim_student, self.dim_course, self.dim_date)

    @cached_property
    def hr_rows(self) -> DataFrame:
        return FX.hr_fact_rows(self.raw("reviews"), self.dim_employee, self.as_of)

    @cached_property
    def finance_rows(self) -> DataFrame:
        return FX.finance_fact_rows(self.raw("ledger"), self.dim_account, self.dim_department, self.dim_vendor)

    @property
    def load_time(self):
        if self._load_time is None:
            self._load_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return self._load_time

    @cached_property
    def fact_academics(self) -> DataFrame:
        numbered = FX.with_record_ids(self.academic_rows, "enrolment_id", "fact_academics")
        return numbered.withColumn("created_ts", F.lit(self.load_time).cast("timestamp"))

    @cached_property
    def fact_hr_metrics(self) -> DataFrame:
        return FX.with_record_ids(self.hr_rows, "review_id", "fact_hr_metrics")

    @cached_property
    def fact_finance(self) -> DataFrame:
        return FX.with_record_ids(self.finance_rows, "posting_id", "fact_finance")

    def facts(self) -> dict[str, DataFrame]:
        return {
            "fact_academics": self.fact_academics,
            "fact_hr_metrics": self.fact_hr_metrics,
            "fact_finance": self.fact_finance,
        }
