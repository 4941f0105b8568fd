"""Referential integrity and constraint checks, computed before anything is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.draws import uniform

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_student": "student_id",
    "dim_employee": "employee_id",
    "dim_course": "course_id",
    "dim_department": "department_id",
    "dim_account": "account_id",
    "dim_vendor": "vendor_id",
    "dim_date": "date_key",
    "fact_academics": "record_id",
    "fact_hr_metrics": "record_id",
    "fact_finance": "record_id",
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("dim_employee", "department_id", "dim_department", "department_id"),
    ("fact_academics", "date_key", "dim_date", "date_key"),
    ("fact_academics", "student_id", "dim_student", "student_id"),
    ("fact_academics", "course_id", "dim_course", "course_id"),
    ("fact_academics", "employee_id", "dim_employee", "employee_id"),
    ("fact_hr_metrics", "employee_id", "dim_employee", "employee_id"),
    ("fact_hr_metrics", "department_id", "dim_department", "department_id"),
    ("fact_hr_metrics", "date_key", "dim_date", "date_key"),
    ("fact_finance", "date_key", "dim_date", "date_key"),
    ("fact_finance", "account_id", "dim_account", "account_id"),
    ("fact_finance", "department_id", "dim_department", "department_id"),
    ("fact_finance", "vendor_id", "dim_vendor", "vendor_id"),
]

def repair_fk_sentinel(df: DataFrame, col: str, parent: DataFrame, parent_col: str, sentinel: int = 0) -> DataFrame:
    """A foreign key that is null or has no parent row becomes ``sentinel``.

    Only the parent keys that ``df`` actually names are looked up: the parent
    is semi-joined to the distinct child values first.
    """
    wanted = df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = (
        parent.select(F.col(parent_col).alias("_k"))
        .join(wanted, "_k", "left_semi")
        .distinct()
        .withColumn("_has_parent", F.lit(True))
    )
    joined = df.join(known, F.col(col) == F.col("_k"), "left")
    fixed = F.when(F.col("_has_parent"), F.col(col)).otherwise(F.lit(sentinel)).cast(df.schema[col].dataType)
    return joined.select(*[fixed.alias(c) if c == col else F.col(c) for c in df.columns])


def repair_fk_reassign(df: DataFrame, col: str, parent: DataFrame, parent_col: str, key: str, seed: int, purpose: str) -> DataFrame:
    """A foreign key that is null or has no parent row becomes a parent key
    drawn uniformly (hashed from ``seed``, ``purpose`` and the row's ``key``).

    For parents that are short lists by nature, such as departments: their keys become one
    array in a scalar subquery, which runs only if a result needs ``col``.
    """
    keys = parent.agg(F.sort_array(F.collect_set(F.col(parent_col).cast(df.schema[col].dataType))).alias("keys")).scalar()
    drawn = F.try_element_at(keys, (F.floor(uniform(seed, purpose, key) * F.size(keys)) + 1).cast("int"))
    return df.withColumn(col, F.when(F.array_contains(keys, F.col(col)), F.col(col)).otherwise(drawn))


VIOLATION_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def _rule_rows(table: str, counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one single-row aggregate into (table_name, rule, column_name, violations) rows."""
    stack = ", ".join(f"'{rule}', '{col}', `{alias}`" for rule, col, alias in rules)
    return counts.selectExpr(
        f"'{table}' as table_name", f"stack({len(rules)}, {stack}) as (rule, column_name, violations)"
    ).select("table_name", "rule", "column_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def check_constraints(
    tables: dict[str, DataFrame],
    primary_keys: dict[str, str] = PRIMARY_KEYS,
    foreign_keys: list[tuple[str, str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count primary-key duplicates and nulls and foreign-key orphans per table.

    One row per rule and column, zero counts included. A key value occurring
    twice counts two duplicate rows. Null foreign keys are allowed.
    """
    parts = []
    for table, key in primary_keys.items():
        if table not in tables:
            continue
        # One grouping by key gives both rules: null keys form their own group.
        per_key = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(
            F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("dup"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("nul"),
        )
        parts.append(_rule_rows(table, counts, [("pk_duplicate", key, "dup"), ("pk_null", key, "nul")]))
    for child, col, parent, pcol in foreign_keys:
        if child not in tables or parent not in tables:
            continue
        # Rows are counted per key before they meet the parent, so a hot key is one row there.
        per_key = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(tables[parent].select(F.col(pcol).alias("_k")), "_k", "left_anti")
        parts.append(_rule_rows(child, orphans.agg(F.sum("_n").alias("orphans")), [("fk_orphan", col, "orphans")]))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Distinct non-null child keys without a parent row, one row per relation and key.

    ``relations`` holds (relation name, child table, child column, parent
    table, parent column).
    """
    parts = []
    for name, child, col, parent, pcol in relations:
        keys = child.select(F.col(col).alias("key")).where(F.col("key").isNotNull()).distinct()
        parents = parent.select(F.col(pcol).alias("key")).where(F.col("key").isNotNull()).distinct()
        parts.append(keys.join(parents, "key", "left_anti").select(F.lit(name).alias("relation"), F.col("key").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def count_rows(tables: dict[str, DataFrame], label: str = "dimension") -> DataFrame:
    """Row count per named table, as (label, rows), in one job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(label), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def flag_rules(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Add ``failed_rules``: the names of the rules (boolean columns) a row breaks."""
    names = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return df.withColumn("failed_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))


def rule_counts(flagged: DataFrame, feed: str, rules: list[str]) -> DataFrame:
    """(feed, rule, failing_rows) for each rule, zero counts included, in one pass."""
    aggs = [F.count_if(F.array_contains("failed_rules", r)).alias(f"r{i}") for i, r in enumerate(rules)]
    stack = ", ".join(f"'{r}', r{i}" for i, r in enumerate(rules))
    return flagged.agg(*aggs).selectExpr(f"'{feed}' as feed", f"stack({len(rules)}, {stack}) as (rule, failing_rows)").select(
        "feed", "rule", F.col("failing_rows").cast("bigint")
    )
