"""Manager chains walked by pointer doubling.

Each round, every employee whose chain hasn't ended yet takes over what the person their pointer
stands on knows: where that one's pointer stands, and the sums over the people passed on the way.
So steps double from round to round, and chains of any length resolve in log2(length) joins.
Chains that have ended are set aside and only looked up. What remains in the end runs into loops.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.rows import materialize


class Climbed(NamedTuple):
    """``ended``: id, top and sums over everyone above. ``looping``: id, ``far`` (a member of its loop) and
    ``lowest`` (for members of a loop, its smallest id)."""

    ended: DataFrame
    looping: DataFrame


def climb(people: DataFrame, sums: list[str]) -> Climbed:
    """Walk the chains of ``people``: id (unique), up (null at a chain's end) and the columns to add up."""
    zero = [F.lit(0).cast(people.schema[c].dataType).alias(c) for c in sums]
    ended = [people.where("up is null").select("id", F.col("id").alias("top"), *zero)]
    above = people.select(F.col("id").alias("up"), *sums)
    walking = people.select("id", "up").join(above, "up").select("id", F.col("up").alias("far"), F.col("up").alias("lowest"), *sums)
    walking = materialize(walking, "chains")
    steps, left, before = 1, walking.count(), None
    while left and not (left == before and steps >= left):
        ends = reduce(DataFrame.unionByName, ended).withColumn("lowest", F.lit(None).cast(people.schema["id"].dataType))
        known = ends.unionByName(walking, allowMissingColumns=True)
        known = known.select(F.col("id").alias("far"), "top", F.col("far").alias("_far"), F.col("lowest").alias("_lowest"), *[F.col(c).alias(f"_{c}") for c in sums])
        moved = walking.join(known, "far").select(
            "id", "top", F.col("_far").alias("far"), F.least("lowest", "_lowest").alias("lowest"), *[(F.col(c) + F.col(f"_{c}")).cast(people.schema[c].dataType).alias(c) for c in sums]
        )
        moved = materialize(moved, "chains")
        ended.append(moved.where("top is not null").select("id", "top", *sums))
        walking = moved.where("top is null").drop("top")
        steps, before, left = 2 * steps, left, walking.count()
    return Climbed(reduce(DataFrame.unionByName, ended), walking)


def chain_links(employees: DataFrame, key: str, parent: str) -> DataFrame:
    """id and up: the manager if that is an employee, else null."""
    people = employees.select(F.col(key).alias("id"), F.col(parent).alias("up")).where("id is not null").dropDuplicates(["id"])
    known = people.select(F.col("id").alias("up"), F.lit(True).alias("_known")).where("up <> 0")
    return people.join(known, "up", "left").select("id", F.when(F.col("_known"), F.col("up")).alias("up"))


def manager_chains(employees: DataFrame, key: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Per employee: top manager, depth (links followed) and whether the chain loops.

    A chain ends at the first employee whose manager is 0 or not an employee;
    that employee is the top and its own depth is 0. A chain that reaches an
    employee twice (a self-manager included) loops: depth and top are null.
    Also counts direct reports.
    """
    people = materialize(chain_links(employees, key, parent), "links")
    climbed = climb(people.withColumn("depth", F.lit(1)), ["depth"])
    found = climbed.ended.unionByName(climbed.looping.select("id"), allowMissingColumns=True)
    reports = employees.select(F.col(key).alias("_id"), F.col(parent).alias("id")).dropDuplicates(["_id"]).groupBy("id").agg(F.count("*").alias("_reports"))
    return found.join(reports, "id", "left").select(
        F.col("id").alias(key),
        F.col("top").alias("top_manager_id"),
        F.col("depth").cast("int").alias("depth"),
        F.col("top").isNull().alias("cyclic"),
        F.coalesce(F.col("_reports"), F.lit(0)).cast("bigint").alias("direct_reports"),
    )


def sums_above(people: DataFrame, sums: list[str]) -> DataFrame:
    """Per id, the sums over everyone above, each counted once and nobody above themselves.

    ``people`` holds id, up and the columns to add up (never null). A loop is treated as one
    person: those below it get all of its members, and its members all but themselves.
    """
    climbed = climb(people, sums)
    if climbed.looping.isEmpty():
        return climbed.ended.drop("top")
    looping = climbed.looping.select("id", "lowest")
    members = looping.join(climbed.looping.select(F.col("far").alias("id")).distinct(), "id", "left_semi").join(people, "id")
    totals = members.groupBy("lowest").agg(*[F.sum(c).cast(people.schema[c].dataType).alias(f"_{c}") for c in sums])
    members = materialize(members.join(totals, "lowest"), "loops")
    as_one = members.select("id", F.lit(None).cast(people.schema["up"].dataType).alias("up"), *[F.col(f"_{c}").alias(c) for c in sums])
    below = people.join(looping, "id", "left_semi").join(members, "id", "left_anti").select("id", "up", *sums)
    found = climb(materialize(below.unionByName(as_one), "links"), sums).ended.join(members, "id", "left_anti")
    own = members.select("id", *[(F.col(f"_{c}") - F.col(c)).cast(people.schema[c].dataType).alias(c) for c in sums])
    return climbed.ended.drop("top").unionByName(found.drop("top")).unionByName(own)
