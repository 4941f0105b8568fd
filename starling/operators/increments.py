"""Fact tables that take in arriving feed rows without being built anew.

A table is a folder of changes. The first load stores all facts; each later one appends only those
that its feed rows add, alter or take away. A fact's newest change is its current state, and its
``record_id`` stays the same throughout. Loading rows again, or rows older than what is known
of their id, changes nothing, so a load that was cut short can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.ids import assign_dense_ids
from starling.operators.rows import keep_latest, materialize

#: Columns that tell about a change, not about the fact.
ABOUT = ("change", "load")


def start_table(facts: DataFrame, key: str, folder: str) -> None:
    """The first load: all ``facts``, with record ids in order of ``key``."""
    numbered = assign_dense_ids(facts, [key], "record_id", name="first_load")
    numbered.withColumn("change", F.lit("inserted")).withColumn("load", F.lit(0)).write.parquet(folder)


def current_facts(changes: DataFrame, key: str) -> DataFrame:
    """The facts as of the last of these loads."""
    return keep_latest(changes, [key], "load").where("change <> 'removed'").drop(*ABOUT)


def find_changes(changes: DataFrame, arrived: DataFrame, facts: DataFrame, key: str, arrival: str) -> DataFrame:
    """What becomes of the ids in ``arrived`` (key and time of arrival) now that ``facts`` are their facts.

    Only the stored facts of these ids are looked at. An id without an arrival time is always looked at.
    """
    values = [c for c in facts.columns if c not in (key, arrival)]
    known = keep_latest(changes.join(arrived, key, "left_semi"), [key], "load")
    gone = F.col("change") == "removed"
    compared = lambda fact: F.col(fact).dropFields("created_ts")  # a new load's time alone is no change
    known = known.select(key, "record_id", F.col(arrival).alias("_known"), F.when(~gone, F.struct(*values)).alias("_old"))
    new = facts.select(key, F.struct(*values).alias("_new"))
    newer = F.col("_known").isNull() | F.col(arrival).isNull() | (F.col(arrival) > F.col("_known"))
    judged = arrived.join(known, key, "left").where(newer).join(new, key, "left")
    change = (
        F.when(F.col("_old").isNull() & F.col("_new").isNotNull(), "inserted")
        .when(F.col("_old").isNotNull() & F.col("_new").isNull(), "removed")
        .when(~compared("_old").eqNullSafe(compared("_new")), "updated")
    )
    return judged.withColumn("change", change).where("change is not null").select(
        "record_id", key, arrival, F.coalesce("_new", "_old").alias("_fact"), "change"
    ).select("record_id", key, arrival, "_fact.*", "change")


def append_changes(found: DataFrame, key: str, folder: str) -> None:
    """Store the changes as the table's next load. Facts that are new to it get the record ids behind the last one."""
    spark = found.sparkSession
    last = spark.read.parquet(folder).agg(F.max("load").alias("load"), F.max("record_id").alias("id")).first()
    found = materialize(found, "changes")
    numbered = assign_dense_ids(found.where("record_id is null").drop("record_id"), [key], "record_id", name="new_facts")
    numbered = numbered.withColumn("record_id", F.col("record_id") + F.lit(last.id or 0))
    stored = found.where("record_id is not null").unionByName(numbered).withColumn("load", F.lit((last.load or 0) + 1))
    stored.write.mode("append").parquet(folder)


def choose_window(changes: DataFrame, feed: DataFrame, key: str, arrival: str, window: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The feed rows that become facts, and all ids to look at.

    Only rows in the window count, unless neither the table nor the feed has any: then all do. With the
    first row in the window, the facts outside it go.
    """
    recent = window(feed)
    stored = window(changes)
    if recent.isEmpty() and stored.isEmpty():
        return feed, feed.groupBy(key).agg(F.max(arrival).alias(arrival))
    outside = changes.select(key).join(stored.select(key), key, "left_anti").distinct()
    none = F.lit(None).cast(feed.schema[arrival].dataType).alias(arrival)
    arrived = recent.groupBy(key).agg(F.max(arrival).alias(arrival))
    return recent, arrived.unionByName(outside.select(key, none))


def change_report(spark: SparkSession, name: str, key: str, folder: str) -> DataFrame:
    """What the last load did to a table: facts before, inserted, updated, removed, facts after."""
    changes = spark.read.parquet(folder)
    last = changes.agg(F.max("load")).first()[0] or 0
    one = lambda df, column: df.agg(F.count("*").alias(column))
    own = changes.where(F.col("load") == last)
    counts = own.agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "removed")])
    before = one(current_facts(changes.where(F.col("load") < last), key), "facts_before")
    # three tables of one row each
    together = before.withColumn("_one", F.lit(1)).join(counts.withColumn("_one", F.lit(1)), "_one")
    together = together.join(one(current_facts(changes, key), "facts_after").withColumn("_one", F.lit(1)), "_one")
    return together.select(F.lit(name).alias("table_name"), "facts_before", "inserted", "updated", "removed", "facts_after")
