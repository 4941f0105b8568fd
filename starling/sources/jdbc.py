"""Database sources read in parallel over JDBC.

A whole table is read as ``numPartitions`` range queries on a numeric split
column whose bounds come from one ``min``/``max`` query run in the database;
a query is pushed into the database as a subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of ``query`` run inside the source database."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_col: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel slices of ``split_col``."""
    props = dict(properties or {})
    if not split_col:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    bounds = scan_jdbc_query(spark, url, f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}", props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=split_col,
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1]),
            numPartitions=str(num_partitions),
            **props,
        )
        .load()
    )


def jdbc_table_exists(spark: SparkSession, url: str, table: str, catalog_query: str, properties: dict | None = None) -> bool:
    """Whether ``catalog_query`` (a query on the database's catalog taking the
    table name as ``{table}``) returns a row."""
    return not scan_jdbc_query(spark, url, catalog_query.format(table=table), properties).isEmpty()
