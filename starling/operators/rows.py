"""Row selection by key: first line per id, latest version per id, materialisation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending).

    A ranking filter: Spark inserts a partial group limit before the shuffle,
    so only candidate rows cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_latest(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Rows that tie on the version are copies of one another, so any of them
    may be kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where rows with equal keys are copies (re-sent rows)."""
    return df.dropDuplicates(keys)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have the shuffle files of each query that is built and run inside go as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared working folder and read it back.

    Cuts the lineage: later stages, and recovery after a lost executor,
    start from the written table instead of recomputing the whole plan. The
    shuffle files behind it go as soon as it is written, so that a job of many
    steps needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    target = path or run_folder(spark, name)
    with freed_shuffles(spark):
        df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


@contextmanager
def materialized_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written as by ``materialize`` and removed at the end of the block.

    Whatever is made of it has to be written before that.
    """
    spark = df.sparkSession
    target = run_folder(spark, name)
    try:
        yield materialize(df, name, target)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
