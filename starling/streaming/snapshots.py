"""Versioned current-state tables for streaming upserts.

A table is a folder of complete versions ``version=<n>``; version ``n`` is
written by micro-batch ``n``. A version counts once Spark's job commit has
written its ``_SUCCESS`` marker, so a batch replayed after a failure simply
rewrites its own version from the previous committed one: the upsert is
idempotent and a restart loses or repeats nothing.

A large table is split by ranges of its key (``RangedTable``), and a version
then holds only the ranges that its micro-batch touched.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys per range: what a micro-batch rewrites for each range it touches.
KEYS_PER_RANGE = 10_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the table under ``root`` whose write completed, ascending."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:010d}"


def read_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The latest committed version older than ``version``, or None."""
    older = [v for v in committed_versions(spark, root) if v < version]
    return spark.read.parquet(version_path(root, older[-1])) if older else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(version_path(root, versions[-1])) if versions else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


class RangedTable:
    """The current rows of a table by key, of which a micro-batch rewrites only the ranges it touches.

    A range's rows are those of the newest committed version that holds it. Older copies written by
    this object are removed once a later micro-batch has been completed on top of their successors,
    so that neither a restart nor a reader of the last state misses them.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, width: int = KEYS_PER_RANGE):
        self.spark, self.root, self.key, self.width = spark, root, key, width
        self._written: set[int] = set()

    def _holders(self, before: int | None = None) -> dict[str, list[int]]:
        """Per range: the committed versions that hold it, ascending."""
        found = defaultdict(list)
        for version in committed_versions(self.spark, self.root):
            if before is None or version < before:
                fs, path, _ = _fs(self.spark, version_path(self.root, version))
                for status in fs.listStatus(path):
                    if status.isDirectory():
                        found[status.getPath().getName()].append(version)
        return found

    def _range(self):
        return F.floor(F.col(self.key) / self.width)

    def _read(self, newest: dict[str, int]) -> DataFrame | None:
        paths = [f"{version_path(self.root, version)}/{name}" for name, version in sorted(newest.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The whole table as it is now, or None before anything was written."""
        return self._read({name: versions[-1] for name, versions in self._holders().items()})

    def read_touched(self, batch: DataFrame, version: int) -> DataFrame | None:
        """The ranges that ``batch`` has keys in, as they were before ``version``."""
        touched = {r[0] for r in batch.select(self._range()).distinct().collect()}
        names = {"range=__HIVE_DEFAULT_PARTITION__" if n is None else f"range={n}" for n in touched}
        return self._read({name: versions[-1] for name, versions in self._holders(version).items() if name in names})

    def write(self, rows: DataFrame, version: int) -> None:
        """Write the touched ranges whole, as ``version``."""
        ranged = rows.withColumn("range", self._range()).hint("rebalance", F.col("range"))
        ranged.write.mode("overwrite").partitionBy("range").parquet(version_path(self.root, version))
        self._written.add(version)
        for name, versions in self._holders(version).items():
            for old in self._written.intersection(versions[:-1]):
                fs, path, _ = _fs(self.spark, f"{version_path(self.root, old)}/{name}")
                fs.delete(path, True)
