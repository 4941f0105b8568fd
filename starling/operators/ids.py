"""Dense record ids in key order without a single-partition window.

A global ``row_number()`` over the whole table moves every row into one task.
Here the rows are range-partitioned and sorted by the key, each row gets
``monotonically_increasing_id`` (partition index in the upper bits, position
within the partition in the lower 33 bits), the result is written once, and
the per-partition row counts (one row per partition) give each partition's
offset. The final id is a map-side expression over the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.rows import materialize

_PARTITION_BITS = 33


def assign_dense_ids(df: DataFrame, order: list[str], id_col: str = "record_id", name: str = "dense_ids") -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..n in ``order`` (which must be unique)."""
    columns = df.columns
    ordered = materialize(
        df.orderBy(*[F.col(c).asc() for c in order]).withColumn("_mid", F.monotonically_increasing_id()), name
    )
    part = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    # One row per partition of the sort, so its size is bounded by the partition count.
    offsets = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_part", "_offset")
    )
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    record_id = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS) + F.col("_offset") + 1
    return numbered.select(record_id.cast("bigint").alias(id_col), *columns)
