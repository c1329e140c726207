"""A 1-based global position over a distributed sort.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Here the rows are range-partitioned by the sort key instead; and the
sorted rows are written once with their place inside the partition; each
partition counts its rows, the per-partition counts (one row per partition,
a size bounded by the partition count, not by the data) are turned into
offsets and broadcast back, and a row's position is its partition's offset
plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import new_run_dir


def global_position(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based rank of each row in ascending ``order_col``."""
    ordered = df.orderBy(F.col(order_col).asc()).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row index within the partition in the lower 33 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    path = new_run_dir(df.sparkSession, "ranked")
    ordered.withColumn("_local", local).write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    out = ordered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("bigint")).drop("_pid", "_mid", "_local", "_off")
