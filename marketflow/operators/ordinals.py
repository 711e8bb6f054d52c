"""Exact global row numbers without funnelling the table through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the table is range-partitioned and sorted on the order keys,
pinned with a reliable checkpoint (so partition contents and row order are
fixed), and each row's number is its partition's offset plus its position in
the partition.  The offsets come from per-partition counts: a table with one
row per partition, which is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.session import cut_lineage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_index(df: DataFrame, order: list[str], name: str = "index") -> DataFrame:
    """Adds ``name``: the 0-based position of each row under ``order`` (ascending).

    ``order`` must identify rows uniquely for the numbering to be stable.
    The result keeps the sorted, range-partitioned layout.
    """
    cols = [F.col(c) for c in order]
    pinned = cut_lineage(df.repartitionByRange(_partitions(df), *cols).sortWithinPartitions(*cols))
    tagged = pinned.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is tiny.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def with_local_index(df: DataFrame, group: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
