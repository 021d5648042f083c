"""Ranking operators: per-group top-n and global positions.

``top_n_per_group`` keeps the rank filter right next to the ``row_number`` window, so the planner
inserts a partial ``WindowGroupLimit`` before the shuffle: each task forwards at most n rows per
group, and a group holding a third of all rows costs no more shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must be a total order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def ranked_small(df: DataFrame, order: Sequence[Column], rank_col: str = "position") -> DataFrame:
    """Number the rows of a small, already aggregated frame (one row per country, value, ...).

    A window without partitioning runs in one task, so this is only for frames whose size is
    bounded by a domain (for example distinct countries), never for raw rows; use
    ``global_row_index`` for those.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_row_index(df: DataFrame, order: Sequence[Column], index_col: str = "position",
                     start: int = 1) -> DataFrame:
    """Consecutive positions in a total order, computed without a single-task window.

    The rows are range-partitioned and sorted, checkpointed to the shared folder (so partition
    contents are fixed even if an executor is lost), counted per partition, and each partition's
    offset is the sum of the counts before it. The offset table has one row per partition, a
    bounded size, so broadcasting it is safe.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(index_col, F.col("_offset") + F.col("_local") + F.lit(start))
            .drop("_pid", "_local", "_offset"))
