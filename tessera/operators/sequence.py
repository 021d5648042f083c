"""Next rows and forward fills within a key, without funnelling a key into one task.

A window partitions by key, so a key holding a third of all rows becomes one task's work. Here the
rows are range-partitioned on (key, order) first, which splits a hot key over several ranges. The
windows run within (range, key), and what crosses from one range to the next comes from a table
with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with its range number ``_range``; checkpointed, so ranges stay fixed if an executor is lost."""
    checkpoint_root(df.sparkSession)
    by = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    return df.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the next row with the same
    keys in ascending ``order`` (null on a key's last row). ``keys`` plus ``order`` must order the
    rows totally."""
    ranges = _ranges(df, keys, order)
    within = Window.partitionBy("_range", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    key, carried = F.struct(*keys), F.struct(*carry)
    firsts = (ranges.groupBy("_range").agg(F.min_by(F.struct(key.alias("key"), carried.alias("row")), F.struct(*keys, *order)).alias("first"))
              .select("_range", F.lead("first").over(Window.orderBy("_range")).alias("_ahead")))
    following = F.coalesce(F.lead(carried).over(within), F.when(key.eqNullSafe(F.col("_ahead.key")), F.col("_ahead.row")))
    return (ranges.join(F.broadcast(firsts), "_range", "left").withColumn("_next", following)
            .select(*df.columns, *[F.col(f"_next.{c}").alias(prefix + c) for c in carry]))


def last_value_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        out_col: str) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` among rows with the same keys at or before
    each row in ascending ``order`` (a forward fill)."""
    ranges = _ranges(df, keys, order)
    key = F.struct(*keys)
    within = (Window.partitionBy("_range", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = ranges.withColumn(out_col, F.last(value, ignorenulls=True).over(within))
    ends = filled.groupBy("_range").agg(F.min(key).alias("first"), F.max(key).alias("last"),
                                        F.max_by(F.struct(F.col(out_col).alias("value")), F.struct(*keys, *order)).alias("end"))
    # A key that fills whole ranges hands its last value on through all of them.
    same_key = Window.partitionBy("last").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.orderBy("_range")
    handed = (ends.withColumn("run", F.last("end.value", ignorenulls=True).over(same_key))
              .select("_range", F.col("first").alias("_key"), F.when(F.lag("last").over(in_order).eqNullSafe(F.col("first")),
                                                                   F.lag("run").over(in_order)).alias("_handed")))
    return (filled.join(F.broadcast(handed), "_range", "left")
            .select(*df.columns, F.coalesce(out_col, F.when(key.eqNullSafe(F.col("_key")), F.col("_handed"))).alias(out_col)))


def number_runs(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int, out_col: str = "run_no") -> DataFrame:
    """Add ``out_col``: the number, from 1, of each row's run within its key. Rows are taken by ``time``,
    and one that comes more than ``gap_seconds`` after the row before starts a new run."""
    ranges = _ranges(df, keys, [time])
    key, in_order = F.struct(*keys), Window.orderBy("_range")
    within = Window.partitionBy("_range", *keys).orderBy(time)
    ends = (ranges.groupBy("_range").agg(F.max(F.struct(key.alias("key"), F.col(time).alias("time"))).alias("end"))
            .select("_range", F.lag("end").over(in_order).alias("_end_before")))
    before = F.coalesce(F.lag(time).over(within), F.when(key.eqNullSafe(F.col("_end_before.key")), F.col("_end_before.time")))
    marked = (ranges.join(F.broadcast(ends), "_range", "left").withColumn("_before", before)
              .withColumn("_starts", F.when(F.col("_before").isNull() | (F.col(time) > F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("_before"))), 1).otherwise(0)))
    started = (marked.groupBy("_range", *keys).agg(F.sum("_starts").alias("n"))
               .groupBy("_range").agg(F.min(key).alias("first"), F.max(key).alias("last"), F.max_by("n", key).alias("n")))
    # A key that fills whole ranges hands the number of its runs so far on through all of them.
    same_key = Window.partitionBy("last").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed = (started.withColumn("so_far", F.sum("n").over(same_key))
              .select("_range", F.col("first").alias("_key"),
                      F.when(F.lag("last").over(in_order).eqNullSafe(F.col("first")), F.lag("so_far").over(in_order)).alias("_handed")))
    earlier = F.coalesce(F.when(key.eqNullSafe(F.col("_key")), F.col("_handed")), F.lit(0))
    return (marked.join(F.broadcast(handed), "_range", "left")
            .select(*df.columns, (earlier + F.sum("_starts").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("int").alias(out_col)))
