"""Shards of near-equal byte size that never split copies of a text.

Texts are ordered by a hash range that keeps equal texts together: each of the 65,536 ranges is an
atomic group. The smallest shard capacity that a contiguous partition of the ordered group sizes
can keep is found by binary search, checking each capacity greedily, and the groups are cut there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

GROUPS = 1 << 16
SHARDS = 16
#: Rows numbered together; no task numbers more rows of a shard at once.
CHUNK_BITS = 14


def atomic_group(text: str) -> Column:
    """The text's place in the order: equal texts share it. A null text counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(GROUPS)).cast("int")


def byte_size(text: str) -> Column:
    """UTF-8 bytes of the text plus one, so that empty rows also weigh."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


#: The smallest capacity for which greedy filling needs at most ``shards`` shards. ``sizes`` is the
#: ordered array of (grp, size).
_CAPACITY = """
WITH bounds AS (
  SELECT sizes, aggregate(sizes, 0L, (a, g) -> a + g.size) AS total,
         aggregate(sizes, 0L, (a, g) -> greatest(a, g.size)) AS largest FROM {groups})
SELECT aggregate(sequence(1, 63),
  named_struct('low', greatest(largest, (total + {shards} - 1) div {shards}), 'high', total div {shards} + largest + 1),
  (r, i) -> CASE
    WHEN r.low >= r.high THEN r
    WHEN aggregate(sizes, named_struct('shards', 1, 'fill', 0L), (a, g) ->
           IF(a.fill + g.size > (r.low + r.high) div 2,
              named_struct('shards', a.shards + 1, 'fill', g.size),
              named_struct('shards', a.shards, 'fill', a.fill + g.size))).shards <= {shards}
    THEN named_struct('low', r.low, 'high', (r.low + r.high) div 2)
    ELSE named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high) END).high AS capacity
FROM bounds
"""

#: Greedy filling at a capacity: the first group of every shard but the first.
_CUTS = """
SELECT aggregate(sizes, named_struct('fill', 0L, 'cuts', cast(array() AS array<int>)), (a, g) ->
  IF(a.fill + g.size > {capacity},
     named_struct('fill', g.size, 'cuts', array_append(a.cuts, g.grp)),
     named_struct('fill', a.fill + g.size, 'cuts', a.cuts))).cuts AS cuts
FROM {groups}
"""


def shard_cuts(groups: DataFrame, shards: int = SHARDS) -> list[int]:
    """First group of each shard but the first, for a table of (grp int, size bigint) rows with at
    most ``GROUPS`` groups. Fewer cuts than ``shards - 1`` mean that the last shards stay empty."""
    spark = groups.sparkSession
    sizes = groups.groupBy("grp").agg(F.sum("size").alias("size"))
    row = sizes.agg(F.sort_array(F.collect_list(F.struct("grp", "size"))).alias("sizes"))
    capacity = spark.sql(_CAPACITY, groups=row, shards=int(shards)).first()["capacity"]
    return list(spark.sql(_CUTS, groups=row, capacity=int(capacity)).first()["cuts"])


def shard_column(group: Column, cuts: list[int]) -> Column:
    """Number of cuts at or below the group."""
    return sum((F.when(group >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``,
    the row's place in its shard, gapless from 0.

    Null texts count as empty; rows repeated as a whole get slots of their own. Where one text's
    copies outweigh an equal share, their shard is larger and the others stay as even as they can.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(doc_id).alias("doc_id"), byte_size(text).alias("size"),
                       F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), atomic_group(text).alias("grp"))
    slim = materialize(spark, slim.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    placed = (slim.withColumn("shard", shard_column(F.col("grp"), shard_cuts(slim, shards)))
              .withColumn("chunk", F.shiftright("row", CHUNK_BITS)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row")) - 1
    return (placed.withColumn("local", local).join(offsets, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("local")).alias("slot")))


def write_shards(docs: DataFrame, path: str, text: str = "text", shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet under ``path``, one ``shard=N`` folder per shard, all copies of a
    text in one. The target must not exist."""
    sized = docs.select(byte_size(text).alias("size"), atomic_group(text).alias("grp"))
    cuts = shard_cuts(sized, shards)
    docs.withColumn("shard", shard_column(atomic_group(text), cuts)).write.partitionBy("shard").parquet(path)


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of ``documents``, by near-equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
