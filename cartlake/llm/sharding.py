"""Dealing rows into shards by jump consistent hashing.

A row's key seeds a row of random numbers, and these say at which shard counts
the row moves: from shard b it jumps on to floor((b + 1) / r) for the next random
r. Its shard is the last stop below the number of shards. So no table of shards
is needed, shards get equal shares of the keys, and when shards are added, rows
move only into the new ones.

Null keys and repeated keys are keys like any other: all their rows share one
shard. Empty tables give empty results. Columns of the table that are called like
a new one are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.tables import read, saved

#: Stops computed for a key. A key has about ln(shards) of them, so one in 10**20 keys would need more;
#: it would stay at the last one, whatever the number of shards.
STOPS = 64
#: Rows that are numbered together.
BLOCK = 1 << 17


def _draw(key: Column, step: Column) -> Column:
    """The random number of a key for one of its steps, above 0 and at most 1."""
    return (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))


def stops(key: Column, shards: int) -> Column:
    """``shard``, the key's last stop below ``shards``, and ``next``, the stop after it."""

    def jump(at: Column, step: Column) -> Column:
        on = F.floor((at["next"] + 1) / _draw(key, step))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), on.alias("next"))).otherwise(at)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, STOPS))), start, jump)


def sharded(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """All rows with their ``shard``, and ``grown_shard``, where they go when one more shard is added."""
    if shards < 1:
        raise ValueError("rows need at least one shard")
    found = rows.withColumn("shard", stops(F.col(key), shards))
    grown = F.when(F.col("shard.next") == shards, shards).otherwise(F.col("shard.shard"))
    return found.withColumn("grown_shard", grown.cast("int")).withColumn("shard", F.col("shard.shard").cast("int"))


def numbered(rows: DataFrame) -> DataFrame:
    """Rows that have a ``shard``, with a gapless ``slot`` from 0 in each shard, in the order of the input.

    Rows are numbered in blocks of neighbouring rows, and each block starts where
    the counts of the blocks before it end. So neither a large shard nor a frequent
    key ever passes through one task.
    """
    place = F.monotonically_increasing_id()
    rows = saved(rows.withColumn("_place", place), "shards").withColumn("_block", F.floor(F.col("_place") / BLOCK))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_place")) - 1
    return (
        rows.withColumn("_inside", inside)
        .join(first, ["shard", "_block"])
        .withColumn("slot", F.col("_first") + F.col("_inside"))
        .drop("_place", "_block", "_inside", "_first")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of ``documents`` among eight by its id, its slot there, and its shard among nine."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return numbered(sharded(docs, "doc_id", 8)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
