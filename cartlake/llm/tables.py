"""Reading the corpus tables, keeping intermediate results, and joins that fit their sides' sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import new_work_dir, prepare

#: Largest table, in bytes of plain rows, that a join may copy to every executor.
BROADCAST_BYTES = 48 << 20
#: Rows and bytes that Spark hands to a Python worker at once; texts are long, so its own defaults take much memory.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20)}


def _small_batches(spark: SparkSession) -> None:
    for key, value in BATCH.items():
        spark.conf.set(key, value)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    _small_batches(prepare(spark))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs one task of
    the next step and not the whole history.
    """
    _small_batches(df.sparkSession)
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_to_large(large: DataFrame, small: DataFrame, on, how: str = "inner", row_bytes: int = 64) -> DataFrame:
    """Join a saved table to a larger one that should not be shuffled.

    The saved table is copied to the executors if its rows, at ``row_bytes``
    each, fit in ``BROADCAST_BYTES``. Beyond that the same join runs by
    shuffle, with adaptive execution splitting hot keys.
    """
    if small.count() * row_bytes <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return large.join(small, on, how)


def text_key(text: str = "text"):
    """A hash that tells apart rows which repeat an id with another text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def unused(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column is called so; case does not count."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
