"""Labels for training: which documents may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.tables import join_to_large, saved


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, that no model learns from; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents that may be learned from, picked by a hash of their ids, with ``label``.

    An id with contradicting labels is left out.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .where("label = _other")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
        .select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label"))
    )
    known = saved(known, "labels")
    return join_to_large(docs, known, F.col("doc_id") == F.col("_id")).drop("_id")
