"""Mergeable sketches and reproducible sampling.

Distinct counts use Spark's HLL sketches (``hll_sketch_agg``): each group's
sketch is a few kilobytes whatever the data size, repeats never add to it,
and sketches of days can be merged into weeks or months with
``hll_union_agg`` without touching events again. Quantiles use Spark's
``percentile_approx``, whose answers are values of the data within a stated
rank error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of HLL buckets: 2**14 buckets give about 0.8% relative standard error.
DEFAULT_LG_K = 14


def distinct_sketch(c: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: an HLL sketch (binary) of the distinct non-null values."""
    return F.hll_sketch_agg(c, lg_k)


def sketch_estimate(sketch: str | Column) -> Column:
    """The distinct count an HLL sketch stands for."""
    return F.hll_sketch_estimate(sketch)


def merged_estimate(sketch: str | Column) -> Column:
    """Aggregate: the distinct count of the union of several sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def unit_hash(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the key and the seed, spread uniformly."""
    h = F.xxhash64(F.lit(seed), key if isinstance(key, Column) else F.col(key))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
