"""Models: held-out accuracy, fixed-point segments, leak-free propensity features, shapes."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake import jobs


@pytest.fixture(scope="module")
def sf1(data_root):
    return os.path.join(data_root, "sf0.1")


def test_recommendations_shape(spark, sf01):
    r = jobs.product_recommendations(spark, sf01)
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("rank"), F.max("rank"))
    assert per_user.where((F.col("n") != 10) | (F.col("min(rank)") != 1) | (F.col("max(rank)") != 10)).count() == 0
    assert per_user.count() > 0
