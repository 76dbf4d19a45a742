"""Medians, frequent texts, category numbers and running totals against plain Python."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from liftmart.operators.ordered import totals_before


@pytest.fixture(scope="module")
def columns():
    """Columns that are hard for a search by value: skewed, tied at the middle, nearly equal, with and without gaps."""
    draw = random.Random(3)
    return {
        "spread": [draw.lognormvariate(0, 9) for _ in range(4999)],
        "halves": [1.0] * 2500 + [2.0] * 2500,
        "off_by_one": [1.0] * 2501 + [2.0] * 2500,
        "close": [1 + draw.random() * 1e-12 for _ in range(5000)],
        "few": [3.0, -4.0, None, float("nan"), 10.5, 7.25],
        "one": [None, 5.0],
        "infinite": [float("-inf")] * 10 + [0.5] + [float("inf")] * 9,
        "none": [None, float("nan")],
    }


def test_close_scores_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scores = [(0.5 + k / 1e7, k % 3) for k in range(4000)]
        found = totals_before(spark.createDataFrame(scores, "s double, n long"), [F.col("s").desc()], ["n"])
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({row.task for row in rows}) > 1
    total = 0
    for row in sorted(rows, key=lambda row: -row.s):
        assert row.before_n == total
        total += row.n
