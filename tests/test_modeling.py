"""Split, preprocessing, metrics, model round trip and propensity weighting on small built inputs."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from liftmart.operators import effects


def _labels(spark, n_pos, n_neg):
    rows = [(f"c{i:05d}", 1) for i in range(n_pos)] + [(f"d{i:05d}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "customer_id string, converted_30d int")


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_ap(pairs):
    positives = sum(y for _, y in pairs)
    ap = 0.0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        at = [(t, y) for t, y in pairs if t >= s]
        tp = sum(y for _, y in at)
        new_pos = sum(y for t, y in pairs if t == s)
        ap += (new_pos / positives) * (tp / len(at))
    return ap


FEATURES = [("x", "numeric"), ("city", "categorical")]


def _training_rows(spark, n=300, label_of=lambda x, c: int(x > 0.6)):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        x = rng.random()
        c = rng.choice(["north", "south", "east"])
        rows.append((f"k{i}", x, c, label_of(x, c)))
    return spark.createDataFrame(rows, "customer_id string, x double, city string, y int")


def test_iptw_removes_planted_confounding(spark):
    # made-up population: a covariate raises both the chance of treatment and of converting;
    # treatment itself has no effect
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        x = rng.random()
        treated = int(rng.random() < 0.2 + 0.6 * x)
        converted = int(rng.random() < 0.1 + 0.5 * x)
        rows.append((f"c{i}", x, treated, converted, 1))
    mart = spark.createDataFrame(rows, "customer_id string, x double, is_treatment int, converted_30d int, "
                                 "eligibility_flag int")
    report = effects.causal_effect_report(mart, [("x", "numeric")]).first()
    assert report["naive_difference"] > 0.05
    assert abs(report["iptw_ate"]) < 0.03
    assert math.isclose(report["iptw_ate"], report["iptw_treatment_rate"] - report["iptw_control_rate"])


def test_single_arm_is_refused(spark):
    mart = spark.createDataFrame([("a", 1.0, 1, 0, 1), ("b", 2.0, 1, 1, 1)],
                                 "customer_id string, x double, is_treatment int, converted_30d int, "
                                 "eligibility_flag int")
    with pytest.raises(effects.SingleArmError):
        effects.propensity_scores(mart, [("x", "numeric")])


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(0.01,), (0.5,), (0.99,), (None,)], "e double")
    assert [r[0] for r in df.select(effects.clip(F.col("e"))).collect()] == [0.05, 0.5, 0.95, None]
