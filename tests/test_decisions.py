"""Budget division, balance, drift, uplift and event loading on small rows with known answers."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftmart.operators import budget, monitoring, uplift
from liftmart.sources import UnreadableTimeError, events


def _rows(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_curve_follows_a_bend():
    spend = np.linspace(0, 10, 101)
    start, lengths, slopes = budget.fit_curve(spend, np.minimum(spend, 6.04) * 2 + 1, np.ones(101))
    at = [start + (np.clip(x - (np.cumsum(lengths) - lengths), 0, lengths) * slopes).sum() for x in (0, 3, 10)]
    assert at == pytest.approx([1, 7, 13.08], abs=0.05)
    assert (np.diff(slopes) <= 1e-12).all() and slopes.min() >= 0 and lengths.sum() == pytest.approx(10)
    assert budget.fit_curve(np.zeros(2), np.array([1.0, 0.0]), np.array([1.0, 3.0]))[0] == pytest.approx(0.25)


def test_budget_moves_to_the_channel_that_converts(spark):
    """Each dollar a day in Good brings a customer who buys; Bad brings none."""
    touches, orders = [], []
    for day in range(1, 21):
        for channel, amount in (("Good", day % 4), ("Bad", 2)):
            for k in range(amount):
                name = f"{channel}{day}-{k}"
                touches.append((name, name, dt.datetime(2023, 1, day), channel, 1.0))
                if channel == "Good":
                    orders.append((name, name, dt.datetime(2023, 1, day)))
    touches += [touches[0], ("n", "n", dt.datetime(2023, 1, 3), None, 9.0), ("f", "f", dt.datetime(2023, 1, 3), "Free", None)]
    found = _rows(budget.optimize_channel_budget(
        spark.createDataFrame(touches, "customer_id string, session_id string, touch_timestamp timestamp_ntz, channel string, cost double"),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
    ))
    assert found["Good"] == pytest.approx((1.5, 3.0, 1.5, 3.0)) and found["Bad"] == pytest.approx((2.0, 0.5, 0.0, 0.0), abs=1e-9)
    assert found["Free"] == (0, 0, 0, 0) and set(found) == {"Good", "Bad", "Free"}


def test_balance_in_deviations(spark):
    rows = [(1, 1.0, 2.0, 5, 1), (1, 3.0, 4.0, 5, 1), (0, 1.0, 0.0, 5, 0), (0, 1.0, 2.0, 5, 0)]
    found = _rows(monitoring.weighted_balance(
        spark.createDataFrame(rows, "is_treatment int, weight double, x double, same int, apart int"), ["x", "same", "apart"]))
    # both variances are 1; weights move the treated mean from 3 to 3.5
    assert found == {"x": (3, 1, 2, 2.5), "same": (5, 5, 0, 0), "apart": (1, 0, None, None)}


def test_drift_of_numbers_and_texts(spark):
    rows = [(False, 0.0, 1.0, "a", 7)] * 6 + [(False, 5.0, 1.0, "b", 7)] * 4 + [(True, 0.0, 2.0, "a", 7)] * 2 + [(True, 6.0, 3.0, None, 7)] * 6
    records = spark.createDataFrame(rows, "is_current boolean, x double, apart double, t string, same int")
    features = [("x", "numeric"), ("apart", "numeric"), ("same", "numeric"), ("t", "categorical")]
    found = _rows(monitoring.feature_drift(records, features))
    assert found == {
        "x": (10, 8, pytest.approx(0.75)), "apart": (10, 8, 1), "same": (10, 8, 0), "t": (10, 8, pytest.approx(0.75)),
    }
    assert set(_rows(monitoring.feature_drift(records.where("not is_current"), features)).values()) == {(10, 0, None)}


def test_drift_is_within_a_hundredth(spark):
    draw = np.random.default_rng(5)
    groups = [draw.normal(size=20_000), draw.normal(0.3, 1.2, size=700)]
    rows = [(bool(k), float(x)) for k, group in enumerate(groups) for x in group]
    at = np.sort(np.concatenate(groups))
    shares = [np.searchsorted(np.sort(group), at, side="right") / len(group) for group in groups]
    found = monitoring.feature_drift(spark.createDataFrame(rows, "is_current boolean, x double"), [("x", "numeric")]).first()
    assert found.drift == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.01)


def test_uplift_is_found_where_it_was_planted(spark):
    """Made-up customers: with many touches the treatment lifts conversion from a fifth to four fifths."""
    names = (*uplift.BEHAVIOUR, "clicks_email")
    rows = []
    for k in range(2000):
        many, treated = k % 2, k // 2 % 2
        rows.append((f"c{k}", "SP", "treatment" if treated else "control", 1, int(k // 4 % 5 < (4 if many and treated else 1)), *[float(many if name == "num_touches" else 0) for name in names]))
    mart = spark.createDataFrame(rows, "customer_id string, customer_state string, variant string, eligibility_flag int, converted_30d int, " + ", ".join(f"{name} double" for name in names))
    models = {arm: model for arm, (model, _) in uplift.fit_arms(mart).items()}
    found = uplift.score_uplift(mart, models).join(mart, "customer_id").groupBy("num_touches").agg(F.min("uplift"), F.max("uplift"))
    found = _rows(found)
    assert found[0.0] == pytest.approx((0, 0), abs=0.05) and found[1.0] == pytest.approx((0.6, 0.6), abs=0.05)
    with pytest.raises(uplift.EmptyArmError, match="treatment"):
        uplift.fit_arms(mart.where("variant = 'control'"))


def test_events_load_whole_or_not_at_all(spark, tmp_path):
    kind = "session_id string, customer_id string, {} string"
    touches = spark.createDataFrame([("s1", "a", "\t2023-01-02T03:04:05.000006 "), ("s2", "b", ""), ("s2", "b", None)], kind.format("touch_timestamp"))
    sessions = spark.createDataFrame([("s1", "a", "2023-01-02")], kind.format("session_start"))
    found = events.load_marketing_events(touches, sessions, f"{tmp_path}/good").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("touch", "s1", "a", dt.datetime(2023, 1, 2, 3, 4, 5, 6)), ("touch", "s2", "b", None), ("touch", "s2", "b", None),
        ("session", "s1", "a", dt.datetime(2023, 1, 2)),
    ], key=str)
    # an impossible date, made up for the test
    damaged = sessions.withColumn("session_start", F.lit("2023-02-30"))
    with pytest.raises(UnreadableTimeError, match="web_sessions.session_start"):
        events.load_marketing_events(touches, damaged, f"{tmp_path}/bad")
    assert not os.path.exists(f"{tmp_path}/bad")
