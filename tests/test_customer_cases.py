"""Calibration, outcome drivers, snapshots, forecasts and experiment checks on small made-up customers and against SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from liftmart.operators import experiment_checks, monitoring

T = dt.datetime
SHOPPERS = "customer_id string, customer_unique_id string"
ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"
TOUCHES = "customer_id string, session_id string, touch_timestamp timestamp_ntz, received_at timestamp_ntz, click_flag int, cost double"
SESSIONS = (
    "customer_id string, session_id string, session_start timestamp_ntz, pages_viewed long, add_to_cart_flag int, "
    "checkout_started_flag int, purchase_flag int"
)
PAYMENTS = "order_id string, payment_sequential long, payment_value double, payment_installments long"
ASSIGNED = "customer_id string, experiment_id string, variant string, eligibility_flag int, exposed_flag int"


def test_separation_is_the_share_of_pairs(spark):
    draw = random.Random(5)
    rows = [(draw.randint(0, 5), draw.choice([None, 1.5, -2.0]), 7, int(draw.random() < 0.4), 0) for _ in range(200)]
    found = monitoring.outcome_drivers(spark.createDataFrame(rows, "a int, b double, c int, won int, lost int"), ["a", "b", "c"], ["won", "lost"])
    found = {(row.outcome, row.feature): tuple(row[2:]) for row in found.collect()}
    for k, name in enumerate("abc"):
        yes, no = ([row[k] or 0 for row in rows if row[3] == side] for side in (1, 0))
        pairs = sum((y > n) + (y == n) / 2 for y in yes for n in no) / len(yes) / len(no)
        assert found["won", name] == pytest.approx((sum(yes) / len(yes), sum(no) / len(no), pairs))
        assert found["lost", name][0] is None and found["lost", name][2] is None


def test_value_of_an_experiment_by_hand(spark):
    shoppers = spark.createDataFrame([(c, c) for c in "abcdef"], SHOPPERS)
    orders = spark.createDataFrame([("1", "a", None), ("2", "a", None), ("3", "c", None), ("4", "d", None)], ORDERS)
    payments = spark.createDataFrame([("1", 1, 30.0, 1), ("1", 1, 30.0, 1), ("2", 1, 10.0, 1), ("3", 1, 100.0, 1)], PAYMENTS)
    rows = [("a", None, 1, 1), ("b", "control", 1, 1), ("c", "treatment", 1, 1), ("d", "treatment", 1, 1), ("e", "treatment", 1, 0), ("f", "treatment", 0, 1)]
    assigned = spark.createDataFrame([(c, "x", *rest) for c, *rest in rows], ASSIGNED)
    found = {row.variant: tuple(row[1:]) for row in experiment_checks.exposed_customer_value(shoppers, orders, payments, assigned, "x").collect()}
    # means 20 and 50, variances 800 and 5000, two customers each
    p_value = math.erfc(30 / math.sqrt(2900) / math.sqrt(2))
    assert found == {"control": pytest.approx((2, 20, 20, 30, p_value)), "treatment": pytest.approx((2, 50, 100, 30, p_value))}
    one = experiment_checks.exposed_customer_value(shoppers, orders, payments, assigned.where("variant = 'treatment'"), "x").first()
    assert (one.revenue_lift, one.p_value) == (0, 1)
