"""The feature mart on small hand-built inputs with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from liftmart.operators import journeys, mart
from liftmart.operators.journeys import ChannelCollisionError, check_channel_slugs

T = dt.datetime

CUSTOMERS = "customer_id string, customer_unique_id string, customer_city string, customer_state string"
ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_status string"
ITEMS = "order_id string, order_item_id long, price double, freight_value double"
PAYMENTS = "order_id string, payment_value double, payment_installments long"
REVIEWS = "order_id string, review_score long"
REVIEWS_ID = "review_id string, order_id string, review_score long"
TOUCHES = (
    "customer_id string, session_id string, touch_timestamp timestamp_ntz, channel string, campaign_id string, "
    "campaign_type string, impression_flag int, click_flag int, cost double, device_type string, geo_region string"
)
SESSIONS = (
    "session_id string, customer_id string, session_start timestamp_ntz, landing_channel string, pages_viewed long, "
    "session_duration_seconds long, add_to_cart_flag int, checkout_started_flag int, purchase_flag int"
)
ASSIGN = "customer_id string, variant string, eligibility_flag int, exposed_flag int"


def test_single_customer_mart(spark):
    df = mart.feature_mart(
        spark.createDataFrame([("k7", "p7", "recife", "PE")], CUSTOMERS),
        spark.createDataFrame(
            [("m1", "k7", T(2019, 3, 4, 9), "shipped"), ("m2", "k7", T(2019, 5, 1, 21), "delivered")], ORDERS
        ),
        spark.createDataFrame([("m1", 1, 30.0, 4.0), ("m1", 2, 20.0, 6.0), ("m2", 1, 75.0, 12.0)], ITEMS),
        spark.createDataFrame([("m1", 60.0, 1), ("m2", 50.0, 1), ("m2", 37.0, 3)], PAYMENTS),
        spark.createDataFrame([("m1", 3), ("m2", 5)], REVIEWS),
        spark.createDataFrame(
            [
                ("k7", "v1", T(2019, 2, 20, 12), "Display", "k", "t", 1, 0, 0.5, "desktop", "PE"),
                ("k7", "v2", T(2019, 3, 1, 8), "Email", "k", "t", 1, 1, 0.25, "mobile", "PE"),
            ],
            TOUCHES,
        ),
        spark.createDataFrame(
            [
                ("v1", "k7", T(2019, 2, 20, 12), "Display", 2, 60, 1, 0, 0),
                ("v2", "k7", T(2019, 3, 1, 8), "Email", 6, 180, 1, 1, 1),
            ],
            SESSIONS,
        ),
        spark.createDataFrame([("k7", "control", 1, 0)], ASSIGN),
    )
    assert len(df.columns) == 42
    [row] = df.collect()
    expected = {
        "order_count": 2, "total_revenue": 147, "avg_order_value": 73.5, "avg_review_score": 4,
        "avg_items_per_order": 1.5, "avg_freight_value": 11, "num_touches": 2, "total_marketing_cost": 0.75,
        "impressions_display": 1, "clicks_display": 0, "clicks_email": 1, "avg_pages_viewed": 4,
        # 61 days 13 hours, 11 days 21 hours and 58 days 12 hours
        "days_since_last_touch": 61, "days_from_first_touch_to_purchase": 11, "min_days_to_next": 58,
        "touch_to_click_rate": 0.5, "cart_rate": 1, "checkout_rate": 0.5, "purchase_session_rate": 0.5,
        "converted_30d": 1, "retained_180d": 1, "is_treatment": 0, "exposed_flag": 0,
    }
    assert {name: row[name] for name in expected} == expected


def _edge_inputs(spark):
    customers = spark.createDataFrame(
        [(c, f"u{c}", f"city {c}", "SP") for c in "abcde"], CUSTOMERS
    )
    orders = spark.createDataFrame(
        [
            ("a1", "a", T(2018, 2, 1, 1), "delivered"),
            ("a2", "a", T(2018, 7, 31, 12), "delivered"),
            ("b1", "b", T(2018, 2, 1), "delivered"),
            ("b2", "b", T(2018, 8, 1), "delivered"),
            ("c1", "c", T(2018, 3, 1, 11), "delivered"),
            ("c2", "c", T(2018, 3, 1, 11), "delivered"),
            ("e1", "e", None, "created"),
        ],
        ORDERS,
    )
    items = spark.createDataFrame([], ITEMS)
    payments = spark.createDataFrame(
        [("a1", 60.0, 1), ("a1", 40.0, 1), ("b1", 50.0, 1), ("b2", None, 1)], PAYMENTS
    )
    reviews = spark.createDataFrame([("r1", "a1", 5), ("r2", "a1", 3), ("r3", "a2", 1)], REVIEWS_ID)
    touches = spark.createDataFrame(
        [
            ("a", "sa", T(2018, 1, 1, 23), "Email", "k", "t", 1, 1, 1.0, "mobile", "SP"),
            ("b", "sb", T(2018, 1, 1), "Paid Search", "k", "t", 1, 0, 1.0, "mobile", "SP"),
            ("c", "sc1", T(2018, 3, 1, 12), "Email", "k", "t", 1, 1, 1.0, "mobile", "SP"),
            ("c", "sc2", T(2018, 8, 1, 6), None, "k", "t", 1, 1, 1.0, "mobile", "SP"),
        ],
        TOUCHES,
    )
    sessions = spark.createDataFrame([], SESSIONS)
    assignments = spark.createDataFrame(
        [("a", "treatment", 1, 1), ("b", "control", 1, 1), ("c", "treatment", 0, 1)], ASSIGN
    )
    return customers, orders, items, payments, reviews, touches, sessions, assignments


EXPECTED = {
    "order_count": (2, 2, 2, 0, 1),
    "total_revenue": (100, 50, 0, 0, 0),
    "avg_order_value": (100, 25, 0, 0, 0),
    "avg_review_score": (2.5, 0, 0, 0, 0),
    "num_touches": (1, 1, 1, 0, 0),
    "touch_to_click_rate": (1, 0, 2, 0, 0),
    "days_since_last_purchase": (0, 0, 152, 0, 0),
    "days_since_last_touch": (211, 212, -1, 0, 0),
    "days_from_first_touch_to_purchase": (30, 31, -1, 0, 0),
    "converted_30d": (1, 0, 1, 0, 0),
    "min_days_to_next": (180, 181, 0, 0, 0),
    "retained_180d": (1, 0, 1, 0, 0),
    "variant": ("treatment", "control", "treatment", "control", "control"),
    "eligibility_flag": (1, 1, 0, 0, 0),
}


def test_mart_edge_cases(spark):
    df = mart.feature_mart(*_edge_inputs(spark))
    rows = {r["customer_id"]: r.asDict() for r in df.collect()}
    assert sorted(rows) == list("abcde")
    for column, values in EXPECTED.items():
        got = tuple(rows[c][column] for c in "abcde")
        assert got == values, (column, got, values)
    assert rows["e"]["first_purchase"] is None and rows["d"]["first_touch"] is None
    assert df.columns == mart.mart_columns(["Email", "Paid Search"])


def test_core_mart_counts_revenue_per_review(spark):
    customers, orders, items, payments, reviews, touches, sessions, _ = _edge_inputs(spark)
    rows = {
        r["customer_id"]: r
        for r in mart.core_mart(customers, orders, items, payments, reviews, touches, sessions).collect()
    }
    assert rows["a"]["total_revenue"] == 200
    assert rows["a"]["avg_review_score"] == 3.0
    assert rows["c"]["num_touches"] == 2 and rows["d"]["num_touches"] is None
    assert len(mart.core_mart(customers, orders, items, payments, reviews, touches, sessions).columns) == 22


def test_model_features_in_order():
    channels = ["Affiliate", "Direct", "Display", "Email", "Organic Search", "Paid Search", "Paid Social"]
    features = mart.model_features(channels)
    assert len(features) == 44
    assert [n for n, _ in features[:3]] == ["customer_city", "customer_state", "order_count"]
    assert features[-1] == ("is_treatment", "numeric")
    assert [n for n, r in features if r == "categorical"] == ["customer_city", "customer_state", "variant"]
    assert len(mart.propensity_covariates(channels)) == 42


def test_colliding_channels_are_refused():
    with pytest.raises(ChannelCollisionError, match="paid_search"):
        check_channel_slugs(["Paid Search", "paid search"])


def test_pivot_of_thousands_of_channels(spark):
    """Each of 3,000 made-up channels gets its column; the plan has no aggregate for each."""
    channels = [f"Ch {k:04d}" for k in range(3000)]
    rows = [(f"c{k % 7}", f"s{k}", T(2020, 1, 1), channels[k], "k", "t", 1, k % 2, None, "d", "g") for k in range(3000)]
    wide = journeys.pivot_clicks(spark.createDataFrame(rows, TOUCHES), channels)
    found = {row[0]: row for row in wide.collect()}
    assert wide.columns == ["customer_id", *(f"clicks_ch_{k:04d}" for k in range(3000))] and len(found) == 7
    for k in (0, 1, 8, 2999):
        assert [found[f"c{c}"][k + 1] for c in range(7)] == [k % 2 if k % 7 == c else 0 for c in range(7)]
