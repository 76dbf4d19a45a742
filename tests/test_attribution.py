"""Attribution, campaign return, lead funnel and person labels with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from liftmart.operators import attribution, journeys
from tests.test_mart_fixtures import CUSTOMERS, ORDERS, PAYMENTS, TOUCHES

T = dt.datetime


def _touch(customer, session, day, channel, campaign, cost):
    return (customer, session, T(2023, 1, day), channel, campaign, "t", 1, 0, cost, "mobile", "SP")


@pytest.fixture(scope="module")
def tables(spark):
    """a converts between touches, b buys before its only touch, c buys after 35 days."""
    touches = [
        _touch("a", "s1", 1, "Email", "k1", 1.0), _touch("a", "s2", 5, "Display", "k2", 3.0),
        _touch("a", "s2", 5, "Display", "k2", 3.0), _touch("a", "s3", 20, "Direct", "k2", 1.0),
        _touch("b", "s4", 4, "Email", "k1", 2.0), _touch("c", "s5", 1, "Direct", "k2", None),
    ]
    orders = [
        ("a1", "a", T(2023, 1, 10), "delivered"), ("a2", "a", T(2023, 3, 1), "canceled"),
        ("b1", "b", T(2023, 1, 3), "delivered"), ("c1", "c", T(2023, 2, 5), "delivered"),
    ]
    paid = [("a1", 100.0, 1), ("a1", None, 1), ("a2", 50.0, 1), ("b1", 20.0, 1), ("c1", 70.0, 1)]
    return spark.createDataFrame(touches, TOUCHES), spark.createDataFrame(orders, ORDERS), spark.createDataFrame(paid, PAYMENTS)


def _rows(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_credit_goes_to_touches_before_the_purchase(tables):
    assert _rows(attribution.attribution_summary(*tables)) == {
        "Email": (1, 0, 150, 0), "Display": (0, 1, 0, 150), "Direct": (0, 0, 0, 0), None: (1, 1, 20, 20),
    }


def test_campaigns_are_ranked_by_return(spark, tables):
    campaigns = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "campaign_id string")
    assert _rows(attribution.campaign_roi(campaigns, *tables)) == {
        "k1": (3, 2, 2, 170, pytest.approx(167 / 3), 1), "k2": (4, 1, 0, 0, -1, 2), "k3": (0, 0, 0, 0, None, None),
    }


def test_accounts_and_persons(spark, tables):
    touches, orders, _ = tables
    shoppers = spark.createDataFrame([("a", "u", "x", "SP"), ("d", "v", "x", "SP"), ("c", "w", "x", "SP")], CUSTOMERS)
    assert _rows(attribution.customer_touch_channels(shoppers, touches)) == {
        "a": ("Email", "Direct"), "c": ("Direct", "Direct"), "d": (None, None),
    }
    # one person's accounts: a touched on day 1, b bought on day 3
    split = spark.createDataFrame([("c", "u", "x", "SP"), ("b", "u", "x", "SP"), ("d", "v", "x", "SP")], CUSTOMERS)
    only_c = touches.where("customer_id = 'c'")
    assert _rows(attribution.person_conversion_labels(split, orders, only_c)) == {"u": (1,), "v": (0,)}
    assert _rows(attribution.person_conversion_labels(shoppers, orders, only_c)) == {"u": (0,), "v": (0,), "w": (0,)}


def test_lead_funnel(spark):
    leads = spark.createDataFrame(
        [("l1", "2023-01-01", "p", "paid"), ("l2", "\t2023-01-02 12:00:00\n", "p", "paid"), ("l3", "n/a", "p", None), ("l4", None, "p", "paid")],
        "mql_id string, first_contact_date string, landing_page_id string, origin string",
    )
    deals = spark.createDataFrame(
        [("l1", "2023-01-11", 5.0), ("l2", "2023-01-04", 7.0), ("l3", "2023-01-04", 0.0), ("other", "2023-01-04", 9.0)],
        "mql_id string, won_date string, declared_monthly_revenue double",
    )
    found = {row.origin: tuple(row[2:]) for row in attribution.lead_funnel(leads, deals).collect()}
    assert found == {"paid": (3, 2, 5.5, 12.0), None: (1, 1, None, 0.0)}


def test_warehouse_summary_counts_touches_without_a_channel(spark):
    rows = [_touch("x", "s1", 1, "Email", "k", None), _touch("x", "s2", 2, None, "k", None), _touch("y", "s3", 1, None, "k", 2.0)]
    found = _rows(journeys.touch_rollup_warehouse(spark.createDataFrame(rows, TOUCHES)))
    assert found == {"x": (T(2023, 1, 1), T(2023, 1, 2), 2, 0, None, 1), "y": (T(2023, 1, 1), T(2023, 1, 1), 1, 0, 2.0, 0)}
