"""The build-features job, the warehouse mart, and the rollups they are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftmart.operators import commerce, journeys, mart
from liftmart.session import run_dir
from liftmart.sources.sinks import write_table
from liftmart.sources.tables import REQUIRED_TABLES, check_raw_sources, read_tables

MART_INPUTS = [
    "shoppers", "purchases", "basket_lines", "payments", "reviews", "touchpoints", "web_sessions", "assignments",
]


def feature_mart(spark: SparkSession, root: str) -> DataFrame:
    """The 52-column per-customer feature mart as a lazy DataFrame."""
    t = read_tables(spark, root, MART_INPUTS)
    return mart.feature_mart(*(t[name] for name in MART_INPUTS))


def build_feature_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The build-features job: check the raw tables, build the mart, write it, return what was written.

    Fails once, naming every absent raw table, before any work starts. The
    mart becomes the current version of ``out`` (default: a fresh folder under
    the shared folder) and is read back, so later jobs start from the stored
    table rather than recomputing its lineage.
    """
    check_raw_sources(spark, root, REQUIRED_TABLES)
    out = out or run_dir(spark, "feature-mart")
    return write_table(feature_mart(spark, root), out)


def build_core_mart(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse mart: review-grain order rollup, touch and session rollups per account."""
    names = ["shoppers", "purchases", "basket_lines", "payments", "reviews", "touchpoints", "web_sessions"]
    t = read_tables(spark, root, names)
    return mart.core_mart(*(t[name] for name in names))


def model_feature_list(spark: SparkSession, root: str) -> DataFrame:
    """Ordered model features with their roles; depends on the channels seen in touches."""
    touches = read_tables(spark, root, ["touchpoints"])["touchpoints"]
    return mart.feature_list_frame(spark, mart.model_features(journeys.observed_channels(touches)))


def propensity_covariate_list(spark: SparkSession, root: str) -> DataFrame:
    """Ordered covariates of the treatment propensity model."""
    touches = read_tables(spark, root, ["touchpoints"])["touchpoints"]
    return mart.feature_list_frame(spark, mart.propensity_covariates(journeys.observed_channels(touches)))


def channel_columns(spark: SparkSession, root: str) -> DataFrame:
    """Observed channels with their mart column names; fails on colliding names."""
    return journeys.channel_columns(spark, read_tables(spark, root, ["touchpoints"])["touchpoints"])


def _orders(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, ["purchases", "basket_lines", "payments", "reviews"])


def order_item_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with lines: price, freight and line count."""
    return commerce.order_item_rollup(read_tables(spark, root, ["basket_lines"])["basket_lines"])


def order_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with payments: total paid and largest installment count."""
    return commerce.order_payment_rollup(read_tables(spark, root, ["payments"])["payments"])


def order_review_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per order."""
    return commerce.order_review_rollup(read_tables(spark, root, ["reviews"])["reviews"])


def review_rollup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per review id and order."""
    return commerce.review_rollup_by_id(read_tables(spark, root, ["reviews"])["reviews"])


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its rollups attached."""
    t = _orders(spark, root)
    return commerce.order_fact(t["purchases"], t["basket_lines"], t["payments"], t["reviews"])


def order_fact_by_review(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse order fact at order and review-id grain."""
    t = _orders(spark, root)
    return commerce.order_fact_by_review(t["purchases"], t["basket_lines"], t["payments"], t["reviews"])


def customer_order_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing customer: order history summary."""
    return commerce.customer_order_rollup(order_fact(spark, root))


def customer_order_rollup_by_review(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing customer: the warehouse order summary at review grain."""
    return commerce.customer_order_rollup_by_review(order_fact_by_review(spark, root))


def as_of_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest purchase time over all orders."""
    return commerce.as_of_date(read_tables(spark, root, ["purchases"])["purchases"])


def next_purchase(spark: SparkSession, root: str) -> DataFrame:
    """For every order, the time of the same customer's next order."""
    return commerce.next_purchase(read_tables(spark, root, ["purchases"])["purchases"])


def min_repeat_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing customer, the shortest whole-day gap between consecutive dated orders."""
    return commerce.min_repeat_gap(read_tables(spark, root, ["purchases"])["purchases"])


def customer_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per account: first and last purchase and distinct order count."""
    t = read_tables(spark, root, ["shoppers", "purchases"])
    return commerce.customer_purchase_profile(t["shoppers"], t["purchases"])


def touch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per touched customer: touch summary."""
    return journeys.touch_rollup(read_tables(spark, root, ["touchpoints"])["touchpoints"])


def touch_rollup_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer touch summary as the warehouse keeps it."""
    return journeys.touch_rollup_warehouse(read_tables(spark, root, ["touchpoints"])["touchpoints"])


def pivot_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions per customer and observed channel."""
    return journeys.pivot_impressions(read_tables(spark, root, ["touchpoints"])["touchpoints"])


def pivot_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per customer and observed channel."""
    return journeys.pivot_clicks(read_tables(spark, root, ["touchpoints"])["touchpoints"])


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per visiting customer: session summary."""
    return journeys.session_rollup(read_tables(spark, root, ["web_sessions"])["web_sessions"])


def export_journeys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Touches numbered per customer in time order; with ``out``, written sorted.

    The written files are range-partitioned and sorted by customer, time and
    session id, so reading them in file order gives the journeys in order.
    """
    journeys_df = journeys.export_journeys(read_tables(spark, root, ["touchpoints"])["touchpoints"])
    if out:
        return write_table(journeys_df.orderBy("customer_id", "touch_timestamp", "session_id"), out)
    return journeys_df


def export_journeys_saved(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the journeys to ``out`` (default: a fresh folder under the shared folder) and return them."""
    return export_journeys(spark, root, out or run_dir(spark, "journeys"))
