"""Data-cleaning, touch-quality and marketing report jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftmart.operators import attribution, budget, cleaning, commerce, marketing, sketches
from liftmart.operators.audience import conversion_labels
from liftmart.operators.modeling import stratified_split as split_rows
from liftmart.session import run_dir
from liftmart.sources.sinks import write_table
from liftmart.sources.tables import REQUIRED_TABLES, read_table, read_tables
from liftmart.sources.tables import check_raw_sources as check_sources


def check_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the required raw tables; fails once naming every absent table."""
    return check_sources(spark, root, REQUIRED_TABLES)


def _clean(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    out = out or run_dir(spark, f"clean-{table}")
    return write_table(cleaning.parse_date_columns(read_table(spark, root, table), table), out)


def clean_purchase_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed purchases table (raw date texts parsed, unreadable as NULL) and return it."""
    return _clean(spark, root, "purchases", out)


def clean_review_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed reviews table and return it; comment texts pass through untouched."""
    return _clean(spark, root, "reviews", out)


def clean_lead_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed leads table and return it."""
    return _clean(spark, root, "leads", out)


def clean_deal_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed deals table and return it."""
    return _clean(spark, root, "deals", out)


def dedupe_touchpoints(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one copy of every touch and return the written table."""
    out = out or run_dir(spark, "touchpoints-deduped")
    return write_table(cleaning.dedupe_touchpoints(read_table(spark, root, "touchpoints")), out)


def touch_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split touches into clean (one copy each) and quarantined (with reasons); return the problem report.

    Both outputs are written under ``out`` (``clean`` and ``quarantined``)
    from one checkpointed pass over the checked touches.
    """
    t = read_tables(spark, root, ["touchpoints", "shoppers", "campaigns"])
    out = out or run_dir(spark, "touch-quarantine")
    checked = cleaning.touch_problems(t["touchpoints"], t["shoppers"], t["campaigns"]).checkpoint(eager=True)
    clean, quarantined = cleaning.split_touches_from(checked, t["touchpoints"].columns)
    write_table(clean, f"{out}/clean")
    write_table(quarantined, f"{out}/quarantined")
    return cleaning.problem_report(checked)


def session_touch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per session id: in touches, in sessions, and whether customer and start agree."""
    t = read_tables(spark, root, ["touchpoints", "web_sessions"])
    return cleaning.session_touch_reconciliation(t["touchpoints"], t["web_sessions"])


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: touches, clicks, click-through rate, spend, cost per click, customers."""
    return marketing.channel_performance(read_table(spark, root, "touchpoints"))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue campaign: activity against the planned budget."""
    t = read_tables(spark, root, ["campaigns", "touchpoints"])
    return marketing.campaign_performance(t["campaigns"], t["touchpoints"])


def daily_channel_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per touch day and channel: touches, clicks, spend, customers."""
    return marketing.daily_channel_activity(read_table(spark, root, "touchpoints"))


def landing_channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per landing channel: sessions, customers and funnel shares."""
    return marketing.landing_channel_funnel(read_table(spark, root, "web_sessions"))


def channel_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: customers reached, converted within 30 days, and the rate."""
    t = read_tables(spark, root, ["purchases", "touchpoints"])
    return marketing.channel_conversion_rates(t["purchases"], t["touchpoints"])


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order: customers, repeaters within 180 days, rate, revenue."""
    t = read_tables(spark, root, ["purchases", "payments"])
    return commerce.monthly_cohort_retention(t["purchases"], t["payments"])


def person_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    """Order history per person across their accounts."""
    t = read_tables(spark, root, ["shoppers", "purchases", "payments"])
    return commerce.person_purchase_profile(t["shoppers"], t["purchases"], t["payments"])


def customer_touch_channels(spark: SparkSession, root: str) -> DataFrame:
    """First-touch and last-touch channel of every account."""
    t = read_tables(spark, root, ["shoppers", "touchpoints"])
    return attribution.customer_touch_channels(t["shoppers"], t["touchpoints"])


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: conversions and revenue credited by first and by last touch."""
    t = read_tables(spark, root, ["touchpoints", "purchases", "payments"])
    return attribution.attribution_summary(t["touchpoints"], t["purchases"], t["payments"])


def campaign_roi(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns ranked by return: spend against revenue of converted customers touched by them first."""
    t = read_tables(spark, root, ["campaigns", "touchpoints", "purchases", "payments"])
    return attribution.campaign_roi(t["campaigns"], t["touchpoints"], t["purchases"], t["payments"])


def optimize_channel_budget(spark: SparkSession, root: str) -> DataFrame:
    """Present and recommended daily spend per channel, with the conversions expected from both."""
    t = read_tables(spark, root, ["touchpoints", "purchases"])
    return budget.optimize_channel_budget(t["touchpoints"], t["purchases"])


def lead_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per lead origin and landing page: leads, closed deals, days to close, declared revenue."""
    t = read_tables(spark, root, ["leads", "deals"])
    return attribution.lead_funnel(t["leads"], t["deals"])


def person_conversion_labels(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day conversion label per person, over all their accounts."""
    t = read_tables(spark, root, ["shoppers", "purchases", "touchpoints"])
    return attribution.person_conversion_labels(t["shoppers"], t["purchases"], t["touchpoints"])


def approx_channel_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per touch day and channel: exact touches and sketched distinct customers."""
    return sketches.approx_channel_reach(read_table(spark, root, "touchpoints"))


def weekly_channel_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per week and channel: sketched distinct customers, merged from daily sketches."""
    return sketches.weekly_channel_reach(read_table(spark, root, "touchpoints"))


def approx_session_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per landing channel: approximate p50 and p90 of duration and pages."""
    return sketches.approx_session_quantiles(read_table(spark, root, "web_sessions"))


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of cost, pages viewed and session duration."""
    t = read_tables(spark, root, ["touchpoints", "web_sessions"])
    return sketches.approx_feature_medians(t["touchpoints"], t["web_sessions"])


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the 30-day conversion label and whether it falls in the 20% test share."""
    t = read_tables(spark, root, ["shoppers", "purchases", "touchpoints"])
    labels = conversion_labels(t["shoppers"], t["purchases"], t["touchpoints"])
    return split_rows(labels, "converted_30d").select("customer_id", "converted_30d", "in_test")
