"""A/B experiment jobs: arms, eligibility, labels and readouts, from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftmart.operators import audience, commerce, experiment_checks, experiments
from liftmart.session import run_dir
from liftmart.sources.sinks import write_report
from liftmart.sources.tables import read_tables


def labelled_population(spark: SparkSession, root: str, experiment_id: str = audience.DEFAULT_EXPERIMENT) -> DataFrame:
    """Per account: arm, eligibility, conversion, retention and revenue."""
    t = read_tables(spark, root, ["shoppers", "purchases", "payments", "touchpoints", "assignments"])
    return audience.labelled_customers(
        t["shoppers"], t["purchases"], t["payments"], t["touchpoints"], t["assignments"], experiment_id
    )


def variant_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arm among eligible customers: customers, conversions, mean revenue, retention rate."""
    return experiments.variant_summary(labelled_population(spark, root))


def variant_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per arm among eligible customers: customers and rates, sorted by arm."""
    return experiments.variant_rates(labelled_population(spark, root))


def conversion_ztest(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-sided z-test of 30-day conversion, control against treatment."""
    return experiments.conversion_ztest(labelled_population(spark, root))


def naive_effect(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted conversion rates of treated and untreated eligible customers."""
    return experiments.naive_effect(labelled_population(spark, root))


def ab_test_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The conversion z-test repeated within each customer state."""
    shoppers = read_tables(spark, root, ["shoppers"])["shoppers"]
    states = shoppers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    return experiments.ab_test_by_state(labelled_population(spark, root).join(states, "customer_id", "left"))


def ab_test_report(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """The A/B readout; with ``report_path``, also saved as one JSON document.

    When saving, the report (one row per arm) is computed once and its rows
    are both written and returned, so the population plan runs a single time.
    """
    report = experiments.ab_test_report(labelled_population(spark, root))
    if report_path:
        report = spark.createDataFrame(report.collect(), report.schema)
        write_report(experiments.ab_report_document(report), report_path)
    return report


def ab_test_report_saved(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """The A/B readout, always saved as one JSON document (default: a fresh folder under the shared folder)."""
    return ab_test_report(spark, root, report_path or run_dir(spark, "ab-test-report"))


def customer_arms(spark: SparkSession, root: str) -> DataFrame:
    """Per account: arm, treatment flag, eligibility and exposure."""
    t = read_tables(spark, root, ["shoppers", "assignments"])
    return audience.customer_arms(t["shoppers"], t["assignments"])


def assign_arms(spark: SparkSession, root: str, experiment_id: str = audience.DEFAULT_EXPERIMENT, seed: int = 42) -> DataFrame:
    """Repeatable 50/50 arms with an independent 88% exposure draw for every account."""
    t = read_tables(spark, root, ["shoppers", "purchases"])
    return audience.assign_arms(t["shoppers"], t["purchases"], experiment_id, seed)


def experiment_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per account: distinct orders and eligibility (at most two orders)."""
    t = read_tables(spark, root, ["shoppers", "purchases"])
    return commerce.experiment_eligibility(t["shoppers"], t["purchases"])


def conversion_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the 30-day conversion label."""
    t = read_tables(spark, root, ["shoppers", "purchases", "touchpoints"])
    return audience.conversion_labels(t["shoppers"], t["purchases"], t["touchpoints"])


def retention_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the 180-day retention label."""
    t = read_tables(spark, root, ["shoppers", "purchases"])
    return audience.retention_labels(t["shoppers"], t["purchases"])


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per account: recency day counts."""
    t = read_tables(spark, root, ["shoppers", "purchases", "touchpoints"])
    return audience.customer_recency(t["shoppers"], t["purchases"], t["touchpoints"])


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per account: funnel ratios."""
    t = read_tables(spark, root, ["shoppers", "touchpoints", "web_sessions"])
    return audience.funnel_rates(t["shoppers"], t["touchpoints"], t["web_sessions"])


__all__ = [
    "ab_test_by_state",
    "ab_test_report",
    "ab_test_report_saved",
    "assign_arms",
    "conversion_labels",
    "conversion_ztest",
    "customer_arms",
    "customer_recency",
    "experiment_eligibility",
    "funnel_rates",
    "labelled_population",
    "naive_effect",
    "retention_labels",
    "variant_rates",
    "variant_summary",
]


def exposed_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """The experiment in money: revenue per exposed customer and order value by arm, and whether the lift could be chance."""
    t = read_tables(spark, root, ["shoppers", "purchases", "payments", "assignments"])
    return experiment_checks.exposed_customer_value(*t.values())


def validate_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: are the arms even, is anyone in both, and how small a lift could it show."""
    t = read_tables(spark, root, ["shoppers", "purchases", "touchpoints", "assignments"])
    return experiment_checks.validate_experiments(*t.values())
