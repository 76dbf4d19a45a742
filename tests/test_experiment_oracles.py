"""A/B jobs against their SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from liftmart.operators import audience, commerce, experiments
from liftmart.plans import experiment_jobs as jobs
from tests.compare import assert_matches_sql

CASES = [
    (jobs.variant_summary, experiments.VARIANT_SUMMARY_SQL, False),
    (jobs.variant_rates, experiments.VARIANT_RATES_SQL, True),
    (jobs.conversion_ztest, experiments.CONVERSION_ZTEST_SQL, False),
    (jobs.naive_effect, experiments.NAIVE_EFFECT_SQL, False),
    (jobs.ab_test_by_state, experiments.AB_TEST_BY_STATE_SQL, False),
    (jobs.ab_test_report, experiments.AB_TEST_REPORT_SQL, True),
    (jobs.customer_arms, audience.CUSTOMER_ARMS_SQL, False),
    (jobs.assign_arms, audience.ASSIGN_ARMS_SQL, False),
    (jobs.experiment_eligibility, commerce.EXPERIMENT_ELIGIBILITY_SQL, False),
    (jobs.conversion_labels, audience.CONVERSION_LABELS_SQL, False),
    (jobs.retention_labels, audience.RETENTION_LABELS_SQL, False),
    (jobs.customer_recency, audience.CUSTOMER_RECENCY_SQL, False),
    (jobs.funnel_rates, audience.FUNNEL_RATES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), duck001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, job, sql, ordered):
    assert_matches_sql(job(spark, odd), duck_odd, sql, ordered=ordered)
