"""Report, rollup and cleaning jobs against their SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from liftmart.operators import attribution, cleaning, commerce, journeys, marketing, mart
from liftmart.plans import mart_jobs, report_jobs
from tests.compare import assert_matches_sql

CASES = [
    (report_jobs.clean_purchase_dates, cleaning.CLEAN_PURCHASE_DATES_SQL, False),
    (report_jobs.clean_review_dates, cleaning.CLEAN_REVIEW_DATES_SQL, False),
    (report_jobs.clean_lead_dates, cleaning.CLEAN_LEAD_DATES_SQL, False),
    (report_jobs.clean_deal_dates, cleaning.CLEAN_DEAL_DATES_SQL, False),
    (report_jobs.dedupe_touchpoints, cleaning.DEDUPE_TOUCHPOINTS_SQL, False),
    (report_jobs.touch_quarantine, cleaning.TOUCH_QUARANTINE_SQL, False),
    (report_jobs.session_touch_reconciliation, cleaning.SESSION_TOUCH_RECONCILIATION_SQL, False),
    (report_jobs.channel_performance, marketing.CHANNEL_PERFORMANCE_SQL, False),
    (report_jobs.campaign_performance, marketing.CAMPAIGN_PERFORMANCE_SQL, False),
    (report_jobs.daily_channel_activity, marketing.DAILY_CHANNEL_ACTIVITY_SQL, False),
    (report_jobs.landing_channel_funnel, marketing.LANDING_CHANNEL_FUNNEL_SQL, False),
    (report_jobs.channel_conversion_rates, marketing.CHANNEL_CONVERSION_RATES_SQL, False),
    (report_jobs.monthly_cohort_retention, commerce.MONTHLY_COHORT_RETENTION_SQL, False),
    (report_jobs.person_purchase_profile, commerce.PERSON_PURCHASE_PROFILE_SQL, False),
    (mart_jobs.touch_rollup_warehouse, journeys.TOUCH_ROLLUP_WAREHOUSE_SQL, False),
    (report_jobs.customer_touch_channels, attribution.CUSTOMER_TOUCH_CHANNELS_SQL, False),
    (report_jobs.attribution_summary, attribution.ATTRIBUTION_SUMMARY_SQL, False),
    (report_jobs.campaign_roi, attribution.CAMPAIGN_ROI_SQL, False),
    (report_jobs.lead_funnel, attribution.LEAD_FUNNEL_SQL, False),
    (report_jobs.person_conversion_labels, attribution.PERSON_CONVERSION_LABELS_SQL, False),
    (mart_jobs.order_item_rollup, commerce.ORDER_ITEM_ROLLUP_SQL, False),
    (mart_jobs.order_payment_rollup, commerce.ORDER_PAYMENT_ROLLUP_SQL, False),
    (mart_jobs.order_review_rollup, commerce.ORDER_REVIEW_ROLLUP_SQL, False),
    (mart_jobs.review_rollup_by_id, commerce.REVIEW_ROLLUP_BY_ID_SQL, False),
    (mart_jobs.order_fact, commerce.ORDER_FACT_SQL, False),
    (mart_jobs.order_fact_by_review, commerce.ORDER_FACT_BY_REVIEW_SQL, False),
    (mart_jobs.customer_order_rollup, commerce.CUSTOMER_ORDER_ROLLUP_SQL, False),
    (mart_jobs.customer_order_rollup_by_review, commerce.CUSTOMER_ORDER_ROLLUP_BY_REVIEW_SQL, False),
    (mart_jobs.as_of_date, commerce.AS_OF_DATE_SQL, False),
    (mart_jobs.next_purchase, commerce.NEXT_PURCHASE_SQL, False),
    (mart_jobs.min_repeat_gap, commerce.MIN_REPEAT_GAP_SQL, False),
    (mart_jobs.customer_purchase_profile, commerce.CUSTOMER_PURCHASE_PROFILE_SQL, False),
    (mart_jobs.touch_rollup, journeys.TOUCH_ROLLUP_SQL, False),
    (mart_jobs.pivot_impressions, journeys.PIVOT_IMPRESSIONS_SQL, False),
    (mart_jobs.pivot_clicks, journeys.PIVOT_CLICKS_SQL, False),
    (mart_jobs.session_rollup, journeys.SESSION_ROLLUP_SQL, False),
    (mart_jobs.export_journeys, journeys.EXPORT_JOURNEYS_SQL, False),
    (mart_jobs.channel_columns, journeys.CHANNEL_COLUMNS_SQL, False),
    (mart_jobs.model_feature_list, mart.MODEL_FEATURE_LIST_SQL, True),
    (mart_jobs.propensity_covariate_list, mart.PROPENSITY_COVARIATE_LIST_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, job, sql, ordered):
    assert_matches_sql(job(spark, odd), duck_odd, sql, ordered=ordered)
