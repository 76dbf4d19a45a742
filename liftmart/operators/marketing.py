"""Marketing reports over touches, campaigns and web sessions.

Every report here is a group-by over distinct touches or sessions. Copies
are collapsed on a narrow projection that keeps the identity key
(session_id), so the scan reads only the columns a report uses and the
partial aggregate of the distinct removes most copies before the shuffle.
Distinct-customer counts are planned by Spark as two aggregates (first over
(group, customer), then over group), both with map-side combining, so the
guest account, which holds a large share of touches, collapses to one row
per group and partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.days import whole_days, whole_days_sql
from liftmart.operators.audience import conversion_flag
from liftmart.operators.commerce import purchase_profile
from liftmart.operators.journeys import distinct_sessions, distinct_touches

_MEASURE_COLUMNS = ["customer_id", "session_id", "touch_timestamp", "channel", "campaign_id", "click_flag", "cost"]


def channel_performance(touchpoints: DataFrame) -> DataFrame:
    """Per channel (NULL channel its own row): touches, clicks, CTR, spend, cost per click, customers."""
    touches = distinct_touches(touchpoints, _MEASURE_COLUMNS)
    return (
        touches.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("touches"),
            F.coalesce(F.sum("click_flag"), F.lit(0)).cast("bigint").alias("clicks"),
            F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).cast("double").alias("total_cost"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "channel",
            "touches",
            "clicks",
            F.try_divide(F.col("clicks").cast("double"), F.col("touches").cast("double")).alias("click_through_rate"),
            "total_cost",
            F.when(F.col("clicks") != 0, F.col("total_cost") / F.col("clicks").cast("double")).alias("cost_per_click"),
            "customers",
        )
    )


CHANNEL_PERFORMANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM touchpoints),
     g AS (SELECT channel, count(*) AS touches, coalesce(sum(click_flag), 0) AS clicks,
                  sum(coalesce(cost, 0.0)) AS total_cost, count(DISTINCT customer_id) AS customers
           FROM t GROUP BY channel)
SELECT channel, CAST(touches AS BIGINT) AS touches, CAST(clicks AS BIGINT) AS clicks,
       CAST(clicks AS DOUBLE) / touches AS click_through_rate,
       CAST(total_cost AS DOUBLE) AS total_cost,
       CASE WHEN clicks <> 0 THEN total_cost / clicks END AS cost_per_click,
       CAST(customers AS BIGINT) AS customers
FROM g
"""


def campaign_performance(campaigns: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per catalogue campaign: touches, clicks, spend, reach, and spend against the planned budget.

    Touches are reduced to one row per campaign id before they meet the
    catalogue, so the join is catalogue-sized on both sides.
    """
    touches = distinct_touches(touchpoints, _MEASURE_COLUMNS).where(F.col("campaign_id").isNotNull())
    per_campaign = touches.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.coalesce(F.sum("click_flag"), F.lit(0)).cast("bigint").alias("clicks"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).cast("double").alias("total_cost"),
        F.count_distinct("customer_id").alias("customers"),
    )
    active = whole_days(F.col("start_date"), F.col("end_date")) + F.lit(1)
    catalogue = campaigns.select(
        "campaign_id", "channel", "campaign_type", "daily_budget", active.cast("bigint").alias("active_days")
    )
    planned = (F.col("daily_budget") * F.col("active_days")).cast("bigint")
    return catalogue.join(per_campaign, "campaign_id", "left").select(
        "campaign_id",
        "channel",
        "campaign_type",
        F.coalesce(F.col("touches"), F.lit(0)).cast("bigint").alias("touches"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.col("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        "active_days",
        planned.alias("planned_budget"),
        F.when(planned != 0, F.coalesce(F.col("total_cost"), F.lit(0.0)) / planned.cast("double")).alias(
            "budget_used"
        ),
    )


CAMPAIGN_PERFORMANCE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM touchpoints),
     g AS (SELECT campaign_id, count(*) AS touches, coalesce(sum(click_flag), 0) AS clicks,
                  sum(coalesce(cost, 0.0)) AS total_cost, count(DISTINCT customer_id) AS customers
           FROM t WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
     c AS (SELECT *, {whole_days_sql("start_date", "end_date")} + 1 AS active_days FROM campaigns)
SELECT c.campaign_id, c.channel, c.campaign_type,
       CAST(coalesce(g.touches, 0) AS BIGINT) AS touches,
       CAST(coalesce(g.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(g.total_cost, 0.0) AS DOUBLE) AS total_cost,
       CAST(coalesce(g.customers, 0) AS BIGINT) AS customers,
       CAST(c.active_days AS BIGINT) AS active_days,
       CAST(c.daily_budget * c.active_days AS BIGINT) AS planned_budget,
       CASE WHEN c.daily_budget * c.active_days <> 0
            THEN coalesce(g.total_cost, 0.0) / (c.daily_budget * c.active_days) END AS budget_used
FROM c LEFT JOIN g USING (campaign_id)
"""


def daily_channel_activity(touchpoints: DataFrame) -> DataFrame:
    """Per calendar day of the touch and channel: touches, clicks, spend, distinct customers."""
    touches = distinct_touches(touchpoints, _MEASURE_COLUMNS)
    return touches.groupBy(F.to_date("touch_timestamp").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.coalesce(F.sum("click_flag"), F.lit(0)).cast("bigint").alias("clicks"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).cast("double").alias("total_cost"),
        F.count_distinct("customer_id").alias("customers"),
    )


DAILY_CHANNEL_ACTIVITY_SQL = """
SELECT CAST(touch_timestamp AS DATE) AS day, channel,
       CAST(count(*) AS BIGINT) AS touches,
       CAST(coalesce(sum(click_flag), 0) AS BIGINT) AS clicks,
       CAST(sum(coalesce(cost, 0.0)) AS DOUBLE) AS total_cost,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT DISTINCT * FROM touchpoints)
GROUP BY 1, 2
"""


def landing_channel_funnel(web_sessions: DataFrame) -> DataFrame:
    """Per landing channel: sessions, customers, cart/checkout/purchase shares, mean pages.

    After copies collapse each session id is one row, so counting rows counts
    distinct sessions and only the customer count needs a distinct aggregate.
    """
    sessions = distinct_sessions(web_sessions)
    return (
        sessions.groupBy("landing_channel")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("add_to_cart_flag").alias("_cart"),
            F.sum("checkout_started_flag").alias("_checkout"),
            F.sum("purchase_flag").alias("_purchase"),
            F.avg("pages_viewed").cast("double").alias("avg_pages_viewed"),
        )
        .select(
            "landing_channel",
            "sessions",
            "customers",
            *[
                F.try_divide(F.col(c).cast("double"), F.col("sessions").cast("double")).alias(name)
                for c, name in (("_cart", "cart_rate"), ("_checkout", "checkout_rate"), ("_purchase", "purchase_rate"))
            ],
            "avg_pages_viewed",
        )
    )


LANDING_CHANNEL_FUNNEL_SQL = """
SELECT landing_channel,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(add_to_cart_flag) AS DOUBLE) / count(DISTINCT session_id) AS cart_rate,
       CAST(sum(checkout_started_flag) AS DOUBLE) / count(DISTINCT session_id) AS checkout_rate,
       CAST(sum(purchase_flag) AS DOUBLE) / count(DISTINCT session_id) AS purchase_rate,
       CAST(avg(pages_viewed) AS DOUBLE) AS avg_pages_viewed
FROM (SELECT DISTINCT * FROM web_sessions)
GROUP BY landing_channel
"""


def channel_conversion_rates(purchases: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per non-NULL channel: customers it reached, how many of them converted within 30 days, the rate.

    Touches shrink to distinct (channel, customer) pairs before the join with
    the per-customer conversion flag, so a hot account contributes one row
    per channel, not one per touch.
    """
    first_touch = touchpoints.groupBy("customer_id").agg(F.min("touch_timestamp").alias("first_touch"))
    flags = first_touch.join(
        purchase_profile(purchases).select("customer_id", "first_purchase"), "customer_id", "left"
    ).select("customer_id", conversion_flag("first_touch", "first_purchase").alias("converted"))
    reached = touchpoints.where(F.col("channel").isNotNull()).select("channel", "customer_id").distinct()
    return (
        reached.join(flags, "customer_id", "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("reached_customers"),
            F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converted_customers"),
        )
        .withColumn(
            "conversion_rate",
            F.col("converted_customers").cast("double") / F.col("reached_customers").cast("double"),
        )
    )


CHANNEL_CONVERSION_RATES_SQL = f"""
WITH fp AS (SELECT customer_id, min(order_purchase_timestamp) AS first_purchase FROM purchases GROUP BY 1),
     ft AS (SELECT customer_id, min(touch_timestamp) AS first_touch FROM touchpoints GROUP BY 1),
     conv AS (SELECT ft.customer_id,
                     CAST(coalesce({whole_days_sql("ft.first_touch", "fp.first_purchase")} <= 30, false) AS INTEGER) AS converted
              FROM ft LEFT JOIN fp USING (customer_id)),
     reach AS (SELECT DISTINCT channel, customer_id FROM touchpoints WHERE channel IS NOT NULL)
SELECT reach.channel,
       CAST(count(*) AS BIGINT) AS reached_customers,
       CAST(sum(conv.converted) AS BIGINT) AS converted_customers,
       CAST(sum(conv.converted) AS DOUBLE) / count(*) AS conversion_rate
FROM reach JOIN conv USING (customer_id)
GROUP BY reach.channel
"""


DAILY_CHANNEL_STREAM_SQL = """
SELECT CAST(touch_timestamp AS DATE) AS day, channel,
       CAST(count(*) AS BIGINT) AS touches,
       CAST(coalesce(sum(click_flag), 0) AS BIGINT) AS clicks,
       CAST(sum(coalesce(cost, 0.0)) AS DOUBLE) AS total_cost
FROM (SELECT DISTINCT * FROM touchpoints)
GROUP BY 1, 2
"""
