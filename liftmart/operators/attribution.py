"""Which channel or campaign a customer met first and last, and what that brought.

Touches shrink to one row per customer by ``min`` and ``max`` over (time,
session, value), which Spark combines before the shuffle, so an account with a
large share of all touches costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftmart.functions.days import whole_days, whole_days_sql
from liftmart.functions.timeparse import parse_timestamp_text, parse_timestamp_text_sql
from liftmart.operators.audience import CONVERSION_WINDOW_DAYS, conversion_flag, first_last_touch
from liftmart.operators.commerce import customer_spine, purchase_profile, revenue_per_customer
from liftmart.operators.journeys import distinct_touches


def first_last_channel(touchpoints: DataFrame) -> DataFrame:
    """Per customer with such touches: the channels of the first and last touch that has a channel."""
    order = F.struct("touch_timestamp", "session_id", "channel")
    return (
        touchpoints.where(F.col("channel").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(order)["channel"].alias("first_touch_channel"),
            F.max(order)["channel"].alias("last_touch_channel"),
        )
    )


def customer_touch_channels(shoppers: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per account: first-touch and last-touch channel, NULL without a touch that has a channel."""
    return customer_spine(shoppers).join(first_last_channel(touchpoints), "customer_id", "left")


CUSTOMER_TOUCH_CHANNELS_SQL = """
SELECT s.customer_id, t.first_touch_channel, t.last_touch_channel
FROM (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL) s
LEFT JOIN (SELECT customer_id,
                  first(channel ORDER BY touch_timestamp, session_id) AS first_touch_channel,
                  last(channel ORDER BY touch_timestamp, session_id) AS last_touch_channel
           FROM touchpoints WHERE channel IS NOT NULL GROUP BY 1) t USING (customer_id)
"""


def converted_revenue(purchases: DataFrame, payments: DataFrame, first_touch: DataFrame) -> DataFrame:
    """The rows of ``first_touch`` whose customer converted, with ``first_purchase`` and ``revenue``."""
    return (
        first_touch.join(purchase_profile(purchases).select("customer_id", "first_purchase"), "customer_id")
        .where(conversion_flag("first_touch", "first_purchase") == 1)
        .join(revenue_per_customer(purchases, payments), "customer_id", "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    )


def attribution_summary(touchpoints: DataFrame, purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Per channel: converted customers and their revenue, credited by first and by last touch.

    Only touches with a channel up to the first purchase take credit. Customers
    without one are credited to a NULL channel, so both models credit each
    converted customer once.
    """
    touched = first_last_touch(touchpoints).select("customer_id", "first_touch")
    converted = converted_revenue(purchases, payments, touched).select("customer_id", "first_purchase", "revenue")
    before = touchpoints.join(converted.select("customer_id", "first_purchase"), "customer_id").where(
        "touch_timestamp <= first_purchase"
    )
    credited = converted.join(first_last_channel(before), "customer_id", "left")
    credits = credited.selectExpr(
        """inline(array(
            named_struct('channel', first_touch_channel, 'a', 1, 'b', 0, 'first_revenue', revenue, 'last_revenue', 0D),
            named_struct('channel', last_touch_channel, 'a', 0, 'b', 1, 'first_revenue', 0D, 'last_revenue', revenue)))"""
    )
    channels = touchpoints.where("channel is not null").select("channel").distinct()
    return (
        credits.unionByName(channels.selectExpr("channel", "0 a", "0 b", "0D first_revenue", "0D last_revenue"))
        .groupBy("channel")
        .agg(
            F.sum("a").alias("first_touch_conversions"),
            F.sum("b").alias("last_touch_conversions"),
            F.sum("first_revenue").alias("first_touch_revenue"),
            F.sum("last_revenue").alias("last_touch_revenue"),
        )
    )


_CONVERTED_SQL = f"""
fp AS (SELECT customer_id, min(order_purchase_timestamp) AS first_purchase FROM purchases GROUP BY 1),
ft AS (SELECT customer_id, min(touch_timestamp) AS first_touch,
              first(campaign_id ORDER BY touch_timestamp, session_id) AS campaign_id
       FROM touchpoints GROUP BY 1),
paid AS (SELECT customer_id, sum(coalesce(payment_value, 0)) AS revenue
         FROM purchases JOIN (SELECT DISTINCT * FROM payments) USING (order_id) GROUP BY 1),
conv AS (SELECT customer_id, first_purchase, campaign_id, coalesce(revenue, 0) AS revenue
         FROM ft JOIN fp USING (customer_id) LEFT JOIN paid USING (customer_id)
         WHERE {whole_days_sql("first_touch", "first_purchase")} <= {CONVERSION_WINDOW_DAYS})"""

ATTRIBUTION_SUMMARY_SQL = f"""
WITH {_CONVERTED_SQL},
credited AS (SELECT customer_id, any_value(conv.revenue) AS revenue,
                    first(channel ORDER BY touch_timestamp, session_id) AS a,
                    last(channel ORDER BY touch_timestamp, session_id) AS b
             FROM conv LEFT JOIN (SELECT * FROM touchpoints WHERE channel IS NOT NULL) t
                  USING (customer_id)
             WHERE touch_timestamp <= first_purchase GROUP BY 1),
every AS (SELECT customer_id, conv.revenue, a, b FROM conv LEFT JOIN credited USING (customer_id)),
names AS (SELECT DISTINCT channel FROM touchpoints WHERE channel IS NOT NULL
          UNION SELECT a FROM every)
SELECT channel,
       (SELECT count(*) FROM every WHERE a IS NOT DISTINCT FROM channel) AS first_touch_conversions,
       (SELECT count(*) FROM every WHERE b IS NOT DISTINCT FROM channel) AS last_touch_conversions,
       (SELECT coalesce(sum(revenue), 0) FROM every WHERE a IS NOT DISTINCT FROM channel) AS first_touch_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM every WHERE b IS NOT DISTINCT FROM channel) AS last_touch_revenue
FROM names
"""


def campaign_roi(campaigns: DataFrame, touchpoints: DataFrame, purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Per campaign: spend, customers it touched first, how many converted, their revenue, return and rank.

    The rank orders the campaign catalogue in one task: a row per campaign, however many touches there are.
    """
    order = F.struct("touch_timestamp", "session_id", "campaign_id")
    first = touchpoints.groupBy("customer_id").agg(F.min(order).alias("first"))
    first = first.select("customer_id", F.col("first.touch_timestamp").alias("first_touch"), "first.campaign_id")
    reached = first.groupBy("campaign_id").agg(F.count("*").alias("first_touched_customers"))
    won = converted_revenue(purchases, payments, first).groupBy("campaign_id").agg(
        F.count("*").alias("converted_customers"), F.sum("revenue").alias("revenue")
    )
    spend = distinct_touches(touchpoints, ["campaign_id", "touch_timestamp", "customer_id", "cost"])
    spend = spend.groupBy("campaign_id").agg(F.sum("cost").alias("spend"))
    joined = campaigns.select("campaign_id")
    for part in (spend, reached, won):
        joined = joined.join(part, "campaign_id", "left")
    rows = joined.fillna(0).withColumn("roi", F.try_divide(F.col("revenue") - F.col("spend"), F.col("spend")))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("roi")))
    return rows.select(
        "campaign_id", "spend", "first_touched_customers", "converted_customers", "revenue", "roi",
        F.when(F.col("roi").isNotNull(), rank).alias("roi_rank"),
    )


CAMPAIGN_ROI_SQL = f"""
WITH {_CONVERTED_SQL},
sums AS (
    SELECT c.campaign_id,
           (SELECT coalesce(sum(cost), 0) FROM (SELECT DISTINCT * FROM touchpoints) t WHERE t.campaign_id = c.campaign_id) AS spend,
           (SELECT count(*) FROM ft WHERE ft.campaign_id = c.campaign_id) AS first_touched_customers,
           (SELECT count(*) FROM conv WHERE conv.campaign_id = c.campaign_id) AS converted_customers,
           (SELECT coalesce(sum(revenue), 0) FROM conv WHERE conv.campaign_id = c.campaign_id) AS revenue
    FROM campaigns c),
returns AS (SELECT *, CASE WHEN spend <> 0 THEN (revenue - spend) / spend END AS roi FROM sums)
SELECT *, CASE WHEN roi IS NOT NULL THEN CAST(rank() OVER (ORDER BY roi DESC NULLS LAST) AS INTEGER) END AS roi_rank
FROM returns
"""


def lead_funnel(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per lead origin and landing page: leads, closed deals, mean whole days to close, declared revenue."""
    won = deals.select(
        "mql_id", F.lit(1).alias("closed"), parse_timestamp_text("won_date").alias("won"), "declared_monthly_revenue"
    )
    days = whole_days(parse_timestamp_text("first_contact_date"), F.col("won"))
    return (
        leads.join(won, "mql_id", "left")
        .groupBy("origin", "landing_page_id")
        .agg(
            F.count("*").alias("leads"),
            F.count("closed").alias("closed_deals"),
            F.avg(days).alias("avg_days_to_close"),
            F.coalesce(F.sum("declared_monthly_revenue"), F.lit(0.0)).alias("declared_monthly_revenue"),
        )
    )


LEAD_FUNNEL_SQL = f"""
WITH l AS (SELECT *, {parse_timestamp_text_sql("first_contact_date")} AS met FROM leads),
     d AS (SELECT *, {parse_timestamp_text_sql("won_date")} AS won FROM deals)
SELECT origin, landing_page_id, count(*) AS leads, count(d.mql_id) AS closed_deals,
       avg({whole_days_sql("met", "won")}) AS avg_days_to_close,
       coalesce(sum(declared_monthly_revenue), 0) AS declared_monthly_revenue
FROM l LEFT JOIN d USING (mql_id)
GROUP BY 1, 2
"""


def person_conversion_labels(shoppers: DataFrame, purchases: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per person: converted_30d from the first touch and first purchase over all their accounts."""
    return (
        shoppers.select("customer_id", "customer_unique_id")
        .join(purchase_profile(purchases).select("customer_id", "first_purchase"), "customer_id", "left")
        .join(first_last_touch(touchpoints).select("customer_id", "first_touch"), "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.min("first_touch").alias("first_touch"), F.min("first_purchase").alias("first_purchase"))
        .select("customer_unique_id", conversion_flag("first_touch", "first_purchase").alias("converted_30d"))
    )


PERSON_CONVERSION_LABELS_SQL = f"""
WITH ends AS (SELECT customer_unique_id, min(touch_timestamp) AS t, min(order_purchase_timestamp) AS p
              FROM shoppers LEFT JOIN touchpoints USING (customer_id) LEFT JOIN purchases USING (customer_id)
              GROUP BY 1)
SELECT customer_unique_id,
       CAST(coalesce({whole_days_sql("t", "p")} <= {CONVERSION_WINDOW_DAYS}, false) AS INTEGER) AS converted_30d
FROM ends
"""
