"""Per-customer labels, recency, funnel rates and experiment arms.

All outputs are one row per account of the accounts table. Labels are
computed from raw rollups before any missing value is filled, so "never
purchased" and "purchased the same day" stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.days import whole_days, whole_days_sql
from liftmart.functions.hashing import unit_draw, unit_draw_sql
from liftmart.operators.commerce import (
    as_of_date,
    customer_purchase_profile,
    customer_spine,
    purchase_profile,
    retention_flags,
)
from liftmart.operators.dedupe import distinct_rows
from liftmart.operators.journeys import distinct_sessions, distinct_touches

DEFAULT_EXPERIMENT = "xp_checkout_coupon_a"
CONVERSION_WINDOW_DAYS = 30
RETENTION_WINDOW_DAYS = 180


def first_last_touch(touchpoints: DataFrame) -> DataFrame:
    """Per touched customer: earliest and latest touch time (copies cannot change either)."""
    return touchpoints.groupBy("customer_id").agg(
        F.min("touch_timestamp").alias("first_touch"), F.max("touch_timestamp").alias("last_touch")
    )


def conversion_flag(first_touch: str, first_purchase: str, window_days: int = CONVERSION_WINDOW_DAYS):
    """1 when the first purchase is at most ``window_days`` whole days after the first touch.

    There is no lower bound, so a purchase before the first touch converts;
    a missing end gives 0.
    """
    lag = whole_days(F.col(first_touch), F.col(first_purchase))
    return F.coalesce((lag <= F.lit(window_days)).cast("int"), F.lit(0))


def conversion_labels(shoppers: DataFrame, purchases: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per account: converted_30d."""
    return (
        customer_spine(shoppers)
        .join(purchase_profile(purchases).select("customer_id", "first_purchase"), "customer_id", "left")
        .join(first_last_touch(touchpoints).select("customer_id", "first_touch"), "customer_id", "left")
        .select("customer_id", conversion_flag("first_touch", "first_purchase").alias("converted_30d"))
    )


CONVERSION_LABELS_SQL = f"""
WITH fp AS (SELECT customer_id, min(order_purchase_timestamp) AS first_purchase FROM purchases GROUP BY 1),
     ft AS (SELECT customer_id, min(touch_timestamp) AS first_touch FROM touchpoints GROUP BY 1)
SELECT s.customer_id,
       CAST(coalesce({whole_days_sql("ft.first_touch", "fp.first_purchase")} <= 30, false) AS INTEGER) AS converted_30d
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN fp USING (customer_id)
LEFT JOIN ft USING (customer_id)
"""


def retention_labels(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per account: retained_180d (two consecutive dated orders at most 180 whole days apart)."""
    return (
        customer_spine(shoppers)
        .join(retention_flags(purchases, RETENTION_WINDOW_DAYS), "customer_id", "left")
        .select("customer_id", F.coalesce(F.col("retained_180d"), F.lit(0)).cast("int").alias("retained_180d"))
    )


_GAPS_SQL = f"""
SELECT customer_id,
       min({whole_days_sql("order_purchase_timestamp", "nxt")}) AS min_gap
FROM (SELECT customer_id, order_purchase_timestamp,
             lead(order_purchase_timestamp) OVER (PARTITION BY customer_id
                 ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) AS nxt
      FROM purchases)
GROUP BY customer_id
"""

RETENTION_LABELS_SQL = f"""
WITH g AS ({_GAPS_SQL})
SELECT s.customer_id, CAST(coalesce(g.min_gap <= 180, false) AS INTEGER) AS retained_180d
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN g USING (customer_id)
"""


def customer_recency(shoppers: DataFrame, purchases: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per account: days since last purchase and last touch (to the latest purchase overall),
    and days from first touch to first purchase; NULL when an end is missing.

    The as-of time is a one-row aggregate attached as a scalar subquery,
    computed once and read by every row.
    """
    as_of = as_of_date(purchases).scalar()
    return (
        customer_spine(shoppers)
        .join(purchase_profile(purchases).select("customer_id", "first_purchase", "last_purchase"), "customer_id", "left")
        .join(first_last_touch(touchpoints), "customer_id", "left")
        .withColumn("as_of", as_of)
        .select(
            "customer_id",
            whole_days(F.col("last_purchase"), F.col("as_of")).alias("days_since_last_purchase"),
            whole_days(F.col("last_touch"), F.col("as_of")).alias("days_since_last_touch"),
            whole_days(F.col("first_touch"), F.col("first_purchase")).alias("days_from_first_touch_to_purchase"),
        )
    )


CUSTOMER_RECENCY_SQL = f"""
WITH a AS (SELECT max(order_purchase_timestamp) AS as_of FROM purchases),
     p AS (SELECT customer_id, min(order_purchase_timestamp) AS first_purchase,
                  max(order_purchase_timestamp) AS last_purchase FROM purchases GROUP BY 1),
     t AS (SELECT customer_id, min(touch_timestamp) AS first_touch, max(touch_timestamp) AS last_touch
           FROM touchpoints GROUP BY 1)
SELECT s.customer_id,
       {whole_days_sql("p.last_purchase", "a.as_of")} AS days_since_last_purchase,
       {whole_days_sql("t.last_touch", "a.as_of")} AS days_since_last_touch,
       {whole_days_sql("t.first_touch", "p.first_purchase")} AS days_from_first_touch_to_purchase
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN p USING (customer_id)
LEFT JOIN t USING (customer_id)
CROSS JOIN a
"""


def funnel_rates(shoppers: DataFrame, touchpoints: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Per account: clicks per touch, and cart, checkout and purchase sessions per session; 0 when undefined."""
    touches = (
        distinct_touches(touchpoints, ["customer_id", "session_id", "channel", "click_flag"])
        .groupBy("customer_id")
        .agg(F.count("channel").alias("touches"), F.sum("click_flag").alias("clicks"))
    )
    sessions = (
        distinct_sessions(
            web_sessions, ["customer_id", "session_id", "add_to_cart_flag", "checkout_started_flag", "purchase_flag"]
        )
        .groupBy("customer_id")
        .agg(
            F.count("session_id").alias("sessions"),
            F.sum("add_to_cart_flag").alias("cart"),
            F.sum("checkout_started_flag").alias("checkout"),
            F.sum("purchase_flag").alias("purchase"),
        )
    )
    return (
        customer_spine(shoppers)
        .join(touches, "customer_id", "left")
        .join(sessions, "customer_id", "left")
        .select("customer_id", *funnel_rate_columns())
    )


def _rate(numerator: str, denominator: str):
    return F.coalesce(F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double")), F.lit(0.0))


def funnel_rate_columns(
    touches: str = "touches", clicks: str = "clicks", sessions: str = "sessions",
    cart: str = "cart", checkout: str = "checkout", purchase: str = "purchase",
) -> list:
    """The four funnel ratios from count columns; a zero or missing divisor gives 0."""
    return [
        _rate(clicks, touches).alias("touch_to_click_rate"),
        _rate(cart, sessions).alias("cart_rate"),
        _rate(checkout, sessions).alias("checkout_rate"),
        _rate(purchase, sessions).alias("purchase_session_rate"),
    ]


FUNNEL_RATES_SQL = """
WITH t AS (SELECT customer_id, count(channel) AS touches, sum(click_flag) AS clicks
           FROM (SELECT DISTINCT * FROM touchpoints) GROUP BY 1),
     w AS (SELECT customer_id, count(DISTINCT session_id) AS sessions, sum(add_to_cart_flag) AS cart,
                  sum(checkout_started_flag) AS checkout, sum(purchase_flag) AS purchase
           FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY 1)
SELECT s.customer_id,
       coalesce(CAST(t.clicks AS DOUBLE) / nullif(t.touches, 0), 0.0) AS touch_to_click_rate,
       coalesce(CAST(w.cart AS DOUBLE) / nullif(w.sessions, 0), 0.0) AS cart_rate,
       coalesce(CAST(w.checkout AS DOUBLE) / nullif(w.sessions, 0), 0.0) AS checkout_rate,
       coalesce(CAST(w.purchase AS DOUBLE) / nullif(w.sessions, 0), 0.0) AS purchase_session_rate
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN t USING (customer_id)
LEFT JOIN w USING (customer_id)
"""


def experiment_rows(assignments: DataFrame, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The distinct assignment rows of one experiment (all rows when none is named)."""
    if "experiment_id" in assignments.columns:
        assignments = assignments.where(F.col("experiment_id") == F.lit(experiment_id))
    return distinct_rows(
        assignments,
        "assignments",
        ["customer_id", "variant", "eligibility_flag", "exposed_flag"],
    )


def customer_arms(shoppers: DataFrame, assignments: DataFrame, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per account: arm ('control' when unassigned or NULL), treatment flag, eligibility, exposure.

    is_treatment is 1 only for exactly 'treatment'; any other arm, such as a
    holdout, counts as untreated.
    """
    rows = experiment_rows(assignments, experiment_id)
    variant = F.coalesce(F.col("variant"), F.lit("control"))
    return customer_spine(shoppers).join(rows, "customer_id", "left").select(
        "customer_id",
        variant.alias("variant"),
        (variant == F.lit("treatment")).cast("int").alias("is_treatment"),
        F.coalesce(F.col("eligibility_flag"), F.lit(0)).cast("int").alias("eligibility_flag"),
        F.coalesce(F.col("exposed_flag"), F.lit(0)).cast("int").alias("exposed_flag"),
    )


CUSTOMER_ARMS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, variant, eligibility_flag, exposed_flag
           FROM assignments WHERE experiment_id = 'xp_checkout_coupon_a')
SELECT s.customer_id,
       coalesce(a.variant, 'control') AS variant,
       CAST(coalesce(a.variant, 'control') = 'treatment' AS INTEGER) AS is_treatment,
       CAST(coalesce(a.eligibility_flag, 0) AS INTEGER) AS eligibility_flag,
       CAST(coalesce(a.exposed_flag, 0) AS INTEGER) AS exposed_flag
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN a USING (customer_id)
"""


def assign_arms(
    shoppers: DataFrame,
    purchases: DataFrame,
    experiment_id: str = DEFAULT_EXPERIMENT,
    seed: int = 42,
    treatment_share: float = 0.5,
    exposure_share: float = 0.88,
    lead_days: int = 90,
    max_orders: int = 2,
) -> DataFrame:
    """Repeatable experiment assignment for every account.

    The arm and the exposure are two independent uniform draws from salted
    MD5 hashes of the customer id, so they depend only on the experiment id,
    the seed and the id: reruns, re-partitioning and new customers never
    change an existing customer's arm. The assignment date is ``lead_days``
    before the latest purchase; eligibility is the audience rule.
    """
    arm_salt = f"{experiment_id}:{seed}:"
    exposure_salt = f"{experiment_id}:{seed}:exposure:"
    as_of = as_of_date(purchases).scalar()
    return (
        customer_purchase_profile(shoppers, purchases)
        .withColumn("as_of", as_of)
        .select(
            "customer_id",
            F.lit(experiment_id).alias("experiment_id"),
            F.when(unit_draw(arm_salt, "customer_id") < F.lit(1.0 - treatment_share), F.lit("control"))
            .otherwise(F.lit("treatment"))
            .alias("variant"),
            F.timestamp_add("DAY", F.lit(-lead_days), F.col("as_of")).alias("assignment_date"),
            (F.col("order_count") <= F.lit(max_orders)).cast("int").alias("eligibility_flag"),
            (unit_draw(exposure_salt, "customer_id") < F.lit(exposure_share)).cast("int").alias("exposed_flag"),
        )
    )


ASSIGN_ARMS_SQL = f"""
WITH a AS (SELECT max(order_purchase_timestamp) AS as_of FROM purchases),
     c AS (SELECT s.customer_id, count(DISTINCT p.order_id) AS order_count
           FROM (SELECT DISTINCT customer_id FROM shoppers) s LEFT JOIN purchases p USING (customer_id)
           GROUP BY s.customer_id)
SELECT c.customer_id, 'xp_checkout_coupon_a' AS experiment_id,
       CASE WHEN {unit_draw_sql("xp_checkout_coupon_a:42:", "c.customer_id")} < 0.5
            THEN 'control' ELSE 'treatment' END AS variant,
       a.as_of - INTERVAL 90 DAY AS assignment_date,
       CAST(c.order_count <= 2 AS INTEGER) AS eligibility_flag,
       CAST({unit_draw_sql("xp_checkout_coupon_a:42:exposure:", "c.customer_id")} < 0.88 AS INTEGER) AS exposed_flag
FROM c CROSS JOIN a
"""


def order_history(purchases: DataFrame, payments: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per purchasing customer, from one aggregate: first purchase, shortest repeat gap and revenue.

    Orders are sequenced once (bucketed next-order times), their payment
    rollups attached by order_id, and a single group-by on customer_id then
    yields everything the A/B population needs from orders, so purchases are
    reduced to customer grain in one shuffle instead of one per measure.
    """
    from liftmart.operators.commerce import next_purchase, order_payment_rollup

    sequenced = next_purchase(purchases, bucket_seconds).withColumn(
        "_gap", whole_days(F.col("order_purchase_timestamp"), F.col("next_purchase"))
    )
    paid = order_payment_rollup(payments).select("order_id", "payment_value")
    return (
        sequenced.join(paid, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.min("_gap").alias("min_days_to_next"),
            F.coalesce(F.sum("payment_value"), F.lit(0.0)).cast("double").alias("revenue"),
        )
    )


def labelled_customers(
    shoppers: DataFrame,
    purchases: DataFrame,
    payments: DataFrame,
    touchpoints: DataFrame,
    assignments: DataFrame,
    experiment_id: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Per account: arm, eligibility, conversion, retention and revenue (NULL payments as 0).

    This is the narrow population behind the A/B readouts; it needs only the
    columns those readouts use, so it reads far less than the full mart.
    Three customer-grain inputs (arms, order history, first touch) meet in
    customer_id joins.
    """
    first_touch = touchpoints.groupBy("customer_id").agg(F.min("touch_timestamp").alias("first_touch"))
    return (
        customer_arms(shoppers, assignments, experiment_id)
        .join(order_history(purchases, payments), "customer_id", "left")
        .join(first_touch, "customer_id", "left")
        .select(
            "customer_id",
            "variant",
            "is_treatment",
            "eligibility_flag",
            conversion_flag("first_touch", "first_purchase").alias("converted_30d"),
            F.coalesce((F.col("min_days_to_next") <= F.lit(RETENTION_WINDOW_DAYS)).cast("int"), F.lit(0)).alias(
                "retained_180d"
            ),
            F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
        )
    )


LABELLED_CUSTOMERS_SQL = f"""
WITH arms AS ({CUSTOMER_ARMS_SQL}),
     fp AS (SELECT customer_id, min(order_purchase_timestamp) AS first_purchase FROM purchases GROUP BY 1),
     ft AS (SELECT customer_id, min(touch_timestamp) AS first_touch FROM touchpoints GROUP BY 1),
     g AS ({_GAPS_SQL}),
     rev AS (SELECT o.customer_id, sum(coalesce(p.payment_value, 0.0)) AS revenue
             FROM purchases o JOIN (SELECT DISTINCT * FROM payments) p USING (order_id) GROUP BY 1)
SELECT arms.customer_id, arms.variant, arms.is_treatment, arms.eligibility_flag,
       CAST(coalesce({whole_days_sql("ft.first_touch", "fp.first_purchase")} <= 30, false) AS INTEGER) AS converted_30d,
       CAST(coalesce(g.min_gap <= 180, false) AS INTEGER) AS retained_180d,
       coalesce(rev.revenue, 0.0) AS revenue
FROM arms
LEFT JOIN fp USING (customer_id)
LEFT JOIN ft USING (customer_id)
LEFT JOIN g USING (customer_id)
LEFT JOIN rev USING (customer_id)
"""
