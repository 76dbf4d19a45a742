"""Order-grain and customer-grain rollups of the shop's order history.

Every rollup aggregates before it joins: order lines, payments and reviews
are reduced to one row per order (a map-side partial aggregate, then one
shuffle keyed by order_id), and only then attached to orders, so a join never
multiplies rows. Customer rollups group the resulting order fact by
customer_id; the outputs of every customer rollup share that hash
partitioning, which lets the mart join them without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.days import whole_days, whole_days_sql
from liftmart.operators.dedupe import distinct_rows
from liftmart.operators.ordered import next_in_sequence


def order_item_rollup(basket_lines: DataFrame) -> DataFrame:
    """One row per order with lines: summed price, summed freight (NULL as 0), line count."""
    lines = distinct_rows(basket_lines, "basket_lines", ["order_id", "order_item_id", "price", "freight_value"])
    return lines.groupBy("order_id").agg(
        F.sum("price").cast("double").alias("item_price"),
        F.sum(F.coalesce(F.col("freight_value"), F.lit(0.0))).cast("double").alias("freight_value"),
        F.count("order_item_id").alias("item_count"),
    )


ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id,
       CAST(sum(price) AS DOUBLE) AS item_price,
       CAST(sum(coalesce(freight_value, 0.0)) AS DOUBLE) AS freight_value,
       CAST(count(order_item_id) AS BIGINT) AS item_count
FROM (SELECT DISTINCT * FROM basket_lines)
GROUP BY order_id
"""


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """One row per order with payments: total paid (NULL as 0) and largest installment count."""
    rows = distinct_rows(
        payments, "payments", ["order_id", "payment_value", "payment_installments"]
    )
    return rows.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("payment_value"), F.lit(0.0))).cast("double").alias("payment_value"),
        F.max("payment_installments").cast("bigint").alias("payment_installments"),
    )


ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id,
       CAST(sum(coalesce(payment_value, 0.0)) AS DOUBLE) AS payment_value,
       CAST(max(payment_installments) AS BIGINT) AS payment_installments
FROM (SELECT DISTINCT * FROM payments)
GROUP BY order_id
"""


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Mean non-NULL review score per order, over every review row of the order."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").cast("double").alias("review_score"))


ORDER_REVIEW_ROLLUP_SQL = """
SELECT order_id, CAST(avg(review_score) AS DOUBLE) AS review_score
FROM reviews
GROUP BY order_id
"""


def review_rollup_by_id(reviews: DataFrame) -> DataFrame:
    """Mean non-NULL review score per (review_id, order_id) pair."""
    return reviews.groupBy("review_id", "order_id").agg(
        F.avg("review_score").cast("double").alias("review_score")
    )


REVIEW_ROLLUP_BY_ID_SQL = """
SELECT review_id, order_id, CAST(avg(review_score) AS DOUBLE) AS review_score
FROM reviews
GROUP BY review_id, order_id
"""


def order_fact(
    purchases: DataFrame, basket_lines: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per order with item, payment and review rollups; unmatched measures stay NULL."""
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp", "order_status")
    return (
        orders.join(order_item_rollup(basket_lines), "order_id", "left")
        .join(order_payment_rollup(payments), "order_id", "left")
        .join(order_review_rollup(reviews), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_status",
            "item_price",
            "freight_value",
            "item_count",
            "payment_value",
            "payment_installments",
            "review_score",
        )
    )


ORDER_FACT_SQL = f"""
WITH items AS ({ORDER_ITEM_ROLLUP_SQL}),
     pays AS ({ORDER_PAYMENT_ROLLUP_SQL}),
     revs AS ({ORDER_REVIEW_ROLLUP_SQL})
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_status,
       i.item_price, i.freight_value, i.item_count,
       p.payment_value, p.payment_installments, r.review_score
FROM purchases o
LEFT JOIN items i USING (order_id)
LEFT JOIN pays p USING (order_id)
LEFT JOIN revs r USING (order_id)
"""


def order_fact_by_review(
    purchases: DataFrame, basket_lines: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """The warehouse order fact: one row per order and review id of that order.

    Item and payment sums skip NULLs and stay NULL when nothing is summed (SQL
    semantics). An order's measures repeat on each of its review rows, so
    summing payment_value over this grain counts an order once per review;
    that fan-out is the documented behaviour of this form.
    """
    lines = distinct_rows(basket_lines, "basket_lines", ["order_id", "order_item_id", "price", "freight_value"])
    items = lines.groupBy("order_id").agg(
        F.sum("price").cast("double").alias("item_price"),
        F.sum("freight_value").cast("double").alias("freight_value"),
        F.count(F.lit(1)).alias("item_count"),
    )
    pays = distinct_rows(
        payments, "payments", ["order_id", "payment_value", "payment_installments"]
    ).groupBy("order_id").agg(
        F.sum("payment_value").cast("double").alias("payment_value"),
        F.max("payment_installments").cast("bigint").alias("payment_installments"),
    )
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp")
    return (
        orders.join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(review_rollup_by_id(reviews), "order_id", "left")
        .select(
            "customer_id",
            "order_id",
            "review_id",
            "order_purchase_timestamp",
            "item_price",
            "freight_value",
            "item_count",
            "payment_value",
            "payment_installments",
            "review_score",
        )
    )


ORDER_FACT_BY_REVIEW_SQL = f"""
WITH items AS (
    SELECT order_id, CAST(sum(price) AS DOUBLE) AS item_price,
           CAST(sum(freight_value) AS DOUBLE) AS freight_value,
           CAST(count(*) AS BIGINT) AS item_count
    FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY order_id),
pays AS (
    SELECT order_id, CAST(sum(payment_value) AS DOUBLE) AS payment_value,
           CAST(max(payment_installments) AS BIGINT) AS payment_installments
    FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
revs AS ({REVIEW_ROLLUP_BY_ID_SQL})
SELECT o.customer_id, o.order_id, r.review_id, o.order_purchase_timestamp,
       i.item_price, i.freight_value, i.item_count,
       p.payment_value, p.payment_installments, r.review_score
FROM purchases o
LEFT JOIN items i USING (order_id)
LEFT JOIN pays p USING (order_id)
LEFT JOIN revs r USING (order_id)
"""


def customer_order_rollup(fact: DataFrame) -> DataFrame:
    """Per-customer order history from :func:`order_fact`.

    Revenue is the sum of payments with no status filter; each average runs
    over the orders that have the measure (orders with a payment row, with a
    non-NULL score, with lines).
    """
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count("order_id").alias("order_count"),
            F.coalesce(F.sum("payment_value"), F.lit(0.0)).cast("double").alias("total_revenue"),
            F.avg("payment_value").cast("double").alias("avg_order_value"),
            F.avg("review_score").cast("double").alias("avg_review_score"),
            F.avg("item_count").cast("double").alias("avg_items_per_order"),
            F.avg("freight_value").cast("double").alias("avg_freight_value"),
        )
    )


CUSTOMER_ORDER_ROLLUP_SQL = f"""
WITH fact AS ({ORDER_FACT_SQL})
SELECT customer_id,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(payment_value), 0.0) AS DOUBLE) AS total_revenue,
       CAST(avg(payment_value) AS DOUBLE) AS avg_order_value,
       CAST(avg(review_score) AS DOUBLE) AS avg_review_score,
       CAST(avg(item_count) AS DOUBLE) AS avg_items_per_order,
       CAST(avg(freight_value) AS DOUBLE) AS avg_freight_value
FROM fact
GROUP BY customer_id
"""


def customer_order_rollup_by_review(fact_by_review: DataFrame) -> DataFrame:
    """The warehouse per-customer rollup over :func:`order_fact_by_review` rows.

    An order with several review ids contributes its payment once per review
    id to total_revenue and avg_order_value.
    """
    return fact_by_review.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").cast("double").alias("total_revenue"),
        F.avg("payment_value").cast("double").alias("avg_order_value"),
        F.avg("review_score").cast("double").alias("avg_review_score"),
    )


CUSTOMER_ORDER_ROLLUP_BY_REVIEW_SQL = f"""
WITH fact AS ({ORDER_FACT_BY_REVIEW_SQL})
SELECT customer_id,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(payment_value) AS DOUBLE) AS total_revenue,
       CAST(avg(payment_value) AS DOUBLE) AS avg_order_value,
       CAST(avg(review_score) AS DOUBLE) AS avg_review_score
FROM fact
GROUP BY customer_id
"""


def as_of_date(purchases: DataFrame) -> DataFrame:
    """One row: the latest purchase time over all orders, the "now" of recency."""
    return purchases.agg(F.max("order_purchase_timestamp").alias("as_of"))


AS_OF_DATE_SQL = "SELECT max(order_purchase_timestamp) AS as_of FROM purchases"


def customer_spine(shoppers: DataFrame) -> DataFrame:
    """Distinct customer ids of the accounts table, the grain of every per-customer output."""
    return shoppers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def purchase_profile(purchases: DataFrame) -> DataFrame:
    """Per purchasing customer: first and last dated purchase, distinct orders."""
    return purchases.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count("order_id").alias("order_count"),
    )


def customer_purchase_profile(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """First and last purchase and distinct order count for every account; non-buyers count 0."""
    return (
        customer_spine(shoppers)
        .join(purchase_profile(purchases), "customer_id", "left")
        .select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        )
    )


CUSTOMER_PURCHASE_PROFILE_SQL = """
WITH p AS (
    SELECT customer_id, min(order_purchase_timestamp) AS first_purchase,
           max(order_purchase_timestamp) AS last_purchase,
           count(DISTINCT order_id) AS order_count
    FROM purchases GROUP BY customer_id)
SELECT s.customer_id, p.first_purchase, p.last_purchase,
       CAST(coalesce(p.order_count, 0) AS BIGINT) AS order_count
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN p USING (customer_id)
"""


def experiment_eligibility(shoppers: DataFrame, purchases: DataFrame, max_orders: int = 2) -> DataFrame:
    """The audience rule: eligible with at most ``max_orders`` distinct orders, non-buyers included."""
    return (
        customer_purchase_profile(shoppers, purchases)
        .select(
            "customer_id",
            "order_count",
            (F.col("order_count") <= F.lit(max_orders)).cast("int").alias("eligibility_flag"),
        )
    )


EXPERIMENT_ELIGIBILITY_SQL = """
SELECT s.customer_id, CAST(count(DISTINCT p.order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT p.order_id) <= 2 AS INTEGER) AS eligibility_flag
FROM (SELECT DISTINCT customer_id FROM shoppers) s
LEFT JOIN purchases p USING (customer_id)
GROUP BY s.customer_id
"""


def next_purchase(purchases: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """For every order, the purchase time of the same customer's next order.

    Orders are sequenced by time ascending with undated orders last, ties by
    order_id. Runs as a bucketed sequence so one very active account does not
    serialise on one task.
    """
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp")
    return next_in_sequence(
        orders, "customer_id", "order_purchase_timestamp", "order_id", "next_purchase", bucket_seconds
    ).select("order_id", "customer_id", "order_purchase_timestamp", "next_purchase")


NEXT_PURCHASE_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp,
       lead(order_purchase_timestamp) OVER (
           PARTITION BY customer_id
           ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id ASC) AS next_purchase
FROM purchases
"""


def min_repeat_gap(purchases: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per purchasing customer, the shortest whole-day gap between time-consecutive dated orders."""
    gaps = next_purchase(purchases, bucket_seconds).withColumn(
        "_gap", whole_days(F.col("order_purchase_timestamp"), F.col("next_purchase"))
    )
    return gaps.groupBy("customer_id").agg(F.min("_gap").cast("bigint").alias("min_days_to_next"))


MIN_REPEAT_GAP_SQL = f"""
WITH seq AS ({NEXT_PURCHASE_SQL})
SELECT customer_id,
       CAST(min({whole_days_sql("order_purchase_timestamp", "next_purchase")}) AS BIGINT) AS min_days_to_next
FROM seq
GROUP BY customer_id
"""


def retention_flags(purchases: DataFrame, window_days: int = 180, bucket_seconds: int = 86_400) -> DataFrame:
    """Per purchasing customer: 1 when two consecutive dated orders are at most ``window_days`` apart."""
    return min_repeat_gap(purchases, bucket_seconds).select(
        "customer_id",
        F.coalesce((F.col("min_days_to_next") <= F.lit(window_days)).cast("int"), F.lit(0)).alias(
            "retained_180d"
        ),
        "min_days_to_next",
    )


def revenue_per_customer(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchasing customer: summed payment_value over all their orders (NULL as 0)."""
    return (
        purchases.select("order_id", "customer_id")
        .join(order_payment_rollup(payments).select("order_id", "payment_value"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("payment_value").alias("revenue"))
    )


def monthly_cohort_retention(purchases: DataFrame, payments: DataFrame, window_days: int = 180) -> DataFrame:
    """Per month of first dated order: customers, how many repeat within ``window_days``, rate, revenue.

    Every input is reduced to one row per customer (profile, repeat flag,
    revenue) before the customer-keyed joins, and the final group-by has one
    group per month, so the plan never holds more than one row per customer.
    """
    dated = purchases.where(F.col("order_purchase_timestamp").isNotNull())
    cohorts = dated.groupBy("customer_id").agg(
        F.trunc(F.to_date(F.min("order_purchase_timestamp")), "month").alias("cohort_month")
    )
    return (
        cohorts.join(retention_flags(purchases, window_days).select("customer_id", "retained_180d"), "customer_id", "left")
        .join(revenue_per_customer(purchases, payments), "customer_id", "left")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("retained_180d"), F.lit(0)).cast("bigint").alias("retained_customers"),
            F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).cast("double").alias("revenue"),
        )
        .select(
            "cohort_month",
            "customers",
            "retained_customers",
            (F.col("retained_customers").cast("double") / F.col("customers").cast("double")).alias("retention_rate"),
            "revenue",
        )
    )


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month
           FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
     g AS ({MIN_REPEAT_GAP_SQL}),
     rev AS (SELECT o.customer_id, sum(coalesce(p.payment_value, 0.0)) AS revenue
             FROM purchases o JOIN (SELECT DISTINCT * FROM payments) p USING (order_id) GROUP BY 1)
SELECT c.cohort_month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CASE WHEN g.min_days_to_next <= 180 THEN 1 ELSE 0 END) AS BIGINT) AS retained_customers,
       sum(CASE WHEN g.min_days_to_next <= 180 THEN 1 ELSE 0 END) / count(*) AS retention_rate,
       CAST(sum(coalesce(rev.revenue, 0.0)) AS DOUBLE) AS revenue
FROM c LEFT JOIN g USING (customer_id) LEFT JOIN rev USING (customer_id)
GROUP BY c.cohort_month
"""


def person_purchase_profile(
    shoppers: DataFrame, purchases: DataFrame, payments: DataFrame, window_days: int = 180,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Order history rolled up to the person (customer_unique_id) across all their accounts.

    Orders are re-keyed from account to person with one join, then the same
    bucketed next-order sequence as the per-account retention label runs per
    person, so consecutive orders on different accounts of one person count.
    """
    accounts = shoppers.select("customer_id", "customer_unique_id")
    persons = accounts.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("accounts"))
    owner = accounts.dropDuplicates(["customer_id"])
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp").join(owner, "customer_id", "inner")
    sequenced = next_in_sequence(
        orders.select("order_id", "customer_unique_id", "order_purchase_timestamp"),
        "customer_unique_id", "order_purchase_timestamp", "order_id", "_next", bucket_seconds,
    ).withColumn("_gap", whole_days(F.col("order_purchase_timestamp"), F.col("_next")))
    pays = order_payment_rollup(payments).select("order_id", "payment_value")
    history = (
        sequenced.join(pays, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.sum(F.coalesce(F.col("payment_value"), F.lit(0.0))).cast("double").alias("total_revenue"),
            F.min("_gap").alias("_min_gap"),
        )
    )
    return persons.join(history, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.col("accounts").cast("bigint"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        "first_purchase",
        "last_purchase",
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce((F.col("_min_gap") <= F.lit(window_days)).cast("int"), F.lit(0)).alias("retained_180d"),
    )


PERSON_PURCHASE_PROFILE_SQL = f"""
WITH a AS (SELECT customer_unique_id, count(*) AS accounts FROM shoppers GROUP BY 1),
     o AS (SELECT p.order_id, s.customer_unique_id, p.order_purchase_timestamp
           FROM purchases p JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers) s USING (customer_id)),
     seq AS (SELECT *, lead(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id
                 ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) AS nxt FROM o),
     pay AS (SELECT order_id, sum(coalesce(payment_value, 0.0)) AS paid
             FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
     h AS (SELECT seq.customer_unique_id, count(DISTINCT seq.order_id) AS order_count,
                  min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
                  sum(coalesce(pay.paid, 0.0)) AS total_revenue,
                  min({whole_days_sql("order_purchase_timestamp", "nxt")}) AS min_gap
           FROM seq LEFT JOIN pay USING (order_id) GROUP BY 1)
SELECT a.customer_unique_id, CAST(a.accounts AS BIGINT) AS accounts,
       CAST(coalesce(h.order_count, 0) AS BIGINT) AS order_count,
       h.first_purchase, h.last_purchase,
       CAST(coalesce(h.total_revenue, 0.0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(h.min_gap <= 180, false) AS INTEGER) AS retained_180d
FROM a LEFT JOIN h USING (customer_unique_id)
"""
