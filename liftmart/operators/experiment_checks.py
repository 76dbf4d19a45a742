"""Whether an experiment can be trusted, and what it was worth in money."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftmart.functions.normal import two_sided_p, two_sided_p_sql
from liftmart.operators.audience import DEFAULT_EXPERIMENT, conversion_labels, experiment_rows
from liftmart.operators.commerce import customer_spine, order_payment_rollup
from liftmart.operators.dedupe import distinct_rows

#: The sum of the normal quantiles of 97.5% and 80%: two-sided tests at 5% with 80% power.
POWER = 2.8016


def exposed_customer_value(shoppers: DataFrame, purchases: DataFrame, payments: DataFrame, assignments: DataFrame, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per arm: eligible customers who saw the offer, their mean revenue and order value, and Welch's test of the revenue lift.

    Customers without orders count with no revenue. The test compares
    'treatment' with 'control', the arm of customers without a named one.
    """
    exposed = experiment_rows(assignments, experiment_id).where("eligibility_flag = 1 and exposed_flag = 1")
    spent = (
        distinct_rows(purchases, "purchases", ["order_id", "customer_id"]).join(order_payment_rollup(payments), "order_id")
        .groupBy("customer_id").agg(F.sum("payment_value").alias("revenue"), F.count("*").alias("orders"))
    )
    revenue = F.coalesce("revenue", F.lit(0.0))
    arms = (
        exposed.join(customer_spine(shoppers), "customer_id", "left_semi").join(spent, "customer_id", "left")
        .groupBy(F.coalesce("variant", F.lit("control")).alias("variant"))
        .agg(
            F.count("*").alias("exposed_customers"), F.avg(revenue).alias("revenue_per_customer"),
            F.try_divide(F.sum(revenue), F.sum("orders")).alias("avg_order_value"), F.var_samp(revenue).alias("variance"),
        )
    )
    # one row for each arm
    everywhere = Window.partitionBy(F.lit(1))

    def of(arm: str, value: str):
        return F.max(F.when(F.col("variant") == arm, F.col(value))).over(everywhere)

    both = of("control", "exposed_customers").isNotNull() & of("treatment", "exposed_customers").isNotNull()
    lift = of("treatment", "revenue_per_customer") - of("control", "revenue_per_customer")
    error = F.sqrt(sum(of(arm, "variance") / of(arm, "exposed_customers") for arm in ("control", "treatment")))
    tested = arms.select("*", F.when(both, lift).otherwise(0.0).alias("revenue_lift"), both.alias("both"), F.try_divide(lift, error).alias("z"))
    p_value = F.when(F.col("both"), two_sided_p("z")).otherwise(1.0).alias("p_value")
    return tested.select("variant", "exposed_customers", "revenue_per_customer", "avg_order_value", "revenue_lift", p_value)


EXPOSED_CUSTOMER_VALUE_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM assignments WHERE experiment_id = 'xp_checkout_coupon_a' AND eligibility_flag = 1 AND exposed_flag = 1),
     paid AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
     spent AS (SELECT customer_id, sum(paid) AS revenue, count(*) AS orders FROM purchases JOIN paid USING (order_id) GROUP BY 1),
     arms AS (SELECT coalesce(variant, 'control') AS variant, count(*) AS n, avg(coalesce(revenue, 0)) AS mean,
                     sum(revenue) / sum(orders) AS order_value, var_samp(coalesce(revenue, 0)) AS v
              FROM a JOIN (SELECT DISTINCT customer_id FROM shoppers) USING (customer_id) LEFT JOIN spent USING (customer_id) GROUP BY 1),
     tested AS (SELECT t.mean - c.mean AS lift, (t.mean - c.mean) / nullif(sqrt(t.v / t.n + c.v / c.n), 0) AS z
                FROM arms t, arms c WHERE t.variant = 'treatment' AND c.variant = 'control')
SELECT variant, n AS exposed_customers, mean AS revenue_per_customer, order_value AS avg_order_value,
       coalesce(lift, 0) AS revenue_lift, CASE WHEN lift IS NULL THEN 1 ELSE {two_sided_p_sql("z")} END AS p_value
FROM arms LEFT JOIN tested ON true
"""


def validate_experiments(shoppers: DataFrame, purchases: DataFrame, touchpoints: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per experiment, over its eligible customers: how even the arms are, who is in both, and the smallest lift it can show."""
    rows = distinct_rows(assignments, "assignments", ["customer_id", "experiment_id", "variant", "eligibility_flag"])
    people = distinct_rows(shoppers, "shoppers", ["customer_id", "customer_unique_id"]).join(conversion_labels(shoppers, purchases, touchpoints), "customer_id")
    counted = (F.col("eligibility_flag") == 1) & F.col("converted_30d").isNotNull()
    arms = {"control": F.col("variant") == "control", "treatment": F.col("variant") == "treatment", "unnamed": F.col("variant").isNull()}
    by_person = rows.join(people, "customer_id", "left").groupBy("experiment_id", "customer_unique_id").agg(
        *(F.count_if(counted & test).alias(arm) for arm, test in arms.items()),
        F.count_if(counted & arms["control"] & (F.col("converted_30d") == 1)).alias("converted"),
    )
    sums = by_person.groupBy("experiment_id").agg(
        *(F.sum(arm).alias(f"{arm}_customers") for arm in arms), F.sum("converted").alias("converted"),
        F.count_if((F.col("control") > 0) & (F.col("treatment") > 0)).alias("mixed_persons"),
    )
    n0, n1 = F.col("control_customers"), F.col("treatment_customers")
    share = F.try_divide(F.col("converted"), n0)
    spread = share * (1 - share) * (F.try_divide(F.lit(1.0), n0) + F.try_divide(F.lit(1.0), n1))
    tested = sums.withColumn("z", F.try_divide(n1 - n0, F.sqrt(n0 + n1)))
    return tested.select(
        "experiment_id", "control_customers", "treatment_customers", "unnamed_customers", two_sided_p("z").alias("ratio_p_value"),
        "mixed_persons", F.when(spread > 0, POWER * F.sqrt(spread)).alias("detectable_lift"),
    )


VALIDATE_EXPERIMENTS_SQL = f"""
WITH t AS (SELECT customer_id, min(touch_timestamp) AS touched FROM touchpoints GROUP BY 1),
     o AS (SELECT customer_id, min(order_purchase_timestamp) AS bought FROM purchases GROUP BY 1),
     s AS (SELECT customer_id, customer_unique_id, coalesce(bought < touched + INTERVAL 31 DAY, false) AS converted
           FROM shoppers LEFT JOIN t USING (customer_id) LEFT JOIN o USING (customer_id)),
     a AS (SELECT * FROM (SELECT DISTINCT * FROM assignments) JOIN s USING (customer_id) WHERE eligibility_flag = 1),
     n AS (SELECT experiment_id, count(*) FILTER (variant = 'control') AS n0, count(*) FILTER (variant = 'treatment') AS n1,
                  count(*) FILTER (variant IS NULL) AS unnamed, avg(converted::INT) FILTER (variant = 'control') AS p,
                  (count(*) FILTER (variant = 'treatment') - count(*) FILTER (variant = 'control'))
                  / nullif(sqrt(count(*) FILTER (variant IN ('control', 'treatment'))), 0) AS z FROM a GROUP BY 1),
     m AS (SELECT x.experiment_id, count(DISTINCT x.customer_unique_id) AS mixed FROM a x JOIN a y USING (experiment_id, customer_unique_id)
           WHERE x.variant = 'control' AND y.variant = 'treatment' GROUP BY 1)
SELECT experiment_id, coalesce(n0, 0) AS control_customers, coalesce(n1, 0) AS treatment_customers, coalesce(unnamed, 0) AS unnamed_customers,
       {two_sided_p_sql("z")} AS ratio_p_value, coalesce(mixed, 0) AS mixed_persons,
       CASE WHEN n0 > 0 AND n1 > 0 AND p > 0 AND p < 1 THEN 2.8016 * sqrt(p * (1 - p) * (1.0 / n0 + 1.0 / n1)) END AS detectable_lift
FROM (SELECT DISTINCT experiment_id FROM assignments) LEFT JOIN n USING (experiment_id) LEFT JOIN m USING (experiment_id)
"""
