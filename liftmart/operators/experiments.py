"""A/B readouts over a labelled customer population.

Every readout is one aggregate over the per-customer population from
:func:`liftmart.operators.audience.labelled_customers`: a handful of rows
(one per arm, or per segment and arm) come out, so the statistics are plain
column expressions over that small result, and nothing but the final rows
reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftmart.functions.normal import two_sided_p, two_sided_p_sql
from liftmart.operators.audience import LABELLED_CUSTOMERS_SQL


def variant_summary(labelled: DataFrame) -> DataFrame:
    """Per arm among eligible customers: customers, conversions, mean revenue, retention rate."""
    return (
        labelled.where(F.col("eligibility_flag") == 1)
        .groupBy("variant")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("converted_30d").cast("bigint").alias("conversions"),
            F.avg("revenue").cast("double").alias("avg_revenue"),
            F.avg("retained_180d").cast("double").alias("retention_rate"),
        )
    )


VARIANT_SUMMARY_SQL = f"""
WITH lc AS ({LABELLED_CUSTOMERS_SQL})
SELECT variant, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(converted_30d) AS BIGINT) AS conversions,
       CAST(avg(revenue) AS DOUBLE) AS avg_revenue,
       CAST(avg(retained_180d) AS DOUBLE) AS retention_rate
FROM lc WHERE eligibility_flag = 1
GROUP BY variant
"""


def variant_rates(labelled: DataFrame) -> DataFrame:
    """The warehouse A/B query: per arm customers, conversion rate, retention rate, mean revenue; sorted by arm."""
    return (
        labelled.where(F.col("eligibility_flag") == 1)
        .groupBy("variant")
        .agg(
            F.count("customer_id").alias("customers"),
            F.avg(F.col("converted_30d").cast("double")).alias("conversion_rate"),
            F.avg(F.col("retained_180d").cast("double")).alias("retention_rate"),
            F.avg("revenue").cast("double").alias("avg_revenue"),
        )
        .orderBy("variant")
    )


VARIANT_RATES_SQL = f"""
WITH lc AS ({LABELLED_CUSTOMERS_SQL})
SELECT variant, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       avg(CAST(converted_30d AS DOUBLE)) AS conversion_rate,
       avg(CAST(retained_180d AS DOUBLE)) AS retention_rate,
       CAST(avg(revenue) AS DOUBLE) AS avg_revenue
FROM lc WHERE eligibility_flag = 1
GROUP BY variant
ORDER BY variant
"""


def ztest_columns(n0: Column, x0: Column, n1: Column, x1: Column) -> dict[str, Column]:
    """Pooled two-proportion z-test of control (0) against treatment (1).

    z is control minus treatment and the lift is treatment minus control, so
    their signs are opposite. Without both arms: z 0, p 1, lift 0. With a
    pooled rate of 0 or 1 the variance is zero: z and p are NULL.
    """
    n0, x0, n1, x1 = (c.cast("double") for c in (n0, x0, n1, x1))
    both = (n0 > 0) & (n1 > 0)
    pooled = F.try_divide(x0 + x1, n0 + n1)
    variance = pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n0 + F.lit(1.0) / n1)
    diff = F.try_divide(x0, n0) - F.try_divide(x1, n1)
    z = F.when(~both, F.lit(0.0)).when(variance > 0, diff / F.sqrt(variance))
    p = F.when(~both, F.lit(1.0)).when(variance > 0, two_sided_p(diff / F.sqrt(variance)))
    lift = F.when(~both, F.lit(0.0)).otherwise(F.try_divide(x1, n1) - F.try_divide(x0, n0))
    return {"z_stat": z, "p_value": p, "absolute_conversion_lift": lift}


def _ztest_sql(n0: str, x0: str, n1: str, x1: str) -> dict[str, str]:
    pooled = f"(CAST({x0} + {x1} AS DOUBLE) / ({n0} + {n1}))"
    var = f"({pooled} * (1.0 - {pooled}) * (1.0 / {n0} + 1.0 / {n1}))"
    diff = f"(CAST({x0} AS DOUBLE) / {n0} - CAST({x1} AS DOUBLE) / {n1})"
    return {
        "z": f"CASE WHEN {n0} = 0 OR {n1} = 0 THEN 0.0 WHEN {var} > 0 THEN {diff} / sqrt({var}) END",
        "lift": f"CASE WHEN {n0} = 0 OR {n1} = 0 THEN 0.0 ELSE CAST({x1} AS DOUBLE) / {n1} - CAST({x0} AS DOUBLE) / {n0} END",
    }


def _arm_counts(eligible: DataFrame, *group: str) -> DataFrame:
    control = F.col("variant") == F.lit("control")
    treated = F.col("variant") == F.lit("treatment")
    return eligible.groupBy(*group).agg(
        F.count(F.when(control, 1)).alias("control_customers"),
        F.coalesce(F.sum(F.when(control, F.col("converted_30d"))), F.lit(0)).cast("bigint").alias("control_conversions"),
        F.count(F.when(treated, 1)).alias("treatment_customers"),
        F.coalesce(F.sum(F.when(treated, F.col("converted_30d"))), F.lit(0)).cast("bigint").alias("treatment_conversions"),
    )


def conversion_ztest(labelled: DataFrame) -> DataFrame:
    """One row: eligible control and treatment counts and conversions, z, p and lift."""
    counts = _arm_counts(labelled.where(F.col("eligibility_flag") == 1))
    stats = ztest_columns(
        F.col("control_customers"), F.col("control_conversions"),
        F.col("treatment_customers"), F.col("treatment_conversions"),
    )
    return counts.select(
        "control_customers", "control_conversions", "treatment_customers", "treatment_conversions",
        stats["z_stat"].alias("z_stat"), stats["p_value"].alias("p_value"),
        stats["absolute_conversion_lift"].alias("absolute_conversion_lift"),
    )


_Z = _ztest_sql("n0", "x0", "n1", "x1")

CONVERSION_ZTEST_SQL = f"""
WITH lc AS ({LABELLED_CUSTOMERS_SQL}),
     c AS (SELECT count(*) FILTER (WHERE variant = 'control') AS n0,
                  coalesce(sum(converted_30d) FILTER (WHERE variant = 'control'), 0) AS x0,
                  count(*) FILTER (WHERE variant = 'treatment') AS n1,
                  coalesce(sum(converted_30d) FILTER (WHERE variant = 'treatment'), 0) AS x1
           FROM lc WHERE eligibility_flag = 1),
     z AS (SELECT *, {_Z["z"]} AS z_stat, {_Z["lift"]} AS lift FROM c)
SELECT CAST(n0 AS BIGINT) AS control_customers, CAST(x0 AS BIGINT) AS control_conversions,
       CAST(n1 AS BIGINT) AS treatment_customers, CAST(x1 AS BIGINT) AS treatment_conversions,
       z_stat, CASE WHEN n0 = 0 OR n1 = 0 THEN 1.0 ELSE {two_sided_p_sql("z_stat")} END AS p_value,
       lift AS absolute_conversion_lift
FROM z
"""


def ab_test_by_state(labelled_with_state: DataFrame) -> DataFrame:
    """The conversion z-test within each customer state ('unknown' for NULL).

    Expects the labelled population with a ``customer_state`` column. Only
    control and exactly 'treatment' rows count; segments without either
    arm's customer are absent.
    """
    eligible = labelled_with_state.where(
        (F.col("eligibility_flag") == 1) & F.col("variant").isin("control", "treatment")
    ).withColumn("customer_state", F.coalesce(F.col("customer_state"), F.lit("unknown")))
    counts = _arm_counts(eligible, "customer_state")
    stats = ztest_columns(
        F.col("control_customers"), F.col("control_conversions"),
        F.col("treatment_customers"), F.col("treatment_conversions"),
    )
    return counts.select(
        "customer_state", "control_customers", "control_conversions", "treatment_customers",
        "treatment_conversions", stats["absolute_conversion_lift"].alias("absolute_conversion_lift"),
        stats["z_stat"].alias("z_stat"), stats["p_value"].alias("p_value"),
    )


AB_TEST_BY_STATE_SQL = f"""
WITH lc AS ({LABELLED_CUSTOMERS_SQL}),
     st AS (SELECT DISTINCT customer_id, coalesce(customer_state, 'unknown') AS customer_state FROM shoppers),
     c AS (SELECT st.customer_state,
                  count(*) FILTER (WHERE variant = 'control') AS n0,
                  coalesce(sum(converted_30d) FILTER (WHERE variant = 'control'), 0) AS x0,
                  count(*) FILTER (WHERE variant = 'treatment') AS n1,
                  coalesce(sum(converted_30d) FILTER (WHERE variant = 'treatment'), 0) AS x1
           FROM lc JOIN st USING (customer_id)
           WHERE eligibility_flag = 1 AND variant IN ('control', 'treatment')
           GROUP BY st.customer_state),
     z AS (SELECT *, {_Z["z"]} AS z_stat, {_Z["lift"]} AS lift FROM c)
SELECT customer_state, CAST(n0 AS BIGINT) AS control_customers, CAST(x0 AS BIGINT) AS control_conversions,
       CAST(n1 AS BIGINT) AS treatment_customers, CAST(x1 AS BIGINT) AS treatment_conversions,
       lift AS absolute_conversion_lift, z_stat,
       CASE WHEN n0 = 0 OR n1 = 0 THEN 1.0 ELSE {two_sided_p_sql("z_stat")} END AS p_value
FROM z
"""


def naive_effect(labelled: DataFrame) -> DataFrame:
    """Unweighted conversion rate of treated and untreated eligible customers, and the difference."""
    eligible = labelled.where(F.col("eligibility_flag") == 1)
    treated = F.col("is_treatment") == 1
    rates = eligible.agg(
        F.coalesce(F.avg(F.when(~treated, F.col("converted_30d").cast("double"))), F.lit(0.0)).alias("naive_control_rate"),
        F.coalesce(F.avg(F.when(treated, F.col("converted_30d").cast("double"))), F.lit(0.0)).alias("naive_treatment_rate"),
    )
    return rates.withColumn("naive_difference", F.col("naive_treatment_rate") - F.col("naive_control_rate"))


NAIVE_EFFECT_SQL = f"""
WITH lc AS ({LABELLED_CUSTOMERS_SQL}),
     r AS (SELECT coalesce(avg(CAST(converted_30d AS DOUBLE)) FILTER (WHERE is_treatment <> 1), 0.0) AS c,
                  coalesce(avg(CAST(converted_30d AS DOUBLE)) FILTER (WHERE is_treatment = 1), 0.0) AS t
           FROM lc WHERE eligibility_flag = 1)
SELECT c AS naive_control_rate, t AS naive_treatment_rate, t - c AS naive_difference FROM r
"""


def ab_test_report(labelled: DataFrame) -> DataFrame:
    """Arm summaries with the overall z, p and lift repeated on every row, sorted by arm.

    The population is aggregated once, to one row per arm; the z-test is a
    second aggregate over those few rows, attached to every arm row as one
    scalar subquery holding z, p and lift together.
    """
    summary = variant_summary(labelled)
    counts = summary.agg(
        F.coalesce(F.sum(F.when(F.col("variant") == "control", F.col("customers"))), F.lit(0)).alias("n0"),
        F.coalesce(F.sum(F.when(F.col("variant") == "control", F.col("conversions"))), F.lit(0)).alias("x0"),
        F.coalesce(F.sum(F.when(F.col("variant") == "treatment", F.col("customers"))), F.lit(0)).alias("n1"),
        F.coalesce(F.sum(F.when(F.col("variant") == "treatment", F.col("conversions"))), F.lit(0)).alias("x1"),
    )
    stats = ztest_columns(F.col("n0"), F.col("x0"), F.col("n1"), F.col("x1"))
    test = counts.select(
        F.struct(
            stats["z_stat"].alias("z_stat"), stats["p_value"].alias("p_value"),
            stats["absolute_conversion_lift"].alias("absolute_conversion_lift"),
        )
    ).scalar()
    return summary.select(
        "*",
        test["z_stat"].alias("z_stat"),
        test["p_value"].alias("p_value"),
        test["absolute_conversion_lift"].alias("absolute_conversion_lift"),
    ).orderBy("variant")


AB_TEST_REPORT_SQL = f"""
WITH s AS ({VARIANT_SUMMARY_SQL}),
     z AS ({CONVERSION_ZTEST_SQL})
SELECT s.variant, s.customers, s.conversions, s.avg_revenue, s.retention_rate,
       z.z_stat, z.p_value, z.absolute_conversion_lift
FROM s CROSS JOIN z
ORDER BY s.variant
"""


def ab_report_document(report: DataFrame) -> DataFrame:
    """One row holding the whole readout: arms sorted by variant, then z, p and lift.

    The report has one row per arm, so gathering it into one array is a
    bounded, single-group aggregate.
    """
    arms = F.sort_array(
        F.collect_list(
            F.struct("variant", "customers", "conversions", "avg_revenue", "retention_rate")
        )
    )
    return report.agg(
        arms.alias("arms"),
        F.first("z_stat", ignorenulls=False).alias("z_stat"),
        F.first("p_value", ignorenulls=False).alias("p_value"),
        F.first("absolute_conversion_lift", ignorenulls=False).alias("absolute_conversion_lift"),
    )


def exact_two_sided_p(z: float | None) -> float | None:
    """``math.erfc`` form of the tail, for checking the column expression."""
    if z is None:
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))
