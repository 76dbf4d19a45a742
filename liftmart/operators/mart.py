"""The per-customer feature mart and its warehouse form.

The feature mart is one lazy plan: order, touch, session, assignment and
repeat-gap rollups are each grouped by customer_id (hash-partitioned on it),
then left-joined onto the accounts, so the joins line up on one partitioning
and never multiply rows. Derived day counts, rates and labels are computed
before the fills, then numbers are filled with 0 and city and state with
'unknown'; timestamps stay NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.days import whole_days
from liftmart.functions.naming import slug_of
from liftmart.operators.audience import (
    CONVERSION_WINDOW_DAYS,
    DEFAULT_EXPERIMENT,
    RETENTION_WINDOW_DAYS,
    experiment_rows,
    funnel_rate_columns,
)
from liftmart.operators.commerce import (
    as_of_date,
    customer_order_rollup,
    customer_order_rollup_by_review,
    min_repeat_gap,
    order_fact,
    order_fact_by_review,
)
from liftmart.operators.dedupe import distinct_rows
from liftmart.operators.journeys import (
    SUMMARY_TOUCH_COLUMNS,
    channel_values,
    distinct_touches,
    observed_channels,
    session_rollup,
    touch_rollup_warehouse,
    touches_by_channel,
)

CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
GEO_COLUMNS = ["customer_city", "customer_state"]


def mart_columns(channels: Sequence[str]) -> list[str]:
    """The mart's column names in order: 38 plus two per channel."""
    slugs = [slug_of(c) for c in channels]
    return [
        *CUSTOMER_COLUMNS,
        "first_purchase", "last_purchase", "order_count",
        "total_revenue", "avg_order_value", "avg_review_score", "avg_items_per_order", "avg_freight_value",
        "first_touch", "last_touch", "num_touches", "num_clicks", "total_marketing_cost", "unique_channels",
        *[f"impressions_{s}" for s in slugs],
        *[f"clicks_{s}" for s in slugs],
        "sessions", "avg_pages_viewed", "avg_session_duration",
        "add_to_cart_sessions", "checkout_sessions", "purchase_sessions",
        "variant", "eligibility_flag", "exposed_flag",
        "days_since_last_purchase", "days_since_last_touch", "days_from_first_touch_to_purchase",
        "touch_to_click_rate", "cart_rate", "checkout_rate", "purchase_session_rate",
        "converted_30d", "min_days_to_next", "retained_180d", "is_treatment",
    ]


def feature_mart(
    shoppers: DataFrame,
    purchases: DataFrame,
    basket_lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    touchpoints: DataFrame,
    web_sessions: DataFrame,
    assignments: DataFrame,
    channels: Sequence[str] | None = None,
    experiment_id: str = DEFAULT_EXPERIMENT,
    conversion_days: int = CONVERSION_WINDOW_DAYS,
    retention_days: int = RETENTION_WINDOW_DAYS,
) -> DataFrame:
    """One row per account with order, touch, session and experiment features and both labels."""
    channels = list(channels) if channels is not None else observed_channels(touchpoints)
    customers = distinct_rows(shoppers, "shoppers", CUSTOMER_COLUMNS)
    orders = customer_order_rollup(order_fact(purchases, basket_lines, payments, reviews))
    touches = touches_by_channel(distinct_touches(touchpoints, SUMMARY_TOUCH_COLUMNS))
    sessions = session_rollup(web_sessions)
    arms = experiment_rows(assignments, experiment_id)
    gaps = min_repeat_gap(purchases)
    as_of = as_of_date(purchases).scalar()

    wide = (
        customers.join(orders, "customer_id", "left")
        .join(touches, "customer_id", "left")
        .join(sessions, "customer_id", "left")
        .join(arms, "customer_id", "left")
        .join(gaps, "customer_id", "left")
        .withColumn("as_of", as_of)
    )
    lag = whole_days(F.col("first_touch"), F.col("first_purchase"))
    variant = F.coalesce(F.col("variant"), F.lit("control"))
    derived = wide.select(
        "*",
        *channel_values("impressions", channels),
        *channel_values("clicks", channels),
        whole_days(F.col("last_purchase"), F.col("as_of")).alias("days_since_last_purchase"),
        whole_days(F.col("last_touch"), F.col("as_of")).alias("days_since_last_touch"),
        lag.alias("days_from_first_touch_to_purchase"),
        *[
            F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")).alias(name)
            for name, num, den in (
                ("touch_to_click_rate", "num_clicks", "num_touches"),
                ("cart_rate", "add_to_cart_sessions", "sessions"),
                ("checkout_rate", "checkout_sessions", "sessions"),
                ("purchase_session_rate", "purchase_sessions", "sessions"),
            )
        ],
        F.coalesce((lag <= F.lit(conversion_days)).cast("int"), F.lit(0)).alias("converted_30d"),
        F.coalesce((F.col("min_days_to_next") <= F.lit(retention_days)).cast("int"), F.lit(0)).alias("retained_180d"),
        variant.alias("_variant"),
    ).drop("variant").withColumnRenamed("_variant", "variant").withColumn(
        "is_treatment", (F.col("variant") == F.lit("treatment")).cast("int")
    )
    return fill_mart(derived.select(*mart_columns(channels)))


_FILL_TYPES = {
    "order_count": "bigint", "num_touches": "bigint", "num_clicks": "bigint", "unique_channels": "bigint",
    "sessions": "bigint", "add_to_cart_sessions": "bigint", "checkout_sessions": "bigint",
    "purchase_sessions": "bigint", "eligibility_flag": "int", "exposed_flag": "int",
    "days_since_last_purchase": "bigint", "days_since_last_touch": "bigint",
    "days_from_first_touch_to_purchase": "bigint", "min_days_to_next": "bigint",
    "converted_30d": "int", "retained_180d": "int", "is_treatment": "int",
}


def fill_mart(mart: DataFrame) -> DataFrame:
    """Missing numbers become 0, missing city and state 'unknown'; timestamps stay NULL."""
    columns = []
    for field in mart.schema.fields:
        name = field.name
        kind = field.dataType.simpleString()
        if name in GEO_COLUMNS:
            columns.append(F.coalesce(F.col(name), F.lit("unknown")).alias(name))
        elif name.startswith(("impressions_", "clicks_")) or name in _FILL_TYPES:
            wanted = _FILL_TYPES.get(name, "bigint")
            columns.append(F.coalesce(F.col(name), F.lit(0)).cast(wanted).alias(name))
        elif kind == "double":
            columns.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        else:
            columns.append(F.col(name))
    return mart.select(*columns)


def core_mart(
    shoppers: DataFrame,
    purchases: DataFrame,
    basket_lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    touchpoints: DataFrame,
    web_sessions: DataFrame,
) -> DataFrame:
    """The warehouse form: order (review grain), touch and session rollups joined to accounts.

    No pivots, labels or fills; an order with several review ids counts its
    revenue once per review id, as in the warehouse statement.
    """
    customers = distinct_rows(shoppers, "shoppers", CUSTOMER_COLUMNS)
    orders = customer_order_rollup_by_review(order_fact_by_review(purchases, basket_lines, payments, reviews))
    return (
        customers.join(orders, "customer_id", "left")
        .join(touch_rollup_warehouse(touchpoints), "customer_id", "left")
        .join(session_rollup(web_sessions), "customer_id", "left")
        .select(
            *CUSTOMER_COLUMNS,
            "first_purchase", "last_purchase", "order_count", "total_revenue", "avg_order_value", "avg_review_score",
            "first_touch", "last_touch", "num_touches", "num_clicks", "total_marketing_cost", "unique_channels",
            "sessions", "avg_pages_viewed", "avg_session_duration",
            "add_to_cart_sessions", "checkout_sessions", "purchase_sessions",
        )
    )


# Columns the models must not see: ids, timestamps and both labels.
MODEL_EXCLUDED = [
    "customer_id", "customer_unique_id",
    "first_purchase", "last_purchase", "first_touch", "last_touch",
    "converted_30d", "retained_180d",
]
CATEGORICAL_FEATURES = ["customer_city", "customer_state", "variant"]
TREATMENT_COLUMNS = ["variant", "is_treatment"]


def model_features(channels: Sequence[str]) -> list[tuple[str, str]]:
    """(feature, role) in the order the models use them: the mart minus ids, times and labels."""
    return [
        (name, "categorical" if name in CATEGORICAL_FEATURES else "numeric")
        for name in mart_columns(channels)
        if name not in MODEL_EXCLUDED
    ]


def propensity_covariates(channels: Sequence[str]) -> list[tuple[str, str]]:
    """The model features without the two treatment columns."""
    return [(n, r) for n, r in model_features(channels) if n not in TREATMENT_COLUMNS]


def feature_list_frame(spark, features: Sequence[tuple[str, str]]) -> DataFrame:
    """(position, feature, role) rows, position counting from 1."""
    rows = [(i + 1, name, role) for i, (name, role) in enumerate(features)]
    return spark.createDataFrame(rows, "position int, feature string, role string")


def feature_list_sql(drop_treatment: bool) -> str:
    """DuckDB text of the ordered feature list for the channels seen in touches."""
    channels = "SELECT DISTINCT channel FROM touchpoints WHERE channel IS NOT NULL"
    head = [
        "customer_city", "customer_state", "order_count", "total_revenue", "avg_order_value", "avg_review_score",
        "avg_items_per_order", "avg_freight_value", "num_touches", "num_clicks", "total_marketing_cost",
        "unique_channels",
    ]
    tail = [
        "sessions", "avg_pages_viewed", "avg_session_duration", "add_to_cart_sessions", "checkout_sessions",
        "purchase_sessions", "variant", "eligibility_flag", "exposed_flag", "days_since_last_purchase",
        "days_since_last_touch", "days_from_first_touch_to_purchase", "touch_to_click_rate", "cart_rate",
        "checkout_rate", "purchase_session_rate", "min_days_to_next", "is_treatment",
    ]
    if drop_treatment:
        tail = [c for c in tail if c not in ("variant", "is_treatment")]

    def fixed(names: list[str], base: int) -> str:
        return " UNION ALL ".join(f"SELECT {base + i} AS k, '{n}' AS feature" for i, n in enumerate(names))

    return f"""
WITH ch AS (SELECT channel, row_number() OVER (ORDER BY channel) AS r FROM ({channels})),
     f AS (
        {fixed(head, 0)}
        UNION ALL SELECT 100 + r, 'impressions_' || replace(lower(channel), ' ', '_') FROM ch
        UNION ALL SELECT 10000 + r, 'clicks_' || replace(lower(channel), ' ', '_') FROM ch
        UNION ALL {fixed(tail, 1000000)})
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, feature,
       CASE WHEN feature IN ('customer_city', 'customer_state', 'variant') THEN 'categorical' ELSE 'numeric' END AS role
FROM f
ORDER BY position
"""


MODEL_FEATURE_LIST_SQL = feature_list_sql(False)
PROPENSITY_COVARIATE_LIST_SQL = feature_list_sql(True)
