"""Marketing touch and web session rollups, channel pivots and journeys.

Touches are the largest table and the most skewed: one guest account can hold
a large share of them. Every per-customer aggregate here is algebraic (min,
max, count, sum), so Spark's map-side partial aggregation reduces a hot
account to a row per channel and input partition before the shuffle. Channel
pivots come from the same aggregate: what a customer did in each channel is a
map, widened into columns at the very end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftmart.functions.naming import slug_of
from liftmart.operators.dedupe import distinct_rows
from liftmart.operators.ordered import position_in_sequence

TOUCH_COLUMNS = [
    "customer_id",
    "session_id",
    "touch_timestamp",
    "channel",
    "campaign_id",
    "impression_flag",
    "click_flag",
    "cost",
]

# The touch columns the per-customer touch summary and the pivots read.
SUMMARY_TOUCH_COLUMNS = [
    "customer_id",
    "session_id",
    "touch_timestamp",
    "channel",
    "impression_flag",
    "click_flag",
    "cost",
]

SESSION_COLUMNS = [
    "session_id",
    "customer_id",
    "session_start",
    "landing_channel",
    "pages_viewed",
    "session_duration_seconds",
    "add_to_cart_flag",
    "checkout_started_flag",
    "purchase_flag",
]


def distinct_touches(touchpoints: DataFrame, columns: Sequence[str] = TOUCH_COLUMNS) -> DataFrame:
    """One copy of each re-delivered touch, projected to ``columns``."""
    return distinct_rows(touchpoints, "touchpoints", columns)


def distinct_sessions(web_sessions: DataFrame, columns: Sequence[str] = SESSION_COLUMNS) -> DataFrame:
    """One copy of each re-delivered session, projected to ``columns``."""
    return distinct_rows(web_sessions, "web_sessions", columns)


class ChannelCollisionError(ValueError):
    """Two distinct channel texts would produce the same mart column."""


def observed_channels(touchpoints: DataFrame) -> list[str]:
    """Distinct non-NULL channel texts, sorted by code point.

    The list decides the pivot's column names, so it has to reach the driver;
    it is a distinct over one column with map-side aggregation, as long as the
    pivot is wide.
    """
    rows = touchpoints.select("channel").where(F.col("channel").isNotNull()).distinct().collect()
    channels = sorted(r["channel"] for r in rows)
    check_channel_slugs(channels)
    return channels


def check_channel_slugs(channels: Sequence[str]) -> None:
    """Fail when two channels share a slug, naming them."""
    by_slug: dict[str, list[str]] = {}
    for channel in channels:
        by_slug.setdefault(slug_of(channel), []).append(channel)
    clashes = {slug: names for slug, names in by_slug.items() if len(names) > 1}
    if clashes:
        detail = "; ".join(f"{slug}: {', '.join(map(repr, names))}" for slug, names in sorted(clashes.items()))
        raise ChannelCollisionError(f"channels share a column name: {detail}")


def channel_columns(spark, touchpoints: DataFrame) -> DataFrame:
    """One row per observed channel with its impressions and clicks column names."""
    channels = observed_channels(touchpoints)
    rows = [(c, f"impressions_{slug_of(c)}", f"clicks_{slug_of(c)}") for c in channels]
    return spark.createDataFrame(rows, "channel string, impressions_column string, clicks_column string")


CHANNEL_COLUMNS_SQL = """
SELECT channel,
       'impressions_' || replace(lower(channel), ' ', '_') AS impressions_column,
       'clicks_' || replace(lower(channel), ' ', '_') AS clicks_column
FROM (SELECT DISTINCT channel FROM touchpoints WHERE channel IS NOT NULL)
"""


def touches_by_channel(touches: DataFrame) -> DataFrame:
    """The per-customer touch summary with ``by_channel``, a map from each channel to its impressions and clicks.

    Touches are added up per customer and channel before they meet by customer,
    so neither the plan nor a task grows with the number of channels.
    """
    per_channel = touches.groupBy("customer_id", "channel").agg(
        F.min("touch_timestamp").alias("first_touch"),
        F.max("touch_timestamp").alias("last_touch"),
        F.count("channel").alias("num_touches"),
        F.sum("impression_flag").alias("impressions"),
        F.sum("click_flag").alias("clicks"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost"),
    )
    entry = F.struct("channel", F.struct("impressions", "clicks"))
    return per_channel.groupBy("customer_id").agg(
        F.min("first_touch").alias("first_touch"),
        F.max("last_touch").alias("last_touch"),
        F.sum("num_touches").cast("bigint").alias("num_touches"),
        F.sum("clicks").cast("bigint").alias("num_clicks"),
        F.sum("cost").cast("double").alias("total_marketing_cost"),
        F.count("channel").alias("unique_channels"),
        F.map_from_entries(F.collect_list(F.when(F.col("channel").isNotNull(), entry))).alias("by_channel"),
    )


def channel_values(measure: str, channels: Sequence[str]) -> list[Column]:
    """One column for each channel with its ``measure`` (impressions or clicks) from ``by_channel``, 0 where it has none."""
    values = F.col("by_channel")
    return [F.coalesce(values[F.lit(c)][measure], F.lit(0)).cast("bigint").alias(f"{measure}_{slug_of(c)}") for c in channels]


def touch_rollup(touchpoints: DataFrame) -> DataFrame:
    """Per-customer touch summary: first/last touch, touches with a channel, clicks, cost, channels."""
    return touches_by_channel(distinct_touches(touchpoints, SUMMARY_TOUCH_COLUMNS)).drop("by_channel")


TOUCH_ROLLUP_SQL = """
SELECT customer_id,
       min(touch_timestamp) AS first_touch,
       max(touch_timestamp) AS last_touch,
       CAST(count(channel) AS BIGINT) AS num_touches,
       CAST(sum(click_flag) AS BIGINT) AS num_clicks,
       CAST(sum(coalesce(cost, 0.0)) AS DOUBLE) AS total_marketing_cost,
       CAST(count(DISTINCT channel) AS BIGINT) AS unique_channels
FROM (SELECT DISTINCT * FROM touchpoints)
GROUP BY customer_id
"""


def touch_rollup_warehouse(touchpoints: DataFrame) -> DataFrame:
    """The warehouse touch summary: touches without a channel count, and a cost that is never known stays NULL."""
    touches = distinct_touches(touchpoints, SUMMARY_TOUCH_COLUMNS)
    return touches.groupBy("customer_id").agg(
        F.min("touch_timestamp").alias("first_touch"),
        F.max("touch_timestamp").alias("last_touch"),
        F.count("*").alias("num_touches"),
        F.sum("click_flag").cast("bigint").alias("num_clicks"),
        F.sum("cost").cast("double").alias("total_marketing_cost"),
        F.count_distinct("channel").alias("unique_channels"),
    )


TOUCH_ROLLUP_WAREHOUSE_SQL = """
SELECT customer_id, min(touch_timestamp) AS first_touch, max(touch_timestamp) AS last_touch,
       count(*) AS num_touches, CAST(sum(click_flag) AS BIGINT) AS num_clicks,
       sum(cost) AS total_marketing_cost, count(DISTINCT channel) AS unique_channels
FROM (SELECT DISTINCT * FROM touchpoints)
GROUP BY customer_id
"""


def _pivot(touchpoints: DataFrame, measure: str, channels: Sequence[str] | None) -> DataFrame:
    channels = list(channels) if channels is not None else observed_channels(touchpoints)
    touches = distinct_touches(touchpoints, SUMMARY_TOUCH_COLUMNS).where(F.col("channel").isNotNull())
    return touches_by_channel(touches).select("customer_id", *channel_values(measure, channels))


def pivot_impressions(touchpoints: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Impressions per customer, one column per observed channel; NULL channel ignored."""
    return _pivot(touchpoints, "impressions", channels)


def pivot_clicks(touchpoints: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Clicks per customer, one column per observed channel; NULL channel ignored."""
    return _pivot(touchpoints, "clicks", channels)


def pivot_sql(measure: str, flag: str, channels: Sequence[str]) -> str:
    """DuckDB text of a channel pivot for a known channel list."""
    cols = ",\n       ".join(
        f"CAST(coalesce(sum(CASE WHEN channel = '{c}' THEN {flag} END), 0) AS BIGINT) AS {measure}_{slug_of(c)}"
        for c in channels
    )
    return f"""
SELECT customer_id,
       {cols}
FROM (SELECT DISTINCT * FROM touchpoints)
WHERE channel IS NOT NULL
GROUP BY customer_id
"""


# The seven channels of the shop's marketing catalogue, in code-point order.
CATALOGUE_CHANNELS = [
    "Affiliate",
    "Direct",
    "Display",
    "Email",
    "Organic Search",
    "Paid Search",
    "Paid Social",
]

PIVOT_IMPRESSIONS_SQL = pivot_sql("impressions", "impression_flag", CATALOGUE_CHANNELS)
PIVOT_CLICKS_SQL = pivot_sql("clicks", "click_flag", CATALOGUE_CHANNELS)


def session_summary_aggregates() -> list:
    """Per-customer session aggregates over distinct sessions."""
    return [
        F.count("session_id").alias("sessions"),
        F.avg("pages_viewed").cast("double").alias("avg_pages_viewed"),
        F.avg("session_duration_seconds").cast("double").alias("avg_session_duration"),
        F.sum("add_to_cart_flag").cast("bigint").alias("add_to_cart_sessions"),
        F.sum("checkout_started_flag").cast("bigint").alias("checkout_sessions"),
        F.sum("purchase_flag").cast("bigint").alias("purchase_sessions"),
    ]


def session_rollup(web_sessions: DataFrame) -> DataFrame:
    """Per-customer session summary over distinct sessions.

    After collapsing copies each session id is one row, so counting rows
    counts distinct sessions without a distinct aggregate.
    """
    sessions = distinct_sessions(web_sessions)
    return sessions.groupBy("customer_id").agg(*session_summary_aggregates())


SESSION_ROLLUP_SQL = """
SELECT customer_id,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(avg(pages_viewed) AS DOUBLE) AS avg_pages_viewed,
       CAST(avg(session_duration_seconds) AS DOUBLE) AS avg_session_duration,
       CAST(sum(add_to_cart_flag) AS BIGINT) AS add_to_cart_sessions,
       CAST(sum(checkout_started_flag) AS BIGINT) AS checkout_sessions,
       CAST(sum(purchase_flag) AS BIGINT) AS purchase_sessions
FROM (SELECT DISTINCT * FROM web_sessions)
GROUP BY customer_id
"""


def export_journeys(touchpoints: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Each customer's touches numbered in time order (ties by session_id).

    Numbering runs per (customer, hour) and is offset by the touch counts of
    the customer's earlier hours, so a hot account is numbered by many tasks.
    """
    touches = distinct_touches(
        touchpoints,
        ["customer_id", "session_id", "touch_timestamp", "channel", "campaign_id", "click_flag", "cost"],
    )
    numbered = position_in_sequence(
        touches, "customer_id", "touch_timestamp", "session_id", "touch_seq", bucket_seconds
    )
    return numbered.select(
        "customer_id",
        "touch_seq",
        "session_id",
        "touch_timestamp",
        "channel",
        "campaign_id",
        "click_flag",
        "cost",
    )


EXPORT_JOURNEYS_SQL = """
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY touch_timestamp ASC NULLS LAST, session_id ASC) AS BIGINT) AS touch_seq,
       session_id, touch_timestamp, channel, campaign_id, click_flag, cost
FROM (SELECT DISTINCT * FROM touchpoints)
"""
