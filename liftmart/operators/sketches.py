"""Approximate distinct counts and quantiles for dashboards over very large logs.

* Distinct customers use Apache DataSketches HLL sketches
  (``hll_sketch_agg``). A sketch is a few kilobytes whatever the input size,
  is built per partition and merged after the shuffle, and can be stored and
  merged again later (a week from seven daily sketches) with
  ``hll_union_agg``. Below a few thousand values the sketch keeps the hashed
  values themselves, so small counts come out exact; above that the relative
  standard error is about 1.04 / sqrt(2^lg_k), 0.8% at the default lg_k 14.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across partitions). Every answer is a value present in the data, and its
  rank is within ``1 / accuracy`` of the requested rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.operators.journeys import distinct_sessions, distinct_touches

DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 10_000


def approx_channel_reach(touchpoints: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per calendar day of the touch and channel: exact distinct touches and approximate distinct customers.

    Copies of a touch are collapsed first so ``touches`` is exact; copies and
    repeated customers cannot inflate the sketch because it counts distinct
    hashed values.
    """
    touches = distinct_touches(touchpoints, ["session_id", "customer_id", "touch_timestamp", "channel"])
    return touches.groupBy(F.to_date("touch_timestamp").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_customers"),
    )


def channel_reach_sketches(touchpoints: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per day and channel: the stored, mergeable sketch of customers, for later rollups."""
    return touchpoints.groupBy(F.to_date("touch_timestamp").alias("day"), "channel").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("customer_sketch")
    )


def merge_reach(sketches: DataFrame, *group: str) -> DataFrame:
    """Approximate distinct customers over any coarser grouping of stored daily sketches."""
    return sketches.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("approx_customers")
    )


APPROX_CHANNEL_REACH_SQL = """
SELECT CAST(touch_timestamp AS DATE) AS day, channel,
       CAST(count(*) AS BIGINT) AS touches,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS approx_customers
FROM (SELECT DISTINCT * FROM touchpoints)
GROUP BY 1, 2
"""


def approx_session_quantiles(web_sessions: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per landing channel: exact distinct sessions and approximate p50/p90 of duration and pages."""
    sessions = distinct_sessions(
        web_sessions, ["session_id", "landing_channel", "session_duration_seconds", "pages_viewed"]
    )
    levels = F.array(F.lit(0.5), F.lit(0.9))
    grouped = sessions.groupBy("landing_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("session_duration_seconds", levels, accuracy).alias("_duration"),
        F.percentile_approx("pages_viewed", levels, accuracy).alias("_pages"),
    )
    return grouped.select(
        "landing_channel",
        "sessions",
        F.col("_duration")[0].cast("bigint").alias("duration_p50"),
        F.col("_duration")[1].cast("bigint").alias("duration_p90"),
        F.col("_pages")[0].cast("bigint").alias("pages_p50"),
        F.col("_pages")[1].cast("bigint").alias("pages_p90"),
    )


def approx_feature_medians(
    touchpoints: DataFrame, web_sessions: DataFrame, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row per measure: exact non-NULL count and approximate median over distinct rows."""
    touches = distinct_touches(touchpoints, ["session_id", "cost"])
    sessions = distinct_sessions(web_sessions, ["session_id", "pages_viewed", "session_duration_seconds"])
    cost = touches.agg(
        F.lit("cost").alias("measure"),
        F.count("cost").alias("non_null"),
        F.percentile_approx("cost", 0.5, accuracy).cast("double").alias("approx_median"),
    )
    session_measures = sessions.agg(
        F.count("pages_viewed").alias("_pages_n"),
        F.percentile_approx("pages_viewed", 0.5, accuracy).cast("double").alias("_pages_m"),
        F.count("session_duration_seconds").alias("_duration_n"),
        F.percentile_approx("session_duration_seconds", 0.5, accuracy).cast("double").alias("_duration_m"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("pages_viewed").alias("measure"), F.col("_pages_n").alias("non_null"),
                         F.col("_pages_m").alias("approx_median")),
                F.struct(F.lit("session_duration_seconds").alias("measure"), F.col("_duration_n").alias("non_null"),
                         F.col("_duration_m").alias("approx_median")),
            )
        ).alias("m")
    ).select("m.*")
    return cost.unionByName(session_measures)


def weekly_channel_reach(touchpoints: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per week (starting Monday) and channel: approximate distinct customers, merged from daily sketches.

    The daily sketches are the table a dashboard stores once per day; a week
    is the union of its seven sketches, so the weekly figure never rescans
    touches and a customer seen on several days counts once.
    """
    daily = channel_reach_sketches(touchpoints, lg_k).withColumn(
        "week", F.to_date(F.date_trunc("week", F.col("day")))
    )
    return merge_reach(daily, "week", "channel")
