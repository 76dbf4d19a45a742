"""Dividing the daily marketing spend among channels by what more of it would bring.

Each channel gets a curve of daily conversions against daily spend that never
falls and never steepens: a line with a few bends. The best division then takes
the steepest pieces of all curves first, until today's total is spent.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftmart.operators.audience import conversion_flag
from liftmart.operators.commerce import purchase_profile
from liftmart.operators.journeys import distinct_touches

#: Shares of a channel's days with spend below the places where its curve may bend; the last is its highest spend.
BENDS = (0.2, 0.4, 0.6, 0.8, 1.0)


def fit_curve(spend: np.ndarray, conversions: np.ndarray, days: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Value at 0, piece lengths and piece slopes of the least-squares curve; ``days`` says how often each pair occurred.

    The curve is a sum of terms min(spend, bend) with weights of 0 or more. Of all choices of terms, the best one whose
    free solution has no negative weight is the optimum; there are few enough to try each.
    """
    bends = np.unique(np.quantile(spend[spend > 0], BENDS)) if (spend > 0).any() else np.zeros(0)
    terms = np.column_stack([np.ones(len(spend)), *(np.minimum(spend, bend) / bend for bend in bends)])
    root = np.sqrt(days)
    best, least = np.zeros(terms.shape[1]), np.inf
    for chosen in product([False, True], repeat=terms.shape[1]):
        weights = np.zeros(terms.shape[1])
        if any(chosen):
            weights[list(chosen)] = np.linalg.lstsq(terms[:, chosen] * root[:, None], conversions * root, rcond=None)[0]
        error = float((days * (terms @ weights - conversions) ** 2).sum())
        if weights.min() >= 0 and error < least:
            best, least = weights, error
    slopes = np.cumsum((best[1:] / bends)[::-1])[::-1]
    return float(best[0]), np.diff(bends, prepend=0.0), slopes


def channel_days(touchpoints: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per channel and day with touches: ``spend`` and ``conversions``, and ``all_days`` from the first touch to the last.

    A customer who converted counts on the day of their first touch, for its channel.
    """
    touches = distinct_touches(touchpoints, ["customer_id", "session_id", "touch_timestamp", "channel", "cost"])
    firsts = touches.groupBy("customer_id").agg(F.min(F.struct("touch_timestamp", "session_id", "channel")).alias("first"))
    converted = firsts.join(purchase_profile(purchases).select("customer_id", "first_purchase"), "customer_id").where(
        conversion_flag("first.touch_timestamp", "first_purchase") == 1
    )
    day = F.to_date("touch_timestamp").alias("day")
    spent = touches.select("channel", day, F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("spend"), F.lit(0).alias("conversions"))
    won = converted.select("first.channel", "first.touch_timestamp").select("channel", day, F.lit(0.0).alias("spend"), F.lit(1).alias("conversions"))
    span = touchpoints.agg((F.datediff(F.max("touch_timestamp"), F.min("touch_timestamp")) + 1).alias("all_days"))
    return (
        spent.unionByName(won).where("channel is not null").groupBy("channel", "day")
        .agg(F.sum("spend").alias("spend"), F.sum("conversions").cast("double").alias("conversions"))
        .join(F.broadcast(span))  # one row
    )


def _pieces(days: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one channel's curve, with its present spend and conversions on the first."""
    idle = days["all_days"].iloc[0] - len(days)
    spend, conversions = np.append(days["spend"], 0.0), np.append(days["conversions"], 0.0)
    start, lengths, slopes = fit_curve(spend, conversions, np.append(np.ones(len(days)), idle))
    present = spend.sum() / days["all_days"].iloc[0]
    before = np.cumsum(lengths) - lengths
    reached = start + float((np.clip(present - before, 0, lengths) * slopes).sum())
    count = max(len(lengths), 1)
    blank = [0.0] * (count - 1)
    return pd.DataFrame({
        "channel": days["channel"].iloc[0], "current_spend": [present, *blank], "current_conversions": [reached, *blank], "start": [start, *blank],
        "length": lengths if len(lengths) else [0.0], "slope": slopes if len(slopes) else [0.0],
    })


def optimize_channel_budget(touchpoints: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per channel: present and recommended daily spend, and the conversions a day that its curve gives for both.

    The recommendation keeps the total and stays within each channel's highest daily spend so far.
    """
    kind = "channel string, current_spend double, current_conversions double, start double, length double, slope double"
    # a channel has one row a day, so a group is as long as the calendar
    pieces = channel_days(touchpoints, purchases).groupBy("channel").applyInPandas(_pieces, kind)
    # a few rows a channel, so one task can put them in order
    steepest = Window.orderBy(F.col("slope").desc(), "channel", "length")
    before = F.coalesce(F.sum("length").over(steepest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("current_spend").over(steepest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    taken = pieces.withColumn("taken", F.greatest(F.lit(0.0), F.least("length", total - before)))
    return taken.groupBy("channel").agg(
        F.sum("current_spend").alias("current_spend"),
        F.sum("taken").alias("recommended_spend"),
        F.sum("current_conversions").alias("current_conversions"),
        F.sum(F.col("start") + F.col("taken") * F.col("slope")).alias("expected_conversions"),
    )
