"""Checks of what the reports and models rest on: balance between arms, drift of the features, and what drives the outcomes.

All turn the mart's wide rows into (name, value) rows that Spark combines
before the shuffle, so that what travels grows with the features only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftmart.operators.effects import clip, propensity_scores
from liftmart.operators.ordered import totals_before

#: Days before the latest purchase from which a customer's first touch counts as new.
CURRENT_DAYS = 90

#: Each group's distribution is compared at every 1/STEPS of its rows.
STEPS = 200


def weighted_balance(weighted: DataFrame, covariates: Sequence[str], treatment: str = "is_treatment") -> DataFrame:
    """Per covariate: both groups' means, and their difference in deviations, plain and weighted by ``weight``.

    The deviation is the root of the mean of both groups' population variances. A covariate with one value only differs by 0;
    one that is constant in each group, but not the same, has no such measure (NULL).
    """
    values = weighted.select(treatment, "weight", *(F.col(name).cast("double").alias(name) for name in covariates))
    rows = values.unpivot([treatment, "weight"], list(covariates), "covariate", "value")
    treated = F.col(treatment) == 1
    measures = []
    for group, member in (("treated", treated), ("untreated", ~treated)):
        value, weight = F.when(member, F.col("value")), F.when(member, F.col("weight"))
        measures += [
            F.avg(value).alias(f"{group}_mean"), F.var_pop(value).alias(f"{group}_variance"),
            (F.sum(weight * F.col("value")) / F.sum(weight)).alias(f"{group}_weighted"),
        ]
    found = rows.groupBy("covariate").agg(*measures, (F.min("value") == F.max("value")).alias("constant"))
    deviation = F.sqrt((F.col("treated_variance") + F.col("untreated_variance")) / 2)

    def difference(kind: str):
        return F.when(F.col("constant"), 0.0).otherwise(F.try_divide(F.col(f"treated_{kind}") - F.col(f"untreated_{kind}"), deviation))

    return found.select(
        "covariate", "treated_mean", "untreated_mean",
        difference("mean").alias("raw_difference"), difference("weighted").alias("weighted_difference"),
    )


def covariate_balance(mart: DataFrame, covariates: Sequence[tuple[str, str]]) -> DataFrame:
    """How far eligible treated and untreated customers differ in each numeric covariate, before and after weighting."""
    e = clip(F.col("propensity"))
    weight = F.when(F.col("is_treatment") == 1, 1 / e).otherwise(1 / (1 - e))
    scored = propensity_scores(mart, covariates).select("customer_id", weight.alias("weight"))
    return weighted_balance(mart.join(scored, "customer_id"), [name for name, role in covariates if role == "numeric"])


def _numeric_shares(records: DataFrame, names: list[str]) -> DataFrame:
    """(feature, place, baseline, current): rows of each group between neighbouring cuts, in ascending order.

    Cuts are both groups' quantiles. A cut lies just above its value, which parts that value from all larger ones.
    """
    steps = F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1)))
    cuts = records.groupBy("is_current").agg(*(F.percentile_approx(name, steps, 10 * STEPS).alias(name) for name in names)).collect()
    splits = [
        [-math.inf, *sorted({math.nextafter(value, math.inf) for row in cuts for value in row[name] or []} | {math.inf})]
        for name in names
    ]
    splits = [found if len(found) > 2 else [-math.inf, 0.0, math.inf] for found in splits]
    places = [f"place of {name}" for name in names]
    placed = Bucketizer(splitsArray=splits, inputCols=names, outputCols=places, handleInvalid="keep").transform(records)
    renamed = placed.select("is_current", *(F.col(f"`{place}`").alias(name) for place, name in zip(places, names)))
    return _group_counts(renamed, names, "place")


def _group_counts(records: DataFrame, names: list[str], value: str) -> DataFrame:
    rows = records.unpivot(["is_current"], names, "feature", value)
    return rows.groupBy("feature", value).agg(
        F.count_if(~F.col("is_current")).alias("baseline"), F.count_if("is_current").alias("current")
    )


def feature_drift(records: DataFrame, features: Sequence[tuple[str, str]]) -> DataFrame:
    """Per feature, how far its distribution among rows with ``is_current`` is from that among the others (0 to 1).

    For numbers it is the largest difference between the shares of rows at or below any value, found to within 0.01; for texts, half the sum of the
    differences in share. It is NULL when a group is empty.
    """
    names = {role: [name for name, kind in features if kind == role] for role in ("numeric", "categorical")}
    numbers = records.select("is_current", *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in names["numeric"]))
    texts = records.select("is_current", *(F.coalesce(F.col(name).cast("string"), F.lit("unknown")).alias(name) for name in names["categorical"]))
    sizes = records.agg(F.count_if(~F.col("is_current")).alias("baseline_records"), F.count_if("is_current").alias("current_records"))

    def gap(baseline, current):
        return F.abs(F.try_divide(baseline, F.col("baseline_records")) - F.try_divide(current, F.col("current_records")))

    whole = F.broadcast(sizes)  # one row
    drifts = []
    if names["numeric"]:
        below = Window.partitionBy("feature").orderBy("place")  # at most twice STEPS rows a feature
        shares = _numeric_shares(numbers, names["numeric"]).select(
            "feature", F.sum("baseline").over(below).alias("baseline"), F.sum("current").over(below).alias("current")
        )
        drifts.append(shares.join(whole).groupBy("feature").agg(F.max(gap(F.col("baseline"), F.col("current"))).alias("drift")))
    if names["categorical"]:
        counts = _group_counts(texts, names["categorical"], "value")
        drifts.append(counts.join(whole).groupBy("feature").agg((F.sum(gap(F.col("baseline"), F.col("current"))) / 2).alias("drift")))
    listed = records.sparkSession.createDataFrame([(name,) for name, _ in features], "feature string")
    return listed.join(whole).join(reduce(DataFrame.unionByName, drifts), "feature", "left").select(
        "feature", "baseline_records", "current_records", "drift"
    )


def outcome_drivers(mart: DataFrame, features: Sequence[str], outcomes: Sequence[str] = ("converted_30d", "retained_180d")) -> DataFrame:
    """Per outcome and numeric feature: its means with and without the outcome, and how well it alone tells them apart.

    ``separation`` is the share of pairs of a customer with the outcome and one
    without in which the former has the higher value, equal values counting half.
    Customers are added up per distinct value first.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value")) for name in features)))
    with_outcome = [F.sum(F.col(outcome).cast("bigint")).alias(outcome) for outcome in outcomes]
    by_value = mart.select(cells.alias("cell"), *outcomes).select("cell.*", *outcomes).groupBy("feature", "value").agg(F.count("*").alias("all"), *with_outcome)
    placed = totals_before(by_value, [F.col("feature"), F.col("value")], ["all", *outcomes])
    found = []
    for outcome in outcomes:
        yes, no, below = F.col(outcome), F.col("all") - F.col(outcome), F.col("before_all") - F.col(f"before_{outcome}")
        sums = placed.groupBy("feature").agg(
            F.sum(yes).alias("yes"), F.sum(no).alias("no"), F.sum(yes * F.col("value")).alias("yes_total"), F.sum(no * F.col("value")).alias("no_total"),
            # features follow each other in one order, so those before this one are taken off again
            F.min(below).alias("start"), F.sum(yes.cast("double") * (below + no / 2)).alias("wins"),
        )
        separation = F.try_divide(F.col("wins") - F.col("start") * F.col("yes"), F.col("yes").cast("double") * F.col("no"))
        found.append(sums.select(
            F.lit(outcome).alias("outcome"), "feature", F.try_divide("yes_total", "yes").alias("positive_mean"),
            F.try_divide("no_total", "no").alias("negative_mean"), separation.alias("separation"),
        ))
    return reduce(DataFrame.unionByName, found)
