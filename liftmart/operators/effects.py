"""Treatment propensity and inverse-probability-weighted effect estimates.

The propensity model is an L2-penalised logistic regression of the
treatment flag on the mart covariates, fitted and scored on the same
eligible customers. The penalty is the textbook C = 1 form,
0.5 * |w|^2 + sum of log-losses, which is MLlib's objective with
``regParam = 1 / n`` and no internal standardisation (the numeric block is
standardised explicitly with population deviations first). Weights are
1 / e for treated rows and 1 / (1 - e) otherwise, with e clipped to
[0.05, 0.95]; arm rates are weight-normalised means. Everything after the
fit is one aggregate over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftmart.operators.modeling import align_features, fit_preprocessing, preprocessing_stages

CLIP_LOW = 0.05
CLIP_HIGH = 0.95


class SingleArmError(ValueError):
    """The propensity model needs both treated and untreated customers."""


def clip(column: Column, low: float = CLIP_LOW, high: float = CLIP_HIGH) -> Column:
    """Clamp to [low, high]; NULL stays NULL (``greatest``/``least`` would skip it)."""
    return F.when(column < F.lit(low), F.lit(low)).when(column > F.lit(high), F.lit(high)).otherwise(column)


def propensity_scores(
    mart: DataFrame,
    covariates: Sequence[tuple[str, str]],
    treatment: str = "is_treatment",
    key: str = "customer_id",
    max_iter: int = 5000,
    tol: float = 1e-6,
) -> DataFrame:
    """Eligible customers with their treatment flag and fitted probability of treatment.

    Fails with :class:`SingleArmError` when the eligible rows hold only one
    arm (the fit would return an infinite intercept without complaint).
    Each solver iteration is one distributed pass over the eligible rows;
    ``tol`` (relative change of the loss) of 1e-6 is already a hundred times
    tighter than common single-machine defaults and moves the weighted
    effect by well under 1e-6 against 1e-10.
    """
    eligible = mart.where(F.col("eligibility_flag") == 1)
    data = align_features(eligible, covariates, keep=[key, treatment]).withColumn(
        "_t", F.col(treatment).cast("double")
    )
    data = data.checkpoint(eager=True)
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.sum("_t").alias("treated")).first()
    n, treated = counts["n"], counts["treated"] or 0.0
    if n == 0 or treated == 0 or treated == n:
        raise SingleArmError(f"propensity model needs both arms; eligible rows {n}, treated {int(treated)}")
    prep = fit_preprocessing(data, covariates, standardize=True)
    regression = LogisticRegression(
        featuresCol="features",
        labelCol="_t",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    model = Pipeline(stages=[*preprocessing_stages(prep), regression]).fit(data)
    return model.transform(data).select(
        key,
        F.col(treatment).cast("int").alias(treatment),
        vector_to_array("probability")[1].alias("propensity"),
    )


def iptw_effect(
    scored: DataFrame,
    outcomes: DataFrame,
    outcome: str = "converted_30d",
    treatment: str = "is_treatment",
    key: str = "customer_id",
    low: float = CLIP_LOW,
    high: float = CLIP_HIGH,
) -> DataFrame:
    """One row: weight-normalised treated and control outcome rates and their difference.

    An arm whose weights sum to zero has an undefined (NULL) rate.
    """
    e = clip(F.col("propensity"), low, high)
    t = F.col(treatment) == 1
    weighted = scored.join(outcomes.select(key, outcome), key, "inner").select(
        t.alias("_t"),
        F.col(outcome).cast("double").alias("_y"),
        F.when(t, F.lit(1.0) / e).otherwise(F.lit(1.0) / (F.lit(1.0) - e)).alias("_w"),
    )
    sums = weighted.agg(
        F.sum(F.when(F.col("_t"), F.col("_w") * F.col("_y"))).alias("_wy1"),
        F.sum(F.when(F.col("_t"), F.col("_w"))).alias("_w1"),
        F.sum(F.when(~F.col("_t"), F.col("_w") * F.col("_y"))).alias("_wy0"),
        F.sum(F.when(~F.col("_t"), F.col("_w"))).alias("_w0"),
    )
    return sums.select(
        F.try_divide("_wy1", "_w1").alias("iptw_treatment_rate"),
        F.try_divide("_wy0", "_w0").alias("iptw_control_rate"),
    ).withColumn("iptw_ate", F.col("iptw_treatment_rate") - F.col("iptw_control_rate"))


def causal_effect_report(
    mart: DataFrame, covariates: Sequence[tuple[str, str]], outcome: str = "converted_30d"
) -> DataFrame:
    """One row: naive control and treatment rates and difference, then the IPTW figures."""
    from liftmart.operators.experiments import naive_effect

    scored = propensity_scores(mart, covariates)
    eligible = mart.where(F.col("eligibility_flag") == 1)
    naive = naive_effect(eligible.select("eligibility_flag", "is_treatment", F.col(outcome).alias("converted_30d")))
    weighted = iptw_effect(scored, eligible, outcome)
    weights = weighted.select(F.struct("iptw_control_rate", "iptw_treatment_rate", "iptw_ate")).scalar()
    return naive.select(
        "naive_control_rate", "naive_treatment_rate", "naive_difference",
        weights["iptw_control_rate"].alias("iptw_control_rate"),
        weights["iptw_treatment_rate"].alias("iptw_treatment_rate"),
        weights["iptw_ate"].alias("iptw_ate"),
    )
