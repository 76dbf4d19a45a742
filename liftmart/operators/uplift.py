"""How much the treatment would change each customer's chance to convert.

One logistic regression per arm learns from the experiment's eligible
customers; every customer is then scored by both. Features describe where
customers live and what they saw and did before buying. Nothing derived from
purchases, the arm or the exposure is among them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.operators import modeling

ARMS = ("control", "treatment")
BEHAVIOUR = (
    "num_touches", "num_clicks", "total_marketing_cost", "unique_channels", "sessions", "avg_pages_viewed", "avg_session_duration",
    "add_to_cart_sessions", "checkout_sessions", "touch_to_click_rate", "cart_rate", "checkout_rate",
)


class EmptyArmError(ValueError):
    """An arm of the experiment has no eligible customer to learn from."""


def uplift_features(columns: list[str]) -> list[tuple[str, str]]:
    """The mart columns to learn from, with roles."""
    channels = [name for name in columns if name.startswith(("impressions_", "clicks_"))]
    return [("customer_state", "categorical"), *((name, "numeric") for name in (*BEHAVIOUR, *channels))]


def fit_arms(mart: DataFrame, label: str = "converted_30d") -> dict[str, tuple[modeling.SavedModel, dict]]:
    """Per arm, the model fitted on four fifths of its eligible customers and its metrics on the others."""
    features = uplift_features(mart.columns)
    fitted = {}
    for arm in ARMS:
        members = mart.where((F.col("eligibility_flag") == 1) & (F.col("variant") == arm))
        rows = modeling.align_features(members, features, keep=["customer_id", label]).withColumn(label, F.col(label).cast("double"))
        split = modeling.stratified_split(rows, label).checkpoint(eager=True)
        train = split.where(~F.col("in_test"))
        if train.isEmpty():
            raise EmptyArmError(f"no eligible customer in arm {arm!r}")
        prep = modeling.fit_preprocessing(train, features, standardize=True)
        regression = LogisticRegression(labelCol=label, regParam=1e-4, standardization=False, maxIter=200)
        model = Pipeline(stages=[*modeling.preprocessing_stages(prep), regression]).fit(train)
        test = model.transform(split.where("in_test")).withColumn("_p", vector_to_array("probability")[1])
        metrics = modeling.evaluate(test.select(label, "_p", (F.col("_p") >= 0.5).cast("int").alias("prediction")), split, label, "_p")
        fitted[arm] = modeling.SavedModel(model, features, label), metrics.first().asDict()
    return fitted


def score_uplift(customers: DataFrame, models: dict[str, modeling.SavedModel]) -> DataFrame:
    """Per customer: the chance to convert under each arm, and the difference."""
    scored, kept = modeling.align_features(customers, models["control"].features, keep=["customer_id"]), []
    names = list(scored.columns)
    for arm in ARMS:
        kept.append(f"{arm}_probability")
        scored = models[arm].model.transform(scored.select(*names, *kept[:-1])).withColumn(kept[-1], vector_to_array("probability")[1])
    return scored.select("customer_id", *kept, (F.col(kept[1]) - F.col(kept[0])).alias("uplift"))
