"""The analyze, train and score jobs, and the propensity and causal readouts.

Jobs that need the feature mart read it from where the build-features job
saved it, and jobs that score read the model folder the train job saved.
Folders default to places under the shared folder derived from the raw
table location, so a chain build -> train -> score run against one
location finds what the previous step wrote; every job also takes explicit
paths.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftmart.operators import calibration, effects, experiments, mart, modeling, monitoring, snapshots, uplift
from liftmart.operators.audience import first_last_touch
from liftmart.operators.commerce import as_of_date
from liftmart.plans.mart_jobs import build_feature_mart
from liftmart.session import ensure_checkpoint_dir, location_tag, run_dir, shared_dir
from liftmart.sources.sinks import read_report, read_saved, write_report, write_table
from liftmart.sources.tables import read_tables
from liftmart.sources.versions import current_version, new_version

CONVERSION_LABEL = "converted_30d"
RETENTION_LABEL = "retained_180d"


def mart_folder(spark: SparkSession, root: str) -> str:
    """Default location of the saved feature mart built from ``root``."""
    return f"{shared_dir(spark)}/marts/{location_tag(spark, root)}"


def model_folder(spark: SparkSession, root: str, label: str) -> str:
    """Default location of the model for ``label`` trained on the mart built from ``root``."""
    return f"{shared_dir(spark)}/models/{location_tag(spark, root)}/{label}"


def saved_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved mart; fails early with ``FileNotFoundError`` when none was written there."""
    try:
        return read_saved(spark, path)
    except FileNotFoundError as error:
        raise FileNotFoundError(f"no saved feature mart under {path}; run the build-features job first") from error


def ensure_mart(spark: SparkSession, root: str) -> DataFrame:
    """The saved mart built from the files now in ``root``, building and saving it when there is none."""
    path = mart_folder(spark, root)
    if current_version(spark, path) is None:
        build_feature_mart(spark, root, path)
    return saved_mart(spark, path)


def features_of(mart_df: DataFrame) -> list[tuple[str, str]]:
    """The model features of a saved mart, in mart column order, with roles."""
    excluded = set(mart.MODEL_EXCLUDED)
    return [
        (name, "categorical" if name in mart.CATEGORICAL_FEATURES else "numeric")
        for name in mart_df.columns
        if name not in excluded
    ]


def covariates_of(mart_df: DataFrame) -> list[tuple[str, str]]:
    """The propensity covariates of a saved mart: features without the treatment columns."""
    return [(n, r) for n, r in features_of(mart_df) if n not in mart.TREATMENT_COLUMNS]


def train_model(
    spark: SparkSession,
    mart_path: str,
    label: str,
    out: str,
    params: modeling.BoostingParams = modeling.BoostingParams(),
    extra_exclusions: tuple[str, ...] = (),
) -> DataFrame:
    """The train job for one label: split 80/20 stratified by label, fit on the 80%, evaluate on the 20%.

    Saves the fitted pipeline, the metrics (undefined as null) and the
    ordered feature list under ``out`` and returns the one-row metrics.
    """
    ensure_checkpoint_dir(spark)
    whole = saved_mart(spark, mart_path)
    features = [f for f in features_of(whole) if f[0] not in extra_exclusions]
    split = modeling.stratified_split(whole, label).checkpoint(eager=True)
    train = split.where(~F.col("in_test"))
    test = split.where(F.col("in_test"))
    model = modeling.fit_classifier(train, features, label, params)
    scored = modeling.score(model, test.select("customer_id", *[n for n, _ in features]), features,
                            "customer_id", "_p")
    scored = scored.join(test.select("customer_id", label), "customer_id", "inner")
    metrics = modeling.evaluate(scored, whole, label, "_p")
    row = metrics.first().asDict()
    modeling.SavedModel(model, features, label).save(spark, out, row)
    return spark.createDataFrame([row], metrics.schema)


def train_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the 30-day conversion model on the mart saved from the files now in ``root``; fails when there is none."""
    return train_model(spark, mart_folder(spark, root), CONVERSION_LABEL, model_folder(spark, root, CONVERSION_LABEL))


def train_retention_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the 180-day retention model on the mart saved from the files now in ``root``; fails when there is none."""
    return train_model(spark, mart_folder(spark, root), RETENTION_LABEL, model_folder(spark, root, RETENTION_LABEL))


def score_records(
    spark: SparkSession, model_path: str, records: DataFrame, probability_name: str, out: str | None = None
) -> DataFrame:
    """Score feature records with the model saved at ``model_path`` (loaded once; fails when absent)."""
    saved = modeling.SavedModel.load(spark, model_path)
    scores = modeling.score(saved.model, records, saved.features, "customer_id", probability_name)
    return write_table(scores, out) if out else scores


def _score_job(spark: SparkSession, root: str, label: str, probability_name: str) -> DataFrame:
    records = saved_mart(spark, mart_folder(spark, root))
    return score_records(spark, model_folder(spark, root, label), records, probability_name, run_dir(spark, f"scores-{label}"))


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Score every record of the saved mart with the saved conversion model; fails when either is absent."""
    return _score_job(spark, root, CONVERSION_LABEL, "conversion_probability")


def score_retention(spark: SparkSession, root: str) -> DataFrame:
    """Score every record of the saved mart with the saved retention model; fails when either is absent."""
    return _score_job(spark, root, RETENTION_LABEL, "retention_probability")


def propensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Eligible customers with their fitted probability of treatment."""
    ensure_checkpoint_dir(spark)
    mart_df = ensure_mart(spark, root)
    return effects.propensity_scores(mart_df, covariates_of(mart_df))


def causal_effect_report(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Naive and propensity-weighted conversion rates per arm; saved as one JSON document."""
    ensure_checkpoint_dir(spark)
    mart_df = ensure_mart(spark, root)
    report = effects.causal_effect_report(mart_df, covariates_of(mart_df))
    row = report.first().asDict()
    report = spark.createDataFrame([row], report.schema)
    write_report(report, report_path or run_dir(spark, "causal-report"))
    return report


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """How far the arms differ in each covariate, before and after propensity weighting."""
    ensure_checkpoint_dir(spark)
    mart_df = ensure_mart(spark, root)
    return monitoring.covariate_balance(mart_df, covariates_of(mart_df))


def monitor_feature_drift(spark: SparkSession, root: str, days: int = monitoring.CURRENT_DAYS) -> DataFrame:
    """How far each model feature has moved among customers first touched in the last ``days`` before the latest purchase."""
    t = read_tables(spark, root, ["touchpoints", "purchases"])
    mart_df = ensure_mart(spark, root)
    since = as_of_date(t["purchases"]).scalar() - F.make_dt_interval(F.lit(days))
    first = first_last_touch(t["touchpoints"]).select("customer_id", F.coalesce(F.col("first_touch") >= since, F.lit(False)).alias("is_current"))
    return monitoring.feature_drift(mart_df.join(first, "customer_id"), features_of(mart_df))


def train_uplift_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and save one conversion model per arm with its metrics, and score every customer by both."""
    ensure_checkpoint_dir(spark)
    mart_df = ensure_mart(spark, root)
    out = out or run_dir(spark, "uplift")
    fitted = uplift.fit_arms(mart_df)
    for arm, (model, metrics) in fitted.items():
        model.save(spark, f"{out}/{arm}", metrics)
    return uplift.score_uplift(mart_df, {arm: model for arm, (model, _) in fitted.items()})


def calibrate_conversion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's conversion score beside the corrected one, which can be read as a probability.

    Of the customers that the saved model was not fitted on, half serve to fit
    the correction and half to judge it. The correction is saved next to the
    model. Fails when there is no saved mart or model.
    """
    ensure_checkpoint_dir(spark)
    folder = model_folder(spark, root, CONVERSION_LABEL)
    saved = modeling.SavedModel.load(spark, folder)
    split = calibration.three_way_split(saved_mart(spark, mart_folder(spark, root)), CONVERSION_LABEL)
    scores = modeling.score(saved.model, split, saved.features, "customer_id", "conversion_probability")
    scored = split.select("customer_id", "split", CONVERSION_LABEL).join(scores.drop("prediction"), "customer_id").checkpoint()
    correction = calibration.fit_calibration(scored.where("split = 'calibration'"), CONVERSION_LABEL, "conversion_probability")
    with new_version(spark, f"{folder}-calibration") as version:
        correction.save(f"{version}/correction")
    return calibration.calibrate(scored, correction, "conversion_probability")


def conversion_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How well each numeric feature of the mart alone tells customers with an outcome from the others."""
    mart_df = ensure_mart(spark, root)
    return monitoring.outcome_drivers(mart_df, [name for name, role in features_of(mart_df) if role == "numeric"])


def build_feature_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write what was known about each customer at each month's start, and what followed, as a table."""
    t = read_tables(spark, root, ["shoppers", "purchases", "payments", "touchpoints", "web_sessions"])
    return write_table(snapshots.feature_snapshots(*t.values()), out or run_dir(spark, "feature-snapshots"))


def forecast_conversions(spark: SparkSession, root: str, today: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Each touched non-buyer's chance to buy in the 30 days after ``today``; the fitted model is saved to ``out``."""
    ensure_checkpoint_dir(spark)
    t = read_tables(spark, root, ["shoppers", "purchases", "touchpoints", "web_sessions"])
    forecast, model = snapshots.forecast_conversions(*t.values(), today=today)
    model.save(spark, out or run_dir(spark, "forecast-model"))
    return forecast


def mart_population(mart_df: DataFrame) -> DataFrame:
    """The A/B population as read from the saved mart (revenue is the mart's total_revenue)."""
    return mart_df.select(
        "customer_id", "variant", "is_treatment", "eligibility_flag", "converted_30d", "retained_180d",
        F.col("total_revenue").alias("revenue"),
    )


def analyze_experiment(
    spark: SparkSession, root: str, mart_path: str | None = None, out: str | None = None
) -> DataFrame:
    """The analyze job: from the saved mart, write the A/B readout and the causal readout.

    Returns one row per report: its name, where it was written and the
    document itself as JSON text.
    """
    ensure_checkpoint_dir(spark)
    if mart_path is None:
        ensure_mart(spark, root)
        mart_path = mart_folder(spark, root)
    mart_df = saved_mart(spark, mart_path)
    out = out or run_dir(spark, "analyze")
    ab = experiments.ab_report_document(experiments.ab_test_report(mart_population(mart_df)))
    write_report(ab, f"{out}/ab_test_results")
    causal = effects.causal_effect_report(mart_df, covariates_of(mart_df))
    causal = spark.createDataFrame([causal.first().asDict()], causal.schema)
    write_report(causal, f"{out}/causal_effects")
    docs = [
        ("ab_test_results", f"{out}/ab_test_results", _document(spark, f"{out}/ab_test_results")),
        ("causal_effects", f"{out}/causal_effects", _document(spark, f"{out}/causal_effects")),
    ]
    return spark.createDataFrame(docs, "report string, path string, document string")


def _document(spark: SparkSession, path: str) -> str:
    return json.dumps(read_report(spark, path))

