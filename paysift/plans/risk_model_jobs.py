"""Fitting, saving and applying the risk model as jobs over a folder of tables.

Training: history features on all payments, a reproducible sample for
fitting, robust scaling, autoencoder and isolation forest, score bounds,
blend and a recall-targeted threshold. Jobs that
need a fitted model share one bundle per input folder and settings, saved
below the session's shared folder and loaded when already present.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import inspect
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.models.autoencoder import fit_autoencoder as _fit_ae
from paysift.models.autoencoder import reconstruction_errors
from paysift.models import autoencoder, forest, pipeline
from paysift.models.bundle import STATE_TABLES, RiskModel, find_model, load_model, save_model
from paysift.models.forest import fit_isolation_forest as _fit_forest
from paysift.models.forest import isolation_scores
from paysift.models.pipeline import score_features, score_transactions, scaled_features, train_model
from paysift.operators import encoding, feature_table as feature_code, features, timeline
from paysift.operators.cleaning import sample_rows
from paysift.operators.encoding import fit_robust_scaler
from paysift.operators.evaluation import binary_metrics, confusion_matrix, prediction_results
from paysift.operators.feature_table import (
    MODEL_FEATURES,
    FeatureState,
    amount_features,
    feature_matrix,
    fit_feature_state,
    history_features,
    look_up_state,
    model_inputs,
)
from paysift.operators.timeline import ID_SLOT_BITS, in_arrival_order
from paysift.plans.inputs import DEPLOYED_VERSION, cache_key, cleaned, deployed_scores, profiles
from paysift.session import fresh_path, lasting_dir, materialize, shared_dir
from paysift.sources.feed import clean_feed_text, parse_transactions_json, valid_feed_payments
from paysift.sources.tables import read_table
from paysift.streaming.sources import path_exists

# The jobs fit on all payments. Each tree takes the isolation forest paper's 256
# rows, which keeps the broadcast forest small.
JOB_SETTINGS = {
    "sample_n": None,
    "seed": 42,
    "epochs": 40,
    "batch": 512,
    "shard_rows": 25_000,
    "trees": 500,
    "max_samples": 256,
    "max_features": 0.8,
}


#: The modules that decide what a fitted model looks like.
FITTING_CODE = (autoencoder, encoding, feature_code, features, forest, pipeline, timeline)


def _cache_key(spark: SparkSession, base_dir: str, extra) -> str:
    return cache_key(spark, base_dir, ["payments_raw"], extra)


def _model_folder(spark: SparkSession, base_dir: str, settings: dict) -> str:
    """Where models for these payments and settings lie. The key holds the code that fits them, so none outlives it."""
    code = hashlib.sha1("".join(map(inspect.getsource, FITTING_CODE)).encode()).hexdigest()
    return f"{lasting_dir(spark).rstrip('/')}/models/{_cache_key(spark, base_dir, [settings, code])}"


def labelled_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned payments with a customer and a step, as history rows."""
    rows = cleaned(spark, base_dir).where("customer is not null and step is not null and amount is not null")
    optional = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("merchant", "merchant_location", "category")]
    fraud = F.col("fraud").cast("int") if "fraud" in rows.columns else F.lit(None).cast("int")
    return rows.select(
        "txn_id", "customer", F.col("step").cast("int").alias("step"), "amount", *optional,
        F.when(fraud.isin(0, 1), fraud).alias("label"), F.shiftright("txn_id", ID_SLOT_BITS).alias("_slot"),
    )


def feature_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, FeatureState]:
    """The 66-feature table of all payments and its fitted table-wide state.

    Built once per input (the key includes the input files' sizes and
    modification times) and kept below the shared folder, so training,
    scoring and audit jobs of a session share it like a feature store.
    """
    root = f"{shared_dir(spark).rstrip('/')}/features/{_cache_key(spark, base_dir, ['as_of_features', spark.sparkContext.applicationId])}"
    if not path_exists(spark, f"{root}/_complete"):
        table, state = feature_matrix(labelled_history(spark, base_dir))
        table.write.mode("overwrite").parquet(f"{root}/table")
        for name in STATE_TABLES:
            getattr(state, name).write.mode("overwrite").parquet(f"{root}/state/{name}")
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{root}/_complete")
    state = FeatureState(*[spark.read.parquet(f"{root}/state/{n}") for n in STATE_TABLES])
    return spark.read.parquet(f"{root}/table"), state


def fitted_model(spark: SparkSession, base_dir: str, settings: dict | None = None) -> RiskModel:
    """The model for ``base_dir``: loaded if this or an earlier application saved one, else trained and saved."""
    settings = settings or JOB_SETTINGS
    folder = _model_folder(spark, base_dir, settings)
    path = find_model(spark, folder)
    if not path:
        table, state = feature_table(spark, base_dir)
        model, _, _ = train_model(table, state, version="local", **settings)
        path = save_model(model, f"{folder}/{uuid.uuid4().hex}")
    return load_model(spark, path)


def _training_scaled(spark: SparkSession, base_dir: str, settings: dict) -> DataFrame:
    table, _ = feature_table(spark, base_dir)
    if settings["sample_n"]:
        table = materialize(sample_rows(table, settings["sample_n"], settings["seed"]), "training_sample")
    scaler = fit_robust_scaler(table, MODEL_FEATURES, bounded=bool(settings["sample_n"]))
    return scaled_features(table, materialize(scaler, "scaler"))


def fit_autoencoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the autoencoder on scaled features across executors; mean loss per epoch."""
    s = JOB_SETTINGS
    scaled = _training_scaled(spark, base_dir, s)
    _, losses = _fit_ae(scaled, epochs=s["epochs"], batch=s["batch"], seed=s["seed"], shard_rows=s["shard_rows"])
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "epoch int, mean_loss double")


def reconstruction_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment, the fitted autoencoder's mean squared reconstruction error."""
    model = fitted_model(spark, base_dir)
    table, _ = feature_table(spark, base_dir)
    scaled = scaled_features(table, model.scaler)
    return reconstruction_errors(scaled, model.weights).select("txn_id", "ae_error")


def fit_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grow the isolation forest across executors; the node table."""
    s = JOB_SETTINGS
    scaled = _training_scaled(spark, base_dir, s)
    nodes, _ = _fit_forest(
        scaled, trees=s["trees"], max_samples=s["max_samples"], max_features=s["max_features"], seed=s["seed"]
    )
    return nodes


def isolation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment, the forest's shifted anomaly score (lower is more anomalous)."""
    model = fitted_model(spark, base_dir)
    table, _ = feature_table(spark, base_dir)
    scaled = scaled_features(table, model.scaler)
    scored = isolation_scores(
        scaled, model.forest(), int(model.metadata["forest"]["max_samples"]), float(model.metadata["if_offset"])
    )
    return scored.select("txn_id", "if_score")


def train_risk_model(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit and save the model; one summary row with the saved path.

    Without ``out_path`` the bundle goes where the scoring jobs look for it, so they
    reuse it instead of fitting again.
    """
    table, state = feature_table(spark, base_dir)
    model, scores, _ = train_model(table, state, version="local", **JOB_SETTINGS)
    path = save_model(model, out_path or f"{_model_folder(spark, base_dir, JOB_SETTINGS)}/{uuid.uuid4().hex}")
    m = model.metadata
    b = m["normalization_params"]
    t = m["threshold"]
    summary = scores.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count_if(F.col("y") == 1).alias("fraud_rows"),
        F.count_if(F.col("risk_score") > F.lit(t)).alias("predicted_anomalies"),
    )
    return summary.select(
        "training_rows",
        "fraud_rows",
        "predicted_anomalies",
        F.lit(t).alias("threshold"),
        F.lit(m["contamination"]).alias("contamination"),
        F.lit(b["ae_min"]).alias("ae_min"),
        F.lit(b["ae_max"]).alias("ae_max"),
        F.lit(b["if_min"]).alias("if_min"),
        F.lit(b["if_max"]).alias("if_max"),
        F.lit(float(m["losses"][-1])).alias("final_loss"),
        F.lit(path).alias("model_path"),
    )


def save_and_reload_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save a fitted bundle, load it back and score every payment with both copies.

    One row per payment with both blended scores and whether they agree.
    """
    model = fitted_model(spark, base_dir)
    path = save_model(model, fresh_path(spark, "risk_model_copy"))
    again = load_model(spark, path)
    table, _ = feature_table(spark, base_dir)
    once = score_features(table, model, keep=("txn_id", *MODEL_FEATURES)).withColumnRenamed("risk_score", "original_score")
    both = score_features(once, again, keep=("txn_id", "original_score"))
    same_meta = json.dumps(model.metadata, sort_keys=True) == json.dumps(again.metadata, sort_keys=True)
    return both.select("txn_id", "original_score", F.col("risk_score").alias("reloaded_score")).withColumn(
        "same", (F.col("original_score") == F.col("reloaded_score")) & F.lit(same_meta)
    )


def explain_scores(spark: SparkSession, base_dir: str, version: str = "v3") -> DataFrame:
    """Audit table per payment: feature values, component scores, bounds and threshold.

    ``features`` holds the values in the order that the registry records for
    ``version``; its ``merchant`` and ``category`` entries are the encoded columns.
    Scores, bounds and threshold come from the fitted model.
    """
    model = fitted_model(spark, base_dir)
    listed = read_table(spark, base_dir, "model_registry").filter(F.col("model_version") == version).first()
    encoded = {"merchant": "merchant_te", "category": "category_te"}
    order = [encoded.get(name, name) for name in listed["feature_cols"]] if listed else MODEL_FEATURES
    table, _ = feature_table(spark, base_dir)
    rows = table.withColumn("values", F.array(*order))
    bounds = model.metadata["normalization_params"]
    return score_features(rows, model, keep=("txn_id", "values")).select(
        "txn_id", F.col("values").alias("features"), "ae_error", "if_score", "ae_norm", "if_norm", "risk_score",
        *[F.lit(float(bounds[k])).alias(k) for k in ("ae_min", "ae_max", "if_min", "if_max")],
        F.lit(model.threshold).alias("threshold"),
    )


def fit_until(spark: SparkSession, base_dir: str, last_step: int, version: str) -> tuple[RiskModel, DataFrame]:
    """A model fitted on labelled payments up to day ``last_step``, and all later labelled ones with its features.

    Encodings, amount statistics, scaler, models, bounds and threshold see training rows
    only. Payments without a label of 0 or 1 count as history, but neither train nor test.
    """
    payments, trains = labelled_history(spark, base_dir), F.col("label").isNotNull() & (F.col("step") <= last_step)
    state = fit_feature_state(payments.where(trains))
    known = look_up_state(payments.where(trains), state, fitted_rows=True).unionByName(look_up_state(payments.where(~trains), state))
    rows = amount_features(history_features(known).where("label is not null"), state)
    rows = materialize(model_inputs(rows), "labelled_features")
    model, _, _ = train_model(rows.where(F.col("step") <= last_step), state, version=version, **JOB_SETTINGS)
    return model, rows.where(F.col("step") > last_step)


def backtest_risk_model(spark: SparkSession, base_dir: str, last_step: int = 364) -> DataFrame:
    """Train on payments up to ``last_step`` (the first year) and evaluate on all later ones.

    Returns one row of counts and rates; the results per payment are written below the shared folder.
    """
    model, later = fit_until(spark, base_dir, last_step, "backtest")
    results = materialize(prediction_results(score_features(later, model), label="label"), "backtest_results")
    results = results.withColumn("threshold", F.lit(model.threshold))
    cells = confusion_matrix(results, label="actual_fraud")
    return cells.crossJoin(binary_metrics(cells)).select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("total_transactions"),
        (F.col("tp") + F.col("fn")).alias("actual_fraud_cases"), (F.col("tp") + F.col("fp")).alias("predicted_anomalies"),
        F.lit(model.threshold).alias("threshold"), F.col("tp").alias("true_positives"), F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"), F.col("tn").alias("true_negatives"), "precision", "recall", "accuracy",
    )


def updated_registry(registry: DataFrame, candidate: RiskModel, deployed: str, promoted: bool) -> DataFrame:
    """The registry with ``candidate`` added and a column ``deployed`` that marks the one model in use."""
    m = candidate.metadata
    bounds = registry.schema["normalization_params"].dataType.names
    trained = _dt.datetime.strptime(m["trained_at"], "%Y-%m-%d %H:%M:%S")
    entry = {"model_version": m["model_version"], "trained_at": trained, "feature_cols": m["feature_cols"], "threshold": m["threshold"],
             "input_dim": m["input_dim"], "has_cat_encoder": m["has_cat_encoder"],
             "normalization_params": tuple(m["normalization_params"][k] for k in bounds)}
    row = registry.sparkSession.createDataFrame([tuple(entry.get(c) for c in registry.columns)], registry.schema)
    winner = m["model_version"] if promoted else deployed
    return registry.unionByName(row).withColumn("deployed", F.col("model_version") == winner)


def retrain_and_promote(spark: SparkSession, base_dir: str, last_step: int = 640, out_dir: str | None = None) -> DataFrame:
    """Retrain on payments up to ``last_step`` and promote the new model if it beats the deployed one on later payments.

    Both are judged by F1 on the same labelled payments, those that the deployed model has scored; a tie
    keeps it. The candidate is saved as ``out_dir/model``, and ``out_dir/model_registry`` lists it with the
    earlier versions and says which one is deployed now. One row of both models' figures.
    """
    out_dir = out_dir or fresh_path(spark, "promotion")
    registry = read_table(spark, base_dir, "model_registry")
    model, later = fit_until(spark, base_dir, last_step, f"retrained_to_day_{last_step}")
    save_model(model, f"{out_dir}/model")
    known = deployed_scores(spark, base_dir).where("risk_score is not null").select(
        "txn_id", F.col("risk_score").alias("deployed_score"), F.col("threshold").alias("deployed_threshold"))
    scored = score_features(later, model, keep=("txn_id", "label")).select(
        "txn_id", F.col("label").alias("y"), F.col("risk_score").alias("candidate_score"), F.col("threshold").alias("candidate_threshold"))
    both = materialize(scored.join(known, "txn_id"), "judged_payments")
    result = both.agg(F.count("*").alias("payments"), F.count_if(F.col("y") == 1).alias("frauds"))
    limits = {"deployed": registry.where(F.col("model_version") == DEPLOYED_VERSION).first()["threshold"], "candidate": model.threshold}
    for name, threshold in limits.items():
        rates = binary_metrics(confusion_matrix(both, score=f"{name}_score", threshold_col=f"{name}_threshold"))
        result = result.crossJoin(rates.select(
            F.lit(float(threshold)).alias(f"{name}_threshold"), *[F.col(c).alias(f"{name}_{c}") for c in ("precision", "recall", "f1")]))
    result = materialize(result.withColumn("promoted", F.col("candidate_f1") > F.col("deployed_f1")), "promotion_figures")
    updated_registry(registry, model, DEPLOYED_VERSION, result.first()["promoted"]).write.parquet(f"{out_dir}/model_registry")
    return result


def arrived_rows(payments: DataFrame) -> DataFrame:
    """Ingested feed payments as history rows that follow the stored ones in order of arrival."""
    return in_arrival_order(payments.select(
        "txn_id", "customer", "step", "amount", "merchant", F.lit(None).cast("string").alias("merchant_location"),
        "category", F.lit(None).cast("int").alias("label"), "received_at", "msg_id", "pos",
    ))


def feed_payments(feed: DataFrame) -> DataFrame:
    """Valid feed payments, once per ``txn_id`` (earliest message), as history-table rows."""
    parsed = clean_feed_text(parse_transactions_json(feed, "payload", keep=["msg_id", "received_at"]))
    first = Window.partitionBy("txn_id").orderBy("received_at", "msg_id", "pos")
    valid = parsed.filter(valid_feed_payments()).withColumn("_n", F.row_number().over(first))
    return arrived_rows(valid.filter(F.col("_n") == 1))


def score_payment_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the feed's payments with the saved model, from the stored profiles of their customers."""
    model = fitted_model(spark, base_dir)
    new = feed_payments(read_table(spark, base_dir, "payment_feed"))
    scored = score_transactions(new, profiles(spark, base_dir), model)
    return scored.select(
        "txn_id", "customer", "risk_score", "risk_level", "is_anomaly", "threshold", "action", "ae_error", "if_score"
    )
