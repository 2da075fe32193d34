"""Training and scoring pipelines for the payment risk model.

Training: feature table -> reproducible sample -> robust scaler ->
autoencoder and isolation forest (fitted on executors) -> score bounds ->
blended score -> recall-targeted threshold -> bundle.

Scoring: new payments continue their customers' real history in order of arrival.
What they need of it is kept in one profile per customer, so scoring rereads no
stored payments. History features never look at later payments, in training
or scoring. The training table's statistics, encodings and scaler are applied, both models
score the rows, and the blend is compared with the model's threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.models.autoencoder import fit_autoencoder, reconstruction_errors
from paysift.models.bundle import RiskModel
from paysift.models.forest import contamination_from_rate, fit_isolation_forest, isolation_scores, score_offset
from paysift.operators.cleaning import sample_rows
from paysift.operators.encoding import fit_robust_scaler
from paysift.operators.evaluation import percentile_threshold, select_threshold
from paysift.operators.feature_table import (
    MODEL_FEATURES,
    FeatureState,
    apply_feature_state,
    model_inputs,
    payment_formulas,
)
from paysift.operators.profiles import Profiles, continued_history
from paysift.operators.scoring import blend_scores, flag_anomalies, normalize_scores, recommended_action, risk_level
from paysift.session import materialize


def scaled_features(rows: DataFrame, scaler: DataFrame, cols=MODEL_FEATURES, keep=("txn_id", "label")) -> DataFrame:
    """``features``: the robust-scaled feature vector (ARRAY<DOUBLE>) of each row."""
    # Two numbers for each feature. As constants they spare each row a join with more than a hundred columns.
    fitted = {r["feature"]: (r["median"], r["iqr"]) for r in scaler.select("feature", "median", "iqr").collect()}
    constants = {c: [F.lit(v).cast("double") for v in fitted.get(c, (None, None))] for c in cols}
    vec = F.array(*[(F.col(c) - median) / iqr for c, (median, iqr) in constants.items()])
    present = [k for k in keep if k in rows.columns]
    return rows.select(*present, vec.alias("features"))


def train_model(
    table: DataFrame,
    state: FeatureState,
    sample_n: int | None = None,
    seed: int = 42,
    epochs: int = 40,
    batch: int = 512,
    shard_rows: int = 200_000,
    trees: int = 500,
    max_samples: float | int = 256,
    max_features: float = 0.8,
    version: str = "local",
) -> tuple[RiskModel, DataFrame, list[float]]:
    """Fit the model on a feature table; returns the model, training scores and losses.

    ``table`` has ``txn_id``, ``label`` (0/1 or NULL) and the 66 features. It is read several times, so it should be
    a written table; scaling its rows again for each read takes less than writing them scaled.
    All rows are used, 256 of them for each tree. With ``sample_n`` the fit uses that many rows drawn by :func:`sample_rows`.
    """
    base = materialize(sample_rows(table, sample_n, seed), "training_sample") if sample_n else table
    scaler = materialize(fit_robust_scaler(base, MODEL_FEATURES, bounded=sample_n is not None), "scaler")
    scaled = scaled_features(base, scaler)

    weights, losses = fit_autoencoder(scaled, epochs=epochs, batch=batch, seed=seed, shard_rows=shard_rows)
    nodes, settings = fit_isolation_forest(
        scaled, trees=trees, max_samples=max_samples, max_features=max_features, seed=seed
    )
    nodes = materialize(nodes, "forest")
    metadata = {"feature_cols": MODEL_FEATURES, "input_dim": len(MODEL_FEATURES), "has_cat_encoder": True,
                "model_version": version, "forest": settings, "epochs": epochs, "losses": losses,
                "trained_at": _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")}
    model = RiskModel(metadata, weights, nodes, scaler, state)

    raw = isolation_scores(reconstruction_errors(scaled, weights), model.forest(), settings["max_samples"])
    raw = materialize(raw.drop("features"), "training_scores")
    rate = raw.agg(F.avg(F.col("label").cast("double")).alias("r")).first()["r"]
    contamination = contamination_from_rate(rate)
    offset = score_offset(raw, contamination)
    scores = raw.withColumn("if_score", F.col("if_score") - F.lit(offset))
    bounds = scores.agg(
        F.min("ae_error").alias("ae_min"), F.max("ae_error").alias("ae_max"),
        F.min("if_score").alias("if_min"), F.max("if_score").alias("if_max"),
    ).first()
    metadata.update(
        {"contamination": contamination, "if_offset": offset,
         "normalization_params": {k: float(bounds[k]) for k in ("ae_min", "ae_max", "if_min", "if_max")}}
    )
    blended = blend_scores(normalize_scores(scores.crossJoin(F.broadcast(_bounds_row(table, metadata)))))
    blended = materialize(blended.withColumn("y", F.col("label")), "training_blended")
    if rate is not None:
        chosen = select_threshold(blended, "risk_score", "y").first()
    else:
        chosen = percentile_threshold(blended, "risk_score", 0.85).first()
    metadata["threshold"] = float(chosen["threshold"])
    return model, blended, losses


def _bounds_row(any_df: DataFrame, metadata: dict) -> DataFrame:
    b = metadata["normalization_params"]
    t = metadata.get("threshold")
    return any_df.sparkSession.createDataFrame(
        [(b["ae_min"], b["ae_max"], b["if_min"], b["if_max"], None if t is None else float(t))],
        "ae_min double, ae_max double, if_min double, if_max double, threshold double",
    )


def score_features(rows: DataFrame, model: RiskModel, keep=("txn_id", "customer", "label")) -> DataFrame:
    """Score rows that already carry the 66 features; adds scores, level, flag and threshold."""
    scaled = scaled_features(rows, model.scaler, keep=keep)
    scored = isolation_scores(
        reconstruction_errors(scaled, model.weights), model.forest(), int(model.metadata["forest"]["max_samples"]),
        offset=float(model.metadata["if_offset"]),
    )
    out = normalize_scores(scored.crossJoin(F.broadcast(_bounds_row(rows, model.metadata))))
    out = recommended_action(risk_level(flag_anomalies(blend_scores(out))))
    return out.drop("ae_min", "ae_max", "if_min", "if_max")


def score_transactions(new: DataFrame, known: Profiles, model: RiskModel) -> DataFrame:
    """Score new payments as of their arrival, against their customers' real history.

    ``new`` has the rows of :func:`paysift.operators.timeline.in_arrival_order`. The past comes from the
    profiles ``known``, so no stored payment is read; the work grows with the batch and the profiles
    of its customers. A customer without a profile is scored as a first payment.
    """
    rows = payment_formulas(continued_history(new, known))
    rows = apply_feature_state(materialize(rows, "scoring_history"), model.state)
    feats = materialize(model_inputs(rows), "scoring_features")
    return score_features(feats, model)
