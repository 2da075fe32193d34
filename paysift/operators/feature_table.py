"""The model's 66 features per payment, assembled from the history operators.

Plan: history H -> table-wide amount statistics and target encodings ->
positions and running totals -> row frames -> calendar and row formulas. The
table-wide part needs only a payment's amount, merchant, category and label, so it
is fitted on H and joined to its few columns. The rows get wide last, after
every shuffle, and are written once, as the finished table.

The table-wide part is split into :func:`fit_feature_state` (statistics of
the training table, kept with a model) and :func:`apply_feature_state`, so
new payments are scored against the training table's statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators import features as feat
from paysift.operators.cleaning import sanitize_features
from paysift.operators.encoding import (
    fit_target_encoder,
    pseudo_target,
    target_encode,
    target_prior,
)
from paysift.operators.features import BASE_FEATURES, DERIVED_FEATURES, EPS
from paysift.operators.ordered import quantiles_from_ranks, value_ranks
from paysift.operators.timeline import SHORT_ROWS, as_of_features, customer_sequence, rolling_frames
from paysift.session import materialize

ENCODED_COLUMNS = ["merchant_te", "category_te"]
MODEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES + ENCODED_COLUMNS


def history_features(h: DataFrame) -> DataFrame:
    """All per-payment history, calendar and row-formula features of H, blind to later payments."""
    s = feat.cumulative_features(customer_sequence(h))
    s = feat.time_since_last(s)
    s = as_of_features(s)
    return payment_formulas(rolling_frames(s))


def payment_formulas(s: DataFrame) -> DataFrame:
    """Add the calendar and row-formula features to payments with history features."""
    s = feat.cyclical_features(feat.calendar_features(s))
    s = feat.velocity_features(s)
    s = feat.amount_deviation(s)
    s = feat.amount_dispersion(s)
    s = feat.amount_shape(s)
    s = feat.amount_spike_flags(s)
    s = feat.timing_flags(s)
    s = feat.merchant_behavior(s)
    s = feat.amount_vs_history(s)
    return s


@dataclass
class FeatureState:
    """Table-wide statistics of a training table, as small Spark tables.

    ``amount_stats``: one row (mean, sd, p99, p95, p90, n). ``amount_ranks``:
    one row per distinct training amount (value, n, n_below, n_total).
    ``encoder`` and ``prior``: target encodings of merchant and category, and
    the prior that unseen ones get.
    """

    amount_stats: DataFrame
    amount_ranks: DataFrame
    encoder: DataFrame
    prior: DataFrame


def fit_feature_state(rows: DataFrame, target: str = "label") -> FeatureState:
    """Fit the table-wide statistics on history rows, which are read several times."""
    moments = rows.agg(
        F.avg("amount").alias("mean"), F.stddev_samp("amount").alias("sd"), F.count(F.lit(1)).alias("n")
    )
    ranks = materialize(
        value_ranks(rows, "amount").select(F.col("amount").alias("value"), "n", "n_below", "n_total"),
        "amount_ranks",
    )
    cuts = quantiles_from_ranks(ranks, "value", [0.99, 0.95, 0.90], prefix="_p").select(
        F.col("_p0").alias("p99"), F.col("_p1").alias("p95"), F.col("_p2").alias("p90")
    )
    labelled = target in rows.columns and rows.filter(F.col(target).isNotNull()).limit(1).count() > 0
    if labelled:
        chosen = rows.withColumn("_target", F.col(target))
    else:
        counted = customer_sequence(rows).withColumn("txn_count_7d", F.least("seq", F.lit(SHORT_ROWS)))
        counted = materialize(counted.select("merchant", "category", "amount", "txn_count_7d"), "recent_counts")
        chosen = pseudo_target(counted, out_col="_target")
    chosen = chosen.select("merchant", "category", "_target")
    encoder = materialize(fit_target_encoder(chosen, ["merchant", "category"], "_target"), "encoder")
    prior = materialize(target_prior(chosen, "_target"), "encoder_prior")
    stats = materialize(moments.crossJoin(cuts), "amount_stats")
    return FeatureState(stats, ranks, encoder, prior)


def _percentile_against(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Average-rank percentile of each row's amount within a fitted amount table.

    Rows whose amount is in the table get exactly the table's value; other
    amounts are placed as if inserted (weight 0 in the ranking pass).
    """
    fitted = ranks.select(F.col("value").alias("amount"), F.col("n").alias("_w"))
    probes = rows.select("amount").distinct().withColumn("_w", F.lit(0))
    total = ranks.agg(F.max("n_total").alias("_total"))
    placed = value_ranks(fitted.unionByName(probes), "amount", weights={"t": F.col("_w")})
    pct = placed.crossJoin(F.broadcast(total)).select(
        "amount",
        F.when(F.col("t") > 0, (F.col("t_below") + (F.col("t") + 1) / 2.0) / F.col("_total"))
        .otherwise((F.col("t_below") + 1.0) / (F.col("_total") + 1))
        .alias("amount_percentile"),
    )
    return rows.join(pct, "amount", "left")


def _percentile_of_fitted(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Average-rank percentile for rows whose amounts are all in the fitted table."""
    pct = ranks.select(
        F.col("value").alias("amount"),
        ((F.col("n_below") + (F.col("n") + 1) / 2.0) / F.col("n_total")).alias("amount_percentile"),
    )
    return rows.join(pct, "amount", "left")


def look_up_state(rows: DataFrame, state: FeatureState, fitted_rows: bool = False) -> DataFrame:
    """Add what is joined by value: the amount's percentile and the encodings of merchant and category.

    ``fitted_rows`` says the rows are the ones the state was fitted on, so
    every amount is in the rank table and a plain join gives its percentile.
    """
    placed = (_percentile_of_fitted if fitted_rows else _percentile_against)(rows, state.amount_ranks)
    return target_encode(placed, state.encoder, state.prior, ["merchant", "category"])


def amount_features(rows: DataFrame, state: FeatureState) -> DataFrame:
    """Add the amount's z-score and its flags for the highest amounts, from the fitted statistics."""
    a = F.col("amount")
    return rows.crossJoin(F.broadcast(state.amount_stats)).withColumns(
        {
            "amount_zscore": (a - F.col("mean")) / (F.col("sd") + F.lit(EPS)),
            "is_very_high_amount": F.when(a > F.col("p99"), 1).otherwise(0),
            "is_high_amount": F.when(a > F.col("p95"), 1).otherwise(0),
            "is_medium_high_amount": F.when(a > F.col("p90"), 1).otherwise(0),
        }
    ).drop("mean", "sd", "p99", "p95", "p90", "n")


def apply_feature_state(rows: DataFrame, state: FeatureState) -> DataFrame:
    """Add the table-wide features and encodings to new payments' history-feature rows."""
    return look_up_state(amount_features(rows, state), state)


def model_inputs(rows: DataFrame) -> DataFrame:
    """``txn_id``, ``customer``, ``label`` and the 66 features as finite doubles."""
    out = rows.withColumn("step", F.col("step").cast("double"))
    out = sanitize_features(out, MODEL_FEATURES)
    label = F.col("label") if "label" in rows.columns else F.lit(None).cast("int")
    return out.select("txn_id", "customer", label.alias("label"), *MODEL_FEATURES)


def feature_matrix(h: DataFrame) -> tuple[DataFrame, FeatureState]:
    """The 66 model features of every row of H (a written table), and the fitted table-wide state."""
    state = fit_feature_state(h)
    rows = history_features(look_up_state(h, state, fitted_rows=True))
    return model_inputs(amount_features(rows, state)), state
