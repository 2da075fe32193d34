"""Blended risk scores, levels, actions and monitoring summaries.

A model version's component scores (autoencoder reconstruction error and
isolation-forest score) are min-max normalized by that model's training
bounds, blended 0.4 / 0.6 and compared with its alert threshold. The model
metadata is a one-row table joined to the scores (a broadcast of a single
row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AE_WEIGHT = 0.4
IF_WEIGHT = 0.6
HIGH_FACTOR = 1.3
MEDIUM_LOW_FACTOR = 0.7

LEVELS = ("High", "Medium", "Medium-Low", "Low")


def model_params(registry: DataFrame, version: str) -> DataFrame:
    """One-row table of a model version's bounds and threshold.

    Columns ``ae_min``, ``ae_max``, ``if_min``, ``if_max``, ``threshold``.
    """
    return registry.filter(F.col("model_version") == version).select(
        F.col("normalization_params.ae_min").alias("ae_min"),
        F.col("normalization_params.ae_max").alias("ae_max"),
        F.col("normalization_params.if_min").alias("if_min"),
        F.col("normalization_params.if_max").alias("if_max"),
        F.col("threshold"),
    )


def with_params(df: DataFrame, params: DataFrame) -> DataFrame:
    """Attach the one-row parameter table to every row."""
    return df.crossJoin(F.broadcast(params))


def normalize_scores(df: DataFrame, ae_col: str = "ae_error", if_col: str = "if_score") -> DataFrame:
    """Add ``ae_norm`` and ``if_norm`` from the attached training bounds.

    ``ae_norm = (ae - ae_min) / (ae_max - ae_min)`` (0 if the range is 0);
    ``if_norm = 1 - (if - if_min) / (if_max - if_min)`` (1 if the range is
    0), both floored at 0 and not capped at 1. A NULL score stays NULL.
    """
    ae_range = F.col("ae_max") - F.col("ae_min")
    if_range = F.col("if_max") - F.col("if_min")
    ae = F.when(ae_range != 0, (F.col(ae_col) - F.col("ae_min")) / ae_range).otherwise(F.lit(0.0))
    x = F.when(if_range != 0, (F.col(if_col) - F.col("if_min")) / if_range).otherwise(F.lit(0.0))
    return df.withColumns(
        {
            "ae_norm": F.when(F.col(ae_col).isNotNull(), F.greatest(ae, F.lit(0.0))),
            "if_norm": F.when(F.col(if_col).isNotNull(), F.greatest(F.lit(1.0) - x, F.lit(0.0))),
        }
    )


def blend_scores(df: DataFrame, weights=(AE_WEIGHT, IF_WEIGHT)) -> DataFrame:
    """Add ``risk_score = 0.4 * ae_norm + 0.6 * if_norm`` (NULL if either is NULL)."""
    wa, wi = weights
    return df.withColumn("risk_score", F.lit(wa) * F.col("ae_norm") + F.lit(wi) * F.col("if_norm"))


def flag_anomalies(df: DataFrame, threshold_col: str = "threshold") -> DataFrame:
    """Add ``is_anomaly``: risk score strictly above the threshold (NULL stays NULL)."""
    return df.withColumn("is_anomaly", F.col("risk_score") > F.col(threshold_col))


def risk_level(df: DataFrame, threshold_col: str = "threshold") -> DataFrame:
    """Add ``risk_level``: High above 1.3t, Medium above t, Medium-Low above 0.7t, else Low.

    A NULL score (a failed scoring) gets a NULL level, never Low.
    """
    s, t = F.col("risk_score"), F.col(threshold_col)
    level = (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > F.lit(HIGH_FACTOR) * t, F.lit("High"))
        .when(s > t, F.lit("Medium"))
        .when(s > F.lit(MEDIUM_LOW_FACTOR) * t, F.lit("Medium-Low"))
        .otherwise(F.lit("Low"))
    )
    return df.withColumn("risk_level", level)


def recommended_action(df: DataFrame) -> DataFrame:
    """Add ``action``: Investigate for High, Approve for Low, Review otherwise.

    A NULL level is reviewed: a payment that failed scoring is never approved.
    """
    lvl = F.col("risk_level")
    action = (
        F.when(lvl == "High", F.lit("Investigate")).when(lvl == "Low", F.lit("Approve")).otherwise(F.lit("Review"))
    )
    return df.withColumn("action", action)


def blended(scores: DataFrame, params: DataFrame) -> DataFrame:
    """Scores with bounds and threshold attached, normalized, blended and banded."""
    return risk_level(flag_anomalies(blend_scores(normalize_scores(with_params(scores, params)))))


def score_summary(df: DataFrame, cols=("ae_error", "if_score", "ae_norm", "if_norm", "risk_score")) -> DataFrame:
    """Per score column: non-NULL count, min, max and mean."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).cast("double").alias("v")) for c in cols])).alias(
            "_kv"
        )
    ).select("_kv.score", "_kv.v")
    return stacked.groupBy("score").agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean")
    )


def scored_batch_summary(df: DataFrame, threshold_col: str = "threshold") -> DataFrame:
    """Rows scored, rows flagged, rows without a score, lowest and highest score."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("risk_score") > F.col(threshold_col)).alias("flagged"),
        F.count_if(F.col("risk_score").isNull()).alias("unscored"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )


def risk_level_counts(df: DataFrame) -> DataFrame:
    """Total rows and rows per risk level, all four levels plus unscored."""
    lvl = F.col("risk_level")
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lvl == "High").alias("high"),
        F.count_if(lvl == "Medium").alias("medium"),
        F.count_if(lvl == "Medium-Low").alias("medium_low"),
        F.count_if(lvl == "Low").alias("low"),
        F.count_if(lvl.isNull()).alias("unscored"),
    )


def filter_scored(df: DataFrame, customer: str = "", level: str = "") -> DataFrame:
    """Rows whose customer contains ``customer`` (any case) and whose level is ``level``.

    An empty filter matches every row; a NULL customer or level fails a
    non-empty one.
    """
    cond = F.lit(True)
    if customer:
        cond = cond & F.coalesce(F.lower(F.col("customer")).contains(customer.lower()), F.lit(False))
    if level:
        cond = cond & F.coalesce(F.col("risk_level") == level, F.lit(False))
    return df.filter(cond)


def latest_scored(df: DataFrame, k: int = 100, order_cols=("scored_at", "txn_id")) -> DataFrame:
    """The ``k`` latest rows by arrival, newest first, with ``rank`` 1 = newest.

    A bounded top-k (per-partition heaps plus one merge of at most ``k`` rows
    per partition); the rank is assigned after the limit, on ``k`` rows.
    """
    desc = [F.desc(c) for c in order_cols]
    top = df.orderBy(*desc).limit(k)
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*desc)).cast("int"))
