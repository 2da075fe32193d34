"""Fitted statistics: category capping, target encoding and robust scaling.

Fitting produces small tables (one row per category value or per feature)
that are joined back to the payments. They are never collected to the
driver, except the robust scaler's per-feature numbers, whose size is fixed
by the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.ordered import exact_quantiles, near_quantiles, scalar_quantiles

OTHER = "Other"


def cap_categories(
    df: DataFrame, col: str, max_distinct: int = 500, keep: int = 300, out_col: str | None = None
) -> DataFrame:
    """Above ``max_distinct`` distinct values, keep the ``keep`` most frequent.

    Every other non-NULL value becomes ``Other``; NULL stays NULL. Ties at the
    cut go to the smaller text. The kept list has at most ``keep`` rows, so it
    is broadcast; the distinct count is a one-row table.
    """
    out_col = out_col or col
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    n_distinct = counts.agg(F.count(F.lit(1)).alias("_distinct"))
    top = counts.orderBy(F.desc("_n"), F.asc(col)).limit(keep).select(col, F.lit(True).alias("_kept"))
    joined = df.join(F.broadcast(top), col, "left").crossJoin(F.broadcast(n_distinct))
    capped = F.when(
        F.col(col).isNotNull() & (F.col("_distinct") > max_distinct) & F.col("_kept").isNull(),
        F.lit(OTHER),
    ).otherwise(F.col(col))
    return joined.withColumn(out_col, capped).drop("_kept", "_distinct")


def pseudo_target(df: DataFrame, q: float = 0.95, out_col: str = "pseudo_target") -> DataFrame:
    """Encoding target without labels: amount or 7-row count above its ``q`` quantile."""
    qa = scalar_quantiles(df, "amount", [q], prefix="_pa")
    qc = scalar_quantiles(df, "txn_count_7d", [q], prefix="_pc")
    joined = df.crossJoin(F.broadcast(qa)).crossJoin(F.broadcast(qc))
    flag = (F.col("amount") > F.col("_pa0")) | (F.col("txn_count_7d") > F.col("_pc0"))
    return joined.withColumn(out_col, F.when(flag, 1).otherwise(0)).drop("_pa0", "_pc0")


def fit_target_encoder(
    df: DataFrame,
    cols: Sequence[str],
    target: str,
    smoothing: float = 10.0,
    min_samples_leaf: int = 20,
) -> DataFrame:
    """Smoothed target-mean encodings, one row per (column, value).

    With prior ``p`` (mean target over all rows) and, per value, ``n`` rows
    with target mean ``m``: ``s = 1 / (1 + exp(-(n - min_samples_leaf) /
    smoothing))`` and ``encoding = p * (1 - s) + m * s``; a value seen once
    gets the prior. NULL is a value of its own. Output columns: ``column``,
    ``value``, ``n``, ``encoding``; rows whose target is NULL are ignored.
    """
    labelled = df.filter(F.col(target).isNotNull())
    prior = labelled.agg(F.avg(F.col(target).cast("double")).alias("_prior"))
    stacked = labelled.select(
        F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv"),
    ).select("_kv.column", "_kv.value", "_y")
    stats = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("_m"))
    s = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("n") - F.lit(float(min_samples_leaf))) / F.lit(float(smoothing))))
    enc = F.when(F.col("n") == 1, F.col("_prior")).otherwise(F.col("_prior") * (F.lit(1.0) - s) + F.col("_m") * s)
    return stats.crossJoin(F.broadcast(prior)).select(
        "column", "value", F.col("n").cast("bigint").alias("n"), enc.alias("encoding")
    )


def target_prior(df: DataFrame, target: str) -> DataFrame:
    """The prior (mean target over rows with a target) as a one-row table ``_prior``."""
    return df.filter(F.col(target).isNotNull()).agg(F.avg(F.col(target).cast("double")).alias("_prior"))


def target_encode(
    df: DataFrame, encoder: DataFrame, prior: DataFrame, cols: Sequence[str], suffix: str = "_te"
) -> DataFrame:
    """Add ``{col}{suffix}``: the fitted encoding of each value, the prior if unseen.

    NULL matches the NULL value's encoding (a null-safe join). The encoder
    table has one row per distinct value; Spark broadcasts it when small and
    otherwise runs a shuffle join, with adaptive skew handling for hot values.
    """
    out = df.crossJoin(F.broadcast(prior.select("_prior")))
    for c in cols:
        table = encoder.filter(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("encoding").alias(f"_e_{c}")
        )
        key = F.col(c).cast("string")
        out = out.join(table, key.eqNullSafe(F.col(f"_v_{c}")), "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_e_{c}"), F.col("_prior"))).drop(
            f"_v_{c}", f"_e_{c}"
        )
    return out.drop("_prior")


def fit_robust_scaler(df: DataFrame, cols: Sequence[str], bounded: bool = False) -> DataFrame:
    """Per feature: ``median`` and ``iqr`` = p75 - p25 (an IQR of 0 becomes 1).

    Exact quantiles with linear interpolation, all features in one
    distributed ranking pass. Unlike MLlib's RobustScaler, a zero IQR keeps
    the feature (shifted by its median) instead of erasing it. ``bounded``
    declares a fixed-size input (a training sample): features are then ranked
    in parallel with one another, without splitting each feature's values.
    """
    qs = [0.25, 0.5, 0.75]
    q = exact_quantiles(near_quantiles(df, cols, qs), cols, qs, buckets=1 if bounded else None)
    iqr = F.col("q2") - F.col("q0")
    return q.select(
        "feature",
        F.col("q1").alias("median"),
        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"),
    )


def robust_scale(df: DataFrame, scaler: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Add ``{col}{suffix}`` = (x - median) / iqr, from a fitted scaler table.

    The scaler has one row per feature; it is pivoted into a single row and
    broadcast.
    """
    wide = scaler.groupBy().pivot("feature", list(cols)).agg(
        F.first("median").alias("median"), F.first("iqr").alias("iqr")
    )
    out = df.crossJoin(F.broadcast(wide))
    for c in cols:
        out = out.withColumn(
            f"{c}{suffix}", (F.col(c).cast("double") - F.col(f"{c}_median")) / F.col(f"{c}_iqr")
        )
    return out.drop(*[f"{c}_median" for c in cols], *[f"{c}_iqr" for c in cols])

