"""Profiles and summaries of payment tables (exploratory statistics as tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.ordered import scalar_quantiles


def dataset_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and total NULL cells (empty text is not NULL)."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        missing.cast("bigint").alias("missing_cells"),
    )


def fraud_summary(df: DataFrame, label: str = "fraud") -> DataFrame:
    """Total, normal and fraud counts and the fraud rate; labels other than 1 count as normal."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("fraud_count"))
    return agg.select(
        "total",
        (F.col("total") - F.col("fraud_count")).alias("normal_count"),
        "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("total").cast("double")).alias("fraud_rate"),
    )


def class_balance(df: DataFrame, label: str = "fraud") -> DataFrame:
    """Rows and percentage of all rows per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct")
    )


def amount_summary(df: DataFrame, col: str = "amount") -> DataFrame:
    """Mean, exact median (linear interpolation) and maximum amount."""
    stats = df.agg(F.avg(col).alias("amount_mean"), F.max(col).alias("amount_max"))
    med = scalar_quantiles(df, col, [0.5], prefix="_m")
    return stats.crossJoin(med).select("amount_mean", F.col("_m0").alias("amount_median"), "amount_max")


def amount_by_label(df: DataFrame, label: str = "fraud", col: str = "amount") -> DataFrame:
    """Mean amount per label value."""
    return df.groupBy(label).agg(F.avg(col).alias("amount_mean"))


def category_counts(df: DataFrame, col: str = "category") -> DataFrame:
    """Rows per category value (NULL is one group; exact text)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def fraud_rate_by_category(df: DataFrame, col: str = "category", label: str = "fraud") -> DataFrame:
    """Rows and share of fraud rows per category value."""
    return df.groupBy(col).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("fraud_rate"),
    )


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories(df: DataFrame, k: int = 5, col: str = "category") -> DataFrame:
    """The ``k`` most frequent non-NULL categories; ties by category ascending."""
    counts = category_counts(df.filter(F.col(col).isNotNull()), col)
    return _ranked_top(counts, [F.desc("n"), F.asc(col)], k).select("rank", col, "n")


def top_fraud_categories(df: DataFrame, k: int = 5, col: str = "category", label: str = "fraud") -> DataFrame:
    """The ``k`` non-NULL categories with the highest fraud rate; ties by category."""
    rates = fraud_rate_by_category(df.filter(F.col(col).isNotNull()), col, label)
    return _ranked_top(rates, [F.desc("fraud_rate"), F.asc(col)], k).select("rank", col, "fraud_rate", "n")


def amount_histogram(df: DataFrame, bins: int = 30, col: str = "amount") -> DataFrame:
    """Equal-width bins from the minimum to the maximum amount, empty bins kept.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)`` and the last bin also holds
    the maximum. When all amounts are equal the range is widened by 0.5 on
    each side. The bin index from division is corrected against the edges, so
    a value on an edge always lands in the bin that starts there.
    """
    rng = df.agg(F.min(col).alias("_lo0"), F.max(col).alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    a, lo, w = F.col(col), F.col("_lo"), F.col("_w")
    guess = F.floor((a - lo) / w)
    fixed = (
        F.when(a < lo + guess * w, guess - 1).when(a >= lo + (guess + 1) * w, guess + 1).otherwise(guess)
    )
    binned = (
        df.filter(a.isNotNull())
        .crossJoin(F.broadcast(rng))
        .select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return edges.join(binned, "bin", "left").select(
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def profile_clean_payments(df: DataFrame) -> DataFrame:
    """One-row profile: size, NULL cells, label balance and amount summary."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    fraud = F.col("fraud")
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        missing.cast("bigint").alias("missing_cells"),
        F.count_if(fraud == 1).alias("fraud_count"),
        F.avg("amount").alias("amount_mean"),
        F.max("amount").alias("amount_max"),
        F.avg(F.when(fraud == 0, F.col("amount"))).alias("amount_mean_normal"),
        F.avg(F.when(fraud == 1, F.col("amount"))).alias("amount_mean_fraud"),
    )
    med = scalar_quantiles(df, "amount", [0.5], prefix="_m")
    return base.crossJoin(med).select(
        "rows",
        "columns",
        "missing_cells",
        "fraud_count",
        (F.col("rows") - F.col("fraud_count")).alias("normal_count"),
        F.try_divide(F.col("fraud_count").cast("double"), F.col("rows").cast("double")).alias("fraud_rate"),
        "amount_mean",
        F.col("_m0").alias("amount_median"),
        "amount_max",
        "amount_mean_normal",
        "amount_mean_fraud",
    )
