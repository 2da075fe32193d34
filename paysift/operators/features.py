"""Per-payment model features.

Row-level formulas over the history columns of :mod:`paysift.operators.timeline`,
calendar parts of the payment day, and table-wide amount statistics. The
model's 66 features and their order are in :data:`paysift.operators.feature_table.MODEL_FEATURES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.calendar import BASE_DATE, cyclical, step_date, step_datetime, display_time
from paysift.operators.ordered import average_rank_percentile, scalar_quantiles

EPS = 1e-8

# The model's input features, in model order: 41 history and calendar
# features and 23 derived ones. Two target-encoded columns follow them.
BASE_FEATURES = [
    "amount", "step", "amt_diff_ratio", "merchant_risk_score", "merchant_frequency",
    "txn_count_7d", "amt_sum_7d", "amt_mean_7d", "amt_std_7d", "amt_max_7d", "amt_min_7d",
    "txn_count_30d", "amt_sum_30d", "amt_mean_30d", "amt_std_30d",
    "txn_velocity_7d", "txn_velocity_30d", "amt_range_7d", "amt_cv_7d",
    "amt_deviation_7d", "amt_deviation_30d", "amount_trend_7d",
    "uniq_merchants_7d", "uniq_merchants_30d",
    "days_since_last_txn", "hours_since_last_txn", "cumulative_txn_count", "avg_amount_to_date",
    "day_of_year_sin", "day_of_year_cos", "month_sin", "month_cos",
    "dow_sin", "dow_cos", "is_weekend", "quarter",
    "same_day_txn_count", "same_day_total_amount", "high_freq_flag_7d",
    "high_freq_flag_30d", "location_change_7d",
]
DERIVED_FEATURES = [
    "amount_zscore", "amount_percentile", "amount_log",
    "is_very_high_amount", "is_high_amount", "is_medium_high_amount",
    "is_round_amount", "is_very_round_amount",
    "txn_freq_ratio", "amount_consistency", "merchant_diversity",
    "unusual_time", "very_frequent_txns", "burst_activity",
    "amount_spike_2x", "amount_spike_3x", "amount_spike_5x",
    "freq_anomaly", "extreme_freq_anomaly",
    "merchant_change_rate", "new_merchant_indicator",
    "amount_vs_historical", "amount_deviation_score",
]


def _flag(cond):
    return F.when(cond, 1).otherwise(0)


# ---- calendar -------------------------------------------------------------

def step_to_datetime(df: DataFrame, base: str = BASE_DATE, unit: str = "day") -> DataFrame:
    """Add ``datetime`` (base plus step days or minutes) and its ``time`` text."""
    ts = step_datetime("step", base, unit)
    return df.withColumns({"datetime": ts, "time": display_time(ts)})


def calendar_features(df: DataFrame, base: str = BASE_DATE) -> DataFrame:
    """Add day_of_year, month, quarter, day_of_week (Monday 0) and is_weekend."""
    d = step_date("step", base)
    dow = F.weekday(d)
    return df.withColumns(
        {
            "day_of_year": F.dayofyear(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "day_of_week": dow,
            "is_weekend": _flag(dow >= 5),
        }
    )


def cyclical_features(df: DataFrame) -> DataFrame:
    """Add sin/cos of day of year (period 365, leap years too), month (12), weekday (7)."""
    out = {}
    for name, period in (("day_of_year", 365), ("month", 12), ("dow", 7)):
        src = "day_of_week" if name == "dow" else name
        s, c = cyclical(F.col(src), period)
        out[f"{name}_sin"] = s
        out[f"{name}_cos"] = c
    return df.withColumns(out)


# ---- row formulas over history columns -----------------------------------

def time_since_last(df: DataFrame) -> DataFrame:
    """Add ``hours_since_last_txn`` = 24 x ``days_since_last_txn``."""
    return df.withColumn("hours_since_last_txn", (F.col("days_since_last_txn") * 24).cast("int"))


def cumulative_features(df: DataFrame) -> DataFrame:
    """Add ``cumulative_txn_count`` (= position) and ``avg_amount_to_date``."""
    return df.withColumns(
        {
            "cumulative_txn_count": F.col("seq").cast("bigint"),
            "avg_amount_to_date": F.col("cumulative_amount") / F.col("seq"),
        }
    )


def velocity_features(df: DataFrame) -> DataFrame:
    """Add velocities, their ratio and the three frequency flags.

    ``v7 = txn_count_7d / 7`` and ``v30 = txn_count_30d / 30``; frames count
    rows, so these depend only on the payment's position.
    """
    v7 = F.col("txn_count_7d") / F.lit(7.0)
    v30 = F.col("txn_count_30d") / F.lit(30.0)
    return df.withColumns(
        {
            "txn_velocity_7d": v7,
            "txn_velocity_30d": v30,
            "txn_freq_ratio": v7 / (v30 + F.lit(EPS)),
            "freq_anomaly": _flag(v7 > F.lit(1.5) * v30),
            "high_freq_flag_7d": _flag(v7 > F.lit(2.0) * v30),
            "extreme_freq_anomaly": _flag(v7 > F.lit(3.0) * v30),
        }
    )


def amount_deviation(df: DataFrame) -> DataFrame:
    """Add distances of amount from the 7- and 30-row means and their ratio."""
    dev7 = F.abs(F.col("amount") - F.col("amt_mean_7d"))
    return df.withColumns(
        {
            "amt_deviation_7d": dev7,
            "amt_deviation_30d": F.abs(F.col("amount") - F.col("amt_mean_30d")),
            "amt_diff_ratio": dev7 / (F.col("amt_mean_7d") + F.lit(EPS)),
        }
    )


def amount_dispersion(df: DataFrame) -> DataFrame:
    """Add range, coefficient of variation and consistency of the last 7 amounts."""
    return df.withColumns(
        {
            "amt_range_7d": F.col("amt_max_7d") - F.col("amt_min_7d"),
            "amt_cv_7d": F.col("amt_std_7d") / (F.col("amt_mean_7d") + F.lit(EPS)),
            "amount_consistency": F.lit(1.0) / (F.col("amt_std_7d") + F.lit(1.0)),
        }
    )


def amount_shape(df: DataFrame) -> DataFrame:
    """Add ``amount_log`` = ln(1 + amount) and the round-amount flags."""
    a = F.col("amount")
    return df.withColumns(
        {
            "amount_log": F.when(a > -1, F.log1p(a)),
            "is_round_amount": _flag((a % 1) == 0),
            "is_very_round_amount": _flag((a % 100) == 0),
        }
    )


def amount_spike_flags(df: DataFrame, factors=(2, 3, 5)) -> DataFrame:
    """Add ``amount_spike_{k}x``: amount above k times the 7-row mean (row included)."""
    return df.withColumns(
        {f"amount_spike_{k}x": _flag(F.col("amount") > F.lit(float(k)) * F.col("amt_mean_7d")) for k in factors}
    )


def timing_flags(df: DataFrame) -> DataFrame:
    """Add weekend-timing, very-frequent-day and burst flags."""
    return df.withColumns(
        {
            "unusual_time": _flag(F.col("dow_sin") < F.lit(-0.7)),
            "very_frequent_txns": _flag(F.col("same_day_txn_count") > 5),
            "burst_activity": _flag(F.col("hours_since_last_txn") < 1),
        }
    )


def merchant_behavior(df: DataFrame) -> DataFrame:
    """Add merchant diversity, change rate and the only-visit indicator."""
    return df.withColumns(
        {
            "merchant_diversity": F.col("uniq_merchants_7d") / (F.col("txn_count_7d") + F.lit(EPS)),
            "merchant_change_rate": F.col("uniq_merchants_7d") / (F.col("uniq_merchants_30d") + F.lit(EPS)),
            "new_merchant_indicator": _flag(F.col("merchant_frequency") == 1),
        }
    )


def amount_vs_history(df: DataFrame) -> DataFrame:
    """Add amount against the average to date, and deviation in recent std units."""
    return df.withColumns(
        {
            "amount_vs_historical": F.col("amount") / (F.col("avg_amount_to_date") + F.lit(EPS)),
            "amount_deviation_score": F.abs(F.col("amount") - F.col("amt_mean_7d"))
            / (F.col("amt_std_7d") + F.lit(EPS)),
        }
    )


# ---- table-wide amount statistics ----------------------------------------

def amount_zscore(df: DataFrame, col: str = "amount") -> DataFrame:
    """Add ``amount_zscore``: (amount - mean) / (sample std + eps) over the table."""
    stats = df.agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_sd"))
    z = (F.col(col) - F.col("_m")) / (F.col("_sd") + F.lit(EPS))
    return df.crossJoin(F.broadcast(stats)).withColumn("amount_zscore", z).drop("_m", "_sd")


def amount_quantile_flags(df: DataFrame, col: str = "amount") -> DataFrame:
    """Add flags for amounts strictly above the table's p99, p95 and p90."""
    cut = scalar_quantiles(df, col, [0.99, 0.95, 0.90], prefix="_p")
    a = F.col(col)
    return (
        df.crossJoin(F.broadcast(cut))
        .withColumns(
            {
                "is_very_high_amount": _flag(a > F.col("_p0")),
                "is_high_amount": _flag(a > F.col("_p1")),
                "is_medium_high_amount": _flag(a > F.col("_p2")),
            }
        )
        .drop("_p0", "_p1", "_p2")
    )


def amount_percentile(df: DataFrame, col: str = "amount") -> DataFrame:
    """Add ``amount_percentile``, the table-wide average rank divided by n."""
    return average_rank_percentile(df, col, "amount_percentile")
