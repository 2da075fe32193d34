"""Per-payment history features, one job per feature group.

Each job starts from the history table H (one parsed row per payment with a
customer, day and amount) and returns one row per ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.text import strip_quotes
from paysift.operators import features as feat
from paysift.operators.cleaning import one_line_per_id
from paysift.operators.encoding import (
    cap_categories as _cap,
    fit_robust_scaler as _fit_scaler,
    fit_target_encoder as _fit_encoder,
    pseudo_target as _pseudo,
    robust_scale as _scale,
    target_encode as _encode,
    target_prior,
)
from paysift.operators.timeline import customer_merchant_totals as _merchant_totals
from paysift.operators.timeline import as_of_features, velocity_outlier
from paysift.plans.inputs import framed, history, raw_payments, sequenced
from paysift.plans.duckdb_sql import FRAMES_CTE, HISTORY_CTE, RAW_ONCE, strip


def customer_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each customer's payments in (day, id) order, from 1."""
    return sequenced(spark, base_dir).select("txn_id", "customer", "step", F.col("seq").cast("bigint").alias("seq"))


def rolling_stats_short(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean, sample std, max and min over the customer's last 7 payments."""
    return framed(spark, base_dir).select(
        "txn_id", "txn_count_7d", "amt_sum_7d", "amt_mean_7d", "amt_std_7d", "amt_max_7d", "amt_min_7d"
    )


def rolling_stats_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean and sample std over the customer's last 30 payments."""
    return framed(spark, base_dir).select("txn_id", "txn_count_30d", "amt_sum_30d", "amt_mean_30d", "amt_std_30d")


def amount_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each amount from the recent 7- and 30-payment means."""
    return feat.amount_deviation(framed(spark, base_dir)).select(
        "txn_id", "amt_deviation_7d", "amt_deviation_30d", "amt_diff_ratio"
    )


def amount_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range, coefficient of variation and consistency of the last 7 amounts."""
    return feat.amount_dispersion(framed(spark, base_dir)).select(
        "txn_id", "amt_range_7d", "amt_cv_7d", "amount_consistency"
    )


def amount_spike_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts above 2, 3 and 5 times the recent 7-payment mean."""
    return feat.amount_spike_flags(framed(spark, base_dir)).select(
        "txn_id", "amount_spike_2x", "amount_spike_3x", "amount_spike_5x"
    )


def recent_amount_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments more than three times their customer's recent average."""
    f = framed(spark, base_dir)
    return f.filter(F.col("amount") > F.lit(3.0) * F.col("amt_mean_7d")).select(
        "txn_id", "customer", "step", "amount", "amt_mean_7d"
    )


def amount_vs_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount against the average to date, and against the recent spread."""
    return feat.amount_vs_history(framed(spark, base_dir)).select(
        "txn_id", "amount_vs_historical", "amount_deviation_score"
    )


def rolling_distinct_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct merchants among the customer's last 7 and last 30 payments."""
    return framed(spark, base_dir).select("txn_id", "uniq_merchants_7d", "uniq_merchants_30d")


def rolling_amount_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope of amount over the last 7 payments."""
    return framed(spark, base_dir).select("txn_id", "amount_trend_7d")


def rolling_location_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct merchant locations per payment over the last 7 payments."""
    return framed(spark, base_dir).select("txn_id", "location_change_7d")


def time_since_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and hours since the customer's previous payment."""
    return sequenced(spark, base_dir).select("txn_id", "days_since_last_txn", "hours_since_last_txn")


def cumulative_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running payment count, running total and average amount to date."""
    return sequenced(spark, base_dir).select(
        "txn_id", "cumulative_txn_count", "cumulative_amount", "avg_amount_to_date"
    )


def same_day_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and amount of the customer's whole day."""
    return sequenced(spark, base_dir).select(
        "txn_id", F.col("same_day_txn_count").cast("bigint").alias("same_day_txn_count"), "same_day_total_amount"
    )


def customer_merchant_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer's all-time spend and payment count at each payment's merchant."""
    return _merchant_totals(history(spark, base_dir)).select("txn_id", "merchant_risk_score", "merchant_frequency")


def customer_velocity_outlier(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-payment velocity above the customer's own 95th percentile of it."""
    return velocity_outlier(sequenced(spark, base_dir)).select("txn_id", "txn_velocity_30d", "high_freq_flag_30d")


def as_of_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """History features that see no later payment, for models that score payments as they arrive."""
    return as_of_features(sequenced(spark, base_dir)).select(
        "txn_id", "same_day_txn_count", "same_day_total_amount", "merchant_frequency", "merchant_risk_score", "high_freq_flag_30d"
    )


def velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """7- and 30-payment velocities, their ratio and the frequency flags."""
    s = sequenced(spark, base_dir).withColumns(
        {
            "txn_count_7d": F.least(F.col("seq"), F.lit(7)),
            "txn_count_30d": F.least(F.col("seq"), F.lit(30)),
        }
    )
    return feat.velocity_features(s).select(
        "txn_id",
        "txn_velocity_7d",
        "txn_velocity_30d",
        "txn_freq_ratio",
        "freq_anomaly",
        "high_freq_flag_7d",
        "extreme_freq_anomaly",
    )


def timing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend-timing, very-frequent-day and burst flags."""
    s = feat.cyclical_features(feat.calendar_features(sequenced(spark, base_dir)))
    return feat.timing_flags(s).select("txn_id", "unusual_time", "very_frequent_txns", "burst_activity")


def merchant_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant diversity, change rate and only-visit indicator."""
    f = _merchant_totals(framed(spark, base_dir))
    return feat.merchant_behavior(f).select(
        "txn_id", "merchant_diversity", "merchant_change_rate", "new_merchant_indicator"
    )


def amount_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-wide z-score of each amount."""
    return feat.amount_zscore(history(spark, base_dir)).select("txn_id", "amount_zscore")


def amount_quantile_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts above the table's 99th, 95th and 90th percentiles."""
    return feat.amount_quantile_flags(history(spark, base_dir)).select(
        "txn_id", "is_very_high_amount", "is_high_amount", "is_medium_high_amount"
    )


def amount_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-wide average-rank percentile of each amount."""
    return feat.amount_percentile(history(spark, base_dir)).select("txn_id", "amount_percentile")


def pseudo_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-free target: amount or recent count above its 95th percentile."""
    s = sequenced(spark, base_dir).withColumn("txn_count_7d", F.least(F.col("seq"), F.lit(7)))
    return _pseudo(s).select("txn_id", "pseudo_target")


def contamination_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected outlier share for the forest: 1.5 x fraud rate, within [0.01, 0.1]."""
    h = history(spark, base_dir)
    agg = h.agg(F.count("label").alias("labelled_rows"), F.avg(F.col("label").cast("double")).alias("fraud_rate"))
    contamination = F.when(F.col("labelled_rows") == 0, F.lit(0.05)).otherwise(
        F.least(F.lit(0.1), F.greatest(F.lit(0.01), F.lit(1.5) * F.col("fraud_rate")))
    )
    return agg.select("labelled_rows", "fraud_rate", contamination.alias("contamination"))


def cap_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants beyond the 300 most frequent become Other (above 500 distinct)."""
    raw = one_line_per_id(raw_payments(spark, base_dir).select("txn_id", strip_quotes("merchant").alias("merchant")))
    return _cap(raw, "merchant", out_col="merchant_capped").select("txn_id", "merchant_capped")


def fit_target_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed fraud-rate encodings of every merchant and category value."""
    return _fit_encoder(history(spark, base_dir), ["merchant", "category"], "label")


def target_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's merchant and category replaced by their fraud-rate encodings."""
    h = history(spark, base_dir)
    enc = _fit_encoder(h, ["merchant", "category"], "label")
    return _encode(h, enc, target_prior(h, "label"), ["merchant", "category"]).select(
        "txn_id", "merchant_te", "category_te"
    )


def fit_robust_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and interquartile range of amount and step."""
    return _fit_scaler(history(spark, base_dir), ["amount", "step"])


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and step scaled by the fitted median and interquartile range."""
    h = history(spark, base_dir)
    scaler = _fit_scaler(h, ["amount", "step"])
    return _scale(h, scaler, ["amount", "step"]).select("txn_id", "amount_scaled", "step_scaled")


# ---- DuckDB statements of what the jobs above return ----------------------

CUSTOMER_TIMELINE_SQL = FRAMES_CTE + "SELECT txn_id, customer, step, seq FROM F"

ROLLING_STATS_SHORT_SQL = FRAMES_CTE + """SELECT txn_id, c7 AS txn_count_7d, s7 AS amt_sum_7d, m7 AS amt_mean_7d,
  sd7 AS amt_std_7d, mx7 AS amt_max_7d, mn7 AS amt_min_7d FROM F"""

ROLLING_STATS_LONG_SQL = FRAMES_CTE + """SELECT txn_id, c30 AS txn_count_30d, s30 AS amt_sum_30d,
  m30 AS amt_mean_30d, sd30 AS amt_std_30d FROM F"""

AMOUNT_DEVIATION_SQL = FRAMES_CTE + """SELECT txn_id, abs(amount - m7) AS amt_deviation_7d,
  abs(amount - m30) AS amt_deviation_30d, abs(amount - m7) / (m7 + 1e-8) AS amt_diff_ratio FROM F"""

AMOUNT_DISPERSION_SQL = FRAMES_CTE + """SELECT txn_id, mx7 - mn7 AS amt_range_7d, sd7 / (m7 + 1e-8) AS amt_cv_7d,
  1.0 / (sd7 + 1.0) AS amount_consistency FROM F"""

AMOUNT_SPIKE_FLAGS_SQL = FRAMES_CTE + """SELECT txn_id, CAST(amount > 2 * m7 AS INTEGER) AS amount_spike_2x,
  CAST(amount > 3 * m7 AS INTEGER) AS amount_spike_3x, CAST(amount > 5 * m7 AS INTEGER) AS amount_spike_5x FROM F"""

RECENT_AMOUNT_SPIKES_SQL = FRAMES_CTE + """SELECT txn_id, customer, step, amount, m7 AS amt_mean_7d
  FROM F WHERE amount > 3 * m7"""

AMOUNT_VS_HISTORY_SQL = FRAMES_CTE + """SELECT txn_id, amount / (cum_amount / seq + 1e-8) AS amount_vs_historical,
  abs(amount - m7) / (sd7 + 1e-8) AS amount_deviation_score FROM F"""

ROLLING_DISTINCT_MERCHANTS_SQL = FRAMES_CTE + "SELECT txn_id, u7 AS uniq_merchants_7d, u30 AS uniq_merchants_30d FROM F"

ROLLING_AMOUNT_TREND_SQL = FRAMES_CTE + """, T AS (
  SELECT txn_id, count(*) OVER w7 AS n7,
         regr_slope(amount, CAST(seq AS DOUBLE)) OVER w7 AS slope
  FROM F WINDOW w7 AS (PARTITION BY customer ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT txn_id, CASE WHEN n7 > 1 THEN slope ELSE 0.0 END AS amount_trend_7d FROM T"""

ROLLING_LOCATION_CHANGE_SQL = FRAMES_CTE + "SELECT txn_id, l7 / c7 AS location_change_7d FROM F"

TIME_SINCE_LAST_SQL = HISTORY_CTE + """, G AS (
  SELECT txn_id, coalesce(step - lag(step) OVER (PARTITION BY customer ORDER BY step, txn_id), 0) AS d FROM H)
SELECT txn_id, CAST(d AS INTEGER) AS days_since_last_txn, CAST(24 * d AS INTEGER) AS hours_since_last_txn FROM G"""

CUMULATIVE_FEATURES_SQL = FRAMES_CTE + """SELECT txn_id, seq AS cumulative_txn_count, cum_amount AS cumulative_amount,
  cum_amount / seq AS avg_amount_to_date FROM F"""

SAME_DAY_FEATURES_SQL = HISTORY_CTE + """SELECT txn_id,
  count(*) OVER (PARTITION BY customer, step) AS same_day_txn_count,
  sum(amount) OVER (PARTITION BY customer, step) AS same_day_total_amount FROM H"""

CUSTOMER_MERCHANT_TOTALS_SQL = HISTORY_CTE + """SELECT txn_id,
  CASE WHEN merchant IS NULL OR merchant = '' THEN 0.0 ELSE sum(amount) OVER (PARTITION BY customer, merchant) END
    AS merchant_risk_score,
  CASE WHEN merchant IS NULL OR merchant = '' THEN 0 ELSE count(*) OVER (PARTITION BY customer, merchant) END
    AS merchant_frequency FROM H"""

CUSTOMER_VELOCITY_OUTLIER_SQL = FRAMES_CTE + """, V AS (SELECT customer, txn_id, c30 / 30.0 AS v30 FROM F),
Q AS (SELECT customer, quantile_cont(v30, 0.95) AS q95 FROM V GROUP BY customer)
SELECT txn_id, v30 AS txn_velocity_30d, CAST(v30 > q95 AS INTEGER) AS high_freq_flag_30d FROM V JOIN Q USING (customer)"""

AS_OF_HISTORY_FEATURES_SQL = FRAMES_CTE + """SELECT txn_id, count(*) OVER d AS same_day_txn_count,
  sum(amount) OVER d AS same_day_total_amount, CASE WHEN merchant <> '' THEN count(*) OVER m ELSE 0 END AS merchant_frequency,
  CASE WHEN merchant <> '' THEN sum(amount) OVER m ELSE 0 END AS merchant_risk_score,
  CAST(least(30, seq) / 30.0 > (SELECT quantile_cont(least(30, range) / 30.0, 0.95) FROM range(1, seq + 1)) AS INTEGER)
    AS high_freq_flag_30d FROM F
WINDOW d AS (PARTITION BY customer, step ORDER BY txn_id), m AS (PARTITION BY customer, merchant ORDER BY step, txn_id)"""

VELOCITY_FEATURES_SQL = FRAMES_CTE + """, V AS (SELECT txn_id, c7 / 7.0 AS v7, c30 / 30.0 AS v30 FROM F)
SELECT txn_id, v7 AS txn_velocity_7d, v30 AS txn_velocity_30d, v7 / (v30 + 1e-8) AS txn_freq_ratio,
  CAST(v7 > 1.5 * v30 AS INTEGER) AS freq_anomaly, CAST(v7 > 2 * v30 AS INTEGER) AS high_freq_flag_7d,
  CAST(v7 > 3 * v30 AS INTEGER) AS extreme_freq_anomaly FROM V"""

TIMING_FLAGS_SQL = HISTORY_CTE + """, G AS (
  SELECT txn_id, step, isodow(DATE '2011-01-01' + step) - 1 AS dow,
    count(*) OVER (PARTITION BY customer, step) AS same_day,
    coalesce(step - lag(step) OVER (PARTITION BY customer ORDER BY step, txn_id), 0) AS d FROM H)
SELECT txn_id, CAST(sin(2 * pi() * dow / 7) < -0.7 AS INTEGER) AS unusual_time,
  CAST(same_day > 5 AS INTEGER) AS very_frequent_txns, CAST(24 * d < 1 AS INTEGER) AS burst_activity FROM G"""

MERCHANT_BEHAVIOR_SQL = FRAMES_CTE + """, M AS (
  SELECT txn_id, u7, u30, c7,
    CASE WHEN merchant IS NULL OR merchant = '' THEN 0 ELSE count(*) OVER (PARTITION BY customer, merchant) END AS mf
  FROM F)
SELECT txn_id, u7 / (c7 + 1e-8) AS merchant_diversity, u7 / (u30 + 1e-8) AS merchant_change_rate,
  CAST(mf = 1 AS INTEGER) AS new_merchant_indicator FROM M"""

AMOUNT_ZSCORE_SQL = HISTORY_CTE + """SELECT txn_id, (amount - avg(amount) OVER ()) / (stddev_samp(amount) OVER () + 1e-8)
  AS amount_zscore FROM H"""

AMOUNT_QUANTILE_FLAGS_SQL = HISTORY_CTE + """, Q AS (SELECT quantile_cont(amount, 0.99) AS p99,
  quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.90) AS p90 FROM H)
SELECT txn_id, CAST(amount > p99 AS INTEGER) AS is_very_high_amount, CAST(amount > p95 AS INTEGER) AS is_high_amount,
  CAST(amount > p90 AS INTEGER) AS is_medium_high_amount FROM H, Q"""

AMOUNT_PERCENTILE_SQL = HISTORY_CTE + """SELECT txn_id,
  (rank() OVER (ORDER BY amount) - 1 + (count(*) OVER (PARTITION BY amount) + 1) / 2.0) / count(*) OVER ()
  AS amount_percentile FROM H"""

PSEUDO_TARGET_SQL = FRAMES_CTE + """, Q AS (SELECT quantile_cont(amount, 0.95) AS pa, quantile_cont(c7, 0.95) AS pc FROM F)
SELECT txn_id, CAST(amount > pa OR c7 > pc AS INTEGER) AS pseudo_target FROM F, Q"""

CONTAMINATION_RATE_SQL = HISTORY_CTE + """, L AS (SELECT count(label) AS n, avg(label) AS r FROM H)
SELECT n AS labelled_rows, r AS fraud_rate,
  CASE WHEN n = 0 THEN 0.05 ELSE least(0.1, greatest(0.01, 1.5 * r)) END AS contamination FROM L"""

CAP_CATEGORIES_SQL = f"""WITH {RAW_ONCE}, M AS (SELECT txn_id, {strip('merchant')} AS merchant FROM raw_once),
CNT AS (SELECT merchant, count(*) AS n FROM M WHERE merchant IS NOT NULL GROUP BY merchant),
TOP AS (SELECT merchant FROM CNT ORDER BY n DESC, merchant ASC LIMIT 300),
D AS (SELECT count(*) AS d FROM CNT)
SELECT txn_id, CASE WHEN merchant IS NULL THEN NULL
  WHEN d > 500 AND merchant NOT IN (SELECT merchant FROM TOP) THEN 'Other' ELSE merchant END AS merchant_capped
FROM M, D"""

_ENCODER_CTES = """, L AS (SELECT * FROM H WHERE label IS NOT NULL),
PR AS (SELECT avg(label) AS prior FROM L),
ST AS (
  SELECT 'merchant' AS "column", merchant AS value, count(*) AS n, avg(label) AS m FROM L GROUP BY merchant
  UNION ALL
  SELECT 'category', category, count(*), avg(label) FROM L GROUP BY category),
ENC AS (
  SELECT "column", value, n,
    CASE WHEN n = 1 THEN prior ELSE
      prior * (1 - 1 / (1 + exp(-(n - 20) / 10.0))) + m * (1 / (1 + exp(-(n - 20) / 10.0))) END AS encoding
  FROM ST, PR)
"""

FIT_TARGET_ENCODER_SQL = HISTORY_CTE + _ENCODER_CTES + "SELECT * FROM ENC"

TARGET_ENCODE_SQL = HISTORY_CTE + _ENCODER_CTES + """SELECT H.txn_id,
  coalesce(em.encoding, PR.prior) AS merchant_te, coalesce(ec.encoding, PR.prior) AS category_te
FROM H CROSS JOIN PR
LEFT JOIN ENC em ON em."column" = 'merchant' AND em.value IS NOT DISTINCT FROM H.merchant
LEFT JOIN ENC ec ON ec."column" = 'category' AND ec.value IS NOT DISTINCT FROM H.category"""

FIT_ROBUST_SCALER_SQL = HISTORY_CTE + """SELECT 'amount' AS feature, quantile_cont(amount, 0.5) AS median,
  CASE WHEN quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) = 0 THEN 1.0
       ELSE quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) END AS iqr FROM H
UNION ALL
SELECT 'step', quantile_cont(CAST(step AS DOUBLE), 0.5),
  CASE WHEN quantile_cont(CAST(step AS DOUBLE), 0.75) - quantile_cont(CAST(step AS DOUBLE), 0.25) = 0 THEN 1.0
       ELSE quantile_cont(CAST(step AS DOUBLE), 0.75) - quantile_cont(CAST(step AS DOUBLE), 0.25) END FROM H"""

ROBUST_SCALE_SQL = HISTORY_CTE + """, Q AS (SELECT
  quantile_cont(amount, 0.5) AS am, quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) AS ai,
  quantile_cont(CAST(step AS DOUBLE), 0.5) AS sm,
  quantile_cont(CAST(step AS DOUBLE), 0.75) - quantile_cont(CAST(step AS DOUBLE), 0.25) AS si FROM H)
SELECT txn_id, (amount - am) / CASE WHEN ai = 0 THEN 1.0 ELSE ai END AS amount_scaled,
  (step - sm) / CASE WHEN si = 0 THEN 1.0 ELSE si END AS step_scaled FROM H, Q"""
