"""Monitoring and evaluating the deployed model's logged scores.

The deployed version's component scores are normalized by its training
bounds, blended, banded into risk levels and compared with its threshold;
the evaluation jobs join them to the payments' labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import evaluation as ev
from paysift.operators import scoring as sc
from paysift.plans.inputs import deployed_scores, evaluation_rows, raw_payments
from paysift.plans.duckdb_sql import EVALUATION_CTE, RAW_ONCE, SCORES_CTE, strip
from pyspark.sql import types as T

from paysift.functions.calendar import display_time, step_datetime
from paysift.functions.text import parse_decimal, strip_quotes, whole_from_double
from paysift.operators.cleaning import one_line_per_id
from paysift.session import fresh_path
from paysift.sources.tables import read_csv, write_csv

CUSTOMER_FILTER = "c1999"
LEVEL_FILTER = "High"


def normalize_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both component scores min-max normalized by the model's training bounds."""
    return deployed_scores(spark, base_dir).select("txn_id", "ae_norm", "if_norm")


def blend_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blended risk score of each scored payment."""
    return deployed_scores(spark, base_dir).select("txn_id", "risk_score")


def flag_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments scoring strictly above the model threshold."""
    return deployed_scores(spark, base_dir).select("txn_id", "risk_score", "is_anomaly")


def risk_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each score banded into High, Medium, Medium-Low or Low."""
    return deployed_scores(spark, base_dir).select("txn_id", "risk_score", "risk_level")


def recommended_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analyst action for each payment's risk level."""
    return sc.recommended_action(deployed_scores(spark, base_dir)).select("txn_id", "risk_level", "action")


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max and mean of raw, normalized and blended scores."""
    return sc.score_summary(deployed_scores(spark, base_dir))


def scored_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows scored and flagged, rows without a score, lowest and highest score."""
    return sc.scored_batch_summary(deployed_scores(spark, base_dir))


def risk_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows and rows per risk level."""
    return sc.risk_level_counts(deployed_scores(spark, base_dir))


def filter_scored(
    spark: SparkSession, base_dir: str, customer: str = CUSTOMER_FILTER, level: str = LEVEL_FILTER
) -> DataFrame:
    """Scored payments of customers matching a substring, at one risk level."""
    customers = one_line_per_id(
        raw_payments(spark, base_dir).select("txn_id", strip_quotes("customer").alias("customer"))
    )
    scored = deployed_scores(spark, base_dir).join(customers, "txn_id", "left")
    return sc.filter_scored(scored, customer, level).select("txn_id", "customer", "risk_score", "risk_level")


def latest_scored(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most recently scored payments, newest first."""
    return sc.latest_scored(deployed_scores(spark, base_dir), k).select(
        "rank", "txn_id", "scored_at", "risk_score", "risk_level"
    )


def percentile_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-free threshold: the 85th percentile of blended scores."""
    s = deployed_scores(spark, base_dir).filter(F.col("ae_error").isNotNull() & F.col("if_score").isNotNull())
    return ev.percentile_threshold(s, q=0.85)


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct blended score."""
    return ev.precision_recall_curve(evaluation_rows(spark, base_dir))


def select_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-F1 threshold meeting the first reachable recall floor."""
    return ev.select_threshold(evaluation_rows(spark, base_dir))


def prediction_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled payment: score, prediction, label and agreement."""
    return ev.prediction_results(evaluation_rows(spark, base_dir))


def prediction_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted positive counts and rates."""
    return ev.prediction_rates(evaluation_rows(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """TN, FP, FN and TP at the model threshold."""
    return ev.confusion_matrix(evaluation_rows(spark, base_dir))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1, specificity and accuracy at the model threshold."""
    return ev.binary_metrics(ev.confusion_matrix(evaluation_rows(spark, base_dir)))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class metrics with accuracy and macro and weighted averages."""
    return ev.classification_report(ev.confusion_matrix(evaluation_rows(spark, base_dir)))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the blended score against labels."""
    return ev.roc_auc(evaluation_rows(spark, base_dir))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of the blended score per label."""
    return ev.score_distribution(evaluation_rows(spark, base_dir))


def threshold_exceedance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each label's payments scoring above the threshold."""
    return ev.threshold_exceedance(evaluation_rows(spark, base_dir))


# ---- DuckDB statements of what the jobs above return ----------------------

NORMALIZE_SCORES_SQL = SCORES_CTE + "SELECT txn_id, ae_norm, if_norm FROM SL"
BLEND_SCORES_SQL = SCORES_CTE + "SELECT txn_id, risk_score FROM SL"
FLAG_ANOMALIES_SQL = SCORES_CTE + "SELECT txn_id, risk_score, risk_score > t AS is_anomaly FROM SL"
RISK_LEVEL_SQL = SCORES_CTE + "SELECT txn_id, risk_score, risk_level FROM SL"
RECOMMENDED_ACTION_SQL = SCORES_CTE + """SELECT txn_id, risk_level,
  CASE WHEN risk_level = 'High' THEN 'Investigate' WHEN risk_level = 'Low' THEN 'Approve' ELSE 'Review' END AS action
FROM SL"""
SCORE_SUMMARY_SQL = SCORES_CTE + """SELECT 'ae_error' AS score, count(ae_error) AS n, min(ae_error) AS min,
  max(ae_error) AS max, avg(ae_error) AS mean FROM SL
UNION ALL SELECT 'if_score', count(if_score), min(if_score), max(if_score), avg(if_score) FROM SL
UNION ALL SELECT 'ae_norm', count(ae_norm), min(ae_norm), max(ae_norm), avg(ae_norm) FROM SL
UNION ALL SELECT 'if_norm', count(if_norm), min(if_norm), max(if_norm), avg(if_norm) FROM SL
UNION ALL SELECT 'risk_score', count(risk_score), min(risk_score), max(risk_score), avg(risk_score) FROM SL"""
SCORED_BATCH_SUMMARY_SQL = SCORES_CTE + """SELECT count(*) AS rows, count(*) FILTER (WHERE risk_score > t) AS flagged,
  count(*) FILTER (WHERE risk_score IS NULL) AS unscored, min(risk_score) AS min_score, max(risk_score) AS max_score
FROM SL"""
RISK_LEVEL_COUNTS_SQL = SCORES_CTE + """SELECT count(*) AS total,
  count(*) FILTER (WHERE risk_level = 'High') AS high, count(*) FILTER (WHERE risk_level = 'Medium') AS medium,
  count(*) FILTER (WHERE risk_level = 'Medium-Low') AS medium_low, count(*) FILTER (WHERE risk_level = 'Low') AS low,
  count(*) FILTER (WHERE risk_level IS NULL) AS unscored FROM SL"""
FILTER_SCORED_SQL = SCORES_CTE + f""", {RAW_ONCE},
CU AS (SELECT txn_id, {strip('customer')} AS customer FROM raw_once)
SELECT SL.txn_id, CU.customer, SL.risk_score, SL.risk_level FROM SL LEFT JOIN CU USING (txn_id)
WHERE contains(lower(CU.customer), '{CUSTOMER_FILTER}') AND SL.risk_level = '{LEVEL_FILTER}'"""
LATEST_SCORED_SQL = SCORES_CTE + """SELECT CAST(row_number() OVER (ORDER BY scored_at DESC, txn_id DESC) AS INTEGER) AS rank,
  txn_id, scored_at, risk_score, risk_level FROM SL ORDER BY scored_at DESC, txn_id DESC LIMIT 100"""
PERCENTILE_THRESHOLD_SQL = SCORES_CTE + """SELECT quantile_cont(risk_score, 0.85) AS threshold FROM SL
WHERE ae_error IS NOT NULL AND if_score IS NOT NULL"""
_CURVE = EVALUATION_CTE + """, D AS (
  SELECT risk_score AS threshold, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM EV GROUP BY risk_score),
CUR AS (
  SELECT threshold,
    CAST(sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tp,
    CAST(sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fp,
    (SELECT count(*) FROM EV WHERE y = 1) AS p FROM D),
PRC AS (
  SELECT threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp / p END AS recall FROM CUR)
"""
PRECISION_RECALL_CURVE_SQL = _CURVE + """SELECT *, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM PRC"""
SELECT_THRESHOLD_SQL = _CURVE + """, C2 AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM PRC),
FL AS (SELECT CAST(CASE WHEN max(recall) >= 0.8 THEN 0.8 WHEN max(recall) >= 0.75 THEN 0.75
                   WHEN max(recall) >= 0.6 THEN 0.6 END AS DOUBLE) AS recall_floor FROM C2),
BEST AS (SELECT threshold, recall_floor, precision, recall, f1 FROM C2, FL WHERE recall >= recall_floor
         ORDER BY f1 DESC, threshold ASC LIMIT 1)
SELECT * FROM BEST
UNION ALL
SELECT (SELECT quantile_cont(risk_score, 0.9) FROM EV), NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM BEST)"""
PREDICTION_RESULTS_SQL = EVALUATION_CTE + """SELECT txn_id, risk_score, CAST(risk_score > t AS INTEGER) AS is_anomaly,
  y AS actual_fraud, CAST(CAST(risk_score > t AS INTEGER) = y AS INTEGER) AS correct_prediction FROM EV"""
PREDICTION_RATES_SQL = EVALUATION_CTE + """SELECT count(*) AS total, count(*) FILTER (WHERE y = 1) AS actual_fraud,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE y = 1)) / count(*) END AS actual_rate,
  count(*) FILTER (WHERE risk_score > t) AS predicted,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE risk_score > t)) / count(*) END AS predicted_rate FROM EV"""
_CONF = EVALUATION_CTE + """, CM AS (SELECT
  count(*) FILTER (WHERE NOT risk_score > t AND y = 0) AS tn, count(*) FILTER (WHERE risk_score > t AND y = 0) AS fp,
  count(*) FILTER (WHERE NOT risk_score > t AND y = 1) AS fn, count(*) FILTER (WHERE risk_score > t AND y = 1) AS tp
  FROM EV)
"""
CONFUSION_MATRIX_SQL = _CONF + "SELECT tn, fp, fn, tp FROM CM"
BINARY_METRICS_SQL = _CONF + """, M AS (SELECT
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS specificity,
  CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0.0 END AS accuracy FROM CM)
SELECT precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
  AS f1, specificity, accuracy FROM M"""
CLASSIFICATION_REPORT_SQL = _CONF + """, M AS (SELECT *,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS np, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS nr,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS fp_, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS fr,
  tn + fp AS ns, tp + fn AS fs, tn + fp + fn + tp AS total FROM CM),
M2 AS (SELECT *, CASE WHEN np + nr > 0 THEN 2 * np * nr / (np + nr) ELSE 0.0 END AS nf,
  CASE WHEN fp_ + fr > 0 THEN 2 * fp_ * fr / (fp_ + fr) ELSE 0.0 END AS ff,
  CASE WHEN total > 0 THEN (tp + tn) / total ELSE 0.0 END AS acc FROM M)
SELECT 'Normal' AS label, np AS precision, nr AS recall, nf AS f1, ns AS support FROM M2
UNION ALL SELECT 'Fraud', fp_, fr, ff, fs FROM M2
UNION ALL SELECT 'accuracy', NULL, NULL, acc, total FROM M2
UNION ALL SELECT 'macro avg', (np + fp_) / 2, (nr + fr) / 2, (nf + ff) / 2, total FROM M2
UNION ALL SELECT 'weighted avg', CASE WHEN total > 0 THEN (np * ns + fp_ * fs) / total ELSE 0.0 END,
  CASE WHEN total > 0 THEN (nr * ns + fr * fs) / total ELSE 0.0 END,
  CASE WHEN total > 0 THEN (nf * ns + ff * fs) / total ELSE 0.0 END, total FROM M2"""
ROC_AUC_SQL = EVALUATION_CTE + """, D AS (SELECT risk_score, count(*) FILTER (WHERE y = 1) AS pos,
  count(*) FILTER (WHERE y = 0) AS neg FROM EV GROUP BY risk_score),
R AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY risk_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
  AS neg_below FROM D),
T AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (neg_below + neg / 2.0)) AS ordered FROM R)
SELECT CASE WHEN p > 0 AND n > 0 THEN ordered / (p * n) END AS auc, CAST(coalesce(p, 0) AS BIGINT) AS n_pos,
  CAST(coalesce(n, 0) AS BIGINT) AS n_neg FROM T"""
SCORE_DISTRIBUTION_SQL = EVALUATION_CTE + """SELECT y AS label, count(*) AS n, avg(risk_score) AS mean,
  stddev_pop(risk_score) AS std FROM EV GROUP BY y"""
THRESHOLD_EXCEEDANCE_SQL = EVALUATION_CTE + """SELECT y AS label, count(*) AS n,
  avg(CASE WHEN risk_score > t THEN 1.0 ELSE 0.0 END) AS share_above FROM EV GROUP BY y"""


def export_scored_csv(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Export scored payments for analysts as CSV and return the exported rows.

    Columns: Time (the payment day as text), Customer ID, Amount, Merchant,
    Category, Risk Score (3 decimals), Risk Level, Is Anomaly. Payments come
    from the raw lines (quotes stripped, numbers parsed), scores from the
    deployed model.
    """
    payments = one_line_per_id(raw_payments(spark, base_dir).select(
        "txn_id",
        whole_from_double(parse_decimal(strip_quotes("step"))).alias("step"),
        strip_quotes("customer").alias("customer"),
        parse_decimal(strip_quotes("amount")).alias("amount"),
        strip_quotes("merchant").alias("merchant"),
        strip_quotes("category").alias("category"),
    ))
    scored = deployed_scores(spark, base_dir).join(payments, "txn_id", "left")  # also scores of unknown payments
    rows = scored.select(
        display_time(step_datetime("step")).alias("Time"),
        F.col("customer").alias("Customer ID"),
        F.col("amount").alias("Amount"),
        F.col("merchant").alias("Merchant"),
        F.col("category").alias("Category"),
        F.when(F.col("risk_score").isNotNull(), F.format_string("%.3f", "risk_score")).alias("Risk Score"),
        F.col("risk_level").alias("Risk Level"),
        F.when(F.col("is_anomaly"), "Yes").when(~F.col("is_anomaly"), "No").alias("Is Anomaly"),
    )
    path = out_path or fresh_path(spark, "scored_export")
    write_csv(rows, path)
    schema = T.StructType([T.StructField(c, T.DoubleType() if c == "Amount" else T.StringType()) for c in rows.columns])
    return read_csv(spark, path, schema, multi_line=True)
