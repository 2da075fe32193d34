"""Cleaning the raw export into the payments table, and profiles of that table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import profiling as prof
from paysift.plans.inputs import cleaned
from paysift.plans.duckdb_sql import CLEAN_CTE
from paysift.session import fresh_path
from paysift.sources.tables import CLEAN_PAYMENTS_SCHEMA, write_clean_csv


def clean_raw_payments(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the raw lines, write them as CSV with a header, and return the table.

    The cleaned rows are written once to the session's shared folder (see
    :func:`paysift.plans.inputs.cleaned`), so the CSV write and the returned
    table share one computation.
    """
    table = cleaned(spark, base_dir).select(*CLEAN_PAYMENTS_SCHEMA.fieldNames())
    write_clean_csv(table, out_path or fresh_path(spark, "clean_payments_csv"))
    return table


def profile_clean_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, NULL cells, label balance and amount summary of the cleaned payments."""
    return prof.profile_clean_payments(cleaned(spark, base_dir))


def fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal count, fraud count and fraud rate of the cleaned payments."""
    return prof.fraud_summary(cleaned(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and percentage per label value."""
    return prof.class_balance(cleaned(spark, base_dir))


def amount_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and maximum amount."""
    return prof.amount_summary(cleaned(spark, base_dir))


def amount_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount per label value."""
    return prof.amount_by_label(cleaned(spark, base_dir))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per spend category."""
    return prof.category_counts(cleaned(spark, base_dir))


def fraud_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and fraud rate per spend category."""
    return prof.fraud_rate_by_category(cleaned(spark, base_dir))


def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width amount bins, empty ones kept."""
    return prof.amount_histogram(cleaned(spark, base_dir), bins=30)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent spend categories."""
    return prof.top_categories(cleaned(spark, base_dir), k=5)


def top_fraud_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five spend categories with the highest fraud rate."""
    return prof.top_fraud_categories(cleaned(spark, base_dir), k=5)


# ---- DuckDB statements of what the jobs above return ----------------------

CLEAN_RAW_PAYMENTS_SQL = CLEAN_CTE + "SELECT * FROM C"

PROFILE_CLEAN_PAYMENTS_SQL = CLEAN_CTE + """SELECT count(*) AS rows, 11 AS columns,
  count(*) * 11 - (count(txn_id) + count(step) + count(customer) + count(age) + count(gender) + count(merchant)
   + count(category) + count(amount) + count(fraud) + count(merchant_location) + count(arrived_at)) AS missing_cells,
  count(*) FILTER (WHERE fraud = 1) AS fraud_count,
  count(*) - count(*) FILTER (WHERE fraud = 1) AS normal_count,
  (count(*) FILTER (WHERE fraud = 1)) / count(*) AS fraud_rate,
  avg(amount) AS amount_mean, quantile_cont(amount, 0.5) AS amount_median, max(amount) AS amount_max,
  avg(amount) FILTER (WHERE fraud = 0) AS amount_mean_normal, avg(amount) FILTER (WHERE fraud = 1) AS amount_mean_fraud
FROM C"""

FRAUD_SUMMARY_SQL = CLEAN_CTE + """SELECT count(*) AS total, count(*) - count(*) FILTER (WHERE fraud = 1) AS normal_count,
  count(*) FILTER (WHERE fraud = 1) AS fraud_count,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE fraud = 1)) / count(*) END AS fraud_rate FROM C"""

CLASS_BALANCE_SQL = CLEAN_CTE + """SELECT fraud, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM C) AS pct
FROM C GROUP BY fraud"""

AMOUNT_SUMMARY_SQL = CLEAN_CTE + """SELECT avg(amount) AS amount_mean, quantile_cont(amount, 0.5) AS amount_median,
  max(amount) AS amount_max FROM C"""

AMOUNT_BY_LABEL_SQL = CLEAN_CTE + "SELECT fraud, avg(amount) AS amount_mean FROM C GROUP BY fraud"

CATEGORY_COUNTS_SQL = CLEAN_CTE + "SELECT category, count(*) AS n FROM C GROUP BY category"

FRAUD_RATE_BY_CATEGORY_SQL = CLEAN_CTE + """SELECT category, count(*) AS n,
  avg(CASE WHEN fraud = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate FROM C GROUP BY category"""

AMOUNT_HISTOGRAM_SQL = CLEAN_CTE + """, R0 AS (SELECT min(amount) AS lo0, max(amount) AS hi0 FROM C),
R AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM R0),
W AS (SELECT lo, hi, (hi - lo) / 30 AS w FROM R),
B AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT B.bin, lo + B.bin * w AS lower, lo + (B.bin + 1) * w AS upper,
  (SELECT count(*) FROM C WHERE C.amount >= lo + B.bin * w AND (C.amount < lo + (B.bin + 1) * w OR (B.bin = 29 AND C.amount <= hi))) AS n
FROM B, W"""

TOP_CATEGORIES_SQL = CLEAN_CTE + """SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM (SELECT category, count(*) AS n FROM C WHERE category IS NOT NULL GROUP BY category)
ORDER BY n DESC, category LIMIT 5"""

TOP_FRAUD_CATEGORIES_SQL = CLEAN_CTE + """SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, category) AS INTEGER) AS rank,
  category, fraud_rate, n
FROM (SELECT category, avg(CASE WHEN fraud = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate, count(*) AS n
      FROM C WHERE category IS NOT NULL GROUP BY category)
ORDER BY fraud_rate DESC, category LIMIT 5"""
