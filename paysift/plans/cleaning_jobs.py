"""Cleaning steps and per-payment calendar and amount shapes, as jobs over raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.text import parse_decimal, parse_whole
from paysift.functions.text import strip_quotes as unquote
from paysift.operators import cleaning as clean
from paysift.operators import features as feat
from paysift.operators.profiling import dataset_profile as _profile
from paysift.plans.inputs import raw_payments
from paysift.plans.duckdb_sql import RAW_ONCE, decimal, strip, whole
from paysift.plans.stream_jobs import PARSE_TRANSACTIONS_JSON_SQL as PAYLOAD_SQL
from paysift.sources.feed import parse_transactions_json as _parse_json
from paysift.sources.tables import RAW_PAYMENTS_SCHEMA, RAW_TEXT_COLUMNS, read_table


def _once(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Raw lines without re-delivered copies: txn_id and the named columns, or all of them."""
    lines = raw_payments(spark, base_dir)
    return clean.one_line_per_id(lines.select("txn_id", *columns) if columns else lines)


def _typed(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return clean.coerce_numeric(clean.strip_quotes_all(_once(spark, base_dir, *columns)))


def strip_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of each raw line without surrounding quotes."""
    return clean.strip_quotes_all(_once(spark, base_dir)).select(*RAW_PAYMENTS_SCHEMA.fieldNames())


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """step, age, amount and fraud parsed as numbers; bad values NULL."""
    return _typed(spark, base_dir, "step", "age", "amount", "fraud")


def drop_unlabeled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines (copies included) whose label parses as a number."""
    lines = raw_payments(spark, base_dir).select("txn_id", parse_whole(unquote("fraud")).alias("fraud"))
    return clean.drop_unlabeled(lines)


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical records with their earliest line and size."""
    return clean.drop_duplicate_rows(_typed(spark, base_dir)).select("txn_id", "n_lines")


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing age and amount filled with the column medians."""
    typed = _typed(spark, base_dir, "age", "amount")
    return clean.impute_median(typed, ("age", "amount"))


def sanitize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """step, age and amount as doubles, anything unusable 0.0."""
    stripped = clean.strip_quotes_all(_once(spark, base_dir, "step", "age", "amount"))
    return clean.sanitize_features(stripped, ["step", "age", "amount"])


def sample_rows(spark: SparkSession, base_dir: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of ``n`` payment ids."""
    ids = raw_payments(spark, base_dir).select("txn_id").distinct()
    return clean.sample_rows(ids, n=n, seed=seed).select("txn_id")


def parse_transactions_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed payload exploded into one row per payment object."""
    feed = read_table(spark, base_dir, "payment_feed")
    return _parse_json(feed, "payload", keep=["msg_id"])


def _stepped(spark: SparkSession, base_dir: str) -> DataFrame:
    return _once(spark, base_dir, "step").select("txn_id", parse_whole(unquote("step")).alias("step"))


def step_to_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's day as a timestamp and display text."""
    return feat.step_to_datetime(_stepped(spark, base_dir)).select("txn_id", "datetime", "time")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day of year, month, quarter, weekday and weekend flag of each payment."""
    s = _stepped(spark, base_dir).filter(F.col("step").isNotNull())
    return feat.calendar_features(s).select("txn_id", "day_of_year", "month", "quarter", "day_of_week", "is_weekend")


def cyclical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sine and cosine of day of year, month and weekday."""
    s = _stepped(spark, base_dir).filter(F.col("step").isNotNull())
    return feat.cyclical_features(feat.calendar_features(s)).select(
        "txn_id", "day_of_year_sin", "day_of_year_cos", "month_sin", "month_cos", "dow_sin", "dow_cos"
    )


def amount_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log amount and round-amount flags."""
    a = _once(spark, base_dir, "amount").select("txn_id", parse_decimal(unquote("amount")).alias("amount"))
    return feat.amount_shape(a.filter(F.col("amount").isNotNull())).select(
        "txn_id", "amount_log", "is_round_amount", "is_very_round_amount"
    )


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and NULL cells of the raw lines."""
    return _profile(raw_payments(spark, base_dir))


# ---- DuckDB statements of what the jobs above return ----------------------

_TYPED = f"""WITH {RAW_ONCE},
T AS (SELECT txn_id, {whole(strip('step'))} AS step, {decimal(strip('age'))} AS age,
  {decimal(strip('amount'))} AS amount, {whole(strip('fraud'))} AS fraud FROM raw_once)
"""

STRIP_QUOTES_SQL = f"WITH {RAW_ONCE} SELECT txn_id, " + ", ".join(
    f"{strip(c)} AS {c}" for c in RAW_TEXT_COLUMNS
) + ", arrived_at FROM raw_once"

COERCE_NUMERIC_SQL = _TYPED + "SELECT * FROM T"

DROP_UNLABELED_SQL = f"""SELECT txn_id, fraud FROM (SELECT txn_id, {whole(strip('fraud'))} AS fraud FROM payments_raw)
WHERE fraud IS NOT NULL"""

DROP_DUPLICATE_ROWS_SQL = f"""WITH {RAW_ONCE},
T AS (SELECT txn_id, {whole(strip('step'))} AS step, {strip('customer')} AS customer,
  {decimal(strip('age'))} AS age, {strip('gender')} AS gender, {strip('merchant')} AS merchant,
  {strip('category')} AS category, {decimal(strip('amount'))} AS amount, {whole(strip('fraud'))} AS fraud,
  {strip('merchant_location')} AS merchant_location FROM raw_once)
SELECT min(txn_id) AS txn_id, count(*) AS n_lines FROM T
GROUP BY step, customer, age, gender, merchant, category, amount, fraud, merchant_location"""

IMPUTE_MEDIAN_SQL = _TYPED + """, M AS (SELECT quantile_cont(age, 0.5) AS am, quantile_cont(amount, 0.5) AS mm FROM T)
SELECT txn_id, coalesce(age, am) AS age, coalesce(amount, mm) AS amount FROM T, M"""


def _sane(c: str) -> str:
    d = decimal(strip(c))
    return f"coalesce(CASE WHEN isfinite({d}) THEN {d} END, 0.0) AS {c}"


SANITIZE_FEATURES_SQL = f"WITH {RAW_ONCE} SELECT txn_id, {_sane('step')}, {_sane('age')}, {_sane('amount')} FROM raw_once"

_STEPPED = f"""WITH {RAW_ONCE},
T AS (SELECT txn_id, {whole(strip('step'))} AS step FROM raw_once),
D AS (SELECT txn_id, step, DATE '2011-01-01' + step AS d FROM T WHERE step IS NOT NULL)
"""

STEP_TO_DATETIME_SQL = f"""WITH {RAW_ONCE},
T AS (SELECT txn_id, {whole(strip('step'))} AS step FROM raw_once)
SELECT txn_id, CAST(TIMESTAMP '2011-01-01 00:00:00' + step * INTERVAL 1 DAY AS TIMESTAMP) AS datetime,
  strftime(TIMESTAMP '2011-01-01 00:00:00' + step * INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS time FROM T"""

CALENDAR_FEATURES_SQL = _STEPPED + """SELECT txn_id, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(isodow(d) >= 6 AS INTEGER) AS is_weekend FROM D"""

CYCLICAL_FEATURES_SQL = _STEPPED + """SELECT txn_id,
  sin(2 * pi() * dayofyear(d) / 365) AS day_of_year_sin, cos(2 * pi() * dayofyear(d) / 365) AS day_of_year_cos,
  sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
  sin(2 * pi() * (isodow(d) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(d) - 1) / 7) AS dow_cos FROM D"""

AMOUNT_SHAPE_SQL = f"""WITH {RAW_ONCE},
T AS (SELECT txn_id, {decimal(strip('amount'))} AS amount FROM raw_once)
SELECT txn_id, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
  CAST(amount % 1 = 0 AS INTEGER) AS is_round_amount, CAST(amount % 100 = 0 AS INTEGER) AS is_very_round_amount
FROM T WHERE amount IS NOT NULL"""

PARSE_TRANSACTIONS_JSON_SQL = PAYLOAD_SQL

DATASET_PROFILE_SQL = """SELECT count(*) AS rows, 11 AS columns,
  count(*) * 11 - (count(txn_id) + count(step) + count(customer) + count(age) + count(gender) + count(merchant)
   + count(category) + count(amount) + count(fraud) + count(merchant_location) + count(arrived_at)) AS missing_cells
FROM payments_raw"""
