"""Shared pieces of the DuckDB statements that state what the jobs return.

The jobs' tests run these statements in DuckDB over the same Parquet tables
(registered as views under their table names) and compare the results with
the Spark jobs. They are written for clarity, not for scale.
"""

from __future__ import annotations


def strip(col: str) -> str:
    """DuckDB: remove leading and trailing quote characters."""
    return f"trim({col}, '''\"')"


def decimal(expr: str) -> str:
    """DuckDB: decimal or exponent text to double, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"THEN TRY_CAST(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def whole(expr: str) -> str:
    """DuckDB: whole-number text to INTEGER, else NULL."""
    d = decimal(expr)
    return f"(CASE WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


# One row per txn_id (re-delivered copies are identical lines).
RAW_ONCE = "raw_once AS (SELECT * FROM payments_raw QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1)"

# The history table H: parsed payments with a customer, a day and an amount.
HISTORY_CTE = f"""WITH {RAW_ONCE},
parsed AS (
  SELECT txn_id,
         {strip('customer')} AS customer,
         {whole(strip('step'))} AS step,
         {decimal(strip('amount'))} AS amount,
         {strip('merchant')} AS merchant,
         {strip('merchant_location')} AS merchant_location,
         {strip('category')} AS category,
         {whole(strip('fraud'))} AS fraud_parsed
  FROM raw_once
),
H AS (
  SELECT *, CASE WHEN fraud_parsed IN (0, 1) THEN fraud_parsed END AS label
  FROM parsed
  WHERE customer IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL
)
"""

# Per-payment frames over the customer's (step, txn_id) order.
FRAMES_CTE = HISTORY_CTE + """,
F AS (
  SELECT *,
    row_number() OVER (PARTITION BY customer ORDER BY step, txn_id) AS seq,
    count(*) OVER w7 AS c7, sum(amount) OVER w7 AS s7, avg(amount) OVER w7 AS m7,
    coalesce(stddev_samp(amount) OVER w7, 0) AS sd7, max(amount) OVER w7 AS mx7, min(amount) OVER w7 AS mn7,
    count(*) OVER w30 AS c30, sum(amount) OVER w30 AS s30, avg(amount) OVER w30 AS m30,
    coalesce(stddev_samp(amount) OVER w30, 0) AS sd30,
    count(DISTINCT CASE WHEN merchant <> '' THEN merchant END) OVER w7 AS u7,
    count(DISTINCT CASE WHEN merchant <> '' THEN merchant END) OVER w30 AS u30,
    count(DISTINCT CASE WHEN merchant_location <> '' THEN merchant_location END) OVER w7 AS l7,
    sum(amount) OVER wc AS cum_amount
  FROM H
  WINDOW w AS (PARTITION BY customer ORDER BY step, txn_id),
         w7 AS (PARTITION BY customer ORDER BY step, txn_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY customer ORDER BY step, txn_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         wc AS (PARTITION BY customer ORDER BY step, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

# The cleaned payments table C.
CLEAN_CTE = f"""WITH {RAW_ONCE},
typed AS (
  SELECT txn_id,
         {whole(strip('step'))} AS step,
         {strip('customer')} AS customer,
         {decimal(strip('age'))} AS age,
         {strip('gender')} AS gender,
         {strip('merchant')} AS merchant,
         {strip('category')} AS category,
         {decimal(strip('amount'))} AS amount,
         {whole(strip('fraud'))} AS fraud,
         {strip('merchant_location')} AS merchant_location,
         arrived_at
  FROM raw_once
),
labelled AS (SELECT * FROM typed WHERE fraud IS NOT NULL),
dedup AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (
    PARTITION BY step, customer, age, gender, merchant, category, amount, fraud, merchant_location
    ORDER BY txn_id) = 1
),
med AS (SELECT quantile_cont(age, 0.5) AS age_m, quantile_cont(amount, 0.5) AS amount_m FROM dedup),
C AS (
  SELECT txn_id, step, customer, coalesce(age, age_m) AS age, gender, merchant, category,
         coalesce(amount, amount_m) AS amount, fraud, merchant_location, arrived_at
  FROM dedup, med
)
"""

# The deployed model's scores, blended and banded.
SCORES_CTE = """WITH P AS (
  SELECT normalization_params.ae_min AS ae_min, normalization_params.ae_max AS ae_max,
         normalization_params.if_min AS if_min, normalization_params.if_max AS if_max, threshold AS t
  FROM model_registry WHERE model_version = 'v3'
),
N AS (
  SELECT s.txn_id, s.scored_at, s.ae_error, s.if_score, P.t,
    CASE WHEN s.ae_error IS NOT NULL THEN greatest(0.0,
      CASE WHEN ae_max <> ae_min THEN (s.ae_error - ae_min) / (ae_max - ae_min) ELSE 0.0 END) END AS ae_norm,
    CASE WHEN s.if_score IS NOT NULL THEN greatest(0.0, 1.0 -
      CASE WHEN if_max <> if_min THEN (s.if_score - if_min) / (if_max - if_min) ELSE 0.0 END) END AS if_norm
  FROM model_scores s, P WHERE s.model_version = 'v3'
),
S AS (
  SELECT *, CAST(0.4 AS DOUBLE) * ae_norm + CAST(0.6 AS DOUBLE) * if_norm AS risk_score FROM N
),
SL AS (
  SELECT *, CASE WHEN risk_score IS NULL THEN NULL
                 WHEN risk_score > CAST(1.3 AS DOUBLE) * t THEN 'High'
                 WHEN risk_score > t THEN 'Medium'
                 WHEN risk_score > CAST(0.7 AS DOUBLE) * t THEN 'Medium-Low'
                 ELSE 'Low' END AS risk_level
  FROM S
)
"""

# Deployed scores with both components and a 0/1 label.
EVALUATION_CTE = SCORES_CTE + f""",
{RAW_ONCE},
LBL AS (
  SELECT txn_id, y FROM (SELECT txn_id, {whole(strip('fraud'))} AS y FROM raw_once) WHERE y IN (0, 1)
),
EV AS (
  SELECT SL.*, LBL.y FROM SL JOIN LBL USING (txn_id)
  WHERE SL.ae_error IS NOT NULL AND SL.if_score IS NOT NULL
)
"""
