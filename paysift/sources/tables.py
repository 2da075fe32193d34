"""Table locations and declared schemas.

Every job reads its inputs through :func:`read_table`, so that the scans keep
Parquet column pruning and filter push-down, and every CSV or JSON reader
declares its schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.session import materialize

# Raw payment lines as a CSV export delivers them: every data column is text.
RAW_PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("fraud", T.StringType()),
        T.StructField("merchant_location", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

RAW_TEXT_COLUMNS = [
    "step",
    "customer",
    "age",
    "gender",
    "merchant",
    "category",
    "amount",
    "fraud",
    "merchant_location",
]

# Cleaned payments: typed, labelled, de-duplicated, medians imputed.
CLEAN_PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("customer", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("fraud", T.IntegerType()),
        T.StructField("merchant_location", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# Messages sent for scoring: one JSON payment object or an array of them.
PAYMENT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Component scores logged by deployed detectors.
MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("ae_error", T.DoubleType()),
        T.StructField("if_score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header.

    Values are quoted when needed, so commas, quotes and line breaks
    survive; white space around values is kept; NULL is an empty unquoted
    field and the empty string is ``""``. Timestamps keep their microseconds.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header under a declared schema (no inference).

    Values that hold line breaks need ``multi_line``. Spark then reads each file in
    one task, so it suits exports in many files, not one huge file.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .csv(path)
    )


def read_payments_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read raw payment lines exported as CSV back into the all-text table."""
    return read_csv(spark, path, RAW_PAYMENTS_SCHEMA, multi_line)


def write_clean_csv(df: DataFrame, path: str) -> str:
    """Write the cleaned payments table as CSV with a header."""
    return write_csv(df.select(*CLEAN_PAYMENTS_SCHEMA.fieldNames()), path)


def read_transactions_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, id_col: str = "txn_id", multi_line: bool = False
) -> DataFrame:
    """Read a payment CSV export with a header; attach arrival ids if it has none.

    Without ``schema`` every column is read as text (the cleaning steps parse
    numbers strictly). When the file has no ``id_col``, each line gets a
    unique increasing id in file order; the result is written once below
    the session's shared folder, so the ids stay fixed for every later read
    and for retried tasks.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    if id_col in df.columns:
        return df
    return materialize(df.select(F.monotonically_increasing_id().alias(id_col), "*"), "transactions_with_ids")
