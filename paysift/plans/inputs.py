"""The shared starting points of the jobs: raw lines, history, cleaned and scored rows."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.cleaning import clean_transactions
from paysift.session import shared_dir
from paysift.operators.evaluation import labelled_scores, payment_labels
from paysift.operators.features import cumulative_features, time_since_last
from paysift.operators.profiles import Profiles, customer_profiles
from paysift.operators.scoring import blended, model_params
from paysift.operators.timeline import customer_sequence, payment_history, rolling_frames
from paysift.sources.tables import read_table, table_path
from paysift.streaming.sources import path_exists

DEPLOYED_VERSION = "v3"
#: Stored bytes of payment lines that one task parses, some 200,000 lines. They take many times that in memory.
PART_BYTES = 4 << 20


def input_fingerprint(spark: SparkSession, base_dir: str, names) -> list:
    """Path, size and modification time of every file of the named tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    return sorted(out)


def cache_key(spark: SparkSession, base_dir: str, names, extra=None) -> str:
    """A key that changes when any file of the named input tables changes."""
    blob = json.dumps([base_dir, input_fingerprint(spark, base_dir, names), extra], sort_keys=True)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


def derived_table(spark: SparkSession, base_dir: str, name: str, inputs, build, extra=None) -> DataFrame:
    """A table derived from input tables, built once per input and kept below the shared folder.

    The parsed history, the cleaned payments and the labelled scores are
    each read by many jobs; like a curated layer of a lakehouse they are
    written once in each Spark application (the key includes the input files'
    sizes and modification times, so changed inputs are rebuilt) and every later
    job scans them. Other applications build their own, so none reads rows of an
    older release or overwrites a table in use.
    """
    key = cache_key(spark, base_dir, inputs, [extra, spark.sparkContext.applicationId])
    root = f"{shared_dir(spark).rstrip('/')}/derived/{name}-{key}"
    if not path_exists(spark, f"{root}/_SUCCESS"):
        build().write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def raw_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw payment lines, re-delivered copies included."""
    return read_table(spark, base_dir, "payments_raw")


def history_parts(spark: SparkSession, base_dir: str) -> int | None:
    """How many parts the payment lines need so that none outgrows a task; None if the session's number will do."""
    stored = sum(size for _, size, _ in input_fingerprint(spark, base_dir, ["payments_raw"]))
    parts = -(-stored // PART_BYTES)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table H: one parsed row per ``txn_id`` with a customer, step and amount.

    Built once per input (:func:`derived_table`): every history job reads it
    several times (rows, per-slot totals, merchant totals, table-wide
    statistics), and scanning parsed, column-pruned Parquet is cheaper than
    parsing the raw text again for each read or each job.
    """
    return derived_table(
        spark, base_dir, "history", ["payments_raw"],
        lambda: payment_history(raw_payments(spark, base_dir), parts=history_parts(spark, base_dir)),
    )


def profiles(spark: SparkSession, base_dir: str) -> Profiles:
    """The profiles of all customers of H, built once per input (:func:`derived_table`)."""
    fresh = customer_profiles(history(spark, base_dir))
    return fresh.map(lambda name, table: derived_table(spark, base_dir, f"profile_{name}", ["payments_raw"], lambda: table))


def sequenced(spark: SparkSession, base_dir: str) -> DataFrame:
    """H with positions, running totals, gaps and same-day totals."""
    return time_since_last(cumulative_features(customer_sequence(history(spark, base_dir))))


def framed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequenced H with the 7-row and 30-row frame statistics."""
    return rolling_frames(sequenced(spark, base_dir))


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned payments table C, built once per input (:func:`derived_table`).

    Profiles read it several times (aggregates plus the ranking pass for the
    median); reading written rows avoids re-running the de-duplication and
    imputation for each read.
    """
    return derived_table(
        spark, base_dir, "clean_payments", ["payments_raw"], lambda: clean_transactions(raw_payments(spark, base_dir))
    )


def deployed_params(spark: SparkSession, base_dir: str, version: str = DEPLOYED_VERSION) -> DataFrame:
    """The deployed model's bounds and threshold as a one-row table."""
    return model_params(read_table(spark, base_dir, "model_registry"), version)


def deployed_scores(spark: SparkSession, base_dir: str, version: str = DEPLOYED_VERSION) -> DataFrame:
    """The deployed model's logged scores, normalized, blended, flagged and banded."""
    scores = read_table(spark, base_dir, "model_scores").filter(f"model_version = '{version}'")
    return blended(scores, deployed_params(spark, base_dir, version))


def evaluation_rows(spark: SparkSession, base_dir: str, version: str = DEPLOYED_VERSION) -> DataFrame:
    """Deployed scores with both components present and a 0/1 label (column ``y``).

    The join of scores to labels (two large tables, shuffled on ``txn_id``)
    runs once per input (:func:`derived_table`); curves, AUC and reports then
    read it several times.
    """
    def build():
        scores = read_table(spark, base_dir, "model_scores").filter(F.col("model_version") == version)
        ev = labelled_scores(scores, payment_labels(raw_payments(spark, base_dir)))
        return blended(ev, deployed_params(spark, base_dir, version))

    return derived_table(
        spark, base_dir, "evaluation_rows", ["model_scores", "model_registry", "payments_raw"], build, version
    )
