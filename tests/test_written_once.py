"""Large tables are written once and in few columns: cleaning, features and training read their inputs again instead."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paysift.operators.cleaning import clean_transactions, coerce_numeric, drop_duplicate_rows, strip_quotes_all
from paysift.operators.feature_table import fit_feature_state
from paysift.operators.timeline import customer_sequence, payment_history, rolling_frames
from paysift.plans import risk_model_jobs
from paysift.plans.inputs import history, raw_payments
from paysift.session import shared_dir


def written(spark) -> set[str]:
    return {name.rsplit("-", 1)[0] for name in os.listdir(shared_dir(spark).removeprefix("file:"))}


def test_medians_read_payments_already_without_duplicates(spark, sf_small):
    files = clean_transactions(raw_payments(spark, sf_small)).inputFiles()
    assert files and all("/unique_payments-" in f for f in files)


def test_feature_state_needs_no_history_features(spark, sf_small):
    payments = history(spark, sf_small)
    unlabelled = payments.withColumn("label", F.lit(None).cast("int"))
    for rows, learned in ((payments, payments.where("label is not null")), (unlabelled, unlabelled)):
        state = fit_feature_state(rows)
        assert state.encoder.where("column = 'merchant'").count() == learned.select("merchant").distinct().count()
        assert 0 < state.prior.first()["_prior"] < 1


def test_fitting_writes_no_wide_copies(spark, sf_small, monkeypatch):
    monkeypatch.setattr(risk_model_jobs, "JOB_SETTINGS", risk_model_jobs.JOB_SETTINGS | {"epochs": 1, "trees": 4})
    before = written(spark)
    assert risk_model_jobs.fit_isolation_forest(spark, sf_small).select("tree").distinct().count() == 4
    model, later = risk_model_jobs.fit_until(spark, sf_small, 364, "test")
    assert model.threshold and later.where("step <= 364").count() == 0
    new = written(spark) - before
    assert "labelled_features" in new and not new & {"training_sample", "training_scaled", "history_features", "later_features"}


def test_duplicates_are_found_without_sorting(spark, sf_small, capsys):
    drop_duplicate_rows(coerce_numeric(strip_quotes_all(raw_payments(spark, sf_small)))).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_frames_of_a_busy_customer_are_spread(spark):
    text = {"customer": F.lit("C1"), "step": (F.col("txn_id") / 100).cast("int").cast("string"), "amount": F.lit("2.5"), "merchant": F.lit("M1"),
            "merchant_location": F.lit("1"), "category": F.lit("food"), "fraud": F.lit("0")}
    frames = rolling_frames(customer_sequence(payment_history(spark.range(80_000).withColumnRenamed("id", "txn_id").withColumns(text))))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = frames.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("amt_sum_7d").alias("sum")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["n"] for t in tasks) == 80_000 and len(tasks) > 1
