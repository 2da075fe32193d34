"""The risk model from training to scores: saved, reloaded, explained, and applied to a batch and a stream."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from paysift.plans import risk_model_jobs

SMALL = {"epochs": 2, "trees": 12}


@pytest.fixture(scope="module")
def folder(spark, sf_small, tmp_path_factory):
    """The smallest payment tables, with the feed in two files as it arrived."""
    path = tmp_path_factory.mktemp("payments")
    for name in ("payments_raw", "model_registry", "model_scores"):
        shutil.copy(f"{sf_small}/{name}.parquet", path)
    feed = spark.read.parquet(f"{sf_small}/payment_feed.parquet")
    middle = feed.agg(F.percentile("msg_id", 0.4)).first()[0]
    for part in (F.col("msg_id") <= middle, F.col("msg_id") > middle):
        feed.where(part).coalesce(1).write.mode("append").parquet(f"{path}/payment_feed.parquet")
    return str(path)


@pytest.fixture(autouse=True)
def quick_fit(monkeypatch):
    monkeypatch.setattr(risk_model_jobs, "JOB_SETTINGS", risk_model_jobs.JOB_SETTINGS | SMALL)


def scores(df):
    return {r["txn_id"]: r["risk_score"] for r in df.collect()}


def test_backtest_leaves_out_other_labels(spark, folder):
    tested = risk_model_jobs.labelled_history(spark, folder).where("step > 364 and label is not null").count()
    row = risk_model_jobs.backtest_risk_model(spark, folder).first()
    assert row["total_transactions"] == tested == sum(row[c] for c in (
        "true_positives", "false_positives", "false_negatives", "true_negatives"))


@pytest.mark.parametrize("promoted,used", [(True, "new"), (False, "v3")])
def test_registry_marks_one_model(spark, folder, promoted, used):
    model = risk_model_jobs.fitted_model(spark, folder)
    model.metadata["model_version"] = "new"
    listed = risk_model_jobs.updated_registry(spark.read.parquet(f"{folder}/model_registry.parquet"), model, "v3", promoted)
    assert [r["model_version"] for r in listed.where("deployed").collect()] == [used]
