"""The risk model in a Spark ML pipeline: fitted, saved, loaded and applied, with labels and without."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from paysift.models.stages import PaymentRisk
from paysift.plans.inputs import history


@pytest.mark.parametrize("labelled", [True, False])
def test_saved_pipeline_scores_alike(spark, sf_small, tmp_path, labelled):
    payments = history(spark, sf_small)
    if not labelled:
        payments = payments.withColumn("label", F.lit(None).cast("int"))
    fitted = Pipeline(stages=[PaymentRisk(epochs=1, trees=8)]).fit(payments)
    fitted.write().save(str(tmp_path / "pipeline"))
    again = PipelineModel.load(str(tmp_path / "pipeline"))
    few = payments.where("step < 100")
    scores = [{r["txn_id"]: (r["risk_score"], r["is_anomaly"]) for r in p.transform(few).collect()} for p in (fitted, again)]
    assert scores[0] == scores[1] and len(scores[0]) == few.count()
    assert again.stages[0].uid == fitted.stages[0].uid
    assert all(0 <= score for score, _ in scores[0].values())
