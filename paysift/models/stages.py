"""The risk model as stages of a Spark ML pipeline.

>>> fitted = Pipeline(stages=[PaymentRisk()]).fit(payments)
>>> fitted.write().save(path)
>>> PipelineModel.load(path).transform(more_payments)

Both stages take payments as :func:`paysift.operators.timeline.payment_history` returns them.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from paysift.models.bundle import RiskModel, load_model, save_model
from paysift.models.pipeline import score_features, train_model
from paysift.operators.feature_table import apply_feature_state, feature_matrix, history_features, model_inputs
from paysift.session import materialize


class PaymentRisk(Estimator):
    """Fits the risk model; ``settings`` are those of :func:`paysift.models.pipeline.train_model`.

    With labels the threshold aims at recall; if ``label`` is NULL in all rows, it is a percentile of the scores.
    """

    def __init__(self, **settings):
        super().__init__()
        self.settings = settings

    def _fit(self, payments: DataFrame) -> PaymentRiskModel:
        table, state = feature_matrix(materialize(payments, "payments"))
        return PaymentRiskModel(train_model(materialize(table, "features"), state, **self.settings)[0])


class PaymentRiskModel(Model, MLWritable, MLReadable):
    """Scores each payment from its customer's payments up to and including it; one row per ``txn_id``."""

    def __init__(self, model: RiskModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, payments: DataFrame) -> DataFrame:
        rows = materialize(history_features(payments), "history_features")
        return score_features(materialize(model_inputs(apply_feature_state(rows, self.model.state)), "features"), self.model)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: PaymentRiskModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        save_model(self.stage.model, f"{path}/bundle")


class _Reader(MLReader):
    def load(self, path: str) -> PaymentRiskModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return PaymentRiskModel(load_model(self.sparkSession, f"{path}/bundle"))._resetUid(about["uid"])
