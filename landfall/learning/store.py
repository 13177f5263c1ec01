"""Persist a trained model together with its evaluation metrics."""

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from landfall.workspace import new_scratch_path

logger = logging.getLogger(__name__)


class ModelStore:
    """Stores one training run's `model` and `report` in a new directory, without overwriting."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self.folder = folder or new_scratch_path(spark, "model")

    def keep[M: Model](self, model: M) -> M:
        """Save a model and return a reloaded copy, so that evaluation uses the persisted model."""
        path = f"{self.folder}/model"
        model.save(path)
        return type(model).load(path)

    def keep_report(self, report: DataFrame) -> None:
        """Save and log an evaluation report, which must be small enough to collect."""
        report.write.parquet(f"{self.folder}/report")
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", self.folder, self.report().collect())

    def report(self) -> DataFrame:
        """Read the saved evaluation report."""
        return self._spark.read.parquet(f"{self.folder}/report")
