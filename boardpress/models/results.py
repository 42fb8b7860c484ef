"""Result type for model runs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRun:
    """Predictions, evaluation metrics and an optional fitted model."""

    predictions: DataFrame
    report: dict[str, float | None]
    model: MLWritable | None = None

    def save(self, output_dir: str) -> ModelRun:
        """Log the report, then write it and the model, if any, to ``report`` and ``model`` in a new directory."""
        report_json = json.dumps(self.report)
        log.info("%s: %s", output_dir, report_json)
        one_row = self.predictions.sparkSession.range(0, 1, 1, 1)
        one_row.select(F.lit(report_json)).write.text(f"{output_dir}/report")
        if self.model is not None:
            self.model.save(f"{output_dir}/model")
        return self
