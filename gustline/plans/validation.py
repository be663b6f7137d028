"""Fleet-wide validation: label readings by the global model, split, fit a
logistic regression on the scaled features, predict the held-out side and
evaluate the predictions.

The labels come from the same features the classifier sees, so the AUC
measures how well a linear rule reproduces the K-Means flags, not how well
it finds real faults.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators.anomalies import label_anomalies, rank_predictions
from gustline.operators.classifier import LogisticModel, auc_binned, auc_exact, fit_logistic
from gustline.operators.features import fit_scaler, model_rows, scaled_names
from gustline.operators.sampling import hash_split
from gustline.plans.detection import FittedModels, fit_global


@dataclass
class Validation:
    labelled: DataFrame
    train: DataFrame
    test: DataFrame
    model: LogisticModel
    predictions: DataFrame
    config: DetectionConfig
    fitted: FittedModels | None = None

    def release(self) -> None:
        """Drop the cached rows (labelled, and the fleet model's scaled
        rows) once the results are written out."""
        self.labelled.unpersist()
        if self.fitted is not None:
            self.fitted.release()

    def auc(self, exact: bool = True) -> float | None:
        """Area under the ROC curve; None without a fitted model."""
        if self.model.coefficients is None:
            return None
        return (auc_exact if exact else auc_binned)(self.predictions, "p_anomaly", "label")

    def save(self, base: str) -> None:
        """Write the predictions of the held-out rows, the model's
        coefficients and the ranked anomalies below ``base``."""
        c = self.config
        self.predictions.select(
            c.id_col, c.entity_col, c.time_col, "distance_from_centroid", "label", "margin", "p_anomaly", "prediction"
        ).write.parquet(base + "/predictions")
        self.model.table(self.predictions.sparkSession).write.parquet(base + "/coefficients")
        self.ranking().write.parquet(base + "/ranking")

    def ranking(self, most_likely: bool = True) -> DataFrame:
        c = self.config
        top = rank_predictions(self.predictions, [c.entity_col], c.id_col, c.top_k, most_likely)
        return top.select(c.entity_col, "rank", c.id_col, c.time_col, "distance_from_centroid", "p_anomaly")


def _global_scoring(
    readings: DataFrame, config: DetectionConfig, keep: Sequence[str] = ()
) -> tuple[DataFrame, FittedModels | None]:
    c = config
    keep = list(dict.fromkeys([c.id_col, c.entity_col, *keep]))
    if "distance_from_centroid" in readings.columns:
        rows = model_rows(readings, c.features, keep=[*keep, "distance_from_centroid"])
        scaler = fit_scaler(rows, c.features, [])
        return scaler.transform(rows, c.broadcast_rows), None
    fitted = fit_global(readings, c, keep=keep)
    return fitted.scored, fitted


def scored_globally(readings: DataFrame, config: DetectionConfig, keep: Sequence[str] = ()) -> DataFrame:
    """Model rows with global scaled features and the fleet-wide distance.

    When the input already carries ``distance_from_centroid`` it is used
    as is and only the scaler is fitted.
    """
    return _global_scoring(readings, config, keep)[0]


def validate(readings: DataFrame, config: DetectionConfig) -> Validation:
    c = config
    scored, fitted = _global_scoring(readings, c, keep=[c.time_col])
    labelled = hash_split(label_anomalies(scored, c.threshold), c.id_col, c.train_fraction, c.seed)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    dims = scaled_names(c.features)
    model = fit_logistic(train, dims, "label", terms=list(c.features), max_iter=c.logreg_max_iter)
    predictions = model.predict(test)
    return Validation(labelled, train, test, model, predictions, c, fitted)
