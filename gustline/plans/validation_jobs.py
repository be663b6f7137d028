"""Validation jobs over a folder of tables: split, classifier, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators.classifier import confusion
from gustline.operators.features import model_rows
from gustline.operators.sampling import hash_split
from gustline.plans.validation import validate
from gustline.session import fresh_path
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable reading with its side of the repeatable 70/30 split."""
    c = CONFIG
    rows = model_rows(read_readings(spark, tables_dir), c.features, keep=[c.id_col, c.entity_col])
    return hash_split(rows, c.id_col, c.train_fraction, c.seed).select(c.id_col, c.entity_col, "split")


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights of the unregularised logistic regression."""
    return validate(read_readings(spark, tables_dir), CONFIG).model.table(spark)


def logreg_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out readings with margin, anomaly probability and class."""
    c = CONFIG
    v = validate(read_readings(spark, tables_dir), c)
    return v.predictions.select(
        c.id_col, c.entity_col, c.time_col, "distance_from_centroid", "label", "margin", "p_anomaly", "prediction"
    )


def _one_value(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    return spark.createDataFrame([(value,)], f"{name} double")


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve on the held-out readings."""
    return _one_value(spark, "auc", validate(read_readings(spark, tables_dir), CONFIG).auc())


def auc_roc_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve from binned scores, for very large test sets."""
    v = validate(read_readings(spark, tables_dir), CONFIG)
    return _one_value(spark, "auc", v.auc(exact=False))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out readings by true label and predicted class."""
    v = validate(read_readings(spark, tables_dir), CONFIG)
    return confusion(v.predictions)


def most_likely_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine, the five held-out anomalies with the highest probability."""
    return validate(read_readings(spark, tables_dir), CONFIG).ranking(most_likely=True)


def least_likely_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine, the five held-out anomalies with the lowest probability."""
    return validate(read_readings(spark, tables_dir), CONFIG).ranking(most_likely=False)


def validate_anomalies(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """AUC and the sizes of both sides of the split (rows and positives).

    The predictions, coefficients and ranked anomalies of the same fit are
    saved below ``base``, by default a new folder below the work folder.
    """
    v = validate(read_readings(spark, tables_dir), CONFIG)
    v.save(base or fresh_path(spark, "validate_anomalies"))
    sizes = v.labelled.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when((F.col("split") == "train") & (F.col("label") == 1), 1)).alias("train_positives"),
        F.count(F.when((F.col("split") == "test") & (F.col("label") == 1), 1)).alias("test_positives"),
    ).first()
    return spark.createDataFrame(
        [(v.auc(), sizes["train_rows"], sizes["test_rows"], sizes["train_positives"], sizes["test_positives"])],
        "auc double, train_rows bigint, test_rows bigint, train_positives bigint, test_positives bigint",
    )
