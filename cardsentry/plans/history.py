"""Jobs over the labelled history (``fraud_train``, ``fraud_test``): cleaning, profiling,
balancing, evaluating the frozen forest, and training a new one."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators import model as fit
from cardsentry.operators import drift, scoring, training
from cardsentry.plans.common import frozen_forest, labelled_table, source_table
from cardsentry.schemas import KEY, LABEL, TRAINING_COLUMNS
from cardsentry.sources.tables import ensure_table, read_written, write_load
from cardsentry.sources.workspace import job_dir

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), True),
        T.StructField("_c0", T.LongType(), True),
        T.StructField(KEY, T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

_DATASETS = {"fraud_train": "train", "fraud_test": "test"}


def cleaned(spark: SparkSession, tables: str, table: str = "fraud_train") -> DataFrame:
    return training.prepare_training(labelled_table(spark, tables, table))


def prepare_training_rows(spark: SparkSession, tables: str, table: str = "fraud_train") -> DataFrame:
    """Key, seven features and label of the usable rows of ``fraud_train`` (or ``fraud_test``)."""
    return cleaned(spark, tables, table)


def quarantine_labelled_rows(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Write every labelled row the cleaning drops, with its reason, to a quarantine table; return it."""
    path = quarantine or f"{job_dir(spark, 'quarantine_labelled_rows')}/quarantine"
    ensure_table(spark, path, QUARANTINE_SCHEMA)
    for table, dataset in _DATASETS.items():
        dropped = training.quarantine_labelled(labelled_table(spark, tables, table), dataset)
        write_load(dropped, path, dataset)
    return read_written(spark, path, QUARANTINE_SCHEMA)


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows per label, for the training and the test history."""
    parts = [training.class_counts(cleaned(spark, tables, t), d) for t, d in _DATASETS.items()]
    return parts[0].unionByName(parts[1])


def class_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Fraud and non-fraud counts of the cleaned training history, and their quotient."""
    return training.class_ratio(cleaned(spark, tables))


def balance_training_set(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """All fraud rows of the cleaned training history plus a matching sample of the others."""
    return training.balance(cleaned(spark, tables), seed)


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned training rows with their seven features packed in model order."""
    return training.feature_vectors(cleaned(spark, tables))


def preview_training_rows(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """A few cleaned training rows for inspection."""
    return training.preview(cleaned(spark, tables), n)


def predict_test_set(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned hold-out rows with the frozen forest's fraud probability and predicted class."""
    return scoring.predict_labelled(cleaned(spark, tables, "fraud_test"), frozen_forest(spark, tables))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Hold-out rows per true label and frozen-forest prediction."""
    return fit.confusion_matrix(predict_test_set(spark, tables))


def fraud_threshold_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Precision and recall of the frozen forest on the hold-out rows at every alarm threshold."""
    return drift.threshold_curve(predict_test_set(spark, tables))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far the features of live transactions have moved away from the training history."""
    return drift.feature_drift(labelled_table(spark, tables, "fraud_train"), source_table(spark, tables))


def test_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of cleaned hold-out rows the frozen forest classifies correctly."""
    return fit.accuracy(predict_test_set(spark, tables))


def _train_balanced(spark: SparkSession, tables: str, work: str, seed: int) -> tuple[DataFrame, PipelineModel]:
    balanced = training.stored_balance(cleaned(spark, tables), f"{work}/balanced", seed)
    return balanced, fit.train(balanced)


def train_fraud_model(spark: SparkSession, tables: str, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """Train the 100-tree forest on balanced history, evaluate it on the hold-out set and save it.

    Writes the model and three small reports (class counts of the train,
    test and balanced sets; accuracy; confusion matrix) next to the hold-out
    predictions, logs the reports, and returns the predictions
    (``trans_num, is_fraud, prediction``; one row per cleaned test row).
    """
    work = job_dir(spark, "train_fraud_model")
    model_path = model_path or f"{work}/model"
    balanced, model = _train_balanced(spark, tables, work, seed)
    fit.save_model(model, model_path)

    test = cleaned(spark, tables, "fraud_test")
    predictions = model.transform(test).select(KEY, LABEL, F.col("prediction").cast("double").alias("prediction"))
    predictions.write.mode("overwrite").parquet(f"{work}/predictions")
    stored = spark.read.parquet(f"{work}/predictions")

    counts = (
        training.class_counts(cleaned(spark, tables), "train")
        .unionByName(training.class_counts(test, "test"))
        .unionByName(training.class_counts(balanced, "balanced"))
    )
    counts.write.mode("overwrite").parquet(f"{work}/reports/class_counts")
    fit.accuracy(stored).write.mode("overwrite").parquet(f"{work}/reports/accuracy")
    fit.confusion_matrix(stored).write.mode("overwrite").parquet(f"{work}/reports/confusion_matrix")
    for name in ("class_counts", "accuracy", "confusion_matrix"):
        rows = spark.read.parquet(f"{work}/reports/{name}").collect()
        log.info("training report %s: %s", name, [r.asDict() for r in rows])
    return stored


def model_save_reload(spark: SparkSession, tables: str, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """Fit on balanced history, save (replacing any earlier copy), load again and score with the copy.

    Returns the cleaned training rows with the reloaded model's fraud
    probability and prediction, plus the in-memory model's prediction for
    comparison (``same`` is true when both agree).
    """
    work = job_dir(spark, "model_save_reload")
    model_path = model_path or f"{work}/model"
    _, model = _train_balanced(spark, tables, work, seed)
    fit.save_model(model, model_path)
    fit.save_model(model, model_path)  # a second save must replace the first, not fail or merge
    reloaded = fit.load_model(model_path)
    rows = cleaned(spark, tables)
    first = model.transform(rows).select(*TRAINING_COLUMNS, F.col("prediction").alias("fresh_prediction"))
    both = fit.predict(first, reloaded)
    return both.select(
        KEY, LABEL, "p_fraud", "prediction", (F.col("prediction") == F.col("fresh_prediction")).alias("same")
    )
