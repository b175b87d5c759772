"""Jobs that decide which fraud model is in use and what its scores mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import behaviour, calibration, scoring, training
from cardsentry.operators import model as fit
from cardsentry.operators.forest import Forest, saved_forest_nodes
from cardsentry.plans.common import frozen_forest, labelled_table
from cardsentry.plans.history import cleaned
from cardsentry.schemas import KEY, LABEL
from cardsentry.sources.models import model_in_use, promote_model
from cardsentry.sources.tables import read_table
from cardsentry.sources.workspace import job_dir

_COMPARISON = "model string, caught long, missed long, false_alarms long, f1 double, chosen boolean"


def promote_fraud_model(spark: SparkSession, tables: str, store: str | None = None, seed: int = 42) -> DataFrame:
    """Train a new forest and put it in use in the model folder ``store`` if its F1 score on the hold-out history is higher.

    A folder without a model starts with the forest of ``forest_nodes``.
    Returns a row for each of the two models with its counts and whether it is
    in use now. Raises ``ValueError`` if the history lacks a class.
    """
    work = job_dir(spark, "promote_fraud_model")
    store = store or f"{work}/store"
    current = model_in_use(spark, store) or promote_model(spark, store, "first", read_table(spark, tables, "forest_nodes"))
    balanced = training.stored_balance(cleaned(spark, tables), f"{work}/balanced", seed)
    fit.save_model(fit.train(balanced), f"{work}/model")
    nodes = saved_forest_nodes(spark, f"{work}/model")

    test = cleaned(spark, tables, "fraud_test").withColumnRenamed(LABEL, "label")
    rows = []
    for name, forest in (("current", current.load(spark)), ("new", Forest.from_nodes(nodes))):
        flagged, fraud = F.col("flagged") == 1, F.col("label") == 1
        counts = forest.score(test, probability=None, verdict="flagged").agg(
            F.count_if(flagged & fraud), F.count_if(~flagged & fraud), F.count_if(flagged & ~fraud)
        ).first()
        caught, missed, false_alarms = counts
        divisor = 2 * caught + missed + false_alarms
        rows.append((name, caught, missed, false_alarms, 2 * caught / divisor if divisor else 0.0))
    better = rows[1][4] > rows[0][4]
    if better:
        promote_model(spark, store, work.rsplit("/", 1)[-1], nodes)
    return spark.createDataFrame([(*row, better == (row[0] == "new")) for row in rows], _COMPARISON)


def calibrate_fraud_probability(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Hold-out rows with the frozen forest's score and the real probability of fraud that it stands for.

    The calibration is learned from the training history and saved at
    ``model_path``, by default in a folder of this run's own.
    """
    forest = frozen_forest(spark, tables)
    model = calibration.fit_calibration(scoring.predict_labelled(cleaned(spark, tables), forest))
    if model is not None:
        model.write().overwrite().save(model_path or f"{job_dir(spark, 'calibrate_fraud_probability')}/calibration")
    scored = scoring.predict_labelled(cleaned(spark, tables, "fraud_test"), forest)
    return calibration.calibrate(scored, model).select(KEY, LABEL, "p_fraud", "p_calibrated")


def train_behaviour_model(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Train a fraud model on how payments depart from what is usual; returns the hold-out rows with its score.

    The new folder ``model_path`` gets the ``model``, the table of ``usual``
    amounts that it scores with, and ``report``: its average precision on the
    hold-out history beside that of a forest on the seven raw features, trained
    on the same ``sample``. Raises ``ValueError`` if the history lacks a class.
    """
    path = model_path or job_dir(spark, "train_behaviour_model")
    history, test = (labelled_table(spark, tables, name).where(training.usable_row()) for name in ("fraud_train", "fraud_test"))
    behaviour.training_sample(history).write.parquet(f"{path}/sample")
    behaviour.usual_amounts(history).write.parquet(f"{path}/usual")
    sample, usual = spark.read.parquet(f"{path}/sample"), spark.read.parquet(f"{path}/usual")
    model = behaviour.train_behaviour(sample, usual)
    model.save(f"{path}/model")
    scored = behaviour.score_behaviour(test, usual, model).select(KEY, LABEL, "p_fraud")
    found = [("behaviour", behaviour.average_precision(scored)), ("raw features", behaviour.average_precision(fit.predict(test, fit.train(sample))))]
    spark.createDataFrame(found, "model string, average_precision double").coalesce(1).write.parquet(f"{path}/report")
    return scored
