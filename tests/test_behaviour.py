"""The behaviour model: held-out quality, features of odd payments, and its measure."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from cardsentry.operators import behaviour
from cardsentry.plans import models
from cardsentry.schemas import LABELLED_SCHEMA
from cardsentry.sources.workspace import job_dir
from conftest import tables_dir


def _precision(rows):
    fraud = [p for label, p in rows if label == 1]
    return sum(sum(label for label, p in rows if p >= f) / sum(p >= f for _, p in rows) for f in fraud) / len(fraud)


def test_finds_held_out_fraud_and_can_be_loaded_again(spark):
    folder, path = tables_dir("sf0.1"), job_dir(spark, "test_behaviour")
    scored = models.train_behaviour_model(spark, folder, path)
    rows = [(r.is_fraud, r.p_fraud) for r in scored.collect()]
    report = dict(map(tuple, spark.read.parquet(f"{path}/report").collect()))
    assert _precision(rows) > 0.8
    assert report["behaviour"] == pytest.approx(_precision(rows), abs=0.02)
    assert report["behaviour"] > report["raw features"]
    test = spark.read.parquet(f"{folder}/fraud_test.parquet").where("amt > 900")
    again = behaviour.score_behaviour(test, spark.read.parquet(f"{path}/usual"), PipelineModel.load(f"{path}/model"))
    assert again.where("p_fraud BETWEEN 0 AND 1").count() == test.count() > 0


def test_odd_payments_have_features(spark):
    history = spark.createDataFrame([("Food ", 10.0, 0), ("food", 20.0, 0), (None, 5.0, 0), ("food", 9e9, 1)], "category string, amt double, is_fraud int")
    usual = behaviour.usual_amounts(history)
    assert {r.kind for r in usual.collect()} == {"food", None}
    odd = [("food", -5.0, 0.0), (None, float("inf"), 200.0), ("new", 1.0, -1e300)]
    odd = spark.createDataFrame(odd, "category string, amt double, lat double").selectExpr(
        "*", "lat AS long", "0D AS merch_lat", "0D AS merch_long", "CAST(NULL AS timestamp_ntz) AS trans_date_trans_time")
    found = behaviour.with_behaviour(odd, usual).select(*behaviour.BEHAVIOUR_FEATURES).collect()
    assert len(found) == 3 and all(abs(v) < 1e5 for r in found for v in r)


def test_average_precision_counts_ties_together(spark):
    rows = [(1, 0.9), (0, 0.9), (0, 0.5), (1, 0.4), (1, 0.4), (0, 0.1)]
    assert behaviour.average_precision(spark.createDataFrame(rows, "is_fraud int, p_fraud double")) == pytest.approx(_precision(rows))
    assert behaviour.average_precision(spark.createDataFrame([(0, 0.5)], "is_fraud int, p_fraud double")) is None


def test_a_history_without_fraud_is_refused(spark):
    with pytest.raises(ValueError, match="0 fraud"):
        behaviour.training_sample(spark.createDataFrame([], LABELLED_SCHEMA))
