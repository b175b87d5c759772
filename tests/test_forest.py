"""Frozen-forest scoring against a recursive walk of the node table in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import scoring
from cardsentry.operators.forest import Forest
from cardsentry.plans import history, reconcile
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (history.predict_test_set, scoring.PREDICT_TEST_SET_SQL, False),
    (history.confusion_matrix, scoring.CONFUSION_MATRIX_SQL, True),
    (history.test_accuracy, scoring.TEST_ACCURACY_SQL, False),
    (reconcile.score_source_table, scoring.SCORE_SOURCE_TABLE_SQL, False),
    (reconcile.rescore_history_changes, scoring.RESCORE_HISTORY_CHANGES_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_tree_walk(spark, folder_name, job, sql, ordered):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql), ordered=ordered)


def test_repeated_nodes(spark, sf001):
    nodes = spark.read.parquet(f"{sf001}/forest_nodes.parquet")
    rows = spark.read.parquet(f"{sf001}/fraud_test.parquet").where("amt IS NOT NULL AND NOT isnan(amt)").limit(200)
    rows = rows.na.drop(subset=["lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long"])
    plain = Forest.from_nodes(nodes)
    copied = Forest.from_nodes(nodes.unionByName(nodes))
    assert not any(copied._repeats_ids(t) for t in copied.trees)
    p1 = [r.p_fraud for r in plain.score(rows).collect()]
    p2 = [r.p_fraud for r in copied.score(rows).collect()]
    assert p1 == p2
    # A second version of one leaf: rows reaching that leaf average over both versions.
    leaf = nodes.where((F.col("treeID") == 0) & (F.col("nodeData.leftChild") < 0)).limit(1)
    changed = leaf.withColumn("nodeData", F.col("nodeData").withField("impurityStats", F.array(F.lit(1.0), F.lit(3.0))))
    forked = Forest.from_nodes(nodes.unionByName(changed))
    assert forked._repeats_ids(0)
    p3 = [r.p_fraud for r in forked.score(rows).collect()]
    assert all(abs(a - b) < 0.02 for a, b in zip(p1, p3))


def test_oversized_node_table_is_refused(spark, sf001):
    nodes = spark.read.parquet(f"{sf001}/forest_nodes.parquet")
    with pytest.raises(ValueError):
        Forest.from_nodes(nodes, max_nodes=100)


def test_scoring_is_a_projection(spark, sf001):
    plan = reconcile.score_source_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_compiled_forest_agrees_with_spark_ml(spark, sf001):
    import tempfile

    from cardsentry.operators import model as fit
    from cardsentry.operators import training
    from cardsentry.operators.forest import saved_forest_nodes

    cleaned = history.cleaned(spark, sf001)
    model = fit.train(training.balance(cleaned), numTrees=20)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    fit.save_model(model, path)
    forest = Forest.from_nodes(saved_forest_nodes(spark, path))
    assert forest.num_trees == 20

    rows = history.cleaned(spark, sf001, "fraud_test")
    ml = {r.trans_num: (r.p_fraud, r.prediction) for r in fit.predict(rows, model).select("trans_num", "p_fraud", "prediction").collect()}
    ours = {r.trans_num: (r.p_fraud, r.prediction) for r in scoring.predict_labelled(rows, forest).collect()}
    assert ml.keys() == ours.keys()
    assert all(abs(ml[k][0] - ours[k][0]) < 1e-9 for k in ml)
    assert all(ml[k][1] == ours[k][1] for k in ml)
