"""Cleaning, quarantine, class profile, balancing and the forest fit."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import model as fit
from cardsentry.operators import training
from cardsentry.plans import history
from cardsentry.schemas import TRAINING_COLUMNS
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

USABLE = """is_fraud IS NOT NULL AND amt IS NOT NULL AND NOT isnan(amt) AND lat IS NOT NULL AND NOT isnan(lat)
AND long IS NOT NULL AND NOT isnan(long) AND city_pop IS NOT NULL AND unix_time IS NOT NULL
AND merch_lat IS NOT NULL AND NOT isnan(merch_lat) AND merch_long IS NOT NULL AND NOT isnan(merch_long)"""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cleaning_and_quarantine_partition_the_history(spark, folder_name):
    folder = tables_dir(folder_name)
    con = duck(folder)
    for table, dataset in (("fraud_train", "train"), ("fraud_test", "test")):
        kept = duck_rows(con, f"SELECT {', '.join(TRAINING_COLUMNS)} FROM {table} WHERE {USABLE}")
        assert_same_rows(spark_rows(history.prepare_training_rows(spark, folder, table)), kept)
    quarantined = history.quarantine_labelled_rows(spark, folder)
    for table, dataset in (("fraud_train", "train"), ("fraud_test", "test")):
        total = con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        kept = con.sql(f"SELECT count(*) FROM {table} WHERE {USABLE}").fetchall()[0][0]
        assert quarantined.where(F.col("dataset") == dataset).count() == total - kept
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= set(training.QUARANTINE_REASONS)


def test_quarantine_reason_order(spark):
    df = spark.createDataFrame(
        [(1, "a", None, None, float("nan")), (2, "b", 1, None, float("nan")), (3, "c", 1, 5, float("nan")), (4, "d", 0, 5, 1.0)],
        "_c0 bigint, trans_num string, is_fraud int, city_pop int, amt double",
    )
    for f in ("lat", "long", "merch_lat", "merch_long"):
        df = df.withColumn(f, F.lit(1.0))
    df = df.withColumn("unix_time", F.lit(1).cast("bigint"))
    got = {r._c0: r.reason for r in training.quarantine_labelled(df, "train").collect()}
    assert got == {1: "null_label", 2: "null_feature", 3: "nan_feature"}


def test_class_counts_and_ratio(spark, sf001):
    con = duck(sf001)
    expected = duck_rows(con, f"""
        SELECT 'train', is_fraud, CAST(count(*) AS BIGINT) FROM fraud_train WHERE {USABLE} GROUP BY 2
        UNION ALL SELECT 'test', is_fraud, CAST(count(*) AS BIGINT) FROM fraud_test WHERE {USABLE} GROUP BY 2""")
    assert_same_rows(spark_rows(history.class_counts(spark, sf001)), expected)
    ratio = history.class_ratio(spark, sf001).first()
    f, n = ratio.fraud_count, ratio.non_fraud_count
    assert (f, n) == tuple(con.sql(f"""SELECT count(*) FILTER (WHERE is_fraud = 1), count(*) FILTER (WHERE is_fraud = 0)
                                        FROM fraud_train WHERE {USABLE}""").fetchall()[0])
    assert ratio.fraction == pytest.approx(f / n)


def test_balanced_set_is_a_fair_sample(spark, sf001):
    cleaned = history.cleaned(spark, sf001)
    f, n, p = training.sampling_fraction(cleaned)
    balanced = history.balance_training_set(spark, sf001)
    got = spark_rows(balanced)
    frauds = sum(1 for r in got if r[-1] == 1)
    others = sum(1 for r in got if r[-1] == 0)
    assert frauds == f
    assert abs(others - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    source = spark_rows(cleaned)
    from collections import Counter
    assert not Counter(got) - Counter(source)


def test_fraud_majority_keeps_every_row(spark):
    rows = [("a", 1.0, 1.0, 1.0, 1, 1, 1.0, 1.0, 1)] * 5 + [("b", 2.0, 1.0, 1.0, 1, 1, 1.0, 1.0, 0)] * 2
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        TRAINING_COLUMNS, ["string", "double", "double", "double", "int", "bigint", "double", "double", "int"])))
    assert training.balance(df).count() == 7


def test_feature_vectors_keep_model_order(spark, sf001):
    row = history.feature_vectors(spark, sf001).first()
    assert len(row.features) == 7 and all(isinstance(x, float) for x in row.features)
    first = history.cleaned(spark, sf001).where(F.col("trans_num") == row.trans_num).first()
    assert row.features == [float(first[c]) for c in ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long")]


def test_preview_is_small_and_real(spark, sf001):
    rows = spark_rows(history.preview_training_rows(spark, sf001))
    assert len(rows) == 20
    from collections import Counter
    assert not Counter(rows) - Counter(spark_rows(history.cleaned(spark, sf001)))


def test_training_needs_both_classes(spark, sf001):
    only_fraud = history.cleaned(spark, sf001).where(F.col("is_fraud") == 1)
    with pytest.raises(ValueError, match="no training rows"):
        fit.train(only_fraud)


def test_trained_forest_quality_and_reload(spark, sf001):
    predictions = history.train_fraud_model(spark, sf001)
    rows = predictions.collect()
    frauds = [r for r in rows if r.is_fraud == 1]
    assert len(rows) == history.cleaned(spark, sf001, "fraud_test").count()
    if len(frauds) >= 50:
        assert sum(r.prediction == 1.0 for r in frauds) / len(frauds) >= 0.6
        assert sum(r.prediction == r.is_fraud for r in rows) / len(rows) >= 0.7
    reloaded = history.model_save_reload(spark, sf001)
    assert reloaded.where(~F.col("same")).count() == 0


def test_labelled_csv_export_reads_like_the_table(spark, sf001):
    import glob
    import os
    import tempfile

    from cardsentry.sources.tables import read_labelled

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = read_labelled(spark, f"{sf001}/fraud_test.parquet")
    (table.write.mode("overwrite").option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/rows"))
    names = ["", *table.columns[1:]]  # the export leaves the header of its row index empty
    os.mkdir(f"{folder}/export")
    for part in glob.glob(f"{folder}/rows/*.csv"):
        with open(part, encoding="utf-8") as rows, open(f"{folder}/export/{os.path.basename(part)}", "w", encoding="utf-8") as out:
            out.write(",".join(names) + "\n" + rows.read())
    again = read_labelled(spark, f"{folder}/export", fmt="csv")
    assert again.schema == table.schema
    assert_same_rows(spark_rows(again), spark_rows(table))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (history.prepare_training_rows, training.PREPARE_TRAINING_ROWS_SQL),
    (history.class_counts, training.CLASS_COUNTS_SQL),
    (history.class_ratio, training.CLASS_RATIO_SQL),
    (history.feature_vectors, training.FEATURE_VECTORS_SQL),
    (history.quarantine_labelled_rows, training.QUARANTINE_LABELLED_ROWS_SQL),
], ids=["prepare", "class_counts", "class_ratio", "feature_vectors", "quarantine"])
def test_matches_reference_sql(spark, folder_name, job, sql):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_stable_layout_spreads_copies_and_ignores_input_partitioning(spark):
    rows = [("hot", 1.0)] * 300 + [(f"k{i}", float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "trans_num string, amt double")
    a = fit.stable_layout(df, ["trans_num", "amt"], 8)
    b = fit.stable_layout(df.repartition(5), ["trans_num", "amt"], 8)
    sizes = a.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 150
    part_a = a.withColumn("p", F.spark_partition_id()).collect()
    part_b = b.withColumn("p", F.spark_partition_id()).collect()
    assert sorted(map(tuple, part_a)) == sorted(map(tuple, part_b))
    assert a.count() == len(rows)
