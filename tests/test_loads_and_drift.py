"""Bulk loads, feature drift and the threshold curve."""

from __future__ import annotations

import pytest

from cardsentry.operators import drift
from cardsentry.plans import history, loads
from cardsentry.schemas import FEATURES, LABELLED_SCHEMA
from cardsentry.sources.tables import fold_loads, read_written, write_load
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (history.feature_drift, drift.FEATURE_DRIFT_SQL),
    (history.fraud_threshold_curve, drift.FRAUD_THRESHOLD_CURVE_SQL),
    (loads.load_raw_transactions, loads.LOAD_RAW_TRANSACTIONS_SQL),
], ids=["drift", "curve", "raw"])
def test_matches_reference_sql(spark, folder_name, job, sql):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_a_raw_load_keeps_earlier_rows_and_repeats_safely(spark, odd, tmp_path):
    n = spark.read.parquet(f"{odd}/source_txns.parquet").count()
    counts = [loads.load_raw_transactions(spark, odd, f"{tmp_path}/raw", load_id).count() for load_id in ("monday", "monday", "tuesday")]
    assert counts == [n, n, 2 * n]


def test_raw_loads_without_an_id_keep_all_rows(spark, odd, tmp_path):
    source = spark.read.parquet(f"{odd}/source_txns.parquet")
    source.limit(40).write.parquet(f"{tmp_path}/later/source_txns.parquet")
    n, table = source.count(), f"{tmp_path}/raw"
    counts = [loads.load_raw_transactions(spark, folder, table).count() for folder in (odd, odd, f"{tmp_path}/later")]
    assert counts == [n, n, n + 40]
    fold_loads(spark, table, loads.RAW_SCHEMA, by_date=True)
    assert loads.load_raw_transactions(spark, odd, table).count() == n + 40


def test_other_rows_under_a_folded_id_are_refused(spark, tmp_path):
    schema, table = spark.range(1).toDF("x").schema, f"{tmp_path}/table"
    write_load(spark.range(5).toDF("x"), table, "monday")
    fold_loads(spark, table, schema)
    write_load(spark.range(5).toDF("x"), table, "monday")
    with pytest.raises(ValueError, match="monday"):
        write_load(spark.range(6).toDF("x"), table, "monday")
    assert read_written(spark, table, schema).count() == 5


def test_drift_without_live_values_is_unknown(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/fraud_train.parquet")
    found = drift.feature_drift(rows, rows.limit(0)).collect()
    assert {r.feature for r in found} == set(FEATURES)
    assert all(r.train_values > 0 and r.live_values == 0 and r.psi is None and r.outside_share is None for r in found)


def test_the_curve_of_an_empty_table_has_every_threshold(spark):
    curve = drift.threshold_curve(spark.createDataFrame([], "p_fraud double, is_fraud int")).collect()
    assert sorted(tuple(r) for r in curve) == [(t, 0, 0, None, None) for t in range(1, 100)]


def test_csv_text_survives_and_columns_may_stand_in_any_order(spark, tmp_path):
    # Made-up row with text that is awkward in CSV.
    values = {"": "7", "merchant": '" a ""b"", c\nd "', "category": '""', "zip": "00501", "amt": "NaN", "is_fraud": "1"}
    names = sorted((c if c != "_c0" else "" for c in LABELLED_SCHEMA.fieldNames()), reverse=True)
    file = tmp_path / "rows.csv"
    file.write_text(",".join(names) + "\n" + ",".join(values.get(c, "") for c in names) + "\n", encoding="utf-8")
    (row,) = loads.load_labelled_csv(spark, {"train": str(file)}, f"{tmp_path}/table").collect()
    assert (row.dataset, row._c0, row.merchant, row.category, row.job, row.zip, row.is_fraud) == ("train", 7, ' a "b", c\nd ', "", None, "00501", 1)
    assert row.amt != row.amt
    file.write_text("zip,amt\n1,2\n")
    with pytest.raises(ValueError, match="merchant"):
        loads.load_labelled_csv(spark, {"train": str(file)}, f"{tmp_path}/table")
