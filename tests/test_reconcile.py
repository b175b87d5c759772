"""Source/scored reconciliation, table replacement and backfill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import reconcile, scoring, sync
from cardsentry.plans import reconcile as jobs
from cardsentry.plans.common import working_scored_table
from cardsentry.sources.tables import read_scored, write_load
from cardsentry.sources.workspace import job_dir
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.attach_verdicts, reconcile.ATTACH_VERDICTS_SQL),
    (jobs.unscored_by_hour, reconcile.UNSCORED_BY_HOUR_SQL),
    (jobs.dedupe_scored_table, reconcile.DEDUPE_SCORED_TABLE_SQL),
    (jobs.amount_mismatches, reconcile.AMOUNT_MISMATCHES_SQL),
    (jobs.sync_scored_table, sync.SYNC_SCORED_TABLE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder_name, job, sql):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_row_ids_are_unique(spark, odd):
    df = jobs.row_ids(spark, odd)
    total = spark.read.parquet(f"{odd}/scored_txns.parquet").count()
    assert df.count() == total and df.select("row_id").distinct().count() == total


def test_backfill_appends_once(spark, sf001):
    con = duck(sf001)
    path = working_scored_table(spark, sf001, f"{job_dir(spark, 'test_backfill')}/scored")
    before = read_scored(spark, path).count()
    first = jobs.backfill_unscored_source(spark, sf001, table=path)
    assert_same_rows(spark_rows(first), duck_rows(con, scoring.BACKFILL_UNSCORED_SOURCE_SQL))
    second = jobs.backfill_unscored_source(spark, sf001, table=path)
    assert second.count() == 0
    assert read_scored(spark, path).count() == before + first.count()


def test_a_stored_table_is_deduplicated_and_folded_in_place(spark, odd):
    path = working_scored_table(spark, odd, f"{job_dir(spark, 'test_fold')}/scored")
    stored = spark_rows(spark.read.parquet(f"{odd}/scored_txns.parquet"))
    assert_same_rows(spark_rows(jobs.compact_scored_table(spark, path)), stored)
    distinct = duck_rows(duck(odd), reconcile.DEDUPE_SCORED_TABLE_SQL)
    assert len(distinct) < len(stored)
    assert_same_rows(spark_rows(jobs.dedupe_scored_table(spark, odd, table=path)), distinct)
    assert_same_rows(spark_rows(jobs.compact_scored_table(spark, path)), distinct)


def test_history_load_is_idempotent(spark, sf001):
    path = f"{job_dir(spark, 'test_history_load')}/scored"
    working_scored_table(spark, sf001, path)
    working_scored_table(spark, sf001, path)
    assert read_scored(spark, path).count() == spark.read.parquet(f"{sf001}/scored_txns.parquet").count()


def test_anti_join_ignores_null_ids(spark):
    src = spark.createDataFrame([(None, 1.0), ("a", 2.0), ("b", 3.0)], "trans_num string, amt double")
    scored = spark.createDataFrame([(None,), ("a",)], "trans_num string")
    assert [r.trans_num for r in reconcile.unscored(src, scored).collect()] == ["b"]


def test_dedupe_keeps_corrections(spark):
    rows = [("a", 1.0, 0), ("a", 1.0, 0), ("a", 2.0, 0), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "trans_num string, amt double, is_fraud int")
    for f in reconcile.SCORED_COLUMNS:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(None).cast("string"))
    out = reconcile.dedupe_rows(df)
    assert sorted((r.trans_num or "", r.amt or 0.0) for r in out.collect()) == [("", 0.0), ("a", 1.0), ("a", 2.0)]


def test_syncing_again_changes_nothing(spark, odd):
    path = working_scored_table(spark, odd, f"{job_dir(spark, 'test_sync')}/scored")
    first = spark_rows(jobs.sync_scored_table(spark, odd, table=path))
    assert_same_rows(first, duck_rows(duck(odd), sync.SYNC_SCORED_TABLE_SQL))
    assert_same_rows(spark_rows(jobs.sync_scored_table(spark, odd, table=path)), first)


def test_a_sync_stopped_midway_leaves_the_old_table(spark, odd, monkeypatch):
    path = working_scored_table(spark, odd, f"{job_dir(spark, 'test_sync_stop')}/scored")
    before = spark_rows(read_scored(spark, path))

    def write_and_stop(*args, **options):
        write_load(*args, **options)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("cardsentry.sources.tables.write_load", write_and_stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.sync_scored_table(spark, odd, table=path)
    assert_same_rows(spark_rows(read_scored(spark, path)), before)
