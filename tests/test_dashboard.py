"""Dashboard queries: DuckDB reference SQL on the tables, and hand-made window boundaries."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cardsentry.operators import alerts, monitor
from cardsentry.plans import dashboard
from cardsentry.schemas import SCORED_SCHEMA
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (dashboard.fraud_cases_24h, monitor.FRAUD_CASES_24H_SQL, False),
    (dashboard.fraud_rate_24h, monitor.FRAUD_RATE_24H_SQL, False),
    (dashboard.fraud_per_hour, monitor.FRAUD_PER_HOUR_SQL, True),
    (dashboard.hourly_fraud_rate, monitor.HOURLY_FRAUD_RATE_SQL, True),
    (dashboard.latest_fraud, monitor.LATEST_FRAUD_SQL, True),
    (dashboard.alert_messages, alerts.ALERT_MESSAGES_SQL, False),
    (dashboard.fraud_by_category_24h, monitor.FRAUD_BY_CATEGORY_24H_SQL, True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder_name, job, sql, ordered):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql), ordered=ordered)


def _scored(spark, rows):
    """Scored-table rows made up for the test; unspecified columns are null."""
    base = {f.name: None for f in SCORED_SCHEMA.fields}
    full = [tuple({**base, **r}[f.name] for f in SCORED_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, SCORED_SCHEMA)


AS_OF = "2026-02-01 00:00:00"
T0 = dt.datetime(2026, 2, 1)


def test_window_boundaries(spark):
    edge = T0 - dt.timedelta(hours=24)
    df = _scored(spark, [
        {"trans_date_trans_time": edge, "is_fraud": 1, "trans_num": "a"},
        {"trans_date_trans_time": T0 + dt.timedelta(hours=5), "is_fraud": 1, "trans_num": "b"},
    ])
    assert monitor.fraud_cases(df, AS_OF).first().fraud_cases == 1
    hours = [(r.txn_hour, r.fraud_count) for r in monitor.fraud_per_hour(df, AS_OF).collect()]
    assert hours == [(edge, 1), (T0 + dt.timedelta(hours=5), 1)]


def test_empty_window(spark):
    df = _scored(spark, [{"trans_date_trans_time": dt.datetime(2020, 1, 1), "is_fraud": 1, "trans_num": "a"}])
    assert monitor.fraud_cases(df, AS_OF).first().fraud_cases == 0
    assert monitor.fraud_rate(df, AS_OF).first().fraud_rate is None
    assert monitor.fraud_per_hour(df, AS_OF).count() == 0


def test_null_verdict_counts_in_the_divisor_only(spark):
    t = T0 - dt.timedelta(hours=1)
    df = _scored(spark, [{"trans_date_trans_time": t, "is_fraud": 1}, {"trans_date_trans_time": t, "is_fraud": None}])
    assert monitor.fraud_rate(df, AS_OF).first().fraud_rate == 50.0


def test_latest_fraud_breaks_ties_by_id(spark):
    t = T0 - dt.timedelta(hours=1)
    rows = [{"trans_date_trans_time": t, "is_fraud": 1, "trans_num": f"id{i:02d}"} for i in range(12, 0, -1)]
    rows.append({"trans_date_trans_time": None, "is_fraud": 1, "trans_num": "aaa"})
    got = [r.trans_num for r in monitor.latest_fraud(_scored(spark, rows)).collect()]
    assert got == [f"id{i:02d}" for i in range(1, 11)]


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = dashboard.fraud_cases_24h(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trans_date_trans_time" in plan.split("PushedFilters")[1][:400]


def test_alerts_are_delivered_once_each_from_the_executors(spark, sf001):
    sent = spark.sparkContext.accumulator(0)

    def fake_sender(message):
        # Stands in for a chat client; it only counts the calls.
        sent.add(1)

    messages = dashboard.alert_messages(spark, sf001)
    alerts.deliver_alerts(messages, fake_sender)
    assert sent.value == messages.count()


def test_written_scored_table_prunes_days(spark, sf001):
    from cardsentry.plans.common import working_scored_table
    from cardsentry.sources.tables import read_scored
    from cardsentry.sources.workspace import job_dir

    path = working_scored_table(spark, sf001, f"{job_dir(spark, 'test_pruning')}/scored")
    table = read_scored(spark, path, keep_partitions=True)
    counted = monitor.fraud_cases(table)
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)  # show all partition filters
    try:
        plan = counted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^\]]*\(txn_date#\d+ >= \d{4}-\d\d-\d\d\)", plan)
    assert counted.first().fraud_cases == dashboard.fraud_cases_24h(spark, sf001).first().fraud_cases


def test_category_key(spark):
    from cardsentry.functions.columns import category_key

    # Made-up category spellings.
    df = spark.createDataFrame([("FUEL",), (" grocery ",), ("online retail",), ("online_retail",), ("  ",), (None,)], "c string")
    got = [r.k for r in df.select(category_key("c").alias("k")).collect()]
    assert got == ["fuel", "grocery", "online_retail", "online_retail", None, None]
