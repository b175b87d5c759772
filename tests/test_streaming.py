"""The change-stream scorer and live aggregates: stream equals batch, replays add nothing."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators import alerts, cdc, scoring
from cardsentry.plans import streams
from cardsentry.plans.common import frozen_forest
from cardsentry.schemas import CHANGE_RECORD_SCHEMA
from cardsentry.sources.changes import read_changes
from cardsentry.sources.tables import fold_loads, read_written, replace_table, table_path, write_load
from cardsentry.sources.workspace import job_dir
from cardsentry.streaming import live, scorer
from cardsentry.streaming.live import read_first_copies, start_first_copies
from cardsentry.streaming.scorer import ScoringSinks, batch_writer, deliver_outbox, prepare_changes, run_until_drained
from conftest import assert_same_rows, spark_rows


def _batch_scored(spark, folder):
    changes = read_changes(spark, table_path(folder, "change_events"))
    return scoring.score_rows(cdc.normalised_changes(cdc.classify(changes)), frozen_forest(spark, folder))


def test_stream_equals_batch(spark, sf001):
    expected = spark_rows(_batch_scored(spark, sf001))
    assert_same_rows(spark_rows(streams.stream_score_changes(spark, sf001)), expected)


def test_a_large_batch_is_written_by_several_tasks(spark, sf001, tmp_path):
    changes = read_changes(spark, table_path(sf001, "change_events")).repartition(8)
    sinks = ScoringSinks.under(str(tmp_path))
    sinks.ensure(spark)
    batch_writer(sinks, "s-test", bytes_per_file=100_000)(prepare_changes(changes, frozen_forest(spark, sf001)), 0)
    outbox = sinks.read_outbox(spark)
    assert outbox.select(F.input_file_name()).distinct().count() > 3
    assert_same_rows(spark_rows(outbox), spark_rows(alerts.build_alerts(_batch_scored(spark, sf001))))


def test_large_source_files_beside_small_ones_are_shared_by_the_writing_tasks(spark, sf001, tmp_path):
    changes = read_changes(spark, table_path(sf001, "change_events"))
    few_large = changes.repartition(4)
    many_small = changes.limit(60).repartition(60)
    sinks = ScoringSinks.under(str(tmp_path))
    sinks.ensure(spark)
    batch_writer(sinks, "s-test", bytes_per_file=100_000)(
        prepare_changes(few_large.unionByName(many_small), frozen_forest(spark, sf001)), 0)
    per_task = [r["count"] for r in sinks.read_outbox(spark).groupBy(F.input_file_name()).count().collect()]
    assert max(per_task) < 2 * sum(per_task) / len(per_task)
    assert sum(per_task) >= len(_batch_scored(spark, sf001).collect())


def test_outbox_has_one_message_per_scored_row(spark, sf001):
    expected = spark_rows(alerts.build_alerts(_batch_scored(spark, sf001)))
    assert_same_rows(spark_rows(streams.stream_alert_outbox(spark, sf001)), expected)


def test_append_keeps_earlier_rows(spark, sf001):
    history = spark_rows(spark.read.parquet(f"{sf001}/scored_txns.parquet"))
    appended = spark_rows(streams.append_scored_rows(spark, sf001))
    assert Counter(appended) == Counter(history) + Counter(spark_rows(_batch_scored(spark, sf001)))


def test_replayed_and_empty_batches_add_nothing(spark, sf001):
    sinks = ScoringSinks.under(job_dir(spark, "test_replay"))
    sinks.ensure(spark)
    forest = frozen_forest(spark, sf001)
    write = batch_writer(sinks, "s-test")
    batch = read_changes(spark, table_path(sf001, "change_events"))
    write(prepare_changes(batch, forest), 0)
    once = sinks.read_scored(spark).count(), sinks.read_rejects(spark).count(), sinks.read_outbox(spark).count()
    write(prepare_changes(batch, forest), 0)
    write(prepare_changes(spark.createDataFrame([], CHANGE_RECORD_SCHEMA), forest), 1)
    again = sinks.read_scored(spark).count(), sinks.read_rejects(spark).count(), sinks.read_outbox(spark).count()
    assert once == again
    assert once[0] == once[2] and once[0] + once[1] == batch.count()


def test_live_hourly_fraud_equals_batch(spark, sf001):
    scored = _batch_scored(spark, sf001).where(F.col("is_fraud") == 1)
    expected = Counter()
    for r in scored.select("trans_date_trans_time").collect():
        t = r.trans_date_trans_time
        expected[t.replace(minute=0, second=0, microsecond=0)] += 1
    got = {r.txn_hour: r.fraud_count for r in streams.stream_fraud_per_hour(spark, sf001).collect()}
    assert got == dict(expected)


def test_stream_dedupe_keeps_earliest_copy(spark, odd):
    rows = read_changes(spark, table_path(odd, "change_events")).collect()
    best = {}
    for r in rows:
        if r.value is None:
            continue
        key = (r.kafka_ts, r.kafka_partition, r.kafka_offset)
        if r.value not in best or key < best[r.value][0]:
            best[r.value] = (key, r)
    expected = Counter((r.kafka_partition, r.kafka_offset, r.kafka_ts, r.value) for _, r in best.values())
    got = Counter(tuple(r) for r in streams.stream_dedupe_changes(spark, odd).collect())
    assert got == expected
    batch = Counter(tuple(r) for r in live.first_copies(read_changes(spark, table_path(odd, "change_events"))).collect())
    assert batch == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_streams_match_reference_sql(spark, folder_name):
    from conftest import duck, duck_rows, tables_dir

    sf001 = tables_dir(folder_name)
    con = duck(sf001)
    for job, sql in [
        (streams.stream_score_changes, scorer.STREAM_SCORE_CHANGES_SQL),
        (streams.stream_alert_outbox, scorer.STREAM_ALERT_OUTBOX_SQL),
        (streams.append_scored_rows, scorer.APPEND_SCORED_ROWS_SQL),
        (streams.stream_fraud_per_hour, live.STREAM_FRAUD_PER_HOUR_SQL),
        (streams.stream_dedupe_changes, live.STREAM_DEDUPE_CHANGES_SQL),
    ]:
        assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(con, sql))


def test_micro_batch_scoring_needs_no_shuffle(spark, sf001):
    changes = read_changes(spark, table_path(sf001, "change_events"))
    plan = prepare_changes(changes, frozen_forest(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1


def test_fresh_model_scores_every_accepted_record(spark, sf001):
    scored = streams.train_and_score_changes(spark, sf001)
    accepted = cdc.decode_changes(read_changes(spark, table_path(sf001, "change_events")))
    keys = Counter(r.trans_num for r in scored.select("trans_num").collect())
    assert keys == Counter(r.trans_num for r in accepted.select("trans_num").collect())
    assert {r.is_fraud for r in scored.select("is_fraud").distinct().collect()} <= {0, 1}


def test_outbox_delivery_sends_each_alert_once(spark, sf001):
    work = job_dir(spark, "test_delivery")
    sinks = ScoringSinks.under(work)
    sinks.ensure(spark)
    write = batch_writer(sinks, "s-test")
    changes = read_changes(spark, table_path(sf001, "change_events"))
    write(prepare_changes(changes, frozen_forest(spark, sf001)), 0)
    send = lambda message: True  # stands in for a chat client
    assert deliver_outbox(spark, sinks, f"{work}/log", send).count() == sinks.read_outbox(spark).distinct().count() > 0
    assert deliver_outbox(spark, sinks, f"{work}/log", send).count() == 0


@pytest.fixture
def made_up_topic(spark, tmp_path):
    """Two accepted changes and a delete, the latter two with a birth day that fits no date (made up for the test)."""
    after = {"trans_num": "a-1", "amt": 1.0, "lat": 1.0, "long": 1.0, "city_pop": 1, "unix_time": 1, "merch_lat": 1.0, "merch_long": 1.0, "dob": 3}
    values = [
        {"payload": {"op": "c", "after": after}},
        {"payload": {"op": "c", "after": after | {"trans_num": "b-2", "dob": 2147483648}}},
        {"payload": {"op": "d", "after": after | {"dob": 2147483648}}},
    ]
    rows = [(0, i, dt.datetime(2026, 1, 20), "t", json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CHANGE_RECORD_SCHEMA)


def test_a_birth_day_that_fits_no_date_does_not_stop_the_scorer(spark, sf001, made_up_topic, tmp_path):
    made_up_topic.write.parquet(f"{tmp_path}/change_events.parquet")
    sinks = ScoringSinks.under(f"{tmp_path}/out")
    run_until_drained(streams.change_stream(spark, str(tmp_path)), frozen_forest(spark, sf001), sinks, f"{tmp_path}/checkpoint")
    assert {r.trans_num: r.dob is None for r in sinks.read_scored(spark).collect()} == {"a-1": False, "b-2": True}
    assert [r.reason for r in sinks.read_rejects(spark).collect()] == ["delete"]


def test_the_messages_of_one_large_file_are_shared_by_the_scoring_tasks(spark, sf001, made_up_topic, tmp_path, monkeypatch):
    made_up_topic.crossJoin(spark.range(1000)).drop("id").coalesce(1).write.parquet(f"{tmp_path}/change_events.parquet")
    shares = []

    def count_shares(*_):
        return lambda batch, _: shares.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(scorer, "batch_writer", count_shares)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    try:
        run_until_drained(streams.change_stream(spark, str(tmp_path)), frozen_forest(spark, sf001),
                          ScoringSinks.under(f"{tmp_path}/out"), f"{tmp_path}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert sum(shares) == 3000
    assert len(shares) > 1 and max(shares) < 2 * sum(shares) / len(shares)


def test_a_topic_folder_streams_like_a_single_file(spark, sf001, tmp_path):
    topic = spark.read.parquet(f"{sf001}/change_events.parquet")
    topic.repartition(4).write.parquet(f"{tmp_path}/change_events.parquet")
    as_file = streams.stream_dedupe_changes(spark, sf001)
    assert_same_rows(spark_rows(streams.stream_dedupe_changes(spark, str(tmp_path))), spark_rows(as_file))
    assert as_file.count() > 0
    with pytest.raises(FileNotFoundError):
        streams.change_stream(spark, f"{tmp_path}/nowhere")


def test_a_replay_after_table_replacement_adds_nothing(spark, tmp_path):
    schema = T.StructType([T.StructField("x", T.LongType())])
    path = f"{tmp_path}/table"
    for load in ("s1-0", "s1-1"):
        write_load(spark.range(5).toDF("x"), path, load)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_table(read_written(spark, path, schema).distinct(), path, schema)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    write_load(spark.range(5).toDF("x"), path, "s1-1")
    write_load(spark.range(2).toDF("x"), path, "s1-2")
    assert read_written(spark, path, schema).count() == 7


def test_folding_loads_keeps_every_row_once(spark, tmp_path):
    schema = T.StructType([T.StructField("x", T.LongType())])
    path = f"{tmp_path}/table"
    rows = lambda: sorted(r.x for r in read_written(spark, path, schema).collect())
    loads = lambda: {r.load_id for r in read_written(spark, path, schema, keep_partitions=True).select("load_id").collect()}
    for batch in range(4):
        write_load(spark.range(batch, batch + 2).toDF("x"), path, f"s1-{batch:012d}")
    write_load(spark.range(2).toDF("x"), path, "history")
    before = rows()

    write_load(spark.range(9).toDF("x"), path, "folded-stopped")  # what a run leaves that stops before it publishes
    assert rows() == before

    fold_loads(spark, path, schema)
    assert rows() == before
    assert len(loads()) == 2 and f"s1-{3:012d}" in loads()  # the newest batch may still be replayed
    for batch in (1, 3):
        write_load(spark.range(batch, batch + 2).toDF("x"), path, f"s1-{batch:012d}")
    assert rows() == before
    write_load(spark.range(100, 101).toDF("x"), path, f"s1-{4:012d}")
    fold_loads(spark, path, schema)
    fold_loads(spark, path, schema)
    assert rows() == before + [100]


def test_two_streams_into_one_table_keep_each_others_rows(spark, made_up_topic, tmp_path):
    for name, where in (("one", "kafka_offset = 0"), ("two", "kafka_offset > 0")):
        made_up_topic.where(where).write.parquet(f"{tmp_path}/{name}/change_events.parquet")
        query = start_first_copies(streams.change_stream(spark, f"{tmp_path}/{name}"), f"{tmp_path}/first", f"{tmp_path}/{name}-checkpoint", {"availableNow": True})
        query.awaitTermination()
    assert read_first_copies(spark, f"{tmp_path}/first").count() == 3
