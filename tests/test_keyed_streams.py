"""The source mirror, card bursts, alert delivery and model switches: any order, replays and stops midway."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from cardsentry.operators import delivery
from cardsentry.plans import alerts, models, streams
from cardsentry.schemas import CHANGE_RECORD_SCHEMA, FEATURES
from cardsentry.sources.changes import read_change_stream
from cardsentry.sources.models import model_in_use, promote_model
from cardsentry.sources.tables import read_written
from cardsentry.streaming import keyed, switching
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

DRAINED = {"availableNow": True}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (streams.stream_mirror_source, keyed.STREAM_MIRROR_SOURCE_SQL),
    (streams.stream_card_bursts, keyed.STREAM_CARD_BURSTS_SQL),
    (alerts.alert_delivery, delivery.ALERT_DELIVERY_SQL),
], ids=["mirror", "bursts", "delivery"])
def test_matches_reference_sql(spark, folder_name, job, sql):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def change(offset, op, trans_num, lsn, minute=0, **after):
    """A made-up change record; ``minute`` is its event time."""
    row = dict.fromkeys(FEATURES, 1) | {"trans_num": trans_num, "cc_num": 4, "trans_date_trans_time": minute * 60_000_000} | after
    payload = {"op": op, "source": {"lsn": lsn}, "before": row if op == "d" else None, "after": None if op == "d" else row}
    return 0, offset, dt.datetime(2026, 1, 20), "t", json.dumps({"payload": payload})


def feed(spark, folder, *records):
    spark.createDataFrame(list(records), CHANGE_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return read_change_stream(spark, folder)


def fail_once(failed):
    """A callback that breaks the first micro-batch it sees, after its rows are written."""
    def on_written(batch_id):
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped for the test")
    return on_written


def test_an_old_change_does_not_revive_a_deleted_row(spark, tmp_path):
    topic, table, checkpoint = f"{tmp_path}/topic", f"{tmp_path}/mirror", f"{tmp_path}/checkpoint"
    run = lambda *records, **options: keyed.start_mirror(feed(spark, topic, *records), table, checkpoint, trigger=DRAINED, **options).awaitTermination()
    rows = lambda: {r.trans_num: r.amt for r in keyed.read_mirror(spark, table).collect()}
    with pytest.raises(StreamingQueryException):
        run(change(1, "u", "a", 5, amt=2.5), change(2, "d", "b", 9), on_written=fail_once([]))
    run(change(3, "c", "a", 1, amt=1.0), change(4, "c", "b", 2), change(5, "c", "c", 3, amt=None))
    assert rows() == {"a": 2.5, "c": None}
    keyed.fold_mirror(spark, table)
    run(change(6, "u", "b", 8), change(7, "u", "a", None, amt=7.0), change(8, "d", "c", 4))
    assert rows() == {"a": 2.5}


def test_a_late_payment_joins_two_bursts(spark, tmp_path):
    topic, table, checkpoint = f"{tmp_path}/topic", f"{tmp_path}/payments", f"{tmp_path}/checkpoint"
    run = lambda *records: keyed.start_card_bursts(feed(spark, topic, *records), table, checkpoint, trigger=DRAINED).awaitTermination()
    bursts = lambda: [(r.first_time.hour, r.last_time.hour, r.txns) for r in keyed.read_card_bursts(spark, table).orderBy("first_time").collect()]
    run(*[change(m, "c", f"t{m}", m, m) for m in (0, 59, 119, 230, 231, 290)])
    assert bursts() == [(0, 1, 3), (3, 4, 3)]
    run(change(300, "c", "late", 300, 175), change(301, "u", "t0", 301, 0))
    assert bursts() == [(0, 4, 7)]
    keyed.fold_card_payments(spark, table)
    assert bursts() == [(0, 4, 7)]


def test_refused_and_failed_alerts_stay_pending(spark, tmp_path):
    def fussy(message):
        """Stands in for a chat client."""
        if message == "broken":
            raise OSError("no answer")
        return message != "refused"

    outbox = spark.createDataFrame([(i, "t", m) for i, m in enumerate(["a", "refused", "broken", "b", None, "sent"])] + [(0, "t", "a")], "alert_id long, trans_num string, message string")
    earlier = spark.createDataFrame([(5, True), (5, False), (3, False), (99, True)], "alert_id long, accepted boolean")
    send = lambda sender: {r.alert_id: r.accepted for r in delivery.deliver(outbox, earlier, f"{tmp_path}/log", sender, portion=2).collect()}
    assert send(fussy) == {0: True, 1: False, 2: None, 3: True}
    assert send(lambda message: True) == {1: True, 2: True}
    assert send(fussy) == {}
    assert read_written(spark, f"{tmp_path}/log", delivery.ATTEMPT_SCHEMA).count() == 6


def test_a_replayed_batch_keeps_its_model(spark, sf001, tmp_path):
    nodes = spark.read.parquet(f"{sf001}/forest_nodes.parquet")
    store, topic = f"{tmp_path}/store", f"{tmp_path}/topic"
    assert model_in_use(spark, store) is None
    promote_model(spark, store, "old", nodes.where("treeID < 3"))
    with pytest.raises(ValueError):  # no forest: its root is missing
        promote_model(spark, store, "broken", nodes.where("treeID = 3 AND nodeData.id > 0"))
    run = lambda *records, **options: switching.start_switching_scorer(
        feed(spark, topic, *records), store, f"{tmp_path}/verdicts", f"{tmp_path}/checkpoint", trigger=DRAINED, **options).awaitTermination()
    with pytest.raises(StreamingQueryException):
        run(change(1, "c", "a", 1), on_written=fail_once([]))
    promote_model(spark, store, "new", nodes)
    run(change(2, "c", "b", 2))
    assert {r.trans_num: r.model for r in switching.read_verdicts(spark, f"{tmp_path}/verdicts").collect()} == {"a": "old", "b": "new"}


def test_a_model_is_promoted_only_if_it_is_better(spark, sf001, tmp_path):
    rows = {r.model: r for r in models.promote_fraud_model(spark, sf001, f"{tmp_path}/store").collect()}
    better = rows["new"].f1 > rows["current"].f1
    assert (rows["new"].chosen, rows["current"].chosen) == (better, not better)
    assert model_in_use(spark, f"{tmp_path}/store").number == int(better)


def test_a_history_without_fraud_cannot_train_a_model(spark, sf001, tmp_path):
    for table in ("fraud_train", "fraud_test", "forest_nodes"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows.where("is_fraud = 0") if "is_fraud" in rows.columns else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ValueError, match="no training rows"):
        models.promote_fraud_model(spark, str(tmp_path), f"{tmp_path}/store")
    assert model_in_use(spark, f"{tmp_path}/store").name == "first"
