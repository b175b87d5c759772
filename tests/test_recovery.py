"""Refused change messages repaired and scored, against a plain Python repair."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from cardsentry.operators.repair import repaired_value
from cardsentry.plans import ingest
from cardsentry.plans.common import frozen_forest
from cardsentry.sources.workspace import job_dir
from cardsentry.streaming import recovery
from cardsentry.streaming.scorer import ScoringSinks
from conftest import spark_rows, tables_dir
from test_cdc import WIRE, _records, _refuse, classify_py

NUMBER = {"int": r"-?(0|[1-9]\d*)", "double": r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"}


def repair_py(value):
    try:
        message = json.loads(value, parse_constant=_refuse)
    except (TypeError, ValueError):
        return value
    if not isinstance(message, dict):
        return value
    if "payload" not in message and isinstance(message.get("after"), dict):
        message = {"payload": message}
    payload = message.get("payload")
    after = payload.get("after") if isinstance(payload, dict) else None
    if isinstance(after, dict):
        for name, kind in WIRE.items():
            text = after.get(name)
            if kind != "string" and isinstance(text, str) and re.fullmatch(NUMBER[kind], text, re.ASCII):
                after[name] = json.loads(text)
    return json.dumps(message)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_recovers_what_a_plain_repair_makes_acceptable(spark, folder_name):
    folder = tables_dir(folder_name)
    expected = Counter()
    for r in _records(folder):
        if classify_py(r["value"])[0]:
            reason, _, image = classify_py(repair_py(r["value"]))
            if reason is None:
                expected[image["trans_num"], image["amt"], image["cc_num"], image["unix_time"], image["merch_long"]] += 1
    assert expected
    found = ingest.recover_rejected_changes(spark, folder)
    assert Counter(map(tuple, found.select("trans_num", "amt", "cc_num", "unix_time", "merch_long").collect())) == expected
    assert found.where("is_fraud IS NULL").count() == 0


AFTER = {"trans_date_trans_time": 1_700_000_000_000_000, "cc_num": 1, "amt": 2.5, "lat": 1.0, "long": 2.0, "city_pop": 3,
         "trans_num": "t", "unix_time": 4, "merch_lat": 5.0, "merch_long": 6.0, "dob": 7, "first": "A", "last": "B"}


def _message(**after):
    return json.dumps({"payload": {"op": "c", "after": AFTER | after}})


# Messages made up for the test, each with whether it can be recovered.
MADE_UP = [
    (_message(amt="12.50"), True),
    (_message(amt="1e2", dob="-7", trans_date_trans_time="1700000000000000"), True),
    (json.dumps({"after": AFTER}), True),
    (json.dumps({"op": "u", "after": AFTER | {"city_pop": "3"}}), True),
    (json.dumps({"op": "d", "after": AFTER}), False),
    (json.dumps({"payload": None, "after": AFTER}), False),
    (json.dumps([{"after": AFTER}]), False),
    (_message(city_pop="3.0"), False),
    (_message(city_pop="99999999999"), False),
    (_message(amt=" 1"), False),
    (_message(amt="012"), False),
    (_message(amt="1e999"), False),
    (_message(amt="NaN"), False),
    (_message(amt=""), False),
    (_message(amt="1", merchant=5), False),
    (_message(amt="1", trans_num=None), False),
    (_message(amt="1") + "}", False),
    (None, False),
    ("", False),
]


def _quarantine(spark, name):
    sinks = ScoringSinks.under(job_dir(spark, name))
    rows = [(0, i, value, "malformed") for i, (value, _) in enumerate(MADE_UP)]
    rows.append(rows[0])  # a copy of a record
    sinks.ensure(spark)
    ingest.write_load(spark.createDataFrame(rows, ingest.REJECT_SCHEMA), sinks.rejects, "test")
    return sinks


def test_only_faults_of_form_are_repaired_and_only_once(spark, odd):
    sinks, forest = _quarantine(spark, "test_recovery"), frozen_forest(spark, odd)
    first = spark_rows(recovery.recover_rejects(spark, sinks, forest))
    marked = {r.kafka_offset for r in recovery.read_quarantine(spark, sinks).where("recovered").collect()}
    assert marked == {i for i, (_, good) in enumerate(MADE_UP) if good}
    assert len(first) == len(marked) + 1
    for _ in range(2):
        assert Counter(spark_rows(recovery.recover_rejects(spark, sinks, forest))) == Counter(first)
        assert Counter(spark_rows(sinks.read_scored(spark))) == Counter(first)
        assert sinks.read_outbox(spark).count() == len(first)


def test_a_run_stopped_before_it_appended_is_completed(spark, odd, monkeypatch):
    sinks, forest = _quarantine(spark, "test_recovery_stop"), frozen_forest(spark, odd)
    with monkeypatch.context() as patch:
        patch.setattr(recovery, "build_alerts", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.recover_rejects(spark, sinks, forest)
    rows = recovery.recover_rejects(spark, sinks, forest).count()
    assert rows == sinks.read_scored(spark).count() == sinks.read_outbox(spark).count() == 5


def test_texts_that_look_like_fields_are_left_alone(spark):
    text = json.dumps({"payload": {"after": {"merchant": 'say "amt": "5"', "job": "amt"}}})
    assert spark.createDataFrame([(text,)], "value string").select(repaired_value()).first()[0] == text
