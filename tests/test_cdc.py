"""Change-message decoding against an independent Python classifier, plus hand-made edge messages."""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardsentry.operators import cdc
from cardsentry.schemas import CHANGE_RECORD_SCHEMA, FEATURES, WIRE_SCHEMA
from cardsentry.sources.changes import read_changes
from cardsentry.sources.tables import table_path

_KINDS = {"LongType()": "int", "IntegerType()": "int", "DoubleType()": "double", "StringType()": "string"}
WIRE = {f.name: _KINDS[repr(f.dataType)] for f in WIRE_SCHEMA.fields}
INT_RANGE = {"city_pop": 2**31}


def _typed(name, v):
    """Value of an after field in wire form, or raise ValueError when the JSON type is wrong."""
    kind = WIRE[name]
    if v is None:
        return None
    if kind == "string":
        if not isinstance(v, str):
            raise ValueError
        return v
    if isinstance(v, bool):
        raise ValueError
    if kind == "int":
        if not isinstance(v, int) or abs(v) >= INT_RANGE.get(name, 2**63):
            raise ValueError
        return v
    if isinstance(v, str):
        if v == "NaN":
            return float("nan")
        raise ValueError
    if not isinstance(v, (int, float)) or math.isinf(v):
        raise ValueError
    return float(v)


def _refuse(constant):
    raise ValueError(constant)


def classify_py(value):
    """(reason or None, op, wire after-image) following the refusal rules, written independently of Spark."""
    if value is None:
        return "tombstone", None, None
    try:
        doc = json.loads(value, parse_constant=_refuse)
    except ValueError:
        return "malformed", None, None
    payload = doc.get("payload") if isinstance(doc, dict) else None
    if not isinstance(payload, dict):
        return "no_after_image", None, None
    op = payload.get("op")
    after = payload.get("after")
    if after is not None and not isinstance(after, dict):
        return "malformed", None, None
    image = None
    if after is not None:
        try:
            image = {k: _typed(k, after.get(k)) for k in WIRE}
        except ValueError:
            return "malformed", None, None
    if op is not None and op not in ("c", "r", "u", "d"):
        return "malformed", None, None
    if op == "d":
        return "delete", op, None
    if image is None:
        return "no_after_image", op, None
    if image["trans_num"] is None:
        return "missing_id", op, None
    if any(image[f] is None or (isinstance(image[f], float) and math.isnan(image[f])) for f in FEATURES):
        return "invalid_feature", op, None
    return None, op, image


def _records(folder):
    return pq.read_table(table_path(folder, "change_events")).to_pylist()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_record_accepted_or_refused_as_the_rules_say(spark, folder_name, request):
    from conftest import tables_dir

    folder = tables_dir(folder_name)
    records = _records(folder)
    expected_rejects, expected_accepts = Counter(), Counter()
    for r in records:
        reason, op, image = classify_py(r["value"])
        if reason:
            expected_rejects[(r["kafka_partition"], r["kafka_offset"], r["value"], reason)] += 1
        else:
            expected_accepts[(r["kafka_partition"], r["kafka_offset"], op, *[image[k] for k in WIRE])] += 1

    changes = read_changes(spark, table_path(folder, "change_events"))
    rejects = Counter(tuple(x) for x in cdc.reject_changes(changes).collect())
    accepts = Counter(tuple(x) for x in cdc.decode_changes(changes).collect())
    assert rejects == expected_rejects
    assert accepts == expected_accepts
    assert sum(rejects.values()) + sum(accepts.values()) == len(records)

    counts = {r.outcome: r.records for r in cdc.outcome_counts(changes).collect()}
    assert sum(counts.values()) == len(records)
    assert counts.get("scored", 0) == sum(accepts.values())


# The messages below are made up for the test.
_AFTER = {
    "trans_date_trans_time": 1704067207999999, "cc_num": 4000000000000008, "merchant": "merchant_0",
    "category": "fuel", "amt": 6.55, "first": "Sam", "last": "Doe", "gender": "F", "street": "9 Main St",
    "city": "Springfield", "state": "MA", "zip": "01101", "lat": 42.1, "long": -72.59, "city_pop": 155000,
    "job": "Surveyor", "dob": -7305, "trans_num": "cfcd2084-95d5-65ef-66e7-dff9f98764da",
    "unix_time": 1704067207, "merch_lat": 42.36, "merch_long": -71.06,
}


def _msg(op="c", **changes):
    after = {**_AFTER, **changes}
    payload = {"before": None, "after": after, "source": {}, "ts_ms": 1}
    if op is not None:
        payload["op"] = op
    return json.dumps({"payload": payload})


EDGE_CASES = [
    (None, "tombstone"),
    ('{"payload": {"op": "c", "after": {"amt": 1.5', "malformed"),
    ("\x00\x01heartbeat", "malformed"),
    ("", "malformed"),
    (_msg(amt="1.5"), "malformed"),
    (_msg(amt="Infinity"), "malformed"),
    (_msg(op="x"), "malformed"),
    # Made-up values that imitate the list in which a value is parsed.
    ('{}], "messages": [' + _msg(), "malformed"),
    ('{}], "\\u006dessages": [' + _msg(), "malformed"),
    (_msg() + ', {"end": 1}]} junk', "malformed"),
    (_msg() + ', {"end": true}]} junk', "malformed"),
    (_msg() + " and more", "malformed"),
    (_msg() + _msg(), "malformed"),
    (_msg() + ", " + _msg(), "malformed"),
    (_msg() + ', "x": 1', "malformed"),
    (_msg() + "]} ", "malformed"),
    (_msg().replace('"', "'"), "malformed"),
    (_msg(amt=float("nan")), "malformed"),
    (_msg(zip=1101), "malformed"),
    (_msg(trans_num=True), "malformed"),
    (_msg(street={"name": "Main St"}), "malformed"),
    ("[1, 2]", "no_after_image"),
    ("5", "no_after_image"),
    ("null", "no_after_image"),
    ('{"payload": "x"}', "no_after_image"),
    ("[1, 2] and more", "malformed"),
    (" " + _msg() + "\n", None),
    (json.dumps({"payload": {"op": "d", "before": _AFTER, "after": None}}), "delete"),
    (json.dumps({"payload": {"op": "c", "after": None}}), "no_after_image"),
    (json.dumps({"before": None, "after": _AFTER, "op": "c"}), "no_after_image"),
    (_msg(trans_num=None), "missing_id"),
    (_msg(amt=None), "invalid_feature"),
    (_msg(amt="NaN"), "invalid_feature"),
    (_msg(city_pop=None), "invalid_feature"),
    (_msg(), None),
    (_msg(op=None), None),
    (_msg(op="r", device_id="pos-1"), None),
    (_msg(op="u", job=None), None),
]


def test_edge_messages(spark):
    rows = [(0, i, None, "cdc.public.transactions", v) for i, (v, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, CHANGE_RECORD_SCHEMA)
    got = {r.kafka_offset: r.reason for r in cdc.classify(df).select("kafka_offset", "reason").collect()}
    assert {v: got[i] for i, (v, _) in enumerate(EDGE_CASES)} == dict(EDGE_CASES)


def test_normalised_example(spark):
    df = spark.createDataFrame([(0, 0, None, "t", _msg(first=None))], CHANGE_RECORD_SCHEMA)
    row = cdc.normalised_changes(cdc.classify(df)).first()
    assert str(row.trans_date_trans_time) == "2024-01-01 00:00:07"
    assert str(row.dob) == "1950-01-01"
    assert row.full_name == "Doe"
    assert row.merchant == "merchant_0"


def test_json_is_parsed_once_per_record(spark, sf001):
    plan = cdc.decode_changes(read_changes(spark, table_path(sf001, "change_events")))._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("from_json") == 1


SQL_CASES = [
    ("decode", cdc.DECODE_CHANGE_EVENTS_SQL),
    ("reject", cdc.REJECT_CHANGE_EVENTS_SQL),
    ("normalise", cdc.NORMALISE_AFTER_IMAGES_SQL),
    ("outcomes", cdc.INGEST_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, folder_name, name, sql):
    from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir

    folder = tables_dir(folder_name)
    changes = read_changes(spark, table_path(folder, "change_events"))
    jobs = {
        "decode": lambda: cdc.decode_changes(changes),
        "reject": lambda: cdc.reject_changes(changes),
        "normalise": lambda: cdc.normalised_changes(cdc.classify(changes)),
        "outcomes": lambda: cdc.outcome_counts(changes),
    }
    assert_same_rows(spark_rows(jobs[name]()), duck_rows(duck(folder), sql))


def test_kafka_rows_map_to_change_records(spark):
    import datetime as dt

    from cardsentry.sources.changes import kafka_records

    # A made-up row shaped like the Kafka source's output.
    ts = dt.datetime(2026, 1, 19, 0, 5, 39)
    raw = spark.createDataFrame(
        [(b"k", _msg().encode("utf-8"), "cdc.public.transactions", 3, 42, ts, 0), (None, None, "t", 0, 1, ts, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records = kafka_records(raw)
    assert records.schema == CHANGE_RECORD_SCHEMA
    reasons = [r.reason for r in cdc.classify(records).orderBy("kafka_offset").collect()]
    assert reasons == ["tombstone", None]
