"""Column functions on hand-made edge rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.functions import columns as C


def test_event_time_from_micros(spark):
    df = spark.createDataFrame([(1704067207999999,), (-1500000,), (2147483648000000,), (None,)], "m bigint")
    got = [r.t for r in df.select(C.micros_to_timestamp("m").alias("t")).collect()]
    assert got == [
        dt.datetime(2024, 1, 1, 0, 0, 7),
        dt.datetime(1969, 12, 31, 23, 59, 59),
        dt.datetime(2038, 1, 19, 3, 14, 8),
        None,
    ]
    assert dict(df.select(C.micros_to_timestamp("m").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_birth_date_from_days(spark):
    df = spark.createDataFrame([(-7305,), (0,)], "d bigint")
    assert [r.x for r in df.select(C.days_to_date("d").alias("x")).collect()] == [dt.date(1950, 1, 1), dt.date(1970, 1, 1)]


def test_full_name_and_short_id(spark):
    # Names and ids made up for the test.
    df = spark.createDataFrame([(None, "Doe", "abc"), (None, None, "cfcd2084-95d5-65ef"), ("Sam", "Doe", "-x")],
                               "first string, last string, t string")
    rows = df.select(C.full_name().alias("n"), C.short_id("t").alias("s")).collect()
    assert [(r.n, r.s) for r in rows] == [("Doe", "#abc"), ("", "#cfcd2084"), ("Sam Doe", "#")]


def test_alert_message_for_null_verdict_is_a_confirmation(spark):
    df = spark.createDataFrame([(1, "ab-c"), (0, "x"), (None, "y")], "is_fraud int, trans_num string")
    msgs = [r.m for r in df.select(C.alert_message().alias("m")).collect()]
    assert msgs[0] == "🔻 Please cancel this transaction #ab because it is fraud."
    assert msgs[1] == "🟢 Success: Transaction #x is valid."
    assert msgs[2] == "🟢 Success: Transaction #y is valid."


def test_truncation_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:15.5' AS ts, TIMESTAMP_NTZ'1969-12-31 23:59:59.5' AS old")
        r = df.select(C.hour_of("ts").alias("h"), C.to_second("ts").alias("s"), C.to_second("old").alias("o")).first()
        assert r.h == dt.datetime(2026, 3, 8, 2, 0)
        assert r.s == dt.datetime(2026, 3, 8, 2, 30, 15)
        assert r.o == dt.datetime(1969, 12, 31, 23, 59, 59)
        c = spark.range(1).select(C.cutoff("2026-03-09 00:00:00", 24).alias("c"),
                                  C.micros_to_timestamp(F.lit(1772935200000000)).alias("m")).first()
        assert c.c == dt.datetime(2026, 3, 8, 0, 0)
        assert c.m == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_percent_of_nothing_is_null(spark):
    df = spark.createDataFrame([(0, 0), (1, 2)], "a bigint, b bigint")
    assert [r.p for r in df.select(C.percent(F.col("a"), F.col("b")).alias("p")).collect()] == [None, 50.0]


def test_usable_features(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 1.0, 1, 1, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1, 1, 1.0, 1.0), (1.0, 1.0, 1.0, None, 1, 1.0, 1.0)],
        "amt double, lat double, long double, city_pop int, unix_time bigint, merch_lat double, merch_long double",
    )
    assert [r.ok for r in df.select(C.features_usable().alias("ok")).collect()] == [True, False, False]
