"""Column functions and the sampler against plain-Python versions, on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.functions import columns as C
from cardsentry.operators import training

EPOCH = dt.datetime(1970, 1, 1)
MICROS = st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000)


def _expected_time(m: int) -> dt.datetime:
    seconds = int(m / 1_000_000) if m >= 0 else -int(-m // 1_000_000)
    return EPOCH + dt.timedelta(seconds=seconds)


@settings(max_examples=5, deadline=None)
@given(st.lists(MICROS, min_size=1, max_size=200))
def test_event_time_truncates_toward_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m bigint")
    got = [r.t for r in df.select(C.micros_to_timestamp("m").alias("t")).collect()]
    assert got == [_expected_time(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-700_000, max_value=2_900_000), min_size=1, max_size=200))
def test_birth_date_from_days(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d bigint")
    got = [r.x for r in df.select(C.days_to_date("d").alias("x")).collect()]
    assert got == [dt.date(1970, 1, 1) + dt.timedelta(days=v) for v in values]


TEXT = st.text(alphabet=st.sampled_from(list("ab-_ FUELgrocery\t")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=100))
def test_short_id_and_category_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(C.short_id("s").alias("short"), C.category_key("s").alias("key")).collect()
    for v, r in zip(values, rows):
        assert r.short == (None if v is None else "#" + v.split("-", 1)[0])
        if v is None:
            assert r.key is None
        else:
            key = re.sub(r"\s+", "_", v.strip().lower())
            assert r.key == (key or None)


def test_equal_rows_are_sampled_independently(spark):
    df = spark.range(10_000).select(F.lit("copy").alias("k"))
    assert training.sample_rows(df, 1.0).count() == 10_000
    assert training.sample_rows(df, 0.0).count() == 0
    assert 4700 < training.sample_rows(df, 0.5).count() < 5300
