"""What a card did before its flagged transactions."""

from __future__ import annotations

import datetime as dt

import pytest

from cardsentry.operators.cases import FRAUD_CASE_CONTEXT_SQL, case_context
from cardsentry.plans.dashboard import fraud_case_context
from cardsentry.schemas import SCORED_SCHEMA
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder_name):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(fraud_case_context(spark, folder)), duck_rows(duck(folder), FRAUD_CASE_CONTEXT_SQL))


def test_span_includes_its_start_and_excludes_the_flagged_time(spark):
    noon = dt.datetime(2026, 3, 2, 12)
    day = dt.timedelta(days=1)
    # Made-up rows of one card: hours before the flagged one, amount, verdict.
    made_up = [("old", noon - day - dt.timedelta(microseconds=1), 1.0, 1), ("edge", noon - day, 2.0, 1), ("nan", noon - day / 2, float("nan"), 0),
               ("same", noon, 8.0, 0), ("case", noon, 16.0, 1), ("case", noon, 16.0, 1)]
    rows = [tuple({"trans_num": n, "trans_date_trans_time": t, "amt": a, "is_fraud": f, "cc_num": 5}.get(c) for c in SCORED_SCHEMA.fieldNames()) for n, t, a, f in made_up]
    found = {r.trans_num: (r.prior_txns, r.prior_amt, r.prior_fraud) for r in case_context(spark.createDataFrame(rows, SCORED_SCHEMA)).collect()}
    assert found == {"old": (0, 0.0, 0), "edge": (1, 1.0, 1), "case": (2, 2.0, 1)}
