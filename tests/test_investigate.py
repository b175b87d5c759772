"""Investigations against reference SQL, and calibration against pool-adjacent-violators by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cardsentry.operators import calibration, merchants, reasons, travel
from cardsentry.plans import investigate, models
from conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (investigate.impossible_travel, travel.IMPOSSIBLE_TRAVEL_SQL),
    (investigate.common_purchase_points, merchants.COMMON_PURCHASE_POINTS_SQL),
], ids=["travel", "merchants"])
def test_matches_reference_sql(spark, folder_name, job, sql):
    folder = tables_dir(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_reasons_match_a_walk_of_the_trees(spark, sf001):
    found = investigate.verdict_reasons(spark, sf001)
    assert_same_rows(spark_rows(found), duck_rows(duck(sf001), reasons.VERDICT_REASONS_SQL))


def test_reasons_add_up(spark, odd):
    rows = spark_rows(investigate.verdict_reasons(spark, odd))
    assert rows and all(abs(p - base - sum(credits)) < 1e-7 for _, p, base, *credits in rows)


def test_travel_of_a_card_over_days_and_ties(spark):
    """Made-up payments in Paris and Sydney."""
    at, paris, sydney = dt.datetime(2026, 1, 1, 12), (48.85, 2.35), (-33.87, 151.2)
    rows = [(1, at, *paris, "a"), (1, at, *sydney, "b"), (1, at, *sydney, None), (1, at + dt.timedelta(days=9), *sydney, "c"),
            (1, at + dt.timedelta(days=9, hours=13), *paris, "d"), (2, at, *paris, None), (None, at, *sydney, "e"), (2, None, *sydney, "f"), (2, at, None, 1.0, "g")]
    table = spark.createDataFrame(rows, "cc_num long, trans_date_trans_time timestamp_ntz, merch_lat double, merch_long double, trans_num string")
    found = travel.impossible_travel(table).orderBy("to_time").collect()
    assert [(r.from_trans_num, r.to_trans_num, r.kmh and round(r.kmh, -2)) for r in found] == [("b", "a", None), ("c", "d", 1300.0)]
    assert travel.impossible_travel(table.where("false")).count() == 0


def isotonic(points):
    """[(score, share, rows)] with the shares that never fall and have the least squared error."""
    blocks = []
    for score, share, rows in sorted(points):
        blocks.append([share * rows, rows, [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, rows, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2] + scores]
    return {score: total / rows for total, rows, scores in blocks for score in scores}


def test_calibration_has_the_least_squared_error(spark):
    rows = [(round((i * 7919 % 97) / 97, 2), int((i * 31 % 100) < i * 7919 % 97)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "p_fraud double, is_fraud int")
    model = calibration.fit_calibration(labelled)
    by_score = {}
    for score, fraud in rows:
        by_score.setdefault(score, []).append(fraud)
    expected = isotonic([(s, sum(f) / len(f), len(f)) for s, f in by_score.items()])
    for r in calibration.calibrate(labelled, model).distinct().collect():
        assert r.p_calibrated == pytest.approx(expected[r.p_fraud])
    assert calibration.calibrate(labelled, calibration.fit_calibration(labelled.where("false"))).where("p_calibrated IS NOT NULL").isEmpty()


def test_calibrated_scores_of_the_hold_out_history_match_its_fraud(spark):
    rows = models.calibrate_fraud_probability(spark, tables_dir("sf0.1")).toPandas()
    assert abs(rows["p_calibrated"].mean() - (rows["is_fraud"] == 1).mean()) < 0.003
    assert rows["p_fraud"].mean() > 10 * rows["p_calibrated"].mean()
