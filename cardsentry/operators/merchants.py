"""Merchants where card data may have been stolen: their customers' cards are flagged later more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import EVENT_TIME, LABEL


def purchase_points(scored: DataFrame) -> DataFrame:
    """Merchants by how far the number of customers flagged later exceeds its expectation.

    A card is a customer where it paid before its first alarm. Rows are first
    reduced to a card's first payment at each merchant, so neither a busy card
    nor a popular merchant gathers rows in one task; repeats change nothing.
    """
    rows = scored.where(F.col("cc_num").isNotNull() & F.col(EVENT_TIME).isNotNull())
    alarms = rows.where(F.col(LABEL) == 1).groupBy("cc_num").agg(F.min(EVENT_TIME).alias("alarm"))
    visits = rows.where("merchant IS NOT NULL").groupBy("cc_num", F.trim("merchant").alias("merchant")).agg(F.min(EVENT_TIME).alias("first_visit"))
    customers = visits.join(alarms, "cc_num", "left").where("alarm IS NULL OR first_visit < alarm")
    merchants = customers.groupBy("merchant").agg(F.count("*").alias("cards"), F.count("alarm").alias("later_flagged"))
    chance = merchants.agg(F.try_divide(F.sum("later_flagged").cast("double"), F.sum("cards").cast("double")).alias("chance"))
    expected = F.col("cards") * F.col("chance")
    spread = F.sqrt(expected * (1 - F.col("chance")))
    return merchants.crossJoin(F.broadcast(chance)).select(  # one row
        "merchant", "cards", "later_flagged", expected.alias("expected"), F.try_divide(F.col("later_flagged") - expected, spread).alias("z")
    ).orderBy(F.desc("z"))


COMMON_PURCHASE_POINTS_SQL = """
WITH r AS (SELECT *, trim(merchant, ' ') AS shop FROM scored_txns WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL),
alarms AS (SELECT cc_num, min(trans_date_trans_time) AS alarm FROM r WHERE is_fraud = 1 GROUP BY 1),
m AS (
  SELECT shop AS merchant, count(DISTINCT cc_num) AS cards, count(DISTINCT cc_num) FILTER (alarm IS NOT NULL) AS later_flagged
  FROM r LEFT JOIN alarms USING (cc_num)
  WHERE shop IS NOT NULL AND (alarm IS NULL OR trans_date_trans_time < alarm) GROUP BY 1
), c AS (SELECT sum(later_flagged)::DOUBLE / sum(cards)::DOUBLE AS chance FROM m)
SELECT merchant, cards, later_flagged, cards * chance AS expected,
       (later_flagged - cards * chance) / nullif(sqrt(cards * chance * (1 - chance)), 0) AS z
FROM m, c ORDER BY z DESC
"""
