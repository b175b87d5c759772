"""Context for investigators: what a card did before each of its flagged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.reconcile import dedupe_rows
from cardsentry.schemas import EVENT_TIME, KEY, LABEL

FIGURES = ("prior_txns", "prior_amt", "prior_fraud")


def case_context(scored: DataFrame, hours: int = 24) -> DataFrame:
    """Each flagged transaction with number, amount and frauds of its card's transactions in the ``hours`` before it.

    Retried writes count once. Without a card number or a time the figures are
    null. A figure is the card's running total at the flagged time minus that at
    the start of the span. Totals run within a card's day and are carried from
    day to day, so a busy card is spread over its days. Amounts count to ten decimals.
    """
    rows = dedupe_rows(scored)
    placed = F.col("cc_num").isNotNull() & F.col(EVENT_TIME).isNotNull()
    flagged = rows.where(F.col(LABEL) == 1)
    amount = F.when(~F.isnan("amt"), F.col("amt")).try_cast("decimal(28,10)")
    zero = F.lit(0).cast("long")
    entries = rows.where(placed).select(
        "cc_num", F.col(EVENT_TIME).alias("at"), zero.alias("sign"), F.lit(1).cast("long").alias("prior_txns"),
        F.coalesce(amount, F.lit(0)).cast("decimal(28,10)").alias("prior_amt"), F.coalesce((F.col(LABEL) == 1).cast("long"), zero).alias("prior_fraud"),
    )
    start = F.col(EVENT_TIME) - F.make_dt_interval(hours=F.lit(hours))
    ends = F.array(F.struct(F.col(EVENT_TIME).alias("at"), F.lit(1).cast("long").alias("sign")), F.struct(start.alias("at"), F.lit(-1).cast("long").alias("sign")))
    asks = flagged.where(placed).select("cc_num", F.struct(*rows.columns).alias("case"), F.explode(ends).alias("end")).select("cc_num", "case", "end.*")
    events = entries.unionByName(asks, allowMissingColumns=True).fillna(0, list(FIGURES)).withColumn("day", F.to_date("at"))

    # At equal times the questions come first, so that they count only what was strictly earlier.
    so_far = Window.partitionBy("cc_num", "day").orderBy("at", F.col("sign") == 0).rowsBetween(Window.unboundedPreceding, 0)
    within = events.select("cc_num", "day", "sign", "case", *[F.sum(c).over(so_far).alias(c) for c in FIGURES]).where("sign <> 0")
    days = events.groupBy("cc_num", "day").agg(*[F.sum(c).alias(c) for c in FIGURES])
    earlier = Window.partitionBy("cc_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("cc_num", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in FIGURES])
    figures = [F.sum(F.col("sign") * (F.col(c) + F.col(f"{c}_before"))).alias(c) for c in FIGURES]
    found = within.join(before, ["cc_num", "day"]).groupBy("case").agg(*figures)

    columns = [KEY, "cc_num", EVENT_TIME, "amt"]
    known = found.select(*[f"case.{c}" for c in columns], "prior_txns", F.col("prior_amt").cast("double").alias("prior_amt"), "prior_fraud")
    return known.unionByName(flagged.where(~placed).select(*columns), allowMissingColumns=True)


FRAUD_CASE_CONTEXT_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_txns), f AS (SELECT row_number() OVER () AS id, * FROM r WHERE is_fraud = 1)
SELECT f.trans_num, f.cc_num, f.trans_date_trans_time, f.amt,
       CASE WHEN known THEN count(p.cc_num) END AS prior_txns,
       CASE WHEN known THEN coalesce(sum(p.amt) FILTER (NOT isnan(p.amt)), 0) END AS prior_amt,
       CASE WHEN known THEN count(*) FILTER (p.is_fraud = 1) END AS prior_fraud
FROM (SELECT *, cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL AS known FROM f) f
LEFT JOIN r p ON p.cc_num = f.cc_num AND p.trans_date_trans_time < f.trans_date_trans_time
             AND p.trans_date_trans_time >= f.trans_date_trans_time - INTERVAL 24 HOUR
GROUP BY f.id, f.trans_num, f.cc_num, f.trans_date_trans_time, f.amt, known
"""
