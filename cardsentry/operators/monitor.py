"""Dashboard queries over the scored table.

All windows are relative to an explicit ``as_of`` (a zone-free timestamp), so
results do not depend on the wall clock. The window has a lower bound only:
rows after ``as_of`` count. The recent count and rate use a strict bound
(``>``), the hourly chart an inclusive one (``>=``).

The cutoff folds to a constant, so the time predicate reaches the Parquet scan
as a pushed filter (row groups outside the window are skipped). When the table
carries the ``txn_date`` partition column, a date predicate is added too and
whole days are pruned before any file is opened. Counting uses map-side
partial aggregation; the only exchange is that of the final, tiny aggregate.

Each ``*_SQL`` constant states the same query in DuckDB SQL over the table
``scored_txns``, at the default ``as_of``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import category_key, cutoff, hour_of, percent
from cardsentry.schemas import EVENT_TIME, LABEL

DEFAULT_AS_OF = "2026-02-01 00:00:00"
DAY_PARTITION = "txn_date"


def _since(df: DataFrame, as_of: str, hours: int, inclusive: bool) -> Column:
    ts = F.col(EVENT_TIME)
    bound = cutoff(as_of, hours)
    cond = ts >= bound if inclusive else ts > bound
    if DAY_PARTITION in df.columns:
        cond = cond & (F.col(DAY_PARTITION) >= F.to_date(bound))
    return cond


def fraud_cases(scored: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """One row: fraud verdicts with event time strictly after ``as_of - hours``; 0 when none."""
    return scored.where((F.col(LABEL) == 1) & _since(scored, as_of, hours, inclusive=False)).agg(
        F.count(F.lit(1)).alias("fraud_cases")
    )


FRAUD_CASES_24H_SQL = """
SELECT CAST(count(*) AS BIGINT) AS fraud_cases
FROM scored_txns
WHERE is_fraud = 1
  AND trans_date_trans_time > TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR
"""


def fraud_rate(scored: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """One row: percentage of window rows with a fraud verdict (null verdicts count in the divisor).

    NULL when the window is empty; not rounded.
    """
    window = scored.where(_since(scored, as_of, hours, inclusive=False))
    return window.agg(percent(F.count_if(F.col(LABEL) == 1), F.count(F.lit(1))).alias("fraud_rate"))


FRAUD_RATE_24H_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) * 100.0
       / CAST(nullif(count(*), 0) AS DOUBLE) AS fraud_rate
FROM scored_txns
WHERE trans_date_trans_time > TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR
"""


def fraud_per_hour(scored: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Fraud verdicts per clock hour since ``as_of - hours`` (inclusive), ascending; no gap filling."""
    frauds = scored.where((F.col(LABEL) == 1) & _since(scored, as_of, hours, inclusive=True))
    return (
        frauds.groupBy(hour_of(EVENT_TIME).alias("txn_hour"))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
        .orderBy("txn_hour")
    )


FRAUD_PER_HOUR_SQL = """
SELECT date_trunc('hour', trans_date_trans_time) AS txn_hour,
       CAST(count(*) AS BIGINT) AS fraud_count
FROM scored_txns
WHERE is_fraud = 1
  AND trans_date_trans_time >= TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR
GROUP BY 1
ORDER BY 1
"""


def hourly_fraud_rate(scored: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Per clock hour of the window (strict bound): rows, fraud verdicts and their percentage."""
    window = scored.where(_since(scored, as_of, hours, inclusive=False))
    counted = window.groupBy(hour_of(EVENT_TIME).alias("txn_hour")).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(F.col(LABEL) == 1).alias("fraud_count")
    )
    return counted.select(
        "txn_hour", "txns", "fraud_count", percent(F.col("fraud_count"), F.col("txns")).alias("fraud_rate")
    ).orderBy("txn_hour")


HOURLY_FRAUD_RATE_SQL = """
SELECT date_trunc('hour', trans_date_trans_time) AS txn_hour,
       CAST(count(*) AS BIGINT) AS txns,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS fraud_rate
FROM scored_txns
WHERE trans_date_trans_time > TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR
GROUP BY 1
ORDER BY 1
"""

LATEST_FRAUD_COLUMNS: tuple[str, ...] = ("trans_num", "cc_num", "amt", "category", "city", "state", EVENT_TIME)


def latest_fraud(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest fraud verdicts of all time; null times last, ties by ``trans_num``.

    Sort and limit stay adjacent, so Spark plans a top-k (each partition keeps
    its ``k`` best rows) instead of a global sort.
    """
    return (
        scored.where(F.col(LABEL) == 1)
        .orderBy(F.col(EVENT_TIME).desc_nulls_last(), F.col("trans_num").asc_nulls_last())
        .limit(k)
        .select(*LATEST_FRAUD_COLUMNS)
    )


LATEST_FRAUD_SQL = """
SELECT trans_num, cc_num, amt, category, city, state, trans_date_trans_time
FROM scored_txns
WHERE is_fraud = 1
ORDER BY trans_date_trans_time DESC NULLS LAST, trans_num ASC NULLS LAST
LIMIT 10
"""


def fraud_by_category(scored: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Per normalised category, over the window (strict bound): rows, fraud verdicts and their percentage.

    Categories arrive in mixed case, padded or with spaces for underscores
    (``FUEL``, `` grocery ``, ``online retail``); they are grouped on one key.
    Most-flagged categories first.
    """
    window = scored.where(_since(scored, as_of, hours, inclusive=False))
    counted = window.groupBy(category_key("category").alias("category")).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(F.col(LABEL) == 1).alias("fraud_count")
    )
    return counted.select(
        "category", "txns", "fraud_count", percent(F.col("fraud_count"), F.col("txns")).alias("fraud_rate")
    ).orderBy(F.col("fraud_count").desc(), F.col("category").asc_nulls_last())


FRAUD_BY_CATEGORY_24H_SQL = """
SELECT nullif(regexp_replace(regexp_replace(lower(category), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g'), '') AS category,
       CAST(count(*) AS BIGINT) AS txns,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS fraud_rate
FROM scored_txns
WHERE trans_date_trans_time > TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR
GROUP BY 1
ORDER BY fraud_count DESC, category ASC NULLS LAST
"""
