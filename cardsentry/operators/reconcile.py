"""Reconciling the source table with the scored table.

Joins are on ``trans_num``, exact and case-sensitive; a null id never
matches (Spark adds ``IS NOT NULL`` to both sides of an inner equi-join, and
the anti-join drops null ids explicitly). Both sides grow with the data, so
these are shuffle joins: each side is first cut to the columns the result
needs, and adaptive execution picks broadcast only when a side turns out small
at run time and splits skewed partitions. The key is a transaction id, not a
card number, so the hot corporate card does not become a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import hour_of
from cardsentry.schemas import EVENT_TIME, KEY, LABEL, SCORED_COLUMNS


def attach_verdicts(source: DataFrame, scored: DataFrame) -> DataFrame:
    """Source rows joined to their stored verdicts: every matching pair, one row each."""
    left = source.select(KEY, EVENT_TIME, "amt")
    right = scored.select(F.col(KEY), F.col("amt").alias("scored_amt"), F.col(LABEL))
    return left.join(right, on=KEY, how="inner").select(KEY, EVENT_TIME, "amt", "scored_amt", LABEL)


ATTACH_VERDICTS_SQL = """
SELECT s.trans_num, s.trans_date_trans_time, s.amt, p.amt AS scored_amt, p.is_fraud
FROM source_txns s
JOIN scored_txns p ON s.trans_num = p.trans_num
"""


def unscored(source: DataFrame, scored: DataFrame) -> DataFrame:
    """Source rows with an id that appears nowhere in the scored table (repeats kept).

    The scored ids are made distinct first: partial aggregation collapses an id
    stored many times before the shuffle, and the join reuses that partitioning.
    """
    ids = scored.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return source.where(F.col(KEY).isNotNull()).join(ids, on=KEY, how="left_anti")


def unscored_by_hour(source: DataFrame, scored: DataFrame) -> DataFrame:
    """Unscored source rows per clock hour of event time; hours without any have no row."""
    missing = unscored(source.select(KEY, EVENT_TIME), scored).where(F.col(EVENT_TIME).isNotNull())
    return (
        missing.groupBy(hour_of(EVENT_TIME).alias("txn_hour"))
        .agg(F.count(F.lit(1)).alias("unscored"))
        .orderBy("txn_hour")
    )


UNSCORED_BY_HOUR_SQL = """
SELECT date_trunc('hour', s.trans_date_trans_time) AS txn_hour, CAST(count(*) AS BIGINT) AS unscored
FROM source_txns s
WHERE s.trans_num IS NOT NULL
  AND s.trans_date_trans_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM scored_txns p WHERE p.trans_num = s.trans_num)
GROUP BY 1
ORDER BY 1
"""


def dedupe_rows(scored: DataFrame) -> DataFrame:
    """One row per distinct scored row: equal in all columns (null equals null) collapse.

    A hash aggregation on all columns with a map-side partial step, so copies
    are already merged before the shuffle.
    """
    return scored.select(*SCORED_COLUMNS).dropDuplicates()


DEDUPE_SCORED_TABLE_SQL = """
SELECT DISTINCT * FROM scored_txns
"""


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique bigint per row, computed in place (partition index in the high bits): no shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def amount_mismatches(source: DataFrame, scored: DataFrame) -> DataFrame:
    """Stored verdicts whose amount differs from the source's current amount for the same id.

    The source table is corrected in place while the scorer appended what it
    saw, so these verdicts were made on a stale amount and are due for
    rescoring. A null amount on one side only counts as a difference.
    """
    pairs = attach_verdicts(source, scored)
    return pairs.where(~F.col("amt").eqNullSafe(F.col("scored_amt")))


AMOUNT_MISMATCHES_SQL = """
SELECT s.trans_num, s.trans_date_trans_time, s.amt, p.amt AS scored_amt, p.is_fraud
FROM source_txns s
JOIN scored_txns p ON s.trans_num = p.trans_num
WHERE s.amt IS DISTINCT FROM p.amt
"""
