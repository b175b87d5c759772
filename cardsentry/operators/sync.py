"""The scored table as it would be if the source table had been scored just now.

Both tables are put into the scored table's layout and grouped by its 20
columns besides the verdict. One grouping finds repeated rows, rows that the
source no longer has, and rows without a verdict; null equals null and NaN
equals NaN in it, which no join key gives. Copies are merged before the
shuffle, so a row stored very often doesn't crowd a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import features_usable
from cardsentry.operators.forest import Forest
from cardsentry.operators.routing import keep_rows
from cardsentry.operators.scoring import USABLE_SQL, FOREST_WALK_CTES, normalise_source, score_rows
from cardsentry.schemas import KEY, LABEL, SCORED_COLUMNS, UNSCORED_COLUMNS


def synced_rows(source: DataFrame, scored: DataFrame, forest: Forest) -> DataFrame:
    """One scored row for each different source row.

    A row that is already stored keeps its verdict, the highest if there are
    several. Others are scored, but for those without an id or with an unusable
    feature, which are left out.
    """
    current = normalise_source(source).select("*", F.lit(True).alias("in_source"), F.lit(None).cast("int").alias(LABEL))
    stored = scored.select(*UNSCORED_COLUMNS, F.lit(False).alias("in_source"), LABEL)
    rows = current.unionByName(stored).groupBy(*UNSCORED_COLUMNS).agg(F.max("in_source").alias("in_source"), F.max(LABEL).alias(LABEL))
    kept = rows.where(F.col("in_source") & F.col(LABEL).isNotNull()).select(*SCORED_COLUMNS)
    # Not a plain filter: one pushed below the grouping would make Spark shuffle both tables again.
    new = keep_rows(rows, F.col("in_source") & F.col(LABEL).isNull() & F.col(KEY).isNotNull() & features_usable(), UNSCORED_COLUMNS)
    return kept.unionByName(score_rows(new, forest))


_LAYOUT = ", ".join(UNSCORED_COLUMNS)

SYNC_SCORED_TABLE_SQL = f"""
WITH RECURSIVE current AS (
  SELECT DISTINCT {_LAYOUT}
  FROM (SELECT * REPLACE (date_trunc('second', trans_date_trans_time) AS trans_date_trans_time), concat_ws(' ', first, last) AS full_name
        FROM source_txns)
),
stored AS (SELECT {_LAYOUT}, max(is_fraud) AS is_fraud FROM scored_txns GROUP BY ALL),
known AS (
  SELECT c.*, s.is_fraud
  FROM current c LEFT JOIN stored s ON {" AND ".join(f"c.{c} IS NOT DISTINCT FROM s.{c}" for c in UNSCORED_COLUMNS)}
),
{FOREST_WALK_CTES.format(candidates=f"SELECT row_number() OVER () AS rid, {_LAYOUT} FROM known WHERE is_fraud IS NULL AND trans_num IS NOT NULL AND " + USABLE_SQL)}
SELECT {_LAYOUT}, is_fraud FROM known WHERE is_fraud IS NOT NULL
UNION ALL
SELECT {_LAYOUT}, CASE WHEN p_fraud > 0.5 THEN 1 ELSE 0 END FROM cand JOIN prob USING (rid)
"""
