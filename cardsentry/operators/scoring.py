"""Scoring transactions with a forest and shaping them into the scored table.

The verdict is 1 when the forest's mean leaf fraud share exceeds 0.5, else 0
(see :mod:`cardsentry.operators.forest`). Only rows whose seven features are
present and not NaN are scored; callers decide what happens to the others.

The ``*_SQL`` constants restate the queries in DuckDB SQL, walking the same
node table with a recursive query, so the tests can check the compiled
expressions node for node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import features_usable, full_name, to_second
from cardsentry.operators.forest import Forest
from cardsentry.operators.reconcile import unscored
from cardsentry.operators.routing import keep_rows
from cardsentry.schemas import EVENT_TIME, KEY, LABEL, SCORED_COLUMNS, UNSCORED_COLUMNS


def normalise_source(source: DataFrame) -> DataFrame:
    """Source-table rows -> scored-table rows without a verdict.

    Event time is cut to the whole second toward the past; first and last
    become ``full_name``; every other column passes unchanged.
    """
    out = []
    for c in UNSCORED_COLUMNS:
        if c == EVENT_TIME:
            out.append(to_second(c).alias(c))
        elif c == "full_name":
            out.append(full_name("first", "last").alias(c))
        else:
            out.append(F.col(c))
    return source.select(*out)


def scorable(df: DataFrame) -> DataFrame:
    """Rows with an id and every feature present and not NaN."""
    return df.where(F.col(KEY).isNotNull() & features_usable())


def score_rows(normalised: DataFrame, forest: Forest) -> DataFrame:
    """Scored-table rows: the normalised columns plus the forest's verdict."""
    return forest.score(normalised, probability=None, verdict=LABEL).select(*SCORED_COLUMNS)


def score_source(source: DataFrame, forest: Forest) -> DataFrame:
    """Score every usable source row; repeated rows give repeated scored rows."""
    return score_rows(normalise_source(scorable(source)), forest)


def backfill_rows(source: DataFrame, scored: DataFrame, forest: Forest) -> DataFrame:
    """Scored rows for the usable source rows whose id never reached the scored table."""
    return score_source(unscored(source, scored), forest)


def rescore_changes(scored: DataFrame, forest: Forest) -> DataFrame:
    """Stored rows whose verdict the forest would change (or that have no stored verdict)."""
    candidates = scored.where(features_usable()).select(
        KEY, EVENT_TIME, "amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long",
        F.col(LABEL).alias("old_is_fraud"),
    )
    rescored = forest.score(candidates, probability="p_fraud", verdict="new_is_fraud")
    changed = F.col("old_is_fraud").isNull() | (F.col("old_is_fraud") != F.col("new_is_fraud"))
    return keep_rows(rescored, changed, [KEY, EVENT_TIME, "amt", "old_is_fraud", "new_is_fraud", "p_fraud"])


def predict_labelled(cleaned: DataFrame, forest: Forest) -> DataFrame:
    """Cleaned labelled rows with the forest's fraud probability and class (as a double)."""
    scored = forest.score(cleaned, probability="p_fraud", verdict="prediction", verdict_type="double")
    return scored.select(KEY, LABEL, "p_fraud", "prediction")


# Walk of the node table for DuckDB. ``{candidates}`` must define a relation
# ``cand`` with a unique ``rid`` and the seven feature columns.
FOREST_WALK_CTES = """
nodes AS (
  SELECT DISTINCT treeID AS tree, nodeData.id AS id, nodeData.leftChild AS l, nodeData.rightChild AS r,
         nodeData.split.featureIndex AS f, nodeData.split.leftCategoriesOrThreshold[1] AS thr,
         nodeData.impurityStats[2] / (nodeData.impurityStats[1] + nodeData.impurityStats[2]) AS share
  FROM forest_nodes
),
cand AS ({candidates}),
walk AS (
  SELECT c.rid, t.tree, 0 AS id FROM cand c, (SELECT DISTINCT tree FROM nodes) t
  UNION ALL
  SELECT w.rid, w.tree,
         CASE WHEN (CASE n.f WHEN 0 THEN c.amt WHEN 1 THEN c.lat WHEN 2 THEN c.long WHEN 3 THEN c.city_pop
                             WHEN 4 THEN c.unix_time WHEN 5 THEN c.merch_lat ELSE c.merch_long END) <= n.thr
              THEN n.l ELSE n.r END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.id = w.id JOIN cand c ON c.rid = w.rid
  WHERE n.l >= 0
),
prob AS (
  SELECT w.rid, avg(n.share) AS p_fraud
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.id = w.id
  WHERE n.l < 0
  GROUP BY w.rid
)
"""
_FOREST_WALK_SQL = "WITH RECURSIVE " + FOREST_WALK_CTES

USABLE_SQL = """
amt IS NOT NULL AND NOT isnan(amt) AND lat IS NOT NULL AND NOT isnan(lat)
AND long IS NOT NULL AND NOT isnan(long) AND city_pop IS NOT NULL AND unix_time IS NOT NULL
AND merch_lat IS NOT NULL AND NOT isnan(merch_lat) AND merch_long IS NOT NULL AND NOT isnan(merch_long)
"""

_CLEANED_TEST_SQL = (
    "SELECT row_number() OVER () AS rid, trans_num, amt, lat, long, city_pop, unix_time, merch_lat, merch_long, "
    "is_fraud FROM fraud_test WHERE is_fraud IS NOT NULL AND " + USABLE_SQL
)

CLEANED_TEST_WALK_SQL = _FOREST_WALK_SQL.format(candidates=_CLEANED_TEST_SQL)

PREDICT_TEST_SET_SQL = CLEANED_TEST_WALK_SQL + """
SELECT c.trans_num, c.is_fraud, p.p_fraud, CASE WHEN p.p_fraud > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM cand c JOIN prob p USING (rid)
"""

CONFUSION_MATRIX_SQL = CLEANED_TEST_WALK_SQL + """
SELECT c.is_fraud, CASE WHEN p.p_fraud > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, CAST(count(*) AS BIGINT) AS count
FROM cand c JOIN prob p USING (rid)
GROUP BY 1, 2
ORDER BY 1, 2
"""

TEST_ACCURACY_SQL = CLEANED_TEST_WALK_SQL + """
SELECT avg(CASE WHEN c.is_fraud = (CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END) THEN 1.0 ELSE 0.0 END)::DOUBLE
       AS accuracy
FROM cand c JOIN prob p USING (rid)
"""

_SOURCE_CANDIDATES_SQL = (
    "SELECT row_number() OVER () AS rid, * FROM source_txns WHERE trans_num IS NOT NULL AND " + USABLE_SQL
)

SCORED_LAYOUT_SQL = """
SELECT date_trunc('second', c.trans_date_trans_time) AS trans_date_trans_time,
       c.cc_num, c.merchant, c.category, c.amt, concat_ws(' ', c.first, c.last) AS full_name, c.gender, c.street,
       c.city, c.state, c.zip, c.lat, c.long, c.city_pop, c.job, c.dob, c.trans_num, c.unix_time, c.merch_lat,
       c.merch_long, CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END AS is_fraud
FROM cand c JOIN prob p USING (rid)
"""

SCORE_SOURCE_TABLE_SQL = _FOREST_WALK_SQL.format(candidates=_SOURCE_CANDIDATES_SQL) + SCORED_LAYOUT_SQL

BACKFILL_UNSCORED_SOURCE_SQL = _FOREST_WALK_SQL.format(
    candidates=_SOURCE_CANDIDATES_SQL
    + " AND NOT EXISTS (SELECT 1 FROM scored_txns p WHERE p.trans_num = source_txns.trans_num)"
) + SCORED_LAYOUT_SQL

RESCORE_HISTORY_CHANGES_SQL = _FOREST_WALK_SQL.format(
    candidates="SELECT row_number() OVER () AS rid, * FROM scored_txns WHERE " + USABLE_SQL
) + """
SELECT c.trans_num, c.trans_date_trans_time, c.amt, c.is_fraud AS old_is_fraud,
       CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END AS new_is_fraud, p.p_fraud
FROM cand c JOIN prob p USING (rid)
WHERE c.is_fraud IS NULL OR c.is_fraud <> (CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END)
"""
