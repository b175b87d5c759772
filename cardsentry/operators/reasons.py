"""Why a forest found a transaction suspicious: what each feature added to its fraud probability.

Every split on a row's way down a tree changes the fraud share; the change is
credited to the feature that the node splits on. The credits of a leaf are
known beforehand, so a tree only has to tell which leaf a row reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.forest import Forest, Node, _double_sql, _feature_column
from cardsentry.operators.scoring import FOREST_WALK_CTES, _SOURCE_CANDIDATES_SQL
from cardsentry.schemas import FEATURES, KEY


def _leaves(nodes: dict[int, list[Node]], node_id: int, credits: list[float], found: list[list[float]]) -> str:
    """SQL for the number of the leaf reached from a node; appends each leaf's credits, then its share, to ``found``."""
    node = nodes[node_id][0]
    if node.is_leaf:
        found.append([*credits, node.fraud_share])
        return str(len(found) - 1)
    branches = []
    for child in (node.left, node.right):
        after = list(credits)
        after[node.feature] += nodes[child][0].fraud_share - node.fraud_share
        branches.append(_leaves(nodes, child, after, found))
    return f"CASE WHEN `{_feature_column(node.feature)}` <= {_double_sql(node.threshold)} THEN {branches[0]} ELSE {branches[1]} END"


def explain(df: DataFrame, forest: Forest) -> DataFrame:
    """``df`` with ``p_fraud``, ``base`` (the forest's mean fraud share) and ``by_<feature>``; base and credits add up to ``p_fraud``.

    The rows must hold every feature, non-null and not NaN. Where a node table
    repeats a node id with different nodes, the first in order counts.
    """
    trees = [forest.trees[t] for t in sorted(forest.trees)]
    leaves, numbers = [], []
    for i, nodes in enumerate(trees):
        leaves.append([])
        numbers.append(f"'t{i}', {_leaves(nodes, 0, [0.0] * len(forest.features), leaves[-1])}")
    keep = [F.col(c) for c in df.columns]
    as_doubles = [F.col(f).cast("double").alias(_feature_column(i)) for i, f in enumerate(forest.features)]
    reached = df.select(*keep, *as_doubles).select(*keep, F.expr(f"named_struct({', '.join(numbers)})").alias("_leaves"))

    def mean(figure: int) -> Column:
        terms = (f"get(array({', '.join(_double_sql(leaf[figure]) for leaf in tree)}), _leaves.t{i})" for i, tree in enumerate(leaves))
        return F.expr(f"({' + '.join(terms)}) / {len(trees)}D")

    base = sum(nodes[0][0].fraud_share for nodes in trees) / len(trees)
    credits = [mean(i).alias(f"by_{f}") for i, f in enumerate(forest.features)]
    return reached.select(*keep, mean(len(forest.features)).alias("p_fraud"), F.lit(base).alias("base"), *credits)


_VALUE_SQL = "CASE n.f " + " ".join(f"WHEN {i} THEN c.{f}" for i, f in enumerate(FEATURES)) + " END"

VERDICT_REASONS_SQL = (
    "WITH RECURSIVE " + FOREST_WALK_CTES.format(candidates=_SOURCE_CANDIDATES_SQL).rstrip()
    + f""",
steps AS (
  SELECT w.rid, n.f, k.share - n.share AS credit
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.id = w.id JOIN cand c ON c.rid = w.rid
  JOIN nodes k ON k.tree = n.tree AND k.id = CASE WHEN {_VALUE_SQL} <= n.thr THEN n.l ELSE n.r END
  WHERE n.l >= 0
)
SELECT c.trans_num, p.p_fraud, (SELECT avg(share) FROM nodes WHERE id = 0) AS base,
       """
    + ", ".join(f"coalesce(sum(s.credit) FILTER (s.f = {i}), 0) / (SELECT count(DISTINCT tree) FROM nodes) AS by_{f}" for i, f in enumerate(FEATURES))
    + f"""
FROM cand c JOIN prob p USING (rid) LEFT JOIN steps s USING (rid) GROUP BY c.rid, c.{KEY}, p.p_fraud
"""
)
