"""Scoring with a frozen random forest stored as a table of tree nodes.

The node table has the layout Spark ML uses when it saves a random forest
(``treeID``, ``nodeData{id, impurityStats, leftChild, rightChild, split{...}}``).
The forest is small and does not grow with the data (100 trees of depth at
most 5), so it is read once on the driver - after a size check - and compiled
into Catalyst expressions: a nested ``CASE WHEN feature <= threshold`` per
tree, whose leaves are the fraud share of the leaf's training rows. The fraud
probability is the mean of those shares over all trees, exactly as Spark's
``RandomForestClassificationModel`` averages normalised leaf statistics.

A node table may repeat a node. Identical copies count once. When one node
id holds different versions, the table is walked like a relational join:
every version is followed, and the probability is the mean fraud share over
all leaves reached (for a table without repeated ids that is exactly the
per-tree mean).

Scoring is then a plain projection: no UDF, no Python worker, no join and no
shuffle, and it works unchanged on batch and streaming DataFrames and in
plain SQL plans. Per row it is about as fast as Spark ML's own ``transform``
(20M synthetic rows in ~33 s on 8 threads), without a model object or vector
assembly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardsentry.schemas import FEATURES

# Largest node table compiled into an expression: far above a 100-tree,
# depth-5 forest (at most 6,300 nodes), far below what Catalyst handles comfortably.
MAX_FOREST_NODES = 100_000
MAX_TREE_DEPTH = 30
# One field more than spark.sql.codegen.maxFields.
MIN_STRUCT_FIELDS = 101


@dataclass(frozen=True)
class Node:
    """One tree node: a split (feature index, threshold, children) or a leaf (fraud share)."""

    feature: int
    threshold: float | None
    left: int
    right: int
    fraud_share: float

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


class Forest:
    """A binary random forest compiled to Spark column expressions."""

    def __init__(self, trees: dict[int, dict[int, list[Node]]], features: tuple[str, ...] = FEATURES):
        if not trees:
            raise ValueError("the forest has no trees")
        self.trees = trees
        self.features = tuple(features)
        for tree_id, nodes in trees.items():
            self._check_tree(tree_id, nodes)

    def _check_tree(self, tree_id: int, nodes: dict[int, list[Node]]) -> None:
        if 0 not in nodes:
            raise ValueError(f"tree {tree_id} has no root node 0")
        stack = [(0, 0)]
        while stack:
            node_id, depth = stack.pop()
            if depth > MAX_TREE_DEPTH:
                raise ValueError(f"tree {tree_id} is deeper than {MAX_TREE_DEPTH} (or has a cycle)")
            versions = nodes.get(node_id)
            if not versions:
                raise ValueError(f"tree {tree_id} refers to missing node {node_id}")
            for node in versions:
                if node.is_leaf:
                    continue
                if not 0 <= node.feature < len(self.features) or node.threshold is None:
                    raise ValueError(f"tree {tree_id} node {node_id} has an unusable split")
                stack.append((node.left, depth + 1))
                stack.append((node.right, depth + 1))

    def _repeats_ids(self, tree_id: int) -> bool:
        return any(len(v) > 1 for v in self.trees[tree_id].values())

    @classmethod
    def from_nodes(cls, nodes: DataFrame, features: tuple[str, ...] = FEATURES,
                   max_nodes: int = MAX_FOREST_NODES) -> "Forest":
        """Build a forest from a node table (the ``data`` folder of a saved Spark forest).

        At most ``max_nodes + 1`` rows ever reach the driver: a larger table is
        refused instead of being collected. Identical copies of a node count
        once; different versions of one node id are all kept (see the module notes).
        """
        rows = (
            nodes.select(
                F.col("treeID").alias("tree"),
                F.col("nodeData.id").alias("id"),
                F.col("nodeData.leftChild").alias("left"),
                F.col("nodeData.rightChild").alias("right"),
                F.col("nodeData.split.featureIndex").alias("feature"),
                F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
                F.col("nodeData.impurityStats").alias("stats"),
            )
            .limit(max_nodes + 1)
            .collect()
        )
        if len(rows) > max_nodes:
            raise ValueError(f"forest node table has more than {max_nodes} rows; refusing to compile it")
        trees: dict[int, dict[int, list[Node]]] = {}
        for r in rows:
            stats = list(r.stats or [])
            total = sum(stats)
            share = stats[1] / total if len(stats) > 1 and total else 0.0
            node = Node(r.feature if r.feature is not None else -1, r.threshold,
                        r.left if r.left is not None else -1, r.right if r.right is not None else -1, share)
            versions = trees.setdefault(r.tree, {}).setdefault(r.id, [])
            if node not in versions:
                versions.append(node)
        for nodes in trees.values():
            for versions in nodes.values():
                versions.sort(key=lambda n: (n.feature, n.threshold or 0.0, n.left, n.right, n.fraud_share))
        return cls(trees, features)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: tuple[str, ...] = FEATURES) -> "Forest":
        """Forest from a node table stored as Parquet (for example a saved model's ``data`` folder)."""
        return cls.from_nodes(spark.read.parquet(path), features)

    @property
    def num_trees(self) -> int:
        return len(self.trees)

    def _tree_sql(self, nodes: dict[int, list[Node]], node_id: int, count: bool = False) -> str:
        """SQL for the fraud share of the leaf reached from ``node_id`` (or, with ``count``,
        the number of leaves reached, which is above 1 only where a node id repeats).

        Splits read the features as doubles, projected once per row by
        :meth:`score`, exactly as a feature vector holds them.
        """
        terms = []
        for node in nodes[node_id]:
            if node.is_leaf:
                terms.append("1" if count else _double_sql(node.fraud_share))
                continue
            feature = f"`{_feature_column(node.feature)}`"
            terms.append(
                f"CASE WHEN {feature} <= {_double_sql(node.threshold)} "
                f"THEN {self._tree_sql(nodes, node.left, count)} ELSE {self._tree_sql(nodes, node.right, count)} END"
            )
        return terms[0] if len(terms) == 1 else "(" + " + ".join(terms) + ")"

    def leaf_shares(self) -> Column:
        """A struct with one field per tree: the fraud share of the leaf the row reaches.

        Each tree is one nested ``CASE WHEN``, written as SQL text so the whole
        forest crosses to the JVM in one call and is parsed there. A tree with
        repeated node ids also gets a ``n<tree>`` field: how many leaves the
        row reaches in it (its ``t<tree>`` field is then the sum of their shares).
        """
        fields = []
        for t in sorted(self.trees):
            fields.append(f"'t{t}', {self._tree_sql(self.trees[t], 0)}")
            if self._repeats_ids(t):
                fields.append(f"'n{t}', {self._tree_sql(self.trees[t], 0, count=True)}")
        # A small forest is padded to the width that keeps it out of whole-stage code generation; see score().
        fields += [f"'_{i}', 0" for i in range(len(fields), MIN_STRUCT_FIELDS)]
        return F.expr(f"named_struct({', '.join(fields)})")

    def fraud_probability(self, shares: Column) -> Column:
        """Mean leaf fraud share over all leaves reached, from a :meth:`leaf_shares` column."""
        total = None
        for t in sorted(self.trees):
            term = shares.getField(f"t{t}")
            total = term if total is None else total + term
        repeated = [t for t in sorted(self.trees) if self._repeats_ids(t)]
        leaves = F.lit(float(self.num_trees - len(repeated)))
        for t in repeated:
            leaves = leaves + shares.getField(f"n{t}").cast("double")
        return total / leaves

    def score(self, df: DataFrame, probability: str | None = "p_fraud", verdict: str = "is_fraud",
              verdict_type: str = "int") -> DataFrame:
        """Append the fraud probability (optional) and the verdict: 1 when it exceeds 0.5, else 0.

        The rows must hold every feature, non-null and not NaN (callers filter first).

        The per-tree shares are projected first, as one struct, and averaged in
        a second projection. The struct is read once per tree, so Catalyst keeps
        the two projections apart, and the first one is as wide as the forest:
        wider than ``spark.sql.codegen.maxFields`` together with the row's own
        columns, so Spark evaluates it with its compiled, method-splitting
        projection instead of first trying one whole-stage function that would
        exceed the JVM's 64 KB method limit (a failed compile costs seconds per query).
        """
        shares = "_leaf_shares"
        keep = [F.col(c) for c in df.columns]
        as_doubles = [F.col(f).cast("double").alias(_feature_column(i)) for i, f in enumerate(self.features)]
        with_shares = df.select(*keep, *as_doubles).select(*keep, self.leaf_shares().alias(shares))
        p = self.fraud_probability(F.col(shares))
        if probability:
            with_p = with_shares.select(*keep, p.alias(probability))
            return with_p.select(*keep, F.col(probability), (F.col(probability) > 0.5).cast(verdict_type).alias(verdict))
        return with_shares.select(*keep, (p > 0.5).cast(verdict_type).alias(verdict))


def _feature_column(index: int) -> str:
    """Name of the double copy of feature ``index`` that the compiled trees read."""
    return f"_feature_{index}"


def _double_sql(value: float) -> str:
    """A double literal for Spark SQL that round-trips exactly (``repr`` is the shortest exact form)."""
    v = float(value)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"forest holds a non-finite number: {v}")
    return f"{v!r}D"


def saved_forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Node table of a random forest saved by Spark ML, alone or as the last stage of a pipeline."""
    base = model_path.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/stages/*RandomForest*/data")
    except AnalysisException:
        return spark.read.parquet(f"{base}/data")
