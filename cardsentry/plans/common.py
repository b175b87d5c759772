"""Inputs shared by the jobs: the named tables of one folder and working copies of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.forest import Forest
from cardsentry.sources.tables import append_scored, ensure_scored_table, read_labelled, read_table, table_path

SCORED_HISTORY_LOAD = "history"


def scored_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scored_txns")


def source_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "source_txns")


def labelled_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """``fraud_train`` or ``fraud_test``, read with the declared labelled schema."""
    if name not in ("fraud_train", "fraud_test"):
        raise ValueError(f"not a labelled table: {name}")
    return read_labelled(spark, table_path(tables, name))


def frozen_forest(spark: SparkSession, tables: str) -> Forest:
    """The frozen forest stored as the ``forest_nodes`` table."""
    return Forest.from_nodes(read_table(spark, tables, "forest_nodes"))


def working_scored_table(spark: SparkSession, tables: str, path: str) -> str:
    """Make ``path`` a writable scored table holding the stored ``scored_txns`` rows.

    The rows are bulk-loaded as load ``history``; loading again replaces that
    load, so a retried job does not double the history.
    """
    ensure_scored_table(spark, path)
    append_scored(scored_table(spark, tables), path, SCORED_HISTORY_LOAD, rebalance=True)
    return path
