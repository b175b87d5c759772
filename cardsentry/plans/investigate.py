"""Jobs for fraud investigators: why a payment was flagged, where card data leaked, which cards were copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import merchants, reasons, scoring, travel
from cardsentry.plans.common import frozen_forest, scored_table, source_table
from cardsentry.schemas import FEATURES, KEY


def verdict_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """How much each feature raised or lowered the fraud probability of every usable live transaction."""
    rows = scoring.scorable(source_table(spark, tables)).select(KEY, *FEATURES)
    return reasons.explain(rows, frozen_forest(spark, tables)).drop(*FEATURES)


def common_purchase_points(spark: SparkSession, tables: str) -> DataFrame:
    """Merchants whose customers' cards were later flagged more often than chance explains, the most suspicious first."""
    return merchants.purchase_points(scored_table(spark, tables))


def impossible_travel(spark: SparkSession, tables: str) -> DataFrame:
    """Successive payments of one card at places too far apart for the time between them."""
    return travel.impossible_travel(source_table(spark, tables))
