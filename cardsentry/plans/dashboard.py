"""Dashboard jobs over the stored scored table (``scored_txns``).

Four panels - recent fraud count, recent fraud rate, latest fraud list and the
hourly fraud chart - plus an hourly rate table and the alert text per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import alerts, cases, monitor
from cardsentry.plans.common import scored_table


def fraud_cases_24h(spark: SparkSession, tables: str, as_of: str = monitor.DEFAULT_AS_OF) -> DataFrame:
    """Number of fraud verdicts in the 24 hours before ``as_of`` (no upper bound)."""
    return monitor.fraud_cases(scored_table(spark, tables), as_of)


def fraud_rate_24h(spark: SparkSession, tables: str, as_of: str = monitor.DEFAULT_AS_OF) -> DataFrame:
    """Percentage of fraud verdicts among rows scored in the 24 hours before ``as_of``."""
    return monitor.fraud_rate(scored_table(spark, tables), as_of)


def fraud_per_hour(spark: SparkSession, tables: str, as_of: str = monitor.DEFAULT_AS_OF) -> DataFrame:
    """Fraud verdicts per clock hour since ``as_of`` minus 24 hours."""
    return monitor.fraud_per_hour(scored_table(spark, tables), as_of)


def hourly_fraud_rate(spark: SparkSession, tables: str, as_of: str = monitor.DEFAULT_AS_OF) -> DataFrame:
    """Rows, fraud verdicts and fraud percentage per clock hour of the last 24 hours."""
    return monitor.hourly_fraud_rate(scored_table(spark, tables), as_of)


def latest_fraud(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten most recent fraud verdicts of all time."""
    return monitor.latest_fraud(scored_table(spark, tables), k)


def fraud_by_category_24h(spark: SparkSession, tables: str, as_of: str = monitor.DEFAULT_AS_OF) -> DataFrame:
    """Rows, fraud verdicts and fraud percentage per merchant category over the last 24 hours."""
    return monitor.fraud_by_category(scored_table(spark, tables), as_of)


def alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Alert text for every stored scored row that has an id."""
    return alerts.build_alerts(scored_table(spark, tables))


def fraud_case_context(spark: SparkSession, tables: str) -> DataFrame:
    """Every flagged transaction with what the same card did in the 24 hours before it."""
    return cases.case_context(scored_table(spark, tables))
