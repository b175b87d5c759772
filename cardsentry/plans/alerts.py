"""Jobs that send queued alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.delivery import PORTION, Sender, deliver
from cardsentry.sources.tables import read_table
from cardsentry.sources.workspace import job_dir


def accept_all(message: str) -> bool:
    """A sender for trial runs: takes every message and contacts nobody."""
    return True


def alert_delivery(spark: SparkSession, tables: str, send: Sender = accept_all, log_table: str | None = None, portion: int = PORTION) -> DataFrame:
    """Send the alerts of ``alert_outbox`` that are still undelivered; returns them with the sender's answers.

    Attempts are appended to ``log_table``, by default one of this run's own;
    those there and in ``alert_deliveries`` tell what is delivered already.
    """
    log_table = log_table or f"{job_dir(spark, 'alert_delivery')}/attempts"
    return deliver(read_table(spark, tables, "alert_outbox"), read_table(spark, tables, "alert_deliveries"), log_table, send, portion)
