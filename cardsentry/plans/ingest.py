"""Batch jobs over the change-topic export (``change_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import cdc
from cardsentry.plans.common import frozen_forest
from cardsentry.schemas import REJECT_SCHEMA
from cardsentry.sources.changes import read_changes
from cardsentry.sources.tables import ensure_table, read_written, table_path, write_load
from cardsentry.sources.workspace import job_dir
from cardsentry.streaming.recovery import recover_rejects
from cardsentry.streaming.scorer import ScoringSinks


def change_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_changes(spark, table_path(tables, "change_events"))


def decode_change_events(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted change records: topic position, change type and the after-image in wire form."""
    return cdc.decode_changes(change_records(spark, tables))


def reject_change_events(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Write every refused change record with its reason to a quarantine table and return it."""
    path = quarantine or f"{job_dir(spark, 'reject_change_events')}/rejects"
    ensure_table(spark, path, REJECT_SCHEMA)
    write_load(cdc.reject_changes(change_records(spark, tables)), path, "topic-export")
    return read_written(spark, path, REJECT_SCHEMA)


def normalise_after_images(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted after-images as scored-table rows without a verdict."""
    return cdc.normalised_changes(cdc.classify(change_records(spark, tables)))


def ingest_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Change records per outcome: ``scored`` or the refusal reason."""
    return cdc.outcome_counts(change_records(spark, tables))


def recover_rejected_changes(spark: SparkSession, tables: str, sinks: ScoringSinks | None = None) -> DataFrame:
    """Score the refused change records whose only fault is their form; returns the recovered rows.

    They are appended to the scored table, get an alert message each and are
    marked in the quarantine. Without ``sinks``, the topic export's refused
    records are first written to a new quarantine.
    """
    if sinks is None:
        sinks = ScoringSinks.under(job_dir(spark, "recover_rejected_changes"))
        reject_change_events(spark, tables, sinks.rejects)
    return recover_rejects(spark, sinks, frozen_forest(spark, tables))
