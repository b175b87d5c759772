"""Jobs that reconcile the live source table with the stored scored table, and batch scoring."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import reconcile, scoring, sync
from cardsentry.plans.common import frozen_forest, scored_table, source_table
from cardsentry.schemas import KEY, LABEL, SCORED_SCHEMA
from cardsentry.sources.tables import append_scored, ensure_scored_table, fold_loads, read_scored, replace_table
from cardsentry.sources.workspace import job_dir


def attach_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Source transactions with the verdicts stored for their id."""
    return reconcile.attach_verdicts(source_table(spark, tables), scored_table(spark, tables))


def amount_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Stored verdicts made on an amount the source has since corrected."""
    return reconcile.amount_mismatches(source_table(spark, tables), scored_table(spark, tables))


def row_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored scored row with a table-wide unique ``row_id``."""
    return reconcile.with_row_id(scored_table(spark, tables)).select("row_id", KEY, "amt", LABEL)


def unscored_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Source transactions per clock hour that never reached the scored table (scorer outages)."""
    return reconcile.unscored_by_hour(source_table(spark, tables), scored_table(spark, tables))


def rescore_history_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows whose verdict the frozen forest would change."""
    return scoring.rescore_changes(scored_table(spark, tables), frozen_forest(spark, tables))


def score_source_table(spark: SparkSession, tables: str) -> DataFrame:
    """The live source table scored in batch with the frozen forest, in scored-table layout."""
    return scoring.score_source(source_table(spark, tables), frozen_forest(spark, tables))


def dedupe_scored_table(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Collapse rows that retried writes stored twice and replace the scored table with the result.

    Without ``table``, the distinct ``scored_txns`` rows of the tables folder
    become a new scored table. Returns the table read back.
    """
    path = table or f"{job_dir(spark, 'dedupe_scored_table')}/scored"
    ensure_scored_table(spark, path)
    stored = read_scored(spark, path) if table else scored_table(spark, tables)
    replace_table(reconcile.dedupe_rows(stored), path, SCORED_SCHEMA, by_date=True)
    return read_scored(spark, path)


def compact_scored_table(spark: SparkSession, table: str) -> DataFrame:
    """Fold the many small loads of the scored table at ``table`` into few large files; returns the table read back."""
    fold_loads(spark, table, SCORED_SCHEMA, by_date=True)
    return read_scored(spark, table)


def backfill_unscored_source(spark: SparkSession, tables: str, table: str | None = None,
                             load_id: str = "backfill") -> DataFrame:
    """Score the source rows an outage left unscored and append them to the scored table.

    Returns the appended rows. Running it again appends nothing: the rows it
    wrote now carry the ids it would look for. Without ``table``, they are
    stored beside the ``scored_txns`` of the tables folder.
    """
    path = table or f"{job_dir(spark, 'backfill_unscored_source')}/scored"
    ensure_scored_table(spark, path)
    stored = read_scored(spark, path) if table else scored_table(spark, tables)
    missing = scoring.backfill_rows(source_table(spark, tables), stored, frozen_forest(spark, tables))
    load = f"{load_id}-{uuid.uuid4().hex}"
    append_scored(missing, path, load)
    written = read_scored(spark, path, keep_partitions=True).where(F.col("load_id") == load)
    return written.select(*SCORED_SCHEMA.fieldNames())


def sync_scored_table(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Bring the scored table in line with the source table and return it.

    Deleted, outdated and repeated rows go; corrected and missing ones are
    scored. Readers see the old table until the new one is complete. Without
    ``table``, the rows of ``scored_txns`` are synced into a new scored table.
    """
    path = table or f"{job_dir(spark, 'sync_scored_table')}/scored"
    ensure_scored_table(spark, path)
    stored = read_scored(spark, path) if table else scored_table(spark, tables)
    replace_table(sync.synced_rows(source_table(spark, tables), stored, frozen_forest(spark, tables)), path, SCORED_SCHEMA, by_date=True)
    return read_scored(spark, path)
