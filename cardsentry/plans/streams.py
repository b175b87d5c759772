"""Streaming jobs over the change topic.

Offline, the topic is the ``change_events.parquet`` export in the tables
folder, read with Spark's file stream source and drained with the
``availableNow`` trigger; live, pass a stream from
:func:`cardsentry.sources.changes.read_kafka_changes` to the same
``cardsentry.streaming`` functions. Each job writes its tables and checkpoint
under a fresh folder of the shared checkpoint folder and returns the resulting
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import model as fit
from cardsentry.operators import training
from cardsentry.operators.forest import Forest, saved_forest_nodes
from cardsentry.plans.common import frozen_forest, labelled_table, scored_table
from cardsentry.sources.changes import stream_topic_table
from cardsentry.sources.workspace import job_dir
from cardsentry.streaming import keyed
from cardsentry.streaming.live import (
    read_first_copies,
    read_fraud_per_hour,
    start_first_copies,
    start_fraud_per_hour,
)
from cardsentry.streaming.scorer import ScoringSinks, run_until_drained


def change_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change-topic export of a tables folder as a stream."""
    return stream_topic_table(spark, tables, "change_events", max_files_per_trigger)


def _score_stream(spark: SparkSession, tables: str, job: str, forest: Forest | None = None,
                  sinks: ScoringSinks | None = None) -> ScoringSinks:
    work = job_dir(spark, job)
    sinks = sinks or ScoringSinks.under(work)
    run_until_drained(change_stream(spark, tables), forest or frozen_forest(spark, tables), sinks,
                      checkpoint=f"{work}/checkpoint")
    return sinks


def stream_score_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Score the change stream with the frozen forest; returns the scored table it appended to.

    Rejects and alert messages land in their own tables next to it.
    """
    sinks = _score_stream(spark, tables, "stream_score_changes")
    return sinks.read_scored(spark)


def stream_alert_outbox(spark: SparkSession, tables: str) -> DataFrame:
    """Score the change stream and return the alert outbox it filled (one message per scored row)."""
    sinks = _score_stream(spark, tables, "stream_alert_outbox")
    return sinks.read_outbox(spark)


def append_scored_rows(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Append the rows scored from the change stream to an existing scored table; returns the table.

    Without ``table``, the new rows are stored beside the ``scored_txns`` of
    the tables folder and both are read together. Earlier rows are never
    copied, rewritten or merged.
    """
    work = job_dir(spark, "append_scored_rows")
    sinks = ScoringSinks(scored=table or f"{work}/scored", rejects=f"{work}/rejects", outbox=f"{work}/outbox")
    run_until_drained(change_stream(spark, tables), frozen_forest(spark, tables), sinks, checkpoint=f"{work}/checkpoint")
    written = sinks.read_scored(spark)
    return written if table else scored_table(spark, tables).select(*written.columns).unionByName(written)


def stream_fraud_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Live fraud verdicts per clock hour of event time over the whole change stream."""
    work = job_dir(spark, "stream_fraud_per_hour")
    query = start_fraud_per_hour(change_stream(spark, tables), frozen_forest(spark, tables), f"{work}/hourly",
                                 checkpoint=f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return read_fraud_per_hour(spark, f"{work}/hourly")


def stream_dedupe_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change records without producer re-deliveries: the earliest copy of each distinct value."""
    work = job_dir(spark, "stream_dedupe_changes")
    query = start_first_copies(change_stream(spark, tables), f"{work}/first_copies",
                               checkpoint=f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return read_first_copies(spark, f"{work}/first_copies")


def stream_mirror_source(spark: SparkSession, tables: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Bring a copy of the source transactions table up to date from its change stream; returns its current rows.

    With the ``table`` and ``checkpoint`` of an earlier run it goes on where that one ended.
    """
    work = job_dir(spark, "stream_mirror_source")
    table = table or f"{work}/mirror"
    keyed.start_mirror(change_stream(spark, tables), table, checkpoint or f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return keyed.read_mirror(spark, table)


def stream_card_bursts(spark: SparkSession, tables: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Runs of three or more payments on one card, each within an hour of the one before, over the whole change stream.

    With the ``table`` and ``checkpoint`` of an earlier run it goes on where that one ended.
    """
    work = job_dir(spark, "stream_card_bursts")
    payments = table or f"{work}/payments"
    keyed.start_card_bursts(change_stream(spark, tables), payments, checkpoint or f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    bursts = f"{work}/bursts"
    keyed.read_card_bursts(spark, payments).write.parquet(bursts)
    return spark.read.parquet(bursts)


def train_and_score_changes(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Train a fresh forest on balanced history, then score the change stream with it.

    The fitted pipeline is saved; the scorer compiles the forest from the
    saved model's tree table, exactly as it does for the frozen forest.
    """
    work = job_dir(spark, "train_and_score_changes")
    prepared = training.prepare_training(labelled_table(spark, tables, "fraud_train"))
    balanced = training.stored_balance(prepared, f"{work}/balanced", seed)
    model_path = f"{work}/model"
    fit.save_model(fit.train(balanced), model_path)
    forest = Forest.from_nodes(saved_forest_nodes(spark, model_path))
    sinks = ScoringSinks.under(work)
    run_until_drained(change_stream(spark, tables), forest, sinks, checkpoint=f"{work}/checkpoint")
    return sinks.read_scored(spark)
