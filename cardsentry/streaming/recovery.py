"""Scoring refused change messages after all, once their form is repaired.

The marks table beside the quarantine holds, for each recovered record, its
topic position and its scored row, one load a run. A run first stores its
marks and then copies them to the scored table and the outbox under the same
load id. The next run repeats the copying of the last load, which changes
nothing unless the run before it was stopped midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.alerts import build_alerts
from cardsentry.operators.cdc import RECORD_POSITION
from cardsentry.operators.forest import Forest
from cardsentry.operators.repair import repaired_changes
from cardsentry.operators.routing import keep_rows
from cardsentry.schemas import REJECT_SCHEMA, SCORED_COLUMNS, SCORED_SCHEMA
from cardsentry.sources.tables import LOAD_ID, append_scored, ensure_table, read_written, write_load
from cardsentry.streaming.scorer import ScoringSinks, prepare_changes

MARK_SCHEMA = T.StructType([f for f in REJECT_SCHEMA.fields if f.name in RECORD_POSITION] + SCORED_SCHEMA.fields)


def _marks_path(sinks: ScoringSinks) -> str:
    return f"{sinks.rejects.rstrip('/')}.recovered"


def read_recovered(spark: SparkSession, sinks: ScoringSinks, keep_partitions: bool = False) -> DataFrame:
    """The topic position and scored row of every recovered record."""
    ensure_table(spark, _marks_path(sinks), MARK_SCHEMA)
    return read_written(spark, _marks_path(sinks), MARK_SCHEMA, keep_partitions=keep_partitions)


def read_quarantine(spark: SparkSession, sinks: ScoringSinks) -> DataFrame:
    """All refused records with their reason and whether they were ``recovered`` since."""
    marks = read_recovered(spark, sinks).select(*RECORD_POSITION).distinct().withColumn("recovered", F.lit(True))
    return sinks.read_rejects(spark).join(marks, list(RECORD_POSITION), "left").fillna(False, ["recovered"])


def _publish(spark: SparkSession, sinks: ScoringSinks, load: str) -> None:
    rows = read_recovered(spark, sinks, keep_partitions=True).where(F.col(LOAD_ID) == load).select(*SCORED_COLUMNS)
    append_scored(rows, sinks.scored, load)
    write_load(build_alerts(rows), sinks.outbox, load)


def recover_rejects(spark: SparkSession, sinks: ScoringSinks, forest: Forest) -> DataFrame:
    """Repair, score and append what the quarantine holds for its form alone; returns all rows recovered so far.

    Every copy of a record gives a row. A second run adds nothing, and neither
    does one that follows a run stopped midway. Run one at a time.
    """
    sinks.ensure(spark)
    last = read_recovered(spark, sinks, keep_partitions=True).agg(F.max(LOAD_ID)).first()[0]
    if last:
        _publish(spark, sinks, last)
    load = f"recovered-{int(last[-12:]) + 1 if last else 0:012d}"
    waiting = read_quarantine(spark, sinks).where("NOT recovered")
    scored = prepare_changes(repaired_changes(waiting), forest)
    write_load(keep_rows(scored, F.col("reason").isNull(), MARK_SCHEMA.fieldNames()), _marks_path(sinks), load)
    _publish(spark, sinks, load)
    return read_recovered(spark, sinks).select(*SCORED_COLUMNS)
