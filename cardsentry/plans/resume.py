"""Stop-and-resume drill for the change-stream scorer.

The topic export is one file, which a file stream reads as one micro-batch.
To get several micro-batches and a stop in the middle, the export is first laid
out as files by broker time (like a topic's log segments), and the scorer
reads them one file per trigger. The drill then:

1. lands the first half of the segments and runs the scorer; at one batch it
   fails on purpose after the tables are written but before Spark commits the
   batch (the worst moment to stop);
2. restarts on the same checkpoint, which replays that batch, and drains;
3. lands the remaining segments and restarts again until the input is drained.

The result is the scored table read back, which must equal one uninterrupted run.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.plans.common import frozen_forest
from cardsentry.sources.changes import read_change_stream, read_changes
from cardsentry.sources.tables import table_path
from cardsentry.sources.workspace import job_dir
from cardsentry.streaming.scorer import ScoringSinks, run_until_drained

SEGMENTS = 6
FAIL_AT_BATCH = 1


class InjectedStop(RuntimeError):
    """Raised by the drill to stop the scorer between the table writes and the commit."""


def stage_segments(changes: DataFrame, landing: str, files: int) -> None:
    """Append change records to ``landing`` as files that each hold a span of broker time, written in parallel."""
    changes.repartitionByRange(files, "kafka_ts").write.mode("append").parquet(landing)


def resume_stream_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score the change topic with a stop in the middle of a batch and two restarts; returns the scored table."""
    work = job_dir(spark, "resume_stream_scoring")
    landing = f"{work}/topic"
    checkpoint = f"{work}/checkpoint"
    sinks = ScoringSinks.under(work)
    forest = frozen_forest(spark, tables)
    changes = read_changes(spark, table_path(tables, "change_events"))
    middle = changes.agg(F.expr("timestamp_micros((unix_micros(min(kafka_ts)) + unix_micros(max(kafka_ts))) DIV 2)")).first()[0]
    earlier = F.lit(middle).isNull() | (F.col("kafka_ts") <= F.lit(middle))

    def stream() -> DataFrame:
        return read_change_stream(spark, landing, max_files_per_trigger=1)

    def stop_once(batch_id: int) -> None:
        if batch_id == FAIL_AT_BATCH and not stopped:
            stopped.append(batch_id)
            raise InjectedStop(f"drill: stop after writing batch {batch_id}")

    stopped: list[int] = []
    stage_segments(changes.where(earlier), landing, SEGMENTS // 2)
    try:
        run_until_drained(stream(), forest, sinks, checkpoint, on_written=stop_once)
    except StreamingQueryException as stop:
        if InjectedStop.__name__ not in str(stop):
            raise
    run_until_drained(stream(), forest, sinks, checkpoint)
    stage_segments(changes.where(~earlier), landing, SEGMENTS // 2)
    run_until_drained(stream(), forest, sinks, checkpoint)
    return sinks.read_scored(spark)
