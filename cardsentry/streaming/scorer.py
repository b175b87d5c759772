"""The change-stream scorer: decode, normalise, score, and fan out to three tables.

The streaming plan itself parses every record once, classifies it, normalises
the after-image and computes the forest's verdict (:func:`prepare_changes`).
Spark analyses that plan once when the query starts, so the large forest
expression is not re-analysed for every micro-batch. Per micro-batch
(``foreachBatch``) the prepared batch is persisted and split:

1. refused records with their reason go to the rejects table;
2. accepted, scored rows are appended to the scored table;
3. one alert message per scored row goes to the outbox (after the table, so
   an alert never announces a row that is not stored).

Each write replaces the partitions of its own load id, ``<stream key>-<batch id>``.
The stream key is derived from the checkpoint location, which Spark ties to the
query across restarts; so when Spark replays a batch after a failure - even one
that stopped between the table write and the checkpoint commit - the replay
overwrites the first attempt instead of adding rows. Progress lives in the
checkpoint, so a restarted query resumes after the last committed batch.

A separate step, :func:`deliver_outbox`, drains the outbox through a sender
the caller supplies and logs every attempt.

Nothing is collected to the driver. The messages are dealt evenly over the
tasks before they are parsed, so one large file or busy topic partition
neither keeps a single task busy nor is persisted as one block that every
write reads whole. From there on the batch is a chain of narrow
transformations ending in partitioned Parquet writes; only a batch too large
for one writing task is shuffled again. The filters that split the batch run
on the persisted rows, so they cannot be pushed below the parse or the forest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.alerts import build_alerts
from cardsentry.operators.cdc import NORMALISED_CTES, REASON, classify, normalised_fields
from cardsentry.operators.delivery import ATTEMPT_SCHEMA, Sender, deliver
from cardsentry.operators.forest import Forest
from cardsentry.operators.scoring import FOREST_WALK_CTES
from cardsentry.schemas import ALERT_SCHEMA, LABEL, REJECT_SCHEMA, SCORED_COLUMNS
from cardsentry.sources.tables import (
    LOAD_ID,
    append_scored,
    ensure_scored_table,
    ensure_table,
    read_scored,
    read_written,
    write_load,
)


# Most rows, and most bytes of messages, that a writing task is meant to take.
ROWS_PER_FILE = 1_000_000
BYTES_PER_FILE = 128 << 20


@dataclass(frozen=True)
class ScoringSinks:
    """Paths of the three tables the scorer writes."""

    scored: str
    rejects: str
    outbox: str

    @classmethod
    def under(cls, folder: str) -> "ScoringSinks":
        base = folder.rstrip("/")
        return cls(scored=f"{base}/scored", rejects=f"{base}/rejects", outbox=f"{base}/outbox")

    def ensure(self, spark: SparkSession) -> None:
        """Create any missing table, so readers work before the first batch lands."""
        ensure_scored_table(spark, self.scored)
        ensure_table(spark, self.rejects, REJECT_SCHEMA)
        ensure_table(spark, self.outbox, ALERT_SCHEMA)

    def read_scored(self, spark: SparkSession) -> DataFrame:
        return read_scored(spark, self.scored)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return read_written(spark, self.rejects, REJECT_SCHEMA)

    def read_outbox(self, spark: SparkSession) -> DataFrame:
        return read_written(spark, self.outbox, ALERT_SCHEMA)


def stream_key(checkpoint: str) -> str:
    """A short, stable name for the stream that owns ``checkpoint``."""
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


def prepare_changes(changes: DataFrame, forest: Forest) -> DataFrame:
    """Every change record with its refusal reason and, for accepted ones, the scored-table row.

    Columns: position, ``value``, ``reason`` (NULL = accepted) and the scored
    columns (meaningful only where ``reason`` is NULL). Works on batch and
    streaming DataFrames; the JSON is parsed once.
    """
    classified = classify(changes)
    fields = [F.col(c) for c in ("kafka_partition", "kafka_offset", "value", REASON)] + normalised_fields()
    rows = classified.select(*fields)
    return forest.score(rows, probability=None, verdict=LABEL)


def batch_writer(sinks: ScoringSinks, key: str, on_written: Callable[[int], None] | None = None,
                 rows_per_file: int = ROWS_PER_FILE, bytes_per_file: int = BYTES_PER_FILE) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the scorer; it receives :func:`prepare_changes` rows.

    ``on_written(batch_id)``, if given, is called after all three tables are
    written and before Spark commits the batch (for metrics or fault drills).
    The persisted batch is measured and written by about one task per
    ``rows_per_file`` rows or ``bytes_per_file`` bytes of messages, whichever
    gives more tasks. So small micro-batches do not leave one small file per
    source partition. Larger ones are dealt evenly over their tasks: merging
    neighbouring partitions instead could give one task all the large ones, as
    Spark lists a topic's large files first.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{key}-{batch_id:012d}"
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, size = cached.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0))).first()
            tasks = max(1, math.ceil(rows / rows_per_file), math.ceil(size / bytes_per_file))
            prepared = cached.repartition(tasks) if tasks > 1 else cached.coalesce(1)
            refused = prepared.where(F.col(REASON).isNotNull())
            write_load(refused.select("kafka_partition", "kafka_offset", "value", REASON), sinks.rejects, load_id)
            scored = prepared.where(F.col(REASON).isNull()).select(*SCORED_COLUMNS)
            append_scored(scored, sinks.scored, load_id)
            write_load(build_alerts(scored), sinks.outbox, load_id)
        finally:
            cached.unpersist()
        if on_written is not None:
            on_written(batch_id)

    return write_batch


def start_scoring(changes: DataFrame, forest: Forest, sinks: ScoringSinks, checkpoint: str,
                  trigger: dict | None = None, query_name: str | None = None,
                  on_written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the scorer on a streaming DataFrame of change records; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (``{"availableNow": True}``
    for a backfill that stops when the input is drained, ``{"processingTime": "10 seconds"}``
    for a live stream); Spark's default trigger runs batches back to back.
    Adaptive execution sizes the scoring tasks of every micro-batch
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` at most).
    """
    sinks.ensure(changes.sparkSession)
    writer = (
        prepare_changes(changes.hint("rebalance"), forest)
        .writeStream.foreachBatch(batch_writer(sinks, stream_key(checkpoint), on_written))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_until_drained(changes: DataFrame, forest: Forest, sinks: ScoringSinks, checkpoint: str,
                      on_written: Callable[[int], None] | None = None) -> None:
    """Score everything the source holds now, then stop (``availableNow``); a failed batch raises."""
    query = start_scoring(changes, forest, sinks, checkpoint, trigger={"availableNow": True}, on_written=on_written)
    query.awaitTermination()


# What the scorer writes, restated in DuckDB SQL over ``change_events`` and
# ``forest_nodes``: accepted records, normalised, with the forest's verdict.
_STREAM_CANDIDATES_SQL = "SELECT row_number() OVER () AS rid, * FROM normalised"

STREAM_SCORE_CHANGES_SQL = (
    "WITH RECURSIVE " + NORMALISED_CTES.rstrip() + ",\n"
    + FOREST_WALK_CTES.format(candidates=_STREAM_CANDIDATES_SQL)
    + """
SELECT c.trans_date_trans_time, c.cc_num, c.merchant, c.category, c.amt, c.full_name, c.gender, c.street, c.city,
       c.state, c.zip, c.lat, c.long, c.city_pop, c.job, c.dob, c.trans_num, c.unix_time, c.merch_lat, c.merch_long,
       CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END AS is_fraud
FROM cand c JOIN prob p USING (rid)
"""
)

STREAM_ALERT_OUTBOX_SQL = (
    "WITH RECURSIVE " + NORMALISED_CTES.rstrip() + ",\n"
    + FOREST_WALK_CTES.format(candidates=_STREAM_CANDIDATES_SQL)
    + """
SELECT c.trans_num, CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END AS is_fraud,
       CASE WHEN p.p_fraud > 0.5
            THEN '🔻 Please cancel this transaction #' || split_part(c.trans_num, '-', 1) || ' because it is fraud.'
            ELSE '🟢 Success: Transaction #' || split_part(c.trans_num, '-', 1) || ' is valid.' END AS message
FROM cand c JOIN prob p USING (rid)
"""
)

APPEND_SCORED_ROWS_SQL = (
    "WITH RECURSIVE " + NORMALISED_CTES.rstrip() + ",\n"
    + FOREST_WALK_CTES.format(candidates=_STREAM_CANDIDATES_SQL)
    + """
SELECT * FROM scored_txns
UNION ALL
SELECT c.trans_date_trans_time, c.cc_num, c.merchant, c.category, c.amt, c.full_name, c.gender, c.street, c.city,
       c.state, c.zip, c.lat, c.long, c.city_pop, c.job, c.dob, c.trans_num, c.unix_time, c.merch_lat, c.merch_long,
       CASE WHEN p.p_fraud > 0.5 THEN 1 ELSE 0 END AS is_fraud
FROM cand c JOIN prob p USING (rid)
"""
)


def deliver_outbox(spark: SparkSession, sinks: ScoringSinks, log_table: str, send: Sender) -> DataFrame:
    """Send the outbox messages that no earlier attempt got accepted; see :func:`cardsentry.operators.delivery.deliver`.

    Equal messages about one transaction are one alert, so repeated changes don't repeat it.
    """
    outbox = sinks.read_outbox(spark).withColumn("alert_id", F.xxhash64("trans_num", LABEL, "message"))
    no_attempts = spark.createDataFrame([], ATTEMPT_SCHEMA)
    return deliver(outbox, no_attempts, log_table, send)
