"""Sending queued alerts and keeping a log of every attempt.

Alerts are sent in portions. The answers of a portion are logged before the
next one starts, so a run that stops midway can repeat at most the portion it
was sending, and loses none.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.schemas import table_schema
from cardsentry.sources.tables import LOAD_ID, ensure_table, read_written, write_load
from cardsentry.sources.workspace import job_dir

log = logging.getLogger(__name__)

ATTEMPT_SCHEMA = table_schema(
    alert_id=T.LongType(), attempted_at=T.TimestampNTZType(), accepted=T.BooleanType(),
)
PORTION = 100_000

Sender = Callable[[str], bool | None]


def pending_alerts(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts with a message that no attempt got accepted, copies once."""
    accepted = attempts.where("accepted").select("alert_id").distinct()
    waiting = outbox.where("message IS NOT NULL").select("alert_id", "trans_num", "message").dropDuplicates(["alert_id"])
    return waiting.join(accepted, "alert_id", "left_anti")


def _attempt(send: Sender):
    def attempt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for alerts in batches:
            out = []
            for alert_id, message in zip(alerts["alert_id"], alerts["message"], strict=True):
                try:
                    answer = send(message)
                except Exception:  # whatever goes wrong with one message must not hold up the others
                    log.exception("alert %s got no answer", alert_id)
                    answer = None
                out.append((alert_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None if answer is None else bool(answer)))
            yield pd.DataFrame(out, columns=ATTEMPT_SCHEMA.fieldNames()).astype({"accepted": object})

    return attempt


def deliver(outbox: DataFrame, attempts: DataFrame, log_table: str, send: Sender, portion: int = PORTION) -> DataFrame:
    """Send every pending alert and append the attempts to ``log_table``; returns the alerts with the sender's answers.

    ``attempts`` are earlier attempts kept elsewhere; those in ``log_table``
    count too. ``send`` gets one message and answers true (accepted), false
    (refused) or None (no answer, which an error counts as). It is called on
    the executors, about once for each alert: a task that is repeated sends again.
    """
    spark = outbox.sparkSession
    ensure_table(spark, log_table, ATTEMPT_SCHEMA)
    known = attempts.select("alert_id", "accepted").unionByName(read_written(spark, log_table, ATTEMPT_SCHEMA).select("alert_id", "accepted"))
    path = f"{job_dir(spark, 'deliver')}/pending"
    pending_alerts(outbox, known).write.parquet(path)
    pending = spark.read.parquet(path)
    run = f"delivery-{uuid.uuid4().hex}"
    portions = -(-pending.count() // portion)
    for i in range(portions):
        part = pending.where(F.pmod(F.xxhash64("alert_id"), F.lit(portions)) == i).select("alert_id", "message")
        write_load(part.mapInPandas(_attempt(send), ATTEMPT_SCHEMA), log_table, f"{run}-{i:012d}")
    made = read_written(spark, log_table, ATTEMPT_SCHEMA, keep_partitions=True).where(F.col(LOAD_ID).startswith(run))
    return pending.join(made.select("alert_id", "accepted"), "alert_id").select("alert_id", "trans_num", "message", "accepted")


ALERT_DELIVERY_SQL = """
SELECT DISTINCT alert_id, trans_num, message, true AS accepted
FROM alert_outbox
WHERE message IS NOT NULL AND alert_id NOT IN (SELECT alert_id FROM alert_deliveries WHERE accepted)
"""
