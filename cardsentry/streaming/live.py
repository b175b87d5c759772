"""Live aggregates over the change stream.

``fraud_per_hour``: a streaming aggregation of fraud verdicts per clock hour of
event time. Its state is one counter per hour that ever held a fraud verdict,
so it stays tiny however long the stream runs; late records simply update
their hour. The query runs in complete mode and each micro-batch replaces the
small result table, which a dashboard can read at any time.

``first copies``: producers sometimes deliver a message twice under a new
offset. Keeping the earliest copy of every distinct value would need state for
every value ever seen if done inside the stream. Instead each micro-batch
writes its own earliest copy per value (one map-side partial aggregate and a
shuffle of one row per value), as an idempotent load of a table, and readers
take the earliest over the loads. No state store grows with the topic and
replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.columns import hour_of
from cardsentry.operators.cdc import NORMALISED_CTES, classify, normalised_changes
from cardsentry.operators.forest import Forest
from cardsentry.operators.routing import keep_rows
from cardsentry.operators.scoring import FOREST_WALK_CTES
from cardsentry.schemas import EVENT_TIME, FEATURES, LABEL
from cardsentry.sources.tables import ensure_table, read_written, write_load
from cardsentry.streaming.scorer import stream_key

HOURLY_SCHEMA = T.StructType(
    [T.StructField("txn_hour", T.TimestampNTZType(), True), T.StructField("fraud_count", T.LongType(), True)]
)

FIRST_COPY_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def fraud_per_hour_stream(changes: DataFrame, forest: Forest) -> DataFrame:
    """Streaming count of fraud verdicts per clock hour of event time, over accepted records."""
    rows = normalised_changes(classify(changes))
    scored = forest.score(rows.select(EVENT_TIME, *FEATURES), probability=None, verdict=LABEL)
    flagged = keep_rows(scored, F.col(LABEL) == 1, [EVENT_TIME])
    return flagged.groupBy(hour_of(EVENT_TIME).alias("txn_hour")).agg(F.count(F.lit(1)).alias("fraud_count"))


def start_fraud_per_hour(changes: DataFrame, forest: Forest, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the live hourly fraud counts; returns the running query."""
    spark = changes.sparkSession
    ensure_table(spark, table, HOURLY_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_load(batch.select("txn_hour", "fraud_count"), table, "current")

    writer = (
        fraud_per_hour_stream(changes, forest)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_fraud_per_hour(spark: SparkSession, table: str) -> DataFrame:
    """The hourly counts last published by :func:`start_fraud_per_hour`, ascending by hour."""
    return read_written(spark, table, HOURLY_SCHEMA).orderBy("txn_hour")


def _earliest(df: DataFrame) -> DataFrame:
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("first")
    return df.groupBy("value").agg(first).select(
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        F.col("first.kafka_ts").alias("kafka_ts"),
        F.col("value"),
    )


def first_copies(changes: DataFrame) -> DataFrame:
    """One row per distinct non-null value: its copy with the earliest broker time,
    then the smallest partition, then the smallest offset (batch form)."""
    return _earliest(changes.where(F.col("value").isNotNull()).select(*FIRST_COPY_SCHEMA.fieldNames()))


def start_first_copies(changes: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the earliest copy per value of each micro-batch into ``table`` (idempotent loads)."""
    spark = changes.sparkSession
    ensure_table(spark, table, FIRST_COPY_SCHEMA)
    key = stream_key(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(first_copies(batch), table, f"{key}-{batch_id:012d}")

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_first_copies(spark: SparkSession, table: str) -> DataFrame:
    """Distinct values with their earliest copy, over every load written so far."""
    return _earliest(read_written(spark, table, FIRST_COPY_SCHEMA))


# The live results restated in DuckDB SQL over ``change_events`` and ``forest_nodes``.
STREAM_FRAUD_PER_HOUR_SQL = (
    "WITH RECURSIVE " + NORMALISED_CTES.rstrip() + ",\n"
    + FOREST_WALK_CTES.format(candidates="SELECT row_number() OVER () AS rid, * FROM normalised")
    + """
SELECT date_trunc('hour', c.trans_date_trans_time) AS txn_hour, CAST(count(*) AS BIGINT) AS fraud_count
FROM cand c JOIN prob p USING (rid)
WHERE p.p_fraud > 0.5
GROUP BY 1
"""
)

STREAM_DEDUPE_CHANGES_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS copy_number
  FROM change_events
  WHERE value IS NOT NULL
)
WHERE copy_number = 1
"""
