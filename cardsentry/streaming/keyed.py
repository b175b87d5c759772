"""Tables kept up to date from the change stream, in whatever order changes arrive.

Every micro-batch adds what it knows as a load of its own, reduced to one row
a key, and readers combine the loads. So late and repeated changes need no
special care, a replayed micro-batch replaces its own load, and no state grows
inside the stream. Folding combines old loads for good.

``source mirror``: the source table's rows, of which the latest change decides.
Deletions stay as markers, so that an older change can't bring a row back.

``card bursts``: runs of payments on one card, each soon after the one before.
Payments of one card and clock hour always belong together, so runs are found
among a card's hours and not among its payments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.columns import days_to_date, epoch_ntz, hour_of, micros_to_timestamp
from cardsentry.operators.cdc import _CLASSIFIED_SQL, NORMALISED_CTES, REASON, WIRE_COLUMNS, accepted_fields, classify
from cardsentry.operators.routing import keep_rows
from cardsentry.schemas import EVENT_TIME, KEY, TRANSACTION_COLUMNS, TRANSACTION_FIELDS, table_schema
from cardsentry.sources.tables import ensure_table, read_written, replace_table, write_load
from cardsentry.streaming.scorer import stream_key

_RANK = table_schema(
    lsn=T.LongType(), kafka_ts=T.TimestampType(), kafka_partition=T.IntegerType(), kafka_offset=T.LongType(),
)
MIRROR_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("rank", _RANK), T.StructField("deleted", T.BooleanType()),
    T.StructField("row", T.StructType([T.StructField(n, t) for n, t in TRANSACTION_FIELDS])),
])
PAYMENT_SCHEMA = table_schema(
    cc_num=T.LongType(), trans_num=T.StringType(), first_time=T.TimestampNTZType(), last_time=T.TimestampNTZType(), hour=T.TimestampNTZType(),
)

# The parts of a change message that say which row it is about, where there is no new version of it, and when it was made.
_ORIGIN = "payload struct<source struct<lsn: bigint>, before struct<trans_num: string>>"


def start_loads(changes: DataFrame, prepare: Callable[[DataFrame], DataFrame], table: str, schema: T.StructType, checkpoint: str,
                trigger: dict | None = None, on_written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Write ``prepare(micro-batch)`` to ``table``, a load for each micro-batch; returns the running query."""
    ensure_table(changes.sparkSession, table, schema)
    stream = stream_key(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(prepare(batch), table, f"{stream}-{batch_id:012d}")
        if on_written:
            on_written(batch_id)

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _table_value(name: str) -> Column:
    if name == EVENT_TIME:
        return F.timestamp_add("MICROSECOND", F.col(name), epoch_ntz())
    return days_to_date(name) if name == "dob" else F.col(name)


def _latest(versions: DataFrame) -> DataFrame:
    """The version with the highest rank of every key."""
    last = F.max_by(F.struct("rank", "deleted", "row"), "rank").alias("last")
    return versions.groupBy(KEY).agg(last).select(KEY, "last.*")


def row_versions(changes: DataFrame) -> DataFrame:
    """The latest version of every row that change records tell of, or a marker where it is a deletion.

    Versions are ordered by log position (a missing one comes first), broker
    time, partition and offset. Records without a row id or with fields of the
    wrong type are left out; missing model features are fine.
    """
    classified = classify(changes).withColumn("origin", F.from_json("value", _ORIGIN)["payload"])
    rank = F.struct(F.col("origin.source.lsn").alias("lsn"), "kafka_ts", "kafka_partition", "kafka_offset").alias("rank")
    deleted = (F.col(REASON) == "delete").alias("deleted")
    after = [f for f, name in zip(accepted_fields()[3:], WIRE_COLUMNS, strict=True) if name != KEY]
    own_id = dict(zip(WIRE_COLUMNS, accepted_fields()[3:], strict=True))[KEY]
    id_ = F.when(F.col(REASON) == "delete", F.col("origin.before.trans_num")).otherwise(own_id).alias(KEY)
    usable = F.coalesce(F.col(REASON).isin("delete", "invalid_feature"), F.lit(True)) & id_.isNotNull()
    wire = keep_rows(classified, usable, [rank, F.coalesce(deleted, F.lit(False)).alias("deleted"), id_, *after])
    row = F.struct(*[_table_value(c).alias(c) for c in TRANSACTION_COLUMNS]).alias("row")
    return _latest(wire.select(KEY, "rank", "deleted", row))


def start_mirror(changes: DataFrame, table: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep ``table`` a copy of the table that the change stream comes from; see :func:`start_loads` for ``options``."""
    return start_loads(changes, row_versions, table, MIRROR_SCHEMA, checkpoint, **options)


def read_mirror(spark: SparkSession, table: str) -> DataFrame:
    """The copy's current rows, in the source table's columns."""
    return _latest(read_written(spark, table, MIRROR_SCHEMA)).where("NOT deleted").select("row.*")


def fold_mirror(spark: SparkSession, table: str) -> None:
    """Reduce the stored versions to the latest of each row, deletions included, while no stream writes."""
    replace_table(_latest(read_written(spark, table, MIRROR_SCHEMA)), table, MIRROR_SCHEMA)


def card_payments(changes: DataFrame) -> DataFrame:
    """Cards with the ids and times of their accepted payments, one row for each id and clock hour."""
    rows = keep_rows(classify(changes), F.col(REASON).isNull(), accepted_fields())
    rows = rows.select("cc_num", KEY, micros_to_timestamp(EVENT_TIME).alias("at")).dropna()
    return _by_hour(rows.select("cc_num", KEY, F.col("at").alias("first_time"), F.col("at").alias("last_time"), hour_of("at").alias("hour")))


def _by_hour(payments: DataFrame) -> DataFrame:
    times = F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    return payments.groupBy("cc_num", KEY, "hour").agg(*times).select(*PAYMENT_SCHEMA.fieldNames())


def start_card_bursts(changes: DataFrame, table: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the payments of every card in ``table`` for :func:`read_card_bursts`; see :func:`start_loads` for ``options``."""
    return start_loads(changes, card_payments, table, PAYMENT_SCHEMA, checkpoint, **options)


def fold_card_payments(spark: SparkSession, table: str) -> None:
    """Combine the stored loads of card payments into one, while no stream writes."""
    replace_table(_by_hour(read_written(spark, table, PAYMENT_SCHEMA)), table, PAYMENT_SCHEMA)


def card_bursts(payments: DataFrame, least: int = 3) -> DataFrame:
    """Longest runs of a card's payments, each at most an hour after the one before, with ``least`` ids or more."""
    hours = payments.groupBy("cc_num", "hour").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    card = Window.partitionBy("cc_num").orderBy("hour")
    apart = F.coalesce(F.col("first_time") - F.lag("last_time").over(card) > F.make_dt_interval(hours=F.lit(1)), F.lit(True))
    runs = hours.withColumn("new", apart.cast("int")).withColumn("run", F.sum("new").over(card))
    spans = runs.groupBy("cc_num", "run").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    ids = payments.join(runs.select("cc_num", "hour", "run"), ["cc_num", "hour"]).select("cc_num", "run", KEY).distinct()
    counts = ids.groupBy("cc_num", "run").agg(F.count("*").alias("txns")).where(F.col("txns") >= least)
    return spans.join(counts, ["cc_num", "run"]).select("cc_num", "first_time", "last_time", "txns")


def read_card_bursts(spark: SparkSession, table: str) -> DataFrame:
    """The bursts among all payments that :func:`start_card_bursts` has stored."""
    return card_bursts(read_written(spark, table, PAYMENT_SCHEMA))


def _mirror_value_sql(name: str) -> str:
    if name == EVENT_TIME:
        return f"make_timestamp({name}) AS {name}"
    return f"DATE '1970-01-01' + CAST(dob AS INTEGER) AS dob" if name == "dob" else name


STREAM_MIRROR_SOURCE_SQL = _CLASSIFIED_SQL + f""", changes AS (
  SELECT *, CAST(j->>'$.payload.source.lsn' AS BIGINT) AS lsn, coalesce(reason = 'delete', false) AS deleted,
         CASE WHEN reason = 'delete' THEN j->>'$.payload.before.trans_num' ELSE trans_num END AS id
  FROM classified WHERE reason IS NULL OR reason IN ('delete', 'invalid_feature')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS place
  FROM changes WHERE id IS NOT NULL
)
SELECT {", ".join(_mirror_value_sql(c) for c in TRANSACTION_COLUMNS)} FROM ranked WHERE place = 1 AND NOT deleted
"""

STREAM_CARD_BURSTS_SQL = "WITH " + NORMALISED_CTES + f""", t AS (
  SELECT DISTINCT cc_num, trans_num, {EVENT_TIME} AS moment FROM normalised WHERE cc_num IS NOT NULL AND {EVENT_TIME} IS NOT NULL
), gaps AS (
  SELECT *, moment - lag(moment) OVER (PARTITION BY cc_num ORDER BY moment) > INTERVAL 1 HOUR AS apart FROM t
), runs AS (
  SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (PARTITION BY cc_num ORDER BY moment) AS run FROM gaps
)
SELECT cc_num, min(moment) AS first_time, max(moment) AS last_time, count(DISTINCT trans_num) AS txns
FROM runs GROUP BY cc_num, run HAVING count(DISTINCT trans_num) >= 3
"""
