"""A stream scorer that takes up a newly promoted model with the next micro-batch, without a restart.

The model is chosen when a micro-batch begins and noted before anything is
scored. A micro-batch that Spark repeats after a failure finds the note and
uses the same model again, whatever has been promoted since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.cdc import REASON, accepted_fields, classify
from cardsentry.operators.forest import Forest
from cardsentry.operators.routing import keep_rows
from cardsentry.schemas import FEATURES, KEY, table_schema
from cardsentry.sources.models import ModelVersion, model_in_use
from cardsentry.sources.tables import ensure_table, read_written, write_load
from cardsentry.streaming.scorer import stream_key

VERDICT_SCHEMA = table_schema(
    kafka_partition=T.IntegerType(), kafka_offset=T.LongType(), trans_num=T.StringType(), model=T.StringType(), p_fraud=T.DoubleType(), is_fraud=T.IntegerType(),
)
CHOICE_SCHEMA = table_schema(
    batch=T.LongType(), number=T.LongType(), name=T.StringType(), nodes=T.StringType(),
)


def _model_for(spark: SparkSession, store: str, choices: str, stream: str, batch_id: int) -> ModelVersion:
    """The model noted for a micro-batch, or the one in use, which is noted first."""
    ensure_table(spark, choices, CHOICE_SCHEMA)
    noted = read_written(spark, choices, CHOICE_SCHEMA, keep_partitions=True).where((F.col("load_id") == stream) & (F.col("batch") == batch_id)).first()
    if noted:
        return ModelVersion(noted["number"], noted["name"], noted["nodes"])
    version = model_in_use(spark, store)
    if version is None:
        raise ValueError(f"{store}: no model has been promoted")
    # Spark only repeats its newest micro-batch, so one note a stream is enough.
    write_load(spark.createDataFrame([(batch_id, *version)], CHOICE_SCHEMA), choices, stream)
    return version


def start_switching_scorer(changes: DataFrame, store: str, table: str, checkpoint: str, trigger: dict | None = None,
                           on_written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Score accepted changes with the model in use in ``store`` and append the verdicts to ``table``; returns the running query.

    ``on_written(batch_id)``, if given, is called after a micro-batch is
    written and before Spark commits it.
    """
    ensure_table(changes.sparkSession, table, VERDICT_SCHEMA)
    stream = stream_key(checkpoint)
    loaded: dict[ModelVersion, Forest] = {}
    fields = [f for f in accepted_fields()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = _model_for(spark, store, f"{table}.models", stream, batch_id)
        if version not in loaded:
            loaded.clear()
            loaded[version] = version.load(spark)
        scored = loaded[version].score(batch).withColumn("model", F.lit(version.name))
        write_load(scored.select(*VERDICT_SCHEMA.fieldNames()), table, f"{stream}-{batch_id:012d}")
        if on_written:
            on_written(batch_id)

    accepted = keep_rows(classify(changes), F.col(REASON).isNull(), fields)
    rows = accepted.select("kafka_partition", "kafka_offset", KEY, *FEATURES)
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """All verdicts that :func:`start_switching_scorer` wrote to ``table``."""
    return read_written(spark, table, VERDICT_SCHEMA)
