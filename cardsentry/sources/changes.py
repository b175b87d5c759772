"""Change-topic readers: a topic export read in batch, as a file stream, or live from Kafka.

Every reader returns the same five columns (``CHANGE_RECORD_SCHEMA``):
``kafka_partition, kafka_offset, kafka_ts, topic, value``, so decoding and
scoring code is identical for all of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.schemas import CHANGE_RECORD_SCHEMA
from cardsentry.sources.tables import is_folder, table_path


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """A topic export (Parquet) as a batch DataFrame."""
    return spark.read.schema(CHANGE_RECORD_SCHEMA).parquet(path)


def read_change_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic export files in ``folder`` as an unbounded stream, with the declared record schema.

    ``file_glob`` selects which files of the folder belong to the topic (the
    folder may hold other tables). New files that appear later are picked up by
    the next micro-batch; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(CHANGE_RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_topic_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic export among other tables as a stream, stored as one file or, as large ones are, as a folder of files.

    Raises ``FileNotFoundError`` when there is no such table.
    """
    path = table_path(tables, name)
    if is_folder(spark, path):
        return read_change_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_change_stream(spark, tables, f"{name}.parquet", max_files_per_trigger)


def read_kafka_changes(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A live Kafka topic as a stream, renamed to the change-record columns.

    ``options`` are the Kafka source options: ``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``, ``maxOffsetsPerTrigger``... Credentials
    come from the caller. Needs the Spark Kafka connector on the classpath.
    """
    return kafka_records(spark.readStream.format("kafka").options(**dict(options)).load())


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (``key, value, topic, partition, offset, timestamp, ...``) as change records.

    The message bytes are read as UTF-8 text; key and headers are not used.
    """
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )
