"""Bulk loads of raw transactions and of the labelled history into the library's own tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.plans.common import source_table
from cardsentry.schemas import LABELLED_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from cardsentry.sources.tables import content_digest, ensure_table, read_labelled, read_written, write_load
from cardsentry.sources.workspace import job_dir

RAW_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in TRANSACTION_FIELDS])
HISTORY_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), *LABELLED_SCHEMA.fields])

LOAD_RAW_TRANSACTIONS_SQL = "SELECT * FROM source_txns"


def load_raw_transactions(spark: SparkSession, tables: str, table: str | None = None, load_id: str | None = None) -> DataFrame:
    """Append every ``source_txns`` row, unchanged, to the raw transactions table; returns the table.

    The table is created if it is missing; without ``table`` the job makes one
    of its own. A load under the ``load_id`` of an earlier one replaces it. By
    default the id follows from the rows, so loading the same rows again adds
    nothing and other rows are added.
    """
    path = table or f"{job_dir(spark, 'load_raw_transactions')}/raw"
    ensure_table(spark, path, RAW_SCHEMA, by_date=True)
    rows = source_table(spark, tables).select(*TRANSACTION_COLUMNS)
    load_id = load_id or f"raw-{rows.agg(content_digest(rows.columns)).first()[0]}"
    write_load(rows, path, load_id, by_date=True, rebalance=True)
    return read_written(spark, path, RAW_SCHEMA, by_date=True)


def load_labelled_csv(spark: SparkSession, files: dict[str, str], table: str | None = None) -> DataFrame:
    """Load labelled CSV files into one typed table and return it; ``files`` maps a dataset's name to its path."""
    path = table or f"{job_dir(spark, 'load_labelled_csv')}/labelled"
    parts = [read_labelled(spark, file, fmt="csv").select(F.lit(name).alias("dataset"), "*") for name, file in files.items()]
    write_load(reduce(DataFrame.unionByName, parts), path, "csv")
    return read_written(spark, path, HISTORY_SCHEMA)
