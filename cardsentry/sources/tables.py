"""Reading the input tables and writing the engine's own tables.

Written tables are Parquet folders partitioned by ``load_id`` (and by
``txn_date`` for transaction tables). Each write replaces exactly the
partitions of its own load id with dynamic partition overwrite, so repeating a
write - a retried task, a restarted job, a replayed micro-batch - leaves the
table as if it had run once. Readers pass the declared schema, so an empty or
freshly created table reads back with the right columns.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.schemas import (
    EVENT_TIME,
    LABELLED_SCHEMA,
    SCORED_COLUMNS,
    SCORED_SCHEMA,
)

LOAD_ID = "load_id"
TXN_DATE = "txn_date"
FOLDED = "folded-"
FOLDS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (LOAD_ID, "first", "last", "content")])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files; ``FileNotFoundError`` when nothing is there."""
    files, location = _file_system(spark, path)
    if not files.exists(location):
        raise FileNotFoundError(path)
    return files.getFileStatus(location).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_labelled(spark: SparkSession, path: str, fmt: str = "parquet", infer_schema: bool = False) -> DataFrame:
    """Read a labelled history (CSV export or Parquet) with the declared schema.

    CSV columns are matched by their header, in any order; the unnamed one is
    the row index ``_c0``, and a missing one is an error. Quoted text may hold
    line breaks, so a file is read by one task: export a large history as many
    files. Values that don't fit their type become null. ``infer_schema``
    only exists for exploring an unknown file: inference reads ``zip`` as a number.
    """
    if fmt == "csv":
        reader = (
            spark.read.option("header", True).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).option("escape", '"')
            .option("nullValue", "\0")  # stands for an empty field, so that quoted empty text stays text
        )
        if infer_schema:
            return reader.option("inferSchema", True).csv(path)
        raw = reader.csv(path)
        names = LABELLED_SCHEMA.fieldNames()
        raw = raw.toDF(*["_c0" if re.fullmatch(r"_c\d+", c) else c for c in raw.columns])
        if missing := [c for c in names if raw.columns.count(c) != 1]:
            raise ValueError(f"{path}: columns missing or repeated in the header: {', '.join(missing)}")
        return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in LABELLED_SCHEMA.fields])
    return spark.read.schema(LABELLED_SCHEMA).parquet(path)


def _with_partitions(schema: T.StructType, by_date: bool) -> T.StructType:
    fields = list(schema.fields)
    if by_date:
        fields.append(T.StructField(TXN_DATE, T.DateType(), True))
    fields.append(T.StructField(LOAD_ID, T.StringType(), True))
    return T.StructType(fields)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, by_date: bool = False) -> None:
    """Create an empty table at ``path`` if nothing is there yet (an existing table is left alone)."""
    full = _with_partitions(schema, by_date)
    parts = [TXN_DATE, LOAD_ID] if by_date else [LOAD_ID]
    spark.createDataFrame([], full).write.mode("ignore").partitionBy(*parts).parquet(path)


def _folds_path(path: str) -> str:
    return f"{path.rstrip('/')}.folded_loads"


class _Folds(NamedTuple):
    """Folded loads of a table, the ranges (first to last id) of the loads they stand for, and the content of those that are no stream's."""

    ids: set[str]
    replaced: dict[str, str]
    contents: dict[str, str]


def _folds(spark: SparkSession, path: str) -> _Folds:
    files, location = _file_system(spark, _folds_path(path))
    if not files.exists(location):
        return _Folds(set(), {}, {})
    rows = spark.read.schema(FOLDS_SCHEMA).parquet(_folds_path(path)).collect()
    replaced = {first: max(r["last"] for r in rows if r["first"] == first) for first in {r["first"] for r in rows}}
    return _Folds({r[LOAD_ID] for r in rows}, replaced, {r["first"]: r["content"] for r in rows if r["content"]})


def content_digest(columns: list[str]) -> Column:
    """Aggregate that is the same for the same rows in any order, repeats counted."""
    return F.md5(F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))))


def _within(ranges: dict[str, str]) -> Column:
    return reduce(or_, [F.col(LOAD_ID).between(first, last) for first, last in ranges.items()], F.lit(False))


def write_load(df: DataFrame, path: str, load_id: str, by_date: bool = False, rebalance: bool = False) -> None:
    """Write ``df`` as load ``load_id`` of the table at ``path``, replacing only that load's partitions.

    With ``by_date`` the rows are also partitioned by the calendar date of the
    event time, so time-window queries prune whole days. ``rebalance`` is for
    bulk loads: one shuffle on the date lets adaptive execution merge small
    outputs and split a crowded day, instead of every task writing a small
    file for every day it holds.

    Repeating a load that has been folded adds nothing; other rows under its id raise ``ValueError``.
    """
    folds = _folds(df.sparkSession, path)
    if any(first <= load_id <= last for first, last in folds.replaced.items()):
        content = folds.contents.get(load_id)
        if content and content != df.agg(content_digest(df.columns)).first()[0]:
            raise ValueError(f"{path}: load {load_id!r} was folded and held other rows; these need an id of their own")
        return  # a replay of rows that a folded load already holds
    out = df
    parts = [LOAD_ID]
    if by_date:
        out = out.withColumn(TXN_DATE, F.to_date(F.col(EVENT_TIME)))
        parts = [TXN_DATE, LOAD_ID]
        if rebalance:
            out = out.hint("rebalance", TXN_DATE)
    out = out.withColumn(LOAD_ID, F.lit(load_id))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_written(spark: SparkSession, path: str, schema: T.StructType, by_date: bool = False,
                 keep_partitions: bool = False) -> DataFrame:
    """Read a table written by :func:`write_load`; by default only its data columns.

    Loads that a folded one stands for are pruned, and so is a folded load that isn't published yet.
    """
    published, replaced, _ = _folds(spark, path)
    df = spark.read.schema(_with_partitions(schema, by_date)).parquet(path)
    df = df.where(~_within(replaced) & (~F.col(LOAD_ID).startswith(FOLDED) | F.col(LOAD_ID).isin(published)))
    if keep_partitions:
        return df
    return df.select(*schema.fieldNames())


def ensure_scored_table(spark: SparkSession, path: str) -> None:
    """Create the scored-transaction table if it is missing."""
    ensure_table(spark, path, SCORED_SCHEMA, by_date=True)


def append_scored(df: DataFrame, path: str, load_id: str, rebalance: bool = False) -> None:
    """Append scored rows (scored-table layout) as load ``load_id``; repeating the load changes nothing."""
    write_load(df.select(*SCORED_COLUMNS), path, load_id, by_date=True, rebalance=rebalance)


def read_scored(spark: SparkSession, path: str, keep_partitions: bool = False) -> DataFrame:
    """Read the scored table; ``keep_partitions`` keeps ``txn_date`` for partition pruning."""
    return read_written(spark, path, SCORED_SCHEMA, by_date=True, keep_partitions=keep_partitions)


def _load_ranges(table: DataFrame, columns: list[str], keep_newest: bool) -> list[tuple[str, str, str | None]]:
    """The loads of a table as ranges of ids: one for each stream, whose loads are numbered, and one with its content for each other load."""
    stream = F.regexp_replace(LOAD_ID, r"(?<=-)\d{12}$", "")
    found = table.groupBy(stream.alias("stream")).agg(F.max(LOAD_ID).alias("newest"), F.min(LOAD_ID).alias("oldest"), content_digest(columns).alias("content"))
    ranges = []
    for r in found.collect():
        if r.stream == r.newest:
            ranges.append((r.newest, r.newest, r.content))
        elif not keep_newest:
            ranges.append((f"{r.stream}{0:012d}", r.newest, None))
        elif r.oldest < r.newest:
            ranges.append((f"{r.stream}{0:012d}", f"{r.stream}{int(r.newest[-12:]) - 1:012d}", None))
    return ranges


def _publish(df: DataFrame, path: str, ranges: list[tuple[str, str, str | None]], by_date: bool) -> None:
    """Write ``df`` as one load, then let it stand for the loads in ``ranges``: one small file switches all readers."""
    load_id = f"{FOLDED}{uuid.uuid4().hex}"
    write_load(df, path, load_id, by_date, rebalance=True)
    rows = [(load_id, *r) for r in ranges] or [(load_id, load_id[:-1], load_id[:-1], None)]
    df.sparkSession.createDataFrame(rows, FOLDS_SCHEMA).coalesce(1).write.mode("append").parquet(_folds_path(path))


def fold_loads(spark: SparkSession, path: str, schema: T.StructType, by_date: bool = False) -> None:
    """Store the many small loads of a table as one load of few large files; its rows stay the same.

    Readers see every row once at any time, and a run that stops midway
    changes nothing for them. Loads folded earlier aren't written again. The
    newest load of each stream stays as it is, since its batch may still be
    running or be replayed; replays of older ones add nothing. Don't run it
    during a bulk load. The replaced files stay on disk, unread.
    """
    table = read_written(spark, path, schema, by_date, keep_partitions=True).where(~F.col(LOAD_ID).startswith(FOLDED))
    ranges = _load_ranges(table, schema.fieldNames(), keep_newest=True)
    if ranges:
        _publish(table.where(_within({first: last for first, last, _ in ranges})).select(*schema.fieldNames()), path, ranges, by_date)


def replace_table(df: DataFrame, path: str, schema: T.StructType, by_date: bool = False) -> None:
    """Let ``df`` replace all rows of the table at ``path``, which it may read; no other job may write there meanwhile.

    The new rows are written beside the old ones and then published, so a run
    that stops midway changes nothing, and a batch replayed later adds nothing.
    The replaced files stay on disk, unread.
    """
    old = read_written(df.sparkSession, path, schema, by_date, keep_partitions=True)
    _publish(df.select(*schema.fieldNames()), path, _load_ranges(old, schema.fieldNames(), keep_newest=False), by_date)
