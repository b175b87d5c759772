"""Readers and writers at the edges of every job."""

from cardsentry.sources.changes import kafka_records, read_change_stream, read_changes, read_kafka_changes
from cardsentry.sources.tables import (
    append_scored,
    ensure_scored_table,
    ensure_table,
    read_labelled,
    read_scored,
    read_table,
    read_written,
    fold_loads,
    replace_table,
    table_path,
    write_load,
)
from cardsentry.sources.workspace import job_dir, shared_dir

__all__ = [
    "append_scored",
    "ensure_scored_table",
    "ensure_table",
    "job_dir",
    "kafka_records",
    "read_change_stream",
    "read_changes",
    "read_kafka_changes",
    "read_labelled",
    "read_scored",
    "read_table",
    "read_written",
    "fold_loads",
    "replace_table",
    "shared_dir",
    "table_path",
    "write_load",
]
