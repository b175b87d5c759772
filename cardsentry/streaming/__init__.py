"""Structured Streaming jobs over the change topic: the scorer and live aggregates."""

from cardsentry.streaming.live import (
    fraud_per_hour_stream,
    read_first_copies,
    read_fraud_per_hour,
    start_first_copies,
    start_fraud_per_hour,
)
from cardsentry.streaming.scorer import (
    ScoringSinks,
    batch_writer,
    deliver_outbox,
    prepare_changes,
    run_until_drained,
    start_scoring,
    stream_key,
)

__all__ = [
    "ScoringSinks",
    "batch_writer",
    "deliver_outbox",
    "fraud_per_hour_stream",
    "prepare_changes",
    "read_first_copies",
    "read_fraud_per_hour",
    "run_until_drained",
    "start_first_copies",
    "start_fraud_per_hour",
    "start_scoring",
    "stream_key",
]
