"""Built-in column expressions for time, names, ids, alerts and percentages."""

from cardsentry.functions.columns import (
    alert_message,
    category_key,
    cutoff,
    days_to_date,
    features_usable,
    full_name,
    hour_of,
    is_usable_number,
    micros_to_timestamp,
    ntz_literal,
    percent,
    short_id,
    to_second,
)

__all__ = [
    "alert_message",
    "category_key",
    "cutoff",
    "days_to_date",
    "features_usable",
    "full_name",
    "hour_of",
    "is_usable_number",
    "micros_to_timestamp",
    "ntz_literal",
    "percent",
    "short_id",
    "to_second",
]
