"""Column expressions used across jobs.

All of them are built-in Spark expressions, so they run inside the JVM and
whole-stage code generation. Time arithmetic stays on TIMESTAMP_NTZ, with
integer microseconds or calendar fields: no value passes through a zoned type
or a 32-bit int, so results do not depend on the session time zone and do not
overflow in 2038.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.schemas import FEATURES

MICROS_PER_SECOND = 1_000_000

# Fraud alerts and confirmations sent per scored transaction.
FRAUD_ALERT_PREFIX = "🔻 Please cancel this transaction "
FRAUD_ALERT_SUFFIX = " because it is fraud."
VALID_ALERT_PREFIX = "🟢 Success: Transaction "
VALID_ALERT_SUFFIX = " is valid."

# Features that are doubles (can hold NaN); the others are integers.
DOUBLE_FEATURES: tuple[str, ...] = ("amt", "lat", "long", "merch_lat", "merch_long")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp (constant-folded)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds -> TIMESTAMP_NTZ in whole seconds, fraction cut toward zero."""
    m = _col(c).cast("long")
    return F.timestamp_add("MICROSECOND", m - m % F.lit(MICROS_PER_SECOND), epoch_ntz())


def days_to_date(c: Column | str) -> Column:
    """Epoch day count (possibly negative) -> DATE; null for a count that no date can hold."""
    return F.date_from_unix_date(_col(c).try_cast("int"))


def to_second(ts: Column | str) -> Column:
    """Cut a TIMESTAMP_NTZ to the whole second, toward the past.

    Built from the calendar fields of the zone-free value (``timestamp_diff``
    would first cast to a zoned timestamp in the session time zone).
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def hour_of(ts: Column | str) -> Column:
    """Clock hour of a TIMESTAMP_NTZ, still zone-free (``date_trunc`` would return a zoned type)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def ntz_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ constant such as ``'2026-02-01 00:00:00'``."""
    return F.lit(value).cast("timestamp_ntz")


def cutoff(as_of: str, hours: int = 24) -> Column:
    """``as_of`` minus ``hours``; folded to a constant so it reaches the Parquet scan as a pushed filter."""
    return F.timestamp_add("HOUR", F.lit(-hours), ntz_literal(as_of))


def full_name(first: Column | str = "first", last: Column | str = "last") -> Column:
    """First and last name joined by one space; nulls are skipped, two nulls give ''."""
    return F.concat_ws(" ", _col(first), _col(last))


def short_id(trans_num: Column | str = "trans_num") -> Column:
    """'#' plus the id up to its first hyphen, or the whole id when it has none."""
    return F.concat(F.lit("#"), F.substring_index(_col(trans_num), "-", 1))


def alert_message(is_fraud: Column | str = "is_fraud", trans_num: Column | str = "trans_num") -> Column:
    """Cancel request for a fraud verdict; confirmation for every other row, null verdicts included."""
    sid = short_id(trans_num)
    return (
        F.when(_col(is_fraud) == 1, F.concat(F.lit(FRAUD_ALERT_PREFIX), sid, F.lit(FRAUD_ALERT_SUFFIX)))
        .otherwise(F.concat(F.lit(VALID_ALERT_PREFIX), sid, F.lit(VALID_ALERT_SUFFIX)))
    )


def category_key(c: Column | str = "category") -> Column:
    """Grouping key of a merchant category: lower case, outer white space removed, inner white space as '_'.

    An empty key becomes NULL.
    """
    key = F.regexp_replace(F.regexp_replace(F.lower(_col(c)), r"^\s+|\s+$", ""), r"\s+", "_")
    return F.when(key != "", key)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 (no ANSI division error)."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def is_usable_number(name: str) -> Column:
    """True when a feature is present and, for doubles, not NaN."""
    c = F.col(name)
    if name in DOUBLE_FEATURES:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def features_usable(features: tuple[str, ...] = FEATURES) -> Column:
    """True when every model feature is present and not NaN."""
    out = None
    for f in features:
        p = is_usable_number(f)
        out = p if out is None else out & p
    return out
