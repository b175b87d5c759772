"""Repairing change messages that were refused only for their form.

Two faults are mended, alone or together:

* a JSON object without a ``payload`` field but with an ``after`` object is
  taken as the payload itself (a connector set to leave its envelope out);
* a quoted number in a numeric field loses its quotes, if it is written as a
  JSON number of the field's type.

The repaired text goes through the same decoder as any other message, so what
it accepts is exactly what the scorer would have accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import DOUBLE_FEATURES
from cardsentry.operators.cdc import TEXT_FIELDS, WIRE_COLUMNS

_WHOLE = r"-?(?:0|[1-9][0-9]*)"
_NUMBER = _WHOLE + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_WHOLE_FIELDS = [c for c in WIRE_COLUMNS if c not in TEXT_FIELDS and c not in DOUBLE_FEATURES]


def _unquoted(value: Column, fields: list[str] | tuple[str, ...], number: str) -> Column:
    """Field names stand in quotes and before a colon only as names, so no text inside the message is touched."""
    return F.regexp_replace(value, rf'("(?:{"|".join(fields)})"[ \t\r\n]*:[ \t\r\n]*)"({number})"', "$1$2")


def repaired_value(value: str = "value") -> Column:
    """The message with both faults mended; one without them stays as it is."""
    message = F.try_parse_json(F.col(value))
    after = F.schema_of_variant(F.try_variant_get(message, "$.after", "variant"))
    bare = F.try_variant_get(message, "$.payload", "variant").isNull() & after.startswith("OBJECT")
    whole = F.when(bare, F.concat(F.lit('{"payload": '), F.col(value), F.lit("}"))).otherwise(F.col(value))
    return _unquoted(_unquoted(whole, _WHOLE_FIELDS, _WHOLE), DOUBLE_FEATURES, _NUMBER)


def repaired_changes(rejects: DataFrame) -> DataFrame:
    """The refused records that a repair alters, with the repaired text as their value; a null value has nothing to repair."""
    changed = rejects.select("kafka_partition", "kafka_offset", F.col("value").alias("sent"), repaired_value().alias("value"))
    return changed.where("value <> sent").drop("sent")
