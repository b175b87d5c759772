"""Decoding change-data-capture messages into typed after-images.

Every record of the change topic ends in exactly one of two places: it is
accepted (its after-image can be scored) or it is refused with the first
matching reason, in this order:

``tombstone``        the value is null (the marker that follows a delete)
``malformed``        not one JSON value, an after field of the wrong type (a quoted
                     number other than "NaN", a number for a text), or an ``op``
                     other than c, r, u, d
``delete``           ``op`` is d
``no_after_image``   no ``payload`` object, or ``payload.after`` null or absent
``missing_id``       ``after.trans_num`` null or absent
``invalid_feature``  a model feature null, absent or NaN

Accepted records have ``op`` c, r, u or absent; unknown fields are ignored and
text is kept exactly as sent.

The JSON is parsed once per record against a declared envelope schema that
names only ``payload.op`` and ``payload.after``, so the rest of the envelope is
never materialised. Text fields are read as variants, which keep the JSON type
that was sent. The value is parsed as the first item of a list that ends with a
marker made from the value itself, so anything behind it (text, a second
document) is noticed, even where a value imitates the list. A plain ``where`` after the parse would be pushed below the
projection by Catalyst and parse every value a second time; the routing helpers
below use :func:`cardsentry.operators.routing.keep_rows` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.columns import DOUBLE_FEATURES, days_to_date, full_name, micros_to_timestamp
from cardsentry.operators.routing import keep_rows
from cardsentry.schemas import FEATURES, UNSCORED_COLUMNS, WIRE_SCHEMA

CORRUPT = "_corrupt_record"
ENVELOPE = "_envelope"
REASON = "reason"

TEXT_FIELDS: tuple[str, ...] = tuple(f.name for f in WIRE_SCHEMA.fields if f.dataType == T.StringType())
_AFTER_SCHEMA = T.StructType([T.StructField(f.name, T.VariantType() if f.name in TEXT_FIELDS else f.dataType) for f in WIRE_SCHEMA.fields])
_MESSAGE_SCHEMA = T.StructType().add("payload", T.StructType().add("op", T.StringType()).add("after", _AFTER_SCHEMA)).add("end", T.LongType())
ENVELOPE_SCHEMA = T.StructType().add("messages", T.ArrayType(_MESSAGE_SCHEMA)).add(CORRUPT, T.StringType())

# Refusal reasons in the order they are tested, then the outcome of an accepted record.
REASONS: tuple[str, ...] = ("tombstone", "malformed", "delete", "no_after_image", "missing_id", "invalid_feature")
SCORED_OUTCOME = "scored"
KNOWN_OPS: tuple[str, ...] = ("c", "r", "u", "d")

RECORD_POSITION: tuple[str, ...] = ("kafka_partition", "kafka_offset")
WIRE_COLUMNS: tuple[str, ...] = tuple(WIRE_SCHEMA.fieldNames())


def _enclosed(value: Column) -> Column:
    """The value as first item of ``messages``, with the end marker behind it."""
    return F.concat(F.lit('{"messages": '), _listed(value), F.lit("}"))


def _listed(value: Column) -> Column:
    return F.concat(F.lit("["), value, F.lit(', {"end": '), _end(value).cast("string"), F.lit("}]"))


def _end(value: Column) -> Column:
    """The marker behind a value; nobody can write it into the value, since it would change."""
    return F.xxhash64(value)


def _stands_alone(value: Column) -> Column:
    """Whether a value is one JSON value, even if it closes the list around it and opens another."""
    parsed = F.try_parse_json(_listed(value))
    ended = F.try_variant_get(parsed, "$[1].end", "long") == _end(value)
    return F.coalesce(ended, F.lit(False)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()


def parse_envelope(value: Column | str = "value") -> Column:
    """Parse a change message permissively; an unparsable message keeps its text in ``_corrupt_record``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(_enclosed(v), ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def _payload() -> Column:
    return F.get(f"{ENVELOPE}.messages", F.lit(0))["payload"]


def _after(name: str) -> Column:
    field = _payload()["after"][name]
    return field.cast("string") if name in TEXT_FIELDS else field


def _op() -> Column:
    return _payload()["op"]


def _without_payload(value: Column) -> Column:
    """Whether a value that doesn't fit the envelope is still one JSON value, only without a payload object."""
    payload = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_listed(value)), "$[0].payload", "variant"))
    return _stands_alone(value) & ~F.coalesce(payload.startswith("OBJECT"), F.lit(False))


def refusal_reason(value: str = "value") -> Column:
    """First refusal reason of a parsed record, or NULL when the record is accepted.

    Expects the parsed envelope in column ``_envelope`` next to the raw ``value``.
    Spark's JSON reader also turns the quoted strings "Infinity" and "+INF" into
    doubles; those are quoted numbers too, so an infinite after field counts as malformed.
    """
    env = F.col(ENVELOPE)
    infinite = nan = F.lit(False)
    for name in DOUBLE_FEATURES:
        infinite = infinite | F.coalesce(_after(name).isin(float("inf"), float("-inf")), F.lit(False))
        nan = nan | F.isnan(_after(name))
    # Spark also reads a bare NaN, which isn't JSON; the few records with a NaN are looked at again.
    bare_nan = F.when(nan, F.try_parse_json(F.col(value)).isNull()).otherwise(F.lit(False))
    not_text = F.lit(False)
    for name in TEXT_FIELDS:
        not_text = not_text | F.coalesce(~F.schema_of_variant(_payload()["after"][name]).isin("STRING", "VOID"), F.lit(False))
    # A value that names the list, perhaps with escaped letters, could have replaced it.
    imitates = F.when(F.col(value).rlike(r'"messages"|\\u00[67]'), ~_stands_alone(F.col(value))).otherwise(F.lit(False))
    messages = F.col(f"{ENVELOPE}.messages")
    malformed = (
        env.isNull()
        | F.col(f"{ENVELOPE}.{CORRUPT}").isNotNull()
        | ~F.coalesce((F.size(messages) == 2) & (F.get(messages, F.lit(1))["end"] == _end(F.col(value))), F.lit(False))
        | imitates
        | infinite
        | not_text
        | bare_nan
        | (_op().isNotNull() & ~_op().isin(*KNOWN_OPS))
    )
    bad_feature = None
    for name in FEATURES:
        c = _after(name)
        p = c.isNull() | F.isnan(c) if name in DOUBLE_FEATURES else c.isNull()
        bad_feature = p if bad_feature is None else bad_feature | p
    return (
        F.when(F.col(value).isNull(), F.lit("tombstone"))
        .when(malformed, F.when(_without_payload(F.col(value)), F.lit("no_after_image")).otherwise(F.lit("malformed")))
        .when(_op() == "d", F.lit("delete"))
        .when(_payload().isNull() | _payload()["after"].isNull(), F.lit("no_after_image"))
        .when(_after("trans_num").isNull(), F.lit("missing_id"))
        .when(bad_feature, F.lit("invalid_feature"))
    )


def classify(changes: DataFrame) -> DataFrame:
    """Attach the parsed envelope and the refusal reason (NULL = accepted) to every record."""
    parsed = changes.select(*changes.columns, parse_envelope("value").alias(ENVELOPE))
    return parsed.select(*changes.columns, F.col(ENVELOPE), refusal_reason("value").alias(REASON))


def _route(classified: DataFrame, keep: Column, fields: list[Column]) -> DataFrame:
    """Rows where ``keep`` holds, projected to ``fields``, without parsing the JSON again."""
    return keep_rows(classified, keep, fields)


def accepted_fields() -> list[Column]:
    """Position, change type and the 21 after fields in wire form."""
    return [F.col(c) for c in RECORD_POSITION] + [_op().alias("op")] + [
        _after(c).alias(c) for c in WIRE_COLUMNS
    ]


def accepted_changes(classified: DataFrame) -> DataFrame:
    """Accepted records of a :func:`classify` result: position, op and the after-image in wire form."""
    return _route(classified, F.col(REASON).isNull(), accepted_fields())


def rejected_changes(classified: DataFrame) -> DataFrame:
    """Refused records of a :func:`classify` result: position, the value unchanged and the reason."""
    fields = [F.col(c) for c in RECORD_POSITION] + [F.col("value"), F.col(REASON)]
    return _route(classified, F.col(REASON).isNotNull(), fields)


def decode_changes(changes: DataFrame) -> DataFrame:
    """Accepted change records as typed after-images in wire form, with topic position and ``op``."""
    return accepted_changes(classify(changes))


def reject_changes(changes: DataFrame) -> DataFrame:
    """Every refused change record with its reason."""
    return rejected_changes(classify(changes))


def outcome_counts(changes: DataFrame) -> DataFrame:
    """Number of records per outcome: ``scored`` or a refusal reason. One parse, one aggregation."""
    classified = classify(changes)
    return (
        classified.groupBy(F.coalesce(F.col(REASON), F.lit(SCORED_OUTCOME)).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def normalise(wire: DataFrame) -> DataFrame:
    """After-images in wire form -> scored-table rows without a verdict.

    Event time becomes a zone-free timestamp in whole seconds (cut toward zero),
    the birth date a DATE, and first/last become ``full_name``.
    """
    out = []
    for c in UNSCORED_COLUMNS:
        if c == "trans_date_trans_time":
            out.append(micros_to_timestamp(c).alias(c))
        elif c == "dob":
            out.append(days_to_date(c).alias(c))
        elif c == "full_name":
            out.append(full_name("first", "last").alias(c))
        else:
            out.append(F.col(c))
    return wire.select(*out)


def normalised_fields() -> list[Column]:
    """The scored-table columns (no verdict) computed straight from a parsed envelope."""
    out = []
    for c in UNSCORED_COLUMNS:
        if c == "trans_date_trans_time":
            out.append(micros_to_timestamp(_after(c)).alias(c))
        elif c == "dob":
            out.append(days_to_date(_after(c)).alias(c))
        elif c == "full_name":
            out.append(full_name(_after("first"), _after("last")).alias(c))
        else:
            out.append(_after(c).alias(c))
    return out


def normalised_changes(classified: DataFrame) -> DataFrame:
    """Accepted records of a :func:`classify` result, already in scored-table layout (no verdict)."""
    return _route(classified, F.col(REASON).isNull(), normalised_fields())


# The refusal rules restated in DuckDB SQL over ``change_events``: relation
# ``classified`` holds every record with its reason (NULL = accepted), the
# parsed after-image ``a`` and the change type ``op``.
_LONG_FIELDS = ("trans_date_trans_time", "cc_num", "dob", "unix_time")
_DOUBLE_FIELDS = ("amt", "lat", "long", "merch_lat", "merch_long")


def _wrong_type_sql() -> str:
    checks = [f"coalesce(json_type(a, '$.{f}') NOT IN ('VARCHAR', 'NULL'), false)" for f in TEXT_FIELDS]
    checks += [f"coalesce(json_type(a, '$.{f}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)" for f in _LONG_FIELDS]
    checks.append("coalesce(json_type(a, '$.city_pop') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)")
    checks.append("coalesce(json_type(a, '$.city_pop') IN ('BIGINT', 'UBIGINT') "
                  "AND TRY_CAST(a->>'$.city_pop' AS INTEGER) IS NULL, false)")
    checks += [
        f"coalesce(json_type(a, '$.{f}') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') "
        f"AND NOT (json_type(a, '$.{f}') = 'VARCHAR' AND a->>'$.{f}' = 'NaN'), false)"
        for f in _DOUBLE_FIELDS
    ]
    return "\n      OR ".join(checks)


def _wire_value_sql(f: str) -> str:
    if f in TEXT_FIELDS:
        return f"a->>'$.{f}'"
    if f in _DOUBLE_FIELDS:
        return f"CASE WHEN json_type(a, '$.{f}') = 'VARCHAR' THEN 'NaN'::DOUBLE ELSE CAST(a->>'$.{f}' AS DOUBLE) END"
    if f == "city_pop":
        return f"CAST(a->>'$.{f}' AS INTEGER)"
    return f"CAST(a->>'$.{f}' AS BIGINT)"


_BAD_FEATURE_SQL = " OR ".join(
    [f"w.{f} IS NULL OR isnan(w.{f})" for f in _DOUBLE_FIELDS] + ["w.city_pop IS NULL", "w.unix_time IS NULL"]
)

_CLASSIFIED_CTES = f"""
parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j
  FROM change_events
),
env AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.payload') AS pt, json_type(j, '$.payload.after') AS at_,
         json_extract(j, '$.payload.after') AS a, j->>'$.payload.op' AS op
  FROM parsed
),
wire AS (
  SELECT *, {", ".join(f"{_wire_value_sql(f)} AS {f}" for f in WIRE_SCHEMA.fieldNames())}
  FROM env
),
classified AS (
  SELECT w.*, CASE
    WHEN w.value IS NULL THEN 'tombstone'
    WHEN w.j IS NULL
      OR coalesce(w.at_ NOT IN ('OBJECT', 'NULL'), false)
      OR coalesce(w.at_ = 'OBJECT' AND ({_wrong_type_sql()}), false)
      OR coalesce(w.op NOT IN ('c', 'r', 'u', 'd'), false) THEN 'malformed'
    WHEN w.op = 'd' THEN 'delete'
    WHEN w.pt IS NULL OR w.pt <> 'OBJECT' OR w.at_ IS NULL OR w.at_ = 'NULL' THEN 'no_after_image'
    WHEN w.trans_num IS NULL THEN 'missing_id'
    WHEN {_BAD_FEATURE_SQL} THEN 'invalid_feature'
  END AS reason
  FROM wire w
)
"""
_CLASSIFIED_SQL = "WITH " + _CLASSIFIED_CTES

DECODE_CHANGE_EVENTS_SQL = _CLASSIFIED_SQL + f"""
SELECT kafka_partition, kafka_offset, op, {", ".join(WIRE_SCHEMA.fieldNames())}
FROM classified WHERE reason IS NULL
"""

REJECT_CHANGE_EVENTS_SQL = _CLASSIFIED_SQL + """
SELECT kafka_partition, kafka_offset, value, reason FROM classified WHERE reason IS NOT NULL
"""

INGEST_OUTCOME_COUNTS_SQL = _CLASSIFIED_SQL + """
SELECT coalesce(reason, 'scored') AS outcome, CAST(count(*) AS BIGINT) AS records FROM classified GROUP BY 1
"""

# Accepted records in scored-table layout (no verdict), as relation ``normalised``.
NORMALISED_CTES = _CLASSIFIED_CTES.rstrip() + """,
normalised AS (
  SELECT make_timestamp(trans_date_trans_time - trans_date_trans_time % 1000000) AS trans_date_trans_time,
         cc_num, merchant, category, amt, concat_ws(' ', first, last) AS full_name, gender, street, city, state,
         zip, lat, long, city_pop, job, DATE '1970-01-01' + CAST(dob AS INTEGER) AS dob, trans_num, unix_time,
         merch_lat, merch_long
  FROM classified WHERE reason IS NULL
)
"""

NORMALISE_AFTER_IMAGES_SQL = "WITH " + NORMALISED_CTES + """
SELECT * FROM normalised
"""
