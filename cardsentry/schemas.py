"""Column lists and schemas shared by every job.

One declared schema serves training, batch scoring and the stream, so the
model always sees the same types in the same order.
"""

from __future__ import annotations

from pyspark.sql import types as T


def table_schema(**columns: T.DataType) -> T.StructType:
    """Schema of a table from its columns' names and types."""
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


# Model features, in the fixed order of the feature vector.
FEATURES: tuple[str, ...] = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long")

LABEL = "is_fraud"
KEY = "trans_num"
EVENT_TIME = "trans_date_trans_time"

# The 21 columns of a raw transaction, in table order, with their table types.
TRANSACTION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("trans_date_trans_time", T.TimestampNTZType()),
    ("cc_num", T.LongType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DoubleType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("city_pop", T.IntegerType()),
    ("job", T.StringType()),
    ("dob", T.DateType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DoubleType()),
    ("merch_long", T.DoubleType()),
)
TRANSACTION_COLUMNS: tuple[str, ...] = tuple(n for n, _ in TRANSACTION_FIELDS)

# On the wire (change messages) the event time is epoch microseconds and the
# birth date is epoch days; every other field keeps its table type.
_WIRE_OVERRIDES = {"trans_date_trans_time": T.LongType(), "dob": T.LongType()}
WIRE_SCHEMA = T.StructType(
    [T.StructField(n, _WIRE_OVERRIDES.get(n, t), True) for n, t in TRANSACTION_FIELDS]
)

# The scored table: first and last are replaced by full_name, the verdict comes last.
SCORED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    TRANSACTION_FIELDS[:5]
    + (("full_name", T.StringType()),)
    + TRANSACTION_FIELDS[7:]
    + ((LABEL, T.IntegerType()),)
)
SCORED_COLUMNS: tuple[str, ...] = tuple(n for n, _ in SCORED_FIELDS)
SCORED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SCORED_FIELDS])
UNSCORED_COLUMNS: tuple[str, ...] = SCORED_COLUMNS[:-1]

# Labelled history: export row index, the 21 columns, the label.
LABELLED_SCHEMA = T.StructType(
    [T.StructField("_c0", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

# Columns kept for training: the key, the features and the label.
TRAINING_COLUMNS: tuple[str, ...] = (KEY, *FEATURES, LABEL)

# A change-topic record, as exported from the topic or read from Kafka.
CHANGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType(), True),
        T.StructField(LABEL, T.IntegerType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)
