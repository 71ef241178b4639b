"""Column layouts shared by every job.

The transaction record is the flat, 36-column row that flattening produces and
that the transaction message carries field by field. The result table appends
twelve columns to it. Field numbers of the protobuf messages follow the column
order given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 4)

# Transaction record: (column, kind) in protobuf field-number order (1 to 36).
# kind is "long" (int64), "string" or "decimal" (decimal text on the wire).
RECORD_FIELDS: list[tuple[str, str]] = [
    ("trans_id", "long"), ("account_id", "long"), ("date", "long"),
    ("type", "string"), ("operation", "string"),
    ("amount", "decimal"), ("balance", "decimal"),
    ("k_symbol", "string"), ("bank", "string"),
    ("account", "long"), ("district_id", "long"),
    ("acct_freq", "string"), ("a2", "string"), ("a3", "string"),
    ("a4", "long"), ("a5", "long"), ("a6", "long"), ("a7", "long"), ("a8", "long"), ("a9", "long"),
    ("a10", "decimal"), ("a11", "long"), ("a12", "decimal"), ("a13", "decimal"),
    ("a14", "long"), ("a15", "long"), ("a16", "long"),
    ("disp_type", "string"), ("card_id", "long"), ("card_type", "string"), ("card_issued", "string"),
    ("loan_date", "long"), ("loan_amount", "long"), ("loan_duration", "long"),
    ("loan_payments", "decimal"), ("loan_status", "string"),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
DECIMAL_COLUMNS: list[str] = [name for name, kind in RECORD_FIELDS if kind == "decimal"]
LONG_COLUMNS: list[str] = [name for name, kind in RECORD_FIELDS if kind == "long"]
STRING_COLUMNS: list[str] = [name for name, kind in RECORD_FIELDS if kind == "string"]

_KIND_TYPES = {"long": T.LongType(), "string": T.StringType(), "decimal": DECIMAL}

RECORD_SCHEMA = T.StructType([T.StructField(n, _KIND_TYPES[k], n != "trans_id") for n, k in RECORD_FIELDS])

# The seven model inputs, in the order the model weights use.
FEATURE_COLUMNS: list[str] = [
    "f_date_day_of_week", "f_date_week_number", "f_type", "f_amount",
    "f_amount_to_daily_spend", "f_a4", "f_card_age",
]

# Result table: the record with decimals as double and `account` as text, then twelve more columns.
_RESULT_TAIL = [
    ("blacklist_is_fraud", T.BooleanType()), ("blacklist_reason", T.StringType()),
    ("experiment_group_hash", T.DoubleType()),
    ("f_date_day_of_week", T.LongType()), ("f_date_week_number", T.LongType()),
    ("f_type", T.DoubleType()), ("f_amount", T.DoubleType()), ("f_amount_to_daily_spend", T.DoubleType()),
    ("f_a4", T.DoubleType()), ("f_card_age", T.DoubleType()),
    ("is_fraud_prediction", T.DoubleType()), ("is_fraud", T.BooleanType()),
]


def _result_record_type(name: str, kind: str) -> T.DataType:
    if name == "account":
        return T.StringType()
    if kind == "decimal":
        return T.DoubleType()
    return _KIND_TYPES[kind]


RESULT_SCHEMA = T.StructType(
    [T.StructField(n, _result_record_type(n, k)) for n, k in RECORD_FIELDS]
    + [T.StructField(n, t) for n, t in _RESULT_TAIL]
)
RESULT_COLUMNS: list[str] = RESULT_SCHEMA.fieldNames()

# Scored rows keep the message key and publish time in front of the 48 result columns.
SCORED_SCHEMA = T.StructType(
    [T.StructField("message_id", T.StringType()), T.StructField("publish_time", T.TimestampType())]
    + list(RESULT_SCHEMA.fields)
)

# Evaluation metric message: (field, kind) in field-number order (1 to 8).
METRIC_FIELDS: list[tuple[str, str]] = [
    ("metric", "string"), ("metric_value", "float"), ("test_id", "string"), ("test_time", "long"),
    ("mode", "string"), ("version", "string"), ("model_name", "string"), ("model_uri", "string"),
]
METRIC_REQUIRED = ("metric", "metric_value")

# A message log: one row per delivery.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# The logged metrics table.
METRIC_TABLE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("test_id", T.StringType()),
    T.StructField("test_time", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_uri", T.StringType()),
])

FRAUD_REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("trans_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("channel", T.StringType()),
])

MODEL_RELEASE_SCHEMA = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("uri", T.StringType()),
])
