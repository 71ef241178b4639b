"""Delimited text: the transactions CSV export and the metric report TSV.

Transactions CSV: headered, comma-separated, double quotes when needed (quotes inside
doubled), null written as the bare token ``NULL`` and empty text as ``""``. On read,
every field is text first; the exact token ``NULL`` becomes null in every column but
``trans_id``, empty fields stay ``''`` in text columns and are null in numeric ones.

Metric reports: headered, tab-separated, all text and never null. A row is typed or
rejected with a reason (see :func:`type_metric_reports`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.schemas import DECIMAL, RECORD_COLUMNS, RECORD_FIELDS

NULL_TOKEN = "NULL"
# Read with a null marker no field holds, so only the explicit token rules decide nulls.
_UNUSED_NULL = "\u0000cardrisk-no-null\u0000"

_TXN_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": NULL_TOKEN, "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}
# Quoted text may hold line breaks, so a file is read by one task, whatever its size.
ROWS_PER_FILE = 250_000
_TXN_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": _UNUSED_NULL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
    "mode": "FAILFAST", "encoding": "UTF-8",
}


def write_transactions_csv(records: DataFrame, path: str) -> None:
    """Write records as the headered transactions CSV, in files of at most ``ROWS_PER_FILE`` rows."""
    (records.select(*RECORD_COLUMNS).write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE)
     .options(**_TXN_WRITE_OPTIONS).csv(path))


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV with every field as text; the header decides column positions."""
    header = spark.read.options(**_TXN_READ_OPTIONS).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return spark.read.options(**_TXN_READ_OPTIONS).schema(schema).csv(path)


def cast_strings(text_rows: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Type the 36 record columns from text; extra columns are dropped."""
    def typed(name: str, kind: str) -> Column:
        c = F.col(name)
        if name != "trans_id":
            c = F.when(c != F.lit(null_token), c)
        if kind == "string":
            return c
        target = T.LongType() if kind == "long" else DECIMAL
        if name == "trans_id":
            return c.cast(target)
        return F.when(c != F.lit(""), c.cast(target))

    return text_rows.select(*[typed(n, k).alias(n) for n, k in RECORD_FIELDS])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the transactions CSV back into typed record columns."""
    return cast_strings(read_csv_as_text(spark, path, RECORD_COLUMNS))


# metric_value: a plain or exponent decimal number, or NaN in any case, after trimming.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"(?i)^nan\z"
_SECONDS = r"^[0-9]+(\.0)?\z"

METRIC_REPORT_COLUMNS = ["metric", "metric_value", "test_id", "test_time", "mode", "version",
                         "model_name", "model_uri"]


def read_metric_reports_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered tab-separated metric report file, every field as text.

    The reader turns an empty unquoted field into null whatever ``nullValue`` says, so
    nulls become ``''`` again: report fields are text and never null.
    """
    opts = {"header": "true", "sep": "\t", "nullValue": _UNUSED_NULL, "emptyValue": "", "quote": "\u0000",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    schema = T.StructType([T.StructField(c, T.StringType()) for c in METRIC_REPORT_COLUMNS])
    raw = spark.read.options(**opts).schema(schema).csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in METRIC_REPORT_COLUMNS])


def type_metric_reports(reports: DataFrame) -> DataFrame:
    """Type report rows; adds ``_reject`` (null for rows that parse) with the first failed rule."""
    value = F.regexp_replace(F.col("metric_value"), r"^\s+|\s+$", "")
    time = F.col("test_time")
    typed_value = F.when(value.rlike(_NAN), F.lit(float("nan"))).when(value.rlike(_NUMBER), value.try_cast("double"))
    typed_time = F.when(time.rlike(_SECONDS), F.regexp_replace(time, r"\.0$", "").try_cast("bigint"))
    reject = (F.when(F.col("metric").isNull() | (F.col("metric") == ""), F.lit("empty_metric"))
              .when(typed_value.isNull(), F.lit("bad_metric_value"))
              .when((time != "") & typed_time.isNull(), F.lit("bad_test_time")))
    return reports.select(
        "metric", typed_value.alias("metric_value"), "test_id",
        F.when(time != "", typed_time).alias("test_time"),
        "mode", "version", "model_name", "model_uri", reject.alias("_reject"))
