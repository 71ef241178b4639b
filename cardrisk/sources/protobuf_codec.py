"""Protobuf payloads of the message logs, decoded and encoded inside Spark tasks.

This image has no ``spark-protobuf`` jar, so ``from_protobuf`` is unavailable. The
codec instead runs in ``mapInArrow``: each task builds the message class once from
our own field table (no generated code, no ``protoc``) and converts whole Arrow
batches. Only the wire parsing happens in Python; typing the decimal text, checks
and everything after decoding are JVM expressions.

Decoding never raises on bad input. Every row gets ``_error``: null when the payload
decoded, ``'malformed'`` when the bytes are not well-formed wire format, and
``'missing_required'`` when a required field is absent (the empty payload included).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.schemas import DECIMAL, DECIMAL_COLUMNS, METRIC_FIELDS, RECORD_FIELDS

MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"

TRANSACTION = "Transaction"
METRIC = "Metric"

# (message name, fields as (name, kind), required field names)
MESSAGES: dict[str, tuple[list[tuple[str, str]], tuple[str, ...]]] = {
    TRANSACTION: ([(n, "string" if k == "decimal" else k) for n, k in RECORD_FIELDS], ("trans_id",)),
    METRIC: (METRIC_FIELDS, ("metric", "metric_value")),
}

_ARROW = {"long": pa.int64(), "string": pa.string(), "float": pa.float64()}
_SPARK = {"long": T.LongType(), "string": T.StringType(), "float": T.DoubleType()}

# A plain or exponent decimal number, the only decimal text that is typed.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _class_builder(name: str, text: str = "STRING", columns: Sequence[str] | None = None):
    """A function that builds the proto2 class of ``name`` from the field table.

    With ``columns``, the class has only those fields and the required ones; protobuf
    skips the others but still checks their wire format.
    The builder and the codec closures below refer to no module-level function, so
    Spark ships them to Python workers by value: executors need only ``protobuf``.
    """
    fields, required = MESSAGES[name]

    def build():
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        fdp = descriptor_pb2.FieldDescriptorProto
        proto_types = {"long": fdp.TYPE_INT64, "string": getattr(fdp, f"TYPE_{text}"), "float": fdp.TYPE_FLOAT}
        file = descriptor_pb2.FileDescriptorProto(name=f"cardrisk_{name.lower()}.proto",
                                                  package="cardrisk", syntax="proto2")
        msg = file.message_type.add(name=name)
        for number, (fname, kind) in enumerate(fields, start=1):
            if columns is not None and fname not in columns and fname not in required:
                continue
            msg.field.add(name=fname, number=number, type=proto_types[kind],
                          label=fdp.LABEL_REQUIRED if fname in required else fdp.LABEL_OPTIONAL)
        pool = descriptor_pool.DescriptorPool()
        pool.Add(file)
        return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"cardrisk.{name}"))

    return build


@functools.lru_cache(maxsize=None)
def message_class(name: str):
    """The proto2 message class for ``name`` (built once per process)."""
    return _class_builder(name)()


def wire_schema(name: str) -> list[tuple[str, str]]:
    return MESSAGES[name][0]


def _decode_batches(name: str, passthrough: Sequence[str], payload_col: str, fields: Sequence[tuple[str, str]]):
    build = _class_builder(name, "BYTES", [f for f, _ in fields])  # text that is not UTF-8 must not fail the row
    arrow_types = [_ARROW[kind] for _, kind in fields]
    names = [f for f, _ in fields]
    # Field numbers run 1..n in the order of the field table; this maps them to output columns.
    position = {number: names.index(f) for number, (f, _) in enumerate(wire_schema(name), start=1) if f in names}
    malformed, missing = MALFORMED, MISSING_REQUIRED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow
        from google.protobuf.message import DecodeError

        # One message object per task: parsing clears it first.
        m = build()()
        parse, initialized, present = m.ParseFromString, m.IsInitialized, m.ListFields
        for batch in batches:
            payloads = batch.column(payload_col).to_pylist()
            n = len(payloads)
            cols: list[list] = [[None] * n for _ in fields]
            errors: list[str | None] = [None] * n
            for row, data in enumerate(payloads):
                try:
                    parse(data or b"")
                except DecodeError:
                    errors[row] = malformed
                    continue
                if not initialized():
                    errors[row] = missing
                    continue
                for fd, value in present():
                    column = position.get(fd.number)  # none for a required field that is not asked for
                    if column is not None:
                        cols[column][row] = value.decode("utf-8", "replace") if type(value) is bytes else value
            arrays = [batch.column(c) for c in passthrough]
            arrays += [pyarrow.array(values, type=t) for values, t in zip(cols, arrow_types)]
            arrays.append(pyarrow.array(errors, type=pyarrow.string()))
            yield pyarrow.RecordBatch.from_arrays(arrays, names=[*passthrough, *names, "_error"])

    return run


def decode_raw(messages: DataFrame, name: str, passthrough: Sequence[str] = ("message_id", "publish_time"),
               payload_col: str = "payload", columns: Sequence[str] | None = None) -> DataFrame:
    """Decode ``payload`` into one column per wire field (decimals stay text) plus ``_error``.

    ``columns`` names the fields to decode, all without it.
    """
    fields = [(f, k) for f, k in wire_schema(name) if columns is None or f in columns]
    keep = [messages.schema[c] for c in passthrough]
    out = T.StructType(keep + [T.StructField(f, _SPARK[k]) for f, k in fields]
                       + [T.StructField("_error", T.StringType())])
    return messages.select(*passthrough, payload_col).mapInArrow(
        _decode_batches(name, tuple(passthrough), payload_col, fields), out)


def type_decimal_text(c: F.Column) -> F.Column:
    """Decimal text to decimal(18,4); text that is no plain or exponent number, or does not fit, is null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DECIMAL))


def decode_transactions(messages: DataFrame, passthrough: Sequence[str] = ("message_id", "publish_time"),
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Transaction payloads to the 36 typed record columns plus ``_error``; absent fields are null.

    ``columns`` names the record columns to decode, all without it.
    """
    raw = decode_raw(messages, TRANSACTION, passthrough, columns=columns)
    return raw.select(
        *passthrough,
        *[type_decimal_text(F.col(n)).alias(n) if k == "decimal" else F.col(n) for n, k in RECORD_FIELDS
          if columns is None or n in columns],
        "_error",
    )


def wire_defaults(records: DataFrame) -> DataFrame:
    """Absent integers as 0 and absent text as ``''``, as proto2 getters report them; decimals keep null."""
    return records.withColumns({
        n: F.coalesce(F.col(n), F.lit(0).cast("bigint") if k == "long" else F.lit(""))
        for n, k in RECORD_FIELDS if k != "decimal"
    })


def decode_metrics(messages: DataFrame, passthrough: Sequence[str] = ("message_id", "publish_time")) -> DataFrame:
    """Metric payloads to the eight metric columns plus ``_error``; the value is the float widened to double."""
    return decode_raw(messages, METRIC, passthrough)


def plain_decimal_text(c: F.Column) -> F.Column:
    """A decimal as plain text without trailing fractional zeros or point: 1200.5000 -> '1200.5', 700.0000 -> '700'."""
    s = c.cast("string")
    return F.when(F.instr(s, ".") > 0, F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def _encode_batches(name: str, passthrough: Sequence[str]):
    names = [f for f, _ in wire_schema(name)]
    build = _class_builder(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow
        from pyarrow import compute

        cls = build()
        for batch in batches:
            # A message is its fields one after the other, so each distinct value of a column is encoded once.
            parts = []
            for f in names:
                column = batch.column(f).dictionary_encode()
                encoded = [cls(**{f: value}).SerializePartialToString() for value in column.dictionary.to_pylist()]
                parts.append(pyarrow.array(encoded, type=pyarrow.binary()).take(column.indices))
            payloads = compute.binary_join_element_wise(*parts, b"", null_handling="replace", null_replacement=b"")
            arrays = [batch.column(c) for c in passthrough] + [payloads]
            yield pyarrow.RecordBatch.from_arrays(arrays, names=[*passthrough, "payload"])

    return run


def encode(df: DataFrame, name: str, passthrough: Sequence[str] = ()) -> DataFrame:
    """Encode rows holding the wire columns of message ``name`` into ``payload``.

    Null columns become absent fields, empty text a present empty string; fields are
    written once each in ascending number. ``passthrough`` columns are kept beside it.
    """
    fields = wire_schema(name)
    kept = [f"_pt{i}" for i in range(len(passthrough))]
    wire = df.select(*[F.col(c).alias(k) for c, k in zip(passthrough, kept)],
                     *[F.col(f).cast(_SPARK[t]).alias(f) for f, t in fields])
    out = T.StructType([T.StructField(k, df.schema[c].dataType) for c, k in zip(passthrough, kept)]
                       + [T.StructField("payload", T.BinaryType())])
    encoded = wire.mapInArrow(_encode_batches(name, tuple(kept)), out)
    return encoded.select(*[F.col(k).alias(c) for c, k in zip(passthrough, kept)], "payload")


def encode_transactions(records: DataFrame, passthrough: Sequence[str] = ("trans_id", "card_id")) -> DataFrame:
    """Record rows to Transaction payloads; decimals are sent as plain decimal text."""
    wire = records.withColumns({n: plain_decimal_text(F.col(n)) for n in DECIMAL_COLUMNS})
    return encode(wire, TRANSACTION, passthrough)


def encode_metrics(metrics: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Metric rows to Metric payloads; the value is rounded to the nearest 32-bit float."""
    return encode(metrics, METRIC, passthrough)
