"""Protobuf codec: hand-written payloads, a brute-force reader over the logs, and round trips."""

from __future__ import annotations

import decimal
import math
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardrisk.plans.records import records
from cardrisk.plans.scoring import decodable, decoded_messages
from cardrisk.schemas import RECORD_COLUMNS, RECORD_FIELDS
from cardrisk.sources import protobuf_codec
from cardrisk.sources.protobuf_codec import (MALFORMED, MISSING_REQUIRED, decode_metrics, decode_transactions,
                                             encode_metrics, encode_transactions, wire_defaults)
from cardrisk.sources.tables import read_table
from wire import Malformed, as_float32, as_int64, read_fields

ENV = "message_id string, publish_time timestamp, payload binary"


def envelope(spark, payloads):
    import datetime as dt

    t = dt.datetime(2025, 3, 3)
    return spark.createDataFrame([(str(i), t, p) for i, p in enumerate(payloads)], ENV)


def test_hand_written_transaction_payloads(spark):
    payloads = [bytes.fromhex("0801"), bytes.fromhex("0802220141"), b"", bytes.fromhex("ff"),
                bytes.fromhex("0803b80205"), bytes.fromhex("08ffffffffffffffffff01"),
                bytes.fromhex("0804320331322e"), bytes.fromhex("08053204312e3235")]
    got = {r.message_id: r for r in decode_transactions(envelope(spark, payloads)).collect()}
    assert got["0"].trans_id == 1 and got["0"]._error is None and got["0"].type is None
    assert got["1"].trans_id == 2 and got["1"].type == "A"
    assert got["2"]._error == MISSING_REQUIRED
    assert got["3"]._error == MALFORMED
    assert got["4"].trans_id == 3 and got["4"]._error is None  # unknown field 39 is ignored
    assert got["5"].trans_id == -1
    assert got["6"].amount == decimal.Decimal("12.0000")  # '12.' is a plain decimal
    assert got["7"].amount == decimal.Decimal("1.2500")


def test_bad_decimal_text_is_null_and_last_value_wins(spark):
    # field 6 (amount) sent twice, then field 7 (balance) with text that is no number
    payload = bytes.fromhex("0807") + b"\x32\x011" + b"\x32\x012" + b"\x3a\x03n/a"
    r = decode_transactions(envelope(spark, [payload])).first()
    assert r.amount == decimal.Decimal("2.0000") and r.balance is None


def brute_decode(payload: bytes):
    try:
        fields = read_fields(payload)
    except Malformed:
        return MALFORMED, None
    if 1 not in fields:
        return MISSING_REQUIRED, None
    row = {}
    for number, (name, kind) in enumerate(RECORD_FIELDS, start=1):
        f = fields.get(number)
        if f is None:
            row[name] = None
        elif kind == "long":
            row[name] = as_int64(f[2]) if f[1] == 0 else None
        else:
            text = f[2].decode("utf-8") if f[1] == 2 else None
            if kind == "decimal" and text is not None:
                try:
                    v = decimal.Decimal(text)
                    row[name] = v.quantize(decimal.Decimal("0.0001")) if v.is_finite() and abs(v) < 10**14 else None
                except decimal.InvalidOperation:
                    row[name] = None
            else:
                row[name] = text
    return None, row


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_decoder_matches_brute_force_reader(spark, data_dir, table):
    folder = os.path.join(data_dir, table)
    raw = read_table(spark, folder, "txn_messages")
    decoded = {r.message_id: r for r in decoded_messages(raw).collect()}
    seen = set()
    for m in raw.collect():
        if m.message_id in seen:
            continue
        seen.add(m.message_id)
        err, row = brute_decode(bytes(m.payload))
        got = decoded[m.message_id]
        assert got._error == err, m.message_id
        assert got.payload_bytes == len(m.payload)
        if row:
            assert {c: got[c] for c in RECORD_COLUMNS} == row, m.message_id
    assert len(decoded) == len(seen)


def test_wire_defaults(spark):
    r = wire_defaults(decode_transactions(envelope(spark, [bytes.fromhex("0801")])).drop("_error")).first()
    assert r.account_id == 0 and r.type == "" and r.amount is None and r.loan_status == ""


def test_records_round_trip_through_payloads(spark, small):
    recs = records(spark, small)
    encoded = encode_transactions(recs, ("trans_id",))
    back = decode_transactions(encoded.select(F.col("trans_id").cast("string").alias("message_id"),
                                              F.current_timestamp().alias("publish_time"), "payload"))
    assert back.filter(F.col("_error").isNotNull()).count() == 0
    left = sorted(tuple(r) for r in recs.collect())
    right = sorted(tuple(r) for r in back.select(*RECORD_COLUMNS).collect())
    assert left == right


def test_encoding_is_canonical(spark):
    df = spark.createDataFrame([(5, decimal.Decimal("1200.5"), decimal.Decimal("700"), decimal.Decimal("-3.25"), "")],
                               "trans_id bigint, amount decimal(18,4), balance decimal(18,4), a10 decimal(18,4), "
                               "type string")
    for c in RECORD_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(dict(RECORD_FIELDS)[c].replace("decimal", "decimal(18,4)")
                                                  .replace("long", "bigint")))
    payload = bytes(encode_transactions(df.select(*RECORD_COLUMNS), ()).first().payload)
    fields = read_fields(payload)
    assert fields[6][2] == b"1200.5" and fields[7][2] == b"700" and fields[21][2] == b"-3.25"
    assert fields[4][2] == b"" and sorted(fields) == [1, 4, 6, 7, 21]
    assert payload.startswith(bytes.fromhex("0805"))


def test_metric_round_trip_and_float32(spark):
    rows = [("auc", 0.1, "t1", 1577836799, "", None, "m", None), ("x", float("nan"), None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "metric string, metric_value double, test_id string, test_time bigint, "
                                     "mode string, version string, model_name string, model_uri string")
    enc = encode_metrics(df)
    raw = [bytes(r.payload) for r in enc.collect()]
    assert read_fields(raw[1])[2][2] == bytes.fromhex("0000c07f")
    assert as_float32(read_fields(raw[0])[2][2]) == pytest.approx(0.1, rel=1e-7)
    back = {r.metric: r for r in decode_metrics(envelope(spark, raw)).collect()}
    assert back["auc"].metric_value == 0.10000000149011612 and back["auc"].mode == "" and back["auc"].version is None
    assert math.isnan(back["x"].metric_value) and back["x"].test_time is None
    bad = {r.message_id: r._error for r in decode_metrics(envelope(spark, [b"", bytes.fromhex("0a0161")])).collect()}
    assert bad == {"0": MISSING_REQUIRED, "1": MISSING_REQUIRED}


def test_decodable_drops_quarantined(spark):
    df = decoded_messages(envelope(spark, [bytes.fromhex("0801"), b"", bytes.fromhex("08")]))
    assert [r.trans_id for r in decodable(df).collect()] == [1]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_metric_report_tsv_reads_back_every_field_as_sent(spark, data_dir, table, tmp_path):
    import os

    from cardrisk.sources.delimited import METRIC_REPORT_COLUMNS, read_metric_reports_tsv, type_metric_reports

    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, table, "metric_reports.parquet"))
            .select(*METRIC_REPORT_COLUMNS).collect()]
    path = tmp_path / "reports.tsv"
    path.write_text("\t".join(METRIC_REPORT_COLUMNS) + "\n" + "".join("\t".join(r) + "\n" for r in rows))
    back = read_metric_reports_tsv(spark, str(path))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)

    direct = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in METRIC_REPORT_COLUMNS))
    typed = sorted(map(repr, type_metric_reports(back).collect()))
    assert typed == sorted(map(repr, type_metric_reports(direct).collect()))


def test_each_distinct_value_is_encoded_once(monkeypatch):
    message, made = protobuf_codec.message_class(protobuf_codec.METRIC), []

    def counted(**values):
        made.append(values)
        return message(**values)

    monkeypatch.setattr(protobuf_codec, "_class_builder", lambda name: lambda: counted)
    kinds = {"long": pa.int64(), "string": pa.string(), "float": pa.float64()}
    given = {"metric": "auc", "metric_value": 0.5}
    fields = protobuf_codec.wire_schema(protobuf_codec.METRIC)
    batch = pa.RecordBatch.from_arrays([pa.array([given.get(n)] * 100, kinds[k]) for n, k in fields], names=[n for n, _ in fields])
    [out] = protobuf_codec._encode_batches(protobuf_codec.METRIC, ())([batch])
    assert len(made) == 2
    assert set(out.column(0).to_pylist()) == {message(**given).SerializePartialToString()}
