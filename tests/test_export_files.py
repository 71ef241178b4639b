"""The transactions CSV is written in files of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardrisk.schemas import DECIMAL, RECORD_FIELDS
from cardrisk.session import fresh_path
from cardrisk.sources import delimited


def test_a_large_partition_is_exported_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 10)
    types = {"long": "bigint", "string": "string", "decimal": DECIMAL}
    rows = spark.range(25).coalesce(1).select(
        *[(F.col("id") if n == "trans_id" else F.lit(None)).cast(types[k]).alias(n) for n, k in RECORD_FIELDS])
    path = fresh_path(spark, "csv")
    delimited.write_transactions_csv(rows, path)
    back = delimited.read_transactions_csv(spark, path)
    assert sorted(r.trans_id for r in back.collect()) == list(range(25))
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [5, 10, 10]
