"""Bursts of card uses against a plain walk through each card's uses, and as a stream that is interrupted."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.bursts import card_bursts, card_uses
from cardrisk.plans.messages import decode_transaction_messages
from cardrisk.plans.streams import BURSTS_SCHEMA, USES_SCHEMA
from cardrisk.session import fresh_path
from cardrisk.sources.sinks import create_table
from cardrisk.sources.tables import read_table
from cardrisk.streaming import jobs

START = dt.datetime(2025, 3, 1)


def slow_bursts(messages, gap):
    first = {}
    for card, trans, at in messages:
        if card is not None:
            first[card, trans] = min(at, first.get((card, trans), at))
    found = []
    for card, at in sorted((card, at) for (card, _), at in first.items()):
        if found and found[-1][0] == card and at - found[-1][2] <= gap:
            found[-1] = (card, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((card, at, at, 1))
    return sorted(found)


def test_bursts_equal_a_walk_through_the_uses(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randrange(300), START + dt.timedelta(minutes=20 * rng.randrange(1500)))
            for _ in range(900)]
    rows += [(9, i, START + dt.timedelta(hours=i)) for i in range(5)]                       # exactly one hour apart
    rows += [(8, i, START + i * dt.timedelta(hours=1, microseconds=1)) for i in range(5)]   # just over one hour
    messages = spark.createDataFrame(rows, "card_id long, trans_id long, publish_time timestamp")
    got = sorted(map(tuple, card_bursts(card_uses(messages)).collect()))
    assert got == slow_bursts(rows, dt.timedelta(hours=1))
    assert card_bursts(card_uses(messages.limit(0))).count() == 0


def test_alerts_survive_interruption_and_late_messages(spark, small, monkeypatch):
    messages = read_table(spark, small, "txn_messages")
    late = F.pmod(F.xxhash64("message_id"), F.lit(3)) == 0
    log, checkpoint = fresh_path(spark, "log"), fresh_path(spark, "checkpoint")
    tables = [f"{name}_{uuid.uuid4().hex[:10]}" for name in ("uses", "alerts")]
    create_table(spark, tables[0], USES_SCHEMA, fresh_path(spark, "uses"))
    create_table(spark, tables[1], BURSTS_SCHEMA, fresh_path(spark, "alerts"), bucket_keys=("card_id",), buckets=4)
    gap = 40 * 86400  # long enough for bursts among few messages

    def run():
        jobs.await_all(jobs.card_burst_alerts_stream(spark, log, *tables, checkpoint, gap_seconds=gap))

    def expected(rows):
        sent = [tuple(r) for r in rows.select("card_id", "trans_id", "publish_time").collect()]
        return [b for b in slow_bursts(sent, dt.timedelta(seconds=gap)) if b[3] >= 3]

    def alerts():
        spark.catalog.refreshTable(tables[1])
        return sorted(tuple(r) for r in spark.table(tables[1]).where("uses >= 3").drop("key_bucket").collect())

    decoded = decode_transaction_messages(spark, small).join(messages.select("message_id", late.alias("late")).distinct(), "message_id")
    messages.where(~late).write.parquet(f"{log}/part=1")
    run()
    assert alerts() == expected(decoded.where("not late")) != []
    messages.where(late).write.parquet(f"{log}/part=2")
    with monkeypatch.context() as broken:  # the uses are stored, their alerts are not
        broken.setattr(jobs, "upsert_by_key", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(Exception):
            run()
    run()
    assert alerts() == expected(decoded)
