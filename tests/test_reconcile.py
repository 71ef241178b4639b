"""Comparing records with messages takes more tasks, not larger ones, as the tables grow."""

from __future__ import annotations

from cardrisk.operators.reconcile import ROWS_PER_TASK, paired_records
from cardrisk.plans.records import records


def test_the_number_of_tasks_follows_the_number_of_rows(spark, small):
    rows = records(spark, small).limit(50)
    assert paired_records(rows, rows, 30 * ROWS_PER_TASK).rdd.getNumPartitions() == 30
