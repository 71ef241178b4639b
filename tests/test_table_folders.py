"""Streams read a table whether it is one Parquet file or a folder of several."""

from __future__ import annotations

from collections import Counter

import pytest

from cardrisk.plans import streams
from cardrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def parts(spark, small, tmp_path_factory) -> str:
    """The small tables, each stored as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("txn_messages", "metric_messages", "fraud_reports", "model_releases", "blacklist_lines"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [streams.model_hot_reload, streams.metric_stream_latest, streams.fraud_report_stream_merge])
def test_a_folder_of_files_gives_the_rows_of_one_file(spark, small, parts, job):
    whole = Counter(map(tuple, job(spark, small).collect()))
    assert whole and Counter(map(tuple, job(spark, parts).collect())) == whole


def test_release_usage_counts_every_file_of_a_folder(spark, small, parts):
    counts = [set(streams.model_release_usage(spark, folder).select("day", "release_id", "messages").collect())
              for folder in (small, parts)]
    assert counts[0] and counts[0] == counts[1]
