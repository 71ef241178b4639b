"""Start a streaming job by name with its source, sink, window and model settings.

    spark-submit cardrisk/streaming/launch.py score_transactions \\
        --source /logs/transactions --card-blacklist /lists/cards.txt \\
        --district-blacklist /lists/districts.txt --releases /registry/model_releases \\
        --sink risk.results --quarantine risk.quarantine --window-seconds 60

``--window-seconds`` sets the micro-batch trigger and, for the windowed jobs, the
tumbling window. ``--available-now`` drains the source once and stops instead. The
checkpoint defaults to a folder below the session's ``spark.checkpoint.dir`` named
after the job and its sink, so starting the same job again resumes where it stopped.
"""

from __future__ import annotations

import argparse
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import RECOMMENDED_CONF, shared_dir
from cardrisk.sources.blacklists import CARD_LIST, DISTRICT_LIST, read_blacklist_text
from cardrisk.streaming import jobs


def _blacklists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The blacklist lines, from a ``blacklist_lines`` Parquet table or the two text files."""
    if args.blacklist_lines:
        return spark.read.parquet(args.blacklist_lines)
    if not (args.card_blacklist and args.district_blacklist):
        raise SystemExit("give --blacklist-lines, or both --card-blacklist and --district-blacklist")
    return read_blacklist_text(spark, args.card_blacklist, CARD_LIST).unionByName(
        read_blacklist_text(spark, args.district_blacklist, DISTRICT_LIST))


def _constants(spark: SparkSession, args: argparse.Namespace):
    if not args.constants:
        return jobs.SHIPPED_CONSTANTS
    from cardrisk.plans.records import load_constants

    return load_constants(spark, args.constants)


def _score_transactions(spark, args, trigger, checkpoint):
    return jobs.score_transaction_stream(
        spark, args.source, _blacklists(spark, args), spark.read.parquet(args.releases), args.sink, checkpoint,
        quarantine_table=args.quarantine, glob=args.glob, release_id=args.release_id,
        constants=_constants(spark, args), hash_key=args.hash_key, trigger=trigger)


def _log_metrics(spark, args, trigger, checkpoint):
    return jobs.log_metric_stream(spark, args.source, args.sink, checkpoint, quarantine_table=args.quarantine,
                                  glob=args.glob, trigger=trigger)


def _windowed_counts(spark, args, trigger, checkpoint):
    return jobs.windowed_message_counts_stream(
        spark, args.source, _blacklists(spark, args), spark.read.parquet(args.releases), args.sink, checkpoint,
        glob=args.glob, release_id=args.release_id, seconds=args.window_seconds, trigger=trigger)


def _fraud_labels(spark, args, trigger, checkpoint):
    return jobs.fraud_report_stream_merge(spark, args.source, args.sink, checkpoint, glob=args.glob, trigger=trigger)


def _card_bursts(spark, args, trigger, checkpoint):
    if not args.uses:
        raise SystemExit("card_bursts needs --uses")
    return jobs.card_burst_alerts_stream(spark, args.source, args.uses, args.sink, checkpoint, glob=args.glob, trigger=trigger)


def _latest_metrics(spark, args, trigger, checkpoint):
    return jobs.metric_stream_latest(spark, args.source, args.sink, checkpoint, glob=args.glob, trigger=trigger)


def _hot_reload(spark, args, trigger, checkpoint):
    return jobs.model_hot_reload_stream(
        spark, args.source, lambda: spark.read.parquet(args.releases), args.sink, checkpoint, glob=args.glob,
        seconds=args.window_seconds, constants=_constants(spark, args), trigger=trigger)


# Job name -> starter(spark, args, trigger, checkpoint), returning the started queries.
JOBS: dict[str, Callable] = {
    "score_transactions": _score_transactions,
    "log_metrics": _log_metrics,
    "windowed_counts": _windowed_counts,
    "fraud_labels": _fraud_labels,
    "card_bursts": _card_bursts,
    "latest_metrics": _latest_metrics,
    "hot_reload": _hot_reload,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="launch", description="Start a cardrisk streaming job by name.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--source", required=True, help="log folder read as a stream")
    p.add_argument("--sink", required=True, help="existing table (or, for hot_reload, an output folder)")
    p.add_argument("--glob", help="only read source files matching this pattern")
    p.add_argument("--quarantine", help="existing table for undecodable payloads")
    p.add_argument("--uses", help="existing table in which card_bursts keeps the uses of all cards")
    p.add_argument("--releases", help="model_releases Parquet table")
    p.add_argument("--release-id", type=int, default=1)
    p.add_argument("--blacklist-lines", help="blacklist_lines Parquet table")
    p.add_argument("--card-blacklist", help="card blacklist text file, one id per line")
    p.add_argument("--district-blacklist", help="district blacklist text file, one id per line")
    p.add_argument("--hash-key", default="account_id", help="column hashed for the experiment group")
    p.add_argument("--constants", help="feature constants written by refit_feature_constants")
    p.add_argument("--window-seconds", type=int, default=jobs.WINDOW_SECONDS)
    p.add_argument("--available-now", action="store_true", help="drain the source once, then stop")
    p.add_argument("--checkpoint", help="checkpoint folder (default: below spark.checkpoint.dir)")
    return p


def default_checkpoint(spark: SparkSession, job: str, sink: str) -> str:
    """A stable checkpoint folder per job and sink, below the shared folder."""
    return f"{shared_dir(spark)}/cardrisk/streams/{job}/{re.sub(r'[^A-Za-z0-9_.-]+', '_', sink)}"


def start(spark: SparkSession, argv: Sequence[str]) -> list:
    """Start the named job; returns its streaming queries."""
    args = parser().parse_args(list(argv))
    if args.job in ("score_transactions", "windowed_counts", "hot_reload") and not args.releases:
        raise SystemExit(f"{args.job} needs --releases")
    trigger = jobs.AVAILABLE_NOW if args.available_now else {"processingTime": f"{args.window_seconds} seconds"}
    checkpoint = args.checkpoint or default_checkpoint(spark, args.job, args.sink)
    started = JOBS[args.job](spark, args, trigger, checkpoint)
    return started if isinstance(started, list) else [started]


def main(argv: Sequence[str] | None = None) -> None:
    builder = SparkSession.builder.appName("cardrisk-stream")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    jobs.await_all(start(spark, sys.argv[1:] if argv is None else argv))


if __name__ == "__main__":
    main()
