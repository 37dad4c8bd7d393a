"""Command-line entry points for the scheduled jobs.

``python -m sluice.cli ingest`` runs one incremental ingest of a landing area and exits; it writes
nothing when no file is new. ``python -m sluice.cli stream`` starts the feed ETL and runs until it
is stopped (or, with ``--drain``, until every file present is processed). Submit either with
``spark-submit`` so the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    from sluice.plans.ingest import LEDGER_SCHEMA, ingest_run
    from sluice.sources import landing
    from sluice.sources.files import scan_if_exists

    result = ingest_run(
        spark,
        landing.landing_listing(spark, args.data, args.headers),
        landing.header_texts(spark, args.headers),
        landing.data_lines(spark, args.data),
        scan_if_exists(spark, args.ledger, LEDGER_SCHEMA),
        args.out, args.ledger, retry_skipped=args.retry_skipped)
    if result.outcomes is None:
        print("no new data files; nothing written")
        return 0
    for row in result.outcomes.orderBy("path").collect():
        width = "" if row["n_columns"] is None else f" ({row['n_columns']} columns)"
        print(f"run {row['run_id']}: {row['status']} {row['path']}{width}")
    return 0


def run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    from sluice.streaming.feed import stream_clickstream

    query = stream_clickstream(spark, args.landing, args.names, args.out, args.checkpoint,
                               drop_rows_without_time=args.drop_untimed,
                               available_now=args.drain, trigger_interval=args.interval)
    query.awaitTermination()
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="load new clickstream data files once")
    ingest.add_argument("--data", required=True, help="folder of hit_data_<stamp>.tsv.gz files")
    ingest.add_argument("--headers", required=True, help="folder of column_headers_<stamp>.tsv")
    ingest.add_argument("--ledger", required=True, help="Parquet ledger of earlier outcomes")
    ingest.add_argument("--out", required=True, help="date-partitioned Parquet table")
    ingest.add_argument("--retry-skipped", action="store_true",
                        help="reconsider files only ever recorded as skipped")
    stream = sub.add_parser("stream", help="run the feed ETL stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--names", required=True, help="name file fixing the feed's columns")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--interval", default="30 minutes")
    stream.add_argument("--drain", action="store_true", help="process present files and stop")
    stream.add_argument("--drop-untimed", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sluice-{args.command}").getOrCreate()
    return run_ingest(spark, args) if args.command == "ingest" else run_stream(spark, args)


if __name__ == "__main__":
    sys.exit(main())
