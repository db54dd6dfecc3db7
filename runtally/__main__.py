"""Command line: run a usage job over landing folders.

    python -m runtally csv-job LANDING OUTPUT [--key date] [--wrap32]
    python -m runtally text-job LANDING OUTPUT [--on-bad drop|fail] [--key date]
    python -m runtally quarantine-job LANDING OUTPUT REJECTED [--on-bad apart|drop|fail]
    python -m runtally dual-job CSV_LANDING TEXT_LANDING CSV_OUTPUT TEXT_OUTPUT [--on-bad drop|fail]
    python -m runtally dual-stream CSV_LANDING TEXT_LANDING CSV_OUTPUT TEXT_OUTPUT CHECKPOINT [--every "10 seconds"]
    python -m runtally csv-stream LANDING OUTPUT CHECKPOINT [--every "10 seconds"]
    python -m runtally text-stream LANDING OUTPUT CHECKPOINT [--every "10 seconds"]
    python -m runtally archive-stream LANDING OUTPUT ARCHIVE CHECKPOINT [--every 10]
    python -m runtally day-totals LANDING TABLE CHECKPOINT [--every "10 seconds"]
    python -m runtally publish-table LINES TABLE CHECKPOINT
    python -m runtally backfill LANDING BATCH_OUTPUT STREAM_OUTPUT CHECKPOINT --cutoff "2024-07-01 00:00:00"

Without ``--every`` a stream reads the files present and stops; with it, it keeps
running and picks up files as they land.  The master and other settings come
from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse

from runtally.plans import jobs
from runtally.session import build_session
from runtally.streaming import jobs as streams
from runtally.streaming.archive import archive_usage_files
from runtally.streaming.live import start_day_totals_stream
from runtally.streaming.published import load_written_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runtally", description="Keyed running totals over usage files.")
    sub = parser.add_subparsers(dest="command", required=True)

    csv = sub.add_parser("csv-job", help="batch job over comma-separated files")
    csv.add_argument("landing")
    csv.add_argument("output")
    csv.add_argument("--key", default="subscriber_type")
    csv.add_argument("--wrap32", action="store_true", help="fold totals into signed 32 bits")

    text = sub.add_parser("text-job", help="batch job over text files")
    text.add_argument("landing")
    text.add_argument("output")
    text.add_argument("--key", default="subscriber_type")
    text.add_argument("--on-bad", choices=["fail", "drop", "null"], default="fail")

    dual = sub.add_parser("dual-job", help="both batch jobs, committed together")
    for name in ("csv_landing", "text_landing", "csv_output", "text_output"):
        dual.add_argument(name)
    dual.add_argument("--key", default="subscriber_type")
    dual.add_argument("--on-bad", choices=["fail", "drop"], default="fail")

    both = sub.add_parser("dual-stream", help="both streams side by side; if one fails, both stop")
    for name in ("csv_landing", "text_landing", "csv_output", "text_output", "checkpoint"):
        both.add_argument(name)
    both.add_argument("--key", default="subscriber_type")
    both.add_argument("--every", help="processing-time trigger, e.g. '10 seconds'")

    for name, helptext in (("csv-stream", "stream over comma-separated files"), ("text-stream", "stream over text files")):
        stream = sub.add_parser(name, help=helptext)
        stream.add_argument("landing")
        stream.add_argument("output")
        stream.add_argument("checkpoint")
        stream.add_argument("--key", default="subscriber_type")
        stream.add_argument("--every", help="processing-time trigger, e.g. '10 seconds'")

    apart = sub.add_parser("quarantine-job", help="load comma-separated files and set bad lines apart")
    archive = sub.add_parser("archive-stream", help="stream over comma-separated files that moves handled ones to an archive")
    days = sub.add_parser("day-totals", help="keep a table of totals per date and subscriber type up to date")
    table = sub.add_parser("publish-table", help="load newly written lines into a typed table")
    for command, names in (
        (apart, ("landing", "output", "rejected")), (archive, ("landing", "output", "archive", "checkpoint")),
        (days, ("landing", "table", "checkpoint")), (table, ("lines", "table", "checkpoint")),
    ):
        for name in names:
            command.add_argument(name)
    for command in (apart, archive):
        command.add_argument("--key", default="subscriber_type")
    apart.add_argument("--on-bad", choices=["apart", "drop", "fail"], default="apart")
    archive.add_argument("--every", type=float, help="seconds between looks at the landing folder; without, ends when it is empty")
    days.add_argument("--every", help="processing-time trigger, e.g. '10 seconds'")

    backfill = sub.add_parser("backfill", help="batch over files before a cutoff, then a stream")
    for name in ("landing", "batch_output", "stream_output", "checkpoint"):
        backfill.add_argument(name)
    backfill.add_argument("--cutoff", required=True, help="wall-clock time in UTC")
    backfill.add_argument("--key", default="subscriber_type")
    backfill.add_argument("--every", help="processing-time trigger, e.g. '10 seconds'")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    trigger = {"processingTime": args.every} if getattr(args, "every", None) else None
    if args.command == "csv-job":
        jobs.csv_usage_job(spark, args.landing, args.output, key=args.key, overflow="wrap32" if args.wrap32 else "long")
    elif args.command == "text-job":
        jobs.text_usage_job(spark, args.landing, args.output, key=args.key, on_bad=args.on_bad)
    elif args.command == "dual-job":
        jobs.dual_usage_job(
            spark, args.csv_landing, args.text_landing, args.csv_output, args.text_output, key=args.key, on_bad=args.on_bad
        )
    elif args.command == "dual-stream":
        streams.run_together(spark, streams.start_dual_usage_stream(
            spark, args.csv_landing, args.text_landing, args.csv_output, args.text_output, args.checkpoint, key=args.key, trigger=trigger
        ))
    elif args.command in ("csv-stream", "text-stream"):
        start = streams.start_csv_usage_stream if args.command == "csv-stream" else streams.start_text_usage_stream
        query = start(spark, args.landing, args.output, args.checkpoint, key=args.key, trigger=trigger)
        query.awaitTermination()
    elif args.command == "quarantine-job":
        jobs.csv_quarantine_job(spark, args.landing, args.output, args.rejected, key=args.key, on_bad=args.on_bad)
    elif args.command == "archive-stream":
        archive_usage_files(spark, args.landing, args.output, args.archive, args.checkpoint, key=args.key, every=args.every)
    elif args.command == "day-totals":
        start_day_totals_stream(spark, args.landing, args.table, args.checkpoint, trigger=trigger).awaitTermination()
    elif args.command == "publish-table":
        load_written_lines(spark, args.lines, args.table, args.checkpoint)
    elif args.command == "backfill":
        query = jobs.backfill_then_stream(
            spark, args.landing, args.batch_output, args.stream_output, args.checkpoint,
            cutoff=args.cutoff, key=args.key, trigger=trigger,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
