"""Command-line interface. See `python -m feedloom --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.jobs import (
    audit,
    commit,
    extract,
    fetch,
    ingest,
    load,
    publish,
    takeover,
    upkeep,
    validate,
)
from feedloom.model import RUN_KEY
from feedloom.plans.catalog import all_queries
from feedloom.session import build_session
from feedloom.sources.lake import Lake
from feedloom.sources.shapes import FeedShape
from feedloom.sources.views import run_sql
from feedloom.streaming import archive, events, postings, traffic
from feedloom.streaming.live import StreamingJob

# Jobs whose only required argument is the lake, with their help text.
BATCH_JOBS: dict[str, tuple[Callable[[Lake], DataFrame | None], str]] = {
    "validate": (
        validate.validate,
        "check the archive and the records of fetched runs",
    ),
    "load": (load.load, "write and commit the records of valid runs"),
    "commit": (commit.commit_state, "advance each source's state by its commits"),
    "record-failures": (commit.record_failures, "note final failures in the state"),
    "rebuild-state": (commit.rebuild_state, "rebuild a lost state from the commits"),
    "publish": (
        publish.publish,
        "store the inputs' history as lake files for the SQL views",
    ),
    "curate": (upkeep.curate, "refresh the tables of postings and the job catalog"),
    "audit": (audit.audit, "find committed records that were lost or changed"),
    "compact": (upkeep.compact, "rewrite the records of many loads as one"),
}

STREAMING_JOBS: dict[str, Callable[..., StreamingJob]] = {
    "archive-load": lambda lake, _: archive.archive_load(
        lake.stream("archived_responses"), lake
    ),
    "run-metrics": lambda lake, output_dir, **options: events.run_metrics(
        lake.stream("stage_events"), output_dir, **options
    ),
    "overdue-stages": lambda lake, output_dir: events.overdue_stages(
        lake.stream("stage_events"), output_dir
    ),
    "first-seen": postings.first_seen_on_commit,
    "latest-postings": postings.latest_postings,
    "snapshot-changes": lambda lake, output_dir: traffic.snapshot_changes(
        lake.stream("fetch_log"), lake.feed_sources, output_dir
    ),
    "http-health": lambda lake, output_dir, **options: traffic.http_health(
        lake.stream("fetch_log"), output_dir, **options
    ),
}
# Streams that keep seen keys in state to drop duplicates.
DEDUPLICATING_STREAMS = ("run-metrics", "http-health")


def _load_feed_shapes(path: str) -> list[FeedShape]:
    with open(path, encoding="utf-8") as file:
        return [FeedShape(**shape) for shape in json.load(file)]


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    output_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new folder as Parquet instead",
    )
    lake_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    lake_parser.add_argument("--lake", required=True, metavar="FOLDER")
    lake_parser.add_argument(
        "--input",
        metavar="FOLDER",
        help="the input tables; needed only when the lake is new",
    )
    lake_parser.add_argument(
        "--documents",
        choices=["parquet", "json"],
        default="parquet",
        help="how a new lake stores manifests and state",
    )
    lake_parser.add_argument(
        "--shapes",
        type=_load_feed_shapes,
        metavar="FILE",
        help="a JSON list of further feed shapes",
    )
    refresh_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    refresh_parser.add_argument(
        "--full-refresh", action="store_true", help="ignore the stored state"
    )

    parser = argparse.ArgumentParser(
        prog="feedloom", description="Ingest job-board feeds and analyse them."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[refresh_parser],
        help="extract, validate, load and commit logged runs",
    )
    ingest_parser.add_argument(
        "--in-order",
        action="store_true",
        help="carry each source's state through its waiting runs",
    )
    ingest_parser.add_argument(
        "--retry-all", action="store_true", help="try even the runs that were given up"
    )
    subparsers.add_parser(
        "fetch", parents=[refresh_parser], help="poll the boards whose runs are due"
    )
    subparsers.add_parser(
        "extract", parents=[refresh_parser], help="judge and archive the logged traffic"
    )
    for name, (_, help_text) in BATCH_JOBS.items():
        subparsers.add_parser(name, parents=[lake_parser], help=help_text)
    subparsers.add_parser(
        "unused", parents=[lake_parser], help="list the folders that can be deleted"
    )
    import_parser = subparsers.add_parser(
        "import",
        parents=[lake_parser],
        help="take over a lake that has one folder per run",
    )
    import_parser.add_argument("existing", metavar="FOLDER")

    sql_parser = subparsers.add_parser(
        "sql", parents=[lake_parser], help="run a SQL statement over the lake's views"
    )
    sql_parser.add_argument(
        "statement", nargs="?", help="read from standard input if left out"
    )
    stream_parser = subparsers.add_parser(
        "stream", parents=[lake_parser], help="follow a table as its files arrive"
    )
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, such as "1 minute"; else stop once current',
    )
    stream_parser.add_argument(
        "--copies-within",
        metavar="INTERVAL",
        help='forget seen keys after, say, "7 days"',
    )
    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("folder", help="a folder of input tables, or a lake")
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "query":
        return all_queries()[args.name](spark, args.folder)
    lake = Lake(spark, args.lake, args.input, args.documents, args.shapes)
    match args.command:
        case "ingest":
            return ingest.ingest(lake, args.full_refresh, args.in_order, args.retry_all)
        case "fetch":
            return fetch.fetch(lake, full_refresh=args.full_refresh).drop(
                "headers", "body"
            )
        case "extract":
            outcomes_df = extract.extract(lake, full_refresh=args.full_refresh)
            return outcomes_df.select(
                *RUN_KEY, "status", "reason", "records_received", "warnings"
            )
        case "sql":
            if not publish.is_published(lake):
                raise SystemExit(
                    "Some committed runs are only in the input tables; run `publish` first."
                )
            return run_sql(lake, args.statement or sys.stdin.read())
        case "import":
            return takeover.import_lake(lake, args.existing).filter(
                F.col("verdict") != "ok"
            )
        case "stream":
            options = (
                {"copies_within": args.copies_within}
                if args.name in DEDUPLICATING_STREAMS
                else {}
            )
            job = STREAMING_JOBS[args.name](
                lake, lake.root / "live" / args.name, **options
            )
            job.start(args.every).awaitTermination()
            return job.read()
        case "unused":
            for path in lake.unused_folders():
                print(path)
            return None
    run_job, _ = BATCH_JOBS[args.command]
    return run_job(lake)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if `ingest` had a failed run, so that schedulers can detect it."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result_df = _run_command(
        SparkSession.getActiveSession() or build_session(settings=settings), args
    )
    if result_df is None:
        return 0
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)
    return int(
        args.command == "ingest"
        and not result_df.filter(F.col("status") == "failed").isEmpty()
    )
