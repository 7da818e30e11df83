"""Command-line interface: `python -m docsync <command>`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import signal
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docsync.jobs.documents import loaded_target
from docsync.jobs.registry import discover_jobs
from docsync.operators.cursor import Cursor, read_saved_cursors
from docsync.plans.films import MODELS, SPECS
from docsync.plans.service import POLL_INTERVAL, SyncService
from docsync.session import build_session, create_small_df
from docsync.sinks.delivery import Delivery, build_index_definition
from docsync.sinks.layouts import ParentsAndRecords, WholeDocuments
from docsync.sinks.senders import HttpSender
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import SCHEMAS, Catalog, ParquetCatalog
from docsync.sources.jdbc import JdbcCatalog
from docsync.streaming.documents import follow_changes
from docsync.streaming.mirror import CatalogMirror
from docsync.streaming.replay import landing_stream
from docsync.streaming.runner import EVERY_MINUTE, UNTIL_CAUGHT_UP

# Read secrets from environment variables to keep them out of process listings.
DATABASE_SECRET_ENV_VARS = {
    "user": "DOCSYNC_DB_USER",
    "password": "DOCSYNC_DB_PASSWORD",
}
SEARCH_SECRET_ENV_VARS = {"Authorization": "DOCSYNC_SEARCH_AUTHORIZATION"}

LAYOUTS = {"whole": WholeDocuments(), "records": ParentsAndRecords()}


def _read_secrets(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    if args.source_dir:
        return ParquetCatalog(spark, args.source_dir)
    return JdbcCatalog(
        spark, args.jdbc_url, _read_secrets(DATABASE_SECRET_ENV_VARS), args.db_schema
    )


def _load_initial_cursors(
    spark: SparkSession, state_file: Path | None
) -> dict[str, Cursor]:
    times = json.loads(state_file.read_text()) if state_file else {}
    state = create_small_df(
        spark, [(*item, None) for item in times.items()], SCHEMAS["sync_state"]
    )
    return read_saved_cursors(state, [spec.cursor_key for spec in SPECS])


def _list_jobs(args: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _print_mapping(args: argparse.Namespace) -> int:
    model = next(model for model in MODELS if model.index == args.index)
    print(json.dumps(build_index_definition(model), indent=2))
    return 0


def _run_job(args: argparse.Namespace) -> int:
    job = discover_jobs()[args.job]
    if args.output_dir and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} stores nothing; use --result-dir to keep its rows"
        )
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    result = job(build_session(), args.source_dir, **options)
    if args.result_dir:
        result.write.parquet(args.result_dir)
    else:
        result.show()
    return 0


def _delivery(args: argparse.Namespace) -> Delivery | None:
    if not args.search_url:
        return None
    sender = HttpSender(args.search_url, _read_secrets(SEARCH_SECRET_ENV_VARS))
    return Delivery(
        sender, create_index=sender.create_index, layout=LAYOUTS[args.layout]
    )


def _page_sizes(text: str) -> int | dict[str, int]:
    """Parse a single page size, or per-index sizes such as `movies=500,person=2000`."""
    if "=" not in text:
        return int(text)
    sizes = {
        name: int(size) for name, size in (item.split("=") for item in text.split(","))
    }
    if unknown := sizes.keys() - {spec.name for spec in SPECS}:
        raise argparse.ArgumentTypeError(f"no such index: {', '.join(sorted(unknown))}")
    return sizes


def _sync(args: argparse.Namespace) -> int:
    spark = build_session()
    service = SyncService(
        SPECS,
        _catalog(spark, args),
        Warehouse(spark, args.warehouse),
        _delivery(args),
        starts=_load_initial_cursors(spark, args.state_file),
        lookback=timedelta(minutes=args.lookback_minutes) or None,
        page_size=args.page_size,
    )
    if args.once:
        return int(
            any(isinstance(result, Exception) for result in service.poll().values())
        )
    signal.signal(signal.SIGTERM, lambda *_: service.stop())
    for _ in service.passes(timedelta(seconds=args.interval_seconds)):
        pass
    return 0


def _stream(args: argparse.Namespace) -> int:
    spark = build_session()
    catalog = _catalog(spark, args)
    warehouse = Warehouse(spark, args.warehouse, _delivery(args))
    trigger = UNTIL_CAUGHT_UP if args.once else EVERY_MINUTE

    def read_stream(table: str) -> DataFrame:
        return landing_stream(spark, table, f"{args.landing_dir}/{table}")

    if args.mirror:
        for spec in SPECS:
            loaded_target(spec, catalog, warehouse)
        mirror = CatalogMirror(SPECS, catalog, warehouse)
        queries = [
            mirror.follow(
                {table: read_stream(table) for table in mirror.streams}, trigger
            )
        ]
    else:
        queries = [
            follow_changes(read_stream(s.changes), s, catalog, warehouse, trigger)
            for s in SPECS
        ]
    if args.once:
        for query in queries:
            query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docsync")
    commands = parser.add_subparsers(required=True, metavar="command")

    common = argparse.ArgumentParser(add_help=False)
    source = common.add_mutually_exclusive_group(required=True)
    source.add_argument("--source-dir", help="folder of Parquet source tables")
    source.add_argument("--jdbc-url", help="database with the source tables")
    common.add_argument("--db-schema", help="schema of the tables in the database")
    common.add_argument(
        "--warehouse", required=True, help="folder for targets and cursors"
    )
    common.add_argument("--once", action="store_true", help="catch up, then exit")
    common.add_argument(
        "--search-url", help="search server to deliver the documents to"
    )
    common.add_argument(
        "--layout", choices=LAYOUTS, default="whole", help="how lists are sent"
    )

    sync = commands.add_parser(
        "sync", parents=[common], help="poll the source by cursor"
    )
    sync.add_argument(
        "--interval-seconds", type=float, default=POLL_INTERVAL.total_seconds()
    )
    sync.add_argument(
        "--lookback-minutes", type=float, default=0, help="overlap for late commits"
    )
    sync.add_argument(
        "--page-size", type=_page_sizes, help="rows per commit: N, or index=N,..."
    )
    sync.add_argument(
        "--state-file", type=Path, help="JSON object of cursor keys and start times"
    )
    sync.set_defaults(handler=_sync)

    stream = commands.add_parser(
        "stream", parents=[common], help="follow landed change files"
    )
    stream.add_argument(
        "--landing-dir", required=True, help="holds a folder per change table"
    )
    stream.add_argument(
        "--mirror", action="store_true", help="also follow deletes and links"
    )
    stream.set_defaults(handler=_stream)

    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("source_dir")
    run.add_argument("--output-dir", help="where the job stores its targets and tables")
    run.add_argument(
        "--result-dir", help="write the returned rows here instead of showing some"
    )
    run.set_defaults(handler=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(handler=_list_jobs)

    mapping = commands.add_parser(
        "mapping", help="print an index's search server definition"
    )
    mapping.add_argument("index", choices=[model.index for model in MODELS])
    mapping.set_defaults(handler=_print_mapping)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docsync").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.handler(args)
