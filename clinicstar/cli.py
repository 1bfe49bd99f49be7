"""The command line: run the batch job, replay Bronze, load staged files, or query the results."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clinicstar.jobs.batch import replay, run_batch
from clinicstar.jobs.reporting import run_reports
from clinicstar.jobs.staged_load import load_staged_files
from clinicstar.plans.cleaning import MissingColumnsError
from clinicstar.plans.star import VISIT_THRESHOLD
from clinicstar.queries.catalog import QUERIES
from clinicstar.schema import FEEDS
from clinicstar.session import build_session
from clinicstar.sources.changelog import expired_folders
from clinicstar.sources.folders import Location
from clinicstar.sources.gold import Warehouse
from clinicstar.sources.lake import Lake
from clinicstar.sources.lines import HiddenFilesError

_MULTILINE_HELP = "allow line breaks inside quoted fields"
_RESULT_HELP = "a new folder for the result; without it, print a preview"


def _run_refresh(given: argparse.Namespace) -> None:
    spark = build_session()
    lake = Lake(given.output, given.bronze_root, given.silver_root)
    warehouse = Warehouse(spark, lake, given.warehouse) if given.warehouse else None
    options = {
        "output_root": lake.root,
        "bronze_root": lake.bronze_root,
        "silver_root": lake.silver_root,
        "visit_threshold": given.visit_threshold,
        "silver_format": given.silver_format,
        "warehouse": warehouse,
        "run_id": given.run_id,
        "multiline": given.multiline,
        "diagnostics": given.diagnostics,
    }
    if given.command == "run":
        metrics_df = run_batch(
            spark, given.patients, given.appointments, given.treatments, **options
        )
    else:
        metrics_df = replay(spark, **options)
    print(json.dumps(metrics_df.first().asDict()))
    if warehouse:
        run_reports(warehouse.read_star(), lake, given.visit_threshold).show(
            truncate=False
        )


def _run_staged_load(given: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), Lake(given.output), given.warehouse)
    rejected_df = load_staged_files(
        given.stage_folder, warehouse, multiline=given.multiline
    )
    rejected_df.groupBy("table_name", "rejection").count().show(100, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _run_query(given: argparse.Namespace) -> None:
    query = QUERIES[given.name]
    options = {"output_root": given.output_root} if given.output_root else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"clinicstar: {given.name} stores nothing, so it takes no --output-root"
        )
    _write_or_show(query(build_session(), given.data_dir, **options), given.output)


def _list_expired(given: argparse.Namespace) -> None:
    spark = build_session()
    for table_name in Location(spark, given.root).names():
        for path in expired_folders(spark, f"{given.root}/{table_name}"):
            print(path)


def _run_sql(given: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), Lake(given.lake), given.warehouse)
    warehouse.attach()
    _write_or_show(warehouse.sql(given.statement), given.output)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clinicstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", help="turn delivered CSV files into the star"
    )
    for feed in FEEDS:
        run_parser.add_argument(
            f"--{feed.name}", required=True, help="a CSV file or a folder of them"
        )
    replay_parser = subparsers.add_parser(
        "replay", help="rebuild the star from all of Bronze"
    )
    for command in (run_parser, replay_parser):
        command.add_argument("--output", required=True, help="the root of the lake")
        command.add_argument(
            "--bronze-root", help="keep Bronze here instead of in the lake"
        )
        command.add_argument(
            "--silver-root", help="publish Silver here instead of in the lake"
        )
        command.add_argument("--visit-threshold", type=int, default=VISIT_THRESHOLD)
        command.add_argument(
            "--silver-format", choices=["parquet", "csv"], default="parquet"
        )
        command.add_argument(
            "--warehouse", help="also load Gold under this name and report on it"
        )
        command.add_argument(
            "--run-id", help="give a retry the same id to skip finished tables"
        )
        command.add_argument("--multiline", action="store_true", help=_MULTILINE_HELP)
        command.add_argument(
            "--diagnostics", action="store_true", help="list all that is left out"
        )
        command.set_defaults(action=_run_refresh)

    load_parser = subparsers.add_parser(
        "load-staged", help="load outside CSV files straight into Gold"
    )
    load_parser.add_argument(
        "stage_folder", help="holds a folder of files for each star table"
    )
    load_parser.add_argument("--output", required=True, help="the root of the lake")
    load_parser.add_argument("--warehouse", default="clinic")
    load_parser.add_argument("--multiline", action="store_true", help=_MULTILINE_HELP)
    load_parser.set_defaults(action=_run_staged_load)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on raw Parquet feeds"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help=_RESULT_HELP)
    query_parser.add_argument(
        "--output-root", help="keep the tables, exports or models it stores here"
    )
    query_parser.set_defaults(action=_run_query)

    sql_parser = subparsers.add_parser(
        "sql", help="run your own SQL on the Gold tables"
    )
    sql_parser.add_argument("lake", help="the root of the lake")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse", default="clinic")
    sql_parser.add_argument("--output", help=_RESULT_HELP)
    sql_parser.set_defaults(action=_run_sql)

    expired_parser = subparsers.add_parser(
        "expired", help="list the folders that a job no longer needs"
    )
    expired_parser.add_argument(
        "root", help="the root of an incremental or streaming job"
    )
    expired_parser.set_defaults(action=_list_expired)

    list_parser = subparsers.add_parser("queries", help="list the ready-made queries")
    list_parser.set_defaults(action=_list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clinicstar").setLevel(logging.INFO)
    try:
        args.action(args)
    except (MissingColumnsError, HiddenFilesError, FileNotFoundError) as error:
        print(f"clinicstar: {error}", file=sys.stderr)
        return 1
    return 0
