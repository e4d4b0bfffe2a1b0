"""The command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from refinery import queries
from refinery.plans.bronze import append_recovered, compact, ingest_with_account
from refinery.plans.file_checks import find_unusable_files
from refinery.plans.increment import load_increment
from refinery.plans.load import SilverLoad
from refinery.plans.refresh import refine_folder, count_rows_by_frame
from refinery.plans.retraction import retract_runs
from refinery.plans.silver import requeue_lost
from refinery.plans.statuses import apply_marks, get_latest_marks
from refinery.plans.upkeep import maintain, migrate_zones
from refinery.plans.zone_checks import run_silver_checks
from refinery.schema import BUDGET_FLOOR
from refinery.session import build_session, tune_for_small_files
from refinery.sources.landing import read_files, read_listed_files, watch_records
from refinery.sources.zones import TABLE_NAMES, Zones
from refinery.streaming.records import stream_to_bronze
from refinery.streaming.runner import StreamOptions


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of (spark, data_dir) in `refinery.queries`, by name."""
    found = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            is_own = function.__module__ == module.name and not name.startswith("_")
            if is_own and "data_dir" in inspect.signature(function).parameters:
                found[name] = function
    return dict(sorted(found.items()))


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("refinery").setLevel(logging.INFO)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(function).splitlines()[0]}")
    elif options.command == "query":
        result = discover_queries()[options.name](build_session(), options.data)
        if options.out:
            result.write.parquet(options.out)
        else:
            result.show()
    else:
        zones = Zones(build_session(), options.base, options.database, options.format)
        options.job(zones, options)
        tables = [table for table in map(zones.table, TABLE_NAMES) if table.exists()]
        if tables:
            count_rows_by_frame(
                {table.name: table.read() for table in tables}, "table"
            ).show()


def _refresh(zones: Zones, options: argparse.Namespace) -> None:
    refine_folder(
        zones.spark,
        options.landing,
        options.base,
        floor=options.floor,
        database=options.database,
        format=options.format,
        infer_schema=options.infer_schema,
        allow_empty=options.allow_empty,
    )


def _ingest(zones: Zones, options: argparse.Namespace) -> None:
    paths = list(filter(None, options.list.read_text().split("\n")))
    ingest_with_account(
        read_listed_files(zones.spark, paths, options.landing), zones.bronze
    ).show()


def _increment(zones: Zones, options: argparse.Namespace) -> None:
    load_increment(zones.spark.read.parquet(options.deliveries), zones, options.floor)


def _load(zones: Zones, options: argparse.Namespace) -> None:
    load = SilverLoad(zones, floor=options.floor, silver_mode=options.mode)
    (load.resumed() if options.resume else load).run()


def _watch(zones: Zones, options: argparse.Namespace) -> None:
    with tune_for_small_files(zones.spark):
        records = watch_records(zones.spark, options.landing, options.files_per_batch)
        stream_to_bronze(
            records, zones, StreamOptions(options.interval)
        ).awaitTermination()


def _rejects(zones: Zones, options: argparse.Namespace) -> None:
    with tune_for_small_files(zones.spark):
        rejects = find_unusable_files(read_files(zones.spark, options.landing))
        zones.table("rejects").overwrite(rejects).groupBy("problem").count().show()


def _recover(zones: Zones, options: argparse.Namespace) -> None:
    with tune_for_small_files(zones.spark):
        append_recovered(read_files(zones.spark, options.landing), zones.bronze)


def _mark(zones: Zones, options: argparse.Namespace) -> None:
    apply_marks(zones.bronze, get_latest_marks(zones.spark.read.parquet(options.marks)))


def _compact(zones: Zones, options: argparse.Namespace) -> None:
    compact(zones.bronze)


def _requeue(zones: Zones, options: argparse.Namespace) -> None:
    requeue_lost(zones, options.floor)


def _retract(zones: Zones, options: argparse.Namespace) -> None:
    retract_runs(zones, options.first, options.last, options.floor)


def _migrate(zones: Zones, options: argparse.Namespace) -> None:
    migrate_zones(zones, options.to)


def _maintain(zones: Zones, options: argparse.Namespace) -> None:
    for table in map(zones.table, options.tables):
        for folder in maintain(table, options.keep) if table.exists() else []:
            print(f"no longer needed: {folder}")


def _validate(zones: Zones, options: argparse.Namespace) -> None:
    """Ends with an error if a check fails, so that a scheduler holds back what depends on it."""
    checks = run_silver_checks(
        zones.silver.read(), zones.languages.read(), options.floor
    ).collect()
    failed = [
        f"{row.check_name} ({row.violations} rows)" for row in checks if not row.passed
    ]
    if failed:
        raise SystemExit(f"silver fails {', '.join(failed)}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "refinery", description="Refine JSON movie records on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def job(function: Callable, summary: str, *inputs: str) -> argparse.ArgumentParser:
        command = commands.add_parser(function.__name__.lstrip("_"), help=summary)
        command.set_defaults(job=function)
        command.add_argument(
            "--base", required=True, help="folder that holds the zones"
        )
        command.add_argument("--database", help="database to register the tables in")
        command.add_argument(
            "--format", default="parquet", help="file format of new tables"
        )
        if "landing" in inputs:
            command.add_argument(
                "--landing", required=True, help="folder of the JSON files"
            )
        if "floor" in inputs:
            command.add_argument(
                "--floor", type=float, default=BUDGET_FLOOR, help="least budget"
            )
        return command

    command = job(
        _refresh, "rebuild all zones from a landing folder", "landing", "floor"
    )
    command.add_argument(
        "--infer-schema", action="store_true", help="keep undeclared fields"
    )
    command.add_argument(
        "--allow-empty", action="store_true", help="go on without any record"
    )

    command = job(_ingest, "overwrite bronze from exactly the listed files", "landing")
    command.add_argument(
        "--list", required=True, type=Path, help="paths in the folder, one a line"
    )

    command = job(_increment, "add unseen deliveries to all zones", "floor")
    command.add_argument(
        "--deliveries", required=True, help="Parquet with movies and arrived_at"
    )

    command = job(_load, "load and repair what waits in bronze", "floor")
    command.add_argument("--mode", choices=["append", "overwrite"], default="append")
    command.add_argument(
        "--resume", action="store_true", help="finish the last run instead"
    )

    command = job(_watch, "stream a landing folder into bronze", "landing")
    command.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)

    job(_rejects, "keep the landed files that cannot be read in full", "landing")
    job(_recover, "add the records that damaged files still hold to bronze", "landing")

    command = job(_mark, "merge status marks into bronze")
    command.add_argument(
        "--marks", required=True, help="Parquet in the shape of status_marks"
    )

    job(_compact, "rewrite bronze with each record once")
    job(_requeue, "send the loaded records that silver has lost back to 'new'", "floor")

    command = job(_retract, "take back the ingest runs of some days", "floor")
    for name in ("--first", "--last"):
        command.add_argument(
            name, required=True, type=date.fromisoformat, help="as 2024-03-31"
        )

    command = job(_migrate, "move the zone tables to another file format")
    command.add_argument(
        "--to", required=True, help="a file format of Spark's, such as orc"
    )

    command = job(
        _maintain, "merge small appends, and list the folders that may be deleted"
    )
    command.add_argument("--keep", type=int, default=2, help="versions to keep")
    command.add_argument(
        "--tables", nargs="+", default=list(TABLE_NAMES), help="folder names"
    )

    job(_validate, "check silver, and fail if it is not fit to publish", "floor")

    commands.add_parser("list", help="list the named queries")
    command = commands.add_parser("query", help="run a named query over a data folder")
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument("--data", required=True, help="folder of <table>.parquet")
    command.add_argument(
        "--out", help="new folder for the result; without it, show the first rows"
    )
    return parser
