"""The command line: ``python -m axlehouse --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from axlehouse.functions.masking import ANALYST
from axlehouse.jobs import discover_jobs
from axlehouse.plans.diagnostics import get_latest_runs
from axlehouse.plans.loads import list_files, validate_stages
from axlehouse.session import build_session
from axlehouse.sources.landing import FEEDS, Feed, LandingTable
from axlehouse.sources.stages import FolderStage, Stage
from axlehouse.streaming.tasks import DEFAULT_INTERVAL
from axlehouse.warehouse.layout import Warehouse
from axlehouse.warehouse.live import LiveWarehouse
from axlehouse.warehouse.refresh import full_refresh

Arguments = argparse.Namespace

OPTION_TYPES = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def jobs(args: Arguments) -> None:
    """List the jobs that run on a data folder."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {_docstring_summary(job)}")


def run(args: Arguments) -> DataFrame:
    """Run one job on a data folder."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job!r}; see the command 'jobs'")
    texts = dict(args.set) | ({"output": args.output} if args.output else {})
    options = {name: _parse_option(job, name, text) for name, text in texts.items()}
    return job(build_session(), args.data_dir, **options)


def _parse_option(job: Callable, name: str, text: str) -> object:
    """Convert ``text`` to the type that the job declares for its parameter ``name``."""
    declared = get_type_hints(job).get(name)
    for kind in get_args(declared) or [declared]:
        if kind in OPTION_TYPES:
            return OPTION_TYPES[kind](text)
    raise SystemExit(f"{job.__name__} has no option {name!r} that can be given as text")


def files(args: Arguments) -> DataFrame:
    """List the staged files and the table that each is meant for."""
    return list_files(_stages(args))


def validate(args: Arguments) -> DataFrame:
    """Count the good and bad lines of each staged file, without loading it."""
    return validate_stages(_stages(args))


def load(args: Arguments) -> DataFrame:
    """Load new CSV files into a table of any schema, and show its load history."""
    spark = build_session()
    feed = Feed(
        args.table, "csv", args.pattern, StructType.fromDDL(args.schema), args.multiline
    )
    table = LandingTable(spark, f"{args.root}/{args.table}", feed)
    table.load(FolderStage(spark, args.stage))
    return table.history()


def refresh(args: Arguments) -> DataFrame:
    """Rebuild a warehouse from the staged files, and show its alerts."""
    warehouse = _build_warehouse(args)
    full_refresh(warehouse, _stages(args))
    return warehouse.view("vw_active_alerts")


def live(args: Arguments) -> None:
    """Feed arriving files into a warehouse, until stopped or just once."""
    running = LiveWarehouse(_build_warehouse(args), _stages(args))
    running.warehouse.publish()
    if args.once:
        running.catch_up()
        return
    try:
        running.resume(args.every)
        running.warehouse.spark.streams.awaitAnyTermination()
    finally:
        running.suspend()


def backfill(args: Arguments) -> None:
    """Rebuild a warehouse's processed readings from its landed documents."""
    _build_warehouse(args).backfill()


def compact(args: Arguments) -> DataFrame:
    """Merge the small files of a suspended warehouse's readings, and show each day's files."""
    readings = _build_warehouse(args).readings
    readings.compact()
    return readings.file_statistics().orderBy("day", ascending=False)


def snapshot(args: Arguments) -> DataFrame:
    """Rebuild and show a warehouse's wide table, which also has positions and fault codes."""
    warehouse = _build_warehouse(args)
    warehouse.refresh_snapshot()
    return warehouse.snapshot.read()


def sql(args: Arguments) -> DataFrame:
    """Query a warehouse's reporting views as a role."""
    warehouse = _build_warehouse(args)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.publish(args.role))
    return warehouse.spark.sql(args.statement)


def rejects(args: Arguments) -> DataFrame:
    """Show the lines that a landing table's last load rejected. For the admin role only."""
    return _build_warehouse(args).landing[args.table].last_rejects(args.role)


def runs(args: Arguments) -> DataFrame:
    """Show the most recent runs of a warehouse's pipes and tasks."""
    return get_latest_runs(_build_warehouse(args).log.read(), args.rows)


def superseded(args: Arguments) -> None:
    """List the folders of a warehouse that hold only replaced rows, one on each line."""
    for table in _build_warehouse(args).tables.values():
        for folder in table.superseded():
            print(folder)


def _build_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.root, args.namespace, args.history)


def _stages(args: Arguments) -> dict[str, Stage]:
    spark = build_session()
    return {"csv": FolderStage(spark, args.csv), "json": FolderStage(spark, args.json)}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    result.add_argument("--save", help="a new folder for the whole result, as Parquet")
    stages = argparse.ArgumentParser(add_help=False)
    stages.add_argument(
        "--csv", required=True, help="the folder of vehicle and maintenance files"
    )
    stages.add_argument("--json", required=True, help="the folder of telemetry files")
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("root", help="the folder of the warehouse")
    warehouse.add_argument("--namespace", default="fleet")
    warehouse.add_argument(
        "--history", help="the data folder that the warehouse starts from"
    )
    role = argparse.ArgumentParser(add_help=False)
    role.add_argument("--role", default=ANALYST)

    parser = argparse.ArgumentParser(
        prog="axlehouse", description="A fleet warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=_docstring_summary(command), parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(jobs)
    options = add(run, result)
    options.add_argument("job")
    options.add_argument("data_dir")
    options.add_argument(
        "--output", help="where the job keeps its tables from run to run"
    )
    options.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option",
    )
    add(files, stages, result)
    add(validate, stages, result)
    options = add(load, result)
    options.add_argument("root", help="the folder that holds the table")
    options.add_argument("table")
    options.add_argument("--stage", required=True, help="the folder of the files")
    options.add_argument(
        "--schema", required=True, help="such as 'id bigint, sold_on date'"
    )
    options.add_argument(
        "--pattern", default=".*[.]csv", help="a regular expression for the path"
    )
    options.add_argument(
        "--multiline", action="store_true", help="allow quoted line breaks"
    )
    add(refresh, warehouse, stages, result)
    options = add(live, warehouse, stages)
    options.add_argument("--every", default=DEFAULT_INTERVAL)
    options.add_argument("--once", action="store_true", help="catch up, then stop")
    add(backfill, warehouse)
    add(compact, warehouse, result)
    add(snapshot, warehouse, result)
    add(sql, warehouse, role, result).add_argument("statement")
    add(rejects, warehouse, role, result).add_argument(
        "table", choices=[f.target for f in FEEDS]
    )
    add(runs, warehouse, result)
    add(superseded, warehouse)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _build_parser().parse_args(argv)
    result = args.command(args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
