"""Check dependencies, load and audit silver tables, or run a job on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from sluice.defaults import CONCURRENCY, LOADER_TIMEOUT_SECONDS
from sluice.loading.audit import AuditLog, with_record_text
from sluice.loading.control_tables import (
    ControlTables,
    TableNames,
    profile_control_tables,
    set_up_control_tables,
)
from sluice.loading.ingest import StatusIngestor
from sluice.loading.outcomes import LoadFailed
from sluice.loading.restart import RestartableRun
from sluice.loading.transformations import Transformer
from sluice.loading.workflow import SELECTION_CRITERIA, Workflow
from sluice.plans.worklist import extract_worklist_entries
from sluice.registry import AREAS, Job, get_all_jobs, get_area_jobs
from sluice.schemas import CONFIG, DEPENDENCIES, STATUS_FEED, STATUS_LOG
from sluice.session import build_session
from sluice.sources.database import Database
from sluice.sources.inputs import read_file

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a load left any target unloaded."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluice").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadFailed as exc:
        _write_or_show(exc.outcomes, options)
        print(exc, file=sys.stderr)
        return 1
    return 0


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=160)


def _open_control_database(options: argparse.Namespace) -> tuple[Database, TableNames]:
    names = TableNames(**{role: table.lower() for role, table in options.table})
    return Database(build_session(), options.control, options.control_database), names


def _setup(options: argparse.Namespace) -> None:
    database, names = _open_control_database(options)
    control = ControlTables(
        read_file(database.spark, options.dependencies, DEPENDENCIES),
        read_file(database.spark, options.config, CONFIG),
        read_file(database.spark, options.bronze_status, STATUS_LOG),
    )
    set_up_control_tables(database, control, names)
    _write_or_show(profile_control_tables(database, names), options)


def _workflow(options: argparse.Namespace, transformer: Transformer | None) -> Workflow:
    database, names = _open_control_database(options)
    control = ControlTables.read(database, names)
    audit = AuditLog(database, names.audit)
    return Workflow(
        control,
        audit,
        transformer,
        options.concurrency,
        options.strict,
        options.chained,
    )


def _select_targets(
    options: argparse.Namespace, workflow: Workflow
) -> DataFrame | None:
    if options.worklist:
        return extract_worklist_entries(build_session().read.parquet(options.worklist))
    return workflow.targets_in_need(options.only) if options.only else None


def _transformer(options: argparse.Namespace) -> Transformer:
    silver = Database(build_session(), options.silver, options.silver_database)
    loaders = pkgutil.resolve_name(options.loaders)
    return Transformer(silver, dict(options.bronze), loaders, options.loader_timeout)


def _plan(options: argparse.Namespace) -> None:
    workflow = _workflow(options, transformer=None)
    _write_or_show(workflow.plan(_select_targets(options, workflow)), options)


def _run(options: argparse.Namespace) -> None:
    if options.target is not None and (options.worklist or options.only):
        raise SystemExit("--target cannot be combined with --worklist or --only")
    if options.ungated and options.target is None:
        raise SystemExit("--ungated needs --target")
    workflow = _workflow(options, None if options.stubs else _transformer(options))
    if options.target is not None:
        outcomes = workflow.run_one(options.target, gated=not options.ungated)
    elif options.run_id:
        outcomes = RestartableRun(workflow, options.run_id).attempt(
            _select_targets(options, workflow)
        )
    else:
        outcomes = workflow.run(_select_targets(options, workflow))
    _write_or_show(outcomes, options)


def _ingest(options: argparse.Namespace) -> None:
    spark = build_session()
    ingestor = StatusIngestor(spark, options.control)
    ingestor.record(read_file(spark, options.feed, STATUS_FEED))
    _write_or_show(ingestor.verdicts().groupBy("verdict").count(), options)


def _audit(options: argparse.Namespace) -> None:
    database, names = _open_control_database(options)
    _write_or_show(with_record_text(AuditLog(database, names.audit).read()), options)


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, job in get_area_jobs(area).items():
            print(f"  {name:<28} {inspect.getdoc(job)}")


def _job(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.name]
    parameters = {
        name: _parse_job_parameter(job, name, text) for name, text in options.set
    }
    _write_or_show(job(build_session(), options.data, **parameters), options)


def _parse_job_parameter(job: Job, name: str, text: str) -> object:
    """Convert ``text`` to the type of the job parameter's default value."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}, only {list(defaults)}"
        )
    match defaults[name]:
        case datetime():
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
        case date():
            return date.fromisoformat(text)
        case tuple():
            return tuple(text.split(","))
        case int() | float() as number:
            return type(number)(text)
    return text


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_KEY_VALUE_KWARGS = {"type": _assignment, "action": "append", "default": []}


def _add_output(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--out", help="new folder for the whole result; else its start is shown"
    )


def _add_control(command: argparse.ArgumentParser) -> None:
    roles = ", ".join(vars(TableNames()))
    command.add_argument(
        "--control", required=True, help="folder of the control database"
    )
    command.add_argument("--control-database", help="its name in the catalog")
    command.add_argument(
        "--table", metavar="ROLE=NAME", help=f"rename {roles}", **_KEY_VALUE_KWARGS
    )


def _add_content(command: argparse.ArgumentParser) -> None:
    for flag in ("--dependencies", "--config", "--bronze-status"):
        command.add_argument(
            flag, required=True, metavar="PATH", help="Parquet, .csv or .jsonl"
        )


def _add_feed(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--control", required=True, help="folder of the control database"
    )
    command.add_argument(
        "--feed", required=True, metavar="PATH", help="the raw messages"
    )


def _add_selection(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="gate on the latest reports"
    )
    command.add_argument(
        "--chained", action="store_true", help="follow links between targets"
    )
    targets = command.add_mutually_exclusive_group()
    targets.add_argument(
        "--worklist", metavar="PARQUET", help="targets from a worklist job"
    )
    targets.add_argument(
        "--only", choices=SELECTION_CRITERIA, help="only the targets that need a load"
    )
    command.set_defaults(concurrency=CONCURRENCY)


def _add_execution(command: argparse.ArgumentParser) -> None:
    destination = command.add_mutually_exclusive_group(required=True)
    destination.add_argument("--silver", help="folder of the silver database")
    destination.add_argument(
        "--stubs", action="store_true", help="audit without transforming"
    )
    command.add_argument("--silver-database", help="its name in the catalog")
    command.add_argument(
        "--bronze", metavar="NAME=PATH", help="a bronze table", **_KEY_VALUE_KWARGS
    )
    command.add_argument(
        "--loaders",
        default="sluice.loading.loaders:LOADERS",
        help="MODULE:NAME of the loaders",
    )
    command.add_argument(
        "--loader-timeout",
        type=float,
        default=LOADER_TIMEOUT_SECONDS,
        metavar="SECONDS",
    )
    command.add_argument("--concurrency", type=int, help="transformations at a time")
    command.add_argument(
        "--ungated", action="store_true", help="load --target without the gate"
    )
    scope = command.add_mutually_exclusive_group()
    scope.add_argument(
        "--target", help="handle this silver table instead of a worklist"
    )
    scope.add_argument(
        "--run-id", help="skip the targets that this run has completed already"
    )


def _add_job(command: argparse.ArgumentParser) -> None:
    command.add_argument("name", choices=get_all_jobs(), metavar="NAME")
    command.add_argument(
        "--data", required=True, help="folder of the tables, or catalog:DATABASE"
    )
    command.add_argument(
        "--set", metavar="NAME=VALUE", help="a job parameter", **_KEY_VALUE_KWARGS
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, summary: str, *option_groups: Callable
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)

    common = (_add_control, _add_output)
    add_command(
        "setup", _setup, "create and fill the control tables", *common, _add_content
    )
    add_command(
        "ingest",
        _ingest,
        "record loader messages in the status log",
        _add_feed,
        _add_output,
    )
    add_command("plan", _plan, "say what a run would do", *common, _add_selection)
    add_command(
        "run",
        _run,
        "gate, transform and audit",
        *common,
        _add_selection,
        _add_execution,
    )
    add_command("audit", _audit, "read the audit table", *common)
    add_command("jobs", _list_jobs, "list the jobs")
    add_command("job", _job, "run one job", _add_job, _add_output)
    return parser
