"""Command-line interface for running jobs from a scheduler. Failed commands exit with status 1."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardmart.catalog import discover_queries
from wardmart.entities import ENTITIES
from wardmart.governance.certify import CertifiedMart
from wardmart.governance.extract import MIN_GROUP_SIZE, publish_research_extract
from wardmart.governance.retention import purge_expired_patients
from wardmart.history import History
from wardmart.incremental.cumulative import CumulativeMart
from wardmart.incremental.reprocess import reprocess_dead_letters
from wardmart.ingest.filing import file_drops
from wardmart.ingest.validation import LOADED, InvalidDropError
from wardmart.plans import commands
from wardmart.plans.backfill import backfill_admissions
from wardmart.plans.catch_up import catch_up
from wardmart.plans.nightly import run_nightly_pipeline
from wardmart.quality.suite import QualityError, verify_mart
from wardmart.reports.publish import publish_reports
from wardmart.session import start_session
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger("wardmart")

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source": {"required": True, "help": "the folder that holds the drop"},
    "run_date": {
        **_DATE_OPTION,
        "default": date.today(),
        "help": "the drop's date (default: today)",
    },
    "archive": {
        "action": "store_true",
        "help": "also keep an archive copy of each file",
    },
    "database": {"help": "also publish the models as named tables in this database"},
    "strict": {
        "action": "store_true",
        "help": "also require the columns in their usual order",
    },
    "first": {
        **_DATE_OPTION,
        "default": date.min,
        "help": "the oldest run date to read",
    },
    "last": {
        **_DATE_OPTION,
        "default": date.max,
        "help": "the newest run date to read",
    },
    "retention_days": {
        "type": int,
        "required": True,
        "help": "how long an unseen patient is kept",
    },
    "secret_file": {
        "type": Path,
        "required": True,
        "help": "the key from which pseudonyms follow",
    },
    "smallest_group": {
        "type": int,
        "default": MIN_GROUP_SIZE,
        "help": "patients per combination",
    },
}


def _run_nightly_load(warehouse: Warehouse, **options) -> None:
    validation_result = run_nightly_pipeline(warehouse, **options).verdict
    if validation_result.status != LOADED:
        raise InvalidDropError(validation_result)


def _run_accumulate(warehouse: Warehouse, run_date: date) -> None:
    validation_result = CumulativeMart(warehouse).add_drop(run_date)
    if not validation_result.passed:
        raise InvalidDropError(validation_result)


def _run_certify(warehouse: Warehouse) -> None:
    raw_dfs = {
        entity: warehouse.records(entity).read(required=True) for entity in ENTITIES
    }
    CertifiedMart(warehouse).rebuild(raw_dfs)


def _run_release(warehouse: Warehouse, secret_file: Path, smallest_group: int) -> None:
    history = History(warehouse.spark, warehouse.history_folder)
    input_dfs = history.stays, history.patients, history.treatments
    publish_research_extract(
        warehouse, *input_dfs, secret_file.read_bytes(), smallest_group
    )


def _run_purge(warehouse: Warehouse, **options) -> None:
    purge_expired_patients(warehouse, **options).show()


class _Command(NamedTuple):
    job: Callable
    options: list[str]
    help: str


# Each job takes a warehouse, followed by its options as keyword arguments.
_COMMANDS = {
    "night": _Command(
        _run_nightly_load,
        ["source", "run_date", "archive", "database", "strict"],
        "land, validate and load a drop, then rebuild and test the star schema",
    ),
    "land": _Command(
        commands.land, ["source", "run_date", "archive"], "copy a drop's files in"
    ),
    "validate": _Command(
        commands.validate, ["run_date", "strict"], "check a drop's headers"
    ),
    "load": _Command(
        commands.load_alone, ["run_date"], "replace the staging tables with a drop"
    ),
    "build": _Command(
        commands.publish, ["run_date", "database"], "rebuild the star schema"
    ),
    "test": _Command(verify_mart, [], "run the quality checks on the star schema"),
    "reports": _Command(publish_reports, [], "store the standing reports"),
    "file": _Command(
        file_drops, ["first", "last"], "add valid drops to the record history"
    ),
    "catch-up": _Command(catch_up, [], "load all landed drops that aren't loaded yet"),
    "backfill": _Command(
        backfill_admissions, ["first", "last"], "rebuild the admission history"
    ),
    "reprocess": _Command(
        reprocess_dead_letters, [], "retry dead letters with more date formats"
    ),
    "accumulate": _Command(
        _run_accumulate, ["run_date"], "merge a drop into the cumulative mart"
    ),
    "certify": _Command(
        _run_certify, [], "publish the history's rows that pass all checks"
    ),
    "release": _Command(
        _run_release, ["secret_file", "smallest_group"], "write the research extract"
    ),
    "purge": _Command(
        _run_purge, ["retention_days", "database"], "erase expired patients for good"
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (_, options, summary) in _COMMANDS.items():
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.add_argument(
            "--warehouse", required=True, help="the root folder of all output"
        )
        for option in options:
            command_parser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS[option]
            )
    subparsers.add_parser("queries", help="list the ready-made queries")
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show its start"
    )
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    if args.command in _COMMANDS:
        job, options, _ = _COMMANDS[args.command]
        job(
            Warehouse(spark, args.warehouse),
            **{name: getattr(args, name) for name in options},
        )
        return
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run(start_session(f"wardmart {args.command}"), args)
    except (OSError, InvalidDropError, QualityError) as error:
        log.error("%s", error)
        return 1
    return 0
