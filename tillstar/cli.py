"""Run one job: ``python -m tillstar JOB SOURCE [options]``.

Exits with 1 if data tests fail or output tables are missing, and with 2 if an input is missing or a
path to be created already exists.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import jobs
from tillstar.plans.build import RunFailedError
from tillstar.session import build_session
from tillstar.sources.connector import Connector, Sink
from tillstar.sources.tables import Schema, StorageFormat
from tillstar.streaming.runner import TriggerConfig

_OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, show or write its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job = jobs()[args.job]
    options = vars(args)
    if "files_per_batch" in options:
        options["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    if "sink_format" in options:
        options["sink"] = _create_sink(spark, args)

    try:
        result, exit_code = (
            job(
                spark,
                args.source,
                **{
                    option.name: options[option.name]
                    for option in _get_job_options(job)
                }
            ),
            0,
        )
    except RunFailedError as error:
        result, exit_code = error.report, 1
    except (FileNotFoundError, FileExistsError) as error:
        logging.getLogger(__package__).error("%s", error)
        return 2
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
    return exit_code


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.add_argument(
            "source", help="the landing area or the folder of raw tables"
        )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--show", type=int, default=40, help="how many rows to show"
        )
        for option in _get_job_options(job):
            _add_option(command, option.name, option.default)
    return parser


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "pace":
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )
    elif name == "sink":
        command.add_argument(
            "--sink-format", help="a file format or a connector, such as orc or jdbc"
        )
        command.add_argument(
            "--sink-dir", help="the folder of tables, for a file format"
        )
        command.add_argument(
            "--sink-option", action="append", default=[], metavar="KEY=VALUE"
        )
    elif isinstance(default, bool):
        command.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default or name == "strict",
        )
    else:
        command.add_argument(
            flag,
            type=_OPTION_PARSERS.get(type(default), str),
            default=default,
            help="default: %(default)s",
        )


def _create_sink(spark: SparkSession, args: argparse.Namespace) -> Sink | None:
    storage = StorageFormat(
        args.sink_format or "parquet",
        dict(option.split("=", 1) for option in args.sink_option),
    )
    if args.sink_dir:
        return Schema(spark, args.sink_dir, storage)
    return Connector(spark, storage) if args.sink_format else None
