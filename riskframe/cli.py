"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.models.settings import Budget
from riskframe.plans import (
    applications,
    details,
    exploration,
    histories,
    ingestion,
    matrices,
    preparation,
    refresh,
    sampling,
    studies,
)
from riskframe.session import build_session, configure_shuffle_partitions
from riskframe.sources.csv_files import LINE_BREAKS_KEY
from riskframe.sources.storage import OutputFolder, get_directory_size
from riskframe.streaming import applications as live_applications
from riskframe.streaming import histories as live_histories

_JOB_MODULES = (
    ingestion,
    exploration,
    details,
    applications,
    histories,
    refresh,
    matrices,
    preparation,
    sampling,
    studies,
    live_histories,
    live_applications,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, source_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result. With ``--output``, also write it there as ``result``."""
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    source_dir = options.pop("source")
    output_dir = options.pop("output")
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    if "rounds" in options:
        options["budget"] = Budget(
            options.pop("rounds"), options.pop("learning_rate"), options.pop("patience")
        )
    spark = build_session(
        options.pop("master"),
        {LINE_BREAKS_KEY: "true"} if options.pop("line_breaks") else None,
    )
    configure_shuffle_partitions(spark, get_directory_size(spark, source_dir))
    result = job(spark, source_dir, **options)
    if output_dir:
        result = OutputFolder(spark, output_dir).write("result", result)
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk features and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source", help="folder with the tables, as <name>.parquet or <name>.csv"
        )
        command.add_argument(
            "--output",
            help="folder for the result and for whatever else the job stores",
        )
        command.add_argument(
            "--master",
            help="Spark master, if neither spark-submit nor spark-defaults.conf names one",
        )
        command.add_argument(
            "--line-breaks", action="store_true", help="quoted CSV text may span lines"
        )
        _add_job_options(command, inspect.signature(job).parameters)
    return parser


def _add_job_options(
    command: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    if "budget" in parameters:
        command.add_argument(
            "--rounds",
            type=_positive,
            help="boosting rounds at most (default: all of the preset's)",
        )
        command.add_argument(
            "--learning-rate",
            type=float,
            help="default: one that suits the number of rounds",
        )
        command.add_argument(
            "--patience",
            type=_positive,
            help="rounds without gain after which boosting stops",
        )
    if "model_dir" in parameters:
        command.add_argument(
            "--model-dir", help="apply this saved model instead of fitting one"
        )
    if "applicant" in parameters:
        command.add_argument("--applicant", type=int, help="the applicant's id")
    if "table" in parameters:
        command.add_argument(
            "--table", default=parameters["table"].default, help="default: %(default)s"
        )
    if "delivery_id" in parameters:
        command.add_argument(
            "--delivery-id",
            default=parameters["delivery_id"].default,
            help="tells equal ones apart",
        )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is no positive whole number")
    return int(text)
