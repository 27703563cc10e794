"""Command-line interface: ``python -m deedflow <job> <source> [options]``. Job parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from deedflow.catalog import JOBS
from deedflow.clock import BUSINESS_ZONE, Clock
from deedflow.session import build_session
from deedflow.streaming.follow import Pace


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if parameter.name == "output":
        parser.add_argument(
            flag, required=True, help="folder in which to publish the new tables"
        )
    elif annotation is Clock:
        parser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="ISO time, UTC by default (default: right now)",
        )
        parser.add_argument(
            "--zone",
            default=BUSINESS_ZONE,
            help="the business's time zone (default: %(default)s)",
        )
    elif annotation is Pace:
        parser.add_argument(
            "--interval",
            help="keep running with a batch this often, such as '1 minute'",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="most input files to take into one batch",
        )
        parser.add_argument(
            "--keep-versions",
            type=int,
            help="remove this run's files that only older versions need",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=annotation, required=True)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = get_args(annotation)[0] if get_args(annotation) else annotation
        parser.add_argument(
            flag,
            type=(
                value_type.fromisoformat
                if value_type in (date, datetime)
                else value_type
            ),
            nargs="*" if get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help="(default: %(default)s)",
        )


def build_parser(catalog: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedflow",
        description="Run one job on an extract or a published snapshot.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in catalog.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "source", help="folder of an extract, or an earlier job's output"
        )
        job_parser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        job_parser.set_defaults(run=job)
        for parameter in _job_parameters(job):
            _add_option(job_parser, parameter)
    return parser


def job_arguments(options: argparse.Namespace) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Clock:
            return Clock(options.now or datetime.now(UTC), options.zone)
        if parameter.annotation is Pace:
            return Pace(
                options.interval, options.files_per_batch, options.keep_versions
            )
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _job_parameters(options.run)
    }


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Callable] = JOBS
) -> None:
    options = build_parser(catalog).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("deedflow").setLevel(logging.INFO)
    result = options.run(
        build_session(f"deedflow {options.job}"),
        options.source,
        **job_arguments(options),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)
