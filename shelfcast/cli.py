"""Command-line interface: ``shelfcast JOB INPUT_DIR [options]``.

Options are generated from each job's keyword parameters, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from shelfcast.cluster import session_builder
from shelfcast.jobs import JOBS
from shelfcast.periods import Months, Weeks
from shelfcast.schedule import Schedule
from shelfcast.streaming.runner import Pace

# Parameters of these types are flattened into one CLI option per field.
_OPTION_GROUPS = (Schedule, Pace)


def _get_optional_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _argparse_kwargs(annotation: type) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing the annotated type."""
    if get_origin(annotation) is UnionType:
        return _argparse_kwargs(get_args(annotation)[0])
    if get_origin(annotation) is tuple:
        item_type = get_args(annotation)[0]
        return {
            "type": lambda text: tuple(map(item_type, text.split(","))),
            "metavar": "A,B,...",
        }
    if get_origin(annotation) is dict:

        def parse_mapping(text: str) -> dict[str, str]:
            return dict(pair.split("=", 1) for pair in text.split(","))

        return {"type": parse_mapping, "metavar": "TABLE=PATH,..."}
    if annotation in (Weeks, Months):

        def parse_period(text: str) -> Weeks | Months:
            start, count = text.split(":")
            return annotation(date.fromisoformat(start), int(count))

        return {"type": parse_period, "metavar": "FIRST_DAY:COUNT"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "DAY"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def _format_option_value(value: object) -> str:
    if isinstance(value, Weeks | Months):
        return f"{value.start}:{value.count}"
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for option in _get_optional_parameters(func):
        if option.annotation in _OPTION_GROUPS:
            _add_options(parser, option.annotation)
        else:
            flag = f"--{option.name.replace('_', '-')}"
            help_text = (
                f"default: {_format_option_value(option.default)}"
                if option.default
                else None
            )
            kwargs = _argparse_kwargs(option.annotation)
            parser.add_argument(flag, default=option.default, help=help_text, **kwargs)


def _build_call_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        option.name: (
            option.annotation(**_build_call_kwargs(option.annotation, args))
            if option.annotation in _OPTION_GROUPS
            else getattr(args, option.name)
        )
        for option in _get_optional_parameters(func)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet instead"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    job = JOBS[args.job]
    job_kwargs = _build_call_kwargs(job, args)
    result_df = job(session_builder().getOrCreate(), args.input_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
