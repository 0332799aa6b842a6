"""Command-line interface: `python -m dataproof JOB DATA_DIR [options]`.

Job parameters with a supported type annotation are exposed as options.
"""

import argparse
import inspect
import logging
import shlex
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from types import NoneType, UnionType
from typing import get_args

import pandas as pd

from dataproof.operators.models.clients import command_model
from dataproof.operators.models.generation import Model
from dataproof.plans.registry import Job, all_jobs
from dataproof.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and either show its result or save it as a new Parquet table."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save_as", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dataproof").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="dataproof")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--save-as", help="write the result here instead of showing it"
        )
        _add_job_options(subparser, job)
    return parser


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_duration(text: str) -> timedelta:
    return pd.Timedelta(text).to_pytimedelta()


_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": _parse_datetime, "metavar": "ISO_TIME"},
    timedelta: {"type": _parse_duration, "metavar": "15min|3h|..."},
    Sequence[str]: {"nargs": "+"},
    Model: {
        "type": lambda command: command_model(shlex.split(command)),
        "metavar": "COMMAND",
    },
}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = next(
                arg for arg in get_args(param_type) if arg is not NoneType
            )
        if param_type in _OPTION_TYPES:
            default = (
                "an offline stand-in" if param_type is Model else parameter.default
            )
            help_text = None if default is None else f"default: {default}"
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(flag, help=help_text, **_OPTION_TYPES[param_type])
