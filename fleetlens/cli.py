"""Command-line interface: ``python -m fleetlens JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from fleetlens import plans
from fleetlens.session import build_session

Job = Callable[..., DataFrame]

_JSON = {"type": json.loads, "metavar": "JSON"}

# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_OPTION_TYPES = {
    "str": {},
    "TimeBound": {"metavar": "TIME"},
    "Predicate": {"metavar": "SQL"},
    "HashFunction": {"metavar": "NAME"},
    "Mapping[str, str]": _JSON,
    "Mapping[str, Predicate]": _JSON,
    "Mapping[str, Sequence[str]]": _JSON,
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "bytes": {"type": lambda path: Path(path).read_bytes(), "metavar": "FILE"},
    "timedelta": {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    "Sequence[str]": {"nargs": "*"},
    "Sequence[int]": {"nargs": "*", "type": int},
}


def discover_jobs() -> dict[str, Job]:
    """Return all job functions in :mod:`fleetlens.plans`, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.ispkg:
            continue
        for name, value in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.name
                and name[0] != "_"
            ):
                jobs[name] = value
    return jobs


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    command.set_defaults(job=job)
    command.add_argument("data_dir", help="folder of input tables")
    command.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    command.add_argument("--save", metavar="FOLDER", help="write the result as Parquet")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_spec = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **arg_spec)
        elif arg_spec is not None:
            flag = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                flag, default=parameter.default, help="[%(default)s]", **arg_spec
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="fleetlens")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and show its first rows, or write the result as Parquet if ``--save`` is set."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, cores, output_dir = (options.pop(name) for name in ("job", "local", "save"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    result_df = job(build_session(cores), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
