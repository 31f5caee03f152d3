"""Command-line interface: run a job and print the first rows of its result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from types import ModuleType

from pyspark.sql import DataFrame

from cartorio import plans, streaming
from cartorio.operators.panel import PanelFilter
from cartorio.session import build_session
from cartorio.storage import materialize

JobFunction = Callable[..., DataFrame]

# Converters for options whose types JSON cannot represent.
_OPTION_CONVERTERS = {
    "keep": lambda criteria: PanelFilter(**criteria),
    "lateness": lambda minutes: timedelta(minutes=minutes),
}


def jobs() -> dict[str, JobFunction]:
    """Return the jobs defined in ``plans`` and ``streaming``, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, JobFunction]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        value = json.loads(value)
    except json.JSONDecodeError:
        pass
    return name, (
        _OPTION_CONVERTERS[name](value) if name in _OPTION_CONVERTERS else value
    )


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, JobFunction] | None = None,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    available = available or jobs()
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(available.items())
    )
    parser = argparse.ArgumentParser(
        prog="cartorio",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available, metavar="job")
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        help="the job's parameters, as name=text or name=JSON",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless run through spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    args = parser.parse_args(argv)

    job = available[args.job]
    options = dict(args.options)
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result_df = job(build_session(args.master), args.data_dir, **options)
    (materialize(result_df, args.save) if args.save else result_df).show(
        args.rows, truncate=False
    )
