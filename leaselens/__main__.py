"""Run a job by name: ``python -m leaselens JOB --data-dir ... [--output-dir ...]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from leaselens.catalog import find_jobs
from leaselens.session import build_session
from leaselens.sources.store import Store


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each directory, scalar or tuple parameter."""
    parser = argparse.ArgumentParser(
        prog="leaselens", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result-dir", help="write the job's result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="otherwise print this many rows (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one of ``jobs`` (the listing jobs by default), write or show its result, and print its output paths."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, result_dir, num_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leaselens").setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(num_rows)
    if options.get("output_dir"):
        store = Store(spark, options["output_dir"])
        for name in store:
            print(f"{name}: {', '.join(store.paths(name))}")


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if parameter.name.endswith("_dir"):
            parser.add_argument(flag, required=default is parameter.empty)
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif isinstance(default, (int, float, str)):
            parser.add_argument(flag, type=type(default), **common_kwargs)
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="+", type=type(default[0]), **common_kwargs)


if __name__ == "__main__":
    main()
