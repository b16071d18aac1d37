"""Run a job from the command line: ``python -m tablework JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from tablework.plans.registry import discover_jobs
from tablework.session import get_session
from tablework.storage.store import Store


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {assignment!r}")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and show or store its result. List the available jobs if no name is given."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tablework", description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?", metavar="JOB")
    parser.add_argument(
        "--data", metavar="FOLDER", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--target",
        metavar="FOLDER",
        help="where the job keeps its tables; reuse it to resume",
    )
    parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(
            f"unknown job {args.job!r}; run without arguments to list the jobs"
        )
    if args.data is None:
        parser.error("--data is required")

    job, parameters = jobs[args.job], dict(args.set)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(parameters.keys() - accepted):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown)}; it takes: {', '.join(accepted) or 'none'}"
        )
    if "target" in accepted:
        parameters.setdefault("target", args.target)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablework").setLevel(logging.INFO)
    spark = get_session(args.master)
    result = job(spark, args.data, **parameters)
    if args.target and "target" not in accepted:
        result = Store(spark, args.target).replace(args.job, result)
    result.show(truncate=40)


if __name__ == "__main__":
    main()
