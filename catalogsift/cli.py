"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from catalogsift.plans import all_jobs
from catalogsift.session import build_session

# argparse settings by parameter type annotation. Other types are parsed as a single string.
_OPTION_KINDS: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[float]: {"nargs": "+", "type": float},
    Sequence[Sequence[str]]: {"nargs": "+", "action": "append"},
}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
    description: str = "Search and analyse the catalogs of many databases.",
) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, which defaults to all catalog jobs."""
    parser = argparse.ArgumentParser("catalogsift", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs or all_jobs()).items()):
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("snapshot", help="the folder that holds <table>.parquet")
        for parameter in _get_job_options(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}",
                **_OPTION_KINDS.get(parameter.annotation, {}),
            )
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--master", help="such as local[8]; leave out under spark-submit"
        )
        run_group.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        run_group.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )
        run_group.add_argument(
            "--show", type=int, default=50, help="rows to print without --save"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and save or print its result."""
    option_names = [parameter.name for parameter in _get_job_options(args.job)]
    job_kwargs = {name: getattr(args, name) for name in option_names if name in args}
    result_df = args.job(spark, args.snapshot, **job_kwargs)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the job in its own Spark session."""
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    with build_session(args.master) as spark:
        try:
            run(spark, args)
        except ValueError as error:
            parser.exit(2, f"{parser.prog}: error: {error}\n")


def _get_job_options(job: Any) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
