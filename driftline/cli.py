"""Run a job from the command line. Its keyword-only parameters are exposed as CLI options."""

import argparse
import dataclasses
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from driftline import __version__
from driftline.catalog import JOBS, Job
from driftline.scratch import cleanup_scratch
from driftline.session import build_session
from driftline.sources.output import Output

log = logging.getLogger(__name__)

_SCALAR_TYPES = (str, int, float)


def build_parser(
    jobs: Mapping[str, Job] = JOBS, name: str = "driftline"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=name)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "").replace(":func:", "")
        subparser = subparsers.add_parser(
            job_name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input_dir", help="the folder of the input tables")
        subparser.add_argument("output_dir", help="the folder for the results")
        subparser.add_argument(
            "--show", type=int, default=10, help="rows of the result to print"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        _add_options(subparser, job)
    return parser


def run(
    spark: SparkSession, args: argparse.Namespace, jobs: Mapping[str, Job] = JOBS
) -> None:
    """Run the selected job. If it takes no ``output_dir``, write its result under the job name."""
    job = jobs[args.job]
    options = _read_options(args, job)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input_dir, args.output_dir, **options)
    else:
        df = job(spark, args.input_dir, **options)
        result = Output(spark, args.output_dir).table(args.job, df)
    if args.show:
        result.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    name: str = "driftline",
) -> None:
    """Parse the command line, run the job and clean up its intermediate tables."""
    args = build_parser(jobs, name).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("driftline").setLevel(logging.INFO)
    start_time = time.monotonic()
    with build_session(f"driftline {args.job}", dict(args.conf)) as spark:
        try:
            run(spark, args, jobs)
        finally:
            cleanup_scratch(spark)
    log.info("%s finished in %.0f s", args.job, time.monotonic() - start_time)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _get_keyword_only_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        param for param in parameters if param.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_keyword_only_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif argument_kwargs := _get_argument_kwargs(parameter.annotation):
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
                **argument_kwargs,
            )


def _get_argument_kwargs(annotation: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type, or None if it cannot be set from the CLI."""
    if isinstance(annotation, UnionType):
        return _get_argument_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is tuple:
        return {"nargs": len(get_args(annotation))}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    return {"type": annotation} if annotation in _SCALAR_TYPES else None


def _read_options(args: argparse.Namespace, target: Callable) -> dict[str, object]:
    options = {}
    for parameter in _get_keyword_only_parameters(target):
        name = parameter.name
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation):
            options[name] = annotation(**_read_options(args, annotation))
        elif name in args:
            options[name] = getattr(args, name)
    return options
