"""Command-line interface. Each job is a subcommand whose options come from the job function's parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quayside import jobs, models, plans, streaming
from quayside.scratch import discarding_intermediates
from quayside.session import DELTA_SETTINGS, build_session, object_store_settings
from quayside.sinks.files import overwrite_folder
from quayside.storage import join_path

Job = Callable[..., DataFrame]

JOB_PACKAGES = (jobs, plans, models, streaming)

_COMMON_PARAMETERS = ("spark", "folder", "output")

# Help text for options shared by several jobs. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "columns": 'the schema, like "id bigint, name string"',
    "file_format": "format of the table's files",
    "files": "number of output files; by default every task writes its own",
    "interval": 'keep looking for new files this often, like "1 minute"; by default stop when all are read',
    "max_files": "most files in one batch; by default a batch is sized to fill the cluster",
    "multiline": "records may span several lines",
    "rank_error": "share of the rows by which a quantile's rank may be off",
    "rename": "columns to rename, each as OLD=NEW",
    "schema": "name of the catalog schema; its tables all lie in one output folder",
    "table": "name of the table",
    "top": "length of each list",
    "training_end": "first day that is not learned from",
    "vocabulary_size": "most words in the vocabulary",
}


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Discover public functions in the given packages or modules that take ``spark`` and ``folder`` first."""
    jobs_by_name = {}
    for package in packages:
        submodules = pkgutil.iter_modules(
            getattr(package, "__path__", []), f"{package.__name__}."
        )
        for module in [
            package,
            *(importlib.import_module(submodule.name) for submodule in submodules),
        ]:
            for name, function in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "folder"]
                if (
                    has_job_signature
                    and function.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Load, check, clean and analyse data."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_common_options(subparser, job)
        for parameter in _job_specific_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _job_specific_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in _COMMON_PARAMETERS
    ]


def _add_common_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    output_param = inspect.signature(job).parameters.get("output")
    output_required = (
        output_param is not None and output_param.default is output_param.empty
    )
    subparser.add_argument(
        "--input", required=True, help="folder of tables or delivered files"
    )
    subparser.add_argument(
        "--output",
        required=output_required,
        help="folder for all results; else show a preview",
    )
    subparser.add_argument(
        "--format",
        default="parquet",
        help="format of <output>/result (default: parquet)",
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows in the preview (default: 20)"
    )
    subparser.add_argument(
        "--wide", action="store_true", help="do not shorten values in the preview"
    )
    subparser.add_argument(
        "--s3-endpoint", help="S3-compatible store that serves s3a:// paths"
    )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    help_text = _OPTION_HELP.get(parameter.name, "")
    if annotation is bool:
        subparser.add_argument(flag, action="store_true", help=help_text)
        return
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    subparser.add_argument(
        flag,
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        required=required,
        default=default,
        help=f"{help_text} (default: %(default)s)" if default else help_text,
    )


def _session_settings(args: argparse.Namespace) -> dict[str, str]:
    s3_conf = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    delta_conf = (
        DELTA_SETTINGS
        if "delta" in (args.format, getattr(args, "file_format", None))
        else {}
    )
    return s3_conf | delta_conf | dict(args.conf)


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run the job selected on the command line, then write or preview its result."""
    args = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)

    job, output = args.job, args.output
    spark = build_session(job.__name__, _session_settings(args))
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _job_specific_parameters(job)
    }
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = output

    with discarding_intermediates(spark):
        result_df = job(spark, args.input, **job_kwargs)
        if not output:
            result_df.printSchema()
            result_df.show(args.show, truncate=not args.wide)
        elif not getattr(job, "stores_result", False):
            overwrite_folder(result_df, join_path(output, "result"), args.format)
