"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType

from trug.registry import all_jobs
from trug.session import build_session
from trug.sources.exports import FORMAT_OPTIONS, export

_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}

# Help text for shared parameters. Job-specific parameters are described in each job's docstring.
_HELP_TEXTS = {
    "out_dir": "folder for the tables that the job writes",
    "model_dir": "output folder of the job that wrote the model to use",
    "cutoff": "count only boxes charged after this yyyymmdd date",
    "breadth_limit": "profile customers with more products than this",
    "size_limit": "keep baskets with more labels than this",
    "min_support": "least share of baskets that hold a frequent set",
    "min_confidence": "least confidence of a rule",
    "segment_count": "number of segments to fit",
    "seed": "seed of the clustering's random start",
    "special_box": "variety of the box whose buyers are measured",
    "places": "length of each ranking",
    "follow": "keep running after catching up",
    "files_per_batch": "most files to read in one micro-batch",
    "keep_commits": "remove what this run wrote once its last so many commits do not need it",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and show or export its result. ``jobs`` defaults to ``all_jobs()``."""
    jobs = jobs or all_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = job_arguments(job, vars(args))
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trug").setLevel(logging.INFO)
    result = job(build_session(args.job), args.data_dir, **job_kwargs)
    if args.export:
        result = export(result, args.export, args.export_format)
    if args.show:
        result.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trug", description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--show", type=int, default=10, help="rows to print (default: 10)"
        )
        subparser.add_argument(
            "--export", metavar="FOLDER", help="also write the result here"
        )
        subparser.add_argument(
            "--export-format", choices=FORMAT_OPTIONS, default="parquet"
        )
        for option, option_type, default in _options(job):
            if dataclasses.is_dataclass(option_type):
                for field, hint in typing.get_type_hints(option_type).items():
                    _add_flag(
                        subparser,
                        field,
                        _required_type(hint),
                        getattr(default, field, None),
                    )
            else:
                _add_flag(subparser, option, option_type, default)
    return parser


def job_arguments(job: Callable, parsed_args: dict[str, object]) -> dict[str, object]:
    """Build the job's keyword arguments from parsed flags. Omitted flags keep their defaults."""
    job_kwargs = {}
    for option, option_type, default in _options(job):
        if option in parsed_args:
            job_kwargs[option] = parsed_args[option]
        elif dataclasses.is_dataclass(option_type):
            field_names = [field.name for field in dataclasses.fields(option_type)]
            if overrides := {
                name: parsed_args[name] for name in field_names if name in parsed_args
            }:
                defaults = dataclasses.asdict(default) if default else {}
                job_kwargs[option] = option_type(**defaults | overrides)
    return job_kwargs


def _options(job: Callable) -> list[tuple[str, type, object]]:
    """Return the name, type and default of each parameter after the session and data directory."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        (param.name, _required_type(param.annotation), param.default)
        for param in parameters
    ]


def _required_type(annotation: type) -> type:
    type_args = typing.get_args(annotation)
    return type_args[0] if NoneType in type_args else annotation


def _add_flag(
    parser: argparse.ArgumentParser, name: str, flag_type: type, default: object
) -> None:
    """Add a boolean, scalar or list flag. Parameters of other types can only be set from Python."""
    if flag_type is bool:
        flag_kwargs = {"action": "store_true"}
    elif flag_type in _PARSERS:
        flag_kwargs = {"type": _PARSERS[flag_type]}
    elif typing.get_origin(flag_type) is Sequence:
        flag_kwargs = {"type": _PARSERS[typing.get_args(flag_type)[0]], "nargs": "+"}
    else:
        return
    help_text = _HELP_TEXTS.get(name, "") + (
        f" (default: {default})" if default else ""
    )
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=argparse.SUPPRESS, help=help_text, **flag_kwargs)
