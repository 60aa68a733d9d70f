"""Run a job from the command line: ``python -m waypost JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from waypost.functions.markup import Markers
from waypost.registry import discover_jobs
from waypost.session import build_session
from waypost.sources.tables import SchemaError
from waypost.storage import ChangedInputError, MissingInputError

# Help text for options shared by multiple jobs.
_OPTION_HELP = {
    "out_dir": "folder of the outputs; default: a new one under spark.checkpoint.dir",
    "lines_path": "detail lines to read in place of the table: text files, a store or Parquet",
    "listings_path": "listings to read in place of the table: text files, a store or Parquet",
    "states_path": "text file with one state code per line",
    "layout": "how new listing and detail files are stored: packed, plain or table",
    "carry_forward": "fill a missing county or state with the last one in the file",
    "files_per_batch": "the most input files that one batch takes",
    "poll_seconds": "keep running, and look for new files this often",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="waypost")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if isinstance(default, Markers):
        marker_names = ", ".join(field.name for field in fields(Markers))
        marker_kwargs = {
            "nargs": 2,
            "metavar": ("NAME", "TEXT"),
            "help": f"replace one of: {marker_names}",
        }
        return {"action": _ReplaceMarker, "default": default, **marker_kwargs}
    help_parts = (
        _OPTION_HELP.get(parameter.name),
        None if default is None else "default: %(default)s",
    )
    base_kwargs = {"default": default, "help": "; ".join(filter(None, help_parts))}
    if isinstance(default, bool):
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {**base_kwargs, "type": type(default[0]), "nargs": "+"}
    numeric_types = {int: int, int | None: int, float: float}
    return {**base_kwargs, "type": numeric_types.get(parameter.annotation, str)}


class _ReplaceMarker(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        name, text = values
        if name not in (field.name for field in fields(Markers)):
            parser.error(f"unknown marker: {name}")
        setattr(
            namespace, self.dest, replace(getattr(namespace, self.dest), **{name: text})
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig()
    logging.getLogger("waypost").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"waypost {job.__name__}"), **options)
    except (ChangedInputError, MissingInputError, SchemaError) as error:
        parser.exit(1, f"waypost: {error}\n")
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
