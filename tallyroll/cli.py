"""Run any job from the command line: ``python -m tallyroll JOB ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyroll.errors import RosterError
from tallyroll.plans import (
    audit,
    cycle,
    estimates,
    files,
    ingest,
    linkage,
    models,
    reports,
    review,
    upkeep,
)
from tallyroll.session import build_session
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.sheets import IfExists
from tallyroll.streaming import alerts, answers, counts, intake
from tallyroll.streaming.runner import Pace

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    cycle,
    ingest,
    audit,
    review,
    upkeep,
    reports,
    linkage,
    estimates,
    models,
)
_STREAMING_MODULES = (intake, counts, alerts, answers)

# Maps each keyword-only job parameter to its CLI flag, help text and argparse settings.
_OPTIONS = {
    "strict": (
        "--strict",
        "stop on a missing file or a conflict",
        {"action": "store_true"},
    ),
    "corrected": (
        "--corrected",
        "apply the returned sheets first",
        {"action": "store_true"},
    ),
    "as_sheets": (
        "--sheets",
        "write the deliverables as CSV files too",
        {"action": "store_true"},
    ),
    "if_exists": (
        "--overwrite",
        "hand out new review queues although there are some already",
        {"action": "store_const", "const": IfExists.REPLACE},
    ),
    "only_invalid": (
        "--replace-valid-ids",
        "let field staff's IDs replace a namesake's valid ID too",
        {"action": "store_false"},
    ),
    "restore_digits": (
        "--ids-as-returned",
        "do not give field staff's IDs back the digits that a spreadsheet dropped",
        {"action": "store_false"},
    ),
    "decisions": (
        "--decisions",
        "where the filled-in alert queue is",
        {"metavar": "PATH"},
    ),
    "corrections": (
        "--corrections",
        "where the completed invalid IDs are",
        {"metavar": "PATH"},
    ),
    "per_program": (
        "--per-program",
        "how many alerts to list per program",
        {"type": int},
    ),
    "seed": ("--seed", "choose another sample", {"type": int}),
    "pace": (
        "--every",
        "keep running, and look for new files this often, as in '1 minute'",
        {"metavar": "INTERVAL", "type": lambda interval: Pace(every=interval)},
    ),
}


def discover_jobs(
    modules: Sequence[ModuleType] = (*_BATCH_MODULES, *_STREAMING_MODULES)
) -> dict[str, Job]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] | None = None) -> int:
    """Run the job named in ``argv`` and return an exit code. ``jobs`` defaults to the roster jobs."""
    jobs = jobs or (
        files.start_review,
        files.finish_review,
        files.correct_from_files,
        *discover_jobs().values(),
    )
    options = vars(_build_parser(jobs).parse_args(argv))
    job, out_dir = options["job"], options["out_dir"]
    parameters = inspect.signature(job).parameters
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(
            spark, **{key: value for key, value in options.items() if key in parameters}
        )
        if out_dir:
            outputs = Outputs(spark, f"{out_dir}/results")
            result = outputs.table(job.__name__).replace(result)
            if options["csv"]:
                outputs.sheet(f"{job.__name__}_csv").write(result, IfExists.REPLACE)
        result.show(truncate=40)
    except RosterError as error:
        print(f"{job.__name__} stopped: {error}", file=sys.stderr)
        return 1
    return 0


def _required_parameters(job: Job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _build_parser(jobs: Iterable[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyroll", description="Count unique participants."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    required = _required_parameters(job)
    if "data_dir" in required:
        parser.add_argument("data_dir", help="the folder that holds the input tables")
    out_dir_nargs = None if "out_dir" in required else "?"
    parser.add_argument(
        "out_dir", nargs=out_dir_nargs, help="where to store outputs and the result"
    )
    if "rosters" in required:
        parser.add_argument(
            "rosters", nargs="+", help="one workbook or folder per program"
        )
    parser.add_argument(
        "--csv", action="store_true", help="store the result as CSV as well"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag, help_text, settings = _OPTIONS[name]
            parser.add_argument(
                flag, dest=name, default=parameter.default, help=help_text, **settings
            )
