"""Command-line interface. All arguments are validated before starting Spark or reading data."""

import inspect
import logging
import re
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from touchtrail.catalogue import discover_jobs
from touchtrail.functions.paths import DEFAULT_NOTATION
from touchtrail.functions.text import BLANKS
from touchtrail.functions.times import DATE_PATTERN
from touchtrail.plans.path_reports import (
    run_frequency_report,
    run_share_report,
    run_timeline_export,
)
from touchtrail.scope import ReportScope

Runner = Callable[[SparkSession], DataFrame]

_REPORTS = {
    "timelines": (run_timeline_export, "export each conversion's path and touch times"),
    "frequency": (
        run_frequency_report,
        "count converting paths, and export the timelines",
    ),
    "share": (run_share_report, "report each path's successes, failures and share"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, or exit with a usage message if an argument is missing or malformed."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    result_dir = options.pop("result", None)
    if command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        run = (
            _build_job_runner(**options)
            if command == "run"
            else _build_report_runner(command, **options)
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = run(_get_spark_session(command))
    if result_dir:
        result_df.write.parquet(result_dir)
    elif command == "run":
        result_df.show(truncate=60)


def _build_report_runner(
    command: str, inputs: Sequence[str], output: str, **scope: Any
) -> Runner:
    if command == "share" and "lookback_start" not in scope:
        scope |= {"lookback_start": None, "open_ended": True}
    report_func, _ = _REPORTS[command]
    scope["notation"] = _apply_options(DEFAULT_NOTATION, scope)
    return partial(
        report_func, scope=ReportScope(**scope), inputs=inputs, output_prefix=output
    )


def _build_job_runner(job: str, **options: Any) -> Runner:
    """Apply options to the job's scope, study or notation and bind the rest as keyword arguments."""
    job_func = discover_jobs()[job]
    parameters = inspect.signature(job_func).parameters
    for name in parameters.keys() & {"scope", "study", "notation"}:
        options[name] = _apply_options(parameters[name].default, options)
    if unknown_options := sorted(options.keys() - parameters.keys()):
        raise ValueError(f"{job} does not take: {', '.join(unknown_options)}")
    return partial(job_func, **options)


def _apply_options[Settings](defaults: Settings, options: dict[str, Any]) -> Settings:
    """Copy a dataclass, recursively overriding its fields with values popped from ``options``."""
    default_values = {
        field.name: getattr(defaults, field.name) for field in fields(defaults)
    }
    updated_values = {
        name: (
            _apply_options(value, options)
            if is_dataclass(value)
            else options.pop(name, value)
        )
        for name, value in default_values.items()
    }
    return replace(defaults, **updated_values)


def _get_spark_session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"touchtrail {command}")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "touchtrail", description="Customer-journey analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (_, help_text) in _REPORTS.items():
        report_parser = subparsers.add_parser(
            name, help=help_text, argument_default=SUPPRESS
        )
        _add_scope_options(report_parser, required=True)
        add_option = partial(report_parser.add_argument, required=True)
        add_option(
            "--inputs",
            "--flat_path",
            type=_parse_text_list,
            help="Parquet files, folders or patterns",
        )
        add_option(
            "--output",
            "--output_path",
            type=_parse_text,
            help="the run's name is appended to this",
        )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a data folder", argument_default=SUPPRESS
    )
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that 'jobs' lists",
    )
    run_parser.add_argument(
        "data_dir", help="folder with hits_history.parquet and the other tables"
    )
    _add_scope_options(run_parser, required=False)
    run_parser.add_argument(
        "--output", type=_parse_text, help="where a job that writes keeps its tables"
    )
    run_parser.add_argument(
        "--result", type=_parse_text, help="new folder for the result, else it is shown"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop at a hit without a channel"
    )
    run_parser.add_argument(
        "--rerun", type=_parse_text_list, help="months to backfill again, as yyyy-mm"
    )
    run_parser.add_argument(
        "--every", type=_parse_text, help="keep a stream running, such as '10 minutes'"
    )
    run_parser.add_argument(
        "--cutoff", type=_parse_date, help="purge the persons not seen since this day"
    )
    run_parser.add_argument(
        "--conversion-mark", help="text after a converting touch in marked sequences"
    )
    run_parser.add_argument("--plain-mark", help="text after any other touch")
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _add_scope_options(parser: ArgumentParser, required: bool) -> None:
    """Add the report scope options. Aliases match the argument names used by queued requests."""
    add_option = partial(parser.add_argument, required=required)
    add_option("--project", "--projectID", type=_parse_int, help="the advertiser")
    add_option(
        "--start",
        "--date_start",
        type=_parse_date,
        help="first day of the reporting window, UTC",
    )
    add_option(
        "--finish", "--date_finish", type=_parse_date, help="first day after the window"
    )
    add_option(
        "--goals",
        "--target_numbers",
        type=_parse_int_list,
        help="goals that convert, such as 5,7",
    )
    add_option(
        "--product",
        "--product_name",
        type=_trim,
        help="a ga_location; '' or null for all",
    )
    add_option(
        "--platforms",
        "--source_platform",
        type=_parse_text_list,
        help="values of src, such as adriver,bq",
    )
    add_lookback_option = partial(
        parser.add_mutually_exclusive_group().add_argument, dest="lookback_start"
    )
    add_lookback_option(
        "--lookback-start", type=_parse_date, help="day to which paths may reach back"
    )
    add_lookback_option(
        "--no-lookback",
        action="store_const",
        const=None,
        help="keep paths to the window",
    )
    parser.add_argument("--separator", help="text between the steps of a path")


def _trim(text: str) -> str:
    return text.strip(BLANKS)


def _parse_text(text: str) -> str:
    if not _trim(text):
        raise ArgumentTypeError("a value is empty")
    return _trim(text)


def _parse_text_list(text: str) -> tuple[str, ...]:
    """Split on commas, except inside the braces of a glob pattern."""
    return tuple(map(_parse_text, re.split(r",(?![^{]*\})", text)))


def _parse_int(text: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", _trim(text)) or abs(int(text)) >= 2**63:
        raise ArgumentTypeError(f"{text!r} is not a whole number of 64 bits")
    return int(text)


def _parse_int_list(text: str) -> tuple[int, ...]:
    return tuple(map(_parse_int, _parse_text_list(text)))


def _parse_date(text: str) -> date:
    if not re.fullmatch(DATE_PATTERN, _trim(text)):
        raise ArgumentTypeError(f"{text!r} is not written as yyyy-mm-dd")
    try:
        return date.fromisoformat(_trim(text))
    except ValueError as error:
        raise ArgumentTypeError(f"{text!r} is not a day: {error}") from error
