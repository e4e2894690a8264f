"""Single-project path reports: the timeline export, frequency report and share report."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from touchtrail.operators.path_reports import (
    Cohort,
    get_cohort_hits,
    build_converter_profiles,
    most_frequent_first,
    count_path_frequencies,
    compute_path_shares,
    explode_timelines,
)
from touchtrail.scope import DEFAULT_SCOPE, ReportScope
from touchtrail.sources.csv_files import read_csv, write_csv, write_report
from touchtrail.sources.folders import check_no_input_overwrite
from touchtrail.sources.hits import read_hits
from touchtrail.sources.tables import hit_paths, read_all_hits
from touchtrail.workspace import checkpointed, make_unique_path

log = logging.getLogger(__name__)

TIMELINE_SCHEMA = "clientid string, user_path string, timeline string"
FREQUENCY_SCHEMA = "user_path string, count bigint"

WINDOW_ONLY_SCOPE = replace(DEFAULT_SCOPE, lookback_start=None)
SHARE_SCOPE = replace(WINDOW_ONLY_SCOPE, open_ended=True)
PRODUCT_SCOPE = replace(
    DEFAULT_SCOPE,
    product="plan_plus",
    goals=(5, 7),
    platforms=("adriver", "seizmik", "ga", "bq"),
)


def timeline_folder(output_prefix: str, scope: ReportScope) -> str:
    """Return the directory for a run's timeline export, next to its report directory."""
    return f"{output_prefix}{scope.run_name}_timelines"


def run_timeline_export(
    spark: SparkSession, scope: ReportScope, inputs: Sequence[str], output_prefix: str
) -> DataFrame:
    """Write each conversion's path and touch timestamps as CSV, and return those rows."""
    output_dir = timeline_folder(output_prefix, scope)
    timelines = checkpointed(_load_cohort(spark, scope, inputs, output_dir).timelines())
    write_csv(timelines, output_dir)
    return timelines


def run_frequency_report(
    spark: SparkSession, scope: ReportScope, inputs: Sequence[str], output_prefix: str
) -> DataFrame:
    """Export the timelines and write the path counts to ``output_prefix + scope.run_name``."""
    output_dir = output_prefix + scope.run_name
    check_no_input_overwrite(spark, output_dir, inputs)
    report = count_path_frequencies(
        run_timeline_export(spark, scope, inputs, output_prefix)
    )
    write_report(report, output_dir, most_frequent_first())
    return report


def run_share_report(
    spark: SparkSession, scope: ReportScope, inputs: Sequence[str], output_prefix: str
) -> DataFrame:
    """Write each path's successes, failures and share to ``output_prefix + scope.run_name``."""
    output_dir = output_prefix + scope.run_name
    report = compute_path_shares(
        _load_cohort(spark, scope, inputs, output_dir).journeys()
    )
    write_report(report, output_dir, [desc_nulls_last("true"), "paths"])
    return report


def path_timeline_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Export the channel path and touch timestamps for each conversion in the window."""
    output = output or make_unique_path(spark, "timelines")
    return run_timeline_export(spark, scope, hit_paths(data_dir), f"{output}/")


def path_frequency_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count conversions per path, and write the counts and the timeline export."""
    output = output or make_unique_path(spark, "frequencies")
    return run_frequency_report(spark, scope, hit_paths(data_dir), f"{output}/")


def product_path_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = PRODUCT_SCOPE,
) -> DataFrame:
    """Count the paths to orders and call requests for one product, across all four platforms."""
    return path_frequency_report(spark, data_dir, output, scope)


def window_only_path_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = WINDOW_ONLY_SCOPE,
) -> DataFrame:
    """Count paths built only from touches inside the reporting window."""
    return path_frequency_report(spark, data_dir, output, scope)


def path_share_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = SHARE_SCOPE,
) -> DataFrame:
    """Report successes, failures and shares for the cohort's paths from the window start onward."""
    output = output or make_unique_path(spark, "shares")
    return run_share_report(spark, scope, hit_paths(data_dir), f"{output}/")


def lookback_share_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Report successes, failures and shares for paths that include the lookback period."""
    return path_share_report(spark, data_dir, output, scope)


def timeline_csv_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Export the timelines and reload them as one row per step; quarantine misaligned rows."""
    output = output or make_unique_path(spark, "timeline-reload")
    path_timeline_export(spark, data_dir, output, scope)
    timelines = read_csv(spark, timeline_folder(f"{output}/", scope), TIMELINE_SCHEMA)
    steps, misaligned = explode_timelines(timelines, scope.notation.separator)
    write_csv(misaligned, f"{output}/quarantine")
    return steps


def converter_cohort(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the path report cohort: clients who converted in the window."""
    return build_converter_profiles(read_all_hits(spark, data_dir), scope)


def cohort_history_extract(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Extract the full hit history of clients who converted in the window."""
    return get_cohort_hits(read_all_hits(spark, data_dir), scope)


def _load_cohort(
    spark: SparkSession, scope: ReportScope, inputs: Sequence[str], output: str
) -> Cohort:
    """Check that the output will not overwrite an input, load the cohort and log its counts."""
    check_no_input_overwrite(spark, output, inputs)
    if scope.lookback_start and scope.lookback_start > scope.start:
        log.warning(
            "%s: hits before %s are not read", scope.run_name, scope.lookback_start
        )
    cohort = Cohort(read_hits(spark, inputs), scope)
    log.info(
        "%s: %d converting clients, %d hits set aside for lack of a client or a channel",
        scope.run_name,
        *cohort.tally,
    )
    return cohort
