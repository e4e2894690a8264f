"""Individual stages of the path reports, exposing each filter and intermediate table.

Use these to debug a report by inspecting its data at each stage. They use the same predicates and
operators as the reports, and take the same scope.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from touchtrail.functions.channels import channel_or_null
from touchtrail.functions.goals import normalized_goal, reaches_goal
from touchtrail.functions.paths import conversion_mark, collect_in_step_order
from touchtrail.operators import path_reports as reports
from touchtrail.operators.journeys import (
    JOURNEY_ID_COLUMNS,
    journey_number,
    aggregate_journeys,
)
from touchtrail.operators.timelines import sum_before
from touchtrail.plans.path_reports import FREQUENCY_SCHEMA, PRODUCT_SCOPE, SHARE_SCOPE
from touchtrail.scope import DEFAULT_SCOPE, ReportScope
from touchtrail.sources.csv_files import read_csv, write_report
from touchtrail.sources.hits import read_hit_files, read_hits
from touchtrail.sources.tables import (
    CURRENT,
    HISTORY,
    hit_paths,
    read_all_hits,
    table_path,
)
from touchtrail.workspace import make_unique_path

_JOURNEY_KEY = ("clientid", "journey_no")


def scan_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both exports with a glob pattern, merging their schemas."""
    return read_hit_files(spark, table_path(data_dir, f"{{{HISTORY},{CURRENT}}}"))


def hits_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the latest export, as the 11 typed hit columns."""
    return read_hits(spark, table_path(data_dir, CURRENT))


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest export with the archive, without deduplicating overlapping hits."""
    return read_hits(spark, hit_paths(data_dir))


def filter_time_window(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter hits to the reporting window (end exclusive)."""
    return read_all_hits(spark, data_dir).filter(scope.in_window())


def filter_lookback_window(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter hits to the period from the lookback start to the window end."""
    return read_all_hits(spark, data_dir).filter(scope.in_period())


def filter_project(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter hits to the report's project."""
    return read_all_hits(spark, data_dir).filter(scope.in_project())


def filter_platform(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter hits to the report's platforms."""
    return read_all_hits(spark, data_dir).filter(scope.on_platform())


def filter_target_goal(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter hits to those that reach a target goal."""
    return read_all_hits(spark, data_dir).filter(reaches_goal(scope.goals))


def filter_product(
    spark: SparkSession, data_dir: str, scope: ReportScope = PRODUCT_SCOPE
) -> DataFrame:
    """Filter hits to the report's product, or return all hits if no product is set."""
    return read_all_hits(spark, data_dir).filter(scope.about_product())


def goal_scope(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Apply all filters, drop hits with non-target goals and normalize missing goals to -1."""
    hits = read_all_hits(spark, data_dir).filter(scope.covers())
    return hits.select("clientid", "hittimestamp", normalized_goal().alias("goal"))


def distinct_converters(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct clients who converted in the window."""
    return reports.get_converters(read_all_hits(spark, data_dir), scope)


def cohort_semi_join(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter in-scope hits to clients who converted in the window."""
    hits = _read_cohort_hits(spark, data_dir, scope)
    return hits.select(
        "clientid", "hittimestamp", normalized_goal().alias("goal"), "src"
    )


def channel_label(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Label the cohort's hits with their channel; the reports exclude hits with a null channel."""
    hits = _read_cohort_hits(spark, data_dir, scope)
    return hits.select(
        "clientid", "hittimestamp", "goal", channel_or_null().alias("channel")
    )


def conversion_flag(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag each in-scope touch as converting or non-converting."""
    touches = reports.get_scoped_touches(read_all_hits(spark, data_dir), scope)
    marker = conversion_mark().alias("conversion")
    return touches.select("clientid", "channel", marker, "hittimestamp")


def touch_label(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Label each in-scope touch with its channel followed by its conversion marker."""
    touches = reports.get_scoped_touches(read_all_hits(spark, data_dir), scope)
    label = scope.notation.marked("channel").alias("channel_conv")
    return touches.select("clientid", label, "hittimestamp")


def touch_record(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each in-scope touch as an exploded label-to-timestamp map entry."""
    record = explode(create_map("channel_conv", "hittimestamp")).alias("label", "ts")
    return touch_label(spark, data_dir, scope).select("clientid", record)


def ordered_touches(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Number each cohort client's touches in path order."""
    touches = _read_cohort(spark, data_dir, scope).touches()
    steps = reports.build_cohort_steps(touches, touch_no=sum_before(lit(1), start=1))
    marker = conversion_mark().alias("conversion")
    return steps.select("clientid", "touch_no", "hittimestamp", "channel", marker)


def lookback_trim(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Keep the cohort's touches after each client's last conversion before the window."""
    touches = _read_cohort(spark, data_dir, scope).kept_touches()
    label = scope.notation.marked("channel").alias("channel_conv")
    return touches.select("clientid", "hittimestamp", label)


def window_start_trim(
    spark: SparkSession, data_dir: str, scope: ReportScope = SHARE_SCOPE
) -> DataFrame:
    """Keep the cohort's touches from the window start onward, as the share report does."""
    return lookback_trim(spark, data_dir, scope)


def client_touch_array(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Collect each retained journey's touches into parallel arrays of labels and timestamps."""
    labels = scope.notation.marked("channel")
    return _collect_per_journey(
        _read_report_steps(spark, data_dir, scope),
        labels=labels,
        times=col("hittimestamp"),
    )


def channel_sequence(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Collect each retained journey's channels with their conversion markers."""
    return _collect_per_journey(
        _read_report_steps(spark, data_dir, scope), seq=scope.notation.marked("channel")
    )


def timestamp_label_sequence(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Collect each retained journey's timestamps with their conversion markers."""
    return _collect_per_journey(
        _read_report_steps(spark, data_dir, scope),
        seq=scope.notation.marked("hittimestamp"),
    )


def timestamp_sequence(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Collect each retained journey's timestamps as strings."""
    return _collect_per_journey(
        _read_report_steps(spark, data_dir, scope),
        seq=col("hittimestamp").cast("string"),
    )


def success_paths(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cohort's paths that end in a conversion."""
    return _build_numbered_paths(
        _read_report_steps(spark, data_dir, scope).filter("converted"), scope
    )


def fail_paths(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the non-converting path after each cohort client's last conversion."""
    return _build_numbered_paths(
        _read_report_steps(spark, data_dir, scope).filter("NOT converted"), scope
    )


def path_timeline(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each converting path with its timestamps, without writing the export."""
    return _read_cohort(spark, data_dir, scope).timelines()


def path_frequency(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Count converting paths, sorted by descending frequency, without writing the report."""
    counts = reports.count_path_frequencies(path_timeline(spark, data_dir, scope))
    return counts.orderBy(reports.most_frequent_first())


def csv_report_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the path counts to CSV and read them back, as a downstream consumer would."""
    output_dir = f"{output or make_unique_path(spark, 'frequencies')}/{scope.run_name}"
    counts = reports.count_path_frequencies(path_timeline(spark, data_dir, scope))
    write_report(counts, output_dir, reports.most_frequent_first())
    return read_csv(spark, output_dir, FREQUENCY_SCHEMA)


def path_status(
    spark: SparkSession, data_dir: str, scope: ReportScope = SHARE_SCOPE
) -> DataFrame:
    """Return one row per journey with its conversion status and path."""
    journeys = _read_cohort(spark, data_dir, scope).journeys()
    return journeys.select(
        col("converted").alias("status"), col("user_path").alias("paths")
    )


def total_conversions(
    spark: SparkSession, data_dir: str, scope: ReportScope = SHARE_SCOPE
) -> DataFrame:
    """Count total conversions, the denominator of every path share."""
    return reports.count_total_successes(read_all_hits(spark, data_dir), scope)


def path_status_pivot(
    spark: SparkSession, data_dir: str, scope: ReportScope = SHARE_SCOPE
) -> DataFrame:
    """Count journeys per path, pivoted by conversion status."""
    return reports.count_path_outcomes(_read_cohort(spark, data_dir, scope).journeys())


def _read_cohort_hits(
    spark: SparkSession, data_dir: str, scope: ReportScope
) -> DataFrame:
    return reports.get_cohort_hits(
        read_all_hits(spark, data_dir).filter(scope.covers()), scope
    )


def _read_cohort(
    spark: SparkSession, data_dir: str, scope: ReportScope
) -> reports.Cohort:
    return reports.Cohort(read_all_hits(spark, data_dir), scope)


def _read_report_steps(
    spark: SparkSession, data_dir: str, scope: ReportScope
) -> DataFrame:
    """Read the report's steps, numbering journeys from each client's first retained journey."""
    touches = _read_cohort(spark, data_dir, scope).kept_touches()
    return reports.build_cohort_steps(touches, journey_no=journey_number())


def _build_numbered_paths(steps: DataFrame, scope: ReportScope) -> DataFrame:
    journeys = aggregate_journeys(steps, _JOURNEY_KEY, scope.notation.separator)
    return journeys.select(*_JOURNEY_KEY, "user_path")


def _collect_per_journey(steps: DataFrame, **values: Column) -> DataFrame:
    """Lists are per journey, not per client: a shared cookie's whole history fits in no row."""
    journeys = steps.withColumns(values).groupBy(*_JOURNEY_KEY, *JOURNEY_ID_COLUMNS)
    return journeys.agg(
        *(collect_in_step_order(name).alias(name) for name in values)
    ).drop(*JOURNEY_ID_COLUMNS)
