"""Data quality checks for issues that would break or distort the path reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchtrail.operators import quality
from touchtrail.operators.ads import count_click_landings
from touchtrail.operators.aliases import resolve_channel_aliases
from touchtrail.operators.costs import get_study_spend
from touchtrail.operators.journeys import CLIENT_KEYS, cut_journeys
from touchtrail.operators.paths import build_project_path_report
from touchtrail.operators.touches import get_usable_hits
from touchtrail.plans.inputs import (
    read_deduplicated_hits,
    read_touches,
    read_usable_hits,
)
from touchtrail.scope import DEFAULT_SCOPE, ReportScope
from touchtrail.sources.tables import (
    AD_COSTS,
    CURRENT,
    HISTORY,
    read_all_hits,
    read_table,
)
from touchtrail.study import DEFAULT_STUDY, Study


def hit_quality_profile(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Profile each export by project and platform for missing, unexpected and duplicate values."""
    history, current = (
        read_table(spark, data_dir, table).withColumn("source_table", lit(table))
        for table in (HISTORY, CURRENT)
    )
    return quality.profile_data_quality(history.unionByName(current), study)


def platform_volume_monitor(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag days when a platform's hit volume was abnormally low, leaving gaps in the paths.

    Hits are deduplicated across the two exports so that their overlap cannot mask an outage.
    """
    hits = get_usable_hits(read_deduplicated_hits(spark, data_dir, study), study)
    return quality.compute_daily_volumes(hits, study.finish)


def scope_waterfall(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Reconcile a path report with its raw input by counting hits and clients after each filter."""
    return quality.compute_filter_waterfall(read_all_hits(spark, data_dir), scope)


def double_reported_conversions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count duplicate conversions (repeats and echoes); each adds a spurious single-touch path."""
    return quality.count_duplicate_conversions(read_usable_hits(spark, data_dir, study))


def heavy_client_screen(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Detect crawlers and shared placeholder IDs by hit volume, for an exclusion list."""
    return quality.profile_outlier_clients(read_usable_hits(spark, data_dir, study))


def screened_path_report(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count converting paths, excluding outlier clients (crawlers and placeholder IDs)."""
    outliers = quality.find_outlier_clients(read_usable_hits(spark, data_dir, study))
    touches = outliers.join(read_touches(spark, data_dir, study), CLIENT_KEYS, "anti")
    return build_project_path_report(cut_journeys(touches))


def click_landing_reconciliation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconcile ad server clicks with site landings, counting matched and unmatched clicks."""
    return count_click_landings(read_usable_hits(spark, data_dir, study))


def channel_alias_map(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Map channel aliases to canonical names so that spend and credit join on the same key."""
    spend = get_study_spend(read_table(spark, data_dir, AD_COSTS), study)
    return resolve_channel_aliases(read_usable_hits(spark, data_dir, study), spend)
