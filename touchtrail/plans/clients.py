"""Client reports: audiences, sessions, ad exposure, funnels, cohorts and reach."""

from pyspark.sql import DataFrame, SparkSession

from touchtrail.functions.times import DAY_MS
from touchtrail.operators import ads, clients, sketches
from touchtrail.plans.inputs import read_touches, read_usable_hits
from touchtrail.sources.tables import PROJECT_GOALS, read_table, write_table
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import make_unique_path


def retargeting_audience(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    active_days: int = 14,
) -> DataFrame:
    """Write each project's recently active clients who have not converted in the study period."""
    output = output or make_unique_path(spark, "retargeting")
    audience = clients.build_open_journey_audience(
        read_touches(spark, data_dir, study),
        active_since_ms=study.finish_ms - active_days * DAY_MS,
        quiet_since_ms=study.start_ms,
    )
    written = write_table(
        audience.hint("rebalance", "projectid"), f"{output}/lists", ["projectid"]
    )
    return written.select(*audience.columns)


def client_sessions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sessionize each client's site hits with a 30-minute inactivity timeout."""
    return clients.sessionize_site_hits(read_usable_hits(spark, data_dir, study))


def view_through_conversions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split conversions into post-click, post-view and unassisted, as ad servers report them."""
    return ads.count_post_contact_conversions(read_touches(spark, data_dir, study))


def ad_frequency_response(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute conversion rate by ad views before the first conversion, to set frequency caps."""
    return ads.compute_frequency_response(read_touches(spark, data_dir, study))


def goal_funnel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the clients who complete each project's goals in funnel order."""
    project_goals = read_table(spark, data_dir, PROJECT_GOALS)
    return clients.compute_funnel(
        read_usable_hits(spark, data_dir, study), project_goals
    )


def repeat_conversion_cohorts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Track weekly cohorts of first-time converters to compare repeat conversions by channel."""
    return clients.build_repeat_cohorts(read_touches(spark, data_dir, study))


def channel_rollup(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate touches, conversions and clients by project, platform, channel and month."""
    return clients.compute_dashboard_totals(
        read_touches(spark, data_dir, study), study.months
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate rolling 28-day reach (distinct clients) per channel and day."""
    return sketches.estimate_rolling_reach(read_usable_hits(spark, data_dir, study))


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate audience overlap between pairs of major channels, to find redundant media spend."""
    return sketches.estimate_audience_overlap(read_usable_hits(spark, data_dir, study))
