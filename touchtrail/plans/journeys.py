"""Journey tables and path reports across all projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, concat, count, lit

from touchtrail.functions.paths import DEFAULT_NOTATION, PathNotation
from touchtrail.functions.sql import CHANNEL_ARGUMENTS, register_functions
from touchtrail.functions.times import month_name, month_start
from touchtrail.operators import identity, paths, patterns, sketches
from touchtrail.operators.journeys import (
    cut_journeys,
    build_day_sequences,
    build_numbered_journeys,
    aggregate_journeys,
)
from touchtrail.operators.touches import get_study_touches
from touchtrail.plans.inputs import read_numbered_steps, read_steps, read_touches
from touchtrail.sources.hits import read_hits
from touchtrail.sources.tables import (
    COOKIE_MATCHES,
    DELIVERIES,
    hit_paths,
    read_table,
    table_path,
    write_table,
)
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import make_unique_path


def journey_touches(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Order each client's touches and assign journey and step numbers."""
    return read_numbered_steps(spark, data_dir, study).select(
        "projectid",
        "clientid",
        "journey_no",
        "step",
        "hittimestamp",
        "channel",
        "is_conversion",
        "converted",
    )


def journey_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write a table of all converted and open journeys with their paths and timelines."""
    journeys = build_numbered_journeys(read_touches(spark, data_dir, study))
    return write_table(
        journeys, f"{output or make_unique_path(spark, 'journeys')}/journeys"
    )


def mixed_type_journeys(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build journeys from both exports and the string-typed deliveries, without a merge step."""
    hits = read_hits(spark, [*hit_paths(data_dir), table_path(data_dir, DELIVERIES)])
    return build_numbered_journeys(get_study_touches(hits, study))


def sql_marked_paths(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    notation: PathNotation = PathNotation(
        separator=" | ", conversion_mark="[+]", plain_mark="[-]"
    ),
) -> DataFrame:
    """Count journeys per project and path, using the SQL functions to apply ``notation``."""
    register_functions(spark)
    channel = call_function("channel_label", *CHANNEL_ARGUMENTS)
    markers = lit(notation.conversion_mark), lit(notation.plain_mark)
    label = concat(
        "channel", call_function("conversion_mark", "is_conversion", *markers)
    )
    steps = cut_journeys(
        read_touches(spark, data_dir, study).withColumn("channel", channel)
    )
    journeys = aggregate_journeys(
        steps.withColumn("channel", label), separator=notation.separator
    )
    grouped = journeys.groupBy("projectid", col("user_path").alias("marked_path"))
    return grouped.agg(count("*").alias("journeys"))


def client_day_sequences(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    notation: PathNotation = DEFAULT_NOTATION,
) -> DataFrame:
    """Return each client's daily touches as sequences of marked channels and timestamps."""
    return build_day_sequences(read_touches(spark, data_dir, study), notation)


def path_conversion_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each path's conversion rate over all clients, including non-converters."""
    return paths.compute_conversion_rates(read_numbered_steps(spark, data_dir, study))


def top_paths(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List each project's 20 most frequent converting paths and the share they cover."""
    return paths.get_most_frequent_paths(read_steps(spark, data_dir, study))


def approx_heavy_paths(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find heavy-hitter paths that account for over 0.1% of journeys across all projects."""
    return sketches.find_heavy_hitter_paths(read_touches(spark, data_dir, study))


def collapsed_path_report(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count paths, collapsing consecutive channel repeats so page views do not fragment them."""
    return paths.count_collapsed_paths(read_steps(spark, data_dir, study))


def path_length_distribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute conversion rate and duration by the number of touches in a journey."""
    return paths.compute_length_distribution(read_touches(spark, data_dir, study))


def path_month_change(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the reporting month's paths with the previous month: new, lost, up, down or flat."""
    months = {
        "earlier": month_start(study.start, -1),
        "later": month_start(study.start),
    }
    comparison = paths.compare_monthly_paths(
        read_steps(spark, data_dir, study), **months
    )
    return comparison.withColumnsRenamed(
        {
            f"{prefix}{suffix}": f"{month_name(month)}{suffix}"
            for prefix, month in months.items()
            for suffix in ("", "_share")
        }
    )


def path_flow_steps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count channel transitions by steps to conversion, for a Sankey diagram."""
    return paths.count_flows_to_conversion(read_steps(spark, data_dir, study))


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare first-touch attribution across lookback windows of 1, 7, 30 and 90 days."""
    return paths.count_first_touches_by_lookback(read_touches(spark, data_dir, study))


def conversion_lag_curve(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the time-to-conversion survival curve, treating open journeys as right-censored."""
    return paths.estimate_survival_curve(
        read_touches(spark, data_dir, study), study.finish_ms
    )


def all_product_paths(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the path report for every project and product in a single run."""
    return paths.build_product_path_report(read_touches(spark, data_dir, study))


def frequent_subpaths(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Mine frequent channel subsequences from converting journeys."""
    return patterns.mine_frequent_subpaths(read_steps(spark, data_dir, study))


def frequent_channel_sets(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Mine channel sets that frequently co-occur in journeys, with their conversion rates."""
    return patterns.mine_frequent_channel_sets(read_steps(spark, data_dir, study))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve matched cookies into persons."""
    return identity.resolve_persons(read_table(spark, data_dir, COOKIE_MATCHES))


def stitched_path_report(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count converting paths per person instead of per cookie."""
    matches = read_table(spark, data_dir, COOKIE_MATCHES)
    return identity.count_person_paths(read_touches(spark, data_dir, study), matches)
