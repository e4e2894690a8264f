"""Jobs that attribute conversions to channels using rule-based and Markov models."""

from pyspark.sql import DataFrame, SparkSession

from touchtrail.models import bootstrap, markov
from touchtrail.operators import attribution, costs, sketches
from touchtrail.plans.inputs import (
    read_numbered_steps,
    read_steps,
    read_touches,
    read_usable_hits,
)
from touchtrail.sources.tables import AD_COSTS, PROJECT_GOALS, read_table
from touchtrail.study import DEFAULT_STUDY, Study


def first_last_assist_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Credit conversions to their first-touch, assisting and last-touch channels."""
    return attribution.count_channel_roles(read_steps(spark, data_dir, study))


def last_non_direct_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Credit each conversion to the last non-direct channel in its path."""
    return attribution.get_last_non_direct_touches(
        read_numbered_steps(spark, data_dir, study)
    )


def linear_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split each conversion equally among its touches and aggregate by channel and day."""
    return attribution.compute_linear_credit(read_steps(spark, data_dir, study))


def position_based_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Give 40% of each conversion to its first touch, 40% to its last and 20% to the others."""
    return attribution.compute_position_credit(read_steps(spark, data_dir, study))


def time_decay_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Weight conversion credit by touch recency, with a half-life of seven days."""
    return attribution.compute_time_decay_credit(read_steps(spark, data_dir, study))


def shapley_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Credit each channel with its exact Shapley value."""
    return attribution.compute_shapley_credit(read_steps(spark, data_dir, study))


def attribution_rule_comparison(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare six attribution rules to show which channels are sensitive to the choice of rule."""
    return attribution.compute_credit_by_rule(read_steps(spark, data_dir, study))


def goal_value_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute the monetary value of every goal that has one, across all projects in one run."""
    project_goals = read_table(spark, data_dir, PROJECT_GOALS)
    return attribution.compute_goal_value_credit(
        read_usable_hits(spark, data_dir, study), project_goals
    )


def channel_cost_per_conversion(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute monthly cost per attributed conversion by channel, from the latest restated spend."""
    spend = costs.get_study_spend(read_table(spark, data_dir, AD_COSTS), study)
    return costs.compute_cost_per_conversion(
        spend, linear_attribution(spark, data_dir, study)
    )


def channel_spend_response(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each channel's marginal cost per conversion, to guide budget allocation."""
    spend = costs.get_study_spend(read_table(spark, data_dir, AD_COSTS), study)
    return costs.fit_spend_response(
        spend, linear_attribution(spark, data_dir, study), study
    )


def product_halo_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute sales to touches for other products, a halo effect per-product reports omit."""
    return attribution.compute_halo_credit(read_touches(spark, data_dir, study))


def attribution_intervals(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Bootstrap confidence intervals for linear credit, to separate real differences from noise."""
    return bootstrap.compute_credit_intervals(read_steps(spark, data_dir, study))


def approx_lag_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the median and tail quantiles of the touch-to-conversion lag per channel."""
    return sketches.estimate_lag_quantiles(read_steps(spark, data_dir, study))


def channel_transitions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build each project's transition graph, from journey start to conversion or drop-off."""
    return markov.compute_transition_probabilities(read_steps(spark, data_dir, study))


def markov_removal_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Credit each channel by its removal effect: the drop in conversion probability without it."""
    return markov.compute_first_order_credit(read_steps(spark, data_dir, study))


def second_order_markov_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute conversions by removal effect, using the last two channels as the Markov state."""
    return markov.compute_second_order_credit(read_touches(spark, data_dir, study))


def channel_conversion_outlook(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the conversion probability and expected remaining touches from each channel."""
    return markov.compute_conversion_outlook(read_steps(spark, data_dir, study))
