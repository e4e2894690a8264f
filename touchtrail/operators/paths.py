"""Path analytics for all projects: conversion rates, journey lengths and time to conversion."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from touchtrail.functions.paths import path_text
from touchtrail.functions.times import DAY_MS, in_month, month_label, utc_month
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    build_converted_journeys,
    build_time_only_steps,
    cut_journeys,
    aggregate_journeys,
)
from touchtrail.operators.skew import lookup_join, with_totals
from touchtrail.operators.timelines import (
    limit_to_stretch,
    scan_timelines,
    sum_before,
    time_before,
)
from touchtrail.scope import MISSING_PRODUCT_VALUES
from touchtrail.workspace import checkpointed


def compute_conversion_rates(steps: DataFrame) -> DataFrame:
    """Compute each path's conversion rate from numbered steps, including non-converting clients."""
    is_open = ~col("converted")
    is_first = col("journey_no") == 1
    return (
        aggregate_journeys(steps, (*CLIENT_KEYS, "journey_no"))
        .groupBy("projectid", "user_path")
        .agg(
            count_if("converted").alias("conversions"),
            count_if(is_open & ~is_first).alias("open_after_conversion"),
            count_if(is_open & is_first).alias("never_converted"),
            (count_if("converted") / F.count("*")).alias("conversion_rate"),
        )
    )


def get_most_frequent_paths(steps: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each project's ``top_n`` converting paths with their share of its conversions."""
    counts = checkpointed(
        _count_conversions_and_clients(build_converted_journeys(steps), "projectid")
    )
    totals = counts.groupBy("projectid").agg(F.sum("conversions").alias("total"))
    rank_window = Window.partitionBy("projectid").orderBy(
        desc("conversions"), "user_path"
    )
    # Spark applies the rank limit within each task before the shuffle.
    top_paths = counts.withColumn("path_rank", row_number().over(rank_window)).filter(
        col("path_rank") <= top_n
    )
    return top_paths.join(totals, "projectid").select(
        "projectid",
        "path_rank",
        "user_path",
        "conversions",
        "clients",
        (col("conversions") / col("total")).alias("share"),
        (F.sum("conversions").over(rank_window) / col("total")).alias(
            "cumulative_share"
        ),
    )


def count_collapsed_paths(steps: DataFrame) -> DataFrame:
    """Count journeys per path after collapsing consecutive repeats of a channel into one step."""
    channel_changed = ~col("previous_channel").eqNullSafe(col("channel"))
    return (
        aggregate_journeys(steps, collapsed_path=path_text(channel_changed))
        .groupBy("projectid", "collapsed_path")
        .agg(
            count_if("converted").alias("conversions"),
            count_if(~col("converted")).alias("open_journeys"),
            F.sum("touches").alias("touches"),
        )
    )


def build_project_path_report(steps: DataFrame) -> DataFrame:
    """Build the path report per project: conversions, clients and share per converting path."""
    return _with_share(
        _count_conversions_and_clients(build_converted_journeys(steps), "projectid")
    )


def build_monthly_path_report(steps: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build the path report per project for ``months``, grouping journeys by conversion month."""
    journeys = _get_journeys_converted_in(steps, months)
    return _with_share(
        _count_conversions_and_clients(journeys, "projectid", "month"), "month"
    )


def build_product_path_report(touches: DataFrame) -> DataFrame:
    """Build the path report per product. A conversion ends only the journey for its own product."""
    keys = (*CLIENT_KEYS, "product")
    product_touches = touches.filter(~col("ga_location").isin(*MISSING_PRODUCT_VALUES))
    steps = cut_journeys(
        product_touches.withColumnRenamed("ga_location", "product"), keys
    )
    counts = (
        build_converted_journeys(steps, keys)
        .groupBy("projectid", "product", "user_path")
        .agg(F.count("*").alias("conversions"))
    )
    return _with_share(counts, "product")


def compare_monthly_paths(steps: DataFrame, earlier: date, later: date) -> DataFrame:
    """Compare each path's conversions and share between two months and label its ``trend``."""
    counts = (
        _get_journeys_converted_in(steps, [earlier, later])
        .groupBy("projectid", "user_path")
        .agg(
            count_if(col("month") == month_label(earlier)).alias("earlier"),
            count_if(col("month") == month_label(later)).alias("later"),
        )
    )
    counts_with_totals = with_totals(
        counts,
        ["projectid"],
        earlier_total=F.sum("earlier"),
        later_total=F.sum("later"),
    )
    scaled_share_delta = _multiply_as_decimal(
        "later", "earlier_total"
    ) - _multiply_as_decimal("earlier", "later_total")
    trend = (
        when(col("earlier") == 0, "new")
        .when(col("later") == 0, "lost")
        .when(scaled_share_delta > 0, "up")
        .when(scaled_share_delta < 0, "down")
        .otherwise("flat")
    )
    return counts_with_totals.select(
        *counts.columns,
        try_divide("earlier", "earlier_total").alias("earlier_share"),
        try_divide("later", "later_total").alias("later_share"),
        trend.alias("trend"),
    )


def compute_length_distribution(touches: DataFrame) -> DataFrame:
    """Compute outcomes, conversion share and exact median duration per project and journey length."""
    group_keys = ["projectid", "touches"]
    lag_ms = when(col("converted"), col("end_ms") - col("start_ms")).alias("lag_ms")
    lag_counts = checkpointed(
        aggregate_journeys(build_time_only_steps(touches))
        .groupBy(*group_keys, lag_ms)
        .count()
    )
    converted = isnotnull("lag_ms")
    count = col("count")
    outcomes = lag_counts.groupBy(*group_keys).agg(
        F.sum(when(converted, count).otherwise(0)).alias("conversions"),
        F.sum(when(converted, 0).otherwise(count)).alias("open_journeys"),
    )
    # The built-in exact median would collect all lags for a common journey length in one task.
    conversions = col("conversions")
    ranked = scan_timelines(
        lag_counts.filter(converted), group_keys, ["lag_ms"], shorter=sum_before(count)
    )
    medians = (
        lookup_join(ranked, outcomes, group_keys)
        .filter(2 * (col("shorter") + count) >= conversions)
        .groupBy(*group_keys)
        .agg(F.min("lag_ms").alias("median_lag_ms"))
    )
    # N touches yield at most sqrt(2N) distinct lengths, so these window partitions stay small.
    project_window = Window.partitionBy("projectid")
    cumulative_conversions = F.sum(conversions).over(project_window.orderBy("touches"))
    return outcomes.join(medians, group_keys, "left").select(
        *outcomes.columns,
        (conversions / (conversions + col("open_journeys"))).alias("conversion_rate"),
        try_divide(
            cumulative_conversions, F.sum(conversions).over(project_window)
        ).alias("cumulative_share"),
        "median_lag_ms",
    )


def count_flows_to_conversion(steps: DataFrame) -> DataFrame:
    """Count channel transitions by the number of steps remaining until conversion."""
    return (
        steps.filter("converted")
        .groupBy(
            "projectid",
            "steps_left",
            col("previous_channel").alias("from_channel"),
            col("channel").alias("to_channel"),
        )
        .agg(F.count("*").alias("journeys"))
    )


def count_first_touches_by_lookback(
    touches: DataFrame, lookback_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Count converted journeys by first-touch channel for each lookback window.

    The first touch in the window carries ``steps_left``, so that row alone represents the journey.
    """
    steps = cut_journeys(touches, previous_ms=limit_to_stretch(time_before(lit(True))))
    lookback_start_ms = (
        col("conversion_ms") - col("lookback_days").cast("bigint") * DAY_MS
    )
    is_truncated = col("step") > 1
    return (
        steps.filter("converted")
        .withColumn("lookback_days", explode(lit(list(lookback_days))))
        .filter(col("hittimestamp") >= lookback_start_ms)
        .filter(~is_truncated | (col("previous_ms") < lookback_start_ms))
        .groupBy("projectid", "lookback_days", col("channel").alias("first_channel"))
        .agg(
            F.count("*").alias("conversions"),
            count_if(is_truncated).alias("shortened"),
            F.sum(col("steps_left") + 1).alias("touches"),
        )
    )


def estimate_survival_curve(touches: DataFrame, observed_until_ms: int) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a journey is unconverted after ``lag_days``."""
    duration_ms = coalesce("conversion_ms", lit(observed_until_ms)) - col(
        "hittimestamp"
    )
    daily_counts = (
        build_time_only_steps(touches)
        .filter(col("step") == 1)
        .groupBy("projectid", floor(duration_ms / DAY_MS).cast("int").alias("lag_days"))
        .agg(
            count_if("converted").alias("conversions"),
            count_if(~col("converted")).alias("censored"),
        )
    )
    project_window = Window.partitionBy("projectid")
    exit_count = col("conversions") + col("censored")
    conditional_survival = 1 - col("conversions") / col("at_risk")
    return daily_counts.withColumn(
        "at_risk", F.sum(exit_count).over(project_window.orderBy(desc("lag_days")))
    ).withColumn(
        "survival",
        product(conditional_survival).over(project_window.orderBy("lag_days")),
    )


def _get_journeys_converted_in(steps: DataFrame, months: Sequence[date]) -> DataFrame:
    converted_steps = steps.filter(
        reduce(or_, (in_month(month, "conversion_ms") for month in months))
    )
    return aggregate_journeys(converted_steps).withColumn("month", utc_month("end_ms"))


def _count_conversions_and_clients(journeys: DataFrame, *group_keys: str) -> DataFrame:
    return journeys.groupBy(*group_keys, "user_path").agg(
        F.count("*").alias("conversions"), count_distinct("clientid").alias("clients")
    )


def _with_share(counts: DataFrame, *group_keys: str) -> DataFrame:
    counts_with_totals = with_totals(
        counts, ["projectid", *group_keys], total=F.sum("conversions")
    )
    return counts_with_totals.select(
        *counts.columns, (col("conversions") / col("total")).alias("share")
    )


def _multiply_as_decimal(left: str, right: str) -> Column:
    return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")
