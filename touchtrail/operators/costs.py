"""Channel cost metrics that compare spend with attributed conversions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchtrail.functions.text import trim_blanks
from touchtrail.functions.times import month_of, week_of
from touchtrail.operators.skew import lookup_join
from touchtrail.study import Study

_ROUNDING_TOLERANCE = 1e-9


def get_study_spend(costs: DataFrame, study: Study) -> DataFrame:
    """Return the latest version of each cost record in the study, trimming channels as for hits."""
    day = col("day")
    cost_record = struct(
        "projectid", col("cost_date").alias("day"), "channel", "amount_cents"
    )
    return (
        costs.groupBy("cost_id")
        .agg(max_by(cost_record, "reported_at").alias("line"))
        .select("line.*")
        .filter((day >= study.lookback_start) & (day < study.finish))
        .withColumn("channel", nullif(trim_blanks(col("channel")), lit("")))
    )


def compute_cost_per_conversion(spend: DataFrame, daily_credit: DataFrame) -> DataFrame:
    """Compute monthly cost per conversion, keeping rows that have only spend or only credit."""
    monthly = _combine_spend_and_credit(
        spend, daily_credit, month_of
    ).withColumnRenamed("period", "month")
    return monthly.withColumn(
        "cents_per_conversion", try_divide("cost_cents", "credit")
    )


def compute_channel_returns(
    spend: DataFrame, daily_credit: DataFrame, conversion_values: DataFrame
) -> DataFrame:
    """Compute monthly revenue and return on spend from each project's ``value_cents`` per conversion."""
    monthly = _combine_spend_and_credit(
        spend, daily_credit, month_of
    ).withColumnRenamed("period", "month")
    revenue = col("credit") * col("value_cents")
    cost = col("cost_cents")
    return lookup_join(monthly, conversion_values, ["projectid"], "left").select(
        "projectid",
        "month",
        "channel",
        "credit",
        cost,
        revenue.alias("revenue_cents"),
        when(cost > 0, revenue / cost).alias("return_on_spend"),
    )


def fit_spend_response(
    spend: DataFrame,
    daily_credit: DataFrame,
    study: Study,
    min_weeks: int = 4,
    min_elasticity: float = 0.05,
) -> DataFrame:
    """Compute total spend, total credit and elasticity for each channel with spend or credit.

    Fits a weighted linear regression of average daily credit on average daily spend over all study
    weeks, including those with neither. Each week is weighted by its number of days in the study.
    ``elasticity`` is the percent change in credit associated with a 1% increase in spend. It is
    null if credit or net spend is not positive, spend is constant, or the number of ``weeks`` with
    spend is below ``min_weeks``. ``marginal_cents``, the cost of one additional conversion, is also
    null when elasticity is below ``min_elasticity``. The fit measures correlation, not causation.
    """
    cost = col("cost_cents")
    credit = col("credit")
    elasticity = col("elasticity")
    period_end = least(date_add("period", 7), lit(study.finish))
    days = datediff(period_end, greatest("period", lit(study.lookback_start)))
    mean_cost = cost / (study.finish - study.lookback_start).days
    sum_of_squares = col("cost_by_cost") - mean_cost * cost
    slope = (col("cost_by_credit") - mean_cost * credit) / sum_of_squares
    has_variance = sum_of_squares > _ROUNDING_TOLERANCE * col("cost_by_cost")
    is_estimable = (
        (col("weeks") >= min_weeks) & (cost > 0) & (credit > 0) & has_variance
    )
    marginal_cents = when(elasticity >= min_elasticity, cost / credit / elasticity)
    return (
        _combine_spend_and_credit(spend, daily_credit, week_of)
        .groupBy("projectid", "channel")
        .agg(
            count_if(cost != 0).alias("weeks"),
            F.sum(cost).alias("cost_cents"),
            F.sum(credit).alias("credit"),
            F.sum(cost / days * cost).alias("cost_by_cost"),
            F.sum(cost / days * credit).alias("cost_by_credit"),
        )
        .withColumn("elasticity", when(is_estimable, slope * cost / credit))
        .withColumn("marginal_cents", marginal_cents)
        .drop("cost_by_cost", "cost_by_credit")
    )


def _combine_spend_and_credit(
    spend: DataFrame, daily_credit: DataFrame, truncate_date: Callable[[Column], Column]
) -> DataFrame:
    """Sum spend and credit by project, period and channel, defaulting missing values to 0."""
    combined = spend.unionByName(daily_credit, allowMissingColumns=True)
    return combined.groupBy(
        "projectid", truncate_date(col("day")).alias("period"), "channel"
    ).agg(
        zeroifnull(F.sum("amount_cents")).alias("cost_cents"),
        zeroifnull(F.sum("credit")).alias("credit"),
    )
