"""Client activity analytics: audiences, sessions, funnels, cohorts and dashboard totals."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    explode,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from touchtrail.functions.channels import is_site_hit
from touchtrail.functions.times import (
    MINUTE_MS,
    in_month,
    month_label,
    time_bucket,
    utc_day,
    week_of,
)
from touchtrail.operators.journeys import CLIENT_KEYS, TOUCH_ORDER, cut_journeys
from touchtrail.operators.skew import (
    Lookup,
    repartition_by_keys,
    salt,
    estimate_salts_and_partitions,
)
from touchtrail.operators.timelines import sum_before, time_before
from touchtrail.workspace import checkpointed


def build_open_journey_audience(
    touches: DataFrame, active_since_ms: int, quiet_since_ms: int
) -> DataFrame:
    """Return clients active since ``active_since_ms`` with no conversion since ``quiet_since_ms``."""
    is_conversion = col("is_conversion")
    last_conversion_ms = col("last_conversion_ms")
    steps = cut_journeys(
        touches,
        past_conversions=sum_before(is_conversion.cast("int")),
        last_conversion_ms=time_before(is_conversion),
    )
    return steps.filter(
        col("is_last")
        & ~is_conversion
        & (col("hittimestamp") >= active_since_ms)
        & (last_conversion_ms.isNull() | (last_conversion_ms < quiet_since_ms))
    ).select(
        "projectid",
        "clientid",
        col("step").alias("open_touches"),
        col("hittimestamp").alias("last_touch_ms"),
        col("channel").alias("last_channel"),
        "past_conversions",
    )


def sessionize_site_hits(
    hits: DataFrame, timeout_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Group valid site hits into sessions that end after more than ``timeout_ms`` of inactivity.

    Hits in the same ``timeout_ms``-wide time bucket always share a session. They are therefore
    pre-aggregated per bucket, which bounds the size of a client's window partition regardless of
    its number of hits and channels.
    """
    buckets = (
        hits.filter(is_site_hit())
        .groupBy(*CLIENT_KEYS, time_bucket(timeout_ms))
        .agg(
            F.min("hittimestamp").alias("start_ms"),
            F.max("hittimestamp").alias("end_ms"),
            F.min(struct("hittimestamp", "channel"))["channel"].alias("channel"),
            count("*").alias("hits"),
            count_if("is_conversion").alias("conversions"),
        )
    )
    client_window = Window.partitionBy(*CLIENT_KEYS).orderBy("start_ms")
    gap_ms = col("start_ms") - lag("end_ms").over(client_window)
    entry_channel = when(col("starts"), col("channel"))
    return (
        buckets.withColumn("starts", coalesce(gap_ms > timeout_ms, lit(True)))
        .withColumn("session_no", count(entry_channel).over(client_window))
        .withColumn(
            "entry_channel", last(entry_channel, ignorenulls=True).over(client_window)
        )
        .groupBy(*CLIENT_KEYS, "session_no", "entry_channel")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("hits").alias("hits"),
            F.sum("conversions").alias("conversions"),
        )
        .select(
            "projectid",
            "clientid",
            "session_no",
            "start_ms",
            "end_ms",
            "hits",
            "conversions",
            "entry_channel",
        )
    )


def compute_funnel(hits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the clients that reach each step of their project's funnel in order, without skipping."""
    step_window = Window.partitionBy("projectid").orderBy("funnel_step")
    ranked_goals = catalogue.filter(isnotnull("funnel_step")).select(
        "projectid",
        "goal",
        "funnel_step",
        dense_rank().over(step_window).alias("level"),
    )
    goal_lookup = Lookup(ranked_goals, depth=F.max("level"))
    goal_hits = goal_lookup.join(hits, ["projectid", "goal"]).select(
        *CLIENT_KEYS, "level", "hittimestamp"
    )
    arrivals = _find_funnel_arrivals(goal_hits, goal_lookup.totals["depth"] or 1)
    level_stats = arrivals.groupBy("projectid", "level").agg(
        count("*").alias("clients"), avg("wait_ms").alias("mean_wait_ms")
    )
    levels = (
        goal_lookup.table.drop("goal")
        .distinct()
        .join(level_stats, ["projectid", "level"], "left")
    )
    return levels.fillna(0, "clients").select(
        "projectid",
        "funnel_step",
        "clients",
        try_divide("clients", lag("clients").over(step_window)).alias("step_rate"),
        "mean_wait_ms",
    )


def _find_funnel_arrivals(goal_hits: DataFrame, depth: int) -> DataFrame:
    """Return one row per client and level reached, using the previous level's arrival times."""
    goal_hits = checkpointed(goal_hits)
    hit_ms = col("hittimestamp")
    previous_arrival_ms = col("arrival_ms")
    level_lookups: list[Lookup] = []
    for level in range(1, depth + 1):
        candidates = goal_hits.filter(col("level") == level).drop("level")
        if level_lookups:
            candidates = (
                level_lookups[-1]
                .join(candidates, CLIENT_KEYS)
                .filter(hit_ms >= previous_arrival_ms)
            )
        else:
            candidates = candidates.withColumn("arrival_ms", lit(None).cast("bigint"))
        arrivals = candidates.groupBy(*CLIENT_KEYS).agg(
            F.min(hit_ms).alias("arrival_ms"),
            F.min(hit_ms - previous_arrival_ms).alias("wait_ms"),
        )
        level_lookups.append(Lookup(arrivals.withColumn("level", lit(level))))
    return reduce(DataFrame.unionByName, (arrivals.table for arrivals in level_lookups))


def build_repeat_cohorts(touches: DataFrame) -> DataFrame:
    """Compute weekly retention cohorts by first conversion week and first-touch channel."""
    week_start = week_of(utc_day())
    # Non-conversion touches are grouped under a null week, so each client has at most that row
    # plus one per week with a conversion.
    client_weeks = touches.groupBy(
        *CLIENT_KEYS, when(col("is_conversion"), week_start).alias("week")
    ).agg(
        F.min(struct(*TOUCH_ORDER)).alias("first_touch"),
        count("*").alias("conversions"),
    )
    client_window = Window.partitionBy(*CLIENT_KEYS)
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_keys = ("projectid", "cohort_week", "first_channel")
    counts = (
        client_weeks.withColumn("cohort_week", F.min("week").over(client_window))
        .withColumn(
            "first_channel", F.min("first_touch").over(client_window)["channel"]
        )
        .filter(isnotnull("week"))
        .groupBy(*cohort_keys, weeks_later)
        .agg(count("*").alias("clients"), F.sum("conversions").alias("conversions"))
    )
    cohort_size = F.max("clients").over(Window.partitionBy(*cohort_keys))
    return counts.withColumn("retention", col("clients") / cohort_size)


def compute_dashboard_totals(touches: DataFrame, months: Sequence[date]) -> DataFrame:
    """Roll up touches, conversions and exact client counts by project, platform and channel.

    Each rollup level is reported per month and across all ``months``; rolled-up columns are null.
    Months stay pivoted until the end, and a client's levels are aggregated in the partition that
    holds its channels, so six grouping sets with two distinct counts each need only two large
    shuffles. There are nearly as many groups as touches, so rows are repartitioned into
    bounded-size partitions before any aggregation.
    """
    count_conditions = {}
    for month in months:
        count_conditions[f"touches {month_label(month)}"] = in_month(month)
        count_conditions[f"conversions {month_label(month)}"] = in_month(month) & col(
            "is_conversion"
        )
    level = col("level")
    src = when(level >= 1, col("src")).alias("src")
    channel = when(level >= 2, col("channel")).alias("channel")
    projected = touches.select(*CLIENT_KEYS, "src", *TOUCH_ORDER)
    salts, num_partitions = estimate_salts_and_partitions(projected, CLIENT_KEYS)
    partition_keys = CLIENT_KEYS
    if salts is not None:
        projected = projected.withColumn("salt", salt(salts))
        partition_keys = (*CLIENT_KEYS, "salt")
    per_channel = (
        repartition_by_keys(projected, num_partitions, *partition_keys)
        .groupBy(*partition_keys, "src", "channel")
        .agg(
            *(
                F.sum(condition.cast("int")).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    per_client = (
        (
            per_channel
            if salts is None
            else repartition_by_keys(per_channel, num_partitions, *CLIENT_KEYS)
        )
        .withColumn("level", explode(lit([0, 1, 2])))
        .groupBy(*CLIENT_KEYS, src, channel)
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    labels = list(map(month_label, months))
    periods = [
        _period_totals(None, labels),
        *(_period_totals(month, [month]) for month in labels),
    ]
    return (
        per_client.groupBy("projectid", "src", "channel")
        .agg(array(*periods).alias("periods"))
        .select("projectid", "src", "channel", inline("periods"))
        .filter(col("touches") > 0)
    )


def _period_totals(label: str | None, months: Sequence[str]) -> Column:
    """Aggregate the per-client columns for ``months`` into a struct of totals."""
    touches, conversions = (
        sum(col(f"{measure} {month}") for month in months)
        for measure in ("touches", "conversions")
    )
    return struct(
        lit(label).cast("string").alias("month"),
        F.sum(touches).alias("touches"),
        F.sum(conversions).alias("conversions"),
        count_if(touches > 0).alias("clients"),
        count_if(conversions > 0).alias("converters"),
    )
