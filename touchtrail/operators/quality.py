"""Data quality checks on hits, for issues that would break or distort the path reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    weekday,
    when,
    xxhash64,
)

from touchtrail.functions.channels import channel_or_null, has_channel
from touchtrail.functions.goals import is_touch
from touchtrail.functions.paths import STEP_SEPARATOR
from touchtrail.functions.times import MINUTE_MS, utc_day
from touchtrail.operators.journeys import CLIENT_KEYS, is_unsettled, leads_to_conversion
from touchtrail.operators.path_reports import COOKIE_KEYS, Cohort
from touchtrail.operators.skew import Lookup, lookup_join
from touchtrail.operators.timelines import assign_overlapping_blocks
from touchtrail.operators.touches import is_attributable
from touchtrail.scope import ReportScope
from touchtrail.sources.hits import HIT_COLUMNS
from touchtrail.study import Study
from touchtrail.workspace import checkpointed

# Rows are deduplicated by timestamp before block assignment, so block width bounds the row count.
_BLOCK_MS = 10 * MINUTE_MS


def profile_data_quality(hits: DataFrame, study: Study) -> DataFrame:
    """Count quality issues per ``source_table``, project and platform. A row may have several.

    The hits are scanned once, and duplicate detection shuffles only a hash of each row.
    """
    conditions = {
        "hits": lit(True),
        "no_client": isnull("clientid"),
        "no_time": isnull("hittimestamp"),
        "outside_window": ~study.in_period(),
        "no_channel": ~has_channel(),
        "has_separator": channel_or_null().contains(STEP_SEPARATOR),
    }
    return hits.groupBy("source_table", "projectid", "src").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        (count("*") - count_distinct(*_hit_digest())).alias("repeats"),
        F.min("hittimestamp").alias("first_ms"),
        F.max("hittimestamp").alias("last_ms"),
    )


def compute_daily_volumes(
    hits: DataFrame,
    end_date: date,
    baseline_weeks: int = 4,
    min_baseline_hits: int = 50,
) -> DataFrame:
    """Count daily hits per project and platform, zero-filling gaps, against a same-weekday baseline.

    ``is_drop`` flags days below half their baseline (``usual_hits``), if it reaches ``min_baseline_hits``.
    """
    platform_window = Window.partitionBy("projectid", "src").orderBy("day")
    next_active_day = coalesce(lead("day").over(platform_window), lit(end_date))
    daily_counts = hits.groupBy("projectid", "src", utc_day().alias("day")).count()
    filled_counts = (
        daily_counts.withColumns(
            {"seen_on": col("day"), "silent_until": date_sub(next_active_day, 1)}
        )
        .withColumn("day", explode(sequence("seen_on", "silent_until")))
        .withColumn(
            "hits", when(col("day") == col("seen_on"), col("count")).otherwise(0)
        )
    )
    weekday_window = Window.partitionBy("projectid", "src", weekday("day")).orderBy(
        "day"
    )
    baseline = col("usual_hits")
    is_drop = (baseline >= min_baseline_hits) & (col("hits") < baseline / 2)
    return (
        filled_counts.select("projectid", "src", "day", "hits")
        .withColumn(
            "usual_hits",
            avg("hits").over(weekday_window.rowsBetween(-baseline_weeks, -1)),
        )
        .withColumn("is_drop", is_drop.eqNullSafe(True))
    )


def compute_filter_waterfall(hits: DataFrame, scope: ReportScope) -> DataFrame:
    """Count the hits and clients remaining after each filter of the timeline export."""
    rules = {
        "read": lit(True),
        "window": scope.in_period(),
        "project": scope.in_project() & scope.about_product(),
        "platform": scope.on_platform(),
        "goal": is_touch(scope.goals),
        "valid": is_attributable(),
        "cohort": col("in_cohort"),
        "trim": is_unsettled(),
        "paths": leads_to_conversion(),
    }
    failed_rule_indices = (
        when(~rule.eqNullSafe(True), index) for index, rule in enumerate(rules.values())
    )
    hits_with_spans = Cohort(hits, scope).spans.join(hits, COOKIE_KEYS, "left")
    rule_results = hits_with_spans.select(
        "clientid", coalesce(*failed_rule_indices, lit(len(rules))).alias("passed")
    )
    stages = list(enumerate(rules, start=1))
    client_counts = rule_results.groupBy("clientid").agg(
        *(
            count_if(col("passed") >= stage_no).alias(stage)
            for stage_no, stage in stages
        )
    )
    totals = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            coalesce(F.sum(stage), lit(0)).alias("hits"),
            count_if(isnotnull("clientid") & (col(stage) > 0)).alias("clients"),
        )
        for stage_no, stage in stages
    )
    return client_counts.agg(array(*totals).alias("stages")).select(inline("stages"))


def build_conversion_reports(
    hits: DataFrame, dedup_window_ms: int = 5_000
) -> DataFrame:
    """Aggregate the conversions in valid hits to one *report* per client, timestamp and platform.

    Each report has a row ``count`` and the minimum ``channel``. ``is_echo`` flags a cross-platform
    duplicate: a report that follows one from another platform within ``dedup_window_ms``.
    """
    reports = (
        hits.filter("is_conversion")
        .groupBy(*CLIENT_KEYS, "hittimestamp", "src", "is_conversion")
        .agg(count("*").alias("count"), F.min("channel").alias("channel"))
    )
    block_window = Window.partitionBy(*CLIENT_KEYS, "block").orderBy(
        "hittimestamp", "src"
    )
    platform_changed = lag("src").over(block_window) != col("src")
    other_platform_ms = F.max("switched_from_ms").over(block_window)
    is_cross_platform_duplicate = (
        col("hittimestamp") - other_platform_ms <= dedup_window_ms
    )
    return (
        assign_overlapping_blocks(
            reports, max(_BLOCK_MS, dedup_window_ms), dedup_window_ms
        )
        .withColumn(
            "switched_from_ms",
            when(platform_changed, lag("hittimestamp").over(block_window)),
        )
        .withColumn("is_echo", is_cross_platform_duplicate.eqNullSafe(True))
        .filter("is_own")
    )


def count_duplicate_conversions(hits: DataFrame) -> DataFrame:
    """Count same-platform (``repeats``) and cross-platform (``echoes``) duplicates per project and day."""
    daily_reports = build_conversion_reports(hits).groupBy(
        "projectid", utc_day().alias("day")
    )
    return daily_reports.agg(
        F.sum("count").alias("conversions"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if("is_echo").alias("echoes"),
        (count("*") - count_if("is_echo")).alias("net_conversions"),
    )


def find_outlier_clients(
    hits: DataFrame, percentile: int = 99, factor: int = 3
) -> Lookup:
    """Find clients whose valid hit count exceeds ``factor`` times their project's ``percentile``."""
    volumes = checkpointed(
        hits.groupBy(*CLIENT_KEYS).agg(
            count("*").alias("hits"), count_if("is_conversion").alias("conversions")
        )
    )
    volumes_with_baseline = lookup_join(
        volumes, _compute_volume_percentile(volumes, percentile), ["projectid"]
    )
    return Lookup(
        volumes_with_baseline.filter(col("hits") > factor * col("usual_hits"))
    )


def profile_outlier_clients(hits: DataFrame) -> DataFrame:
    """Profile outlier clients by volume, channel count and hit rate to help identify crawlers."""
    outliers = find_outlier_clients(hits)
    outlier_hits = outliers.join(hits, CLIENT_KEYS, "semi")
    channel_counts = outlier_hits.groupBy(*CLIENT_KEYS).agg(
        count_distinct("channel").alias("channels")
    )
    return (
        outliers.table.join(channel_counts, list(CLIENT_KEYS))
        .join(_compute_client_activity(outlier_hits), list(CLIENT_KEYS))
        .select(
            "projectid",
            "clientid",
            "hits",
            (col("hits") / col("project_hits")).alias("hit_share"),
            "conversions",
            "channels",
            "active_days",
            "peak_minute_hits",
        )
    )


def _hit_digest() -> list[Column]:
    """Return a 128-bit hash of the hit columns. A null mask is included because xxhash64 skips nulls."""
    null_mask = expr(
        " + ".join(f"if({c} IS NULL, {1 << n}, 0)" for n, c in enumerate(HIT_COLUMNS))
    )
    return [xxhash64(lit(salt), null_mask, *HIT_COLUMNS) for salt in range(2)]


def _compute_volume_percentile(volumes: DataFrame, percentile: int) -> DataFrame:
    """Compute the exact percentile of hits per client. N hits yield at most sqrt(2N) distinct counts."""
    histogram = volumes.groupBy("projectid", "hits").agg(count("*").alias("clients"))
    project_window = Window.partitionBy("projectid")
    cumulative_clients = F.sum("clients").over(project_window.orderBy("hits"))
    reaches_percentile = (
        cumulative_clients * 100 >= F.sum("clients").over(project_window) * percentile
    )
    return (
        histogram.withColumn("covered", reaches_percentile)
        .groupBy("projectid")
        .agg(
            F.min(when(col("covered"), col("hits"))).alias("usual_hits"),
            F.sum(col("hits") * col("clients")).alias("project_hits"),
        )
    )


def _compute_client_activity(hits: DataFrame) -> DataFrame:
    """Compute each client's active days and peak hit count in any 60-second window."""
    timestamp_counts = hits.groupBy(*CLIENT_KEYS, "hittimestamp").count()
    block_window = Window.partitionBy(*CLIENT_KEYS, "block").orderBy("hittimestamp")
    # Two running totals take linear time, whereas a sliding frame is recomputed for every row.
    running_total = F.sum("count").over(block_window)
    lagged_total = F.sum("count").over(
        block_window.rangeBetween(Window.unboundedPreceding, -MINUTE_MS)
    )
    return (
        assign_overlapping_blocks(timestamp_counts, _BLOCK_MS, MINUTE_MS)
        .withColumn("minute_hits", running_total - coalesce(lagged_total, lit(0)))
        .groupBy(*CLIENT_KEYS, utc_day())
        .agg(F.max("minute_hits").alias("minute_hits"))
        .groupBy(*CLIENT_KEYS)
        .agg(
            count("*").alias("active_days"),
            F.max("minute_hits").alias("peak_minute_hits"),
        )
    )
