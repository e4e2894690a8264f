"""Streaming jobs over client timelines. Late-arriving hits update or retract published rows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    try_divide,
    when,
)

from touchtrail.functions.channels import is_ad_click, is_site_hit
from touchtrail.functions.times import WEEK_MS
from touchtrail.operators.ads import match_clicks
from touchtrail.operators.changes import (
    AFTER,
    SIGNED_CLIENT_KEYS,
    compute_changeset,
    with_settled_time,
)
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    TOUCH_ORDER,
    journey_number,
    aggregate_journeys,
)
from touchtrail.operators.skew import lookup_join, repeat_rows, with_totals
from touchtrail.operators.touches import get_study_touches
from touchtrail.sources.tables import CURRENT, HISTORY, read_table, stream_table
from touchtrail.sources.versioned import DELETED, CountTable
from touchtrail.streaming.base import JourneyJob, TimelineJob, compute_step_deltas
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import checkpointed, make_unique_path


class SuccessPaths(JourneyJob):
    """Maintains the path and timeline of every conversion in the reporting window."""

    result_schema = (
        "projectid bigint, clientid string, conversion_ms bigint, user_path string, "
        "timeline string, copies bigint"
    )
    result_keys = ("conversion_ms", *CLIENT_KEYS, "user_path", "timeline")

    def load_archive(self, hits: DataFrame) -> None:
        """Seed the touch log before the first run with archived hits that can affect results.

        This includes each client's last conversion before the window, which keeps older,
        late-arriving touches out of the window's paths.
        """
        if self.touch_log.latest_version() is None:
            touches_df = get_study_touches(hits, self.study).select(
                *CLIENT_KEYS, *TOUCH_ORDER
            )
            seed_df = touches_df.withColumn("changed_ms", lit(self.study.start_ms))
            is_relevant = isnull("settled_ms") | (
                col("hittimestamp") >= col("settled_ms")
            )
            self.log(with_settled_time(seed_df).filter(is_relevant), version=0)

    def changes(self, old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
        deltas_df = compute_step_deltas(old_df, new_df).filter(
            col("conversion_ms") >= self.study.start_ms
        )
        return (
            aggregate_journeys(deltas_df, SIGNED_CLIENT_KEYS)
            .withColumnRenamed("end_ms", "conversion_ms")
            .groupBy(*self.result_keys)
            .agg(
                count_if(col("sign") == AFTER).alias("copies"),
                F.sum("sign").alias("gained"),
            )
            .filter(col("gained") != 0)
            .withColumn(DELETED, col("copies") == 0)
        )

    def result(self) -> DataFrame:
        return repeat_rows(self.table.read(), "copies")


class PathShare(JourneyJob):
    """Maintains success and failure counts per path for clients who converted in the window."""

    result_schema = (
        "projectid bigint, user_path string, successes bigint, failures bigint"
    )
    result_keys = ("projectid", "user_path")
    table_kind = CountTable

    def touches(self, stream_df: DataFrame) -> DataFrame:
        return get_study_touches(
            stream_df, replace(self.study, lookback_start=self.study.start)
        )

    def changes(self, old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
        converted = col("converted")
        sign = col("sign")
        is_converter = converted | (col("journey_no") > 1) | isnotnull("settled_ms")
        deltas_df = compute_step_deltas(
            old_df, new_df, journey_no=journey_number()
        ).filter(is_converter)
        delta_aggs = (
            F.sum(when(converted, sign).otherwise(0)).alias("successes"),
            F.sum(when(converted, 0).otherwise(sign)).alias("failures"),
        )
        paths_df = (
            aggregate_journeys(deltas_df, SIGNED_CLIENT_KEYS)
            .groupBy(*self.result_keys)
            .agg(*delta_aggs)
        )
        return paths_df.filter("successes != 0 OR failures != 0")

    def result(self) -> DataFrame:
        """Compute shares at read time, since each new success changes all of a project's shares."""
        successes, failures = (
            nullif(name, lit(0)) for name in ("successes", "failures")
        )
        return with_totals(
            self.table.read(), ["projectid"], total=F.sum("successes")
        ).select(
            *self.result_keys,
            successes.alias("successes"),
            failures.alias("failures"),
            try_divide(successes, "total").alias("share"),
        )


class StalledJourneys(JourneyJob):
    """Maintains an alert for each non-conversion touch followed by seven days of client inactivity.

    Uses event time only. An alert is published with the touch and becomes due at ``due_ms``, so it
    needs no further events from the client. It is retracted if another touch falls in between.
    """

    result_schema = "projectid bigint, clientid string, due_ms bigint, channel string, touches bigint"
    result_keys = ("due_ms", *CLIENT_KEYS)
    quiet_ms = WEEK_MS

    def changes(self, old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
        due_ms = col("due_ms")
        alerts_df = (
            compute_step_deltas(old_df, new_df)
            .withColumn("due_ms", col("hittimestamp") + self.quiet_ms)
            .withColumnRenamed("step", "touches")
            .filter(~col("is_conversion") & (due_ms < self.study.finish_ms))
            .filter(isnull("next_ms") | (col("next_ms") > due_ms))
        )
        return compute_changeset(alerts_df, self.result_keys, ["channel", "touches"])


class ClickMatching(TimelineJob):
    """Matches each site conversion to the ad clicks in the preceding seven days."""

    result_schema = (
        "projectid bigint, clientid string, conversion_ms bigint, matched_clicks bigint, "
        "click_ms bigint, click_channel string"
    )
    result_keys = ("conversion_ms", *CLIENT_KEYS)
    reach_ms = WEEK_MS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_eligible = when(col("is_conversion"), is_site_hit()).otherwise(is_ad_click())
        return (
            get_study_touches(stream_df, self.study)
            .filter(is_eligible)
            .select(*CLIENT_KEYS, *TOUCH_ORDER)
        )

    def needed_since(self) -> Column:
        return F.min("hittimestamp") - self.reach_ms

    def changes(self, old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
        """Recompute matches for conversions at or after each client's earliest new hit.

        Conversions are never removed, so the changeset contains no deletes.
        """
        if old_df is None:
            return match_clicks(new_df, self.reach_ms)
        earliest_df = new_df.groupBy(*CLIENT_KEYS).agg(
            F.min("hittimestamp").alias("changed_ms")
        )
        lookback_ms = when(col("is_conversion"), 0).otherwise(self.reach_ms)
        events_df = lookup_join(
            old_df.unionByName(new_df), earliest_df, CLIENT_KEYS
        ).filter(col("hittimestamp") >= col("changed_ms") - lookback_ms)
        return match_clicks(checkpointed(events_df), self.reach_ms)


def stream_success_paths(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> DataFrame:
    """Maintain each conversion's path and timeline from the archive and the hit stream."""
    job = SuccessPaths(spark, output or make_unique_path(spark, "success-paths"), study)
    job.load_archive(read_table(spark, data_dir, HISTORY))
    return job.run(stream_table(spark, data_dir, CURRENT), every)


def stream_path_share(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> DataFrame:
    """Maintain each project's success, failure and share report from the hit stream."""
    job = PathShare(spark, output or make_unique_path(spark, "path-share"), study)
    return job.run(stream_table(spark, data_dir, CURRENT), every)


def stream_stalled_journeys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert to trigger a reminder when an open journey is inactive for seven days."""
    job = StalledJourneys(
        spark, output or make_unique_path(spark, "stalled-journeys"), study
    )
    return job.run(stream_table(spark, data_dir, CURRENT), every)


def stream_click_matching(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> DataFrame:
    """Match site conversions to ad clicks in the preceding week, regardless of arrival order."""
    job = ClickMatching(
        spark, output or make_unique_path(spark, "click-matches"), study
    )
    return job.run(stream_table(spark, data_dir, CURRENT), every)
