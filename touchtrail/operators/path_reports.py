"""Single-project path reports: timelines, path frequencies, and success and failure counts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    bool_or,
    col,
    count,
    desc,
    element_at,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
)

from touchtrail.functions.goals import reaches_goal
from touchtrail.functions.paths import split_steps
from touchtrail.operators.journeys import (
    TOUCH_ORDER,
    compute_conversion_spans,
    cut_journeys,
    is_unsettled,
    leads_to_conversion,
    aggregate_journeys,
)
from touchtrail.operators.skew import Lookup, lookup_join
from touchtrail.operators.timelines import Scan
from touchtrail.operators.touches import as_touches, is_attributable
from touchtrail.scope import ReportScope
from touchtrail.workspace import checkpointed, materialize_with_metrics

COOKIE_KEYS = ("clientid",)


class ScopeCounts(NamedTuple):
    """The cohort size and the number of in-scope hits excluded for a missing client or channel."""

    converting_clients: int
    hits_set_aside: int


class Cohort:
    """The clients who converted in a scope's window, and their paths.

    The first pass aggregates conversions to one row per client. The second pass keeps only those
    clients' touches since their last conversion before the window, to avoid sorting other rows.
    """

    def __init__(self, hits: DataFrame, scope: ReportScope) -> None:
        self._separator = scope.notation.separator
        self._touches = get_scoped_touches(hits, scope).select(
            *COOKIE_KEYS, *TOUCH_ORDER
        )
        # Hits without a client or a channel are counted in the same pass, under a null clientid.
        relevant_hits = hits.filter(
            scope.covers() & (reaches_goal(scope.goals) | ~is_attributable())
        )
        keyed_hits = relevant_hits.withColumn(
            "clientid", when(is_attributable(), col("clientid"))
        )
        spans = compute_conversion_spans(
            keyed_hits, COOKIE_KEYS, scope.start_ms, scope.finish_ms
        )
        is_excluded = isnull("clientid")
        self.spans = Lookup(
            spans.filter(col("in_cohort") | is_excluded),
            converting_clients=count("clientid"),
            hits_set_aside=zeroifnull(F.sum(when(is_excluded, col("span_rows")))),
        )
        self.tally = ScopeCounts(**self.spans.totals)

    def touches(self) -> DataFrame:
        """Return all in-scope touches for the cohort's clients."""
        return self.spans.join(self._touches, COOKIE_KEYS)

    def kept_touches(self) -> DataFrame:
        """Return the cohort's touches, excluding journeys that converted before the window."""
        return self.touches().filter(is_unsettled())

    def journeys(self) -> DataFrame:
        """Return journeys converted since the window start and each client's open journey, if any."""
        return aggregate_journeys(
            build_cohort_steps(self.kept_touches()), COOKIE_KEYS, self._separator
        )

    def timelines(self) -> DataFrame:
        """Return the client, path and timeline of each conversion since the window start."""
        steps = build_cohort_steps(self.kept_touches().filter(leads_to_conversion()))
        journeys = aggregate_journeys(steps, COOKIE_KEYS, self._separator)
        return journeys.select("clientid", "user_path", "timeline")


def get_scoped_touches(hits: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the in-scope hits that qualify as path steps, with their channel."""
    return as_touches(hits.filter(scope.covers() & is_attributable()), scope.goals)


def build_cohort_steps(touches: DataFrame, **scans: Scan) -> DataFrame:
    """Split a cohort's touches into journeys, checkpointing the small input to avoid recomputation."""
    return cut_journeys(
        checkpointed(touches.select(*COOKIE_KEYS, *TOUCH_ORDER)), COOKIE_KEYS, **scans
    )


def count_path_frequencies(timelines: DataFrame) -> DataFrame:
    """Count conversions per path."""
    return timelines.groupBy("user_path").count()


def most_frequent_first() -> list[Column]:
    """Return the sort order for published path frequencies."""
    return [desc("count"), asc("user_path")]


def count_path_outcomes(journeys: DataFrame) -> DataFrame:
    """Count successes (``true``) and failures (``false``) per path, with null instead of zero."""
    converted = col("converted")
    return journeys.groupBy(col("user_path").alias("paths")).agg(
        F.sum(when(converted, 1)).alias("true"),
        F.sum(when(~converted, 1)).alias("false"),
    )


def compute_path_shares(journeys: DataFrame) -> DataFrame:
    """Return the result of ``count_path_outcomes`` with each path's ``share`` of all successes."""
    outcomes = materialize_with_metrics(
        count_path_outcomes(journeys), successes=zeroifnull(F.sum("true"))
    )
    share = try_divide(col("true"), lit(outcomes.totals["successes"]))
    return outcomes.rows.withColumn("share", share)


def count_total_successes(hits: DataFrame, scope: ReportScope) -> DataFrame:
    """Count the cohort's successful journeys, reading only conversion hits."""
    conversions = hits.filter(
        scope.covers() & reaches_goal(scope.goals) & is_attributable()
    )
    spans = compute_conversion_spans(
        conversions, COOKIE_KEYS, scope.start_ms, scope.finish_ms
    )
    return spans.filter("in_cohort").agg(
        zeroifnull(F.sum("successes")).alias("total_conversion")
    )


def explode_timelines(
    timelines: DataFrame, separator: str
) -> tuple[DataFrame, DataFrame]:
    """Explode exported timelines to one row per step and return the steps and the rejected rows.

    A row is rejected if its path and timeline differ in length, as when a channel contains the separator.
    """
    source_columns = {"channel": "user_path", "hittimestamp": "timeline"}
    parsed = timelines.withColumns(
        {name: split_steps(source_columns[name], separator) for name in source_columns}
    )
    lengths_match = size("channel") == size("hittimestamp")
    valid_timelines = parsed.filter(lengths_match).withColumn(
        "conversion_ms", element_at("hittimestamp", -1).cast("bigint")
    )
    steps = valid_timelines.select(
        "clientid", "conversion_ms", posexplode(arrays_zip("channel", "hittimestamp"))
    ).select(
        "clientid",
        "conversion_ms",
        (col("pos") + 1).cast("bigint").alias("step"),
        "col.channel",
        col("col.hittimestamp").cast("bigint").alias("hittimestamp"),
    )
    return steps, parsed.filter(~lengths_match).select(*timelines.columns)


def get_converters(hits: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the distinct clients with a conversion in the window, even one without a channel."""
    conversions = hits.filter(scope.is_subject() & scope.converts_in_window())
    return conversions.select("clientid").dropna().distinct()


def build_converter_profiles(hits: DataFrame, scope: ReportScope) -> DataFrame:
    """Summarize each converter's conversions in the window and flag any in the lookback period."""
    conversions = hits.filter(
        scope.covers() & reaches_goal(scope.goals) & isnotnull("clientid")
    )
    time_in_window = when(scope.in_window(), col("hittimestamp"))
    profiles = conversions.groupBy("clientid").agg(
        count(time_in_window).alias("conversions"),
        F.min(time_in_window).alias("first_ms"),
        F.max(time_in_window).alias("last_ms"),
        bool_or(col("hittimestamp") < scope.start_ms).alias("converted_before"),
    )
    return profiles.filter(col("conversions") > 0)


def get_cohort_hits(hits: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the converters' raw hits regardless of time or goal, preserving duplicates."""
    subject_hits = hits.filter(scope.is_subject())
    return lookup_join(
        subject_hits, get_converters(hits, scope), COOKIE_KEYS, "semi"
    ).select(*hits.columns)
