"""Split each client's touches into journeys.

A journey ends with a conversion; touches after a client's last conversion form an open journey.
Most analyses operate on *steps*, one row per touch annotated with its position in the journey, so
a journey never has to fit in a single row. Touches are collected only for outputs that need the
full path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from touchtrail.functions.paths import (
    DEFAULT_NOTATION,
    STEP_SEPARATOR,
    PathNotation,
    path_text,
    timeline_text,
)
from touchtrail.functions.reuse import built_once
from touchtrail.functions.times import in_time_range, utc_day
from touchtrail.operators.timelines import (
    POSITION_COLUMN,
    STRETCH_COLUMN,
    Scan,
    limit_to_stretch,
    last_before,
    piece_number,
    position_after,
    position_before,
    scan_timelines,
    time_after,
)

# The client ID comes first because Spark sorts fastest with a high-cardinality leading key.
CLIENT_KEYS = ("clientid", "projectid")

# Identify a journey within a client. The values are otherwise opaque.
JOURNEY_ID_COLUMNS = (STRETCH_COLUMN, "journey_key")
JOURNEY_KEYS = (*CLIENT_KEYS, *JOURNEY_ID_COLUMNS)

# On timestamp ties, non-conversion touches sort before the conversion they led to.
TIME_ORDER = ("hittimestamp", "is_conversion")
TOUCH_ORDER = (*TIME_ORDER, "channel")

# Sentinel channel value that marks a journey boundary. Real channels are never empty.
_CUT = ""


def cut_journeys(
    touches: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    order: Sequence[str] = TOUCH_ORDER,
    keep: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Convert touches to steps with the ``keys``, ``order`` and ``keep`` columns plus those below.

    ============================  =============================================================
    ``stretch``, ``journey_key``  journey identifier; ``position`` increases within a journey
    ``step``                      1-based index of the touch within its journey
    ``converted``                 whether the journey ends in a conversion
    ``conversion_ms``             conversion timestamp; null for open journeys
    ``steps_left``                touches remaining until conversion; null for open journeys
    ``is_first``, ``is_last``     whether the touch is the first or last in its journey
    ``previous_channel``          channel of the previous step; null for the first step
    ``next_ms``                   timestamp of the next step; null for the last step
    ============================  =============================================================

    Unused columns are pruned and never computed. Additional ``scans``, such as
    ``journey_no=journey_number()``, run in the same pass.
    """
    projected = touches.select(*keys, *order, *keep)
    scanned = scan_timelines(
        projected, keys, order, "is_conversion", **_journey_scans(), **scans
    )
    return scanned.withColumns(_step_columns()).drop("last_cut", "next_cut")


def journey_number() -> Scan:
    """Return a scan that numbers each client's journeys, starting at 1."""
    return piece_number("is_conversion")


def journey_length() -> Column:
    """Return the number of touches in a step's journey. Defined only for converted journeys."""
    return col("step") + col("steps_left")


def build_time_only_steps(
    touches: DataFrame, keep: Sequence[str] = (), **scans: Scan
) -> DataFrame:
    """Build steps for analyses that ignore channels, to avoid computing, shuffling or sorting them."""
    return cut_journeys(touches, CLIENT_KEYS, TIME_ORDER, ["channel", *keep], **scans)


def compute_conversion_spans(
    conversions: DataFrame,
    keys: Sequence[str],
    start_ms: int | Column,
    finish_ms: int | Column,
) -> DataFrame:
    """Compute per-client time bounds of the journeys that convert at or after ``start_ms``.

    Conversions are a small fraction of touches, so reports compute these bounds first and shuffle
    only the touches within them. ``settled_ms`` is the last conversion before ``start_ms``, if any.
    ``in_cohort`` flags clients with a conversion in ``[start_ms, finish_ms)``, and ``successes``
    counts conversions at or after ``start_ms``.
    """
    hit_ms = col("hittimestamp")
    return conversions.groupBy(*keys).agg(
        count("*").alias("span_rows"),
        count_if(hit_ms >= start_ms).alias("successes"),
        bool_or(in_time_range(start_ms, finish_ms)).alias("in_cohort"),
        F.max(when(hit_ms < start_ms, hit_ms)).alias("settled_ms"),
        F.max(hit_ms).alias("last_conversion_ms"),
    )


def is_unsettled() -> Column:
    """Return whether a touch is after its client's ``settled_ms``; true if that is null."""
    return isnull("settled_ms") | (col("hittimestamp") > col("settled_ms"))


def leads_to_conversion() -> Column:
    """Return whether a touch is at or before its client's ``last_conversion_ms``."""
    return col("hittimestamp") <= col("last_conversion_ms")


def aggregate_journeys(
    steps: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    separator: str = STEP_SEPARATOR,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per journey: ``keys``, status, length, time span, ``user_path`` and ``timeline``."""
    extra_columns = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    journeys = steps.groupBy(*keys, *JOURNEY_ID_COLUMNS)
    return journeys.agg(*_journey_columns(separator), *extra_columns).drop(
        *JOURNEY_ID_COLUMNS
    )


def build_numbered_journeys(touches: DataFrame) -> DataFrame:
    """Build all converted and open journeys, keyed by project, client and ``journey_no``."""
    steps = cut_journeys(touches, journey_no=journey_number())
    journeys = aggregate_journeys(steps, (*CLIENT_KEYS, "journey_no"))
    return journeys.select("projectid", *journeys.drop("projectid").columns)


def build_converted_journeys(
    steps: DataFrame, keys: Sequence[str] = CLIENT_KEYS
) -> DataFrame:
    """Aggregate converted journeys, filtering out open ones before building path strings."""
    return aggregate_journeys(steps.filter("converted"), keys)


def build_day_sequences(
    touches: DataFrame, notation: PathNotation = DEFAULT_NOTATION
) -> DataFrame:
    """Collect each client's daily touches into ordered arrays.

    ``channel_seq`` and ``hts_seq`` include conversion markers; ``time_seq`` has plain timestamps.
    """

    def mark_conversions(field: str) -> Column:
        return transform(
            "touches", lambda t: notation.marked(t[field], t["is_conversion"])
        )

    # Map-side aggregation does not reduce the size of collected lists, so shuffle the narrow rows.
    daily_touches = touches.select(
        *CLIENT_KEYS, utc_day().alias("day"), *TOUCH_ORDER
    ).repartition(*CLIENT_KEYS, "day")
    sorted_touches = sort_array(collect_list(struct(*TOUCH_ORDER))).alias("touches")
    return (
        daily_touches.groupBy(*CLIENT_KEYS, "day")
        .agg(sorted_touches)
        .select(
            "projectid",
            "clientid",
            "day",
            mark_conversions("channel").alias("channel_seq"),
            mark_conversions("hittimestamp").alias("hts_seq"),
            col("touches.hittimestamp").cast("array<string>").alias("time_seq"),
        )
    )


@built_once
def _journey_scans() -> dict[str, Scan]:
    is_conversion = col("is_conversion")
    scans = {
        "journey_key": journey_number(),
        "last_cut": position_before(is_conversion),
        "next_cut": position_after(is_conversion),
        "conversion_ms": time_after(is_conversion),
        "previous_channel": last_before(
            when(is_conversion, _CUT).otherwise(col("channel"))
        ),
        "next_ms": time_after(lit(True)),
    }
    return {name: limit_to_stretch(scan) for name, scan in scans.items()}


@built_once
def _step_columns() -> dict[str, Column]:
    """Derive the step columns from the scan results, respecting journey boundaries."""
    is_conversion = col("is_conversion")
    position = col(POSITION_COLUMN)
    previous_channel = nullif("previous_channel", lit(_CUT))
    return {
        "step": position - zeroifnull("last_cut"),
        "converted": is_conversion | isnotnull("conversion_ms"),
        "conversion_ms": when(is_conversion, col("hittimestamp")).otherwise(
            col("conversion_ms")
        ),
        "steps_left": when(is_conversion, 0).otherwise(col("next_cut") - position),
        "is_first": previous_channel.isNull(),
        "is_last": is_conversion | isnull("next_ms"),
        "previous_channel": previous_channel,
        "next_ms": when(~is_conversion, col("next_ms")),
    }


@built_once
def _journey_columns(separator: str) -> tuple[Column, ...]:
    return (
        F.max("is_conversion").alias("converted"),
        count("*").alias("touches"),
        F.min("hittimestamp").alias("start_ms"),
        F.max("hittimestamp").alias("end_ms"),
        path_text(separator=separator).alias("user_path"),
        timeline_text(separator).alias("timeline"),
    )
