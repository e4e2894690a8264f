"""Raw hit feed ingestion: cast text lines to typed columns and upsert them into a hit table."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    struct,
    unix_millis,
    when,
)

from touchtrail.functions.goals import normalized_goal, reaches_goal
from touchtrail.functions.text import parse_integer
from touchtrail.functions.times import DAY_MS, in_time_range, midnight_ms
from touchtrail.operators.skew import Lookup, lookup_join
from touchtrail.operators.touches import HIT_HASH_COLUMN, hit_key_hash
from touchtrail.sources.hits import HIT_COLUMNS, HIT_SCHEMA, NUMBER_COLUMNS
from touchtrail.workspace import (
    MaterializedResult,
    checkpointed,
    materialize_with_metrics,
)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Merged rows store their source line's version so that an older line can never overwrite them.
MERGED_SCHEMA = f"{HIT_SCHEMA}, outcome string, received_at timestamp, line_id bigint"

_REQUIRED_COLUMNS = ("projectid", "clientid", "hittimestamp", "src")
_MERGE_KEYS = (*_REQUIRED_COLUMNS, "goal_key")
_VERSION_COLUMNS = ("received_at", "line_id")
_MIN_VALID_TIMESTAMP_MS = midnight_ms(date(2000, 1, 1))


def cast_lines(lines: DataFrame) -> DataFrame:
    """Cast the numeric columns to integers, preserving the original text in ``raw_<column>``.

    ``malformed`` lists the columns that failed to parse, or is null if there are none.
    """
    typed_lines = lines.withColumns(
        {f"raw_{name}": col(name) for name in NUMBER_COLUMNS}
        | {name: parse_integer(name) for name in NUMBER_COLUMNS}
    )
    parse_errors = (
        when(isnotnull(f"raw_{name}") & isnull(name), name) for name in NUMBER_COLUMNS
    )
    return typed_lines.withColumn(
        "malformed", nullif(concat_ws(",", *parse_errors), lit(""))
    )


def malformed_reason() -> Column:
    """Return the reason a typed line cannot be loaded, or null if it is well-formed."""
    return concat(lit("malformed "), "malformed")


def rejection_reason() -> Column:
    """Return the reason a typed line cannot be merged: a malformed value or a missing key column."""
    missing_reasons = (
        when(isnull(name), f"missing {name}") for name in _REQUIRED_COLUMNS
    )
    return coalesce(malformed_reason(), *missing_reasons)


def get_quarantined_lines(typed_lines: DataFrame, reason: Column) -> DataFrame:
    """Return the lines with a non-null rejection ``reason``, restoring their raw text values."""
    rejected = typed_lines.withColumn("reason", reason).filter(isnotnull("reason"))
    restored = rejected.withColumns(
        {name: col(f"raw_{name}") for name in NUMBER_COLUMNS}
    )
    return restored.select("line_id", "received_at", *HIT_COLUMNS, "reason")


def get_mergeable_lines(typed_lines: DataFrame) -> DataFrame:
    return typed_lines.filter(rejection_reason().isNull()).select(
        *HIT_COLUMNS, *_VERSION_COLUMNS
    )


def compute_lateness_distribution(
    typed_lines: DataFrame, goals: Sequence[int]
) -> DataFrame:
    """Count distinct lines by arrival delay in whole days, with the cumulative share received.

    ``days_late`` is null when the hit timestamp is invalid: missing, malformed, before the year
    2000 (which catches zeros and epoch seconds), or at least a day after the line was received.
    These lines are excluded from the shares.
    """
    hit_ms = col("hittimestamp")
    received_ms = unix_millis("received_at")
    is_valid = in_time_range(_MIN_VALID_TIMESTAMP_MS, received_ms + DAY_MS)
    days_late = when(
        is_valid, floor((received_ms - least(hit_ms, received_ms)) / DAY_MS)
    )
    counts = (
        typed_lines.select(
            "line_id", "projectid", "src", days_late.alias("days_late"), "goal"
        )
        .distinct()
        .groupBy("projectid", "src", "days_late")
        .agg(
            count("*").alias("lines"),
            count_if(reaches_goal(goals)).alias("conversions"),
        )
    )
    platform_window = Window.partitionBy("projectid", "src")
    valid_count = F.sum(when(isnotnull("days_late"), col("lines")))
    cumulative_count = valid_count.over(platform_window.orderBy("days_late"))
    return counts.withColumn(
        "arrived_share", cumulative_count / valid_count.over(platform_window)
    )


def as_merged_table(hits: DataFrame) -> DataFrame:
    """Initialize a hit table with the metadata columns that ``merge_lines`` maintains."""
    return hits.select(
        *HIT_COLUMNS,
        lit(KEPT).alias("outcome"),
        lit(None).cast("timestamp").alias("received_at"),
        lit(None).cast("bigint").alias("line_id"),
    )


def get_latest_lines(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate mergeable lines to the latest per hit, computing ``extra_aggs`` over all versions.

    A hit is keyed by project, client, timestamp, platform and goal.
    """
    value_columns = [name for name in HIT_COLUMNS if name not in _REQUIRED_COLUMNS]
    latest_lines = lines.groupBy(*_REQUIRED_COLUMNS, normalized_goal()).agg(
        F.max(struct(*_VERSION_COLUMNS, *value_columns)).alias("line"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return latest_lines.select(*_REQUIRED_COLUMNS, "line.*", *extra_aggs)


def mark_replaced(hits: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Add a ``replaced`` flag for hits that match ``latest_lines`` on the merge keys."""
    delivered_keys = _with_goal_key(latest_lines).select(
        *_MERGE_KEYS, lit(True).alias("replaced")
    )
    joined = lookup_join(_with_goal_key(hits), delivered_keys, _MERGE_KEYS, "left")
    return joined.select(*hits.columns, isnotnull("replaced").alias("replaced"))


def get_delivered_hit_hashes(lines: DataFrame) -> MaterializedResult:
    """Materialize the distinct hit key hashes of mergeable ``lines``."""
    return materialize_with_metrics(lines.select(hit_key_hash()).distinct())


def mark_merge_candidates(hits: DataFrame, hit_hashes: MaterializedResult) -> DataFrame:
    """Add an ``is_touched`` flag for hits a merge may change: those whose hash is in ``hit_hashes``."""
    hash_lookup = Lookup(
        replace(hit_hashes, rows=hit_hashes.rows.withColumn("is_touched", lit(True)))
    )
    joined = hash_lookup.join(
        hits.select("*", hit_key_hash()), [HIT_HASH_COLUMN], "left"
    )
    return joined.select(*hits.columns, isnotnull("is_touched").alias("is_touched"))


def merge_lines(
    target: DataFrame, lines: DataFrame, all_touched: bool = False
) -> DataFrame:
    """Upsert mergeable ``lines`` into ``target``, keeping the latest line per hit across all merges.

    All stored duplicates of a delivered hit are replaced by one row. The merge is idempotent and
    independent of batching and order. Set ``all_touched`` to skip the candidate lookup when
    ``target`` is materialized and contains only hits flagged by ``mark_merge_candidates``.
    """
    lines = lines.withColumn("outcome", lit(INSERTED))
    if all_touched:
        unaffected, candidates = target.limit(0), target
    else:
        # Only rows whose key hash matches an incoming line can change. The rest pass through.
        hash_lookup = Lookup(get_delivered_hit_hashes(lines))
        hashed = target.select("*", hit_key_hash())
        unaffected = hash_lookup.join(hashed, [HIT_HASH_COLUMN], "anti").drop(
            HIT_HASH_COLUMN
        )
        candidates = checkpointed(
            hash_lookup.join(hashed, [HIT_HASH_COLUMN], "semi").drop(HIT_HASH_COLUMN)
        )

    is_original = col("outcome") == KEPT
    # Original rows have a null version, so any line supersedes them, but their presence
    # distinguishes updates from inserts.
    upserts = checkpointed(
        get_latest_lines(
            candidates.unionByName(lines), existed=bool_or(col("outcome") != INSERTED)
        )
        .filter(isnotnull("line_id"))
        .withColumn("outcome", when(col("existed"), UPDATED).otherwise(INSERTED))
        .drop("existed")
    )
    originals = mark_replaced(
        candidates.filter(is_original), upserts.filter(col("outcome") == UPDATED)
    )
    unchanged = originals.filter(~col("replaced")).drop("replaced")
    return unaffected.unionByName(unchanged).unionByName(upserts)


def _with_goal_key(hits: DataFrame) -> DataFrame:
    return hits.withColumn("goal_key", normalized_goal())
