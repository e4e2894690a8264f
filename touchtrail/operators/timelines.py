"""Window functions over per-key timelines that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. ``scan_timelines`` returns the same
results, but evaluates its windows per slice of a hot key, then uses a one-row summary of each slice
to propagate values across slice boundaries. The rows are shuffled once. The summaries require a
second pass, which reads only the conversions when numbering journeys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from touchtrail.functions.times import time_bucket
from touchtrail.operators.skew import repartition_by_keys
from touchtrail.operators.slicing import SLICE_COLUMN, UNSLICED, slice_timelines

POSITION_COLUMN = "position"
STRETCH_COLUMN = "stretch"

_OFFSET_COLUMN = "_offset"


class ScanColumns(NamedTuple):
    """Columns available for summarizing a slice: the scan's input, its result and the sort key."""

    value: str
    result: str
    order: Column


@dataclass(frozen=True)
class Scan:
    """A window computation over a timeline that excludes the current row.

    ``over`` is the window function, applied both to the rows of a slice and to the slice
    summaries. ``summary`` aggregates a slice, and ``merge`` combines the result within a slice
    with the one propagated from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[ScanColumns], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    is_position: bool = False
    is_confined: bool = False
    counts_flag: str | None = None


def sum_before(value: Column, start: int = 0) -> Scan:
    """Compute ``start`` plus the running sum of ``value`` over the preceding rows."""
    return Scan(
        value,
        over=lambda name, window: zeroifnull(F.sum(name).over(_preceding_frame(window)))
        + start,
        summary=lambda rows: F.sum(rows.value),
        merge=lambda local, propagated: local + zeroifnull(propagated - start),
    )


def piece_number(flag_col: str) -> Scan:
    """Number timeline segments from 1, starting a new one after each true ``flag_col``."""
    return replace(sum_before(col(flag_col).cast("int"), start=1), counts_flag=flag_col)


def last_before(value: Column) -> Scan:
    """Find the last non-null ``value`` in the preceding rows."""
    return Scan(value, _previous_non_null, _last_value)


def first_after(value: Column) -> Scan:
    """Find the first non-null ``value`` in the following rows."""
    return Scan(value, _next_non_null, _first_value)


def time_before(condition: Column) -> Scan:
    """Find the timestamp of the previous row matching ``condition``."""
    return Scan(when(condition, col("hittimestamp")), _previous_non_null, _max_value)


def time_after(condition: Column) -> Scan:
    """Find the timestamp of the next row matching ``condition``."""
    return Scan(when(condition, col("hittimestamp")), _next_non_null, _min_value)


def position_before(condition: Column) -> Scan:
    """Find the position of the previous row matching ``condition`` in the same stretch."""
    position = when(condition, col(POSITION_COLUMN))
    return Scan(
        position, _previous_non_null, _max_value, is_position=True, is_confined=True
    )


def position_after(condition: Column) -> Scan:
    """Find the position of the next row matching ``condition`` in the same stretch."""
    position = when(condition, col(POSITION_COLUMN))
    return Scan(
        position, _next_non_null, _min_value, is_position=True, is_confined=True
    )


def recent_before(value: Column, count: int) -> Scan:
    """Collect ``value`` from the previous ``count`` rows into an array, most recent first."""

    def take_recent(*arrays: Column | str) -> Column:
        return F.slice(
            concat(*(coalesce(values, array()) for values in arrays)), 1, count
        )

    def collect_lags(name: str, window: WindowSpec) -> Column:
        return take_recent(
            *(lag(name, 1 + offset).over(window) for offset in range(count))
        )

    def summarize(rows: ScanColumns) -> Column:
        return max_by(take_recent(rows.value, rows.result), POSITION_COLUMN)

    return Scan(array(value), collect_lags, summarize, merge=take_recent)


def limit_to_stretch(scan: Scan) -> Scan:
    """Return a copy of ``scan`` restricted to the current row's stretch."""
    return replace(scan, is_confined=True)


def scan_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cut_after: str | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, plus each row's ``stretch`` and 1-based ``position`` within it.

    A stretch is a key's whole timeline, unless ``cut_after`` names a flag after which a new one
    may begin. If hot keys can be sliced at flagged rows alone, scans limited to a stretch need no
    propagation across slices, and a later grouping by key and stretch needs no extra shuffle.

    ``order`` must start with a millisecond timestamp. Neither it nor ``keys`` may contain nulls,
    and rows that tie on ``order`` must be interchangeable with respect to the scanned values.
    """
    slices = slice_timelines(rows, keys, order, cut_after)
    window = Window.partitionBy(*keys, *slices.columns).orderBy(*order)
    scanned = (
        repartition_by_keys(slices.rows, slices.tasks, *keys, *slices.columns)
        .withColumn(POSITION_COLUMN, row_number().over(window).cast("bigint"))
        .withColumns({f"_{name}": scan.value for name, scan in scans.items()})
        .withColumns(
            {name: scan.over(f"_{name}", window) for name, scan in scans.items()}
        )
    )
    stretch = lit(UNSLICED)
    if not slices.is_clean:
        propagated = _propagate_across_slices(
            scanned, keys, slices.columns, order, scans
        )
        scanned = propagated.withColumn(
            POSITION_COLUMN, col(POSITION_COLUMN) + zeroifnull(_OFFSET_COLUMN)
        )
    elif slices.columns:
        stretch = col(SLICE_COLUMN)
        cross_slice_scans = {
            name: scan for name, scan in scans.items() if not scan.is_confined
        }
        if any(scan.counts_flag != cut_after for scan in cross_slice_scans.values()):
            scanned = _propagate_across_slices(
                scanned, keys, slices.columns, order, cross_slice_scans
            )
        elif cross_slice_scans:
            flag_counts = _count_preceding_flags(slices.rows.filter(cut_after), keys)
            adjusted = {
                name: col(name) + zeroifnull(_OFFSET_COLUMN)
                for name in cross_slice_scans
            }
            scanned = scanned.join(
                flag_counts, [*keys, SLICE_COLUMN], "left"
            ).withColumns(adjusted)
    return scanned.select(
        *rows.columns, stretch.alias(STRETCH_COLUMN), POSITION_COLUMN, *scans
    )


def assign_overlapping_blocks(
    rows: DataFrame, block_ms: int, lookback_ms: int
) -> DataFrame:
    """Bucket rows by time for a window with a maximum lookback of ``lookback_ms <= block_ms``.

    Each row is assigned its time ``block``, which can be added to the window's partition key.
    Rows near the end of a block are replicated into the next one with ``is_own`` set to false.
    """
    own_block = time_bucket(block_ms)
    last_block = floor((col("hittimestamp") + lookback_ms) / block_ms)
    bucketed = rows.withColumn("block", explode(sequence(own_block, last_block)))
    return bucketed.withColumn("is_own", col("block") == own_block)


def _count_preceding_flags(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``flagged`` rows before each slice. Every slice but a key's last ends with one."""
    running_count = (
        F.sum("count")
        .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
        .alias(_OFFSET_COLUMN)
    )
    counts = (
        flagged.filter(col(SLICE_COLUMN) != UNSLICED)
        .groupBy(*keys, SLICE_COLUMN)
        .count()
    )
    return counts.select(*keys, SLICE_COLUMN, running_count).withColumn(
        SLICE_COLUMN, col(SLICE_COLUMN) + 1
    )


def _propagate_across_slices(
    scanned: DataFrame,
    keys: Sequence[str],
    slice_columns: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    """Merge scan results with the other slices' summaries and add each slice's row offset."""

    def apply_offset(name: str) -> Column:
        return (
            col(name) + zeroifnull(_OFFSET_COLUMN)
            if scans[name].is_position
            else col(name)
        )

    window = Window.partitionBy(*keys).orderBy(*slice_columns)
    sort_key = struct(*order)
    summaries = (
        scan.summary(ScanColumns(f"_{name}", name, sort_key)).alias(name)
        for name, scan in scans.items()
    )
    propagated = (
        scan.over(name, window).alias(f"_outside_{name}")
        for name, scan in scans.items()
    )
    slice_state = (
        scanned.filter(col(SLICE_COLUMN) != UNSLICED)
        .groupBy(*keys, *slice_columns)
        .agg(F.count("*").alias("_size"), *summaries)
        .withColumn(_OFFSET_COLUMN, F.sum("_size").over(_preceding_frame(window)))
        .withColumns({name: apply_offset(name) for name in scans})
        .select(*keys, *slice_columns, _OFFSET_COLUMN, *propagated)
    )
    merged = {
        name: scan.merge(apply_offset(name), col(f"_outside_{name}"))
        for name, scan in scans.items()
    }
    return scanned.join(slice_state, [*keys, *slice_columns], "left").withColumns(
        merged
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _previous_non_null(name: str, window: WindowSpec) -> Column:
    return last(name, ignorenulls=True).over(_preceding_frame(window))


def _next_non_null(name: str, window: WindowSpec) -> Column:
    """Get the next non-null value with ``lead``; an unbounded following frame is quadratic."""
    return expr(f"lead({name}) IGNORE NULLS").over(window)


def _first_value(rows: ScanColumns) -> Column:
    return min_by(rows.value, when(isnotnull(rows.value), rows.order))


def _last_value(rows: ScanColumns) -> Column:
    return max_by(rows.value, when(isnotnull(rows.value), rows.order))


def _min_value(rows: ScanColumns) -> Column:
    """Return the first of monotonically increasing values, using ``min`` to avoid a sort."""
    return F.min(rows.value)


def _max_value(rows: ScanColumns) -> Column:
    return F.max(rows.value)
