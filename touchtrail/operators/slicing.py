"""Range-partition the timelines of hot keys into slices that each fit in one task.

Hot key timelines are mapped to consecutive bands on one axis, so they can share a single sorted
list of boundaries with one binary search per row. Other keys are never sliced.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from touchtrail.operators.skew import HotKeys, estimate_key_skew
from touchtrail.settings import ROWS_PER_PART
from touchtrail.workspace import checkpointed

SLICE_COLUMN = "_slice"
UNSLICED = -1

_PIECE_COLUMN = "_piece"
_AXIS_POSITION_COLUMN = "_place"
# Each key's band spans nearly nine years around the median timestamp; outliers are clamped to its
# edges. Doubles can represent positions exactly for as many bands as a sample can have hot keys.
_BAND_MS = 1 << 38
# Maximum slice size when aligning to preferred boundaries, as a multiple of the hot key threshold.
_PATIENCE = 2


@dataclass(frozen=True)
class Slices:
    """Rows and the ``columns`` that identify their slice (empty if there are no hot keys).

    The column values increase along a timeline. ``is_clean`` is true if every boundary follows a
    ``cut_after`` row. ``tasks`` is the number of partitions needed to sort the rows in memory.
    """

    rows: DataFrame
    tasks: int
    columns: tuple[str, ...] = ()
    is_clean: bool = True


def slice_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cut_after: str | None = None,
) -> Slices:
    """Slice hot key timelines, if possible only after rows where the ``cut_after`` column is true.

    ``order`` must start with a millisecond timestamp and sort those rows last within a millisecond.
    ``rows`` is evaluated more than once and must be deterministic.
    """
    time_col = order[0]
    hot_keys, num_partitions = estimate_key_skew(
        rows, keys, *filter(None, (time_col, cut_after))
    )
    if hot_keys is None:
        return Slices(rows, num_partitions)
    origin = int(np.median(hot_keys.probed[time_col].to_numpy())) - _BAND_MS // 2
    positioned = rows.withColumn(
        _AXIS_POSITION_COLUMN, _axis_position(hot_keys, time_col, origin)
    )
    positions = _sampled_axis_positions(hot_keys, time_col, origin)
    sorted_positions = np.sort(positions)
    bounds = sorted_positions[hot_keys.part_size - 1 :: hot_keys.part_size]

    if cut_after:
        band_ends = np.arange(1, len(hot_keys.sizes) + 1) * _BAND_MS - 1
        is_candidate = hot_keys.probed[cut_after].to_numpy() & (
            positions % _BAND_MS > 0
        )
        candidates = np.union1d(positions[is_candidate], band_ends)
        aligned_bounds = np.union1d(
            candidates[np.searchsorted(candidates, bounds)], band_ends
        )
        counts = np.diff(
            np.searchsorted(sorted_positions, aligned_bounds, "right"), prepend=0
        )
        if counts.max() <= _PATIENCE * hot_keys.threshold:
            return Slices(
                _assign_slice_ids(positioned, aligned_bounds),
                num_partitions,
                (SLICE_COLUMN,),
            )

    unique_positions, counts = np.unique(positions, return_counts=True)
    hot_positions = unique_positions[counts >= hot_keys.threshold]
    sliced = _assign_slice_ids(
        positioned, np.unique(np.r_[bounds, hot_positions - 1, hot_positions])
    )
    if not len(hot_positions):
        return Slices(sliced, num_partitions, (SLICE_COLUMN,), is_clean=False)

    # A single hot millisecond, such as a burst of duplicates, is split further by the remaining
    # sort columns and then by input order. Input order is nondeterministic, hence the checkpoint.
    batch_id = expr(
        f"monotonically_increasing_id() div {ROWS_PER_PART.of(rows.sparkSession)}"
    )
    subslice = when(
        col(_AXIS_POSITION_COLUMN).isin(hot_positions.tolist()),
        struct(*order, batch_id),
    )
    subsliced = sliced.withColumn(_PIECE_COLUMN, struct(subslice)).drop(
        _AXIS_POSITION_COLUMN
    )
    return Slices(
        checkpointed(subsliced),
        num_partitions,
        (SLICE_COLUMN, _PIECE_COLUMN),
        is_clean=False,
    )


def _axis_position(hot_keys: HotKeys, time_col: str, origin: int) -> Column:
    """Return a row's position on the axis, or null if its key is not hot."""
    hashes = list(hot_keys.sizes)
    band = array_position(lit(hashes), hot_keys.key_hash) - 1
    offset = least(greatest(time_col, lit(origin)), lit(origin + _BAND_MS - 1)) - origin
    return when(hot_keys.key_hash.isin(hashes), band * _BAND_MS + offset)


def _sampled_axis_positions(
    hot_keys: HotKeys, time_col: str, origin: int
) -> np.ndarray:
    band_by_hash = {key_hash: band for band, key_hash in enumerate(hot_keys.sizes)}
    bands = np.array(
        [band_by_hash[key_hash] for key_hash in hot_keys.probed["key_hash"].to_pylist()]
    )
    offsets = (
        np.clip(hot_keys.probed[time_col].to_numpy(), origin, origin + _BAND_MS - 1)
        - origin
    )
    return bands * _BAND_MS + offsets


def _assign_slice_ids(positioned: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Assign slice ids, using the sorted axis positions in ``bounds`` as inclusive upper bounds."""
    splits = np.r_[-np.inf, bounds + 1, np.inf].tolist()
    sliced = Bucketizer(
        splits=splits, inputCol=_AXIS_POSITION_COLUMN, outputCol=SLICE_COLUMN
    ).transform(positioned)
    return sliced.withColumn(
        SLICE_COLUMN, coalesce(col(SLICE_COLUMN).cast("int"), lit(UNSLICED))
    )
