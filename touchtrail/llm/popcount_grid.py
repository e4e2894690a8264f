"""Link 64-bit fingerprints within a small Hamming distance using a grid join on popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit moves the point by one, so the Manhattan distance between points is a lower bound on
the Hamming distance between fingerprints. A range join on that bound has no false negatives, and
its candidate pairs are then verified exactly.

A grid line separates consecutive counts in each segment, 64 lines in total, and the Manhattan
distance is the number of lines between two points. The lines are distributed over ``radius + 1``
shifted grids. By the pigeonhole principle, points within the radius share a cell in at least one
grid, so neighbouring cells never need to be probed. An oversized cell is split recursively using
the lines its grid has not used. If splitting does not shrink it enough (a dense cluster of near
duplicates), it is compared in tiles across tasks. Each task emits a spanning forest, not all pairs.

A point is stored with each count unary-encoded in its segment's bits. Each bit then indicates which
side of a line the point is on, a grid is a bitmask, and the distance is the popcount of an XOR.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchtrail.operators.skew import Lookup
from touchtrail.workspace import tabled

_CELL_KEYS = ["grid", "cell"]
_LINKS_SCHEMA = "one bigint, other bigint"
# Block size as a multiple of the cell size threshold. A tile pairs two blocks of an oversized cell.
_BLOCK_CELLS = 2


def link_fingerprints(
    fingerprints: DataFrame,
    count: int,
    radius: int,
    segments: int = 32,
    cell_points: int = 2_048,
) -> DataFrame:
    """Return edges (one, other) with the same components as all pairs within ``radius`` bits.

    ``fingerprints`` holds ``count`` distinct values in the ``fingerprint`` column. ``segments`` and
    ``cell_points`` (the oversized-cell threshold) affect performance only, never connectivity.
    """
    if not 0 <= radius < 64 or segments not in (2, 4, 8, 16, 32) or cell_points < 1:
        raise ValueError(
            "radius must be 0 to 63, segments 2, 4, 8, 16 or 32, cell_points positive"
        )
    points = fingerprints.select(
        "fingerprint",
        popcount_embedding("fingerprint", segments).alias("point"),
        lit(0).cast("bigint").alias("grid"),
        lit(count).cast("bigint").alias("parent_size"),
    )
    tiles, grids = [], [0]
    while grids:
        subgrids = create_map(*_refine_grids(grids, radius))[col("grid")]
        assigned = points.withColumn("grid", explode(subgrids))
        assigned = assigned.withColumn("cell", col("point").bitwiseAND(col("grid")))
        # Splitting replicates points, so repeat it only if the last split's reduction outweighs that.
        should_split = (F.count("*") * 2 * (radius + 1) <= F.max("parent_size")).alias(
            "thins"
        )
        cell_sizes = assigned.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("size"), should_split
        )
        oversized_cells = Lookup(
            cell_sizes.filter(col("size") > cell_points),
            grids=collect_set(when(col("thins"), col("grid"))),
        )
        with_size = oversized_cells.join_for_reuse(assigned, _CELL_KEYS, "left").fillna(
            {"size": 1, "thins": False}
        )
        tiles.append(
            _assign_tiles(with_size.filter(~col("thins")), _BLOCK_CELLS * cell_points)
        )
        if grids := oversized_cells.totals["grids"]:
            columns = "fingerprint", "point", "grid", col("size").alias("parent_size")
            points = tabled(with_size.filter("thins").select(*columns))

    # Map-side aggregation does not shrink collect_list, so shuffle the narrow rows instead.
    grouped = (
        reduce(DataFrame.union, tiles)
        .repartition(*_CELL_KEYS, "tile")
        .groupBy(*_CELL_KEYS, "tile")
    )
    member_lists = grouped.agg(
        collect_list(struct("fingerprint", "point")).alias("members")
    )
    candidates = member_lists.filter(size("members") > 1).select(sort_array("members"))
    return candidates.mapInArrow(partial(_link_members, radius=radius), _LINKS_SCHEMA)


def popcount_embedding(fingerprint_column: str, segments: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount."""
    width = 64 // segments
    popcounts = (
        (
            f"bit_count(shiftrightunsigned({fingerprint_column}, {offset}) & {(1 << width) - 1}L)",
            offset,
        )
        for offset in range(0, 64, width)
    )
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {n}) - 1, {offset})" for n, offset in popcounts
        )
    )


def _refine_grids(grids: list[int], radius: int) -> Iterator[Column]:
    """Yield each grid, then an array of ``radius + 1`` subgrids that partition its unused lines."""
    num_subgrids = radius + 1
    for grid in grids:
        subgrids = [grid % (1 << 64)] * num_subgrids
        for i, line in enumerate(line for line in range(64) if not grid >> line & 1):
            subgrids[(i + i // num_subgrids) % num_subgrids] |= 1 << line
        signed = np.array(subgrids, np.uint64).view(np.int64).tolist()
        yield expr(f"{grid}L")
        yield expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _assign_tiles(points: DataFrame, block_size: int) -> DataFrame:
    """Hash each cell's points into blocks and assign a ``tile`` to every pair of blocks."""
    num_blocks = ceil(col("size") / block_size)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_blocks = when(num_blocks <= 2, array(1 - block)).otherwise(
        array_remove(sequence(lit(0), num_blocks - 1), block)
    )
    paired = points.withColumn("other", explode(other_blocks))
    tile = least(block, "other") * num_blocks + greatest(block, "other")
    return paired.select(*_CELL_KEYS, tile.alias("tile"), "fingerprint", "point")


def _link_members(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each list's matches, comparing all pairs ``lag`` apart at once."""
    for batch in batches:
        member_lists = batch.column(0)
        # Use unsigned values, because numpy counts the bits of a signed number's absolute value.
        fingerprints, points = (
            f.to_numpy().view(np.uint64) for f in member_lists.flatten().flatten()
        )
        sizes = member_lists.value_lengths().to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(points))
        indices = roots.copy()
        lag = 1
        edges = []
        num_edges = 0
        while len(indices := indices[indices + lag < ends[indices]]):
            candidates = indices[
                np.bitwise_count(points[indices] ^ points[indices + lag]) <= radius
            ]
            distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + lag]
            )
            matches = candidates[distances <= radius]
            edges.append(np.stack([matches, matches + lag]))
            lag, num_edges = lag + 1, num_edges + len(matches)
            if num_edges >= len(roots):
                roots = _union_components(roots, edges)
                edges = []
                num_edges = 0
        roots = _union_components(roots, edges)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        signed = fingerprints.view(np.int64)
        yield pa.record_batch(
            {"one": signed[roots[non_roots]], "other": signed[non_roots]}
        )


def _union_components(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Merge the components joined by ``edges`` and return each member's root (smallest index)."""
    pairs = np.hstack([np.empty((2, 0), np.int64), *edges])
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
