"""Shared training utilities. Examples stay on the executors, and each pass reduces them to sums.

Per-channel parameters are kept in a table, since the number of channels grows with the data. Only
arrays of a configured size, such as centroids and axes, are broadcast and collected in full.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from touchtrail.operators.skew import Lookup


def index_channels(channels: DataFrame) -> Lookup:
    """Assign each project's channels a ``feature`` ID, used as the join key in every pass."""
    return Lookup(channels.withColumn("feature", monotonically_increasing_id()))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a NumPy matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    examples: DataFrame,
    stats_fn: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    params: np.ndarray,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``stats_fn(batch, params)`` over all Arrow batches of ``examples`` in one pass."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast(params)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (stats_fn(batch, broadcast_params.value) for batch in batches),
            np.zeros(shape),
        ).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": nonzero_indices, "value": sums[nonzero_indices]})

    partial_sums = examples.mapInArrow(sum_partition, "slot bigint, value double")
    sparse_totals = (
        partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )
    broadcast_params.unpersist()
    totals = np.zeros(shape)
    totals.flat[sparse_totals["slot"].to_numpy()] = sparse_totals["value"].to_numpy()
    return totals
