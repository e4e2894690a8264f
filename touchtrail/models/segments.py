"""k-means segmentation of clients by channel mix.

Lloyd's algorithm is initialised with one centroid per top channel instead of random clients. The
segments are therefore deterministic, and never less compact than that initial grouping.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
)

from touchtrail.models.training import as_matrix, sum_over_batches
from touchtrail.operators.journeys import CLIENT_KEYS
from touchtrail.workspace import checkpointed


def get_top_channels(touches: DataFrame, limit: int = 20) -> list[str]:
    """Return the top channels across all projects, by descending touch count."""
    ranked = touches.groupBy("channel").count().orderBy(desc("count"), "channel")
    return [row.channel for row in ranked.limit(limit).collect()]


def build_client_profiles(touches: DataFrame, channels: list[str]) -> DataFrame:
    """Return each client's ``touches`` count and ``profile``.

    The profile holds the fraction of touches in each of ``channels``, then in all others combined.
    """
    rank = array_position(lit(channels).cast("array<string>"), col("channel"))
    positions = [*range(1, len(channels) + 1), 0]
    fractions = (
        count_if(col("rank") == position) / count("*") for position in positions
    )
    return (
        touches.withColumn("rank", rank)
        .groupBy(*CLIENT_KEYS)
        .agg(count("*").alias("touches"), array(*fractions).alias("profile"))
    )


def assign_segments(
    clients: DataFrame, width: int, num_segments: int = 8, tolerance: float = 0.005
) -> DataFrame:
    """Add ``segment``, iterating until the share of reassigned clients is within ``tolerance``."""
    profiles = checkpointed(clients.groupBy("profile").count())
    previous_centroids = centroids = np.eye(num_segments, width)
    for iteration in itertools.count():
        stacked_centroids = np.stack([centroids, previous_centroids])
        sums = sum_over_batches(
            profiles, _segment_sums, stacked_centroids, (num_segments, width + 2)
        )
        sizes = sums[:, -2]
        num_reassigned = sums[:, -1].sum()
        means = np.where(
            sizes[:, None] > 0, sums[:, :-2] / np.maximum(sizes, 1)[:, None], centroids
        )
        empty_segments = np.flatnonzero(sizes == 0)
        seeds = _find_farthest_profiles(profiles, means[sizes > 0], len(empty_segments))
        if iteration and not len(seeds) and num_reassigned <= tolerance * sizes.sum():
            break
        means[empty_segments[: len(seeds)]] = seeds
        previous_centroids, centroids = centroids, means
    return clients.withColumn("segment", _nearest_centroid(centroids)["segment"])


def describe_segments(segmented: DataFrame, channels: list[str]) -> DataFrame:
    """Return each segment's size and mean fraction per channel; null means all other channels."""
    channel = get(lit(channels).cast("array<string>"), "pos").alias("channel")
    return (
        segmented.select("segment", posexplode("profile"))
        .groupBy("segment", "pos")
        .agg(count("*").alias("clients"), avg("col").alias("mean_fraction"))
        .select("segment", "clients", channel, "mean_fraction")
    )


def _partial_squared_distances(
    profiles: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each profile's squared norm.

    Equal profiles get bitwise-identical results.
    """
    return (centroids**2).sum(axis=1) - 2 * (profiles[:, None, :] * centroids).sum(
        axis=2
    )


def _segment_sums(batch: pa.RecordBatch, both: np.ndarray) -> np.ndarray:
    """Return each segment's profile sum, client count and number of newly assigned clients.

    ``both`` stacks the current and previous centroids.
    """
    _, num_segments, width = both.shape
    profiles = as_matrix(batch["profile"], width)
    client_counts = batch["count"].to_numpy()
    segment, previous_segment = (
        _partial_squared_distances(profiles, centroids).argmin(axis=1)
        for centroids in both
    )
    columns = np.column_stack(
        [profiles, np.ones(len(batch)), segment != previous_segment]
    )
    return (np.eye(num_segments)[segment] * client_counts[:, None]).T @ columns


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the ``segment`` and squared ``distance`` of the centroid nearest to each profile."""

    @arrow_udf("segment int, distance double")
    def find_nearest(profile_lists: pa.Array) -> pa.Array:
        profiles = as_matrix(profile_lists, centroids.shape[1])
        segment = (
            _partial_squared_distances(profiles, centroids)
            .argmin(axis=1)
            .astype(np.int32)
        )
        distance = ((profiles - centroids[segment]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays([segment, distance], ["segment", "distance"])

    return find_nearest("profile")


def _find_farthest_profiles(
    profiles: DataFrame, centroids: np.ndarray, limit: int
) -> np.ndarray:
    """Return up to ``limit`` profiles farthest from their centroid, to reseed empty segments."""
    if not limit or not len(centroids):
        return np.empty((0, centroids.shape[1]))
    distance = _nearest_centroid(centroids)["distance"]
    candidates = profiles.withColumn("distance", distance).filter(
        col("distance") > 1e-24
    )
    farthest = candidates.orderBy(desc("distance"), "profile").limit(limit).collect()
    return np.array([row.profile for row in farthest]).reshape(-1, centroids.shape[1])
