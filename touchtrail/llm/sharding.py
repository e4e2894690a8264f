"""Range-based sharding: shards of near-equal size, each covering a contiguous key range.

Keys are sampled in proportion to record size, and quantiles of the sample split the key space into
many small ranges. The exact weight of each range is then computed, and oversized ranges are
resampled and split again. Shards consist of consecutive whole ranges, so their balance depends on
exact weights rather than on the sample. Boundaries fall between keys, unless a single key exceeds
one range, in which case it is split by record id.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from touchtrail.functions.naming import unique_column_name
from touchtrail.llm.columns import large_literal, deterministic_uniform
from touchtrail.settings import get_shuffle_partitions
from touchtrail.workspace import tabled

# A range is split again if its weight exceeds this multiple of the target.
_OVERSIZE_FACTOR = 2
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
    ranges_per_shard: int = 64,
    samples_per_range: int = 16,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns, ordered by key and id.

    ``key`` may be of any orderable type. A shard's total ``size`` deviates from the mean by at most
    ``2 / ranges_per_shard`` of the mean, or by the size of the largest record. The records are
    shuffled once. About ``shards * ranges_per_shard * samples_per_range`` keys are collected to the
    driver, regardless of input size.

    Null keys and ids sort first, and a size that is null or below 1 counts as 1. Rows with the same
    key and id are treated as one record and get consecutive slots. Some shards are empty if there
    are too few records. Empty input produces empty output.
    """
    if min(shards, ranges_per_shard, samples_per_range) < 1:
        raise ValueError(
            "shards, ranges_per_shard and samples_per_range must be positive"
        )
    sort_key = struct(
        key.alias("key"), col(id_column).alias("id"), lit(False).alias("after")
    )
    weight = F.sum(greatest(size.cast("bigint"), lit(1))).alias("weight")
    weights_df = tabled(
        df.groupBy(sort_key.alias("place")).agg(weight, count("*").alias("rows"))
    )
    boundaries, range_stats = _split_ranges(
        weights_df, shards * ranges_per_shard, samples_per_range
    )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    shard_ids, slot_offsets = _assign_ranges(
        range_stats, boundaries.range_count, shards
    )
    partition_ids, _ = _assign_ranges(
        range_stats, boundaries.range_count, num_partitions
    )
    range_column = unique_column_name("range", df)
    partition_column = unique_column_name("task", df)
    routed_df = df.withColumn(range_column, boundaries.range_of(sort_key))
    routed_df = routed_df.withColumn(
        partition_column, large_literal(partition_ids, "array<int>")[col(range_column)]
    )
    index_in_range = (
        row_number().over(
            Window.partitionBy(partition_column, range_column).orderBy(sort_key)
        )
        - 1
    )
    shard_columns = {
        "shard": large_literal(shard_ids, "array<int>")[col(range_column)],
        "slot": large_literal(slot_offsets, "array<bigint>")[col(range_column)]
        + index_in_range,
    }
    return (
        routed_df.repartitionById(num_partitions, partition_column)
        .withColumns(shard_columns)
        .drop(range_column, partition_column)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new ``output_dir``, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


@dataclass(frozen=True)
class _RangeBoundaries:
    """Sort keys at which ranges begin, stored as JSON so that only Spark compares keys."""

    kind: DataType
    places: frozenset[str] = frozenset()

    @property
    def range_count(self) -> int:
        return len(self.places) + 1

    def range_of(self, sort_key: Column) -> Column:
        """Binary search for the range id: the number of boundaries at or before ``sort_key``."""
        boundaries_json = lit(f"[{','.join(self.places)}]")
        sorted_boundaries = sort_array(
            from_json(boundaries_json, ArrayType(self.kind), _JSON_TIMESTAMP_OPTIONS)
        )
        strides = [1 << bit for bit in reversed(range(self.range_count.bit_length()))]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                can_advance = get(sorted_boundaries, index + stride - 1) <= target
                return when(can_advance, index + stride).otherwise(index)

            return aggregate(lit(strides), lit(0), advance)

        return transform(array(sort_key), binary_search)[0]


def _split_ranges(
    weights_df: DataFrame, num_ranges: int, samples_per_range: int
) -> tuple[_RangeBoundaries, list[Row]]:
    """Start from a single range and split oversized ranges until none can be split further."""
    boundaries = _RangeBoundaries(weights_df.schema["place"].dataType)
    range_stats = _compute_range_stats(weights_df, boundaries)
    target_weight = sum(stats.weight for stats in range_stats) / num_ranges
    while oversized_ids := [
        r.number
        for r in range_stats
        if r.weight > _OVERSIZE_FACTOR * target_weight and r.places > 1
    ]:
        stride = target_weight / samples_per_range
        split_points = set(
            _select_split_points(
                _sample_split_candidates(weights_df, boundaries, oversized_ids, stride),
                target_weight,
                boundaries,
            )
        )
        if split_points - boundaries.places:
            boundaries = _RangeBoundaries(
                boundaries.kind, boundaries.places | split_points
            )
            range_stats = _compute_range_stats(weights_df, boundaries)
        elif stride > 1:
            samples_per_range *= 2
        else:
            break
    return boundaries, range_stats


def _compute_range_stats(
    weights_df: DataFrame, boundaries: _RangeBoundaries
) -> list[Row]:
    """Return the exact weight, row count and sort key count of each non-empty range, in order."""
    stats_df = weights_df.groupBy(
        boundaries.range_of(col("place")).alias("number")
    ).agg(
        F.sum("weight").alias("weight"),
        F.sum("rows").alias("rows"),
        count("*").alias("places"),
    )
    return sorted(stats_df.collect())


def _sample_split_candidates(
    weights_df: DataFrame,
    boundaries: _RangeBoundaries,
    range_ids: Sequence[int],
    stride: float,
) -> list[Row]:
    """Return sorted split candidates in ``range_ids``, sampled about once per ``stride`` of weight."""
    sort_key = col("place")
    sampled_df = (
        weights_df.filter(
            deterministic_uniform(boundaries.range_count, sort_key) * stride
            < col("weight")
        )
        .withColumn("number", boundaries.range_of(sort_key))
        .filter(array_contains(large_literal(range_ids, "array<int>"), col("number")))
    )
    return (
        sampled_df.orderBy(sort_key)
        .select(
            "number",
            greatest("weight", lit(stride)).alias("stands_for"),
            to_json(struct("place.key"), _JSON_TIMESTAMP_OPTIONS).alias("before_key"),
            to_json(sort_key, _JSON_TIMESTAMP_OPTIONS).alias("before"),
            to_json(
                sort_key.withField("after", lit(True)), _JSON_TIMESTAMP_OPTIONS
            ).alias("after"),
        )
        .collect()
    )


def _select_split_points(
    candidates: Sequence[Row], target_weight: float, boundaries: _RangeBoundaries
) -> Iterator[str]:
    """Yield splits where the sampled weight exceeds ``target_weight`` and around oversized records."""
    used_boundaries = set(boundaries.places)
    range_id, running_weight = None, 0.0
    for candidate in candidates:
        running_weight = candidate.stands_for + (
            running_weight if candidate.number == range_id else 0.0
        )
        range_id = candidate.number
        if running_weight > target_weight:
            yield (
                candidate.before
                if candidate.before_key in used_boundaries
                else candidate.before_key
            )
            used_boundaries.add(candidate.before_key)
            running_weight = candidate.stands_for
        if candidate.stands_for > target_weight:
            yield candidate.after
            running_weight = 0.0


def _assign_ranges(
    range_stats: Sequence[Row], range_count: int, num_partitions: int
) -> tuple[list[int], list[int]]:
    """Return each range's partition id and its row offset within that partition.

    The total weight is divided into ``num_partitions`` equal intervals. Each range is assigned to
    the one containing its midpoint, unless an oversized record would then leave a partition empty.
    """
    partition_ids = [0] * range_count
    row_offsets = [0] * range_count
    row_counts = [0] * num_partitions
    total_weight = sum(stats.weight for stats in range_stats)
    running_weight = 0
    partition = -1
    for index, stats in enumerate(range_stats):
        midpoint_partition = (
            (2 * running_weight + stats.weight) * num_partitions // (2 * total_weight)
        )
        partition = min(
            partition + 1,
            max(
                midpoint_partition, partition, num_partitions - len(range_stats) + index
            ),
        )
        partition_ids[stats.number], row_offsets[stats.number] = (
            partition,
            row_counts[partition],
        )
        row_counts[partition] += stats.rows
        running_weight += stats.weight
    return partition_ids, row_offsets
