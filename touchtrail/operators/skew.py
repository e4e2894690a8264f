"""Helpers for detecting and mitigating key skew.

A placeholder cookie or a single project can account for a third of all rows. These helpers only
affect how work is distributed across tasks; every row contributes to the result regardless.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from touchtrail.functions.naming import unique_column_name
from touchtrail.settings import (
    BROADCAST_BYTES,
    ROWS_PER_PART,
    get_shuffle_partitions,
    estimate_partition_count,
)
from touchtrail.workspace import (
    MaterializedResult,
    checkpointed,
    materialize_with_metrics,
)

_MAX_SAMPLE_ROWS = 2_000_000
_SAMPLE_ROWS_PER_SPLIT = 50
_HOT_KEYS_PER_TASK = 4
_SPLITS_PER_TASK = 32
_COPIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Keys that a small random sample shows to be too large for one task, identified by hash.

    ``sizes`` maps each hash to its sampled row count, largest first, and ``probed`` holds those
    rows. ``threshold`` is the minimum size of a hot key and ``part_size`` is the target size of
    its splits, both measured in sampled rows.
    """

    key_hash: Column
    sizes: dict[int, int]
    probed: pa.Table
    threshold: int
    part_size: int


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], *columns: str
) -> HotKeys | None:
    """Return the keys that are too large for one task, or None if there are none."""
    return estimate_key_skew(rows, keys, *columns)[0]


def estimate_key_skew(
    rows: DataFrame, keys: Sequence[str], *columns: str
) -> tuple[HotKeys | None, int]:
    """Sample ``rows`` like a range partitioner; return any hot keys and the partitions needed.

    A key is hot if it exceeds a quarter of the rows in an average shuffle partition.
    """
    sampled, split_size = _sample_key_hashes(rows, keys, *columns)
    materialized = materialize_with_metrics(sampled)
    num_partitions = _estimate_partition_count(
        rows.sparkSession, materialized.row_count, split_size
    )
    if materialized.row_count < 2 * split_size:
        return None, num_partitions

    fraction = min(1.0, _MAX_SAMPLE_ROWS / materialized.row_count)
    sample = materialized.rows.sample(fraction=fraction, seed=2).toArrow()
    threshold, split_size = _skew_thresholds(len(sample) // num_partitions, split_size)
    hashes, counts = np.unique(sample["key_hash"], return_counts=True)
    hot_indices = np.argsort(-counts)[: np.count_nonzero(counts >= threshold)]
    hot_counts = dict(
        zip(hashes[hot_indices].tolist(), counts[hot_indices].tolist(), strict=True)
    )
    if not hot_counts:
        return None, num_partitions
    is_hot = np.isin(sample["key_hash"], list(hot_counts))
    return (
        HotKeys(
            xxhash64(*keys), hot_counts, sample.filter(is_hot), threshold, split_size
        ),
        num_partitions,
    )


def estimate_salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the salt count for each row's key: 1, or a power of two based on the key's size.

    Return None if there are no hot keys.
    """
    return estimate_salts_and_partitions(rows, keys)[0]


def estimate_salts_and_partitions(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int]:
    """Return the ``estimate_salts_per_key`` result and shuffle partition count from one sample.

    Only hot key counts, at most four per partition, are collected to the driver.
    """
    sampled, split_size = _sample_key_hashes(rows, keys)
    counts = sampled.rollup("key_hash").count().filter(col("count") >= 2 * split_size)

    def collect_top_counts(num_partitions: int) -> dict[int | None, int]:
        return dict(
            counts.orderBy(desc("count")).take(_HOT_KEYS_PER_TASK * num_partitions + 1)
        )

    default_partitions = get_shuffle_partitions(rows.sparkSession)
    top_counts = collect_top_counts(default_partitions)
    num_partitions = _estimate_partition_count(
        rows.sparkSession, top_counts.get(None, 0), split_size
    )
    if (
        num_partitions > default_partitions
        and len(top_counts) > _HOT_KEYS_PER_TASK * default_partitions
    ):
        top_counts = collect_top_counts(num_partitions)
    threshold, split_size = _skew_thresholds(
        top_counts.pop(None, 0) // num_partitions, split_size
    )
    keys_by_salts = defaultdict(list)
    for key_hash, count in top_counts.items():
        if count >= threshold:
            keys_by_salts[1 << (count // split_size).bit_length()].append(key_hash)
    cases = [
        when(xxhash64(*keys).isin(hashes), n) for n, hashes in keys_by_salts.items()
    ]
    return (coalesce(*cases, lit(1)) if cases else None), num_partitions


def salt(num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)``. It ignores row order, so task retries reproduce it."""
    return pmod(spark_partition_id(), num_salts)


def repartition_by_keys(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``. AQE may coalesce partitions if the session default is sufficient."""
    if num_partitions > get_shuffle_partitions(rows.sparkSession):
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


class Lookup:
    """A materialized lookup table with few rows per key, for joining with skewed data.

    The table is broadcast if its measured size is small. Otherwise hot keys are salted, and only
    their lookup rows are replicated. ``totals`` are aggregates computed during materialization.
    """

    def __init__(self, table: DataFrame | MaterializedResult, **totals: Column) -> None:
        result = (
            table
            if isinstance(table, MaterializedResult)
            else materialize_with_metrics(table, **totals)
        )
        self.table = result.rows
        self.row_count = result.row_count
        self.totals = result.totals
        self.is_broadcast = result.byte_count <= BROADCAST_BYTES.of(
            self.table.sparkSession
        )

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` with the table on ``keys``; ``how`` is inner, left, semi or anti."""
        if self.is_broadcast:
            return rows.join(broadcast(self.table), list(keys), how)
        num_salts, num_partitions = estimate_salts_and_partitions(rows, keys)
        table = self.table
        salt_col = unique_column_name("_salt", rows, self.table)
        if num_salts is not None:
            rows = rows.withColumn(salt_col, salt(num_salts))
            keys = [*keys, salt_col]
            table = table.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
        if num_partitions > get_shuffle_partitions(rows.sparkSession):
            rows = rows.repartition(num_partitions, *keys)
            table = table.repartition(num_partitions, *keys)
        return rows.join(table.hint("merge"), list(keys), how).drop(salt_col)

    def join_for_reuse(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join and checkpoint for reuse. Broadcast joins are cheap, so they are just recomputed."""
        joined = self.join(rows, keys, how)
        return joined if self.is_broadcast else checkpointed(joined)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` with a single-use ``Lookup``."""
    return Lookup(table).join(rows, keys, how)


def with_totals(rows: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one partition."""
    rows = checkpointed(rows)
    group_totals = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(rows, group_totals, keys)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Copies are shuffled in batches, so a row with a huge count is exploded across many tasks.
    """
    batch_starts = sequence(lit(1), col(count_col), lit(_COPIES_PER_BATCH))
    batches = rows.filter(col(count_col) > 0).withColumn(
        "_first", explode(batch_starts)
    )
    copy_ids = sequence(
        "_first", least(count_col, col("_first") + (_COPIES_PER_BATCH - 1))
    )
    repartitioned = batches.repartition(get_shuffle_partitions(rows.sparkSession))
    return repartitioned.withColumn("_copy", explode(copy_ids)).drop(
        count_col, "_first", "_copy"
    )


def _sample_key_hashes(
    rows: DataFrame, keys: Sequence[str], *columns: str
) -> tuple[DataFrame, int]:
    """Return a small random sample of key hashes and the minimum split size in sampled rows."""
    rows_per_split = ROWS_PER_PART.of(rows.sparkSession)
    split_size = min(rows_per_split, _SAMPLE_ROWS_PER_SPLIT)
    sampled = rows.select(*keys, *columns).sample(
        fraction=split_size / rows_per_split, seed=1
    )
    return sampled.select(xxhash64(*keys).alias("key_hash"), *columns), split_size


def _estimate_partition_count(
    spark: SparkSession, sample_size: int, split_size: int
) -> int:
    """Estimate the partition count for the full dataset by extrapolating from ``sample_size``."""
    return estimate_partition_count(
        spark, sample_size * ROWS_PER_PART.of(spark) // split_size
    )


def _skew_thresholds(partition_size: int, min_split_size: int) -> tuple[int, int]:
    """Return the hot key threshold and the target split size, both in sampled rows."""
    threshold = max(2 * min_split_size, partition_size // _HOT_KEYS_PER_TASK + 1)
    return threshold, max(min_split_size, partition_size // _SPLITS_PER_TASK)
