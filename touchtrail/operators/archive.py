"""Merge an export of hits into an overlapping archive."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from touchtrail.functions.times import DAY_MS, in_time_range, midnight_ms, utc_month
from touchtrail.operators.skew import Lookup, repeat_rows
from touchtrail.operators.touches import HIT_HASH_COLUMN, hit_key_hash
from touchtrail.sources.hits import HIT_COLUMNS
from touchtrail.workspace import checkpointed

ARCHIVE_PARTITION_COLUMNS = ("projectid", "month")
UNKNOWN_MONTH = "unknown"


def archive_month() -> Column:
    """Return a hit's event-time month, even if it arrived late; unknown for invalid timestamps."""
    is_valid_timestamp = in_time_range(0, midnight_ms(date.max) + DAY_MS)
    return when(is_valid_timestamp, utc_month()).otherwise(UNKNOWN_MONTH)


class ArchiveMerge:
    """The result of merging an export into the archive.

    A hit that occurs a times in the archive and b times in the export is kept max(a, b) times: all
    its archived rows, plus the export's surplus. Hits are compared on the eleven hit columns, but
    output rows retain their other columns too. Only the few hits whose key hash occurs on both
    sides are compared in full.
    """

    def __init__(self, history: DataFrame, current: DataFrame) -> None:
        self._rows = history.withColumn("is_archived", lit(True)).unionByName(
            current.withColumn("is_archived", lit(False)), allowMissingColumns=True
        )
        hashed = self._rows.select("*", hit_key_hash())
        is_shared = (F.min("is_archived") != F.max("is_archived")).alias("is_shared")
        shared_hashes = Lookup(
            hashed.groupBy(HIT_HASH_COLUMN)
            .agg(is_shared)
            .filter("is_shared")
            .select(HIT_HASH_COLUMN)
        )
        exported = hashed.filter(~col("is_archived"))
        self._unmatched = shared_hashes.join(exported, [HIT_HASH_COLUMN], "anti").drop(
            HIT_HASH_COLUMN
        )
        self._compared = checkpointed(
            _count_missing_copies(
                shared_hashes.join(hashed, [HIT_HASH_COLUMN], "semi").drop(
                    HIT_HASH_COLUMN
                )
            )
        )

    def hits(self) -> DataFrame:
        """Return the hits of the merged archive."""
        return (
            self._rows.filter("is_archived")
            .unionByName(self._unmatched)
            .unionByName(repeat_rows(self._compared.drop("copies"), "surplus"))
            .drop("is_archived")
        )

    def archive_rows(self) -> DataFrame:
        """Return the merged hits with their ``month``, rebalanced by project and month."""
        return (
            self.hits()
            .withColumn("month", archive_month())
            .hint("rebalance", *ARCHIVE_PARTITION_COLUMNS)
        )

    def balance(self, archive: DataFrame) -> DataFrame:
        """Count the rows of both inputs, their overlap and ``archive`` per project and month."""
        partition_keys = ("projectid", archive_month().alias("month"))
        is_archived = col("is_archived")
        partial_counts = (
            self._rows.groupBy(*partition_keys).agg(
                count_if(is_archived).alias("history_rows"),
                count_if(~is_archived).alias("current_rows"),
            ),
            self._compared.select(
                *partition_keys, expr("copies - surplus").alias("overlap_rows")
            ),
            archive.select(*ARCHIVE_PARTITION_COLUMNS, lit(1).alias("archived_rows")),
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
        )
        count_columns = [
            name for name in combined.columns if name not in ARCHIVE_PARTITION_COLUMNS
        ]
        sums = (zeroifnull(F.sum(name)).alias(name) for name in count_columns)
        return combined.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(*sums)


def _count_missing_copies(df: DataFrame) -> DataFrame:
    """Return distinct exported rows with their ``copies`` and the ``surplus`` not yet archived."""
    extra_columns = [
        f"`{name}`" for name in df.columns if name not in (*HIT_COLUMNS, "is_archived")
    ]
    row_counts = df.groupBy(*HIT_COLUMNS, *extra_columns, "is_archived").agg(
        count("*").alias("copies")
    )
    # Each archived copy of a hit offsets one exported copy, ordered by the extra columns.
    is_archived = col("is_archived")
    copies = col("copies")
    hit_window = Window.partitionBy(*HIT_COLUMNS).orderBy(
        is_archived.desc(), *extra_columns
    )
    running_surplus = F.sum(when(is_archived, -copies).otherwise(copies)).over(
        hit_window
    )
    surplus = least(copies, greatest(running_surplus, lit(0)))
    return row_counts.withColumn("surplus", surplus).filter(~is_archived)
