"""Session settings for tuning partitioning and parallelism. They do not affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer config option that can be set with ``--conf`` or ``spark.conf.set``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum rows per part when splitting a skewed key.
ROWS_PER_PART = Setting("spark.touchtrail.partRows", 25_000)

# Target rows per task for large sorts, joins and aggregations. Only ever increases parallelism.
ROWS_PER_TASK = Setting("spark.touchtrail.taskRows", 400_000)

# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Setting("spark.touchtrail.broadcastBytes", 64 << 20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    adaptive = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows, no lower than the session's setting."""
    return max(get_shuffle_partitions(spark), -(-row_count // ROWS_PER_TASK.of(spark)))
