"""Utilities for the shared folder used to truncate lineage and as the default output location."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchtrail.sources.folders import locate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_FIELD_BYTES = 16
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp")


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    byte_count: int
    totals: dict[str, Any]

    def narrowed(self, condition: str, *columns: str) -> Self:
        """Return a filtered, projected copy that keeps the original counts as upper bounds."""
        return replace(self, rows=self.rows.filter(condition).select(*columns))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode, it defaults to a temporary
    folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="touchtrail-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique staging path and delete it when the ``with`` block exits."""
    folder = make_unique_path(spark, "staging")
    try:
        yield folder
    finally:
        path, file_system = locate(spark, folder)
        file_system.delete(path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def tabled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Prefer this to ``checkpointed`` for iterative state.

    A checkpoint inherits the size estimate of its plan. In iterative joins those estimates multiply
    until planning alone takes minutes, whereas a table's estimate comes from its actual size. The
    table is deleted when the application exits.
    """
    folder = make_unique_path(rows.sparkSession, "state")
    rows.write.parquet(folder)
    path, file_system = locate(rows.sparkSession, folder)
    file_system.deleteOnExit(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_partitioned(rows: DataFrame, *flag_cols: str) -> DataFrame:
    """Like ``tabled``, but partition by the boolean ``flag_cols`` to enable partition pruning.

    Each task keeps one file writer open per flag combination to avoid Spark's pre-write sort.
    """
    spark = rows.sparkSession
    folder = make_unique_path(spark, "state")
    original_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, 2 ** len(flag_cols) + 1)
    try:
        rows.write.parquet(folder, partitionBy=list(flag_cols))
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_max_writers)
    path, file_system = locate(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def materialize_with_metrics(
    rows: DataFrame, materialize: Store = checkpointed, **extra_metrics: Column
) -> MaterializedResult:
    """Materialize ``rows``, observing row count, size and ``extra_metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = {
        "row_count": count("*"),
        "byte_count": F.sum(_estimate_row_bytes(rows)),
        **extra_metrics,
    }
    aggregates = (expr.alias(name) for name, expr in metric_exprs.items())
    materialized_df = materialize(rows.observe(observation, *aggregates))
    metrics = observation.get
    return MaterializedResult(
        materialized_df,
        metrics.pop("row_count"),
        metrics.pop("byte_count") or 0,
        metrics,
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype not in _FIXED_WIDTH_TYPES
    ]
    length_exprs = [
        f"coalesce(bigint(octet_length(string(`{name}`))), 0)"
        for name in variable_width_cols
    ]
    return F.expr(" + ".join([str(_FIELD_BYTES * len(rows.columns)), *length_exprs]))
