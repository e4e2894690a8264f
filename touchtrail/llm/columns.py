"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap on its way to Python, and workers do not release
    memory once allocated. Spark's default limit is suited to narrow rows.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str) -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes, so even malformed text can be passed to Python."""
    return text_or_empty(column).cast("binary")


def per_text(func: Callable[[bytes], Any], column: str, return_type: str) -> Column:
    """Apply ``func`` to each text in an Arrow UDF, converting one value to Python at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply(text_bytes(column))


def large_literal(values: Any, schema: str) -> Column:
    """Build a large literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(values)), schema)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a uniform value in [0, 1), stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
