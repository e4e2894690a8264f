"""Two-pass exact deduplication, where the second pass shuffles only candidate duplicates.

The first pass hashes every text and builds a Bloom filter of the hashes that occur more than once.
In the second, rows whose hash is not in the filter are guaranteed unique and skip the shuffle. The
rest are grouped by their full SHA-256, which also eliminates false positives.

Texts are duplicates if they are identical after removing ``ignored_chars``; null is treated as
empty. Each group keeps the row with the most code points, breaking ties by smallest id (nulls
last). If rows still tie, as identical rows do, exactly one is kept.
"""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from touchtrail.functions.naming import unique_column_name
from touchtrail.llm.bloom import might_be_duplicate, build_duplicate_filter
from touchtrail.llm.columns import per_text, text_bytes, text_or_empty
from touchtrail.operators.skew import lookup_join
from touchtrail.workspace import materialize_with_metrics, tabled

WHITE_SPACE = " \t\n\v\f\r"
MAX_FILTER_BYTES = 256 << 20


def find_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored_chars: str = WHITE_SPACE,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``keep_id`` and ``group_size`` of its duplicate group.

    ``kept`` flags the retained row, and ``digest`` is the SHA-256 of the text without
    ``ignored_chars``. Texts are read once. ``max_filter_bytes`` caps the broadcast Bloom filter and
    only affects how many rows are shuffled. Null and blank texts form one group. See the module
    docstring for tie-breaking. Other columns are ignored, and empty input yields empty output.
    """
    digest = per_text(_make_hasher(ignored_chars), text_column, "binary").alias(
        "digest"
    )
    row_id = monotonically_increasing_id().alias("serial")
    sort_key = struct(*_dedup_order(id_column, text_column), row_id).alias("rank")
    hashed = materialize_with_metrics(documents.select(digest, sort_key), tabled)
    bloom_filter = build_duplicate_filter(
        hashed.rows, hashed.row_count, max_filter_bytes
    )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    @arrow_udf("boolean")
    def is_candidate(digests: pa.Array) -> pa.Array:
        return pa.array(might_be_duplicate(broadcast_filter.value, digests.to_pylist()))

    singleton_columns = {"best": col("rank"), "group_size": lit(1).cast("bigint")}
    unique_df = hashed.rows.filter(~is_candidate("digest")).withColumns(
        singleton_columns
    )
    candidates_df = hashed.rows.filter(is_candidate("digest"))
    groups_df = candidates_df.groupBy("digest").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return unique_df.unionByName(
        lookup_join(candidates_df, groups_df, ["digest"])
    ).select(
        col("rank.id").alias("doc_id"),
        col("best.id").alias("keep_id"),
        "group_size",
        (col("rank.serial") == col("best.serial")).alias("kept"),
        "digest",
    )


def drop_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored_chars: str = WHITE_SPACE,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all columns unchanged.

    Unique texts are neither shuffled nor materialized, and each task shuffles only its top-ranked
    row per duplicate group. In exchange, ``documents`` is read three times and must return the
    same rows each time.
    """
    hasher = _make_hasher(ignored_chars)
    digests_df = documents.select(
        per_text(hasher, text_column, "binary").alias("digest")
    )
    hashed = materialize_with_metrics(digests_df, tabled)
    bloom_filter = build_duplicate_filter(
        hashed.rows, hashed.row_count, max_filter_bytes
    )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    @arrow_udf("binary")
    def digest_if_candidate(texts: pa.Array) -> pa.Array:
        digests = [hasher(text.as_py()) for text in texts]
        return pa.array(
            digests,
            pa.binary(),
            mask=~might_be_duplicate(broadcast_filter.value, digests),
        )

    digest_column = unique_column_name("digest", documents)
    rank_column = unique_column_name("place", documents)
    # Mark as nondeterministic so Spark does not hash once for the filter and again for the window.
    digest_udf = digest_if_candidate.asNondeterministic()
    flagged_df = documents.withColumn(
        digest_column, digest_udf(text_bytes(text_column))
    )
    window = Window.partitionBy(digest_column).orderBy(
        *_dedup_order(id_column, text_column)
    )
    ranked_df = flagged_df.filter(isnotnull(digest_column)).withColumn(
        rank_column, row_number().over(window)
    )
    deduplicated_df = ranked_df.filter(col(rank_column) == 1).drop(rank_column)
    return (
        flagged_df.filter(isnull(digest_column))
        .union(deduplicated_df)
        .drop(digest_column)
    )


def _make_hasher(ignored_chars: str) -> Callable[[bytes], bytes]:
    if not ignored_chars.isascii():
        raise ValueError("only ASCII characters can be ignored")
    ignored_bytes = ignored_chars.encode()
    return lambda text: hashlib.sha256(text.translate(None, ignored_bytes)).digest()


def _dedup_order(id_column: str, text_column: str) -> list[Column]:
    """Return sort keys that put the row to keep first in its duplicate group."""
    return [
        (-length(text_or_empty(text_column))).alias("shortness"),
        isnull(id_column).alias("is_unnumbered"),
        col(id_column).alias("id"),
    ]
