"""SimHash near-duplicate detection: group documents by the Hamming distance of their fingerprints.

Text is ASCII-lowercased and split into words on ASCII whitespace. Each shingle of
``shingle_words`` words, joined by spaces, is hashed with XXH64; a shorter text is one shingle. A
fingerprint bit is set if it is set in more than half of those hashes (Charikar, 2002).

Fingerprints are deduplicated before the search. ``popcount_grid`` finds edges between the distinct
fingerprints, and the duplicate groups are the connected components of that graph.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from touchtrail.functions.naming import unique_column_name
from touchtrail.llm.columns import per_text
from touchtrail.llm.popcount_grid import link_fingerprints
from touchtrail.llm.words import iter_word_windows
from touchtrail.operators.components import connected_components
from touchtrail.operators.skew import Lookup, lookup_join, with_totals
from touchtrail.workspace import materialize_with_metrics, tabled

_SEED = 42


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer, or 0 if it is null or blank."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return per_text(
        partial(_compute_simhash, size=shingle_words), text_column, "bigint"
    )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id reachable over edges with a Hamming distance of at most
    ``max_distance``. Null, empty and blank texts have fingerprint 0, which is matched like any
    other. Duplicate rows are preserved. Rows with a null id are also matched, and ``component_id``
    is null only if every id in the component is null. Other columns are ignored. Empty input
    produces empty output.
    """
    fingerprinted_df = documents.select(
        id_column, fingerprint(text_column, shingle_words)
    )
    fingerprints_df = tabled(fingerprinted_df.toDF("doc_id", "fingerprint"))
    joined_df = _build_component_lookup(fingerprints_df, max_distance).join(
        fingerprints_df, ["fingerprint"], "left"
    )
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return joined_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with its columns unchanged.

    The row with the smallest id is kept, with nulls last. If several rows share that id, including
    exact duplicates, only one is kept. ``documents`` is read twice, so it must be deterministic.
    """
    row_key = struct(
        col(id_column).alias("doc_id"), xxhash64(text_column).alias("content")
    )
    simhash = fingerprint(text_column, shingle_words).alias("fingerprint")
    fingerprints_df = tabled(
        documents.select(row_key.alias("row"), simhash).select("row.*", "fingerprint")
    )
    members_df = _build_component_lookup(fingerprints_df, max_distance, "content").join(
        fingerprints_df, ["fingerprint"]
    )

    key_column = unique_column_name("row", documents)
    is_first = bool_or(_dedup_order("content") == col("first")).alias("is_first")
    key_stats_df = members_df.groupBy(
        struct("doc_id", "content").alias(key_column)
    ).agg(is_first, count("*").alias("copies"))
    duplicates = materialize_with_metrics(
        key_stats_df.filter("NOT is_first OR copies > 1"), firsts=count_if("is_first")
    )
    keyed_df = documents.withColumn(key_column, row_key)
    deduplicated_df = lookup_join(
        keyed_df, duplicates.rows.select(key_column), [key_column], "anti"
    )
    if duplicates.totals["firsts"]:
        canonical_copies_df = lookup_join(
            keyed_df,
            duplicates.rows.filter("is_first").select(key_column),
            [key_column],
            "semi",
        )
        deduplicated_df = deduplicated_df.union(
            canonical_copies_df.dropDuplicates([key_column])
        )
    return deduplicated_df.drop(key_column)


def _build_component_lookup(
    fingerprints_df: DataFrame, max_distance: int, *tiebreakers: str
) -> Lookup:
    """Map each ``fingerprint`` in a multi-row component to the component's canonical row, ``first``."""
    fingerprint_stats_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(_dedup_order(*tiebreakers)).alias("own_first"), count("*").alias("copies")
    )
    distinct = materialize_with_metrics(fingerprint_stats_df, tabled)
    edges_df = link_fingerprints(distinct.rows, distinct.row_count, max_distance)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = (
        distinct.rows.join(components_df, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_df = with_totals(members_df, ["component"], first=F.min("own_first"))
    return Lookup(canonical_df.select("fingerprint", "first"))


def _dedup_order(*tiebreakers: str) -> Column:
    return struct(isnull("doc_id").alias("is_unnumbered"), "doc_id", *tiebreakers)


def _compute_simhash(text: bytes, size: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words, _ in iter_word_windows(text.lower(), overlap=size - 1):
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return np.uint64(xxh64_intdigest(b" ".join(words), _SEED)).view(np.int64).item()
    return np.packbits(2 * bit_counts > num_shingles).view("<i8").item()
