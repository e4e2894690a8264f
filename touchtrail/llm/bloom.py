"""Build a Bloom filter of duplicate hashes without shuffling the input rows.

Each hash sets a few bits in one 64-bit word of the filter. Each task tracks two bitmasks: bits set
at least once and bits set at least twice. Merging preserves this invariant: a bit is set twice if
it is set twice on either side or set on both. A duplicate hash has all its bits set twice, so there
are no false negatives.

The full filter has one word per row and is never materialized in one place: tasks emit only the
words they updated, and these are merged per slice. The few words with enough bits set twice are
folded into a compact filter whose size scales with the number of duplicate hashes, not of rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, substring

from touchtrail.workspace import materialize_with_metrics, tabled

# A digest's first eight bytes select the word; the next eight select one bit in each of its bytes.
PREFIX_BYTES = 16

_SLICE_WORDS = 1 << 19
_DUPLICATES_PER_WORD = 2


def build_duplicate_filter(
    digests_df: DataFrame, row_count: int, max_bytes: int
) -> np.ndarray:
    """Return the words of a Bloom filter containing all duplicates in the binary ``digest`` column.

    The filter uses 4 to 8 bytes per duplicate value, capped at ``max_bytes``. Capping the size
    only increases the false positive rate.
    """
    num_words = 1 << row_count.bit_length()
    num_slices = math.ceil(num_words / _SLICE_WORDS)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for prefixes in _iter_prefix_chunks(batches):
            indices, masks = _word_indices_and_masks(prefixes, num_words)
            entries = _merge_entries(
                np.column_stack([indices, masks, np.zeros_like(masks)])
            )
            slice_ids, offsets = np.unique(
                entries[:, 0] // _SLICE_WORDS, return_index=True
            )
            payloads = [chunk.tobytes() for chunk in np.split(entries, offsets[1:])]
            yield pa.record_batch(
                {"slice": slice_ids.astype(np.int32), "words": payloads}
            )

    def merge_partial_filters(partials: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(partials["words"].to_pylist()), np.uint64
        ).reshape(-1, 3)
        indices, _, set_twice = np.ascontiguousarray(_merge_entries(entries).T).view(
            np.int64
        )
        is_candidate = set_twice.view(np.uint8).reshape(-1, 8).all(axis=1)
        return pa.table(
            {"place": indices[is_candidate], "twice": set_twice[is_candidate]}
        )

    prefixes_df = digests_df.select(substring("digest", 1, PREFIX_BYTES))
    partials_df = prefixes_df.mapInArrow(
        build_partial_filters, "slice int, words binary"
    ).repartitionById(num_slices, "slice")
    candidates = materialize_with_metrics(
        partials_df.groupBy("slice").applyInArrow(
            merge_partial_filters, "place long, twice long"
        ),
        tabled,
    )

    target_size_log2 = (candidates.row_count // _DUPLICATES_PER_WORD).bit_length()
    size = 1 << min(target_size_log2, max(max_bytes // 8, 1).bit_length() - 1)
    return _fold_filter(candidates.rows, size)


def might_be_duplicate(bloom_filter: np.ndarray, digests: list[bytes]) -> np.ndarray:
    """Test each digest for membership in ``bloom_filter``. False positives are possible."""
    prefixes = b"".join(digest[:PREFIX_BYTES] for digest in digests)
    indices, masks = _word_indices_and_masks(prefixes, len(bloom_filter))
    return bloom_filter[indices] & masks == masks


def _word_indices_and_masks(
    prefixes: bytes, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.frombuffer(prefixes, "<u8")[::2] % np.uint64(num_words)
    bit_selectors = np.frombuffer(prefixes, np.uint8).reshape(-1, PREFIX_BYTES)[:, 8:]
    return indices, (np.uint8(1) << bit_selectors % 8).view("<u8").ravel()


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Reduce (word index, bits set, bits set twice) entries to one per index, sorted by index.

    Uses a segmented prefix scan: each pass doubles the range of same-index entries a row covers.
    """
    indices, set_once, set_twice = entries[np.argsort(entries[:, 0])].T.copy()
    stride = 1
    while (is_same_word := indices[stride:] == indices[:-stride]).any():
        previous_bits = set_once[:-stride] * is_same_word
        set_twice[stride:] |= (set_twice[:-stride] * is_same_word) | (
            set_once[stride:] & previous_bits
        )
        set_once[stride:] |= previous_bits
        stride *= 2
    return np.column_stack([indices, set_once, set_twice])[
        np.append(indices[1:] != indices[:-1], True)
    ]


def _fold_filter(candidates_df: DataFrame, size: int) -> np.ndarray:
    """OR the candidate words into a filter of ``size`` words, collecting one slice at a time."""
    slice_size = min(size, _SLICE_WORDS)

    def build_dense_slice(entries: pa.Table) -> pa.Table:
        slice_words = np.zeros(slice_size, np.int64)
        slice_words[entries["place"].to_numpy() % slice_size] = entries[
            "bits"
        ].to_numpy()
        return pa.table(
            {"slice": entries["slice"][:1], "words": [slice_words.tobytes()]}
        )

    folded_index = (col("place") % size).alias("place")
    folded_df = candidates_df.groupBy(folded_index).agg(bit_or("twice").alias("bits"))
    sliced_df = folded_df.withColumn("slice", expr(f"int(place div {slice_size})"))
    slice_groups = sliced_df.repartitionById(size // slice_size, "slice").groupBy(
        "slice"
    )
    bloom_filter = np.zeros((size // slice_size, slice_size), np.uint64)
    for slice_id, payload in slice_groups.applyInArrow(
        build_dense_slice, "slice int, words binary"
    ).toLocalIterator():
        bloom_filter[slice_id] = np.frombuffer(payload, np.uint64)
    return bloom_filter.ravel()


def _iter_prefix_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield concatenated prefixes in chunks of a few MB, so duplicates merge before the shuffle."""
    buffer = bytearray()
    for batch in batches:
        buffer += b"".join(batch.column(0).to_pylist())
        if len(buffer) >= _SLICE_WORDS * PREFIX_BYTES:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)
