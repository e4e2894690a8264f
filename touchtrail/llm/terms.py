"""Vectorized feature hashing of words and stems, without allocating an object per term.

A word is a lowercased run of letters and digits. Its stems are its prefixes of four to seven
characters, which generalize to unseen word forms. Each character is hashed with its position in the
word, and a term's hash is the sum over its characters, so one cumulative sum covers all terms.
"""

import numpy as np

from touchtrail.llm.words import split_text_chunks

BUCKETS = 1 << 22

_STEM_LENGTHS = (4, 5, 6, 7)
# An odd number with well-mixed bits: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CODE_POINT_BITS = 21


def term_buckets(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of all terms in ``text``, in ascending order."""
    buckets = np.empty(0, np.int32)
    for chunk in split_text_chunks(text):
        hashes = _term_hashes(chunk.decode(errors="replace").lower())
        buckets = np.sort(
            np.concatenate([buckets, (hashes % BUCKETS).astype(np.int32)])
        )
        buckets = np.concatenate(
            [buckets[:1], buckets[1:][buckets[1:] != buckets[:-1]]]
        )
    return buckets


def _term_hashes(text: str) -> np.ndarray:
    characters = np.frombuffer(f" {text} ".encode("utf-32-le"), "<U1")
    in_word = np.strings.isalnum(characters)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts

    latest_start = np.zeros(len(characters), np.uint32)
    latest_start[starts] = starts
    positions = np.arange(len(characters), dtype=np.uint32) - np.maximum.accumulate(
        latest_start
    )
    prefix_sums = _mix_hashes(
        characters.view("<u4") + (positions << _CODE_POINT_BITS)
    ).cumsum(dtype=np.uint32)
    hashes = [prefix_sums[ends - 1] - prefix_sums[starts - 1]]
    for stem_length in _STEM_LENGTHS:
        before_start = starts[lengths >= stem_length] - 1
        hashes.append(
            ~(prefix_sums[before_start + stem_length] - prefix_sums[before_start])
        )
    return _mix_hashes(np.concatenate(hashes))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 16) * _HASH_MULTIPLIER
    return values ^ values >> 16
