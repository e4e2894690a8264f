"""Iterate over the words of arbitrarily long text in bounded memory."""

import re
from collections.abc import Iterator

WINDOW_BYTES = 1 << 20

_WHITESPACE = re.compile(rb"\s")


def split_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split ``text`` at whitespace into chunks of about ``WINDOW_BYTES``, yielding at least one."""
    offset = 0
    while separator := _WHITESPACE.search(text, offset + WINDOW_BYTES):
        yield text[offset : separator.start()]
        offset = separator.start()
    yield text[offset:]


def iter_word_windows(text: bytes, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """Split ``text`` on ASCII whitespace and yield overlapping windows as ``(words, stride)``.

    Together, the first ``stride`` words of each window cover the text exactly once. The ``overlap``
    words after them are lookahead only. A typical text fits in a single window.
    """
    chunks = split_text_chunks(text)
    words = next(chunks).split()
    for chunk in chunks:
        stride = max(0, len(words) - overlap)
        yield words, stride
        words = words[stride:] + chunk.split()
    yield words, len(words)
