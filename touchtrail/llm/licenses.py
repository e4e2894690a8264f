"""Template-based license scanning, where mandatory text must match word for word.

A template is a license notice in SPDX markup. ``<<beginOptional>>...<<endOptional>>`` encloses
optional text, and ``<<var;name="...";original="...";match="...">>`` marks replaceable text. Each
template is compiled into a word-level automaton, which is run from every occurrence of its first
mandatory word. Scanning requires no shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, zeroifnull

from touchtrail.llm.columns import per_text
from touchtrail.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from touchtrail.llm.words import iter_word_windows

# Bounds open-ended patterns such as ".+". No built-in template pattern can match more words.
MAX_REPLACED_WORDS = 100

_SCAN_TYPE = (
    "struct<n_words: bigint, notices: array<struct<template: int, label: string, start: bigint, "
    "end: bigint, exact_words: int, replaced: map<string, string>>>>"
)
_TAG_PATTERN = re.compile(
    r'<<(?:(beginOptional)[^>]*|(endOptional)|var;name="(.*?)";original=".*?";match="(.*?)")>>',
    re.DOTALL,
)
# Lowercases ASCII letters and replaces non-alphanumeric ASCII with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = (*NAME_TEMPLATES, *NOTICE_TEMPLATES),
    text_column: str = "text",
    max_replaced_words: int = MAX_REPLACED_WORDS,
) -> DataFrame:
    """Add ``n_words`` and a ``notices`` array of all template matches, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    notice holds its template's index and ``label``, the ``start`` and exclusive ``end`` word
    offsets, the ``exact_words`` count, and the ``replaced`` text. It starts at the first mandatory
    word. A replaceable region consumes up to ``max_replaced_words`` words, which must match its
    pattern when joined by spaces.

    Rows are scanned independently, so ids and duplicates have no effect. Null or empty text has no
    words and no notices, and empty input yields empty output.
    """
    scanner = _Scanner(
        [compile_template(template, max_replaced_words) for template in templates]
    )
    scanned_df = documents.withColumn(
        "notices", per_text(scanner.scan, text_column, _SCAN_TYPE)
    )
    return scanned_df.withColumns(
        {name: col("notices")[name] for name in ("n_words", "notices")}
    )


def notice_confidence(notices: Column) -> Column:
    """Return a confidence score in [0, 1], or 0 if there are no notices.

    Every four exact words in the longest match halve the remaining distance to 1.
    """
    return 1 - F.pow(0.5, zeroifnull(array_max(notices["exact_words"])) / 4)


class _OptionalState(NamedTuple):
    """A state that advances to the next state or skips to ``after``, without consuming a word."""

    after: int


class _ReplaceableState(NamedTuple):
    name: str
    pattern: re.Pattern
    max_words: int


@dataclass(frozen=True)
class Automaton:
    """A word-level NFA. A literal word at ``states[n]`` must be consumed to reach ``n + 1``."""

    label: str
    states: tuple[bytes | _OptionalState | _ReplaceableState, ...]
    mandatory: frozenset[bytes]

    @property
    def max_words(self) -> int:
        return sum(getattr(state, "max_words", 1) for state in self.states)

    def run(
        self, words: Sequence[bytes], start: int
    ) -> tuple[int, int, dict[str, str]] | None:
        """Return (end, exact word count, replacements) for a match at ``start``, or None.

        Optional text is matched greedily and replaceable text non-greedily. Each (state, position)
        pair is visited at most once, which bounds backtracking on any input.
        """
        stack, visited = [(0, start, 0, {})], set()
        while stack:
            state, pos, exact_words, replacements = stack.pop()
            if state == len(self.states):
                return pos, exact_words, replacements
            if (state, pos) in visited:
                continue
            visited.add((state, pos))
            match self.states[state]:
                case _OptionalState(after):
                    stack += [
                        (after, pos, exact_words, replacements),
                        (state + 1, pos, exact_words, replacements),
                    ]
                case _ReplaceableState(name, pattern, max_words):
                    for end in range(min(pos + max_words, len(words)), pos - 1, -1):
                        text = b" ".join(words[pos:end]).decode(errors="replace")
                        if pattern.fullmatch(text):
                            stack.append(
                                (
                                    state + 1,
                                    end,
                                    exact_words,
                                    replacements | {name: text},
                                )
                            )
                case word if pos < len(words) and words[pos] == word:
                    stack.append((state + 1, pos + 1, exact_words + 1, replacements))
        return None


def compile_template(
    template: Template, max_replaced_words: int = MAX_REPLACED_WORDS
) -> Automaton:
    """Compile a template into an automaton, dropping regions before the first mandatory word."""
    states, open_regions, mandatory = [], [], set()
    for token in _tokenize_template(template.markup):
        if isinstance(token, bytes):
            if not open_regions:
                states = states if mandatory else []
                mandatory.add(token)
            states.append(token)
            continue
        begin_tag, end_tag, name, pattern = token.groups()
        if begin_tag:
            open_regions.append(len(states))
            states.append(None)
        elif end_tag and open_regions:
            states[open_regions.pop()] = _OptionalState(after=len(states))
        elif end_tag:
            raise ValueError(
                f"template {template.label} ends a region that it never began"
            )
        else:
            states.append(
                _ReplaceableState(name, re.compile(pattern, re.I), max_replaced_words)
            )
    if open_regions or not mandatory:
        raise ValueError(
            f"template {template.label} has an open region or no mandatory word"
        )
    return Automaton(template.label, tuple(states), frozenset(mandatory))


def _tokenize_template(markup: str) -> Iterator[bytes | re.Match]:
    """Yield the words and tags of a template in order."""
    pos = 0
    for tag in [*_TAG_PATTERN.finditer(markup), None]:
        text = markup[pos : tag.start() if tag else None]
        if "<<" in text:
            raise ValueError(f"unknown markup in {text!r}")
        yield from text.encode().translate(_WORD_TRANSLATION_TABLE).split()
        if tag:
            yield tag
            pos = tag.end()


class _Scanner:
    def __init__(self, automata: Sequence[Automaton]) -> None:
        self.automata = automata
        self.vocabulary = frozenset().union(
            *(automaton.mandatory for automaton in automata)
        )
        self.overlap = max((automaton.max_words for automaton in automata), default=0)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        offset, notices = 0, []
        for words, stride in iter_word_windows(
            text.translate(_WORD_TRANSLATION_TABLE), self.overlap
        ):
            for start, index in sorted(self._starts(words, stride)):
                automaton = self.automata[index]
                if result := automaton.run(words, start):
                    end, exact_words, replacements = result
                    span = offset + start, offset + end
                    notices.append(
                        (
                            index,
                            automaton.label,
                            *span,
                            exact_words,
                            list(replacements.items()),
                        )
                    )
            offset += stride
        return offset, notices

    def _starts(self, words: list[bytes], stride: int) -> Iterator[tuple[int, int]]:
        """Yield (position, automaton index) for each occurrence of an automaton's first word.

        Automata are skipped unless all their mandatory words appear in ``words``.
        """
        present_words = self.vocabulary.intersection(words)
        for index, automaton in enumerate(self.automata):
            if automaton.mandatory <= present_words:
                first_word = automaton.states[0]
                yield from (
                    (pos, index) for pos in range(stride) if words[pos] == first_word
                )
