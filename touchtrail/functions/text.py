"""Clean and parse raw strings from users and source platforms."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    substring,
    when,
)

# Space and all control characters below it. The non-breaking space is deliberately excluded.
BLANKS = "".join(map(chr, range(0x21)))

_INTEGER_PATTERN = r"\A[\x00-\x20]*+([+-]?[0-9]++)(?:\.[0-9]*+)?[\x00-\x20]*+\z"


def trim_blanks(text: Column) -> Column:
    """Trim ``BLANKS`` from both ends. Check the end bytes first, since few values are padded."""
    is_padded = _starts_with_blank(text) | _ends_with_blank(text)
    return when(is_padded, btrim(text, lit(BLANKS))).otherwise(text)


def trim_trailing_blanks(text: Column) -> Column:
    """Trim trailing ``BLANKS`` from ``text``."""
    return when(_ends_with_blank(text), rtrim(text, lit(BLANKS))).otherwise(text)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, is empty or contains only ``BLANKS``."""
    return text.isNull() | (_starts_with_blank(text) & (btrim(text, lit(BLANKS)) == ""))


def parse_integer(text: Column | str) -> Column:
    """Parse ``text`` as a 64-bit integer, truncating any fraction. Return null if it is invalid.

    Padding, a sign and leading zeros are accepted. Exponents, digit separators, non-ASCII digits
    and values that overflow return null and never raise an error.
    """
    return nullif(regexp_extract(text, _INTEGER_PATTERN, 1), lit("")).try_cast("bigint")


def _starts_with_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or starts with a blank. "!" sorts right after ``BLANKS``."""
    return text < "!"


def _ends_with_blank(text: Column) -> Column:
    return substring(text.cast("binary"), -1, 1) <= lit(b" ")
