"""Format journeys as path and timeline strings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    collect_list,
    concat,
    lit,
    sort_array,
    split,
    struct,
    when,
)

# The export format that downstream attribution tools read.
STEP_SEPARATOR = "=>"
MARK_SEPARATOR = "::_"
CONVERSION_MARK = "get@conv"
NON_CONVERSION_MARK = "get@no_conv"


@dataclass(frozen=True)
class PathNotation:
    """The literal step separator and the markers appended to converting and non-converting touches.

    They only affect output formatting. Journeys are split first, so channels may contain them.
    """

    separator: str = STEP_SEPARATOR
    conversion_mark: str = MARK_SEPARATOR + CONVERSION_MARK
    plain_mark: str = MARK_SEPARATOR + NON_CONVERSION_MARK

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("the separator must not be empty")

    def marked(
        self, value: Column | str, is_conversion: Column | str = "is_conversion"
    ) -> Column:
        """Cast ``value`` to a string and append the conversion or non-conversion marker."""
        markers = lit(self.conversion_mark), lit(self.plain_mark)
        text = call_function("string", value)
        return concat(text, call_function("if", is_conversion, *markers))


DEFAULT_NOTATION = PathNotation()


def conversion_mark(is_conversion: Column | str = "is_conversion") -> Column:
    """Return the conversion or non-conversion marker used in exported sequences."""
    return call_function(
        "if", is_conversion, lit(CONVERSION_MARK), lit(NON_CONVERSION_MARK)
    )


def collect_in_step_order(column: str, condition: Column | None = None) -> Column:
    """Aggregate ``column`` into an array in step order, optionally filtered by ``condition``."""
    step = struct("position", column)
    return sort_array(
        collect_list(step if condition is None else when(condition, step))
    )[column]


def path_text(
    condition: Column | None = None, separator: str = STEP_SEPARATOR
) -> Column:
    """Aggregate a journey's channels into a path string, optionally filtered by ``condition``."""
    return array_join(collect_in_step_order("channel", condition), separator)


def timeline_text(separator: str = STEP_SEPARATOR) -> Column:
    """Aggregate a journey's touch timestamps into a delimited string in step order."""
    timestamps = sort_array(collect_list("hittimestamp"))
    return array_join(timestamps.cast("array<string>"), separator)


def split_steps(text: Column | str, separator: str = STEP_SEPARATOR) -> Column:
    """Split a path or timeline on the literal separator, keeping empty elements."""
    return split(text, "".join(f"\\x{{{ord(character):x}}}" for character in separator))
