"""Date ranges and conversion goals shared by the analyses that cover all projects."""

from dataclasses import dataclass
from datetime import date
from itertools import count, takewhile

from pyspark.sql import Column

from touchtrail.functions.goals import NO_GOAL
from touchtrail.functions.times import in_time_range, midnight_ms, month_start


@dataclass(frozen=True)
class Study:
    """Conversion goals and date ranges for an analysis.

    Journeys are built from hits in ``[lookback_start, finish)``. The subrange ``[start, finish)``
    is the reporting window, which is also the test period for models. Dates are in UTC.
    """

    lookback_start: date = date(2019, 7, 1)
    start: date = date(2019, 10, 1)
    finish: date = date(2019, 11, 1)
    goals: tuple[int, ...] = (5,)

    def __post_init__(self) -> None:
        if not (
            self.lookback_start and self.lookback_start <= self.start < self.finish
        ):
            raise ValueError("a study needs lookback_start <= start < finish")
        if not self.goals or NO_GOAL in self.goals:
            raise ValueError(
                f"a study needs at least one goal, and {NO_GOAL} is not a goal"
            )

    @property
    def lookback_ms(self) -> int:
        return midnight_ms(self.lookback_start)

    @property
    def start_ms(self) -> int:
        return midnight_ms(self.start)

    @property
    def finish_ms(self) -> int:
        return midnight_ms(self.finish)

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps ``[lookback_start, finish)``."""
        month_starts = (month_start(self.lookback_start, offset) for offset in count())
        return list(takewhile(lambda first_day: first_day < self.finish, month_starts))

    def in_period(self) -> Column:
        """Return a predicate that matches hits in ``[lookback_start, finish)``."""
        return in_time_range(self.lookback_ms, self.finish_ms)


DEFAULT_STUDY = Study()
