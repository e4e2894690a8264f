"""Parameters and hit filters for a single path report run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from touchtrail.functions.goals import is_touch, reaches_goal
from touchtrail.functions.paths import DEFAULT_NOTATION, PathNotation
from touchtrail.functions.reuse import built_once
from touchtrail.functions.times import in_time_range, midnight_ms
from touchtrail.study import DEFAULT_STUDY

# Product arguments that mean "all products", and the separators used in run names.
MISSING_PRODUCT_VALUES = ("null", "")
NAME_SEPARATOR = "_"
GOAL_SEPARATOR = ";"


@dataclass(frozen=True)
class ReportScope:
    """Selects one project's conversions in ``[start, finish)`` and the hits that may lead to them.

    Paths include hits from ``lookback_start`` onward, or from ``start`` if it is ``None``.
    If ``open_ended``, hits after ``finish`` are included for clients who converted in the window.
    Paths, timelines and marked sequences are formatted using ``notation``.
    """

    project: int
    start: date
    finish: date
    goals: tuple[int, ...]
    platforms: tuple[str, ...]
    product: str = MISSING_PRODUCT_VALUES[0]
    lookback_start: date | None = DEFAULT_STUDY.lookback_start
    open_ended: bool = False
    notation: PathNotation = DEFAULT_NOTATION

    def __post_init__(self) -> None:
        required = ("project", "start", "finish", "product")
        missing = [name for name in required if getattr(self, name) is None]
        if missing:
            raise ValueError(f"missing: {', '.join(missing)}")
        if not self.goals or None in self.goals:
            raise ValueError(
                "at least one target goal is needed, and none may be missing"
            )
        if not self.platforms or None in self.platforms:
            raise ValueError("at least one platform is needed, and none may be missing")
        if self.start >= self.finish:
            raise ValueError(
                f"the start {self.start} is not before the finish {self.finish}"
            )
        for name in ("goals", "platforms"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def run_name(self) -> str:
        """The name of the run's output folder. Platforms are not included."""
        goals = GOAL_SEPARATOR.join(map(str, self.goals))
        parts = (self.project, self.start, self.finish, self.product, goals)
        return NAME_SEPARATOR.join(map(str, parts))

    @property
    def start_ms(self) -> int:
        return midnight_ms(self.start)

    @property
    def finish_ms(self) -> int:
        return midnight_ms(self.finish)

    def in_window(self) -> Column:
        """Return a predicate for hits within the reporting window."""
        return in_time_range(self.start_ms, self.finish_ms)

    def in_period(self) -> Column:
        """Return a predicate for hits within the time range used to build paths."""
        period_start_ms = midnight_ms(self.lookback_start or self.start)
        if self.open_ended:
            return col("hittimestamp") >= period_start_ms
        return in_time_range(period_start_ms, self.finish_ms)

    def in_project(self) -> Column:
        return col("projectid") == self.project

    def on_platform(self) -> Column:
        return col("src").isin(*self.platforms)

    def about_product(self) -> Column:
        return (
            lit(True)
            if self.product in MISSING_PRODUCT_VALUES
            else col("ga_location") == self.product
        )

    def is_subject(self) -> Column:
        """Return a predicate on project, platform and product, ignoring time and goal."""
        return self.in_project() & self.on_platform() & self.about_product()

    @built_once
    def covers(self) -> Column:
        """Return a predicate that combines all of the scope's filters."""
        return self.is_subject() & self.in_period() & is_touch(self.goals)

    def converts_in_window(self) -> Column:
        """Return a predicate for conversions that qualify a client for the report's cohort."""
        return reaches_goal(self.goals) & self.in_window()


# Scope used by the built-in jobs: the monthly orders report for the largest advertiser.
DEFAULT_SCOPE = ReportScope(
    project=2,
    start=DEFAULT_STUDY.start,
    finish=DEFAULT_STUDY.finish,
    goals=DEFAULT_STUDY.goals,
    platforms=("adriver", "bq"),
)
