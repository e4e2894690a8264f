"""Classify hits by goal as conversions, non-converting touches or out of scope."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Sentinel that some platforms write instead of null when a hit reached no goal.
NO_GOAL = -1


def normalized_goal() -> Column:
    """Return the hit's goal, replacing null with ``NO_GOAL``."""
    return coalesce("goal", lit(NO_GOAL))


def has_no_goal() -> Column:
    """Return whether the hit reached no goal. Never null; supports Parquet predicate pushdown."""
    return col("goal").isNull() | (col("goal") == NO_GOAL)


def reaches_goal(goals: Sequence[int]) -> Column:
    """Return whether the hit reached one of ``goals``. Never null."""
    valid_goals = [goal for goal in goals if goal != NO_GOAL]
    return col("goal").isNotNull() & col("goal").isin(valid_goals)


def is_touch(goals: Sequence[int]) -> Column:
    """Return whether the hit belongs in paths to ``goals``. Hits with other goals are excluded."""
    return has_no_goal() | reaches_goal(goals)
