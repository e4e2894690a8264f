"""Filter and label raw hits to produce touches: the hits that can be steps of a journey."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, xxhash64

from touchtrail.functions.channels import (
    channel_fault,
    channel_label,
    channel_or_null,
    has_channel,
)
from touchtrail.functions.goals import is_touch, reaches_goal
from touchtrail.functions.reuse import built_once
from touchtrail.study import Study

HIT_HASH_COLUMN = "moment"


def hit_key_hash() -> Column:
    """Return a 64-bit hash shared by all versions of a hit, to select rows for full comparison."""
    return xxhash64("projectid", "clientid", "hittimestamp").alias(HIT_HASH_COLUMN)


@built_once
def is_attributable() -> Column:
    """Check whether the hit has the client and channel required for a path. Never null."""
    return isnotnull("clientid") & has_channel()


@built_once
def is_usable(study: Study) -> Column:
    """Check whether the hit is attributable, has a project and falls within the study period."""
    in_period = isnotnull("hittimestamp") & study.in_period()
    return isnotnull("projectid") & in_period & is_attributable()


def label_hits(hits: DataFrame, study: Study) -> DataFrame:
    """Add ``channel`` (null if the hit has none) and a ``usable`` flag to every hit."""
    return hits.withColumns({"channel": channel_or_null(), "usable": is_usable(study)})


def get_hits_without_channel(hits: DataFrame) -> DataFrame:
    """Return the hits that have no channel, with a ``reason`` column."""
    return hits.filter(~has_channel()).withColumn("reason", channel_fault())


def as_touches(hits: DataFrame, goals: Sequence[int]) -> DataFrame:
    """Add ``channel`` and ``is_conversion`` to hits that are known to be attributable."""
    return hits.withColumns(
        {"channel": channel_label(), "is_conversion": reaches_goal(goals)}
    )


def get_usable_hits(hits: DataFrame, study: Study) -> DataFrame:
    """Return the usable hits, regardless of goal, with ``channel`` and ``is_conversion``."""
    return as_touches(hits.filter(is_usable(study)), study.goals)


def get_study_touches(hits: DataFrame, study: Study) -> DataFrame:
    """Return the usable hits that have no goal or reach a study goal, without deduplicating."""
    return get_usable_hits(hits.filter(is_touch(study.goals)), study)
