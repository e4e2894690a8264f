"""Derive a hit's marketing channel from its platform-specific columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_replace,
    when,
)

from touchtrail.functions.reuse import built_once
from touchtrail.functions.text import is_blank, trim_blanks, trim_trailing_blanks

# Values of the src column and their associated type codes and channel names.
SITE_PLATFORMS = ("ga", "bq")
PLACEMENT_PLATFORM = "adriver"
SINGLE_CHANNEL_PLATFORM = "seizmik"
SINGLE_CHANNEL = "seizmik_channel"
AD_VIEW_TYPE = "0"
DIRECT_CHANNEL = "(direct) / (none)"


def is_site_hit() -> Column:
    """Return whether the hit was logged by site analytics rather than an ad server."""
    return col("src").isin(*SITE_PLATFORMS)


def is_ad_view() -> Column:
    """Return whether the hit is an impression of an ad placement."""
    return (col("src") == PLACEMENT_PLATFORM) & col("adr_typenum").eqNullSafe(
        AD_VIEW_TYPE
    )


def is_ad_click() -> Column:
    """Return whether the hit is an ad click, i.e. any placement hit not marked as a view."""
    return (col("src") == PLACEMENT_PLATFORM) & ~col("adr_typenum").eqNullSafe(
        AD_VIEW_TYPE
    )


@built_once
def channel_fault() -> Column:
    """Return the reason the hit has no channel, or null if it has one."""
    src = col("src")
    return (
        when(is_site_hit(), when(is_blank(col("ga_sourcemedium")), "no_source_medium"))
        .when(src == PLACEMENT_PLATFORM, when(isnull("adr_profile"), "no_ad_profile"))
        .when(src.isNull(), "no_platform")
        .when(src != SINGLE_CHANNEL_PLATFORM, "unknown_platform")
    )


def has_channel() -> Column:
    """Return whether the hit has a channel. Cheaper than building the label and checking it."""
    return channel_fault().isNull()


@built_once
def channel_label() -> Column:
    """Return the hit's channel label. Assumes the hit has a channel."""
    placement_label = concat(
        when(is_ad_view(), "view:").otherwise("click:"),
        coalesce("utm_source", lit("null")),
        lit(" / "),
        coalesce("utm_medium", lit("null")),
        lit(":"),
        trim_trailing_blanks(col("adr_profile")),
    )
    return (
        when(is_site_hit(), trim_blanks(col("ga_sourcemedium")))
        .when(col("src") == PLACEMENT_PLATFORM, placement_label)
        .otherwise(SINGLE_CHANNEL)
    )


def channel_or_null() -> Column:
    """Return the hit's channel label, or null if it has no channel."""
    return when(has_channel(), channel_label())


def strip_placement(channel: Column) -> Column:
    """Remove the project-specific placement suffix from an ad channel label."""
    return regexp_replace(channel, r"\A((?:view|click):.*):[^:]*\z", "$1")
