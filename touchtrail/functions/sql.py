"""SQL UDFs for the channel label and the conversion marker.

They are defined in SQL, so Spark inlines them into the plan like any built-in expression.
"""

from pyspark.sql import SparkSession

from touchtrail.functions.channels import (
    AD_VIEW_TYPE,
    PLACEMENT_PLATFORM,
    SINGLE_CHANNEL,
    SINGLE_CHANNEL_PLATFORM,
    SITE_PLATFORMS,
)
from touchtrail.functions.paths import DEFAULT_NOTATION

CHANNEL_ARGUMENTS = (
    "src",
    "ga_sourcemedium",
    "utm_source",
    "utm_medium",
    "adr_typenum",
    "adr_profile",
)

_CHANNEL_LABEL_DDL = rf"""
    channel_label({", ".join(f"{name} STRING" for name in CHANNEL_ARGUMENTS)}) RETURNS STRING
    COMMENT 'The marketing channel of a hit; null if it has none.'
    RETURN regexp_substr(
        CASE
            WHEN src IN {SITE_PLATFORMS} THEN ga_sourcemedium
            WHEN src = '{SINGLE_CHANNEL_PLATFORM}' THEN '{SINGLE_CHANNEL}'
            WHEN src = '{PLACEMENT_PLATFORM}' THEN concat(
                if(adr_typenum = '{AD_VIEW_TYPE}', 'view:', 'click:'),
                coalesce(utm_source, 'null'), ' / ', coalesce(utm_medium, 'null'), ':', adr_profile)
        END,
        r'(?s)[^\x00-\x20](?:.*[^\x00-\x20])?')
"""

_CONVERSION_MARK_DDL = f"""
    conversion_mark(
        is_conversion BOOLEAN,
        conversion STRING DEFAULT '{DEFAULT_NOTATION.conversion_mark}',
        plain STRING DEFAULT '{DEFAULT_NOTATION.plain_mark}') RETURNS STRING
    COMMENT 'The mark of a touch. A null condition, as a hit without a goal gives, is plain.'
    RETURN if(is_conversion, conversion, plain)
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``channel_label`` and ``conversion_mark`` as session-scoped SQL functions."""
    for definition in (_CHANNEL_LABEL_DDL, _CONVERSION_MARK_DDL):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
