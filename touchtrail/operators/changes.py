"""Incremental processing of late-arriving and corrected touches, without rebuilding all journeys.

Rows are compared in their before and after states. ``sign`` is -1 for the before image and +1 for
the after image, so summing the signs of identical rows gives the net change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, struct, when

from touchtrail.operators.journeys import CLIENT_KEYS, TOUCH_ORDER, is_unsettled
from touchtrail.operators.skew import lookup_join
from touchtrail.sources.versioned import DELETED
from touchtrail.workspace import checkpointed

BEFORE, AFTER = -1, 1
SIGNED_CLIENT_KEYS = (*CLIENT_KEYS, "sign")


def with_settled_time(touches: DataFrame) -> DataFrame:
    """Add ``settled_ms``, the time of the client's last conversion before ``changed_ms``, if any.

    Changes at or after ``changed_ms`` cannot affect the journeys up to that conversion.
    """
    hit_ms = col("hittimestamp")
    settled_times = (
        touches.filter(col("is_conversion") & (hit_ms < col("changed_ms")))
        .groupBy(*CLIENT_KEYS)
        .agg(F.max(hit_ms).alias("settled_ms"))
    )
    return lookup_join(touches, settled_times, CLIENT_KEYS, "left").drop("changed_ms")


def get_affected_touches(touches: DataFrame, changed_hits: DataFrame) -> DataFrame:
    """Return the before and after touches of the journeys that ``changed_hits`` may affect.

    The ``signs`` column of ``touches`` lists the states in which each row exists. Clients with no
    changed hits are excluded, as are touches at or before a client's ``settled_ms``.
    """
    earliest_changes = changed_hits.groupBy(*CLIENT_KEYS).agg(
        F.min("hittimestamp").alias("changed_ms")
    )
    affected = lookup_join(
        touches.select(*CLIENT_KEYS, *TOUCH_ORDER, "signs"),
        earliest_changes,
        CLIENT_KEYS,
    )
    to_reprocess = checkpointed(with_settled_time(affected).filter(is_unsettled()))
    return to_reprocess.withColumn("sign", explode("signs"))


def compute_changeset(
    signed_rows: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Diff the before and after states into upserts and deletes. Keys must be unique per state."""
    before, after = (
        F.max(when(col("sign") == sign, struct(*value_columns)))
        for sign in (BEFORE, AFTER)
    )
    return (
        signed_rows.groupBy(*keys)
        .agg(after.alias("now"), before.eqNullSafe(after).alias("is_same"))
        .filter(~col("is_same"))
        .select(*keys, "now.*", isnull("now").alias(DELETED))
    )
