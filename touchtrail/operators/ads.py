"""Match conversions to preceding ad views and clicks.

Ad contacts and conversions are scanned together on one timeline. Unlike a range join, this avoids
pairing every conversion of a high-volume client with each of its contacts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    struct,
    when,
)

from touchtrail.functions.channels import is_ad_click, is_ad_view, is_site_hit
from touchtrail.functions.goals import has_no_goal
from touchtrail.functions.times import DAY_MS, MINUTE_MS, WEEK_MS, utc_day
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    TOUCH_ORDER,
    build_time_only_steps,
    journey_number,
)
from touchtrail.operators.timelines import (
    first_after,
    last_before,
    scan_timelines,
    sum_before,
    time_after,
)


def count_post_contact_conversions(
    touches: DataFrame,
    click_lookback_ms: int = 30 * DAY_MS,
    view_lookback_ms: int = WEEK_MS,
) -> DataFrame:
    """Count post-click, post-view and unattributed conversions per project and channel.

    The latest click within its lookback window takes precedence over the latest eligible view.
    """
    is_conversion = col("is_conversion")
    events = touches.filter(is_conversion | is_ad_click() | is_ad_view()).select(
        *CLIENT_KEYS, *TOUCH_ORDER, is_ad_view().alias("is_view")
    )
    scanned = scan_timelines(
        events,
        CLIENT_KEYS,
        TOUCH_ORDER,
        post_click=last_before(_contact_struct(~is_conversion & ~col("is_view"))),
        post_view=last_before(_contact_struct(~is_conversion & col("is_view"))),
    )
    click = _contact_within_window("post_click", click_lookback_ms)
    view = _contact_within_window("post_view", view_lookback_ms)
    kind = when(click.isNotNull(), "post_click").when(view.isNotNull(), "post_view")
    contact = coalesce(click, view)
    matched = scanned.filter(is_conversion).select(
        "projectid",
        kind.otherwise("none").alias("kind"),
        contact["channel"].alias("channel"),
        (col("hittimestamp") - contact["hittimestamp"]).alias("lag_ms"),
    )
    return matched.groupBy("projectid", "kind", "channel").agg(
        count("*").alias("conversions"), avg("lag_ms").alias("mean_lag_ms")
    )


def match_clicks(events: DataFrame, lookback_ms: int = WEEK_MS) -> DataFrame:
    """Return the distinct click count and latest click in each distinct conversion's lookback.

    ``events`` are touches, and every non-converting touch is treated as a click. The count is the
    difference between a running count at the conversion and just before its lookback window.
    """
    timestamp = col("hittimestamp")
    is_conversion = col("is_conversion")
    deduplicated = events.select(
        *CLIENT_KEYS,
        timestamp,
        is_conversion,
        when(is_conversion, "").otherwise(col("channel")).alias("channel"),
    ).distinct()
    scan_timestamps = when(
        is_conversion, array(timestamp, timestamp - lookback_ms - 1)
    ).otherwise(array(timestamp))
    scanned = scan_timelines(
        deduplicated.withColumn("conversion_ms", timestamp).withColumn(
            "hittimestamp", explode(scan_timestamps)
        ),
        CLIENT_KEYS,
        TOUCH_ORDER,
        clicks=sum_before((~is_conversion).cast("int")),
        click=last_before(_contact_struct(~is_conversion)),
    )
    click_counts = (
        scanned.filter(is_conversion)
        .groupBy(*CLIENT_KEYS, "conversion_ms")
        .agg(
            (F.max("clicks") - F.min("clicks")).alias("matched"),
            F.max("click").alias("click"),
        )
    )
    click = when(col("matched") > 0, col("click"))
    return click_counts.select(
        "projectid",
        "clientid",
        "conversion_ms",
        col("matched").alias("matched_clicks"),
        click["hittimestamp"].alias("click_ms"),
        click["channel"].alias("click_channel"),
    )


def count_click_landings(
    hits: DataFrame, max_wait_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Count distinct non-goal ad clicks by landing outcome, per project, channel and day.

    Of the clicks within ``max_wait_ms`` before a site hit, the latest is ``landed`` and the others
    are ``superseded``. A click with no site hit within that time is ``lost``.
    """
    on_site = col("on_site")
    channel = when(is_site_hit(), "").otherwise(col("channel")).alias("channel")
    events = hits.filter(is_site_hit() | (is_ad_click() & has_no_goal())).select(
        *CLIENT_KEYS, "hittimestamp", is_site_hit().alias("on_site"), channel
    )
    sort_keys = ("hittimestamp", "on_site", "channel")
    scanned = scan_timelines(
        events,
        CLIENT_KEYS,
        sort_keys,
        arrival_ms=time_after(on_site),
        next=first_after(struct(*sort_keys)),
    )
    wait_ms = col("arrival_ms") - col("hittimestamp")
    has_arrived = (wait_ms <= max_wait_ms).eqNullSafe(True)
    has_landed = has_arrived & col("next.on_site")
    # Deduplicate clicks: duplicates are adjacent in sort order, so keep only the last.
    clicks = scanned.filter(~on_site & ~col("next").eqNullSafe(struct(*sort_keys)))
    return clicks.groupBy("projectid", "channel", utc_day().alias("day")).agg(
        count("*").alias("clicks"),
        count_if(has_landed).alias("landed"),
        count_if(has_arrived & ~has_landed).alias("superseded"),
        count_if(~has_arrived).alias("lost"),
        (count_if(has_landed) / count("*")).alias("landing_rate"),
        avg(when(has_landed, wait_ms)).alias("mean_wait_ms"),
    )


def compute_frequency_response(touches: DataFrame) -> DataFrame:
    """Compute the conversion rate of first journeys by their number of ad views."""
    flagged = touches.withColumn("is_view", is_ad_view() & ~col("is_conversion"))
    clients = (
        build_time_only_steps(flagged, keep=["is_view"], journey_no=journey_number())
        .filter(col("journey_no") == 1)
        .groupBy(*CLIENT_KEYS)
        .agg(
            count_if("is_view").alias("ad_views"),
            F.max("is_conversion").alias("converted"),
        )
    )
    histogram = clients.groupBy("projectid", "ad_views").agg(
        count("*").alias("clients"), count_if("converted").alias("converters")
    )
    views_desc_window = Window.partitionBy("projectid").orderBy(desc("ad_views"))
    return histogram.withColumns(
        {
            "conversion_rate": col("converters") / col("clients"),
            "clients_at_least": F.sum("clients").over(views_desc_window),
        }
    )


def _contact_struct(condition: Column) -> Column:
    return when(condition, struct("hittimestamp", "channel"))


def _contact_within_window(contact_col: str, lookback_ms: int) -> Column:
    lag_ms = col("hittimestamp") - col(f"{contact_col}.hittimestamp")
    return when(lag_ms <= lookback_ms, col(contact_col))
