"""Incremental conversions per ad placement, estimated by risk-set matching of first exposures.

Ads target clients who are already active, so raw conversion rates overstate their effect. Here a
client's follow-up starts at its first exposure to a placement, and the outcome is a conversion
within the horizon. Controls are clients of the same project not yet exposed to the placement,
matched on last active day, prior visit count, customer status and length of inactivity. Their
follow-up starts after that same period of inactivity. Matching uses nothing after the start of
follow-up, and the end of the data censors both groups equally, so late exposures still count.

Some controls cross over, becoming exposed during follow-up, and the difference is scaled up to
correct for their share. Confounders that the hits do not capture are not adjusted for: use this
estimate to prioritize experiments, not to replace them.

An *anchor* is an event from which inactivity is measured: a site hit, a conversion, or a first hit
that is an ad. Inactivity is bucketed into *bands*. An anchor is a control over a range of bands, so
it is encoded as +1 and -1 deltas at the range boundaries, and cumulative sums give the size of
every risk set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchtrail.functions.channels import PLACEMENT_PLATFORM, is_site_hit
from touchtrail.functions.times import DAY_MS, MINUTE_MS, time_bucket
from touchtrail.operators.journeys import CLIENT_KEYS
from touchtrail.operators.skew import lookup_join
from touchtrail.operators.timelines import (
    scan_timelines,
    sum_before,
    time_after,
    time_before,
)
from touchtrail.workspace import checkpointed

# Event kinds, in tie-breaking order within a millisecond.
_FIRST_SEEN, _VISIT, _EXPOSURE, _CONVERSION = range(4)
_STRATUM_KEYS = ("projectid", "anchor_day", "visit_band", "is_customer")
_VISIT_BANDS = (1, 3, 9, 27)
# Inactivity bands start at one minute, double in width this many times, then stay constant.
_NUM_LOG_BANDS = 12
_RISK_SET_NAMES = ("controls", "converters", "crossers")


def estimate_placement_lift(
    hits: DataFrame, observed_until_ms: int, horizon_ms: int = 14 * DAY_MS
) -> DataFrame:
    """Return observed, expected and incremental conversions of each placement's exposed clients.

    ``exposures`` counts the exposed clients. Of those, ``censored_exposures`` were observed for
    less than ``horizon_ms``, and ``matched_exposures`` have a control. Only matched exposures enter
    the estimate, which is null if there are none.
    """
    events = checkpointed(_build_stratified_events(hits))
    is_exposure = col("kind") == _EXPOSURE
    time = col("hittimestamp")
    exposed = events.filter(is_exposure).select(
        *_STRATUM_KEYS,
        "placement",
        _inactivity_band(time - col("anchor_ms")).alias("band"),
        lit(1).alias("exposed"),
        (col("conversion_ms") < time + horizon_ms).cast("int").alias("converted"),
        (time + horizon_ms > observed_until_ms).cast("int").alias("censored"),
    )
    entries = exposed.unionByName(
        _build_control_entries(events, horizon_ms), allowMissingColumns=True
    )
    sums = (
        zeroifnull(F.sum(n)).alias(n)
        for n in ("exposed", "converted", "censored", *_RISK_SET_NAMES)
    )
    band_totals = entries.groupBy(*_STRATUM_KEYS, "placement", "band").agg(*sums)

    by_stratum = Window.partitionBy(*_STRATUM_KEYS).orderBy("band")
    by_placement = Window.partitionBy(*_STRATUM_KEYS, "placement").orderBy("band")
    baseline = {
        name: F.sum(when(isnull("placement"), col(name))) for name in _RISK_SET_NAMES
    }
    risk_sets = {
        name: baseline[name].over(by_stratum) + F.sum(name).over(by_placement)
        for name in _RISK_SET_NAMES
    }
    return _aggregate_lift_estimates(
        band_totals.withColumns(risk_sets).filter("exposed > 0")
    )


def _build_stratified_events(hits: DataFrame) -> DataFrame:
    """Return anchors and first exposures with their stratum, next anchor and next conversion."""
    is_conversion = col("is_conversion")
    kind = col("kind")
    time = col("hittimestamp")
    is_active = is_conversion | is_site_hit()
    activity_kind = when(is_conversion, _CONVERSION).otherwise(_VISIT).alias("kind")
    first_hit_ms = F.min(time).alias("hittimestamp")
    first_seen = (
        hits.groupBy(*CLIENT_KEYS)
        .agg(first_hit_ms, F.min(when(is_active, time)).alias("active_ms"))
        .filter(~time.eqNullSafe(col("active_ms")))
        .select(*CLIENT_KEYS, time, lit(_FIRST_SEEN).alias("kind"))
    )
    exposures = (
        hits.filter((col("src") == PLACEMENT_PLATFORM) & ~is_conversion)
        .groupBy(*CLIENT_KEYS, col("adr_profile").alias("placement"))
        .agg(first_hit_ms, lit(_EXPOSURE).alias("kind"))
    )
    events = (
        hits.filter(is_active)
        .groupBy(*CLIENT_KEYS, time, activity_kind)
        .count()
        .unionByName(first_seen, allowMissingColumns=True)
        .unionByName(exposures, allowMissingColumns=True)
    )
    is_anchor = kind != _EXPOSURE
    scanned = scan_timelines(
        checkpointed(events),
        CLIENT_KEYS,
        ("hittimestamp", "kind"),
        visits=sum_before(zeroifnull("count")),
        bought_ms=time_before(kind == _CONVERSION),
        anchor_ms=time_before(is_anchor),
        next_anchor_ms=time_after(is_anchor),
        conversion_ms=time_after(kind == _CONVERSION),
    )
    visits = col("visits") + zeroifnull("count")
    stratum = {
        "anchor_day": time_bucket(DAY_MS, "anchor_ms"),
        "visit_band": sum(
            (visits >= threshold).cast("int") for threshold in _VISIT_BANDS
        ),
        "is_customer": (kind == _CONVERSION) | isnotnull("bought_ms"),
    }
    anchor_ms = when(is_anchor, time).otherwise(coalesce("anchor_ms", time))
    return scanned.withColumn("anchor_ms", anchor_ms).withColumns(stratum)


def _build_control_entries(events: DataFrame, horizon_ms: int) -> DataFrame:
    """Build deltas for the bands where anchors enter and leave each risk set.

    Rows with a null placement are the baseline over all anchors; the rest adjust it per placement.
    """

    def first_band_reaching(time_col: str) -> Column:
        past_horizon_ms = col(time_col) - col("anchor_ms") - horizon_ms
        return when(past_horizon_ms < 0, 0).otherwise(
            _inactivity_band(past_horizon_ms) + 1
        )

    is_exposure = col("kind") == _EXPOSURE
    end = col("end")
    inactivity_end = _inactivity_band(col("next_anchor_ms") - col("anchor_ms")) + 1
    anchors = checkpointed(
        events.filter(~is_exposure)
        .withColumn("end", coalesce(inactivity_end, lit(1 << 30)))
        .withColumn("converting", first_band_reaching("conversion_ms"))
        .groupBy("clientid", *_STRATUM_KEYS, end, "converting")
        .agg(
            F.count("*").alias("anchors"),
            *(
                F.max(name).alias(name)
                for name in ("anchor_ms", "next_anchor_ms", "conversion_ms")
            ),
        )
    )
    conversion_band = coalesce("converting", end)
    baseline = _build_range_deltas(
        anchors, controls=(lit(0), end, 1), converters=(conversion_band, end, 1)
    )

    exposures = events.filter(is_exposure).select(
        *CLIENT_KEYS, "placement", col("hittimestamp").alias("met")
    )

    def is_exposed_before(time_col: str) -> Column:
        return isnull(time_col) | (col("met") < col(time_col))

    exposure_band = _inactivity_band(greatest(col("met") - col("anchor_ms"), lit(0)))
    exclusion_band = when(is_exposed_before("next_anchor_ms"), exposure_band).otherwise(
        end
    )
    crossover_band = when(
        is_exposed_before("conversion_ms"), first_band_reaching("met")
    ).otherwise(end)
    adjustments = _build_range_deltas(
        lookup_join(anchors, exposures, CLIENT_KEYS).withColumn(
            "barred", least(exclusion_band, end)
        ),
        controls=(col("barred"), end, -1),
        converters=(greatest("barred", conversion_band), end, -1),
        crossers=(crossover_band, col("barred"), 1),
    )
    return baseline.unionByName(adjustments, allowMissingColumns=True)


def _build_range_deltas(
    anchors: DataFrame, **ranges: tuple[Column, Column, int]
) -> DataFrame:
    """Build deltas that add signed anchor counts to each named set over bands ``[start, end)``."""

    def build_delta(name: str, band: Column, sign: int) -> Column:
        amounts = (
            (col("anchors") * (sign if n == name else 0)).alias(n)
            for n in _RISK_SET_NAMES
        )
        return struct(band.alias("band"), *amounts)

    deltas = (
        when(start < end, build_delta(name, band, sign * direction))
        for name, (start, end, sign) in ranges.items()
        for band, direction in ((start, 1), (end, -1))
    )
    return anchors.select("*", inline(array(*deltas))).filter(isnotnull("band"))


def _aggregate_lift_estimates(risk_sets: DataFrame) -> DataFrame:
    exposed = col("exposed")
    converted = col("converted")
    controls = col("controls")
    rate = try_divide("converters", controls)
    squared_residuals = converted * (1 - rate) ** 2 + (exposed - converted) * rate**2
    variance = squared_residuals + exposed**2 * try_divide(rate * (1 - rate), controls)

    def sum_matched(count: Column) -> Column:
        return F.sum(when(controls > 0, count).otherwise(0))

    crossover_rate = try_divide(
        F.sum(exposed * try_divide("crossers", controls)), sum_matched(exposed)
    )
    excess_conversions = sum_matched(converted) - F.sum(exposed * rate)
    return risk_sets.groupBy("projectid", "placement").agg(
        F.sum(exposed).alias("exposures"),
        F.sum("censored").alias("censored_exposures"),
        sum_matched(exposed).alias("matched_exposures"),
        sum_matched(converted).alias("conversions"),
        F.sum(exposed * rate).alias("expected_conversions"),
        try_divide(excess_conversions, 1 - crossover_rate).alias(
            "incremental_conversions"
        ),
        try_divide(sqrt(F.sum(variance)), 1 - crossover_rate).alias("std_error"),
    )


def _inactivity_band(inactivity_ms: Column) -> Column:
    max_width_ms = MINUTE_MS << _NUM_LOG_BANDS
    return (
        when(inactivity_ms < MINUTE_MS, 0)
        .when(
            inactivity_ms < max_width_ms,
            length(F.bin(floor(inactivity_ms / MINUTE_MS))),
        )
        .otherwise(_NUM_LOG_BANDS + floor(inactivity_ms / max_width_ms))
    )
