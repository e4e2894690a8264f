"""Attribution by an additive hazard model (Zhang, Wei and Ren, ICDM 2014).

Each non-conversion touch raises its journey's conversion hazard by
``strength / t * exp(-age / t)``, with a strength and a decay time ``t`` per channel. Open journeys
count as right-censored exposure. The model is fitted by expectation-maximization: allocate each
conversion to the preceding touches in proportion to their hazards, then choose the
maximum-likelihood parameters for that credit. Ages are binned geometrically, so a journey reduces
to a few counts regardless of its length. The parameters are a table with a row per project and
channel, which each iteration joins to those counts.
"""

import logging
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    struct,
    when,
)

from touchtrail.functions.times import HOUR_MS, MINUTE_MS
from touchtrail.models.training import as_lists, as_matrix, index_channels
from touchtrail.operators.journeys import JOURNEY_KEYS
from touchtrail.operators.skew import Lookup, with_totals
from touchtrail.workspace import checkpointed, materialize_with_metrics, tabled

log = logging.getLogger(__name__)

# Bin 0 is the first minute; bin edges then double, and the last bin ends after four years.
_NUM_BINS = 22
_BIN_EDGES_MS = np.r_[0, MINUTE_MS * 2.0 ** np.arange(_NUM_BINS)]
_BIN_WIDTHS_MS = np.diff(_BIN_EDGES_MS)
# Candidate decay times and, for each, the fraction of a touch's strength that falls in each bin.
_DECAY_GRID_MS = MINUTE_MS * 2 ** np.arange(0, 17, 0.125)
_DECAY_MASS_PER_BIN = np.maximum(
    -np.diff(np.exp(-_BIN_EDGES_MS / _DECAY_GRID_MS[:, None])), 1e-200
)


def compute_hazard_credit(
    steps: DataFrame,
    observed_until_ms: int,
    prior_touches: float = 20,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each channel's fitted ``strength`` and ``half_life_hours``, and its ``credit``.

    A conversion with no preceding touch is credited to its own channel and also counted in
    ``lone_conversions``, so a project's credit sums to its conversions. Rare channels are shrunk
    towards their project's average as if they had ``prior_touches`` additional average touches.
    Fitting stops once an iteration shifts at most ``tolerance`` of total credit between channels.
    """
    age_counts = checkpointed(_count_touches_by_age(steps, observed_until_ms))
    channels = index_channels(_compute_exposures(age_counts, prior_touches))
    converted = channels.join(
        age_counts.filter(isnotnull("journey")), ["projectid", "channel"]
    )
    entries = tabled(
        converted.select("projectid", "journey", "feature", "age_bin", "plain")
    )

    initial_hazards = lit((1 / _BIN_WIDTHS_MS).tolist()).alias("hazards")
    fit = materialize_with_metrics(
        channels.table.select("*", initial_hazards, lit(0.0).alias("credit")), tabled
    )
    for iteration in count(1):
        events = _allocate_conversions(
            Lookup(fit.narrowed("true", "feature", "hazards")), entries
        )
        refitted = _refit(fit.rows, events)
        fit = materialize_with_metrics(
            refitted, tabled, moved=F.sum("moved") / 2, credit=F.sum("credit")
        )
        if not fit.row_count or fit.totals["moved"] <= tolerance * fit.totals["credit"]:
            break
    log.info("fitted %d channels in %d passes", fit.row_count, iteration)
    return fit.rows.select(
        "projectid",
        "channel",
        "touches",
        "strength",
        "half_life_hours",
        "lone_conversions",
        (col("credit") + col("lone_conversions")).alias("credit"),
    )


def _count_touches_by_age(steps: DataFrame, observed_until_ms: int) -> DataFrame:
    """Count touches by journey, channel and age bin at conversion or censoring."""
    is_lone_conversion = col("is_conversion") & (col("step") == 1)
    age_ms = coalesce("conversion_ms", lit(observed_until_ms)) - col("hittimestamp")
    age_bin = when(age_ms < MINUTE_MS, 0).otherwise(floor(log2(age_ms / MINUTE_MS)) + 1)
    # Open journeys only contribute exposure, so they can be grouped under a null journey key.
    journey = when(col("converted") & ~col("is_conversion"), struct(*JOURNEY_KEYS))
    return steps.groupBy(
        journey.alias("journey"),
        "projectid",
        "channel",
        least(age_bin, lit(_NUM_BINS - 1)).cast("int").alias("age_bin"),
    ).agg(
        count_if(~col("is_conversion")).alias("plain"),
        F.sum(age_ms.cast("double")).alias("age_ms"),
        count_if(is_lone_conversion).alias("lone"),
    )


def _compute_exposures(age_counts: DataFrame, prior_touches: float) -> DataFrame:
    """Compute each channel's time at risk per age bin, in bin widths, including the prior."""
    exposure_exprs = (
        f"sum(least(greatest((age_ms - plain * {edge}D) / {width}D, 0), plain))"
        for edge, width in zip(_BIN_EDGES_MS[:-1], _BIN_WIDTHS_MS, strict=True)
    )
    channel_exposures = age_counts.groupBy("projectid", "channel").agg(
        F.sum("plain").alias("touches"),
        F.sum("lone").alias("lone_conversions"),
        expr(f"array({', '.join(exposure_exprs)})").alias("exposure"),
    )
    totals = {
        "all_touches": F.sum("touches"),
        "all_exposure": _per_bin("sum(exposure[{n}])"),
    }
    return (
        with_totals(channel_exposures, ["projectid"], **totals)
        .withColumn("prior_share", prior_touches / greatest("all_touches", lit(1)))
        .withColumn("exposure", _with_prior("exposure", "all_exposure"))
        .drop(*totals)
    )


def _allocate_conversions(hazards: Lookup, entries: DataFrame) -> DataFrame:
    """E-step: split conversions in proportion to hazard and sum ``events`` per feature and bin."""
    hazard = col("hazard")
    return (
        hazards.join(entries, ["feature"])
        .select(*entries.columns, expr("hazards[age_bin] * plain AS hazard"))
        .withColumn("share", hazard / F.sum(hazard).over(Window.partitionBy("journey")))
        .groupBy("projectid", "feature")
        .agg(_per_bin("sum(if(age_bin = {n}, share, 0))").alias("events"))
    )


def _refit(fit: DataFrame, events: DataFrame) -> DataFrame:
    """M-step: refit the parameters to ``events``. ``moved`` is the absolute change in credit."""

    @arrow_udf("strength double, half_life_hours double, hazards array<double>")
    def estimate_params(smoothed_events: pa.Array, exposure: pa.Array) -> pa.Array:
        estimates = _fit_max_likelihood(
            as_matrix(smoothed_events, _NUM_BINS), as_matrix(exposure, _NUM_BINS)
        )
        return pa.StructArray.from_arrays(
            estimates, ["strength", "half_life_hours", "hazards"]
        )

    totals = events.groupBy("projectid").agg(
        _per_bin("sum(events[{n}])").alias("all_events")
    )
    params = estimate_params(_with_prior("events", "all_events"), "exposure")
    credit = expr("coalesce(aggregate(events, 0D, (total, part) -> total + part), 0)")
    refitted = {
        name: params[name] for name in ("strength", "half_life_hours", "hazards")
    }
    return (
        fit.join(events, ["projectid", "feature"], "left")
        .join(totals, "projectid", "left")
        .withColumns(
            refitted | {"credit": credit, "moved": F.abs(credit - col("credit"))}
        )
        .drop("events", "all_events")
    )


def _fit_max_likelihood(
    events: np.ndarray, exposure: np.ndarray
) -> list[np.ndarray | pa.Array]:
    """Return each channel's maximum-likelihood strength, half-life and per-bin hazards."""
    total = events.sum(axis=1)
    weighted_exposure = np.maximum(exposure @ _DECAY_MASS_PER_BIN.T, 1e-9)
    decay_index = np.argmax(
        events @ np.log(_DECAY_MASS_PER_BIN).T
        - total[:, None] * np.log(weighted_exposure),
        axis=1,
    )
    strength = total / weighted_exposure[np.arange(len(total)), decay_index]
    hazards = np.maximum(
        strength[:, None] * _DECAY_MASS_PER_BIN[decay_index] / _BIN_WIDTHS_MS, 1e-250
    )
    return [
        strength,
        _DECAY_GRID_MS[decay_index] * np.log(2) / HOUR_MS,
        as_lists(hazards),
    ]


def _with_prior(channel_col: str, project_col: str) -> Column:
    return _per_bin(
        f"coalesce({channel_col}[{{n}}], 0) + prior_share * coalesce({project_col}[{{n}}], 0)"
    )


def _per_bin(template: str) -> Column:
    """Build an array with one SQL expression per bin, substituting the bin index for ``{n}``."""
    return expr(f"array({', '.join(template.format(n=n) for n in range(_NUM_BINS))})")
