"""Confidence intervals for linear credit from a client-level Poisson bootstrap.

Instead of resampling clients, each replicate gives every client a Poisson(1) weight derived from a
hash of the client and the replicate. All replicates are computed in one pass, and a client's
journeys need not share a partition. Sums use integer arithmetic, so runs are bitwise reproducible.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    rint,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from touchtrail.operators.journeys import CLIENT_KEYS, journey_length
from touchtrail.operators.timelines import STRETCH_COLUMN

_CHANNEL_KEYS = ["channel", "projectid"]
# How many of a byte's 256 values map to the weights 0, 1, 2 and so on. This is Poisson(1), rounded
# so that its mean and variance stay exactly 1.
_POISSON_COUNTS_PER_256 = (94, 95, 46, 16, 4, 1)
_DRAWS_PER_HASH = 8
# With weights below 2^3, these limits keep per-chunk sums from overflowing 64 bits.
_UNITS_PER_CONVERSION = 2**46
_JOURNEYS_PER_ROW = 2**6
_CHUNK_ROWS = 2**7


def compute_credit_intervals(
    steps: DataFrame, replicates: int = 256, coverage: float = 0.95
) -> DataFrame:
    """Return each channel's linear credit with its standard error and percentile interval."""
    units = rint(_UNITS_PER_CONVERSION / journey_length()).cast("bigint")
    client_credit = (
        steps.where("converted")
        .groupBy(
            *CLIENT_KEYS,
            STRETCH_COLUMN,
            floor(col("journey_key") / _JOURNEYS_PER_ROW),
            "channel"
        )
        .agg(F.sum(units).alias("units"))
        .select(*_CHANNEL_KEYS, xxhash64(*CLIENT_KEYS).alias("seed"), "units")
    )
    total = (
        F.sum(col("units").cast("decimal(19,0)")).cast("double") / _UNITS_PER_CONVERSION
    )
    is_original = col("replicate") == 0
    channels = (
        client_credit.hint("rebalance", *_CHANNEL_KEYS)
        .sortWithinPartitions(*_CHANNEL_KEYS)
        .mapInPandas(
            partial(_compute_replicate_sums, replicates=replicates),
            "channel string, projectid bigint, sums array<bigint>",
        )
        .select(*_CHANNEL_KEYS, posexplode("sums").alias("replicate", "units"))
        .groupBy(*_CHANNEL_KEYS, "replicate")
        .agg(total.alias("total"))
        .repartition(*_CHANNEL_KEYS)
        .groupBy(*_CHANNEL_KEYS)
        .agg(
            F.max(when(is_original, col("total"))).alias("credit"),
            sort_array(collect_list(when(~is_original, col("total")))).alias("sums"),
        )
    )
    tail_prob = (1 - coverage) / 2
    deviation_sum = _ordered_sum(lambda value: value - col("credit"))
    sum_squares = (
        _ordered_sum(lambda value: (value - col("credit")) ** 2)
        - deviation_sum**2 / replicates
    )
    return channels.select(
        "projectid",
        "channel",
        "credit",
        sqrt(greatest(sum_squares, lit(0.0)) / (replicates - 1)).alias("std_error"),
        _quantile(replicates, tail_prob).alias("credit_low"),
        _quantile(replicates, 1 - tail_prob).alias("credit_high"),
    )


def _ordered_sum(term: Callable[[Column], Column]) -> Column:
    """Sum ``term`` over ``sums`` in sorted order, which a grouped aggregation cannot guarantee."""
    return aggregate("sums", lit(0.0), lambda acc, value: acc + term(value))


def _quantile(replicates: int, probability: float) -> Column:
    index, weight = divmod(probability * (replicates - 1), 1)
    lower = get("sums", int(index))
    upper = get("sums", min(int(index) + 1, replicates - 1))
    return lower + weight * (upper - lower)


def _compute_replicate_sums(
    batches: Iterator[pd.DataFrame], replicates: int
) -> Iterator[pd.DataFrame]:
    """Sum units over consecutive same-channel rows: unweighted first, then for each replicate."""
    poisson_lookup = np.repeat(
        np.arange(len(_POISSON_COUNTS_PER_256)), _POISSON_COUNTS_PER_256
    )
    for batch in batches:
        channels, seeds, units = (
            batch[name].to_numpy() for name in (_CHANNEL_KEYS, "seed", "units")
        )
        is_run_start = np.r_[True, (channels[1:] != channels[:-1]).any(axis=1)]
        is_run_start[::_CHUNK_ROWS] = True
        replicate_sums = []
        for offset in range(0, len(batch), _CHUNK_ROWS):
            chunk = slice(offset, offset + _CHUNK_ROWS)
            weighted = poisson_lookup.take(
                _draw_uniform_bytes(seeds[chunk], replicates)
            )
            weighted *= units[chunk, None]
            replicate_sums.append(
                np.add.reduceat(weighted, np.flatnonzero(is_run_start[chunk]))
            )
        original_sums = np.add.reduceat(units, np.flatnonzero(is_run_start))
        sums = np.column_stack([original_sums, np.concatenate(replicate_sums)])
        yield batch.loc[is_run_start, _CHANNEL_KEYS].assign(sums=list(sums))


def _draw_uniform_bytes(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` bytes per seed with the SplitMix64 generator."""
    counters = np.arange(1, math.ceil(num_draws / _DRAWS_PER_HASH) + 1, dtype=np.uint64)
    state = seeds.astype(np.uint64)[:, None] + counters * 0x9E3779B97F4A7C15
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return (state ^ (state >> 31)).view(np.uint8)[:, :num_draws]
