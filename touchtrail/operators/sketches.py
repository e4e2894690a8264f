"""Approximate metrics from mergeable sketches, whose size does not grow with the client count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    broadcast,
    col,
    count,
    crc32,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    xxhash64,
    zeroifnull,
)

from touchtrail.functions.paths import path_text, split_steps
from touchtrail.functions.times import utc_day
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    JOURNEY_KEYS,
    TOUCH_ORDER,
    cut_journeys,
)
from touchtrail.operators.skew import Lookup
from touchtrail.workspace import checkpointed, materialize_with_metrics

# 2^13 registers or retained hashes give a standard error of about 1.1%.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimate_rolling_reach(hits: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct clients per channel, daily and over the last ``days``, using HLL."""
    daily = hits.groupBy("projectid", "channel", utc_day().alias("day")).agg(
        count("*").alias("hits"),
        hll_sketch_agg(_client_hash(), _SKETCH_BITS).alias("clients"),
    )
    window = Window.partitionBy("projectid", "channel").orderBy(unix_date("day"))
    rolling_sketch = hll_union_agg("clients").over(window.rangeBetween(1 - days, 0))
    return daily.withColumns(
        {
            "day_reach": hll_sketch_estimate("clients"),
            f"reach_{days}d": hll_sketch_estimate(rolling_sketch),
        }
    ).drop("clients")


def estimate_audience_overlap(
    hits: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Estimate audience union and intersection per pair of major channels, using theta sketches.

    A major channel has at least ``1 / share_denominator`` of its project's hits, so a project has
    at most ``share_denominator`` of them. The self-join pairs sketches, never individual clients.
    """
    audiences = hits.groupBy("projectid", "channel").agg(
        count("*").alias("hits"),
        theta_sketch_agg(_client_hash(), _SKETCH_BITS).alias("clients"),
    )
    project_hits = F.sum("hits").over(Window.partitionBy("projectid"))
    major_channels = checkpointed(
        audiences.withColumn(
            "is_major", col("hits") * share_denominator >= project_hits
        )
        .filter("is_major")
        .select("projectid", "channel", "clients")
    )
    left = major_channels.toDF("projectid", "channel_a", "clients_a")
    right = major_channels.toDF("projectid", "channel_b", "clients_b")
    union_size = theta_sketch_estimate(
        theta_union("clients_a", "clients_b", _SKETCH_BITS)
    )
    overlap = theta_sketch_estimate(theta_intersection("clients_a", "clients_b"))
    return (
        left.join(right, "projectid")
        .filter(col("channel_a") < col("channel_b"))
        .withColumns(
            {"either_clients": union_size, "both_clients": least(overlap, union_size)}
        )
        .drop("clients_a", "clients_b")
    )


def estimate_lag_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate quantiles of the touch-to-conversion lag per channel."""
    lag_ms = col("conversion_ms") - col("hittimestamp")
    quantiles = percentile_approx(
        lag_ms, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        steps.filter(col("converted") & ~col("is_conversion"))
        .groupBy("projectid", "channel")
        .agg(
            count("*").alias("touches"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
        )
    )


def find_heavy_hitter_paths(
    touches: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Return the paths that account for more than ``1 / share_denominator`` of all journeys.

    Journeys are counted by hash to avoid collecting their touches. Path strings are then built
    only for candidate heavy hitters, each from the touches of one representative client.
    """
    hashed = (
        cut_journeys(touches)
        .groupBy(*JOURNEY_KEYS)
        .agg(_sequence_hash(), _path_tokens_hash())
    )
    sample_client = F.min(xxhash64(*CLIENT_KEYS)).alias("witness")
    sequences = materialize_with_metrics(
        hashed.groupBy("pieces", "sequence").agg(
            count("*").alias("journeys"), sample_client
        ),
        journeys=zeroifnull(F.sum("journeys")),
    )
    total = sequences.totals["journeys"]
    journey_count = F.sum("journeys").alias("journeys")
    is_heavy_hitter = col("journeys") * share_denominator > total
    frequent_hashes = (
        sequences.rows.groupBy("pieces").agg(journey_count).filter(is_heavy_hitter)
    )
    candidates = Lookup(
        sequences.rows.join(broadcast(frequent_hashes), "pieces", "semi")
    )

    keyed = touches.withColumn("witness", xxhash64(*CLIENT_KEYS))
    sample_touches = candidates.join(keyed, ["witness"], "semi").select(
        *CLIENT_KEYS, *TOUCH_ORDER
    )
    paths = (
        cut_journeys(checkpointed(sample_touches))
        .groupBy(*JOURNEY_KEYS)
        .agg(_sequence_hash(), path_text().alias("user_path"))
    )
    return (
        candidates.join(paths.select("sequence", "user_path").distinct(), ["sequence"])
        .groupBy("user_path")
        .agg(journey_count)
        .filter(is_heavy_hitter)
        .withColumn("total_journeys", lit(total).cast("bigint"))
    )


def _sequence_hash() -> Column:
    """Aggregate a journey's channels into an order-sensitive hash."""
    return bit_xor(xxhash64("step", "channel")).alias("sequence")


def _path_tokens_hash() -> Column:
    """Aggregate a hash shared by equal path strings, even if a channel contains the separator."""
    checksum = aggregate(
        split_steps("channel"), expr("0L"), lambda acc, x: acc + crc32(x)
    )
    return F.sum(checksum.cast("decimal(20)")).alias("pieces")


def _client_hash() -> Column:
    """Hash the client id, because sketches skip empty strings but an empty id is a valid client."""
    return xxhash64("clientid")
