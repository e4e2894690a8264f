"""Predict the channel a client switches to next.

The model has two parts, both trained on switches before a cutoff: a table of transition
probabilities, smoothed towards the project's channel popularity, and a probability bonus for
returning to a channel visited a given number of touches earlier in the journey.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchtrail.operators.journeys import cut_journeys, journey_number
from touchtrail.operators.skew import Lookup, repartition_by_keys, lookup_join
from touchtrail.operators.timelines import limit_to_stretch, recent_before
from touchtrail.settings import estimate_partition_count
from touchtrail.workspace import checkpointed, materialize_with_metrics

NUM_SUGGESTIONS = 3

_SWITCH_COLUMNS = (
    "projectid",
    "clientid",
    "journey_no",
    "step",
    "from_channel",
    "channel",
)
# Lagged channel columns and their lag in touches. Lag 1 is the switch's source channel.
_HISTORY_LAGS = {f"back_{lag}": lag for lag in (2, 3, 4, 6)}
_SOURCE_KEYS = ["projectid", "from_channel"]
_TRANSITION_KEYS = [*_SOURCE_KEYS, "channel"]
_PRIOR_SWITCHES = 30


def predict_switches(touches: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return every channel switch from ``cutoff_ms`` on, with its ``predicted`` channels."""
    is_training = col("hittimestamp") < cutoff_ms
    materialized = materialize_with_metrics(
        _extract_switches(touches), asked=count_if(~is_training)
    )
    switches = materialized.rows
    train_switches = switches.filter(is_training)
    test_switches = switches.filter(~is_training)
    transition_counts = checkpointed(
        train_switches.groupBy("projectid", "from_channel", "channel").count()
    )
    popularity = _compute_channel_shares(
        transition_counts.groupBy("projectid", "channel").agg(
            F.sum("count").alias("count")
        )
    )
    popular_channels = Lookup(
        _collect_top_channels(popularity, ["projectid"], "favourites")
    )
    transition_probs = Lookup(
        _build_transition_table(
            transition_counts,
            popularity,
            _build_candidate_transitions(switches, popular_channels),
        )
    )
    top_targets = Lookup(
        _collect_top_channels(transition_probs.table, _SOURCE_KEYS, "leading")
    )

    enriched = _with_return_probabilities(
        test_switches,
        transition_probs,
        estimate_partition_count(
            test_switches.sparkSession, materialized.totals["asked"]
        ),
    )
    predicted = _rank_suggestions(
        _estimate_return_bonuses(train_switches, transition_probs.table)
    ).alias("predicted")
    return top_targets.join(enriched, _SOURCE_KEYS, "left").select(
        *_SWITCH_COLUMNS, predicted
    )


def compute_hit_rates(
    predictions: DataFrame, touches: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Compute hit rates for the model and a popularity baseline that skips the source channel."""
    train_groups = touches.filter(col("hittimestamp") < cutoff_ms).groupBy(
        "projectid", "channel"
    )
    top_channels = _collect_top_channels(
        _compute_channel_shares(train_groups.count()), ["projectid"], "busiest"
    )
    baseline = F.slice(
        array_remove(map_keys("busiest"), col("from_channel")), 1, NUM_SUGGESTIONS
    )

    def hit_rate(suggestions: Column) -> Column:
        return try_divide(
            count_if(array_contains(suggestions, col("channel"))), count("*")
        )

    return lookup_join(predictions, top_channels, ["projectid"], "left").agg(
        count("*").alias("switches"),
        hit_rate(col("predicted")).alias("model_hit_rate"),
        hit_rate(baseline).alias("baseline_hit_rate"),
    )


def _extract_switches(touches: DataFrame) -> DataFrame:
    """Return the steps that change channel, with lagged channels from the same journey."""
    recent_channels = limit_to_stretch(
        recent_before(col("channel"), max(_HISTORY_LAGS.values()))
    )
    lag_columns = (
        when(col("step") > lag, get("recent", lag - 1)).alias(name)
        for name, lag in _HISTORY_LAGS.items()
    )
    return (
        cut_journeys(touches, journey_no=journey_number(), recent=recent_channels)
        .withColumnRenamed("previous_channel", "from_channel")
        .filter(col("from_channel") != col("channel"))
        .select(*_SWITCH_COLUMNS, "hittimestamp", *lag_columns)
        .withColumn("switch_id", monotonically_increasing_id())
    )


def _explode_return_candidates(
    switches: DataFrame, passthrough_col: Column | str
) -> DataFrame:
    """Return a row per switch and candidate return ``channel``, with its lag index as ``place``."""
    lagged_channels = posexplode(array(*_HISTORY_LAGS)).alias("place", "channel")
    return switches.select(*_SOURCE_KEYS, passthrough_col, lagged_channels).filter(
        "channel != from_channel"
    )


def _with_return_probabilities(
    switches: DataFrame, transition_probs: Lookup, num_partitions: int
) -> DataFrame:
    """Add each lagged channel's transition probability, looked up in one join of narrow rows."""
    scored = transition_probs.join(
        _explode_return_candidates(switches, "switch_id"), _TRANSITION_KEYS
    )
    pivot_columns = (
        F.max(when(col("place") == index, col("chance"))).alias(f"chance_{name}")
        for index, name in enumerate(_HISTORY_LAGS)
    )
    return_probs = (
        repartition_by_keys(scored, num_partitions, "switch_id")
        .groupBy("switch_id")
        .agg(*pivot_columns)
    )
    return repartition_by_keys(switches, num_partitions, "switch_id").join(
        return_probs.hint("merge"), "switch_id", "left"
    )


def _compute_channel_shares(counts: DataFrame) -> DataFrame:
    share = col("count") / F.sum("count").over(Window.partitionBy("projectid"))
    return counts.select("projectid", "channel", share.alias("chance"))


def _collect_top_channels(
    probs: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Collect a ranked map of top channels per key, with one extra in case one is the source."""
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("chance"), "channel")
    )
    ranked = sort_array(collect_list(struct("rank", "channel", "chance")))
    return (
        probs.withColumn("rank", rank)
        .filter(col("rank") <= NUM_SUGGESTIONS + 1)
        .groupBy(*keys)
        .agg(map_from_arrays(ranked["channel"], ranked["chance"]).alias(output_col))
    )


def _build_candidate_transitions(
    switches: DataFrame, popular_channels: Lookup
) -> DataFrame:
    """Return candidate transitions to popular and lagged channels, even if never observed."""
    sources = popular_channels.join(
        switches.select(*_SOURCE_KEYS).distinct(), ["projectid"]
    )
    popular_candidates = sources.select(
        *_SOURCE_KEYS, explode(map_keys("favourites")).alias("channel")
    )
    return_candidates = switches.select(*_SOURCE_KEYS, explode(array(*_HISTORY_LAGS)))
    return popular_candidates.union(return_candidates).filter(
        col("channel") != col("from_channel")
    )


def _build_transition_table(
    transition_counts: DataFrame, popularity: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute transition probabilities, smoothed with channel popularity as the prior."""
    outgoing_total = F.sum("count").over(Window.partitionBy(*_SOURCE_KEYS))
    smoothed = (col("count") + _PRIOR_SWITCHES * col("chance")) / (
        outgoing_total + _PRIOR_SWITCHES
    )
    return (
        transition_counts.union(candidates.withColumn("count", lit(0)))
        .groupBy(*_SOURCE_KEYS, "channel")
        .agg(F.sum("count").alias("count"))
        .join(popularity, ["projectid", "channel"])
        .select(*_SOURCE_KEYS, "channel", smoothed.alias("chance"))
    )


def _estimate_return_bonuses(
    train_switches: DataFrame, transition_probs: DataFrame
) -> dict[str, float]:
    """Estimate, per lag, how much the observed return rate exceeds the transition probability.

    Switches are pre-aggregated per transition, so only the counts are joined to the table.
    """
    return_count = count_if(col("chosen") == col("channel")).alias("returns")
    excess = col("returns") - col("occasions") * zeroifnull("chance")
    excess_rates = dict(
        _explode_return_candidates(train_switches, col("channel").alias("chosen"))
        .groupBy(*_TRANSITION_KEYS, "place")
        .agg(count("*").alias("occasions"), return_count)
        .join(transition_probs, _TRANSITION_KEYS, "left")
        .groupBy("place")
        .agg(F.sum(excess) / F.sum("occasions"))
        .collect()
    )
    return {
        name: round(max(excess_rates.get(index, 0.0), 0.0), 4)
        for index, name in enumerate(_HISTORY_LAGS)
    }


def _rank_suggestions(bonuses: dict[str, float]) -> Column:
    """Return the top channels, ranked by transition probability plus return bonuses.

    Bonuses only boost lagged channels, so only those and the table's top channels need scoring.
    """

    def score_candidate(channel: Column, prob: Column) -> Column:
        boosts = (
            channel.eqNullSafe(col(name)).cast("int") * bonus
            for name, bonus in bonuses.items()
        )
        return struct(
            (-sum(boosts, zeroifnull(prob))).alias("rank"), channel.alias("channel")
        )

    top_entries = (
        get(map_entries("leading"), index) for index in range(NUM_SUGGESTIONS)
    )
    candidates = array(
        *(score_candidate(entry["key"], entry["value"]) for entry in top_entries),
        *(score_candidate(col(name), col(f"chance_{name}")) for name in bonuses),
    )
    ranked = sort_array(candidates)["channel"]
    return F.slice(
        array_except(ranked, array("from_channel", lit(None))), 1, NUM_SUGGESTIONS
    )
