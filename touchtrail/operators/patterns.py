"""Frequent pattern mining on journeys: ordered subpaths and unordered channel sets.

Both are mined by prefix growth, for all projects at once with a per-project support threshold. A set
is treated as a subsequence of a journey's sorted distinct channels. Only frequent patterns are
extended, and only by channels observed after them, which avoids enumerating every combination.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from touchtrail.functions.paths import collect_in_step_order
from touchtrail.operators.journeys import JOURNEY_KEYS
from touchtrail.operators.skew import Lookup, repartition_by_keys
from touchtrail.settings import ROWS_PER_PART, estimate_partition_count
from touchtrail.workspace import checkpointed, materialize_with_metrics, tabled

MAX_SUBPATH_LENGTH = 4

_WEIGHT_COLUMNS = ("journeys", "conversions")


def mine_frequent_subpaths(
    steps: DataFrame, min_journeys: int = 5, support_divisor: int = 100
) -> DataFrame:
    """Mine frequent sequences of two to four channels, gaps allowed, from converted journeys.

    A pattern needs at least ``min_journeys`` journeys and ``1 / support_divisor`` support in its project.
    """
    pruned_steps = _prune_redundant_steps(steps.filter("converted"))
    sequences = _distinct_sequences(
        pruned_steps, collect_in_step_order("channel"), lit(True)
    )
    patterns = _grow_patterns(
        sequences, min_journeys, support_divisor, MAX_SUBPATH_LENGTH
    )
    return patterns.filter(size("channels") > 1).select(
        "projectid",
        *(
            get("channels", n).alias(f"channel_{n + 1}")
            for n in range(MAX_SUBPATH_LENGTH)
        ),
        "journeys",
        (col("journeys") / col("all_journeys")).alias("support"),
    )


def mine_frequent_channel_sets(
    steps: DataFrame, min_journeys: int = 10, support_divisor: int = 200
) -> DataFrame:
    """Mine frequent channel sets of any size and compute their conversion rate ``lift``."""
    channels = sort_array(collect_set("channel"))
    sequences = _distinct_sequences(steps, channels, F.max("is_conversion"))
    rate = col("conversions") / col("journeys")
    baseline_rate = col("all_conversions") / col("all_journeys")
    return _grow_patterns(sequences, min_journeys, support_divisor).select(
        "projectid",
        "channels",
        *_WEIGHT_COLUMNS,
        try_divide(rate, baseline_rate).alias("lift"),
    )


def _distinct_sequences(
    steps: DataFrame, channels: Column, converted: Column
) -> DataFrame:
    """Return each project's distinct channel sequences with their journey and conversion counts."""
    return checkpointed(
        steps.groupBy(*JOURNEY_KEYS)
        .agg(channels.alias("channels"), converted.alias("converted"))
        .groupBy("projectid", "channels")
        .agg(F.count("*").alias("journeys"), count_if("converted").alias("conversions"))
    )


def _prune_redundant_steps(steps: DataFrame) -> DataFrame:
    """Drop redundant steps while preserving each journey's patterns of up to four channels.

    If a, b, c, d occurs at all, it also occurs with the first a, the first b after it, the last d
    and the last c before it. Define ``landmarks`` as each channel's first and last step. It is enough
    to keep those and, between consecutive landmarks, the first and last step of each channel. The
    number of retained steps depends on the number of channels, not on the journey's length.

    Most journeys are short, so there are nearly as many groups as steps. Each aggregation therefore
    follows a repartition that bounds task size, and long journeys are pruned block by block.
    """
    materialized = materialize_with_metrics(
        steps.select(*JOURNEY_KEYS, "position", "channel")
    )
    num_partitions = estimate_partition_count(
        steps.sparkSession, materialized.row_count
    )
    position = col("position")

    def get_block_id(step_position: Column) -> Column:
        return zeroifnull(floor(step_position / ROWS_PER_PART.of(steps.sparkSession)))

    def repartition_by_block(df: DataFrame, block_id: Column) -> DataFrame:
        return repartition_by_keys(
            df.withColumn("block", block_id), num_partitions, *JOURNEY_KEYS, "block"
        )

    def get_boundary_positions(df: DataFrame, *keys: str) -> DataFrame:
        bounds = F.min(position).alias("first"), F.max(position).alias("last")
        return (
            repartition_by_keys(
                df.groupBy(*JOURNEY_KEYS, "block", *keys).agg(*bounds),
                num_partitions,
                *JOURNEY_KEYS,
            )
            .groupBy(*JOURNEY_KEYS, *keys)
            .agg(
                array_distinct(array(F.min("first"), F.max("last"))).alias("outermost")
            )
        )

    steps_by_block = repartition_by_block(materialized.rows, get_block_id(position))
    landmarks = (
        get_boundary_positions(steps_by_block, "channel")
        .groupBy(*JOURNEY_KEYS)
        .agg(flatten(collect_list("outermost")).alias("landmarks"))
    )
    block_ids = sequence(
        get_block_id(array_min("landmarks")), get_block_id(array_max("landmarks"))
    )
    landmarks_by_block = repartition_by_block(landmarks, explode(block_ids)).hint(
        "merge"
    )
    segmented_steps = (
        steps_by_block.join(landmarks_by_block, [*JOURNEY_KEYS, "block"])
        .withColumn(
            "passed", size(F.filter("landmarks", lambda landmark: landmark < position))
        )
        .withColumn("is_landmark", array_contains("landmarks", position))
    )
    retained_positions = get_boundary_positions(
        segmented_steps, "passed", "is_landmark", "channel"
    )
    return retained_positions.select(
        *JOURNEY_KEYS, explode("outermost").alias("position"), "channel"
    )


def _grow_patterns(
    sequences: DataFrame,
    min_journeys: int,
    support_divisor: int,
    max_length: int | None = None,
) -> DataFrame:
    """Return all frequent subsequences as ``channels``, with their weights and project totals.

    A pattern's suffixes are what follows its earliest occurrence in each sequence. Both encode each
    channel as a ``letter``: its 1-based index in the project's ``alphabet`` of frequent channels.
    """
    projects = Lookup(_build_alphabets(sequences, min_journeys, support_divisor))
    channel_indices = transform(
        "channels", lambda c: array_position("alphabet", c).cast("int")
    )
    sequences_with_alphabet = projects.join(sequences, ["projectid"])
    suffixes = sequences_with_alphabet.withColumn(
        "suffix", array_remove(channel_indices, 0)
    )
    next_suffix = F.slice(
        "suffix", array_position("suffix", col("letter")) + 1, size("suffix")
    )
    frequent_patterns = projects
    patterns_by_length = []
    for length in count(1):
        # For a shallow search, recomputing the suffixes is cheaper than shuffling them.
        extensions = (
            suffixes
            if max_length and length > 1
            else _merge_duplicate_suffixes(suffixes)
        ).select(
            col("pattern_id").alias("prefix_id"),
            explode(array_distinct("suffix")).alias("letter"),
            "suffix",
            *_WEIGHT_COLUMNS,
        )
        frequent_patterns = Lookup(
            _find_frequent_extensions(frequent_patterns, extensions)
        )
        patterns_by_length.append(
            frequent_patterns.table.select(
                "projectid", col("pattern").alias("word"), "sums.*"
            )
        )
        if length == max_length or not frequent_patterns.row_count:
            break
        suffixes = frequent_patterns.join(
            extensions, ["prefix_id", "letter"]
        ).withColumn("suffix", next_suffix)

    channels = transform("word", lambda index: element_at("alphabet", index))
    all_patterns = reduce(DataFrame.unionByName, patterns_by_length)
    return projects.join(all_patterns, ["projectid"]).withColumn("channels", channels)


def _build_alphabets(
    sequences: DataFrame, min_journeys: int, support_divisor: int
) -> DataFrame:
    """Build each project's totals, support threshold, frequent channels and initial empty pattern."""
    totals = sequences.groupBy("projectid").agg(
        *(F.sum(w).alias(f"all_{w}") for w in _WEIGHT_COLUMNS)
    )
    threshold = greatest(lit(min_journeys), ceil(col("all_journeys") / support_divisor))
    channels_by_frequency = sort_array(
        collect_list(struct("journeys", "channel")), asc=False
    )
    return (
        sequences.withColumn("channel", explode(array_distinct("channels")))
        .groupBy("projectid", "channel")
        .agg(F.sum("journeys").alias("journeys"))
        .join(totals.withColumn("threshold", threshold), "projectid")
        .filter(col("journeys") >= col("threshold"))
        .groupBy(*totals.columns, "threshold")
        .agg(channels_by_frequency["channel"].alias("alphabet"))
        .withColumn("pattern", array().cast("array<int>"))
        .withColumn("pattern_id", monotonically_increasing_id())
    )


def _merge_duplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Deduplicate each pattern's non-empty suffixes, summing their weights."""
    return tabled(
        suffixes.filter(size("suffix") > 0)
        .groupBy("pattern_id", "suffix")
        .agg(*(F.sum(weight).alias(weight) for weight in _WEIGHT_COLUMNS))
    )


def _find_frequent_extensions(patterns: Lookup, extensions: DataFrame) -> DataFrame:
    """Return the frequent one-channel extensions of ``patterns``, each with a unique ID."""
    sums = struct(*(F.sum(weight).alias(weight) for weight in _WEIGHT_COLUMNS))
    candidates = extensions.groupBy("prefix_id", "letter").agg(sums)
    return (
        patterns.join(
            candidates.toDF("pattern_id", "next_letter", "next_sums"), ["pattern_id"]
        )
        .filter(col("next_sums.journeys") >= col("threshold"))
        .select(
            "projectid",
            "threshold",
            col("pattern_id").alias("prefix_id"),
            col("next_letter").alias("letter"),
            col("next_sums").alias("sums"),
            array_append("pattern", col("next_letter")).alias("pattern"),
            monotonically_increasing_id().alias("pattern_id"),
        )
    )
