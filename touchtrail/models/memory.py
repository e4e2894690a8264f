"""Markov order selection for journey models, evaluated on held-out touches.

The models use Witten-Bell smoothing: a context backs off to the next shorter one, weighted by its
number of distinct outcomes. Counts are aggregated from the highest order down, and probabilities
are computed from the lowest up, two orders at a time: partitioning by a context also co-locates the
rows of its longer forms, so one shuffle serves both. However frequent a context is, it has one row
per outcome and channel that can extend it. The rows per key in these windows and joins are thus
bounded by a project's (channel, outcome) pairs, regardless of the number of touches.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    when,
)

from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    TIME_ORDER,
    TOUCH_ORDER,
    cut_journeys,
)
from touchtrail.operators.skew import Lookup, repartition_by_keys, lookup_join
from touchtrail.operators.timelines import limit_to_stretch, recent_before
from touchtrail.settings import estimate_partition_count
from touchtrail.workspace import checkpointed, materialize_with_metrics

# Pads the context at the start of a journey. Channel IDs are never negative.
_START_TOKEN = -1
_OUTCOME_COLUMNS = ("channel", "is_conversion")


def backtest_markov_orders(
    touches: DataFrame, cutoff_ms: int, max_order: int = 4
) -> DataFrame:
    """Compute the log loss from ``cutoff_ms`` on, per project and order from 0 to ``max_order``.

    A touch's outcome is its channel and whether it converts. ``memory`` holds the order, and
    ``unseen`` counts the test touches whose context never occurred before the cutoff.
    """
    recent_channels = limit_to_stretch(recent_before(col("channel"), max_order))
    steps = cut_journeys(_encode_channels(touches), recent=recent_channels)
    step = col("step")
    is_training = col("hittimestamp") < cutoff_ms
    lag_columns = {
        f"earlier_{n}": when(step > n + 1, get("recent", n)).otherwise(_START_TOKEN)
        for n in range(max_order)
    }
    context_keys = [
        ["projectid", *lag_columns][: order + 1] for order in range(max_order + 1)
    ]
    ngram_counts = materialize_with_metrics(
        steps.withColumns(lag_columns)
        .groupBy(*context_keys[max_order], *_OUTCOME_COLUMNS)
        .agg(
            count_if(is_training).alias("taught"),
            count_if(~is_training).alias("tested"),
        )
    )
    num_partitions = estimate_partition_count(
        touches.sparkSession, ngram_counts.row_count
    )

    aggregated_orders = [*range(0, max_order, 2), max_order]
    counts = {max_order: ngram_counts.rows}
    sums = [F.sum(name).alias(name) for name in ("taught", "tested")]
    for higher_order, order in pairwise(reversed(aggregated_orders)):
        grouped = counts[higher_order].groupBy(*context_keys[order], *_OUTCOME_COLUMNS)
        counts[order] = checkpointed(grouped.agg(*sums))

    uniform_prior = (
        counts[0]
        .groupBy("projectid")
        .agg((0.5 / count_distinct("channel")).alias("chance"))
    )
    stats = _join_training_counts(counts[0], context_keys, [0], num_partitions)
    probs_by_order = [
        _smooth_probabilities(lookup_join(stats, uniform_prior, context_keys[0]), [0])
    ]
    for lower_order, order in pairwise(aggregated_orders):
        orders = range(lower_order + 1, order + 1)
        join_keys = [*context_keys[lower_order], *_OUTCOME_COLUMNS]
        stats = _join_training_counts(
            counts[order], context_keys, orders, num_partitions
        )
        if order == max_order:
            # No higher order joins on these probabilities, so drop the earliest context columns.
            stats = stats.drop(*context_keys[order][lower_order + 1 :])
        stats = repartition_by_keys(checkpointed(stats), num_partitions, *join_keys)
        probs = probs_by_order[lower_order].select(
            *join_keys, col(f"chance_{lower_order}").alias("chance")
        )
        backoff_probs = repartition_by_keys(probs, num_partitions, *join_keys)
        probs_by_order += [
            _smooth_probabilities(
                stats.join(backoff_probs.hint("merge"), join_keys), orders
            )
        ] * len(orders)
    return _compute_log_losses(probs_by_order)


def _encode_channels(touches: DataFrame) -> DataFrame:
    """Replace ``channel`` with a numeric ID, since each context stores several channels.

    IDs follow the sort order of the names, so touches in the same millisecond keep their order.
    """
    names = touches.select("channel").distinct().orderBy("channel")
    channel_ids = Lookup(names.withColumn("number", monotonically_increasing_id()))
    encoded = channel_ids.join_for_reuse(
        touches.select(*CLIENT_KEYS, *TOUCH_ORDER), ["channel"], "left"
    )
    return encoded.select(*CLIENT_KEYS, *TIME_ORDER, col("number").alias("channel"))


def _join_training_counts(
    counts: DataFrame,
    context_keys: Sequence[Sequence[str]],
    orders: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    """Return the test rows of ``counts`` with training statistics for each of ``orders``.

    ``orders`` must be ascending, with ``counts`` aggregated at the last one. For each order,
    ``taught_*`` counts the outcome in its context, ``seen_*`` counts the context, and ``variety_*``
    counts the context's distinct outcomes.
    """
    # Scale the partition count: each order needs a sort, and a task holds all its sorts at once.
    df = repartition_by_keys(
        counts, num_partitions * len(orders), *context_keys[orders[0]]
    )
    for order in reversed(orders):
        train_count = col("taught")
        is_first = lit(True)
        if order < orders[-1]:
            outcome_window = Window.partitionBy(
                *context_keys[order], *_OUTCOME_COLUMNS
            ).orderBy(*_OUTCOME_COLUMNS)
            full_window = outcome_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            train_count = F.sum("taught").over(full_window)
            is_first = row_number().over(outcome_window) == 1
        context_window = Window.partitionBy(*context_keys[order])
        totals = {
            f"seen_{order}": F.sum("taught"),
            f"variety_{order}": count_if("is_new"),
        }
        df = df.withColumns(
            {f"taught_{order}": train_count, "is_new": is_first & (train_count > 0)}
        )
        df = df.withColumns(
            {name: total.over(context_window) for name, total in totals.items()}
        )
    return df.filter("tested > 0").drop("taught", "is_new")


def _smooth_probabilities(stats: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Add smoothed probabilities for ``orders``, starting from the lower-order ``chance``."""
    prob = col("chance")
    for order in orders:
        train_count, context_count, num_outcomes = (
            col(f"{n}_{order}") for n in ("taught", "seen", "variety")
        )
        smoothed = when(
            context_count > 0,
            (train_count + num_outcomes * prob) / (context_count + num_outcomes),
        ).otherwise(prob)
        stats = stats.withColumn(f"chance_{order}", smoothed).drop(
            train_count, num_outcomes
        )
        prob = col(f"chance_{order}")
    return checkpointed(stats.drop("chance"))


def _compute_log_losses(probs_by_order: Sequence[DataFrame]) -> DataFrame:
    """Compute the log loss per project and order. ``probs_by_order`` starts at order 0."""
    scored = (
        probs.select(
            "projectid",
            lit(order).alias("memory"),
            "tested",
            col(f"seen_{order}").alias("seen"),
            col(f"chance_{order}").alias("chance"),
        )
        for order, probs in enumerate(probs_by_order)
    )
    weight = col("tested")
    return (
        reduce(DataFrame.union, scored)
        .groupBy("projectid", "memory")
        .agg(
            F.sum(weight).alias("test_touches"),
            F.sum(when(col("seen") == 0, weight).otherwise(0)).alias("unseen"),
            (F.sum(weight * -log("chance")) / F.sum(weight)).alias("log_loss"),
        )
    )
