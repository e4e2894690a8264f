"""Markov chain journey models: transition graph, removal effects and conversion probabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from touchtrail.models.absorbing import (
    BLOCK_CHANNELS,
    compute_removal_losses,
    compute_absorption_stats,
)
from touchtrail.operators.journeys import cut_journeys
from touchtrail.operators.skew import lookup_join
from touchtrail.operators.timelines import limit_to_stretch, first_after
from touchtrail.workspace import checkpointed


def count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions into each step's channel and from final steps to conversion or drop."""

    def transition_struct(source: str, kind: Column, target: Column) -> Column:
        return struct(
            col(source).alias("from_channel"),
            kind.alias("to_kind"),
            target.alias("to_channel"),
        )

    end_state = (
        when(col("is_conversion"), "conversion")
        .when(col("is_last"), "drop")
        .alias("end")
    )
    transitions = array(
        transition_struct("previous_channel", lit("channel"), col("channel")),
        transition_struct("channel", col("end"), lit(None).cast("string")),
    )
    return (
        steps.groupBy("projectid", "previous_channel", "channel", end_state)
        .count()
        .select("projectid", inline(transitions), "count")
        .filter(isnotnull("to_kind"))
        .groupBy("projectid", "from_channel", "to_kind", "to_channel")
        .agg(F.sum("count").alias("moves"))
    )


def compute_transition_probabilities(steps: DataFrame) -> DataFrame:
    """Return transition counts and probabilities. ``from_channel`` is null at a journey's start."""
    outgoing_total = F.sum("moves").over(
        Window.partitionBy("projectid", "from_channel")
    )
    return count_transitions(steps).withColumn(
        "probability", col("moves") / outgoing_total
    )


def compute_conversion_outlook(steps: DataFrame) -> DataFrame:
    """Return the conversion probability and expected remaining touches from each channel."""
    return compute_absorption_stats(_count_first_order_transitions(steps)).select(
        "projectid",
        "channel",
        col("visits").alias("touches"),
        _clip_probability(col("conversion_chance")).alias("conversion_chance"),
        "touches_to_come",
    )


def compute_first_order_credit(
    steps: DataFrame, block_channels: int = BLOCK_CHANNELS
) -> DataFrame:
    """Compute each channel's removal effect and attribute conversions in proportion to it."""
    return _compute_removal_credit(
        compute_removal_losses(_count_first_order_transitions(steps), block_channels)
    )


def compute_second_order_credit(
    touches: DataFrame,
    inverse_min_share: int = 100,
    block_channels: int = BLOCK_CHANNELS,
) -> DataFrame:
    """Compute removal effects and credit using (previous channel, channel) pairs as states.

    Channels with less than ``1 / inverse_min_share`` of a project's touches are pooled as null,
    since their pairs would be too sparse to learn from.
    """
    steps = cut_journeys(
        touches, next_channel=limit_to_stretch(first_after(col("channel")))
    )
    next_channel = when(~col("is_conversion"), col("next_channel")).alias(
        "next_channel"
    )
    trigram_counts = checkpointed(
        steps.groupBy("projectid", "previous_channel", "channel", next_channel).agg(
            count("*").alias("moves"), count_if("is_conversion").alias("conversions")
        )
    )
    next_state = when(isnotnull("next_channel"), _pair_state("channel", "next_channel"))
    transitions = (
        lookup_join(
            trigram_counts,
            _find_major_channels(trigram_counts, inverse_min_share),
            ["projectid"],
            "left",
        )
        .groupBy(
            "projectid",
            when(array_contains("majors", col("channel")), col("channel")).alias(
                "channel"
            ),
            _pair_state("previous_channel", "channel").alias("state"),
            next_state.alias("next_state"),
        )
        .agg(F.sum("moves").alias("moves"), F.sum("conversions").alias("conversions"))
    )
    return _compute_removal_credit(compute_removal_losses(transitions, block_channels))


def _count_first_order_transitions(steps: DataFrame) -> DataFrame:
    conversions = when(col("to_kind") == "conversion", col("moves")).otherwise(0)
    return (
        count_transitions(steps)
        .filter(isnotnull("from_channel"))
        .select(
            "projectid",
            col("from_channel").alias("channel"),
            col("from_channel").alias("state"),
            col("to_channel").alias("next_state"),
            "moves",
            conversions.alias("conversions"),
        )
    )


def _find_major_channels(transitions: DataFrame, inverse_min_share: int) -> DataFrame:
    """Collect each project's major channels, at most ``inverse_min_share``, into ``majors``."""
    touch_counts = transitions.groupBy("projectid", "channel").agg(
        F.sum("moves").alias("touches")
    )
    project_touches = F.sum("touches").over(Window.partitionBy("projectid"))
    return (
        touch_counts.withColumn(
            "is_major", col("touches") * inverse_min_share >= project_touches
        )
        .filter("is_major")
        .groupBy("projectid")
        .agg(collect_list("channel").alias("majors"))
    )


def _pair_state(previous_col: str, channel_col: str) -> Column:
    """Encode two channels by position in ``majors``, 0 if pooled. A first step has only one."""
    majors = coalesce("majors", array())
    positions = (
        array_position(majors, col(name)).cast("string")
        for name in (previous_col, channel_col)
    )
    return concat_ws(" ", *positions)


def _compute_removal_credit(removal_losses: DataFrame) -> DataFrame:
    project_window = Window.partitionBy("projectid")
    conversions = col("conversions")
    effect = col("removal_effect")
    return (
        removal_losses.withColumn("conversions", F.sum("closed").over(project_window))
        .filter(conversions > 0)
        .withColumn("removal_effect", _clip_probability(col("lost") / conversions))
        .withColumn("credit", conversions * effect / F.sum(effect).over(project_window))
        .select("projectid", "channel", "removal_effect", "credit")
    )


def _clip_probability(value: Column) -> Column:
    """Clip a probability to [0, 1] to correct floating-point rounding errors."""
    return least(greatest(value, lit(0.0)), lit(1.0))
