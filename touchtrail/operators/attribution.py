"""Rule-based attribution models that allocate each conversion across its journey's channels.

Every model operates on steps and pre-aggregates before the shuffle. At most, a journey's distinct
channels are collected; its individual touches never are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    size,
    struct,
    try_divide,
    when,
)

from touchtrail.functions.channels import DIRECT_CHANNEL
from touchtrail.functions.goals import NO_GOAL, has_no_goal
from touchtrail.functions.times import WEEK_MS, utc_day
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    JOURNEY_KEYS,
    JOURNEY_ID_COLUMNS,
    TOUCH_ORDER,
    cut_journeys,
    journey_length,
    leads_to_conversion,
)
from touchtrail.operators.skew import lookup_join
from touchtrail.operators.timelines import limit_to_stretch, first_after
from touchtrail.scope import MISSING_PRODUCT_VALUES
from touchtrail.workspace import checkpointed

END_WEIGHT = 0.4
HALF_LIFE_MS = WEEK_MS


def count_channel_roles(steps: DataFrame) -> DataFrame:
    """Count first-touch, last-touch and assisted conversions per channel."""
    roles = (
        steps.filter("converted")
        .groupBy(*JOURNEY_KEYS, "channel")
        .agg(
            bool_or("is_first").alias("first_touch"),
            bool_or("is_conversion").alias("last_touch"),
            bool_or(~col("is_conversion")).alias("assisted"),
        )
    )
    counts = roles.groupBy("projectid", "channel").agg(
        *(
            count_if(role).alias(role)
            for role in ("first_touch", "last_touch", "assisted")
        )
    )
    return counts.withColumn("assist_ratio", try_divide("assisted", "last_touch"))


def get_last_non_direct_touches(steps: DataFrame) -> DataFrame:
    """Return each numbered journey's last non-direct touch, falling back to its conversion."""
    is_direct = col("channel") == DIRECT_CHANNEL
    candidate = struct(
        is_direct,
        col("steps_left").alias("skipped"),
        col("hittimestamp").alias("touch_ms"),
        "channel",
    )
    return (
        steps.filter(col("converted") & (col("is_conversion") | ~is_direct))
        .groupBy(*JOURNEY_KEYS, "journey_no", "conversion_ms")
        .agg(F.min(candidate).alias("credited"))
        .select(
            "projectid",
            "clientid",
            "journey_no",
            "conversion_ms",
            "credited.channel",
            "credited.touch_ms",
            "credited.skipped",
        )
    )


def compute_linear_credit(
    steps: DataFrame, keys: Sequence[str] = CLIENT_KEYS
) -> DataFrame:
    """Split credit equally across a journey's touches and aggregate it by conversion date."""
    return (
        steps.filter("converted")
        .groupBy(*keys, *JOURNEY_ID_COLUMNS, "conversion_ms", "channel")
        .agg(F.sum(1 / journey_length()).alias("credit"))
        .groupBy("projectid", utc_day("conversion_ms").alias("day"), "channel")
        .agg(F.sum("credit").alias("credit"), count("*").alias("journeys"))
    )


def compute_position_credit(
    steps: DataFrame, end_weight: float = END_WEIGHT
) -> DataFrame:
    """Give the first and last touch ``end_weight`` each; split the rest among middle touches."""
    credit = F.sum(_position_share(end_weight)).alias("credit")
    return steps.filter("converted").groupBy("projectid", "channel").agg(credit)


def compute_time_decay_credit(
    steps: DataFrame, half_life_ms: int = HALF_LIFE_MS
) -> DataFrame:
    """Compute time-decay credit, halving a touch's weight per ``half_life_ms`` before conversion."""
    return (
        steps.filter("converted")
        .groupBy(*JOURNEY_KEYS, "channel")
        .agg(F.sum(_decayed_weight(half_life_ms)).alias("weight"))
        .withColumn("credit", _share_of_journey(col("weight")))
        .groupBy("projectid", "channel")
        .agg(F.sum("credit").alias("credit"))
    )


def compute_shapley_credit(steps: DataFrame) -> DataFrame:
    """Compute exact Shapley values, valuing a channel coalition by the conversions it achieves alone.

    The game decomposes into one unanimity game per journey, whose Shapley value is an equal split
    among the journey's distinct channels. This avoids enumerating coalitions.
    """
    journeys = steps.filter("converted").groupBy(*JOURNEY_KEYS)
    credits = (
        journeys.agg(collect_set("channel").alias("channels"))
        .withColumn("credit", 1 / size("channels"))
        .select("projectid", explode("channels").alias("channel"), "credit")
        .groupBy("projectid", "channel")
        .agg(F.sum("credit").alias("credit"))
    )
    conversions = F.round(F.sum("credit").over(Window.partitionBy("projectid")))
    return credits.withColumn("share", col("credit") / conversions)


def compute_credit_by_rule(steps: DataFrame) -> DataFrame:
    """Compute each channel's credit under six attribution rules, plus the max-min ``spread``."""
    rules = (
        "first_touch",
        "last_touch",
        "linear",
        "position_based",
        "time_decay",
        "shapley",
    )
    return (
        steps.filter("converted")
        .groupBy(*JOURNEY_KEYS, "channel")
        .agg(
            count_if(col("step") == 1).alias("first_touch"),
            count_if("is_conversion").alias("last_touch"),
            F.sum(1 / journey_length()).alias("linear"),
            F.sum(_position_share(END_WEIGHT)).alias("position_based"),
            F.sum(_decayed_weight(HALF_LIFE_MS)).alias("weight"),
        )
        .withColumn("time_decay", _share_of_journey(col("weight")))
        .withColumn("shapley", _share_of_journey(lit(1)))
        .groupBy("projectid", "channel")
        .agg(*(F.sum(rule).alias(rule) for rule in rules))
        .withColumn("spread", greatest(*rules) - least(*rules))
    )


def compute_goal_value_credit(hits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute linear credit, in conversions and cents, for each goal with a positive value.

    ``hits`` contains valid hits for any goal. Journeys are built separately per goal, and non-goal
    touches count towards all of them. A touch is replicated only for the goals that its client
    subsequently reaches.
    """
    valued_goals = catalogue.filter((col("value_cents") > 0) & (col("goal") != NO_GOAL))
    client_goals = (
        lookup_join(hits, valued_goals, ["projectid", "goal"], "semi")
        .groupBy(*CLIENT_KEYS, col("goal").alias("target"))
        .agg(F.max("hittimestamp").alias("last_conversion_ms"))
    )
    keys = (*CLIENT_KEYS, "target")
    touches = (
        lookup_join(hits, client_goals, CLIENT_KEYS)
        .filter(
            leads_to_conversion() & (has_no_goal() | (col("goal") == col("target")))
        )
        .withColumn("is_conversion", ~has_no_goal())
        .select(*keys, *TOUCH_ORDER)
    )
    credits = (
        cut_journeys(checkpointed(touches), keys)
        .groupBy("projectid", col("target").alias("goal"), "channel")
        .agg(F.sum(1 / journey_length()).alias("credit"))
    )
    return credits.join(valued_goals, ["projectid", "goal"]).select(
        "projectid",
        "goal",
        "channel",
        "goal_name",
        "credit",
        (col("credit") * col("value_cents")).alias("credited_cents"),
    )


def compute_halo_credit(touches: DataFrame) -> DataFrame:
    """Compute linear credit by sold product and touched product; missing products are null."""
    is_conversion = col("is_conversion")
    product = col("product")
    product_name = when(
        ~col("ga_location").isin(*MISSING_PRODUCT_VALUES), col("ga_location")
    ).otherwise("")
    steps = cut_journeys(
        touches.withColumn("product", product_name),
        order=(*TOUCH_ORDER, "product"),
        sold_next=limit_to_stretch(first_after(when(is_conversion, product))),
    )
    sold_product = when(is_conversion, product).otherwise(col("sold_next"))
    credits = (
        steps.filter("converted")
        .groupBy(
            "projectid",
            nullif(sold_product, lit("")).alias("sold_product"),
            nullif(product, lit("")).alias("touched_product"),
        )
        .agg(F.sum(1 / journey_length()).alias("credit"))
    )
    sales = F.sum("credit").over(Window.partitionBy("projectid", "sold_product"))
    return credits.withColumn("share", col("credit") / sales)


def _position_share(end_weight: float) -> Column:
    length = journey_length()
    return (
        when(length <= 2, 1 / length)
        .when((col("step") == 1) | col("is_conversion"), end_weight)
        .otherwise((1 - 2 * end_weight) / (length - 2))
    )


def _decayed_weight(half_life_ms: int) -> Column:
    return F.pow(0.5, (col("conversion_ms") - col("hittimestamp")) / half_life_ms)


def _share_of_journey(weight: Column) -> Column:
    """Normalize ``weight`` within each journey. Expects one row per journey and channel."""
    return weight / F.sum(weight).over(Window.partitionBy(*JOURNEY_KEYS))
