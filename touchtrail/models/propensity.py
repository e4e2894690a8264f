"""Conversion propensity of last month's active clients, from a model trained one month earlier."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from touchtrail.functions.channels import is_site_hit
from touchtrail.functions.goals import has_no_goal
from touchtrail.functions.times import DAY_MS, midnight_ms, month_start
from touchtrail.operators.journeys import CLIENT_KEYS
from touchtrail.study import Study

_DEFAULT_RECENCY_DAYS = 120
_SCORE_DECIMALS = 5


def build_client_snapshots(hits: DataFrame, study: Study) -> DataFrame:
    """Build point-in-time client features at two cutoffs, with ``converted`` as the label.

    The training snapshot (``is_training``) is taken a month before the reporting window, and its
    label period ends where the window starts; the scoring snapshot is taken at that start. Each
    holds the clients with ``recent_touches`` in the preceding month, and its ``features`` use only
    hits before the cutoff.
    """
    train_activity_start_ms, train_cutoff_ms = (
        midnight_ms(month_start(study.start, -n)) for n in (2, 1)
    )
    snapshots = array(
        _snapshot_struct(
            True, train_activity_start_ms, train_cutoff_ms, study.start_ms
        ),
        _snapshot_struct(False, train_cutoff_ms, study.start_ms, study.finish_ms),
    )
    timestamp = col("hittimestamp")
    is_conversion = col("is_conversion")
    is_before_cutoff = timestamp < col("cutoff_ms")
    is_recent_touch = (
        is_before_cutoff
        & (timestamp >= col("recent_ms"))
        & (is_conversion | has_no_goal())
    )
    return (
        hits.select("*", inline(snapshots))
        .filter(timestamp < col("outcome_ms"))
        .withColumn(
            "days_ago", when(is_before_cutoff, (col("cutoff_ms") - timestamp) / DAY_MS)
        )
        .groupBy(*CLIENT_KEYS, "is_training")
        .agg(
            count_if(is_recent_touch).alias("recent_touches"),
            bool_or(is_conversion & ~is_before_cutoff).alias("converted"),
            array(*_feature_columns()).alias("features"),
        )
        .filter(col("recent_touches") > 0)
    )


def train(snapshots: DataFrame) -> LogisticRegressionModel:
    """Fit on the training snapshot. One all-zero example per class keeps the fit well defined."""
    examples = snapshots.filter("is_training").select(
        "features", col("converted").cast("double")
    )
    zero_features = array_repeat(lit(0.0), len(_feature_columns()))
    dummy_examples = snapshots.sparkSession.range(2, numPartitions=1).select(
        zero_features, col("id")
    )
    vectors = examples.union(dummy_examples).withColumn(
        "features", array_to_vector("features")
    )
    return LogisticRegression(labelCol="converted", regParam=0.01, tol=1e-5).fit(
        vectors
    )


def score(model: LogisticRegressionModel, snapshots: DataFrame) -> DataFrame:
    """Predict conversion probability in the reporting window for clients active just before it."""
    clients = snapshots.filter(~col("is_training"))
    scored = model.transform(
        clients.withColumn("features", array_to_vector("features"))
    )
    conversion_prob = vector_to_array("probability")[1].alias("score")
    return scored.select(
        "projectid", "clientid", "recent_touches", "converted", conversion_prob
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model score and of the ``recent_touches`` baseline."""
    values = scored.select(
        "converted", F.round("score", _SCORE_DECIMALS).alias("score"), "recent_touches"
    ).unpivot("converted", ["score", "recent_touches"], "ranking", "value")
    histogram = values.groupBy("ranking", "value").agg(
        count_if("converted").alias("converters"),
        count_if(~col("converted")).alias("others"),
    )
    cumulative_negatives = F.sum("others").over(
        Window.partitionBy("ranking").orderBy("value")
    )
    num_pairs = F.sum("converters").cast("double") * F.sum("others")
    return (
        histogram.withColumn(
            "wins", col("converters") * (cumulative_negatives - col("others") / 2)
        )
        .groupBy("ranking")
        .agg(
            F.sum("converters").alias("converters"),
            F.sum("others").alias("others"),
            try_divide(F.sum("wins"), num_pairs).alias("auc"),
        )
    )


def _snapshot_struct(
    is_training: bool, activity_start_ms: int, cutoff_ms: int, label_end_ms: int
) -> Column:
    return struct(
        lit(is_training).alias("is_training"),
        lit(activity_start_ms).alias("recent_ms"),
        lit(cutoff_ms).alias("cutoff_ms"),
        lit(label_end_ms).alias("outcome_ms"),
    )


def _feature_columns() -> list[Column]:
    """Build frequency and recency features per hit type.

    ``days_ago`` is null from the cutoff on, so later hits do not leak into the features.
    """
    days_ago = col("days_ago")
    is_conversion = col("is_conversion")
    hit_filters = (
        lit(True),
        is_site_hit(),
        is_conversion,
        ~is_conversion & ~has_no_goal(),
    )
    features = [F.min(days_ago), log1p(F.max(days_ago))]
    for hit_filter in hit_filters:
        days = when(hit_filter, days_ago)
        features += [
            log1p(count(days)),
            log1p(count_if(days <= 7)),
            log1p(coalesce(F.min(days), lit(_DEFAULT_RECENCY_DAYS))),
        ]
    return features
