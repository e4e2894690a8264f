"""Machine learning jobs on journeys. Predictive models are evaluated on the reporting window."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from touchtrail.functions.times import month_name, month_start
from touchtrail.models import next_channel, propensity, segments
from touchtrail.models.embeddings import embed_channels
from touchtrail.models.hazard import compute_hazard_credit
from touchtrail.models.incrementality import estimate_placement_lift
from touchtrail.models.logistic import fit_channel_effects
from touchtrail.models.memory import backtest_markov_orders
from touchtrail.plans.inputs import read_steps, read_touches, read_usable_hits
from touchtrail.sources.csv_files import write_report
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import checkpointed, make_unique_path


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score the previous month's active clients by propensity to convert in the reporting window.

    Saves the model to ``model``, reloads it for scoring and writes AUC metrics to ``quality``.
    """
    output = output or make_unique_path(spark, "propensity")
    hits = read_usable_hits(spark, data_dir, study)
    snapshots = checkpointed(propensity.build_client_snapshots(hits, study))
    propensity.train(snapshots).write().overwrite().save(f"{output}/model")
    scored = propensity.score(
        LogisticRegressionModel.load(f"{output}/model"), snapshots
    )
    write_report(propensity.evaluate_auc(scored), f"{output}/quality", ["ranking"])
    previous_month = month_name(month_start(study.start, -1))
    return scored.withColumnRenamed("recent_touches", f"{previous_month}_touches")


def next_channel_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Predict the top 3 channels for each switch in the window; write hit rates to ``quality``."""
    output = output or make_unique_path(spark, "next-channel")
    touches = read_touches(spark, data_dir, study)
    predictions = checkpointed(next_channel.predict_switches(touches, study.start_ms))
    hit_rates = next_channel.compute_hit_rates(predictions, touches, study.start_ms)
    write_report(hit_rates, f"{output}/quality", ["switches"])
    return predictions


def journey_memory_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest Markov journey models of orders 0 through 4."""
    return backtest_markov_orders(read_touches(spark, data_dir, study), study.start_ms)


def client_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Cluster all clients into eight segments by channel mix; write segment sizes and profiles."""
    output = output or make_unique_path(spark, "segments")
    touches = read_touches(spark, data_dir, study)
    channels = segments.get_top_channels(touches)
    client_profiles = checkpointed(segments.build_client_profiles(touches, channels))
    segmented = segments.assign_segments(client_profiles, width=len(channels) + 1)
    segment_profiles = segments.describe_segments(segmented, channels)
    write_report(
        segment_profiles, f"{output}/profiles", ["segment", desc("mean_fraction")]
    )
    return segmented.select("projectid", "clientid", "touches", "segment")


def logistic_channel_effects(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a per-project logistic regression of journey conversion on channel presence."""
    return fit_channel_effects(read_steps(spark, data_dir, study))


def channel_embeddings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train channel embeddings and map long-tail channels to similar major channels."""
    return embed_channels(read_steps(spark, data_dir, study))


def decay_hazard_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute conversions with a hazard model that fits each channel's strength and half-life."""
    return compute_hazard_credit(read_steps(spark, data_dir, study), study.finish_ms)


def ad_incrementality(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate incremental conversions per ad placement against comparable unexposed clients."""
    return estimate_placement_lift(
        read_usable_hits(spark, data_dir, study), study.finish_ms
    )
