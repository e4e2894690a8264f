"""Streaming jobs that do not depend on hit order: delivery ingestion and hourly aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, isnull, unix_micros

from touchtrail.functions.channels import channel_or_null
from touchtrail.functions.goals import has_no_goal
from touchtrail.functions.times import DAY_MS, HOUR_MS, time_bucket
from touchtrail.operators.deliveries import (
    malformed_reason,
    get_quarantined_lines,
    cast_lines,
)
from touchtrail.operators.touches import get_usable_hits
from touchtrail.sources.tables import CURRENT, DELIVERIES, SCHEMAS, stream_table
from touchtrail.sources.versioned import AppendLog, VersionedTable
from touchtrail.streaming.base import StreamJob
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import (
    checkpointed,
    make_unique_path,
    materialize_with_metrics,
)


class DeliveryIngest(StreamJob):
    """Appends each delivered line exactly once to ``hits`` (cast and labelled) or ``quarantine``.

    Lines are deduplicated against these two tables. Streaming deduplication would keep a second
    copy of every id in state indefinitely and shuffle all duplicates of a line to one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self.hits = AppendLog(
            spark,
            f"{folder}/hits",
            "line_id bigint, projectid bigint, clientid string, hittimestamp bigint, goal bigint, "
            "channel string, is_late boolean",
        )
        self.quarantine = AppendLog(
            spark, f"{folder}/quarantine", f"{SCHEMAS[DELIVERIES]}, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = self._new_lines(batch_df, batch_id)
        is_late = col("hittimestamp") < ceil(unix_micros("received_at") / 1000) - DAY_MS
        labelled_df = lines_df.withColumns(
            {"channel": channel_or_null(), "is_late": is_late}
        )
        self.hits.append(labelled_df.filter(isnull("malformed")), batch_id)
        self.quarantine.append(
            get_quarantined_lines(lines_df, malformed_reason()), batch_id
        )

    def result(self) -> DataFrame:
        return self.hits.read()

    def _new_lines(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate and cast the batch, dropping lines ingested by earlier batches.

        The batch's ``line_id`` range prunes the scan of the existing tables.
        """
        line_id = col("line_id")
        lines = materialize_with_metrics(
            cast_lines(batch_df.distinct()), low=F.min(line_id), high=F.max(line_id)
        )
        if batch_id == 0:
            return lines.rows
        loaded_ids_df, quarantined_ids_df = (
            table.read(up_to=batch_id - 1).select(line_id)
            for table in (self.hits, self.quarantine)
        )
        in_range = line_id.between(lines.totals["low"], lines.totals["high"])
        seen_ids_df = loaded_ids_df.union(quarantined_ids_df).filter(in_range)
        return checkpointed(lines.rows.join(seen_ids_df, "line_id", "anti"))


class ChannelHours(StreamJob):
    """Maintains hourly counts of hits, conversions and other goals per project and channel."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self.table = VersionedTable(
            spark,
            f"{folder}/table",
            "projectid bigint, channel string, hour_ms bigint, hits bigint, conversions bigint, "
            "other_goals bigint",
            keys=("projectid", "channel", "hour_ms"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_ms = (time_bucket(HOUR_MS) * HOUR_MS).alias("hour_ms")
        return (
            get_usable_hits(stream_df, self.study)
            .groupBy("projectid", "channel", hour_ms)
            .agg(
                count("*").alias("hits"),
                count_if("is_conversion").alias("conversions"),
                count_if(~col("is_conversion") & ~has_no_goal()).alias("other_goals"),
            )
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self.table.latest_version():
            # Spark commits state only when a batch is computed, so force evaluation on replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_delivery_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the delivery stream into a typed, channel-labelled table, each line exactly once."""
    job = DeliveryIngest(spark, output or make_unique_path(spark, "delivery-ingest"))
    return job.run(stream_table(spark, data_dir, DELIVERIES), every)


def stream_channel_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> DataFrame:
    """Count hits and conversions per project, channel and hour from the hit stream."""
    job = ChannelHours(spark, output or make_unique_path(spark, "channel-hours"), study)
    return job.run(stream_table(spark, data_dir, CURRENT), every)
