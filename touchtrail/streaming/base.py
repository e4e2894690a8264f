"""Base classes for streaming jobs: query startup, checkpoint recovery and the touch log.

No job sets a watermark, because hits arrive weeks late and a few are dated decades in the future.
Writes are keyed by micro-batch ID, so replaying a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from touchtrail.functions.times import HOUR_MS, time_bucket
from touchtrail.operators.changes import (
    AFTER,
    BEFORE,
    SIGNED_CLIENT_KEYS,
    get_affected_touches,
)
from touchtrail.operators.journeys import CLIENT_KEYS, TOUCH_ORDER, cut_journeys
from touchtrail.operators.timelines import Scan
from touchtrail.operators.touches import get_study_touches
from touchtrail.sources.versioned import AppendLog, VersionedTable
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import checkpointed

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_CLIENT_BUCKETS = 64
_LOG_ORDER = ("bucket", "is_archived", "hittimestamp")
_LOG_SCHEMA = (
    "clientid string, projectid bigint, hittimestamp bigint, is_conversion boolean, "
    "channel string, bucket int, is_archived boolean"
)


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.study = study

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Aggregations emit only updated rows per batch."""

    @abstractmethod
    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``prepare``'s output. May be retried for the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results published so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "10 minutes"), or ``availableNow``.

        State never expires, so RocksDB is used unless the session configures a state store.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.publish)
            .trigger(**trigger)
        )
        conf = stream_df.sparkSession.conf
        if conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE_SETTING)

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Run the query until it has caught up or is stopped, then return the result."""
        self.start(stream_df, every).awaitTermination()
        return self.result()


class TimelineJob(StreamJob):
    """A job whose result depends on the order of each client's touches.

    Keyed state would put a client's entire timeline in one row of one task, so touches are stored
    in a log sorted by client bucket and time instead. Each batch reads a bucket from the earliest
    timestamp its clients need, and recomputes only the potentially affected rows, in parallel.
    """

    result_schema: str
    result_keys: tuple[str, ...]
    table_kind = VersionedTable

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self.touch_log = AppendLog(spark, f"{folder}/touches", _LOG_SCHEMA, _LOG_ORDER)
        self.table = self.table_kind(
            spark, f"{folder}/table", self.result_schema, self.result_keys
        )

    @abstractmethod
    def needed_since(self) -> Column:
        """Return an aggregate over a client's batch rows giving the earliest touch time needed."""

    @abstractmethod
    def changes(
        self, existing_touches: DataFrame | None, new_touches: DataFrame
    ) -> DataFrame:
        """Return the upserts caused by ``new_touches``, given any ``existing_touches``."""

    def log(self, touches: DataFrame, version: int) -> None:
        """Append touches to the log. Version 0 holds archived touches loaded before streaming."""
        bucketed = touches.withColumns(
            {"bucket": _client_bucket(), "is_archived": lit(version == 0)}
        )
        self.touch_log.append(bucketed, version)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        # State is committed only when a batch is computed, so materialize replayed batches too.
        batch = checkpointed(batch)
        self.log(batch.filter(isnotnull("hittimestamp")), batch_id + 1)
        self._refresh(batch)

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        self.start(stream_df, every).awaitTermination()
        self._refresh()
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read()

    def _refresh(self, batch: DataFrame | None = None) -> None:
        """Apply pending log versions. The table's version is the last log version applied."""
        table_version = self.table.latest_version()
        log_version = self.touch_log.latest_version()
        if log_version == table_version:
            return
        existing_touches = (
            None if table_version is None else self.touch_log.read(up_to=table_version)
        )
        if existing_touches and batch:
            existing_touches = existing_touches.filter(self._is_needed_by(batch))
        self.table.upsert(
            self.changes(existing_touches, self.touch_log.read(after=table_version)),
            log_version,
        )

    def _is_needed_by(self, batch: DataFrame) -> str:
        """Build a pushdown predicate that skips the files and pages the batch does not need."""
        clients = batch.groupBy(*CLIENT_KEYS).agg(self.needed_since().alias("since_ms"))
        bucket_predicates = (
            f"bucket = {bucket} AND (is_archived OR hittimestamp >= {since_ms})"
            for bucket, since_ms in clients.groupBy(_client_bucket())
            .min("since_ms")
            .collect()
        )
        return " OR ".join(bucket_predicates) or "false"


class JourneyJob(TimelineJob):
    """A timeline job that only needs each client's touches since the preceding conversion.

    Keyed state is small: each client's first timestamp and conversion hours within the study.
    This is enough to locate the start of a touch's journey, however late the touch arrives.
    """

    def touches(self, stream_df: DataFrame) -> DataFrame:
        """Return the incoming hits that qualify as touches for the study."""
        return get_study_touches(stream_df, self.study)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        touches = self.touches(stream_df).select(*CLIENT_KEYS, *TOUCH_ORDER)
        hour_ms = when(col("is_conversion"), time_bucket(HOUR_MS) * HOUR_MS)
        client_state = touches.groupBy(*CLIENT_KEYS).agg(
            F.min("hittimestamp").alias("first_ms"),
            collect_set(hour_ms).alias("hours_ms"),
        )
        return touches.unionByName(client_state, allowMissingColumns=True)

    def needed_since(self) -> Column:
        first_change_ms = F.min("hittimestamp")
        prior_hours = F.filter(
            F.max("hours_ms"), lambda hour_ms: hour_ms + HOUR_MS <= first_change_ms
        )
        return coalesce(array_max(prior_hours), F.max("first_ms"))


def compute_step_deltas(
    existing_touches: DataFrame | None, new_touches: DataFrame, **scans: Scan
) -> DataFrame:
    """Return signed before/after rows for the steps that ``new_touches`` may have changed."""
    if existing_touches is None:
        touches = new_touches.withColumns(
            {"sign": lit(AFTER), "settled_ms": lit(None).cast("bigint")}
        )
    else:
        unchanged = existing_touches.withColumn("signs", lit([BEFORE, AFTER]))
        added = new_touches.withColumn("signs", lit([AFTER]))
        touches = get_affected_touches(unchanged.unionByName(added), new_touches)
    return cut_journeys(touches, SIGNED_CLIENT_KEYS, keep=["settled_ms"], **scans)


def _client_bucket() -> Column:
    return pmod(xxhash64(*CLIENT_KEYS), lit(_CLIENT_BUCKETS)).cast("int")
