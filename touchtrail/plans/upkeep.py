"""Backfill and incrementally refresh persisted path reports."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from touchtrail.functions.times import month_label
from touchtrail.operators.changes import (
    AFTER,
    BEFORE,
    SIGNED_CLIENT_KEYS,
    get_affected_touches,
)
from touchtrail.operators.deliveries import (
    mark_replaced,
    get_mergeable_lines,
    cast_lines,
    get_latest_lines,
)
from touchtrail.operators.journeys import build_converted_journeys, cut_journeys
from touchtrail.operators.paths import build_monthly_path_report
from touchtrail.operators.touches import get_study_touches
from touchtrail.plans.inputs import read_steps
from touchtrail.sources.folders import fingerprint_files, list_committed_folders
from touchtrail.sources.hits import HIT_COLUMNS
from touchtrail.sources.tables import (
    CURRENT,
    DELIVERIES,
    HISTORY,
    hit_paths,
    read_table,
    write_table,
)
from touchtrail.sources.versioned import DELETED, VersionedTable
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import checkpointed, make_unique_path

log = logging.getLogger(__name__)

MONTHLY_SCHEMA = (
    "projectid bigint, month string, user_path string, conversions bigint, clients bigint, "
    "share double"
)
PATH_KEY = ("projectid", "user_path")

_COUNT_SCHEMA = "projectid bigint, user_path string, conversions bigint"


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    rerun: Sequence[str] = (),
) -> DataFrame:
    """Backfill the path report for every project and month, and return the full table.

    Each month is committed independently to ``month=<yyyy-mm>/projectid=<id>``. A run builds all
    uncommitted months, plus those listed in ``rerun``, in a single pass over the hits.
    """
    output = output or make_unique_path(spark, "monthly-paths")
    months = {month_label(month_start): month_start for month_start in study.months}
    if unknown := sorted(set(rerun) - set(months)):
        raise ValueError(f"not a month of the study: {', '.join(unknown)}")
    committed = list_committed_folders(spark, output)
    pending = [
        month for month in months if month in rerun or f"month={month}" not in committed
    ]
    if pending:
        report = build_monthly_path_report(
            read_steps(spark, data_dir, study), [months[month] for month in pending]
        )
        for month in pending:
            month_df = report.filter(col("month") == month).hint(
                "rebalance", "projectid"
            )
            write_table(
                month_df.drop("month"), f"{output}/month={month}", ["projectid"]
            )
    log.info("built %d of %d months", len(pending), len(months))
    reader = spark.read.schema(MONTHLY_SCHEMA).option("basePath", output)
    table = reader.parquet(f"{output}/month=*")
    return table.select(
        "projectid", "month", "user_path", "conversions", "clients", "share"
    )


def path_count_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of converted journey counts per project and path."""
    return VersionedTable(spark, folder, _COUNT_SCHEMA, PATH_KEY)


def late_hit_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Apply deliveries to the stored path counts and return the counts they changed.

    Baseline counts from the two exports are cached by file fingerprint and recomputed only when
    it changes. On top of the baseline, only journeys affected by a delivery are rebuilt, and only
    changed counts are upserted.
    """
    output = output or make_unique_path(spark, "path-counts")
    table = path_count_table(spark, output)
    baseline = _get_baseline_counts(spark, data_dir, output, study)
    if table.latest_version() is None:
        table.replace(baseline, version=0)

    baseline = baseline.withColumnRenamed("conversions", "count_before")
    stored = table.read().withColumnRenamed("conversions", "count_stored")
    before = col("count_before")
    after = col("count_after")
    is_stale = after != col("count_stored")
    counts = checkpointed(
        baseline.unionByName(stored, allowMissingColumns=True)
        .unionByName(
            _compute_delivery_deltas(spark, data_dir, study), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy(*PATH_KEY)
        .agg(
            F.sum(before).alias("count_before"),
            F.sum(before + col("sign")).alias("count_after"),
            F.sum("count_stored").alias("count_stored"),
        )
        .filter((after != before) | is_stale)
    )
    updates = counts.filter(is_stale).withColumns(
        {"conversions": after, DELETED: after == 0}
    )
    if not updates.isEmpty():
        table.upsert(updates, table.latest_version() + 1)
    return counts.filter(after != before).drop("count_stored")


def _get_baseline_counts(
    spark: SparkSession, data_dir: str, output: str, study: Study
) -> DataFrame:
    """Return the path counts before any delivery, cached by input fingerprint and study."""
    cache_key = repr((fingerprint_files(spark, hit_paths(data_dir)), study))
    name = f"exported-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
    if name in list_committed_folders(spark, output):
        return spark.read.schema(_COUNT_SCHEMA).parquet(f"{output}/{name}")
    journeys = build_converted_journeys(read_steps(spark, data_dir, study))
    counts = journeys.groupBy(*PATH_KEY).agg(count("*").alias("conversions"))
    return write_table(counts, f"{output}/{name}")


def _compute_delivery_deltas(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    """Return signed before/after paths for the converted journeys affected by deliveries."""
    lines = get_mergeable_lines(
        checkpointed(cast_lines(read_table(spark, data_dir, DELIVERIES)))
    )
    latest = checkpointed(
        get_latest_lines(lines.filter(study.in_period())).select(*HIT_COLUMNS)
    )
    current = mark_replaced(read_table(spark, data_dir, CURRENT), latest)
    unchanged_signs = lit([BEFORE, AFTER])
    current_signs = when(col("replaced"), lit([BEFORE])).otherwise(unchanged_signs)
    hits = (
        read_table(spark, data_dir, HISTORY)
        .withColumn("signs", unchanged_signs)
        .unionByName(current.withColumn("signs", current_signs).drop("replaced"))
        .unionByName(latest.withColumn("signs", lit([AFTER])))
    )
    steps = cut_journeys(
        get_affected_touches(get_study_touches(hits, study), latest), SIGNED_CLIENT_KEYS
    )
    return build_converted_journeys(steps, SIGNED_CLIENT_KEYS).select(*PATH_KEY, "sign")
