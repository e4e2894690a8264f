"""Ingestion jobs: schema merging, channel labeling, the delivery feed and the monthly close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from touchtrail.operators.archive import ARCHIVE_PARTITION_COLUMNS, ArchiveMerge
from touchtrail.operators.deliveries import (
    MERGED_SCHEMA,
    as_merged_table,
    compute_lateness_distribution,
    malformed_reason,
    merge_lines,
    get_quarantined_lines,
    cast_lines,
)
from touchtrail.operators.touches import get_hits_without_channel, label_hits
from touchtrail.plans.inputs import read_mergeable_lines
from touchtrail.sources.folders import check_no_input_overwrite
from touchtrail.sources.hits import HIT_COLUMNS, read_hit_files
from touchtrail.sources.tables import (
    CURRENT,
    DELIVERIES,
    hit_paths,
    read_all_hits,
    read_table,
    write_table,
)
from touchtrail.sources.versioned import VersionedTable
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import checkpointed, make_unique_path


def hits_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hit exports with evolving schemas as one table with the union of their columns."""
    return read_hit_files(spark, hit_paths(data_dir))


def hit_channels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    strict: bool = False,
) -> DataFrame:
    """Label every hit with its channel and flag whether it is usable in a path.

    Hits without a channel are copied to ``quarantine`` with the reason. If ``strict``, the job then
    raises ``ValueError`` if any hits were quarantined.
    """
    output = output or make_unique_path(spark, "channels")
    hits = read_all_hits(spark, data_dir)
    quarantined = write_table(get_hits_without_channel(hits), f"{output}/quarantine")
    if strict and (hit := quarantined.first()):
        raise ValueError(
            f"a hit has no channel ({hit.reason}); see {output}/quarantine"
        )
    return label_hits(hits, study).select(
        "projectid", "clientid", "hittimestamp", "goal", "src", "channel", "usable"
    )


def delivery_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and cast deliveries; write valid lines to ``hits``, others to ``quarantine``."""
    output = output or make_unique_path(spark, "typed-deliveries")
    typed = checkpointed(cast_lines(read_table(spark, data_dir, DELIVERIES).distinct()))
    valid = typed.filter(isnull("malformed")).select(
        "line_id", "received_at", *HIT_COLUMNS
    )
    write_table(valid, f"{output}/hits")
    write_table(
        get_quarantined_lines(typed, malformed_reason()), f"{output}/quarantine"
    )
    return typed.select("line_id", *HIT_COLUMNS, "malformed")


def delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert late and corrected deliveries into a copy of the current hits, keeping the latest.

    The copy is a versioned table in ``hits``. Each run adds a version that merges the latest
    snapshot of the current hits with both the new lines and those ingested by previous runs.
    """
    output = output or make_unique_path(spark, "merged-hits")
    table = VersionedTable(spark, f"{output}/hits", MERGED_SCHEMA)
    lines = read_mergeable_lines(spark, data_dir, f"{output}/quarantine")
    prior_lines = table.read().filter(isnotnull("line_id")).select(*lines.columns)
    current = as_merged_table(read_table(spark, data_dir, CURRENT))
    table.replace(
        merge_lines(current, lines.union(prior_lines)),
        (table.latest_version() or 0) + 1,
    )
    return table.read().select(*HIT_COLUMNS, "outcome")


def delivery_lateness(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each platform's arrival delays in days, to decide when a report is final."""
    return compute_lateness_distribution(
        cast_lines(read_table(spark, data_dir, DELIVERIES)), study.goals
    )


def month_close_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge historical and current hits into a new ``archive``, deduplicating their overlap.

    The inputs are never modified, so the job is idempotent. Return a reconciliation of input and
    output row counts per project and month.
    """
    archive_path = f"{output or make_unique_path(spark, 'month-close')}/archive"
    input_paths = hit_paths(data_dir)
    check_no_input_overwrite(spark, archive_path, input_paths)
    merge = ArchiveMerge(*(read_hit_files(spark, path) for path in input_paths))
    return merge.balance(
        write_table(merge.archive_rows(), archive_path, ARCHIVE_PARTITION_COLUMNS)
    )
