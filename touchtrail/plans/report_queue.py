"""Batch processing of queued path frequency report requests."""

import logging
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from touchtrail.operators.path_reports import most_frequent_first
from touchtrail.operators.requests import (
    ACCEPTED,
    validate_requests,
    build_pushdown_filter,
    deduplicate_requests,
    mark_overwritten,
    count_paths_per_request,
)
from touchtrail.plans.path_reports import FREQUENCY_SCHEMA
from touchtrail.sources.csv_files import read_csv, write_report, write_reports
from touchtrail.sources.folders import list_committed_folders
from touchtrail.sources.tables import REPORT_REQUESTS, read_all_hits, read_table
from touchtrail.study import DEFAULT_STUDY, Study
from touchtrail.workspace import checkpointed, make_unique_path

log = logging.getLogger(__name__)

_REPORT_FOLDER_TEMPLATE = "request_id=%d"
_REPORTS_SCHEMA = f"request_id bigint, {FREQUENCY_SCHEMA}"


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued requests and derive their output directories, without reading any hits."""
    validated = mark_overwritten(
        validate_requests(read_table(spark, data_dir, REPORT_REQUESTS))
    )
    return validated.select(
        "request_id", "status", "start_ms", "finish_ms", "output_folder", "overwritten"
    )


def request_batch_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    requests_per_pass: int = 256,
) -> DataFrame:
    """Write a frequency report for each valid queued request, and a list of rejected requests.

    Requested output directories may collide, so each report goes to ``reports/request_id=<id>``.
    Committed reports are kept, so a restart processes only pending requests. Duplicate requests
    are computed once, and each batch reads only the projects and platforms it needs.
    """
    output = output or make_unique_path(spark, "requested-reports")
    reports_dir = f"{output}/reports"
    validated = checkpointed(
        validate_requests(read_table(spark, data_dir, REPORT_REQUESTS))
    )
    is_accepted = col("status") == ACCEPTED
    rejected = validated.filter(~is_accepted).select(
        "request_id", col("status").alias("reason")
    )
    write_report(rejected, f"{output}/rejected", ["request_id"])

    is_committed = format_string(_REPORT_FOLDER_TEMPLATE, "request_id").isin(
        list_committed_folders(spark, reports_dir)
    )
    pending = deduplicate_requests(validated.filter(is_accepted & ~is_committed))
    for batch in batched(
        pending.orderBy("projectid").toLocalIterator(), requests_per_pass
    ):
        hits = read_all_hits(spark, data_dir).filter(build_pushdown_filter(batch))
        requests = validated.filter(
            col("request_id").isin([row.request_id for row in batch])
        )
        request_id_by_dir = {
            f"{reports_dir}/{_REPORT_FOLDER_TEMPLATE % request_id}": canonical_request.request_id
            for canonical_request in batch
            for request_id in canonical_request.askers
        }
        counts = count_paths_per_request(hits, requests, study.lookback_ms)
        write_reports(counts, "request_id", request_id_by_dir, most_frequent_first())
        log.info("answered %d requests", len(request_id_by_dir))

    committed_dirs = [
        f"{reports_dir}/{name}" for name in list_committed_folders(spark, reports_dir)
    ]
    reports = read_csv(
        spark,
        committed_dirs,
        _REPORTS_SCHEMA,
        base=reports_dir if committed_dirs else None,
    )
    return reports.join(
        validated.filter(is_accepted).select("request_id"), "request_id", "semi"
    )
