"""Test the output written by batch jobs, including after interrupted writes and reruns."""

import shutil

import pytest

from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    file_names,
    read_report_rows,
)
from tests.made_up import (
    DAY_MS,
    OCTOBER,
    SEPTEMBER,
    append_parquet_file,
    make_hit,
    make_raw_line,
    make_request,
    write_data_dir,
)
from touchtrail.plans.clients import retargeting_audience
from touchtrail.plans.ingest import (
    delivery_typed_load,
    delivery_upsert,
    hit_channels,
    month_close_archive,
)
from touchtrail.plans.path_reports import TIMELINE_SCHEMA, timeline_csv_reload
from touchtrail.plans.report_queue import request_batch_reports
from touchtrail.plans.upkeep import (
    late_hit_report_refresh,
    monthly_report_backfill,
    path_count_table,
)
from touchtrail.sources.csv_files import read_csv


def simulate_incomplete_write(output_dir):
    """Remove the ``_SUCCESS`` marker to simulate an interrupted write."""
    (output_dir / "_SUCCESS").unlink()


def test_hits_without_channel_are_quarantined_and_fail_in_strict_mode(spark, tmp_path):
    hits = [make_hit("a", OCTOBER), make_hit("b", OCTOBER, src="crm")]
    data_dir = write_data_dir(tmp_path / "data", hits_current=hits)
    assert hit_channels(spark, data_dir, f"{tmp_path}/out").count() == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "clientid", "reason"
    )
    assert quarantine_df.collect() == [("b", "unknown_platform")]
    with pytest.raises(ValueError, match="unknown_platform"):
        hit_channels(spark, data_dir, strict=True)


def test_quarantine_preserves_raw_values_of_malformed_lines(spark, tmp_path):
    valid = make_raw_line(1, 0, make_hit("a", 7), goal="5.0")
    malformed = make_raw_line(2, 0, make_hit("b", 8), goal="5;7")
    data_dir = write_data_dir(tmp_path / "data", hit_deliveries=[valid, malformed] * 2)
    delivery_typed_load(spark, data_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/hits").select(
        "line_id", "goal"
    ).collect() == [(1, 5)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "goal", "reason"
    )
    assert quarantine_df.collect() == [("5;7", "malformed goal")]


def test_quarantines_rows_with_mismatched_path_and_timeline_lengths(spark, tmp_path):
    hits = [
        make_hit("", OCTOBER, "plain", goal=5),
        make_hit("b", OCTOBER, "a=>b", goal=5),
    ]
    data_dir = write_data_dir(tmp_path / "data", hits_current=hits)
    steps_df = timeline_csv_reload(spark, data_dir, str(tmp_path))
    assert steps_df.collect() == [("", OCTOBER, 1, "plain", OCTOBER)]
    quarantine_df = read_csv(spark, f"{tmp_path}/quarantine", TIMELINE_SCHEMA)
    assert quarantine_df.collect() == [("b", "a=>b", str(OCTOBER))]


def test_upsert_handles_out_of_order_batches_and_interrupted_write(
    spark, odd_dir, tmp_path
):
    tables = made_up.generate_dirty_tables()
    newest_first = sorted(tables["hit_deliveries"], key=lambda row: row["received_at"])[
        ::-1
    ]
    output = tmp_path / "out"
    for batch_index, batch in enumerate([newest_first[:100], newest_first[100:]]):
        data_dir = write_data_dir(
            tmp_path / str(batch_index), **(tables | {"hit_deliveries": batch})
        )
        merged_df = delivery_upsert(spark, data_dir, str(output))
    assert_matches_sql(merged_df, delivery_upsert, odd_dir)

    simulate_incomplete_write(max((output / "hits").iterdir()))
    assert_matches_sql(
        delivery_upsert(spark, odd_dir, str(output)), delivery_upsert, odd_dir
    )
    reasons = {
        row.reason for row in spark.read.parquet(f"{output}/quarantine").collect()
    }
    assert {"malformed goal", "missing projectid"} <= reasons


def test_refresh_updates_only_counts_affected_by_late_hits(spark, tmp_path):
    hits = [make_hit(client, OCTOBER + DAY_MS, client, goal=5) for client in ("a", "b")]
    late_delivery = make_raw_line(1, 0, make_hit("a", OCTOBER, "early"))
    data_dir = write_data_dir(
        tmp_path / "data", hits_current=hits, hit_deliveries=[late_delivery]
    )
    output = tmp_path / "counts"
    table = path_count_table(spark, str(output))
    expected_changes = [(2, "a", 1, 0), (2, "early=>a", 0, 1)]

    assert_same_rows(
        late_hit_report_refresh(spark, data_dir, str(output)).collect(),
        expected_changes,
    )
    assert_same_rows(table.read().collect(), [(2, "b", 1), (2, "early=>a", 1)])
    files_before = file_names(output)
    assert_same_rows(
        late_hit_report_refresh(spark, data_dir, str(output)).collect(),
        expected_changes,
    )
    assert file_names(output) == files_before

    append_parquet_file(
        data_dir,
        "hit_deliveries",
        [make_raw_line(2, 10, make_hit("a", OCTOBER, "corrected"))],
    )
    late_hit_report_refresh(spark, data_dir, str(output))
    assert_same_rows(table.read().collect(), [(2, "b", 1), (2, "corrected=>a", 1)])


@pytest.mark.parametrize("job", [delivery_upsert, late_hit_report_refresh])
def test_rerun_on_changed_hits_matches_fresh_run(spark, tmp_path, job):
    late_delivery = make_raw_line(1, 0, make_hit("a", OCTOBER, "late"))
    initial_hits = [make_hit("a", OCTOBER + 2 * DAY_MS, "shop", goal=5)]
    data_dir = write_data_dir(
        tmp_path / "data", hits_current=initial_hits, hit_deliveries=[late_delivery]
    )
    job(spark, data_dir, f"{tmp_path}/out")
    append_parquet_file(
        data_dir, "hits_current", [make_hit("a", OCTOBER + DAY_MS, "added")]
    )
    rerun_rows = job(spark, data_dir, f"{tmp_path}/out").collect()
    assert_same_rows(rerun_rows, job(spark, data_dir, f"{tmp_path}/fresh").collect())
    if job is late_hit_report_refresh:
        stored_rows = path_count_table(spark, f"{tmp_path}/out").read().collect()
        assert stored_rows == [(2, "late=>added=>shop", 1)]
    else:
        assert sorted(row.outcome for row in rerun_rows) == ["inserted", "kept", "kept"]


def test_month_close_partitions_late_hits_by_event_month_and_is_idempotent(
    spark, tmp_path
):
    overlapping_hit = make_hit("a", OCTOBER)
    late_hit = make_hit("b", SEPTEMBER, utm_campaign="autumn")
    current_hits = [
        overlapping_hit,
        overlapping_hit,
        late_hit,
        make_hit("c", None, projectid=None),
    ]
    data_dir = write_data_dir(
        tmp_path / "data", hits_history=[overlapping_hit], hits_current=current_hits
    )
    for _ in range(2):
        month_close_archive(spark, data_dir, str(tmp_path))
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    assert_same_rows(
        archive_df.select("clientid", "month", "utm_campaign").collect(),
        [("a", "2019-10", None)] * 2
        + [("b", "2019-09", "autumn"), ("c", "unknown", None)],
    )
    assert (tmp_path / "archive/projectid=2/month=2019-09").is_dir()


def test_backfill_builds_only_missing_incomplete_and_requested_months(
    spark, odd_dir, tmp_path
):
    partitions = [tmp_path / f"month=2019-{month:02}" for month in (7, 8, 9, 10)]
    monthly_report_backfill(spark, odd_dir, str(tmp_path))
    files_before = list(map(file_names, partitions))
    shutil.rmtree(partitions[3])
    simulate_incomplete_write(partitions[2])
    result_df = monthly_report_backfill(
        spark, odd_dir, str(tmp_path), rerun=["2019-08"]
    )
    assert_matches_sql(result_df, monthly_report_backfill, odd_dir)
    unchanged = [
        file_names(partition) == files
        for partition, files in zip(partitions, files_before, strict=True)
    ]
    assert unchanged == [True, False, False, False]
    with pytest.raises(ValueError, match="not a month of the study: 2019-12"):
        monthly_report_backfill(spark, odd_dir, str(tmp_path), rerun=["2019-12"])


def test_queue_restart_skips_completed_reports_and_rebuilds_incomplete_ones(
    spark, odd_dir, tmp_path
):
    request_batch_reports(spark, odd_dir, str(tmp_path))
    first_report, second_report, *_, empty_report = sorted(
        (tmp_path / "reports").iterdir()
    )
    files_before = file_names(first_report)
    simulate_incomplete_write(second_report)
    reports_df = request_batch_reports(spark, odd_dir, str(tmp_path))
    assert_matches_sql(reports_df, request_batch_reports, odd_dir)
    assert file_names(first_report) == files_before
    assert read_report_rows(empty_report) == [["user_path", "count"]]
    reasons = [reason for _, reason in read_report_rows(tmp_path / "rejected")[1:]]
    assert reasons == ["bad_date"] * 2 + ["bad_order"] + ["missing"] * 3


def test_queue_reports_each_duplicate_request_and_excludes_withdrawn_requests(
    spark, tmp_path
):
    hits = [make_hit("a", OCTOBER, "shop", goal=5)]
    output = f"{tmp_path}/out"
    queue = [
        make_request(1),
        make_request(2, product_name="", source_platform=["bq", "adriver", "bq"]),
    ]
    for requests in (queue, queue[1:]):
        input_dir = tmp_path / str(len(requests))
        data_dir = write_data_dir(
            input_dir, hits_current=hits, report_requests=requests
        )
        expected = [(row["request_id"], "shop", 1) for row in requests]
        assert_same_rows(
            request_batch_reports(spark, data_dir, output).collect(), expected
        )


def test_audience_export_overwrites_all_project_partitions(spark, tmp_path):
    for project in (1, 2):
        hits = [make_hit("a", OCTOBER + 25 * DAY_MS, projectid=project)]
        data_dir = write_data_dir(tmp_path / str(project), hits_current=hits)
        retargeting_audience(spark, data_dir, str(tmp_path))
    assert [partition.name for partition in tmp_path.glob("lists/projectid=*")] == [
        "projectid=2"
    ]
