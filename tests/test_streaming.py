"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    DAY_MS,
    HOUR_MS,
    OCTOBER,
    append_parquet_file,
    make_hit,
    write_data_dir,
)
from touchtrail.sources.tables import CURRENT, DELIVERIES, stream_table
from touchtrail.streaming.feeds import stream_channel_hours, stream_delivery_ingest
from touchtrail.streaming.journeys import (
    PathShare,
    StalledJourneys,
    stream_click_matching,
    stream_path_share,
    stream_stalled_journeys,
    stream_success_paths,
)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch's output is written."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (stream_delivery_ingest, DELIVERIES),
        (stream_channel_hours, CURRENT),
        (stream_success_paths, CURRENT),
        (stream_path_share, CURRENT),
        (stream_stalled_journeys, CURRENT),
        (stream_click_matching, CURRENT),
    ],
)
def test_stream_matches_batch_with_out_of_order_data_and_replay(
    spark, tmp_path, job, feed
):
    tables = made_up.generate_dirty_tables()
    events = tables.pop(feed)
    random.Random(2).shuffle(events)
    data_dir = write_data_dir(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"
    for batch in range(3):
        append_parquet_file(data_dir, feed, events[batch::3])
        result_df = job(spark, data_dir, str(output_dir))
        if batch == 1:
            delete_last_commit(output_dir)
    assert_matches_sql(result_df, job, data_dir)


def test_late_conversion_splits_path_started_in_history(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        hits_history=[make_hit("a", OCTOBER - DAY_MS, "archived")],
        hits_current=[make_hit("a", OCTOBER + 2 * DAY_MS, "closing", goal=5)],
    )

    def run_stream():
        return stream_success_paths(spark, data_dir, f"{tmp_path}/out").select(
            "user_path"
        )

    assert run_stream().collect() == [("archived=>closing",)]
    append_parquet_file(data_dir, CURRENT, [make_hit("a", OCTOBER, "late", goal=5)])
    assert_same_rows(run_stream().collect(), [("archived=>late",), ("closing",)])


def test_rows_read_per_batch_stay_constant_as_log_grows(spark, tmp_path):
    """Each day, the same twenty clients convert and then start a new journey."""
    data_dir = write_data_dir(tmp_path / "data")
    rows_read = []
    for day in range(7):
        events = [(OCTOBER + day * DAY_MS, 5), (OCTOBER + day * DAY_MS + HOUR_MS, None)]
        append_parquet_file(
            data_dir,
            CURRENT,
            [make_hit(str(n), t, goal=g) for n in range(20) for t, g in events],
        )
    for mtime, file in enumerate(
        sorted(Path(data_dir, f"{CURRENT}.parquet").iterdir())
    ):
        os.utime(file, (mtime, mtime))

    class PathShareSpy(PathShare):
        def changes(self, old, new):
            rows_read.append(old.count() if old else 0)
            return super().changes(old, new)

    result_df = PathShareSpy(spark, f"{tmp_path}/out").run(
        stream_table(spark, data_dir, CURRENT, 1)
    )
    assert rows_read == [0, 0, *[40] * 6]
    assert_matches_sql(result_df, stream_path_share, data_dir)


def test_running_stream_retracts_alert_after_late_conversion(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", hits_current=[make_hit("a", OCTOBER, "mail")]
    )
    job = StalledJourneys(spark, f"{tmp_path}/out")
    query = job.start(stream_table(spark, data_dir, CURRENT), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().collect() == [(2, "a", OCTOBER + 7 * DAY_MS, "mail", 1)]
        made_up.write_rows(
            tmp_path / "late", CURRENT, [make_hit("a", OCTOBER + 7 * DAY_MS, goal=5)]
        )
        (tmp_path / "late").rename(f"{data_dir}/{CURRENT}.parquet/late.parquet")
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert job.result().collect() == []
    finally:
        query.stop()
