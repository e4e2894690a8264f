"""Test which rows a retention purge keeps, and the lookups and scans it performs."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import OCTOBER, make_hit, write_data_dir
from tests.test_worked_analyses import match
from touchtrail.operators.retention import RetentionPolicy
from touchtrail.operators.skew import Lookup
from touchtrail.plans.month_end import inactive_client_purge
from touchtrail.settings import BROADCAST_BYTES
from touchtrail.sources.tables import read_all_hits

HITS_SCHEMA = "projectid bigint, clientid string, hittimestamp bigint"
MATCHES_SCHEMA = "projectid bigint, clientid string, other_clientid string"


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_joins_only_old_hits_to_inactive_clients(spark, monkeypatch):
    recent = [(2, str(n), 100 + n) for n in range(60)] + [
        (2, None, 100),
        (None, "0", 100),
    ]
    old_retained = [(2, "0", 99), (2, "0", None), (2, "kin", 5), (2, "kin", 5)]
    expired = [
        (2, "left", 99),
        (2, "left", None),
        (3, "0", 5),
        (2, None, 5),
        (None, "0", 5),
    ]
    hits_df = spark.createDataFrame(recent + old_retained + expired, HITS_SCHEMA)
    retention = RetentionPolicy(
        hits_df, spark.createDataFrame([(2, "kin", "1")], MATCHES_SCHEMA), cutoff_ms=100
    )
    join_sizes, original_join = [], Lookup.join

    def spy(lookup, df, *args):
        join_sizes.append((df.count(), lookup.row_count))
        return original_join(lookup, df, *args)

    monkeypatch.setattr(Lookup, "join", spy)
    retained_df, purged_df = retention.split_hits(hits_df)
    assert_same_rows(retained_df.collect(), recent + old_retained)
    assert_same_rows(purged_df.collect(), expired)
    assert join_sizes == [(9, 2)]


def test_hits_are_scanned_once_when_inactive_clients_are_broadcast(spark, tmp_path):
    hits = [
        make_hit("stays", OCTOBER),
        make_hit("stays", 5),
        make_hit("left", 5),
        make_hit(None, OCTOBER),
    ]
    hits_df = read_all_hits(spark, write_data_dir(tmp_path, hits_history=hits))
    retention = RetentionPolicy(
        hits_df, spark.createDataFrame([], MATCHES_SCHEMA), cutoff_ms=100
    )
    retained_df, _ = retention.split_hits(hits_df)
    assert (
        retained_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    )
    assert_same_rows(
        retained_df.select("clientid").collect(), [("stays",), ("stays",), (None,)]
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_purge_summary_counts_dirty_rows_without_rescanning_history(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    overlap = [
        make_hit("both", 5),
        make_hit("both", None),
        make_hit("", 5),
        make_hit("kin", 5),
        make_hit("seen", OCTOBER),
    ]
    overlap += [
        make_hit(None, 5),
        make_hit(None, OCTOBER),
        make_hit(None, None, projectid=None),
    ]
    history = overlap * 2 + [
        make_hit("archived", 5),
        make_hit("seen", 5, projectid=None),
    ]
    history += [make_hit("seen", 5, projectid=3), make_hit(None, OCTOBER, projectid=5)]
    current = [*overlap, make_hit("late", 5), make_hit("late", 5, projectid=4)]
    current += [make_hit("seen", OCTOBER, projectid=None)]
    matches = [match("kin", "seen"), match("both", "late"), match("seen", None)] * 2
    data_dir = write_data_dir(
        tmp_path, hits_history=history, hits_current=current, cookie_matches=matches
    )
    summary_df = inactive_client_purge(spark, data_dir)
    assert_matches_sql(summary_df, inactive_client_purge, data_dir)
    assert not [
        file for file in summary_df.inputFiles() if f"{data_dir}/hits_history" in file
    ]
