"""Check that the month-end job avoids redundant passes over hits and handles edge-case rows."""

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import OCTOBER, make_hit, make_raw_line, write_data_dir
from tests.test_row_by_row import expected_returns
from tests.test_worked_analyses import match
from touchtrail.operators import identity
from touchtrail.operators.skew import Lookup
from touchtrail.operators.touches import HIT_HASH_COLUMN
from touchtrail.plans.month_end import month_end_channel_returns
from touchtrail.workspace import materialize_partitioned


def test_only_touches_in_converting_journeys_are_reread(spark, tmp_path, monkeypatch):
    converting = [make_hit("a", OCTOBER, "ad")] * 2 + [
        make_hit("b", OCTOBER + 1, "shop", goal=5)
    ]
    converting += [
        make_hit("a", OCTOBER + 9, "tied"),
        make_hit("c", OCTOBER + 9, "shop", goal=5),
    ]
    converting += [
        make_hit("", OCTOBER, "mail", goal=-1),
        make_hit("", OCTOBER + 1, "shop", goal=5),
    ]
    non_converting = [
        make_hit("b", OCTOBER + 10),
        make_hit("never", OCTOBER),
        make_hit("a", OCTOBER, projectid=3),
    ]
    dropped = [
        make_hit("c", OCTOBER + 11, "echo", goal=5, src="ga"),
        make_hit("a", OCTOBER, goal=7),
    ]
    dropped += [make_hit(None, OCTOBER, goal=5), make_hit("never", None, goal=5)]
    dropped += [
        make_hit("never", OCTOBER, None, goal=5),
        make_hit("never", OCTOBER, goal=5, projectid=None),
    ]
    matches = [match("a", "b"), match("b", "c"), match("c", "b"), match("never", None)]
    hits = converting + non_converting + dropped
    data_dir = write_data_dir(tmp_path, hits_current=hits, cookie_matches=matches)
    calls = []
    original_cut_journeys = identity.cut_journeys

    def cut_journeys_spy(touches, *args):
        calls.append((touches.count(), touches.inputFiles()))
        return original_cut_journeys(touches, *args)

    monkeypatch.setattr(identity, "cut_journeys", cut_journeys_spy)
    actual = month_end_channel_returns(spark, data_dir).collect()
    assert_same_rows(actual, expected_returns(data_dir))
    assert calls == [(len(converting), [])]


def test_hits_are_joined_to_deliveries_once(spark, tmp_path, monkeypatch):
    no_channel = make_hit("a", OCTOBER, None)
    invalidated = make_hit("a", OCTOBER + 1)
    retained = make_hit("a", OCTOBER + 2)
    hits = [no_channel, invalidated, invalidated, retained, retained]
    corrections = [
        make_hit("a", OCTOBER, "mended"),
        make_hit("a", OCTOBER + 1, None),
        retained | {"goal": 5},
    ]
    lines = [make_raw_line(n, 0, row) for n, row in enumerate(corrections)] * 2
    data_dir = write_data_dir(
        tmp_path, hits_history=hits, hits_current=hits, hit_deliveries=lines
    )
    delivery_join_flags = []
    original_join = Lookup.join

    def join_spy(lookup, df, keys, *args):
        delivery_join_flags.append(
            list(keys) == [HIT_HASH_COLUMN] and "outcome" in df.columns
        )
        return original_join(lookup, df, keys, *args)

    monkeypatch.setattr(Lookup, "join", join_spy)
    actual = (
        month_end_channel_returns(spark, data_dir).select("channel", "credit").collect()
    )
    assert_same_rows(actual, [("mended", 0.25), ("search / cpc", 0.75)])
    assert sum(delivery_join_flags) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_without_broadcast_joins(spark, odd_dir):
    assert_same_rows(
        month_end_channel_returns(spark, odd_dir).collect(), expected_returns(odd_dir)
    )


def test_materialize_partitioned_preserves_nulls_duplicates_and_spark_conf(spark):
    rows = [(True, "a"), (True, "a"), (False, None), (None, "b")]
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    materialized = materialize_partitioned(
        spark.createDataFrame(rows, "flag boolean, text string"), "flag"
    )
    assert_same_rows(materialized.collect(), rows)
    assert spark.conf.get(conf_key) == original_value
