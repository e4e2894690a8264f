"""Check the Markov order backtest's shuffles and its results on edge-case touches."""

import re

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import OCTOBER, SEPTEMBER, make_hit, write_data_dir
from tests.test_row_by_row import expected_backtest
from touchtrail.models.memory import backtest_markov_orders
from touchtrail.plans.inputs import read_touches
from touchtrail.plans.learning import journey_memory_backtest
from touchtrail.settings import ROWS_PER_TASK
from touchtrail.study import DEFAULT_STUDY


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Record the dtypes and physical plan of every DataFrame checkpointed during a test."""
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append((df.dtypes, df._jdf.queryExecution().executedPlan().toString()))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def test_counts_have_no_string_columns_and_are_not_exploded_per_order(
    spark, odd_dir, stored_plans
):
    assert_same_rows(
        journey_memory_backtest(spark, odd_dir).collect(), expected_backtest(odd_dir)
    )
    count_plans = [
        (dtypes, plan) for dtypes, plan in stored_plans if "tested" in dict(dtypes)
    ]
    assert count_plans
    for dtypes, plan in count_plans:
        assert not [name for name, data_type in dtypes if "string" in data_type]
        assert "explode" not in plan


def test_partitions_scale_with_context_count(spark, tmp_path, configure, stored_plans):
    hits = [make_hit(str(n), OCTOBER, f"channel {n}") for n in range(70)]
    configure(ROWS_PER_TASK.name, 10)
    journey_memory_backtest(spark, write_data_dir(tmp_path, hits_current=hits))
    _, last_plan = stored_plans[-1]
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", last_plan)) == {"7"}
    assert "Broadcast" not in last_plan


def test_paired_markov_orders_share_shuffles(spark, odd_dir, stored_plans):
    assert_same_rows(
        journey_memory_backtest(spark, odd_dir).collect(), expected_backtest(odd_dir)
    )
    plans = "".join(plan for dtypes, plan in stored_plans if "tested" in dict(dtypes))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plans)
    # One shuffle to count the observations, and one to total them per context.
    assert sum("earlier_2" in key for key in shuffle_keys) == 2


@pytest.mark.parametrize("longest", [1, 3])
def test_unpaired_markov_order_matches_reference(spark, odd_dir, longest):
    actual = backtest_markov_orders(
        read_touches(spark, odd_dir, DEFAULT_STUDY), OCTOBER, longest
    ).collect()
    assert_same_rows(
        actual, [row for row in expected_backtest(odd_dir) if row[1] <= longest]
    )


def test_ties_duplicates_and_nulls_with_channels_indexed_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    channels = ["z", "B", "a", "é", "～", "\U0001f600", "-1", "10", "9"]
    tied = [make_hit("tied", OCTOBER, channel) for channel in channels]
    sequential = [
        make_hit("apart", SEPTEMBER + n, channel)
        for n, channel in enumerate(sorted(channels))
    ]
    duplicates = [
        make_hit("twice", timestamp, "a", goal=5) for timestamp in (SEPTEMBER, OCTOBER)
    ] * 2
    unusable = [
        make_hit(None, OCTOBER),
        make_hit("x", None),
        make_hit("x", OCTOBER, None),
        make_hit("x", OCTOBER, ""),
    ]
    other_projects = [
        make_hit("x", OCTOBER, projectid=None),
        make_hit("x", OCTOBER, projectid=3),
    ]
    other_projects += [make_hit("x", SEPTEMBER, projectid=4)]
    data_dir = write_data_dir(
        tmp_path,
        hits_current=tied + sequential + duplicates + unusable + other_projects,
    )
    actual = journey_memory_backtest(spark, data_dir).collect()
    assert_same_rows(actual, expected_backtest(data_dir))
    assert {row.projectid for row in actual} == {2, 3}


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert journey_memory_backtest(spark, empty_dir).collect() == []
