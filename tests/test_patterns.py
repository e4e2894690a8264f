"""Test pattern mining and identity resolution against brute-force reference results."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import OCTOBER, make_hit, write_data_dir
from touchtrail.operators import patterns
from touchtrail.operators.identity import resolve_persons
from touchtrail.plans.journeys import frequent_channel_sets, frequent_subpaths
from touchtrail.settings import ROWS_PER_PART, ROWS_PER_TASK


def expected_subpaths(data_dir):
    for project, journeys in brute_force.load_journeys_by_project(data_dir).items():
        converted = [journey for journey in journeys if journey.converted]
        counts = Counter()
        for journey in converted:
            subpaths = {()}
            for channel in journey.channels:
                subpaths |= {
                    (*pattern, channel) for pattern in subpaths if len(pattern) < 4
                }
            counts.update(subpaths)
        for pattern, count in counts.items():
            if len(pattern) >= 2 and count >= 5 and 100 * count >= len(converted):
                yield project, *(*pattern, None, None)[:4], count, count / len(
                    converted
                )


def expected_channel_sets(data_dir):
    for project, journeys in brute_force.load_journeys_by_project(data_dir).items():
        counts, conversions = Counter(), Counter()
        for journey in journeys:
            channels = sorted(set(journey.channels))
            for size in range(1, len(channels) + 1):
                counts.update(combinations(channels, size))
                conversions.update(
                    combinations(channels, size) if journey.converted else ()
                )
        base_rate = sum(journey.converted for journey in journeys) / len(journeys)
        for channels, count in counts.items():
            if count >= 10 and 200 * count >= len(journeys):
                lift = conversions[channels] / count / base_rate if base_rate else None
                yield project, list(channels), count, conversions[channels], lift


def test_subpaths_match_brute_force_on_dirty_data(spark, odd_dir):
    actual = frequent_subpaths(spark, odd_dir).collect()
    assert any(row.channel_4 for row in actual)
    assert_same_rows(actual, expected_subpaths(odd_dir))


def test_reducing_long_journeys_preserves_subpaths(spark, tmp_path, configure):
    rng = random.Random(3)
    hits = [
        make_hit(str(client), OCTOBER + step, channel, goal=5 if step == 29 else None)
        for client in range(12)
        for step, channel in enumerate(rng.choices("abcdef", [12, 6, 2, 1, 1, 1], k=30))
    ]
    data_dir = write_data_dir(tmp_path, hits_current=hits)
    configure(ROWS_PER_PART.name, 10)
    assert_same_rows(
        frequent_subpaths(spark, data_dir).collect(), expected_subpaths(data_dir)
    )


def test_journey_reduction_limits_rows_per_task(
    spark, tmp_path, configure, monkeypatch
):
    calls, original = [], patterns._distinct_sequences

    def spy(steps, *aggregates):
        calls.append(
            (steps.rdd.getNumPartitions(), steps.filter("clientid = 'long'").count())
        )
        return original(steps, *aggregates)

    monkeypatch.setattr(patterns, "_distinct_sequences", spy)
    paths = {str(n): "abcab" for n in range(40)} | {"long": "ab" * 100}
    hits = [
        make_hit(client, OCTOBER + step, channel, goal=5 if step == len(path) else None)
        for client, path in paths.items()
        for step, channel in enumerate(path, start=1)
    ]
    data_dir = write_data_dir(tmp_path, hits_current=hits)
    configure(ROWS_PER_PART.name, 10)
    configure(ROWS_PER_TASK.name, 50)
    assert_same_rows(
        frequent_subpaths(spark, data_dir).collect(), expected_subpaths(data_dir)
    )
    assert calls == [(8, 8)]


def test_channel_sets_match_brute_force_on_dirty_data(spark, odd_dir):
    actual = frequent_channel_sets(spark, odd_dir).collect()
    assert max(len(row.channels) for row in actual) > 2
    assert_same_rows(actual, expected_channel_sets(odd_dir))


@pytest.mark.parametrize("shuffled", [False, True])
def test_large_chain_and_star_graphs_each_resolve_to_one_person(
    spark, shuffled, configure, capsys
):
    configure(ROWS_PER_PART.name, 3)
    chain = [f"chain{n:03}" for n in range(900)]
    if shuffled:
        random.Random(4).shuffle(chain)
    leaves = [f"ray{n:03}" for n in range(200)]
    edges = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("alone", "alone"),
        ("x", None),
    ]
    matches = [(2, *edge) for edge in edges] + [(3, "star", "chain007")]
    schema = "projectid bigint, clientid string, other_clientid string"
    persons = [
        (2, chain),
        (2, [*leaves, "star"]),
        (2, ["alone"]),
        (3, ["star", "chain007"]),
    ]
    resolved_df = resolve_persons(spark.createDataFrame(matches, schema))
    resolved_df.explain("cost")
    assert not re.search(
        r"E\+[0-9]{3}", capsys.readouterr().out
    ), "size estimates have run away"
    assert_same_rows(
        resolved_df.collect(),
        [
            (project, cookie, min(ids), len(ids))
            for project, ids in persons
            for cookie in ids
        ],
    )
