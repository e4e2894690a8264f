"""Check sketch and bootstrap estimates against exact values, within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.made_up import DAY_MS, OCTOBER
from touchtrail.operators.sketches import (
    estimate_audience_overlap,
    estimate_rolling_reach,
)
from touchtrail.plans.attribution import approx_lag_quantiles, attribution_intervals
from touchtrail.plans.clients import approx_audience_overlap, approx_rolling_reach


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_rolling_reach(spark, data_dir):
    clients = defaultdict(list)
    for hit in brute_force.usable_hits(data_dir):
        day = date(1970, 1, 1) + timedelta(hit["hittimestamp"] // DAY_MS)
        clients[hit["projectid"], hit["channel"], day].append(hit["clientid"])
    rows = approx_rolling_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(clients)
    for project, channel, day, hit_count, day_reach, reach_28d in rows:
        daily_clients = [
            clients.get((project, channel, day - timedelta(offset)), [])
            for offset in range(28)
        ]
        exact_1d = len(set(daily_clients[0]))
        exact_28d = len(set().union(*daily_clients))
        assert hit_count == len(daily_clients[0])
        assert is_close(day_reach, exact_1d, exact_1d) and is_close(
            reach_28d, exact_28d, exact_28d
        )


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(lambda: defaultdict(list))
    for hit in brute_force.usable_hits(data_dir):
        audiences[hit["projectid"]][hit["channel"]].append(hit["clientid"])
    pairs = []
    for project, channels in audiences.items():
        total_hits = sum(map(len, channels.values()))
        major_channels = sorted(
            name
            for name, clients in channels.items()
            if 100 * len(clients) >= total_hits
        )
        pairs += [(project, *pair) for pair in combinations(major_channels, 2)]
    rows = approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(pairs)
    for project, channel_a, channel_b, approx_union, approx_overlap in rows:
        clients_a = set(audiences[project][channel_a])
        clients_b = set(audiences[project][channel_b])
        union = len(clients_a | clients_b)
        assert 0 <= approx_overlap <= approx_union
        assert is_close(approx_union, union, union) and is_close(
            approx_overlap, len(clients_a & clients_b), union
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    hits = spark.range(200_000).selectExpr(
        "2L AS projectid",
        "if(id < 100000, 'a', 'b') AS channel",
        "string(id % 160000) AS clientid",
        f"{OCTOBER} + id % 2 * {DAY_MS} AS hittimestamp",
    )
    (pair,) = estimate_audience_overlap(hits).collect()
    assert is_close(pair.either_clients, 160_000, 160_000)
    assert is_close(pair.both_clients, 40_000, 160_000)
    for row in estimate_rolling_reach(hits).collect():
        assert is_close(row.day_reach, 50_000, 50_000)
        assert is_close(row.reach_28d, 50_000 * row.day.day, 50_000 * row.day.day)


def test_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    for journey in brute_force.journeys(data_dir):
        for touch in journey.touches[:-1] if journey.converted else ():
            lags[journey.project, touch.channel].append(
                journey.touches[-1].time - touch.time
            )
    rows = approx_lag_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(lags)
    for project, channel, touch_count, *estimates in rows:
        exact = np.array(lags[project, channel])
        assert touch_count == len(exact) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in exact
            assert (exact < estimate).mean() <= quantile + 0.005
            assert (exact <= estimate).mean() >= quantile - 0.005


def test_bootstrap_standard_errors_reflect_between_client_variance(spark, data_dir):
    credits = defaultdict(Counter)
    clients = defaultdict(set)
    for journey in brute_force.journeys(data_dir):
        clients[journey.project].add(journey.client)
        for channel in journey.channels if journey.converted else ():
            credits[journey.project, channel][journey.client] += 1 / len(
                journey.touches
            )
    rows = attribution_intervals(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(credits)
    within_bounds = []
    for project, channel, credit, std_error, low, high in rows:
        client_credits = credits[project, channel].values()
        sum_squares = sum(share**2 for share in client_credits)
        expected_error = math.sqrt(
            max(sum_squares - credit**2 / len(clients[project]), 0)
        )
        assert credit == pytest.approx(sum(client_credits), rel=1e-9)
        assert 0 <= low <= high
        error_in_range = (
            0.75 * expected_error <= std_error <= 1.25 * math.sqrt(sum_squares)
        )
        within_bounds.append(error_in_range and low <= credit <= high)
    assert np.mean(within_bounds) >= 0.95


def test_bootstrap_is_independent_of_partitioning(spark, odd_dir, configure):
    baseline = sorted(attribution_intervals(spark, odd_dir).collect())
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(attribution_intervals(spark, odd_dir).collect()) == baseline
