"""Check removal effects against a reference that re-solves the chain for each removed channel."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import OCTOBER, make_hit, write_data_dir
from touchtrail.models import markov
from touchtrail.models.absorbing import (
    BLOCK_CHANNELS,
    compute_removal_losses,
    compute_absorption_stats,
)
from touchtrail.plans.attribution import (
    channel_conversion_outlook,
    markov_removal_attribution,
)
from touchtrail.plans.inputs import read_steps, read_touches
from touchtrail.study import DEFAULT_STUDY


class ReferenceMarkovChain:
    """Markov chain fitted to paths, each a list of (history, channel) states and its outcome."""

    def __init__(self, paths):
        self.visits = Counter(state for states, _ in paths for state in states)
        self.states = list(self.visits)
        state_index = {state: n for n, state in enumerate(self.states)}
        num_states = len(self.states)
        self.moves = np.zeros((num_states, num_states))
        self.starts, self.closes = np.zeros((2, num_states))
        for states, converted in paths:
            self.starts[state_index[states[0]]] += 1
            self.closes[state_index[states[-1]]] += converted / self.visits[states[-1]]
            for source, target in pairwise(states):
                self.moves[state_index[source], state_index[target]] += (
                    1 / self.visits[source]
                )

    def solve(self, rewards, removed_channels=()):
        is_active = np.array(
            [channel not in removed_channels for _, channel in self.states]
        )
        return np.linalg.solve(
            np.eye(len(is_active)) - is_active[:, None] * self.moves,
            is_active * rewards,
        )

    def conversions(self, removed_channels=()):
        return float(self.starts @ self.solve(self.closes, removed_channels))


def first_order(journeys):
    return ReferenceMarkovChain(
        [
            ([("", c) for c in journey.channels], journey.converted)
            for journey in journeys
        ]
    )


def second_order(journeys):
    touch_counts = Counter(
        channel for journey in journeys for channel in journey.channels
    )
    pooled = {
        c: c if 100 * count >= touch_counts.total() else None
        for c, count in touch_counts.items()
    }
    paths = [
        (list(pairwise(["", *map(pooled.get, j.channels)])), j.converted)
        for j in journeys
    ]
    return ReferenceMarkovChain(paths)


def expected_credit(data_dir, build_chain):
    for project, journeys in brute_force.load_journeys_by_project(data_dir).items():
        if total_conversions := sum(journey.converted for journey in journeys):
            chain = build_chain(journeys)
            channels = {channel for _, channel in chain.states}
            effects = {
                c: 1 - chain.conversions([c]) / chain.conversions() for c in channels
            }
            for channel, effect in effects.items():
                yield project, channel, effect, total_conversions * effect / sum(
                    effects.values()
                )


@pytest.mark.parametrize("block_channels", [BLOCK_CHANNELS, 5])
def test_first_order_removal(spark, odd_dir, block_channels):
    credit = markov.compute_first_order_credit(
        read_steps(spark, odd_dir, DEFAULT_STUDY), block_channels
    )
    assert_same_rows(credit.collect(), expected_credit(odd_dir, first_order))


@pytest.mark.parametrize("block_channels", [BLOCK_CHANNELS, 3])
def test_second_order_removal(spark, odd_dir, block_channels):
    touches = read_touches(spark, odd_dir, DEFAULT_STUDY)
    credit = markov.compute_second_order_credit(touches, block_channels=block_channels)
    assert_same_rows(credit.collect(), expected_credit(odd_dir, second_order))


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
def test_conversion_outlook_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for project, journeys in brute_force.load_journeys_by_project(data_dir).items():
        chain = first_order(journeys)
        conversion_probs = chain.solve(chain.closes)
        remaining_touches = chain.solve(chain.moves.sum(axis=1))
        for n, state in enumerate(chain.states):
            values = float(conversion_probs[n]), float(remaining_touches[n])
            expected.append((project, state[1], chain.visits[state], *values))
    assert_same_rows(channel_conversion_outlook(spark, data_dir).collect(), expected)


def test_channels_with_no_path_to_conversion_score_exactly_zero(spark, tmp_path):
    hits = [make_hit("a", OCTOBER + n, channel) for n, channel in enumerate("sxyxyz")]
    hits += [make_hit("b", OCTOBER, "s"), make_hit("b", OCTOBER + 1, "buy", goal=5)]
    data_dir = write_data_dir(tmp_path, hits_current=hits)
    credit = markov_removal_attribution(spark, data_dir).collect()
    assert {row.channel for row in credit if row.removal_effect == 0} == set("xyz")
    outlook = channel_conversion_outlook(spark, data_dir).collect()
    assert {row.channel for row in outlook if row.conversion_chance == 0} == set("xyz")
    assert {row.channel for row in outlook if row.touches_to_come == 0} == {"z", "buy"}


def make_transitions(spark, num_states, next_state_expr, count_expr, conversions_expr):
    state_columns = "2L AS projectid", "string(id) AS channel", "id AS state"
    transition_columns = (
        f"{next_state_expr} AS next_state",
        f"{count_expr} AS moves",
        f"{conversions_expr} AS conversions",
    )
    return spark.range(num_states).selectExpr(*state_columns, *transition_columns)


def test_scales_to_20k_channels_without_dense_matrix(spark):
    """Each path visits two channels unique to it, and every second path converts."""
    transitions = make_transitions(
        spark, 20_000, "if(id % 2 = 0, id + 1, NULL)", "1L", "bigint(id % 4 = 1)"
    )
    losses = {
        int(row.channel): row.lost
        for row in compute_removal_losses(transitions).collect()
    }
    assert losses == pytest.approx(
        {n: float(n % 4 < 2) for n in range(20_000)}, abs=0, rel=1e-9
    )


def test_absorption_stats_for_long_cycle(spark):
    """A single crawler-like path cycles through 150 channels 50 times, then converts."""
    cycle = make_transitions(
        spark, 150, "(id + 1) % 150", "if(id = 149, 49L, 50L)", "0L"
    )
    conversion = make_transitions(spark, 150, "bigint(NULL)", "1L", "1L").filter(
        "state = 149"
    )
    for row in compute_absorption_stats(cycle.union(conversion)).collect():
        assert row.conversion_chance == pytest.approx(1, rel=1e-9)
        assert row.touches_to_come == pytest.approx(
            50 * 150 - 1 - int(row.channel), rel=1e-9
        )
