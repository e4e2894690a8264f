"""Check trained models for held-out accuracy, optimality and recovery of simulated effects."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, read_report_rows
from tests.made_up import (
    DAY_MS,
    HOUR_MS,
    JULY,
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    make_ad_hit,
    make_hit,
    write_data_dir,
)
from touchtrail.models.logistic import fit_channel_effects
from touchtrail.operators.skew import Lookup
from touchtrail.plans import learning
from touchtrail.plans.inputs import read_steps
from touchtrail.study import DEFAULT_STUDY


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def copy_hits_before(data_dir, cutoff_ms, output_dir):
    """Copy the hit tables to ``output_dir``, keeping only hits before ``cutoff_ms``."""
    cutoff_filter = [("hittimestamp", "<", cutoff_ms)]
    tables = {
        table: pq.read_table(
            f"{data_dir}/{table}.parquet", filters=cutoff_filter
        ).to_pylist()
        for table in ("hits_history", "hits_current")
    }
    return write_data_dir(output_dir, **tables)


def load_client_touches(data_dir):
    touches = defaultdict(list)
    for journey in brute_force.journeys(data_dir):
        touches[journey.project, journey.client] += journey.touches
    return touches


class TestPropensity:
    def test_holdout_auc_beats_touch_count_baseline(self, spark, small_dir, tmp_path):
        rows = learning.conversion_propensity(spark, small_dir, str(tmp_path)).collect()
        expected = [
            (
                *client,
                recent_count,
                any(touch.converts for touch in touches if touch.time >= OCTOBER),
            )
            for client, touches in load_client_touches(small_dir).items()
            if (
                recent_count := sum(
                    SEPTEMBER <= touch.time < OCTOBER for touch in touches
                )
            )
        ]
        assert_same_rows([row[:4] for row in rows], expected)
        _, _, touches, labels, scores = zip(*rows, strict=True)
        assert 0 <= min(scores) and max(scores) <= 1
        model_auc = area_under_curve(scores, labels)
        baseline_auc = area_under_curve(touches, labels)
        assert model_auc >= baseline_auc + 0.05
        reported = {
            line[0]: float(line[-1])
            for line in read_report_rows(tmp_path / "quality")[1:]
        }
        assert reported == pytest.approx(
            {"score": model_auc, "recent_touches": baseline_auc}, abs=1e-3
        )
        assert (tmp_path / "model" / "metadata").is_dir()

    def test_future_hits_do_not_leak_into_scores(self, spark, odd_dir, tmp_path):
        def collect_scores(data_dir):
            return (
                learning.conversion_propensity(spark, data_dir)
                .drop("converted")
                .collect()
            )

        assert_same_rows(
            collect_scores(copy_hits_before(odd_dir, OCTOBER, tmp_path)),
            collect_scores(odd_dir),
        )


class TestNextChannel:
    def test_predictions_beat_popularity_baseline(self, spark, small_dir, tmp_path):
        transitions, popularity = [], defaultdict(Counter)
        for journey in brute_force.journeys(small_dir):
            training_channels = (
                touch.channel for touch in journey.touches if touch.time < OCTOBER
            )
            popularity[journey.project].update(training_channels)
            for step, (previous, touch) in enumerate(
                pairwise(journey.touches), start=2
            ):
                if touch.time >= OCTOBER and touch.channel != previous.channel:
                    transitions.append(
                        (*journey[:3], step, previous.channel, touch.channel)
                    )
        ranked = {
            p: sorted(n, key=lambda c, n=n: (-n[c], c))[:4]
            for p, n in popularity.items()
        }

        rows = learning.next_channel_prediction(
            spark, small_dir, str(tmp_path)
        ).collect()
        assert_same_rows([row[:6] for row in rows], transitions)
        correct = []
        for row in rows:
            assert (
                len(set(row.predicted) - {row.from_channel}) == len(row.predicted) <= 3
            )
            most_popular = [c for c in ranked[row.projectid] if c != row.from_channel][
                :3
            ]
            correct.append((row.channel in row.predicted, row.channel in most_popular))
        model_accuracy, baseline_accuracy = np.mean(correct, axis=0)
        assert model_accuracy > baseline_accuracy
        reported = list(map(float, read_report_rows(tmp_path / "quality")[1]))
        assert reported == pytest.approx([len(rows), model_accuracy, baseline_accuracy])

    def test_future_hits_do_not_leak_into_predictions(self, spark, odd_dir, tmp_path):
        def collect_predictions(data_dir):
            rows = learning.next_channel_prediction(spark, data_dir).collect()
            return {row[:4]: row.predicted for row in rows}

        before_cutoff = collect_predictions(
            copy_hits_before(odd_dir, OCTOBER + 10 * DAY_MS, tmp_path)
        )
        assert (
            before_cutoff
            and before_cutoff.items() <= collect_predictions(odd_dir).items()
        )

    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_training_transitions_are_not_joined_individually(
        self, spark, tmp_path, monkeypatch
    ):
        join_row_counts, original_join = [], Lookup.join

        def join_spy(lookup, df, *args):
            join_row_counts.append(df.count())
            return original_join(lookup, df, *args)

        monkeypatch.setattr(Lookup, "join", join_spy)
        hits = [
            make_hit(str(n), SEPTEMBER + k, c)
            for n in range(50)
            for k, c in enumerate("abcab")
        ]
        hits += [
            make_hit("new", OCTOBER + k, channel) for k, channel in enumerate("aba")
        ]
        predictions = learning.next_channel_prediction(
            spark, write_data_dir(tmp_path, hits_current=hits)
        )
        assert {row.step: row.predicted for row in predictions.collect()} == {
            2: ["b", "c"],
            3: ["c", "a"],
        }
        assert sum(join_row_counts) < 20


class TestSegments:
    @pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
    def test_segments_are_converged_k_means_clusters(
        self, spark, request, tmp_path, folder
    ):
        data_dir = request.getfixturevalue(folder)
        timelines = load_client_touches(data_dir).items()
        channel_counts = {
            client: Counter(t.channel for t in touches) for client, touches in timelines
        }
        totals = Counter(touch.channel for _, touches in timelines for touch in touches)
        top_channels = sorted(totals, key=lambda channel: (-totals[channel], channel))[
            :20
        ]
        rows = learning.client_segments(spark, data_dir, str(tmp_path)).collect()
        expected = [
            (*client, counts.total()) for client, counts in channel_counts.items()
        ]
        assert_same_rows([row[:3] for row in rows], expected)

        top_shares = np.array(
            [
                [channel_counts[row[:2]][c] / row.touches for c in top_channels]
                for row in rows
            ]
        )
        features = np.column_stack([top_shares, 1 - top_shares.sum(axis=1)])
        segments = np.array([row.segment for row in rows])

        def compute_inertia(labels):
            clusters = (features[labels == label] for label in set(labels))
            return sum(
                ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
            )

        assert set(segments) == set(range(8))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(8)]
        )
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.9
        assert compute_inertia(segments) <= compute_inertia(
            top_shares[:, :8].argmax(axis=1)
        )
        sizes = {
            int(line[0]): int(line[1])
            for line in read_report_rows(tmp_path / "profiles")[1:]
        }
        assert sizes == Counter(segments)

    def test_two_channels_can_still_fill_eight_segments(self, spark, tmp_path):
        hits = [
            make_hit(str(n), OCTOBER, "ab"[k < n]) for n in range(10) for k in range(10)
        ]
        rows = learning.client_segments(
            spark, write_data_dir(tmp_path, hits_current=hits)
        ).collect()
        assert {row.segment for row in rows} == set(range(8))


class TestChannelEffects:
    @staticmethod
    def assert_optimal(rows, data_dir):
        fits = defaultdict(list)
        for row in rows:
            fits[row.projectid].append(row)
        projects = brute_force.load_journeys_by_project(data_dir)
        two_class_projects = {
            p
            for p, journeys in projects.items()
            if len({j.converted for j in journeys}) > 1
        }
        assert set(fits) == two_class_projects
        for project, fit in fits.items():
            channel_sets = [{None, *journey.channels} for journey in projects[project]]
            assert Counter(row.channel for row in fit) == Counter(
                set().union(*channel_sets)
            )
            features = np.array(
                [[row.channel in channels for row in fit] for channels in channel_sets]
            )
            assert features.sum(axis=0).tolist() == [row.journeys for row in fit]
            labels = np.array([journey.converted for journey in projects[project]])
            ridge = np.array([0.001 * (row.channel is not None) for row in fit])
            fitted_weights = np.array([row.weight for row in fit])
            optimal_weights = np.zeros(len(fit))
            for _ in range(30):
                probs = 1 / (1 + np.exp(-(features @ optimal_weights)))
                gradient = (
                    features.T @ (probs - labels) / len(labels)
                    + ridge * optimal_weights
                )
                hessian = (features.T * probs * (1 - probs)) @ features / len(labels)
                optimal_weights -= np.linalg.solve(hessian + np.diag(ridge), gradient)
            weights = np.stack([fitted_weights, optimal_weights])
            margins = weights @ features.T
            losses = (np.logaddexp(0, margins) - labels * margins).mean(axis=1)
            fitted_loss, optimal_loss = losses + (ridge * weights**2).sum(axis=1) / 2
            assert optimal_loss - 1e-12 <= fitted_loss <= optimal_loss + 1e-5

    def test_weights_minimise_the_objective(self, spark, small_dir):
        rows = learning.logistic_channel_effects(spark, small_dir).collect()
        self.assert_optimal(rows, small_dir)

    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_weights_are_joined_when_too_large_to_broadcast(self, spark, odd_dir):
        steps = read_steps(spark, odd_dir, DEFAULT_STUDY)
        self.assert_optimal(fit_channel_effects(steps).collect(), odd_dir)


def test_embeddings_match_rare_channel_to_common_channel_with_same_context(
    spark, tmp_path
):
    paths = [("banner", "search", "shop")] * 60 + [("letter", "offer", "call")] * 60
    paths += [("rare banner", "search", "shop")] * 6 + [
        ("letter", "rare offer", "call")
    ] * 6
    paths += [(f"filler {n}",) for n in range(14)] * 10
    hits = [
        make_hit(
            str(client), OCTOBER + step, channel, goal=5 if channel == "shop" else None
        )
        for client, path in enumerate(paths)
        for step, channel in enumerate(path)
    ]
    rows = learning.channel_embeddings(
        spark, write_data_dir(tmp_path, hits_current=hits)
    ).collect()
    representatives = {row.channel: row.plays_role_of for row in rows}
    assert (representatives["rare banner"], representatives["rare offer"]) == (
        "banner",
        "offer",
    )
    assert {row.channel: row.touches for row in rows} == Counter(
        c for path in paths for c in path
    )
    assert [np.linalg.norm(row.vector) for row in rows] == pytest.approx(
        [1] * len(rows)
    )


def test_embeddings_find_cluster_of_only_rare_channels(spark, tmp_path):
    paths = [(f"banner {n}", "shop") for n in range(300)] * 9
    paths += [(f"forum {n}", "manual") for n in range(20)] * 4
    hits = [
        make_hit(str(client), OCTOBER + step, channel)
        for client, path in enumerate(paths)
        for step, channel in enumerate(path[:: 1 if path[1] == "shop" else -1])
    ]
    rows = learning.channel_embeddings(
        spark, write_data_dir(tmp_path, hits_current=hits)
    ).collect()
    assert {row.plays_role_of for row in rows if row.channel.startswith("forum")} == {
        "forum 0"
    }


def test_hazard_model_recovers_true_strengths_and_half_lives(spark, tmp_path):
    rng, hits = random.Random(5), []
    true_params = {"quick": (0.7, 2), "slow": (0.3, 72)}
    for client in range(4_000):
        channel = rng.choice(list(true_params))
        strength, half_life_hours = true_params[channel]
        hits.append(make_hit(str(client), JULY, channel))
        if (hazard_threshold := rng.expovariate(1)) < strength:
            lag_ms = (
                -np.log2(1 - hazard_threshold / strength) * half_life_hours * HOUR_MS
            )
            hits.append(
                make_hit(str(client), JULY + 1 + int(lag_ms), "checkout", goal=5)
            )
    data_dir = write_data_dir(tmp_path, hits_history=hits)
    fit = {
        row.channel: row
        for row in learning.decay_hazard_attribution(spark, data_dir).collect()
    }
    for channel, expected in true_params.items():
        actual = fit[channel].strength, fit[channel].half_life_hours
        assert actual == pytest.approx(expected, rel=0.25)
    assert fit["checkout"].credit == 0


def test_hazard_credit_sums_to_conversions_on_edge_case_rows(spark, odd_dir):
    credit = Counter()
    for row in learning.decay_hazard_attribution(spark, odd_dir).collect():
        credit[row.projectid] += row.credit
    projects = brute_force.load_journeys_by_project(odd_dir).items()
    conversions = {
        project: sum(j.converted for j in journeys) for project, journeys in projects
    }
    assert credit == pytest.approx(conversions)


@pytest.mark.parametrize(
    ("lag", "visit", "wait"),
    [
        (HOUR_MS, JULY, 0),
        (DAY_MS, JULY, 0),
        (8 * DAY_MS, JULY, 0),
        (DAY_MS, SEPTEMBER, 6 * DAY_MS),
        (HOUR_MS, NOVEMBER - DAY_MS, 0),
    ],
    ids=["an hour", "a day", "eight days", "staggered ads", "on the last day"],
)
def test_incrementality_separates_causal_effect_from_selection_bias(
    spark, tmp_path, lag, visit, wait
):
    rng, hits = random.Random(6), []
    for client in map(str, range(6_000)):
        is_high_intent = rng.random() < 0.3
        exposure_ms = visit + rng.randint(0, wait)
        is_targeted = rng.random() < (0.8 if is_high_intent else 0.1)
        is_treated = rng.random() < 0.3
        hits += [make_hit(client, visit)] * (10 if is_high_intent else 1)
        hits += [make_ad_hit(client, exposure_ms, "targeted")] * is_targeted
        hits += [
            make_ad_hit(client, exposure_ms, "persuasive"),
            make_hit(client, exposure_ms + 1),
        ] * is_treated
        if rng.random() < 0.05 + 0.4 * is_high_intent + 0.2 * is_treated:
            hits += [
                make_hit(client, exposure_ms + lag, goal=5),
                make_ad_hit(client, exposure_ms + lag + 1, "thanks"),
            ]
    data_dir = write_data_dir(tmp_path, hits_history=hits)
    lift = {
        row.placement: row
        for row in learning.ad_incrementality(spark, data_dir).collect()
    }
    for placement, effect in {"targeted": 0.0, "persuasive": 0.2}.items():
        row = lift[placement]
        assert row.matched_exposures >= 0.98 * row.exposures
        assert (
            abs(row.incremental_conversions - effect * row.exposures)
            <= 3 * row.std_error
        )
        assert row.std_error <= (0.05 if wait else 0.03) * row.exposures
        assert row.censored_exposures == (row.exposures if visit > OCTOBER else 0)
    assert (lift["thanks"].conversions, lift["thanks"].incremental_conversions) == (
        0,
        None,
    )


@pytest.mark.parametrize(
    "job", [learning.channel_embeddings, learning.ad_incrementality]
)
def test_estimates_are_finite_on_edge_case_rows(spark, odd_dir, job):
    values = [value for row in job(spark, odd_dir).collect() for value in row]
    assert np.isfinite(
        np.hstack([v for v in values if isinstance(v, (float, list))])
    ).all()
