"""Test multi-step jobs against row-by-row reference implementations on dirty and sample data."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from math import ceil, log

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import Touch
from tests.comparing import assert_same_rows, read_report_rows
from tests.made_up import JULY, NOVEMBER, OCTOBER
from touchtrail.functions.text import BLANKS
from touchtrail.plans.learning import journey_memory_backtest
from touchtrail.plans.month_end import month_end_channel_returns
from touchtrail.sources.hits import HIT_COLUMNS, NUMBER_COLUMNS


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def hit_dedup_key(hit):
    goal = -1 if hit["goal"] is None else hit["goal"]
    return hit["projectid"], hit["clientid"], hit["hittimestamp"], hit["src"], goal


def load_merged_hits(data_dir):
    history, current = (
        Counter(
            tuple(map(row.get, HIT_COLUMNS)) for row in read_table_rows(data_dir, table)
        )
        for table in ("hits_history", "hits_current")
    )
    archive = [
        dict(zip(HIT_COLUMNS, row, strict=True))
        for row in (history | current).elements()
    ]
    latest_hits, lines = {}, read_table_rows(data_dir, "hit_deliveries")
    for line in sorted(lines, key=lambda line: (line["received_at"], line["line_id"])):
        trimmed = {
            n: line[n].strip(BLANKS) for n in NUMBER_COLUMNS if line[n] is not None
        }
        matches = {
            n: re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text)
            for n, text in trimmed.items()
        }
        if all(
            match and -(2**63) <= int(match[1]) < 2**63 for match in matches.values()
        ):
            hit = line | {name: int(match[1]) for name, match in matches.items()}
            latest_hits |= (
                {} if None in hit_dedup_key(hit) else {hit_dedup_key(hit): hit}
            )
    return [
        *latest_hits.values(),
        *(hit for hit in archive if hit_dedup_key(hit) not in latest_hits),
    ]


def load_cleaned_touches(data_dir):
    """Return touches by client and the set of clients excluded for excessive hit volume."""
    hits_by_client = defaultdict(list)
    hit_counts = defaultdict(list)
    for hit in load_merged_hits(data_dir):
        project, client, time, src, goal = hit_dedup_key(hit)
        channel = brute_force.get_channel(hit)
        if None not in (project, client, time, channel) and JULY <= time < NOVEMBER:
            hits_by_client[project, client].append((time, src, goal, channel))
    for (project, _), hits in sorted(
        hits_by_client.items(), key=lambda item: len(item[1])
    ):
        hit_counts[project].append(len(hits))
    cutoffs = {
        p: 3 * counts[ceil(99 * len(counts) / 100) - 1]
        for p, counts in hit_counts.items()
    }
    heavy_clients = {
        client
        for client, hits in hits_by_client.items()
        if len(hits) > cutoffs[client[0]]
    }

    def iter_touches(hits):
        conversions = {
            hit[:2]: hit[3] for hit in sorted(hits, reverse=True) if hit[2] == 5
        }
        for (time, src), channel in conversions.items():
            if not any(
                s != src and (time - 5_000, "") <= (t, s) < (time, src)
                for t, s in conversions
            ):
                yield Touch(time, True, channel)
        yield from (
            Touch(time, False, channel) for time, _, goal, channel in hits if goal == -1
        )

    return {
        client: [*iter_touches(hits_by_client[client])]
        for client in hits_by_client.keys() - heavy_clients
    }, heavy_clients


def expected_returns(data_dir):
    touches_by_client, heavy_clients = load_cleaned_touches(data_dir)
    parents, touches_by_person = {}, defaultdict(list)

    def find_root(cookie):
        while parents.get(cookie, cookie) != cookie:
            cookie = parents[cookie]
        return cookie

    for row in read_table_rows(data_dir, "cookie_matches"):
        left, right = (
            (row["projectid"], row[column]) for column in ("clientid", "other_clientid")
        )
        if None not in left + right and not {left, right} & heavy_clients:
            parents[find_root(left)] = find_root(right)
    for client, touches in touches_by_client.items():
        touches_by_person[find_root(client)] += touches

    totals = defaultdict(lambda: [0.0, 0])
    for journey in (
        j
        for person, touches in touches_by_person.items()
        for j in brute_force.split_journeys(*person, touches)
    ):
        month = f"{datetime.fromtimestamp(journey.touches[-1].time // 1000, UTC):%Y-%m}"
        for channel in journey.channels if journey.converted else ():
            totals[journey.project, month, channel][0] += 1 / len(journey.touches)
    cost_versions = sorted(
        read_table_rows(data_dir, "ad_costs"), key=lambda row: row["reported_at"]
    )
    for cost_row in {row["cost_id"]: row for row in cost_versions}.values():
        month = f"{cost_row['cost_date']:%Y-%m}"
        channel = (cost_row["channel"] or "").strip(BLANKS) or None
        if "2019-07" <= month <= "2019-10":
            totals[cost_row["projectid"], month, channel][1] += (
                cost_row["amount_cents"] or 0
            )

    goals = read_table_rows(data_dir, "project_goals")
    goal_values = {
        row["projectid"]: row["value_cents"] for row in goals if row["goal"] == 5
    }
    for key, (credit, cost) in totals.items():
        revenue = (
            None if goal_values.get(key[0]) is None else credit * goal_values[key[0]]
        )
        yield *key, credit, cost, revenue, (
            None if revenue is None or cost <= 0 else revenue / cost
        )


def expected_backtest(data_dir):
    for project, journeys in brute_force.load_journeys_by_project(data_dir).items():
        train_counts, test_samples = defaultdict(Counter), []
        for journey in journeys:
            padded = [None] * 4 + journey.channels
            for index, touch in enumerate(journey.touches, start=4):
                contexts = [tuple(padded[index - order : index]) for order in range(5)]
                if touch.time >= OCTOBER:
                    test_samples.append((contexts, touch[1:]))
                for context in contexts if touch.time < OCTOBER else ():
                    train_counts[context][touch[1:]] += 1
        probabilities = [
            0.5 / len({channel for j in journeys for channel in j.channels})
        ] * len(test_samples)
        for order in range(5 if test_samples else 0):
            context_counts = [
                (train_counts[contexts[order]], outcome)
                for contexts, outcome in test_samples
            ]
            probabilities = [
                (
                    (counts[outcome] + len(counts) * p) / (counts.total() + len(counts))
                    if counts
                    else p
                )
                for (counts, outcome), p in zip(
                    context_counts, probabilities, strict=True
                )
            ]
            unseen_count = sum(not counts for counts, _ in context_counts)
            yield project, order, len(test_samples), unseen_count, -sum(
                map(log, probabilities)
            ) / len(test_samples)


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
def test_month_end_returns_match_reference(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows = month_end_channel_returns(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(rows, expected_returns(data_dir))
    assert len(read_report_rows(tmp_path / "report")) == 1 + len(rows)
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .filter("reason LIKE 'malformed %'")
        .count()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_memory_backtest_matches_reference(spark, odd_dir):
    assert_same_rows(
        journey_memory_backtest(spark, odd_dir).collect(), expected_backtest(odd_dir)
    )
