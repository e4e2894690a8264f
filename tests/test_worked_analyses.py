"""Test the all-project analyses against hand-calculated results, including boundary cases."""

from datetime import UTC, date, datetime, timedelta
from math import log

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import (
    DAY_MS,
    HOUR_MS,
    JULY,
    OCTOBER,
    SEPTEMBER,
    make_ad_hit,
    make_hit,
    make_raw_line,
    write_data_dir,
)
from touchtrail.catalogue import discover_jobs
from touchtrail.functions.channels import DIRECT_CHANNEL as DIRECT

WEEK, HALF_HOUR = 7 * DAY_MS, HOUR_MS // 2
CLICK = "click:net / null:p1"
VIEW = "view:net / null:p1"
LONG_PATH = f"a=>a=>{DIRECT}"

# Converted: a=>b twice, and a=>a=>direct. Open: c after two conversions, and c without any.
HITS = [
    make_hit("ann", SEPTEMBER, "a", ga_location="card"),
    make_hit("ann", SEPTEMBER + WEEK, "b", goal=5, ga_location="card"),
    make_hit("ann", OCTOBER, "a", ga_location="loan"),
    make_hit("ann", OCTOBER + WEEK, "a", ga_location="card"),
    make_hit("ann", OCTOBER + 2 * WEEK, DIRECT, goal=5, ga_location="card"),
    make_hit("ann", OCTOBER + 20 * DAY_MS, "c"),
    make_hit("bob", OCTOBER, "a", ga_location="card"),
    make_hit("bob", OCTOBER + WEEK, "b", goal=5, ga_location="card"),
    make_hit("cy", OCTOBER + 20 * DAY_MS, "c"),
]

# Expected rows by job name, without the leading projectid column.
EXPECTED_RESULTS = {
    "path_conversion_rates": [
        ("a=>b", 2, 0, 0, 1.0),
        (LONG_PATH, 1, 0, 0, 1.0),
        ("c", 0, 1, 1, 0.0),
    ],
    "top_paths": [(1, "a=>b", 2, 2, 2 / 3, 2 / 3), (2, LONG_PATH, 1, 1, 1 / 3, 1.0)],
    "screened_path_report": [("a=>b", 2, 2, 2 / 3), (LONG_PATH, 1, 1, 1 / 3)],
    "stitched_path_report": [("a=>b", 2, 0), (LONG_PATH, 1, 0)],
    "collapsed_path_report": [
        ("a=>b", 2, 0, 4),
        (f"a=>{DIRECT}", 1, 0, 3),
        ("c", 0, 2, 2),
    ],
    "sql_marked_paths": [
        ("a[-] | b[+]", 2),
        (f"a[-] | a[-] | {DIRECT}[+]", 1),
        ("c[-]", 2),
    ],
    "path_month_change": [
        ("a=>b", 1, 1, 1.0, 0.5, "down"),
        (LONG_PATH, 0, 1, 0.0, 0.5, "new"),
    ],
    "monthly_report_backfill": [
        ("2019-09", "a=>b", 1, 1, 1.0),
        ("2019-10", "a=>b", 1, 1, 0.5),
        ("2019-10", LONG_PATH, 1, 1, 0.5),
    ],
    "path_length_distribution": [
        (1, 0, 2, 0.0, 0.0, None),
        (2, 2, 0, 1.0, 2 / 3, WEEK),
        (3, 1, 0, 1.0, 1.0, 2 * WEEK),
    ],
    "path_flow_steps": [
        (0, "a", "b", 2),
        (0, "a", DIRECT, 1),
        (1, None, "a", 2),
        (1, "a", "a", 1),
        (2, None, "a", 1),
    ],
    "lookback_sensitivity": [
        (1, "b", 2, 2, 2),
        (1, DIRECT, 1, 1, 1),
        (7, "a", 3, 1, 6),
        (30, "a", 3, 0, 7),
        (90, "a", 3, 0, 7),
    ],
    "conversion_lag_curve": [(7, 2, 0, 5, 0.6), (11, 0, 2, 3, 0.6), (14, 1, 0, 1, 0.0)],
    "all_product_paths": [
        ("card", "a=>b", 2, 2 / 3),
        ("card", f"a=>{DIRECT}", 1, 1 / 3),
    ],
    "retargeting_audience": [("cy", 1, OCTOBER + 20 * DAY_MS, "c", 0)],
    "repeat_conversion_cohorts": [
        (date(2019, 9, 2), "a", 0, 1, 1, 1.0),
        (date(2019, 9, 2), "a", 6, 1, 1, 1.0),
        (date(2019, 10, 7), "a", 0, 1, 1, 1.0),
    ],
    "first_last_assist_attribution": [
        ("a", 3, 0, 3, None),
        ("b", 0, 2, 0, 0.0),
        (DIRECT, 0, 1, 0, 0.0),
    ],
    "last_non_direct_attribution": [
        ("ann", 1, SEPTEMBER + WEEK, "b", SEPTEMBER + WEEK, 0),
        ("ann", 2, OCTOBER + 2 * WEEK, "a", OCTOBER + WEEK, 1),
        ("bob", 1, OCTOBER + WEEK, "b", OCTOBER + WEEK, 0),
    ],
    "linear_attribution": [
        *(
            (date(2019, month, 8), channel, 0.5, 1)
            for month in (9, 10)
            for channel in "ab"
        ),
        (date(2019, 10, 15), "a", 2 / 3, 1),
        (date(2019, 10, 15), DIRECT, 1 / 3, 1),
    ],
    "position_based_attribution": [("a", 1.6), ("b", 1.0), (DIRECT, 0.4)],
    "time_decay_attribution": [("a", 2 / 3 + 3 / 7), ("b", 4 / 3), (DIRECT, 4 / 7)],
    "shapley_attribution": [("a", 1.5, 1 / 2), ("b", 1.0, 1 / 3), (DIRECT, 0.5, 1 / 6)],
    "attribution_rule_comparison": [
        ("a", 3, 0, 5 / 3, 1.6, 2 / 3 + 3 / 7, 1.5, 3.0),
        ("b", 0, 2, 1.0, 1.0, 4 / 3, 1.0, 2.0),
        (DIRECT, 0, 1, 1 / 3, 0.4, 4 / 7, 0.5, 1.0),
    ],
    "product_halo_attribution": [
        ("card", "card", 8 / 3, 8 / 9),
        ("card", "loan", 1 / 3, 1 / 9),
    ],
    "goal_value_attribution": [
        (5, "a", "goal", 5 / 3, 500.0),
        (5, "b", "goal", 1.0, 300.0),
        (5, DIRECT, "goal", 1 / 3, 100.0),
    ],
    "channel_transitions": [
        (None, "channel", "a", 3, 0.6),
        (None, "channel", "c", 2, 0.4),
        ("a", "channel", "a", 1, 0.25),
        ("a", "channel", "b", 2, 0.5),
        ("a", "channel", DIRECT, 1, 0.25),
        ("b", "conversion", None, 2, 1.0),
        (DIRECT, "conversion", None, 1, 1.0),
        ("c", "drop", None, 2, 1.0),
    ],
}


def goal(number, funnel_step=None, value_cents=None):
    row = {"projectid": 2, "goal": number, "goal_name": "goal"}
    return row | {"funnel_step": funnel_step, "value_cents": value_cents}


def make_cost_row(cost_id, cost_date, channel, amount_cents, version=0):
    row = {
        "cost_id": cost_id,
        "projectid": 2,
        "cost_date": cost_date,
        "channel": channel,
    }
    return row | {
        "amount_cents": amount_cents,
        "reported_at": datetime(2019, 11, 5, version, tzinfo=UTC),
    }


def match(client_id, other_client_id):
    row = {"projectid": 2, "clientid": client_id, "other_clientid": other_client_id}
    return row | {"matched_at": datetime(2019, 10, 1, tzinfo=UTC)}


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a job on the given tables and collects rows without projectid."""

    def run_job(name, hits=(), **tables):
        data_dir = write_data_dir(
            tmp_path_factory.mktemp("worked"), hits_current=hits, **tables
        )
        return discover_jobs()[name](spark, data_dir).drop("projectid").collect()

    return run_job


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows_for_sample_journeys(answer, name):
    assert_same_rows(
        answer(name, HITS, project_goals=[goal(5, value_cents=300)]),
        EXPECTED_RESULTS[name],
    )


def test_rollup_counts_distinct_clients_at_each_level(answer):
    totals = {row[:3]: row[3:] for row in answer("channel_rollup", HITS)}
    assert totals[None, None, None] == totals["bq", None, None] == (9, 3, 3, 2)
    assert totals[None, None, "2019-09"] == (2, 1, 1, 1)
    assert totals[None, None, "2019-10"] == (7, 2, 3, 2)
    assert totals["bq", "a", None] == (4, 0, 2, 0) and len(totals) == 16


def test_median_lag_uses_lower_median_for_even_count(answer):
    hits = [make_hit(str(lag), OCTOBER) for lag in (10, 20, 30, 40)]
    hits += [make_hit(str(lag), OCTOBER + lag, goal=5) for lag in (10, 20, 30, 40)]
    assert answer("path_length_distribution", hits)[0].median_lag_ms == 20


def test_heavy_paths_are_compared_as_strings(answer):
    paths = [["a", "b"], ["a=>b"], ["b", "a"], *([f"rare {n}"] for n in range(1_500))]
    hits = [
        make_hit(str(n), OCTOBER + k, c)
        for n, path in enumerate(paths)
        for k, c in enumerate(path)
    ]
    assert answer("approx_heavy_paths", hits) == [("a=>b", 2, 1_503)]


def test_session_continues_after_gap_of_exactly_thirty_minutes(answer):
    hits = [make_hit("a", OCTOBER - 1, channel) for channel in "yx"]
    hits += [
        make_hit("a", OCTOBER - 1 + HALF_HOUR, "w", goal=5),
        make_hit("a", OCTOBER + HOUR_MS, "z", goal=7),
    ]
    hits += [make_ad_hit("a", OCTOBER + HALF_HOUR + 5)]
    first_session = ("a", 1, OCTOBER - 1, OCTOBER - 1 + HALF_HOUR, 3, 1, "x")
    second_session = ("a", 2, OCTOBER + HOUR_MS, OCTOBER + HOUR_MS, 1, 0, "z")
    assert_same_rows(answer("client_sessions", hits), [first_session, second_session])


def test_cross_source_dedup_window_is_five_seconds_across_midnight(answer):
    hits = [make_hit(client, OCTOBER - 1, goal=5) for client in "aab"]
    hits += [
        make_hit(c, OCTOBER + ms, goal=5, src="ga")
        for c, ms in (("a", 4_999), ("b", 5_000))
    ]
    hits += [make_hit("c", OCTOBER, goal=5, src=src) for src in ("ga", "bq")]
    expected = [(date(2019, 9, 30), 3, 1, 0, 2), (date(2019, 10, 1), 4, 0, 2, 2)]
    assert_same_rows(answer("double_reported_conversions", hits), expected)


def test_attribution_window_is_thirty_days_for_clicks_and_seven_for_views(answer):
    hits = [make_hit(client, OCTOBER, goal=5) for client in "abc"]
    hits += [
        make_ad_hit("a", OCTOBER - 30 * DAY_MS),
        make_ad_hit("a", OCTOBER, kind="0"),
    ]
    hits += [
        make_ad_hit("b", OCTOBER - 30 * DAY_MS - 1),
        make_ad_hit("b", OCTOBER - WEEK, kind="0"),
    ]
    hits += [make_ad_hit("c", OCTOBER - WEEK - 1, kind="0")]
    attributed = [
        ("post_click", CLICK, 1, 30.0 * DAY_MS),
        ("post_view", VIEW, 1, 7.0 * DAY_MS),
    ]
    assert_same_rows(
        answer("view_through_conversions", hits), [*attributed, ("none", None, 1, None)]
    )


def test_ad_frequency_counts_only_views_before_first_conversion(answer):
    hits = [make_ad_hit(client, OCTOBER, kind="0") for client in "aabb"] + [
        make_hit("c", OCTOBER)
    ]
    hits += [make_hit("a", OCTOBER, goal=5), make_ad_hit("a", OCTOBER + 1, kind="0")]
    expected = [(0, 1, 0, 0.0, 3), (2, 2, 1, 0.5, 2)]
    assert_same_rows(answer("ad_frequency_response", hits), expected)


def test_funnel_allows_tied_timestamps_but_not_skipped_steps(answer):
    events = [
        ("tie", 0, 1),
        ("tie", 0, 3),
        ("slow", 0, 3),
        ("slow", 1, 1),
        ("slow", 9, 4),
    ]
    hits = [
        make_hit(c, OCTOBER + ms, goal=g)
        for c, ms, g in [*events, ("skip", 0, 1), ("skip", 1, 5)]
    ]
    actual = answer(
        "goal_funnel", hits, project_goals=map(goal, (1, 3, 4, 5), (10, 20, 20, 30))
    )
    assert_same_rows(
        actual, [(10, 3, None, None), (20, 2, 2 / 3, 4.0), (30, 0, 0.0, None)]
    )


def test_landing_matches_latest_click_within_thirty_minutes(answer):
    hits = [make_ad_hit(client, OCTOBER - 1) for client in "aabc"] + [
        make_ad_hit("c", OCTOBER - 1, "p2")
    ]
    hits += [
        make_hit("a", OCTOBER - 1 + HALF_HOUR, goal=9),
        make_hit("b", OCTOBER + HALF_HOUR),
    ]
    hits += [
        make_hit("c", OCTOBER - 1),
        make_ad_hit("d", OCTOBER, kind="0"),
        make_ad_hit("d", OCTOBER, goal=5),
    ]
    expected = [
        (CLICK, date(2019, 9, 30), 3, 1, 1, 1, 1 / 3, float(HALF_HOUR)),
        ("click:net / null:p2", date(2019, 9, 30), 1, 1, 0, 0, 1.0, 0.0),
    ]
    assert_same_rows(answer("click_landing_reconciliation", hits), expected)


def test_quality_profile_counts_issues_and_distinguishes_null_positions(answer):
    hits = [make_hit("a", OCTOBER, "x=>y", utm_source="t")] * 2 + [
        make_hit(None, None, None),
        make_hit("b", 0),
    ]
    hits += [make_hit("a", OCTOBER, "x=>y", utm_medium="t")]
    expected = [("hits_current", "bq", 5, 1, 1, 1, 1, 3, 1, 0, OCTOBER)]
    assert answer("hit_quality_profile", hits) == expected


def test_client_is_flagged_above_three_times_p99_hit_count(answer):
    hits = [make_hit(str(n), OCTOBER) for n in range(198)] + [
        make_hit("busy", OCTOBER)
    ] * 3
    hits += [make_hit("bot", OCTOBER + ms, goal=5) for ms in (-1, 0, 59_998, 59_999)]
    assert_same_rows(
        answer("heavy_client_screen", hits), [("bot", 4, 4 / 205, 4, 1, 2, 3)]
    )


def test_scope_waterfall_drops_one_hit_per_filter(answer):
    excluded = [
        make_hit("a", 0),
        make_hit("b", OCTOBER, projectid=3),
        make_hit("c", OCTOBER, src="ga"),
    ]
    excluded += [
        make_hit("d", OCTOBER, goal=9),
        make_hit(None, OCTOBER),
        make_hit("f", OCTOBER),
    ]
    converter_hits = [
        make_hit("g", JULY, goal=5),
        make_hit("g", OCTOBER + 1),
        make_hit("g", OCTOBER, goal=5),
    ]
    actual = sorted(answer("scope_waterfall", excluded + converter_hits))
    assert [row.hits for row in actual] == [9, 8, 7, 6, 5, 4, 3, 2, 1]
    assert [row.clients for row in actual] == [6, 5, 4, 3, 2, 2, 1, 1, 1]


def test_volume_monitor_flags_outage_on_export_overlap_day(answer):
    baseline_hits = [make_hit(str(n), OCTOBER - WEEK) for n in range(100)]
    outage_hits = [make_hit(str(n), OCTOBER) for n in range(40)]
    by_day = {
        r.day: r[2:]
        for r in answer(
            "platform_volume_monitor",
            outage_hits,
            hits_history=baseline_hits + outage_hits,
        )
    }
    assert by_day[date(2019, 10, 1)] == (40, 100, True)
    assert by_day[date(2019, 10, 8)] == (0, 70, True)


def test_delivery_lateness_buckets_distinct_lines_with_null_for_invalid_timestamps(
    answer,
):
    arrival_ms = OCTOBER + 35 * DAY_MS
    event_times = [
        arrival_ms + 5,
        arrival_ms - DAY_MS + 1,
        arrival_ms - DAY_MS,
        JULY - DAY_MS,
        arrival_ms // 1000,
        None,
    ]
    lines = [
        make_raw_line(n, 0, make_hit(None, time, goal=5))
        for n, time in enumerate(event_times)
    ]
    lines += [
        lines[0],
        make_raw_line(9, 0, make_hit("a", arrival_ms), hittimestamp="soon"),
    ]
    expected = [(0, 2, 2, 0.5), (1, 1, 1, 0.75), (128, 1, 1, 1.0), (None, 3, 2, None)]
    actual = answer("delivery_lateness", hit_deliveries=lines)
    assert_same_rows([row[1:] for row in actual], expected)


def test_restated_costs_use_only_latest_version(answer):
    september = date(2019, 9, 30)
    october = date(2019, 10, 1)
    costs = [
        make_cost_row(1, september, "a", 900),
        *[make_cost_row(1, october, " a", 500, version=1)] * 2,
    ]
    costs += [
        make_cost_row(2, october, "a", -100),
        make_cost_row(3, october, "", 7),
        make_cost_row(4, october, "a", 50),
    ]
    costs += [make_cost_row(4, date(2019, 11, 1), "a", 50, version=1)]
    hits = [make_hit(client, OCTOBER, "a", goal=5) for client in "xy"]
    expected = [("2019-10", "a", 400, 2.0, 200.0), ("2019-10", None, 7, 0.0, None)]
    assert_same_rows(
        answer("channel_cost_per_conversion", hits, ad_costs=costs), expected
    )


def test_spend_response_preserves_total_spend_and_adjusts_for_partial_last_week(answer):
    """The baseline is one conversion a day; in alternate weeks, 300 cents a day adds a second."""
    paid_days = [n for n in range(123) if n // 7 % 2]
    costs = [
        make_cost_row(n, date(2019, 7, 1) + timedelta(n), "good", 300)
        for n in paid_days
    ]
    costs += [make_cost_row(-1, date(2019, 8, 1), "wasted", 5_000)]
    hits = [
        make_hit("a", JULY + n * DAY_MS, "good", goal=5)
        for n in [*range(123), *paid_days]
    ]
    expected = [
        ("good", 9, 18_000, 183.0, 60 / 183, 300.0),
        ("wasted", 1, 5_000, 0.0, None, None),
    ]
    assert_same_rows(answer("channel_spend_response", hits, ad_costs=costs), expected)


def test_alias_map_normalizes_case_whitespace_and_unicode_but_preserves_accents(answer):
    spellings = [
        "café / cpc",
        "café / cpc",
        "CAFÉ /CPC",
        "cafe / cpc",
        "cafe\x1c/ cpc",
    ]
    costs = [
        make_cost_row(1, date(2019, 10, 1), " ｃafé/cpc", 70),
        make_cost_row(2, date(2019, 10, 1), None, 5),
    ]
    actual = answer(
        "channel_alias_map",
        [make_hit("a", OCTOBER, s) for s in spellings],
        ad_costs=costs,
    )
    expected = [(spellings[0], 2, 0), (spellings[2], 1, 0), ("ｃafé/cpc", 0, 70)]
    aliases = [
        (spelling, spellings[0], 3, hits, cents) for spelling, hits, cents in expected
    ]
    assert_same_rows(actual, [*aliases, *((s, s, 1, 1, 0) for s in spellings[3:])])


def test_memory_backtest_scores_only_touches_in_evaluation_window(answer):
    hits = [make_hit("x", SEPTEMBER, "a"), make_hit("x", SEPTEMBER + 1, "b", goal=5)]
    hits += [make_hit("x", OCTOBER, "b"), make_hit("x", OCTOBER + 1, "a")]
    # A non-converting b is unseen in training, so each known context halves its probability.
    # None of the non-empty contexts for a occur in training.
    expected = [
        (k, 2, int(k > 0), -(log(1 / 8 / 2**k) + log(3 / 8)) / 2) for k in range(5)
    ]
    assert_same_rows(answer("journey_memory_backtest", hits), expected)


def test_purge_retains_all_rows_for_person_with_any_active_cookie(spark, tmp_path):
    august = JULY + 31 * DAY_MS
    history = [
        make_hit(client, august - 1, adr_format="video")
        for client in ("kin", "gone", "gone", None)
    ]
    current = [
        make_hit("seen", august, None, goal=9),
        make_hit(None, august),
        make_hit("timeless", None),
    ]
    matches = [
        match("kin", "link"),
        match("seen", "link"),
        match("gone", "x"),
        match("seen", None),
    ]
    data_dir = write_data_dir(
        tmp_path, hits_history=history, hits_current=current, cookie_matches=matches
    )
    purge = discover_jobs()["inactive_client_purge"]
    output_dir = f"{tmp_path}/out"
    purge(spark, data_dir, output_dir, cutoff=date(2019, 1, 1))
    expected_hit_counts = [("hits_history", 4, 1, 3, 1), ("hits_current", 3, 2, 1, 1)]
    actual = purge(spark, data_dir, output_dir).drop("projectid").collect()
    assert_same_rows(actual, [*expected_hit_counts, ("cookie_matches", 4, 2, 2, 3)])
    retained_df = spark.read.parquet(f"{output_dir}/hits_history.parquet")
    assert retained_df.select("clientid", "adr_format").collect() == [("kin", "video")]
    assert {row.rows_erased for row in purge(spark, output_dir).collect()} == {0}
    with pytest.raises(ValueError, match="holds the input"):
        purge(spark, data_dir, data_dir)


def test_month_end_pipeline_applies_every_step(answer):
    overlap = make_hit("phone", OCTOBER, "ad")
    hits = [
        overlap,
        make_hit("desk", OCTOBER + 1, "typo"),
        *(make_hit(str(n), JULY) for n in range(400)),
    ]
    hits += [make_hit(str(n), JULY + 1) for n in range(400)]
    hits += [
        make_hit("desk", OCTOBER + 2, channel, goal=5) for channel in ("shop", "till")
    ]
    hits += [
        make_hit("desk", OCTOBER + 3, "echo", goal=5, src="ga"),
        make_hit("stranger", OCTOBER, "other"),
    ]
    hits += [make_hit("bot", OCTOBER + n * DAY_MS, "crawl", goal=5) for n in range(7)]
    lines = [
        make_raw_line(1, 0, make_hit("desk", OCTOBER + 1, "mail")),
        make_raw_line(2, 0, overlap, goal="?"),
    ]
    actual = answer(
        "month_end_channel_returns",
        hits,
        hits_history=[overlap],
        hit_deliveries=lines,
        cookie_matches=[
            match("phone", "desk"),
            match("desk", "bot"),
            match("bot", "stranger"),
        ],
        ad_costs=[
            make_cost_row(1, date(2019, 10, 9), "ad", 50),
            make_cost_row(2, date(2019, 9, 9), "ad", -5),
        ],
        project_goals=[goal(5, value_cents=300), goal(7, value_cents=1)],
    )
    unpaid = [
        ("2019-10", channel, 1 / 3, 0, 100.0, None) for channel in ("mail", "shop")
    ]
    paid = [
        ("2019-10", "ad", 1 / 3, 50, 100.0, 2.0),
        ("2019-09", "ad", 0.0, -5, 0.0, None),
    ]
    assert_same_rows(actual, unpaid + paid)
