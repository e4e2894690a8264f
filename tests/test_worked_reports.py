"""Test the path reports and each of their stages against hand-computed results for 17 hits."""

from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import (
    DAY_MS,
    JULY,
    NOVEMBER,
    OCTOBER,
    make_ad_hit,
    make_hit,
    make_request,
    write_data_dir,
)
from touchtrail.catalogue import discover_jobs
from touchtrail.functions.paths import PathNotation
from touchtrail.scope import DEFAULT_SCOPE

HITS = {
    "A1": make_hit("A", JULY + 31 * DAY_MS, "search", goal=5),
    "A2": make_hit("A", OCTOBER - 21 * DAY_MS, "portal"),
    "A3": make_ad_hit("A", OCTOBER + DAY_MS, "p1", "0", utm_medium="banner"),
    "A4": make_hit(
        "A", OCTOBER + 4 * DAY_MS, "direct", goal=5, ga_location="plan_plus"
    ),
    "A5": make_hit("A", OCTOBER + 5 * DAY_MS, "mail", goal=9),
    "A6": make_hit("A", OCTOBER + 6 * DAY_MS, "organic"),
    "A7": make_hit("A", NOVEMBER + DAY_MS, "late", goal=5),
    "B1": make_hit("B", OCTOBER + 2 * DAY_MS, "search"),
    "C1": make_ad_hit("C", OCTOBER + 9 * DAY_MS, "p2", None, goal=5, utm_source=None),
    "C2": make_hit("C", OCTOBER + 10 * DAY_MS, "direct", goal=5),
    "D1": make_hit("D", OCTOBER - 16 * DAY_MS, "search", goal=5),
    "D2": make_hit("D", OCTOBER + 14 * DAY_MS, "mail"),
    "E1": make_hit("E", OCTOBER + 11 * DAY_MS, "search", goal=5, projectid=3),
    "F1": make_hit("F", OCTOBER + 11 * DAY_MS, "search", goal=5, src="ga"),
    "G1": make_hit("G", JULY - DAY_MS, "search"),
    "G2": make_hit("G", NOVEMBER - 1, "direct", goal=5),
    "G3": make_hit("G", NOVEMBER, "mail"),
}
VIEW = "view:net / banner:p1"
CLICK = "click:null / null:p2"
CHANNEL_BY_HIT = {name: row["ga_sourcemedium"] for name, row in HITS.items()} | {
    "A3": VIEW,
    "C1": CLICK,
}
TIME_BY_HIT = {name: row["hittimestamp"] for name, row in HITS.items()}
MARK_BY_HIT = {
    name: "get@conv" if row["goal"] == 5 else "get@no_conv"
    for name, row in HITS.items()
}
LABEL_BY_HIT = {name: f"{CHANNEL_BY_HIT[name]}::_{MARK_BY_HIT[name]}" for name in HITS}

ALL_HITS = " ".join(HITS)
IN_SCOPE_HITS = "A1 A2 A3 A4 A6 B1 C1 C2 D1 D2 G2"
COHORT_HITS = "A1 A2 A3 A4 A6 C1 C2 G2"
EXPECTED_HITS_BY_JOB = {
    "scan_merge_schema": ALL_HITS,
    "hits_schema_merge": ALL_HITS,
    "union_history": ALL_HITS,
    "hits_typed": "A3 A4 A5 A6 A7 B1 C1 C2 D2 E1 F1 G2 G3",
    "filter_time_window": "A3 A4 A5 A6 B1 C1 C2 D2 E1 F1 G2",
    "filter_lookback_window": "A1 A2 A3 A4 A5 A6 B1 C1 C2 D1 D2 E1 F1 G2",
    "filter_project": ALL_HITS.replace("E1", ""),
    "filter_platform": ALL_HITS.replace("F1", ""),
    "filter_target_goal": "A1 A4 A7 C1 C2 D1 E1 F1 G2",
    "filter_product": "A4",
    "goal_scope": IN_SCOPE_HITS,
    "cohort_semi_join": COHORT_HITS,
    "cohort_history_extract": "A1 A2 A3 A4 A5 A6 A7 C1 C2 G1 G2 G3",
    "lookback_trim": "A2 A3 A4 A6 C1 C2 G2",
    "window_start_trim": "A3 A4 A6 A7 C1 C2 G2 G3",
}

JOURNEYS = [
    ("A", 1, "A2 A3 A4"),
    ("C", 1, "C1"),
    ("C", 2, "C2"),
    ("G", 1, "G2"),
    ("A", 2, "A6"),
]
LONG_PATH = f"portal=>{VIEW}=>direct"
FREQUENCIES = [("direct", 2), (LONG_PATH, 1), (CLICK, 1)]
TIMELINES = [
    ("A", LONG_PATH, f"{TIME_BY_HIT['A2']}=>{TIME_BY_HIT['A3']}=>{TIME_BY_HIT['A4']}"),
    ("C", CLICK, str(TIME_BY_HIT["C1"])),
    ("C", "direct", str(TIME_BY_HIT["C2"])),
    ("G", "direct", str(TIME_BY_HIT["G2"])),
]
SHARES = [
    ("direct", 2, None, 0.4),
    (f"{VIEW}=>direct", 1, None, 0.2),
    ("organic=>late", 1, None, 0.2),
    (CLICK, 1, None, 0.2),
    ("mail", None, 1, None),
]


def make_journey_rows(*formatters):
    return [
        (
            client,
            journey_number,
            *(
                [formatter(name) for name in hit_names.split()]
                for formatter in formatters
            ),
        )
        for client, journey_number, hit_names in JOURNEYS
    ]


EXPECTED_RESULTS = {
    "distinct_converters": [("A",), ("C",), ("G",)],
    "converter_cohort": [
        ("A", 1, TIME_BY_HIT["A4"], TIME_BY_HIT["A4"], True),
        ("C", 2, TIME_BY_HIT["C1"], TIME_BY_HIT["C2"], False),
        ("G", 1, TIME_BY_HIT["G2"], TIME_BY_HIT["G2"], False),
    ],
    "channel_label": [
        (n[0], TIME_BY_HIT[n], HITS[n]["goal"], CHANNEL_BY_HIT[n])
        for n in COHORT_HITS.split()
    ],
    "conversion_flag": [
        (n[0], CHANNEL_BY_HIT[n], MARK_BY_HIT[n], TIME_BY_HIT[n])
        for n in IN_SCOPE_HITS.split()
    ],
    "touch_label": [
        (n[0], LABEL_BY_HIT[n], TIME_BY_HIT[n]) for n in IN_SCOPE_HITS.split()
    ],
    "touch_record": [
        (n[0], LABEL_BY_HIT[n], TIME_BY_HIT[n]) for n in IN_SCOPE_HITS.split()
    ],
    "ordered_touches": [
        (n[0], position, TIME_BY_HIT[n], CHANNEL_BY_HIT[n], MARK_BY_HIT[n])
        for n, position in zip(
            COHORT_HITS.split(), [1, 2, 3, 4, 5, 1, 2, 1], strict=True
        )
    ],
    "client_touch_array": make_journey_rows(LABEL_BY_HIT.get, TIME_BY_HIT.get),
    "channel_sequence": make_journey_rows(LABEL_BY_HIT.get),
    "timestamp_label_sequence": make_journey_rows(
        lambda n: f"{TIME_BY_HIT[n]}::_{MARK_BY_HIT[n]}"
    ),
    "timestamp_sequence": make_journey_rows(lambda n: str(TIME_BY_HIT[n])),
    "success_paths": [
        ("A", 1, LONG_PATH),
        ("C", 1, CLICK),
        ("C", 2, "direct"),
        ("G", 1, "direct"),
    ],
    "fail_paths": [("A", 2, "organic")],
    "path_timeline": TIMELINES,
    "path_timeline_export": TIMELINES,
    "path_frequency": FREQUENCIES,
    "path_frequency_report": FREQUENCIES,
    "csv_report_roundtrip": FREQUENCIES,
    "request_batch_reports": [
        (request_id, *row) for request_id in (1, 2) for row in FREQUENCIES
    ],
    "request_validation": [
        (1, "ok", OCTOBER, NOVEMBER, "out/2_2019-10-01_2019-11-01_null_5", True),
        (2, "ok", OCTOBER, NOVEMBER, "out/2_2019-10-01_2019-11-01_null_5", False),
        (3, "bad_date", None, None, None, None),
    ],
    "window_only_path_report": [("direct", 2), (f"{VIEW}=>direct", 1), (CLICK, 1)],
    "product_path_report": [("direct", 1)],
    "path_share_report": SHARES,
    "path_status_pivot": [row[:3] for row in SHARES],
    "path_status": [(True, "direct"), *((bool(row[1]), row[0]) for row in SHARES)],
    "total_conversions": [(5,)],
    "lookback_share_report": [
        *((path, count, None, count / 4) for path, count in FREQUENCIES),
        ("organic", None, 1, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("worked"),
        hits_history=[row for row in HITS.values() if row["hittimestamp"] < OCTOBER],
        hits_current=[row for row in HITS.values() if row["hittimestamp"] >= OCTOBER],
        report_requests=[
            make_request(1),
            make_request(2),
            make_request(3, date_start="2019-09-31"),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_HITS_BY_JOB)
def test_job_returns_expected_hits(spark, folder, name):
    actual_hits = (
        discover_jobs()[name](spark, folder)
        .select("clientid", "hittimestamp")
        .collect()
    )
    assert_same_rows(
        actual_hits,
        [(n[0], TIME_BY_HIT[n]) for n in EXPECTED_HITS_BY_JOB[name].split()],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_results(spark, folder, name):
    assert_same_rows(
        discover_jobs()[name](spark, folder).collect(), EXPECTED_RESULTS[name]
    )


def test_custom_separator_and_markers(spark, folder):
    def collect_column(job_name, column):
        scope = replace(DEFAULT_SCOPE, notation=PathNotation(".|\\E", "!", ""))
        return [
            row[column]
            for row in discover_jobs()[job_name](spark, folder, scope=scope).collect()
        ]

    assert f"portal.|\\E{VIEW}.|\\Edirect" in collect_column(
        "path_frequency_report", "user_path"
    )
    assert f"portal.|\\E{VIEW}.|\\Edirect" in collect_column(
        "path_share_report", "paths"
    )
    assert sorted(collect_column("timeline_csv_reload", "step")) == [1, 1, 1, 1, 2, 3]
    assert ["portal", VIEW, "direct!"] in collect_column("channel_sequence", "seq")
