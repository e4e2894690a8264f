"""Test data builders. All IDs, channels and corrupted values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchtrail.sources.hits import HIT_COLUMNS, NUMBER_COLUMNS
from touchtrail.sources.tables import SCHEMAS

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
JULY, SEPTEMBER, OCTOBER, NOVEMBER = (
    int(datetime(2019, month, 1, tzinfo=UTC).timestamp()) * 1000
    for month in (7, 9, 10, 11)
)

COMMON_CHANNELS = [
    "(direct) / (none)",
    "search / cpc",
    "search / organic",
    "letter / email",
]
EDGE_CASE_CHANNELS = [
    None,
    "",
    " \t",
    " search / cpc\n",
    " search / cpc",
    "Search / CPC",
    "null",
    "a=>b",
    'say "hi", \\ then\nleave',
    "café",
    "café",
    "～ wide",
    "\U0001f600 emoji",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 2 ",
    "002",
    "+5",
    "5.0",
    "5.",
    ".5",
    "NaN",
    "1e3",
    "５",
    "9" * 20,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
_EXTRA_COLUMNS = {
    "hits_history": ", adr_format string",
    "hits_current": ", utm_campaign string, landing_url string",
}


def make_hit(client_id, timestamp_ms, channel="search / cpc", goal=None, **columns):
    """Build a site hit for project 2. Values in ``columns`` override the defaults."""
    site_hit = {
        "projectid": 2,
        "clientid": client_id,
        "hittimestamp": timestamp_ms,
        "src": "bq",
    }
    attribution = {"ga_sourcemedium": channel, "goal": goal}
    return dict.fromkeys(HIT_COLUMNS) | site_hit | attribution | columns


def make_ad_hit(client_id, timestamp_ms, placement="p1", kind="1", **columns):
    """Build an ad click, or an ad view if ``kind`` is '0'."""
    ad_columns = {
        "src": "adriver",
        "utm_source": "net",
        "adr_profile": placement,
        "adr_typenum": kind,
    }
    return make_hit(client_id, timestamp_ms, None, **(ad_columns | columns))


def make_raw_line(line_id, offset_minutes, hit, **overrides):
    """Convert a hit to a raw delivery record, with its numeric columns as strings."""
    numeric_strings = {
        name: None if hit[name] is None else str(hit[name]) for name in NUMBER_COLUMNS
    }
    received_at = datetime(2019, 11, 5, tzinfo=UTC) + timedelta(minutes=offset_minutes)
    return (
        hit
        | numeric_strings
        | {"line_id": line_id, "received_at": received_at}
        | overrides
    )


def make_request(request_id, **overrides):
    return {
        "request_id": request_id,
        "projectid": 2,
        "date_start": "2019-10-01",
        "date_finish": "2019-11-01",
        "product_name": "null",
        "target_numbers": [5],
        "source_platform": ["adriver", "bq"],
        "output_path": "out/",
    } | overrides


def write_rows(path, table_name, rows):
    columns = (SCHEMAS[table_name] + _EXTRA_COLUMNS.get(table_name, "")).split(", ")
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in map(str.split, columns)
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_dir(data_dir, **tables):
    """Write each table as a Parquet directory under ``data_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def append_parquet_file(data_dir, table_name, rows):
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    write_rows(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


def generate_dirty_tables(seed=1):
    """Dirty tables with ties, a busy shared cookie, a crawler and a flood of copies."""
    rng = random.Random(seed)
    client_ids = ["", "007", "7", "7.0", *(f"c{n}" for n in range(70))]
    hits = [
        _generate_dirty_hit(rng, rng.choice([*client_ids, None])) for _ in range(900)
    ]
    hits += [_generate_dirty_hit(rng, "shared") | {"projectid": 2} for _ in range(500)]
    hits += [
        make_hit("crawler", OCTOBER + n * HOUR_MS, rng.choice(COMMON_CHANNELS))
        for n in range(350)
    ]
    hits += [make_hit("crawler", OCTOBER + 300 * HOUR_MS, goal=5)]
    hits += [make_hit("c1", OCTOBER + DAY_MS)] * 150 + [
        make_hit("c1", OCTOBER + DAY_MS, goal=5)
    ] * 100
    hits += rng.sample(hits, 80)
    rng.shuffle(hits)
    is_archived = [
        (row["hittimestamp"] or 0) < OCTOBER and rng.random() < 0.9 for row in hits
    ]
    history = [row for row, archived in zip(hits, is_archived, strict=True) if archived]
    current = [
        row for row, archived in zip(hits, is_archived, strict=True) if not archived
    ]
    history += rng.sample(current, 100)
    return {
        "hits_history": [
            row | {"adr_format": rng.choice([None, "video"])} for row in history
        ],
        "hits_current": [
            row | {"utm_campaign": rng.choice([None, "", "x"])} for row in current
        ],
        "hit_deliveries": _generate_dirty_lines(rng, current, client_ids),
        "cookie_matches": [
            _generate_dirty_match(rng, [*client_ids, "shared", "ghost"])
            for _ in range(90)
        ],
        "ad_costs": _generate_dirty_costs(rng),
        "project_goals": _generate_dirty_goals(),
        "report_requests": _generate_dirty_requests(),
    }


def _generate_dirty_hit(rng, client_id):
    hours = rng.choice(
        [rng.randrange(0, 125 * 24, 48), rng.randrange(90 * 24, 126 * 24, 24)]
    )
    timestamp_ms = (
        JULY
        + hours * HOUR_MS
        + rng.choice([0, 0, 0, 1, 5_000, 5_001, HOUR_MS // 2, HOUR_MS // 2 + 1])
    )
    edge_timestamps = [
        None,
        0,
        -1,
        2**63 - 1,
        JULY - 1,
        JULY,
        OCTOBER - 1,
        OCTOBER,
        NOVEMBER - 1,
        NOVEMBER,
    ]

    def sample_value(common_values, edge_cases, edge_case_rate=0.07):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else common_values
        )

    return {
        "projectid": sample_value([2, 2, 2, 1], [None, 5_000_000_017]),
        "clientid": client_id,
        "hittimestamp": sample_value([timestamp_ms], edge_timestamps),
        "ga_sourcemedium": sample_value(COMMON_CHANNELS, EDGE_CASE_CHANNELS, 0.25),
        "utm_source": sample_value(["net"], [None, ""]),
        "utm_medium": sample_value(["banner"], [None]),
        "adr_typenum": sample_value(["0", "1"], [None, " 0"]),
        "adr_profile": sample_value(["p1", "p2"], [None, "", "p1 "]),
        "ga_location": sample_value(
            ["plan_plus", "card"], [None, "", "null", "Plan_Plus"], 0.2
        ),
        "goal": rng.choice([None] * 8 + [-1, 5, 5, 5, 1, 3, 7]),
        "src": sample_value(
            ["bq", "bq", "ga", "adriver", "adriver"], [None, "BQ", "seizmik", "seizmik"]
        ),
    }


def _generate_dirty_lines(rng, current_hits, client_ids):
    corrected = [
        row | {"ga_sourcemedium": "fixed / cpc"} for row in rng.sample(current_hits, 60)
    ]
    corrected_twice = [
        row | {"ga_sourcemedium": "again / cpc"} for row in corrected[:20]
    ]
    late_hits = [
        _generate_dirty_hit(rng, rng.choice([*client_ids, "shared", "crawler"]))
        for _ in range(120)
    ]
    lines = [
        make_raw_line(n, rng.choice([0, 10]), row)
        for n, row in enumerate(corrected + corrected_twice + late_hits)
    ]
    for row in rng.sample(lines, 50):
        row[rng.choice(NUMBER_COLUMNS)] = rng.choice(EDGE_CASE_NUMBERS)
    return lines + rng.sample(lines, 30)


def _generate_dirty_match(rng, client_ids):
    return {
        "projectid": rng.choice([2, 2, 1, 1, None]),
        "clientid": rng.choice([*client_ids, None]),
        "other_clientid": rng.choice([*client_ids, None]),
        "matched_at": datetime(2019, 10, 1, tzinfo=UTC),
    }


def _generate_dirty_costs(rng):
    costs = [
        {
            "cost_id": version // 2,
            "projectid": rng.choice([1, 2]),
            "cost_date": date(2019, 6, 25) + timedelta(days=rng.randrange(135)),
            "channel": rng.choice(COMMON_CHANNELS + EDGE_CASE_CHANNELS[:6]),
            "amount_cents": rng.choice([None, 0, -250, 1999]),
            "reported_at": datetime(2019, 11, 5, tzinfo=UTC) + timedelta(hours=version),
        }
        for version in rng.sample(range(120), 80)
    ]
    return costs + costs[:10]


def _generate_dirty_goals():
    columns = ("projectid", "goal", "goal_name", "funnel_step", "value_cents")
    rows = [
        (2, 1, "offer seen", 10, None),
        (2, 3, "form begun", 20, 0),
        (2, 7, "call", 20, 300),
        (2, 5, "order", 30, 1500),
        (2, 99, "never reached", 40, 700),
        (2, -1, "no goal", None, 10),
        (1, 5, "order", 1, 900),
        (404, 5, "order without hits", 1, 900),
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _generate_dirty_requests():
    return [
        make_request(1),
        make_request(2, source_platform=["ga", " bq", "bq", "unknown"]),
        make_request(
            3,
            date_start=" 2019-06-01",
            product_name=" plan_plus ",
            target_numbers=[7, 5, 7],
        ),
        make_request(
            4,
            projectid=1,
            product_name="",
            target_numbers=[-1, 3],
            date_finish="2999-12-31",
        ),
        make_request(5, projectid=404),
        make_request(6, date_start="2019-02-29"),
        make_request(7, date_finish="2019-11-1"),
        make_request(8, date_finish="2019-10-01"),
        make_request(9, target_numbers=[]),
        make_request(10, source_platform=["bq", None]),
        make_request(11, output_path=None, date_start="soon"),
    ]
