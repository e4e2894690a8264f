"""Check that a hot key with a third of all rows is split across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests import brute_force
from tests.brute_force import Touch
from tests.comparing import assert_matches_sql, assert_same_rows
from touchtrail.operators.journeys import (
    CLIENT_KEYS,
    TOUCH_ORDER,
    cut_journeys,
    journey_number,
)
from touchtrail.operators.requests import (
    validate_requests,
    build_pushdown_filter,
    deduplicate_requests,
)
from touchtrail.operators.skew import Lookup, find_hot_keys, repeat_rows
from touchtrail.operators.slicing import slice_timelines
from touchtrail.operators.timelines import (
    first_after,
    recent_before,
    scan_timelines,
    time_before,
)
from touchtrail.plans.attribution import attribution_rule_comparison
from touchtrail.plans.journeys import collapsed_path_report, journey_table
from touchtrail.plans.path_reports import converter_cohort
from touchtrail.settings import ROWS_PER_TASK
from touchtrail.sources.tables import REPORT_REQUESTS, read_all_hits, read_table

TOUCH_SCHEMA = "clientid string, projectid bigint, hittimestamp bigint, is_conversion boolean, channel string"


def generate_touches(rng, count, conversion_rate, times=range(300)):
    return [
        Touch(rng.choice(times), rng.random() < conversion_rate, rng.choice("abc"))
        for _ in range(count)
    ]


def timelines(kind):
    rng = random.Random(kind)
    skew_scenarios = {
        "busy": generate_touches(rng, 400, 0.2),
        "crawler": generate_touches(rng, 400, 0.003),
        "flood": generate_touches(rng, 40, 0.2)
        + generate_touches(rng, 360, 0.3, times=[150]),
        "stray times": generate_touches(
            rng, 400, 0.1, times=[-(2**63), -5, 7, 2**50, 2**63 - 1]
        ),
    }
    regular_clients = {
        f"c{n}": generate_touches(rng, rng.randrange(1, 12), 0.2) for n in range(100)
    }
    return {
        "heavy": skew_scenarios[kind],
        "second": generate_touches(rng, 200, 0.2),
        **regular_clients,
    }


def create_touches_df(spark, touches_by_client):
    rows = [
        (client, 2, *touch)
        for client, touches in touches_by_client.items()
        for touch in touches
    ]
    return spark.createDataFrame(rows, TOUCH_SCHEMA)


def expected_steps(touches_by_client):
    for client, touches in touches_by_client.items():
        for journey in brute_force.split_journeys(2, client, touches):
            padded = [
                Touch(None, None, None),
                *journey.touches,
                Touch(None, None, None),
            ]
            for step, touch in enumerate(journey.touches, start=1):
                steps_left = len(journey.touches) - step
                conversion_fields = (
                    (journey.touches[-1].time, steps_left)
                    if journey.converted
                    else (None, None)
                )
                neighbor_fields = (
                    padded[step - 1].channel,
                    padded[step + 1].time,
                    step == 1,
                    steps_left == 0,
                )
                yield client, journey.number, step, *touch, journey.converted, *conversion_fields, *neighbor_fields


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("kind", ["busy", "crawler", "flood", "stray times"])
class TestSlicedTimelines:
    def test_hot_key_is_split_into_bounded_slices(self, spark, kind):
        touches = create_touches_df(spark, timelines(kind))
        slices = slice_timelines(touches, CLIENT_KEYS, TOUCH_ORDER, "is_conversion")
        sizes = [
            row[-1]
            for row in slices.rows.groupBy(*CLIENT_KEYS, *slices.columns)
            .count()
            .collect()
        ]
        assert sum(sizes) == touches.count()
        assert max(sizes) <= sum(sizes) / 8
        assert slices.is_clean == (kind == "busy")

    def test_steps_match_unsliced_timeline(self, spark, kind):
        touches_by_client = timelines(kind)
        steps = cut_journeys(
            create_touches_df(spark, touches_by_client), journey_no=journey_number()
        ).collect()
        columns = (
            *("clientid", "journey_no", "step", *TOUCH_ORDER),
            *("converted", "conversion_ms", "steps_left"),
            *("previous_channel", "next_ms", "is_first", "is_last"),
        )
        actual = [[step[name] for name in columns] for step in steps]
        assert_same_rows(actual, expected_steps(touches_by_client))
        ids = {
            (step.clientid, step.stretch, step.journey_key, step.journey_no)
            for step in steps
        }
        assert (
            len(ids)
            == len({id[:3] for id in ids})
            == len({(id[0], id[3]) for id in ids})
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scans_span_multiple_slices(spark):
    timestamp = col("hittimestamp")
    df = spark.range(200).select(
        lit("one").alias("key"), col("id").alias("hittimestamp")
    )
    scanned = scan_timelines(
        df,
        ["key"],
        ["hittimestamp"],
        recent=recent_before(timestamp, 3),
        earlier=time_before(timestamp == 5),
        later=first_after(when(timestamp == 190, "end")),
    )
    expected = [
        (
            n + 1,
            list(range(n))[::-1][:3],
            5 if n > 5 else None,
            "end" if n < 190 else None,
        )
        for n in range(200)
    ]
    assert_same_rows(
        scanned.select("position", "recent", "earlier", "later").collect(), expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job", [collapsed_path_report, attribution_rule_comparison, journey_table]
)
def test_jobs_match_sql_when_placeholder_client_is_sliced_at_conversions(
    spark, tiny_dir, job
):
    assert_matches_sql(job(spark, tiny_dir), job, tiny_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_slicing_at_conversions_adds_no_join_or_shuffle(spark, tiny_dir, capsys):
    plan = get_physical_plan(collapsed_path_report(spark, tiny_dir), capsys)
    assert "bucketizer" in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "Join" not in plan and "Python" not in plan


def test_scope_filters_are_pushed_down_to_parquet_scan(
    spark, tiny_dir, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    scan = get_physical_plan(converter_cohort(spark, tiny_dir), capsys).partition(
        "PushedFilters"
    )[2]
    assert "EqualTo(projectid,2)" in scan and "LessThan(hittimestamp" in scan
    assert "ga_sourcemedium" not in scan


def test_request_filters_are_pushed_down_to_parquet_scan(
    spark, odd_dir, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    validated = validate_requests(read_table(spark, odd_dir, REPORT_REQUESTS))
    unique_requests = deduplicate_requests(
        validated.filter("request_id IN (1, 5)")
    ).collect()
    hits = read_all_hits(spark, odd_dir).filter(build_pushdown_filter(unique_requests))
    scan = get_physical_plan(hits, capsys).partition("PushedFilters")[2]
    assert all(
        predicate in scan
        for predicate in ("In(projectid", "In(src", "LessThan(hittimestamp")
    )


def test_highly_compressible_hot_key_is_sliced_with_default_settings(spark, tmp_path):
    columns = "'one' AS clientid", "2L AS projectid", "id div 1000 AS hittimestamp"
    skewed_df = spark.range(2_000_000).selectExpr(
        *columns, "id % 1000 = 0 AS is_conversion"
    )
    skewed_df.write.parquet(f"{tmp_path}/hits")
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1 << 20
    hits = spark.read.parquet(f"{tmp_path}/hits")
    slices = slice_timelines(hits, CLIENT_KEYS, TOUCH_ORDER[:2], "is_conversion")
    assert (
        max(row[-1] for row in slices.rows.groupBy(*slices.columns).count().collect())
        < 100_000
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_number_of_detected_hot_keys_is_not_capped(spark, configure):
    configure("spark.sql.shuffle.partitions", 2_000)
    df = spark.range(90_000).selectExpr("id % 3000 AS key")
    assert len(find_hot_keys(df, ["key"]).sizes) == 3_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        find_hot_keys(spark.range(2_000).selectExpr("id % 100 AS key"), ["key"]) is None
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how, capsys):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    joined = Lookup(lookup_df).join(df, ["key"], how)
    plan = get_physical_plan(joined, capsys)
    assert "_salt" in plan and "Broadcast" not in plan
    assert_same_rows(joined.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["left", "anti"])
def test_large_lookup_join_partitions_scale_with_row_count(spark, configure, how):
    configure(ROWS_PER_TASK.name, 100)
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 29, 7)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id % 20 AS key", "id AS value")
    joined = Lookup(lookup_df).join(df, ["key"], how)
    assert joined.rdd.getNumPartitions() == 9
    assert_same_rows(joined.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("key", ["id % 100", "if(id % 3 = 0, 0, id % 100)"])
def test_timeline_partitions_scale_with_row_count(spark, configure, key):
    configure(ROWS_PER_TASK.name, 100)
    df = spark.range(1_200).selectExpr(f"{key} AS key", "id AS time")
    scanned = scan_timelines(df, ["key"], ["time"]).select("key", "time", "position")
    assert scanned.rdd.getNumPartitions() == 12
    expected = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY time)")
    assert_same_rows(scanned.collect(), expected.collect())


def test_small_lookup_is_broadcast(spark, capsys):
    lookup = Lookup(spark.range(5), largest=F.max("id"))
    assert (lookup.row_count, lookup.totals) == (5, {"largest": 4})
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup.join(spark.range(9), ["id"]), capsys
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = spark.createDataFrame(
        [("many", 35_001), ("one", 1), ("none", 0)], ["name", "times"]
    )
    copies = repeat_rows(counts, "times").select("name", spark_partition_id()).collect()
    assert Counter(name for name, _ in copies) == {"many": 35_001, "one": 1}
    assert len({partition_id for name, partition_id in copies if name == "many"}) > 1
