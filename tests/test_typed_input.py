"""Test that stored column types do not affect results and that SQL labels match the library's."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force, made_up
from tests.comparing import assert_same_rows
from touchtrail.catalogue import discover_jobs
from touchtrail.functions.sql import CHANNEL_ARGUMENTS, register_functions
from touchtrail.sources.tables import CURRENT, HISTORY, read_all_hits


@pytest.fixture(scope="module")
def retyped_dir(tmp_path_factory):
    """Write the dirty tables, splitting each hit table into all-string and int8-goal files."""
    data_dir = tmp_path_factory.mktemp("retyped")
    made_up.write_data_dir(data_dir, **made_up.generate_dirty_tables())
    for table in (HISTORY, CURRENT):
        file = data_dir / f"{table}.parquet" / "0.parquet"
        hits = pq.read_table(file)
        string_columns = {
            name: hits[name].cast(pa.string()) for name in reversed(hits.column_names)
        }
        downcast_hits = hits.drop_columns("goal").append_column(
            "goal", hits["goal"].cast(pa.int8())
        )
        pq.write_table(pa.table(string_columns).slice(0, 300), file)
        pq.write_table(downcast_hits.slice(300), file.with_stem("1"))
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["scope_waterfall", "journey_touches", "path_frequency", "delivery_upsert"]
)
def test_stored_types_do_not_affect_results(spark, odd_dir, retyped_dir, name):
    job = discover_jobs()[name]
    assert_same_rows(job(spark, retyped_dir).collect(), job(spark, odd_dir).collect())


def test_channel_label_and_conversion_mark_are_callable_from_sql(spark, odd_dir):
    register_functions(spark)
    query = f"""
        SELECT *, channel_label({", ".join(CHANNEL_ARGUMENTS)}) AS label,
            conversion_mark(goal = 5) AS mark, conversion_mark(goal = 5, '+', '-') AS own_mark
        FROM {{hits}}
    """
    for row in spark.sql(query, hits=read_all_hits(spark, odd_dir)).collect():
        assert row.label == brute_force.get_channel(row)
        expected_marks = (
            ("::_get@conv", "+") if row.goal == 5 else ("::_get@no_conv", "-")
        )
        assert (row.mark, row.own_mark) == expected_marks
