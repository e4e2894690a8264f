"""Test hit file readers, CSV round trips, versioned tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, raise_error

from tests.comparing import (
    assert_same_rows,
    list_csv_files,
    read_csv_rows,
    read_report_rows,
)
from tests.made_up import EDGE_CASE_CHANNELS, make_hit, write_rows
from touchtrail.sources.csv_files import read_csv, write_csv, write_report
from touchtrail.sources.folders import list_committed_folders
from touchtrail.sources.hits import HIT_COLUMNS, read_hit_files, read_hits
from touchtrail.sources.tables import write_table
from touchtrail.sources.versioned import AppendLog, VersionedTable
from touchtrail.workspace import checkpointed, make_unique_path, get_shared_folder

NAME_VALUE_SCHEMA = "name string, value bigint"


def test_read_hits_matches_columns_case_insensitively_and_casts_types(spark, tmp_path):
    write_rows(tmp_path / "new.parquet", "hits_current", [make_hit("a", 1)])
    legacy_data = {
        "Goal": [" 5.0", "n/a"],
        "ClientID": [7, 8],
        "ProjectID": pa.array([2, 3], pa.int32()),
    }
    pq.write_table(pa.table(legacy_data), tmp_path / "old.parquet")
    hits_df = read_hits(spark, [f"{tmp_path}/old.parquet", f"{tmp_path}/new.parquet"])
    assert hits_df.columns == list(HIT_COLUMNS)
    assert_same_rows(
        hits_df.select("projectid", "clientid", "goal", "src").collect(),
        [(2, "7", 5, None), (3, "8", None, None), (2, "a", None, "bq")],
    )


@pytest.mark.parametrize("ending", ["/*.parquet", ""], ids=["pattern", "folder"])
def test_read_hits_handles_mixed_column_types_in_one_location(spark, tmp_path, ending):
    write_rows(tmp_path / "2 é.parquet", "hits_current", [make_hit("a", 1, goal=7)])
    pq.write_table(pa.table({"goal": ["5"]}), tmp_path / "1.parquet")
    goals = read_hits(spark, f"{tmp_path}{ending}").select("goal").collect()
    assert_same_rows(goals, [(5,), (7,)])


def test_glob_read_merges_schemas(spark, tmp_path):
    write_rows(
        tmp_path / "1.parquet.gzip",
        "hits_history",
        [make_hit("a", 1, adr_format="video")],
    )
    write_rows(
        tmp_path / "2.parquet.gzip", "hits_current", [make_hit("b", 2, utm_campaign="")]
    )
    hits_df = read_hit_files(spark, f"{tmp_path}/*.parquet.gzip")
    assert_same_rows(
        hits_df.select("clientid", "adr_format", "utm_campaign").collect(),
        [("a", "video", None), ("b", None, "")],
    )


def test_read_hits_raises_when_column_is_missing_from_all_files(spark, tmp_path):
    pq.write_table(
        pa.table({name: ["1"] for name in HIT_COLUMNS[:-1]}), tmp_path / "x.parquet"
    )
    with pytest.raises(ValueError, match="no input file has the hit columns src"):
        read_hits(spark, str(tmp_path))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic edge cases that a CSV writer could mishandle.
    edge_cases = [
        "a\rb",
        "a\r\nb",
        "end\r",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "a\0b",
        "007",
        "x" * 50_000,
    ]
    rows = [(text, text) for text in [*EDGE_CASE_CHANNELS[1:], *edge_cases]]
    schema = "first string, second string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema).collect(), rows)
    assert_same_rows(
        [row for file in list_csv_files(tmp_path) for row in read_csv_rows(file)[1:]],
        rows,
    )


def test_report_is_single_sorted_file(spark, tmp_path):
    write_report(spark.range(50), str(tmp_path), [desc("id")])
    assert read_report_rows(tmp_path) == [
        ["id"],
        *([str(n)] for n in reversed(range(50))),
    ]


def test_multi_partition_report_is_single_sorted_file_after_rerun(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 13)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_report(spark.range(9), str(tmp_path), ["id"])
    write_report(spark.range(500).toDF('a,"b"'), str(tmp_path), [desc('a,"b"')])
    assert read_report_rows(tmp_path) == [
        ['a,"b"'],
        *([str(n)] for n in reversed(range(500))),
    ]
    assert (tmp_path / "_SUCCESS").exists()
    assert read_csv(spark, str(tmp_path), "n bigint").count() == 500
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("staging-*")
    )


def test_report_does_not_overwrite_multipart_export(spark, tmp_path):
    write_csv(spark.range(9), str(tmp_path))
    with pytest.raises(ValueError, match="holds other files"):
        write_report(spark.range(1), str(tmp_path), ["id"])
    assert read_csv(spark, str(tmp_path), "id bigint").count() == 9


def test_failed_report_write_preserves_previous_report(spark, tmp_path):
    write_report(spark.range(1), str(tmp_path), ["id"])
    with pytest.raises(Exception, match="lost"):
        write_report(
            spark.sql("SELECT bigint(raise_error('lost')) AS id"), str(tmp_path), ["id"]
        )
    assert read_report_rows(tmp_path) == [["id"], ["0"]]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="holds other files"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_folder_names_are_not_treated_as_globs(spark, tmp_path):
    write_csv(spark.range(1), f"{tmp_path}/plan [new]/done")
    assert list_committed_folders(spark, f"{tmp_path}/plan [new]") == {"done"}
    assert list_committed_folders(spark, f"{tmp_path}/absent") == set()


def test_upserts_replace_and_delete_keys_across_snapshots(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"], changes_per_snapshot=1
    )
    expected = {}
    for version, changes in enumerate(
        [{"a": 1, "b": 2}, {"a": None}, {"c": 3}, {"a": 4, "b": 5}]
    ):
        rows = [(name, value, value is None) for name, value in changes.items()]
        table.upsert(
            spark.createDataFrame(rows, f"{NAME_VALUE_SCHEMA}, deleted boolean"),
            version,
        )
        expected = {
            name: value for name, value in (expected | changes).items() if value
        }
        assert dict(table.read().collect()) == expected
    assert dict(table.read(as_of=1).collect()) == {"b": 2}


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    old_df, new_df = (
        spark.createDataFrame([("a", value)], NAME_VALUE_SCHEMA) for value in (1, 2)
    )
    table.replace(old_df, 0)
    with pytest.raises(Exception, match="lost"):
        table.replace(new_df.withColumn("value", raise_error("lost").cast("bigint")), 1)
    assert table.read().collect() == old_df.collect()
    table.replace(new_df, 1)
    assert table.read().collect() == new_df.collect()


def test_append_is_idempotent_per_version(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    for version in (0, 1, 1):
        log.append(spark.createDataFrame([("a", version)], NAME_VALUE_SCHEMA), version)
    assert_same_rows(log.read().collect(), [("a", 0), ("a", 1)])
    assert log.read(after=0).collect() == [("a", 1)]


def test_log_compaction_preserves_versions(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    for version in range(18):
        log.append(spark.sql(f"SELECT 'a' AS name, {version}L AS value"), version)
    reopened = AppendLog(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    reopened.append(spark.sql("SELECT 'again' AS name, 3L AS value"), 3)
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 3
    assert sorted(row.value for row in reopened.read().collect()) == [*range(18)]
    assert sorted(row.value for row in reopened.read(after=2, up_to=9).collect()) == [
        *range(3, 10)
    ]


def test_checkpoints_and_default_output_use_shared_folder(spark):
    folder = get_shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert checkpointed(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) > existing_checkpoints
    assert checkpoint_dir.is_relative_to(folder.removeprefix("file:"))
    assert make_unique_path(spark, "x").startswith(folder)
    assert make_unique_path(spark, "x") != make_unique_path(spark, "x")


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
