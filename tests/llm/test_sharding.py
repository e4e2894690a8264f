"""Test that shards are balanced and sorted, with contiguous slots, for any key distribution."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, md5, octet_length

from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from touchtrail.llm.queries import document_shards
from touchtrail.llm.sharding import assign_shards, write_shards


def assert_valid_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(mean_size / 32, *(row.size for row in rows))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )


@pytest.mark.parametrize("kind", ["bigint", "string", "timestamp"])
def test_splits_hot_key_across_shards(spark, kind):
    key_expr = f"cast(if(id % 3 = 0, 77, id % 5000) AS {kind}) AS key"
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", key_expr, "1 + id * id % 997 AS size"
    )
    rows = assign_shards(df, 12, col("key"), col("size")).collect()
    assert len(rows) == 30_000
    assert_valid_shards(rows, 12)
    sort_keys = [
        (row.key, row.doc_id) for row in sorted(rows, key=lambda r: (r.shard, r.slot))
    ]
    assert sort_keys == sorted(sort_keys)


def test_small_sample_gives_balanced_shards_independent_of_partitioning(spark):
    df = spark.range(8_000).selectExpr(
        "id AS doc_id", "if(id = 5, 9000, 1 + id % 9) AS size"
    )
    key, size = F.hash("doc_id"), col("size")
    results = [
        sorted(assign_shards(input_df, 5, key, size, samples_per_range=1).collect())
        for input_df in (df, df.repartition(7))
    ]
    assert_valid_shards(results[0], 5)
    assert results[0] == results[1]


def test_oversized_records_leave_no_empty_shards(spark):
    df = spark.range(200).selectExpr(
        "id AS doc_id", "if(id IN (50, 199), 900, 5) AS size"
    )
    rows = assign_shards(df, 20, col("doc_id"), col("size")).collect()
    assert_valid_shards(rows, 20)
    assert {row.shard for row in rows} == set(range(20))


def test_small_groups_stay_in_one_shard(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 10000 AS key", "10 AS size"
    )
    sharded_df = assign_shards(df, 8, col("key"), col("size"))
    assert sharded_df.select("key", "shard").distinct().count() == 10_000


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, "alone")], []], ids=["odd", "one", "none"]
)
def test_preserves_edge_case_rows(spark, rows):
    size = greatest(octet_length("text"), lit(1))
    sharded_df = assign_shards(
        documents(spark, rows), 4, md5("text"), octet_length("text")
    )
    results = sharded_df.withColumn("size", size).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    assert {(row.range, row.task) for row in results} <= {("my range", "my task")}
    if rows:
        assert_valid_shards(results, 4)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    df = spark.range(3_000).withColumnRenamed("id", "doc_id")
    write_shards(
        assign_shards(df, 3, F.hash("doc_id"), lit(1)), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(slots) > 950 and slots == [*range(len(slots))]


def test_shards_sample_documents(spark, small_dir):
    rows = document_shards(spark, small_dir).collect()
    texts = {
        n: text.encode()
        for n, text in read_sample_rows(small_dir, "documents", "doc_id", "text")
    }
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_valid_shards(rows, 40)
