"""Test nearest-neighbour search against a brute-force reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import documents, read_sample_rows
from touchtrail.llm.cell_search import CellSearch, StoppingCriterion, Vectors
from touchtrail.llm.kd_tree import KdTree
from touchtrail.llm.neighbours import (
    build_index,
    chi_square_quantile,
    split_into_blocks,
    nearest_neighbours,
)
from touchtrail.llm.queries import nearest_embeddings

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(actual, vectors, query_ids, k=10):
    """Return recall@k, asserting that the reported distances are exact and correctly ranked."""
    neighbours_by_query = defaultdict(list)
    for query_id, _, neighbour_id, distance in sorted(actual):
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((distance, neighbour_id))
    assert sorted(row[:2] for row in actual) == [
        (q, r + 1) for q in query_ids for r in range(k)
    ]
    hits = 0
    for query_id in query_ids:
        assert neighbours_by_query[query_id] == sorted(
            set(neighbours_by_query[query_id])
        )
        ground_truth = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        hits += len(
            {n for _, n in ground_truth[:k]}
            & {n for _, n in neighbours_by_query[query_id]}
        )
    return hits / k / len(query_ids)


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.99, 8), (0.05, 15))]
    assert actual == pytest.approx([3.841, 20.090, 7.261], abs=1e-3)


def test_kd_tree_orders_leaves_by_distance_lower_bound():
    points = np.random.default_rng(0).normal(size=(500, 3))
    tree = KdTree.fit(points, 30)
    lower_bounds, leaves = zip(*tree.nearest_first(points[0]), strict=True)
    assert sorted(leaves) == [*range(32)] and list(lower_bounds) == sorted(lower_bounds)
    bound_by_leaf = np.array(lower_bounds)[np.argsort(leaves)]
    assert (
        bound_by_leaf[tree.locate(points)] <= np.square(points - points[0]).sum(axis=1)
    ).all()
    assert tree.gaps(points[:1])[0] == pytest.approx(bound_by_leaf)


@pytest.mark.parametrize("offset", [0.0, 1e9], ids=["centred", "far from the origin"])
def test_cell_search_without_early_stopping_matches_brute_force(offset):
    """Integer coordinates produce many ties, and a third of the vectors are identical."""
    rng = np.random.default_rng(3)
    values = rng.integers(4, size=(1_500, 10)) + offset
    values[::3] = values[0]
    cell = Vectors(rng.permutation(1_500), values, values @ rng.normal(size=(10, 4)))
    queries = cell.take(list(range(30)))
    actual = CellSearch(
        queries, np.full(30, np.inf), 5, StoppingCriterion(1e6), True
    ).run(cell)
    expected = []
    for query_id, vector in zip(queries.ids, queries.values, strict=True):
        distances = np.sqrt(np.square(values - vector).sum(axis=1))
        candidates = sorted(
            (d, n) for d, n in zip(distances, cell.ids, strict=True) if n != query_id
        )
        expected += [(query_id, n, d) for d, n in candidates[:5]]
    assert list(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize("spread", [1.0, 0.02], ids=["diffuse", "clustered"])
def test_recall_over_many_cells_and_blocks(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))[rng.integers(30, size=3_000)]
    vectors = dict(
        enumerate((0.3 * centres + rng.normal(0, spread, (3_000, 24))).tolist())
    )
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(vectors_df, cell_vectors=400, max_sample=500)
    assert index.cells.count() == 3_000
    actual = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), block_queries=40
    ).collect()
    assert compute_recall(actual, vectors, range(0, 3_000, 20)) >= 0.97


def test_cells_are_replicated_only_for_their_query_blocks(spark):
    """Cell 0 receives a third of the probes, cells 1 to 60 receive ten each, and the rest none."""
    probes_df = spark.range(900).selectExpr(
        "if(id < 300, 0, id % 60 + 1) AS cell", "id"
    )
    cells_df = spark.range(80).selectExpr("id AS cell", "id")
    block_dfs = split_into_blocks(probes_df, cells_df, 50)
    probe_blocks, cell_replicas = (
        df.select("cell", "block").collect() for df in block_dfs
    )
    assert Counter(row.cell for row in cell_replicas) == {0: 6} | dict.fromkeys(
        range(1, 61), 1
    )
    assert (
        set(probe_blocks) == set(cell_replicas)
        and max(Counter(probe_blocks).values()) < 75
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_vectors_split_across_cells_and_ties_break_by_smallest_id(spark):
    random_vectors = np.random.default_rng(2).normal(size=(900, 6)).tolist()
    vectors = {n: [0.1] * 6 if n % 3 == 0 else random_vectors[n] for n in range(900)}
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(vectors_df, cell_vectors=60)
    assert (
        max(row["count"] for row in index.cells.groupBy("cell").count().collect()) < 100
    )
    actual = nearest_neighbours(
        index, vectors_df.filter("vec_id IN (0, 600)")
    ).collect()
    assert compute_recall(actual, vectors, [0, 600]) == 1


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (3, [1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.1])],
        SCHEMA,
    )
    actual = sorted(nearest_neighbours(build_index(vectors_df), vectors_df).collect())
    assert [row[:3] for row in actual] == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 3),
        (2, 2, 1),
        (3, 1, 1),
        (3, 2, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).collect() == []


def test_recall_on_sample_embeddings(spark, small_dir):
    vectors = dict(read_sample_rows(small_dir, "embeddings", "vec_id", "embedding"))
    result_df = nearest_embeddings(spark, small_dir)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert (
        compute_recall(
            result_df.collect(), vectors, sorted(n for n in vectors if n % 100 == 0)
        )
        >= 0.95
    )
