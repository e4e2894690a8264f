"""Approximate nearest neighbour search using a kd-tree over a few stable random projections.

Based on Sun, Wang, Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014). With ``m`` Gaussian projections, the ratio of
projected to true squared distance follows a chi-square distribution with ``m`` degrees of freedom.
A search verifies candidates in order of projected distance. It stops once, at the requested
confidence, any vector that could improve the result would already have been visited.

The top of the tree is fitted on a sample and partitions the table into *cells* that fit in a task;
each task builds the subtree for its cell. A query searches its home cell first, then only the cells
that the stopping criterion cannot prune. There is no cap on the number of candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from touchtrail.llm.cell_search import CellSearch, StoppingCriterion, Vectors
from touchtrail.llm.columns import large_literal
from touchtrail.llm.kd_tree import KdTree
from touchtrail.operators.skew import Lookup
from touchtrail.workspace import tabled

_SAMPLES_PER_REGION = 16
_VISITS_PER_BATCH = 10_000
_NEIGHBOURS_SCHEMA = "query_id bigint, id bigint, distance double"


@dataclass(frozen=True)
class ProjectionIndex:
    """All valid vectors as ``cells`` (cell, id, vector), plus the metadata for routing queries.

    Leaf ``r`` of ``regions`` holds the cells from ``first_cells[r]`` up to ``first_cells[r + 1]``.
    """

    projection: np.ndarray
    regions: KdTree
    first_cells: list[int]
    cells: DataFrame


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    num_projections: int = 8,
    cell_vectors: int = 8_192,
    max_sample: int = 65_536,
    seed: int = 0,
) -> ProjectionIndex:
    """Index all valid vectors, fitting the top of the tree on at most ``max_sample`` of them.

    A region with more than ``cell_vectors`` vectors (e.g. many duplicates) is split by id hash.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, contain a null
    or non-finite component, or differ from the most common length. Duplicate ids keep their
    smallest vector. Other columns are ignored, and the index may be empty.
    """
    valid_df = tabled(_get_valid_vectors(vectors, id_column, vector_column))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dimensions)
    projection = np.random.default_rng(seed).standard_normal(
        (dimensions, num_projections)
    )

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(_to_matrix(batch, dimensions) @ projection), pa.list_(pa.float64())
        )

    sampled_df = valid_df.filter(pmod(xxhash64("id"), lit(max(count, 1))) < max_sample)
    sample = sampled_df.select(project("vector")).limit(max_sample).toArrow().column(0)
    target_regions = min(
        math.ceil(count / cell_vectors), len(sample) // _SAMPLES_PER_REGION
    )
    regions = KdTree.fit(_to_matrix(sample, num_projections), target_regions)

    with_region = valid_df.withColumn("region", _assign_region(projection, regions))
    sizes = dict(with_region.groupBy("region").count().collect())
    cell_counts = [
        math.ceil(sizes.get(region, 1) / cell_vectors)
        for region in range(regions.leaves)
    ]
    first_cells = np.cumsum([0, *cell_counts]).tolist()
    cells = tabled(with_region.select(_assign_cell(first_cells), "id", "vector"))
    return ProjectionIndex(projection, regions, first_cells, cells)


def nearest_neighbours(
    index: ProjectionIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    confidence: float = 0.99,
    skip_own_id: bool = True,
    block_queries: int = 1_024,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as (query_id, rank, id, distance).

    Each true neighbour is found with probability at least ``confidence``. Distances are exact
    Euclidean distances in double precision. Ranks start at 1, and ties go to the smaller id. A task
    processes one cell and up to about ``block_queries`` queries. Queries are validated as in
    ``build_index``. If there are fewer than ``k`` candidates, all are returned.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    dimensions, num_projections = index.projection.shape
    valid_df = _get_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == dimensions
    )
    with_region = valid_df.withColumn(
        "region", _assign_region(index.projection, index.regions)
    )
    home_visits = tabled(
        with_region.select(_assign_cell(index.first_cells), "id", "vector")
    )
    criterion = StoppingCriterion(chi_square_quantile(confidence, num_projections))
    search = _Search(index.projection, k, criterion, skip_own_id, block_queries)

    home_matches = tabled(
        search.run(home_visits.withColumn("bound", lit(math.inf)), index.cells)
    )
    kth_distance = when(F.count("*") == k, F.max("distance")).alias("bound")
    bounds = home_matches.groupBy(col("query_id").alias("id")).agg(kth_distance)
    with_bound = home_visits.join(bounds, "id", "left").fillna(math.inf, "bound")
    other_matches = search.run(
        tabled(search.other_visits(with_bound, index)), index.cells
    )

    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked = home_matches.unionByName(other_matches).select(
        "query_id", rank.alias("rank"), "id", "distance"
    )
    return ranked.filter(col("rank") <= k)


def split_into_blocks(
    visits: DataFrame, cells: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each cell's ``visits`` into blocks of about ``size`` and replicate the cell per block.

    The block count is computed per cell, so replication depends only on that cell's own visits: a
    cell with none is dropped and a cell with few is shuffled once, regardless of total query count.
    """
    block_counts = Lookup(
        visits.groupBy("cell").agg(ceil(F.count("*") / size).alias("blocks"))
    )
    query_block = pmod(F.hash("id"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    return (
        block_counts.join(visits, ["cell"])
        .withColumn("block", query_block)
        .drop("blocks"),
        block_counts.join(cells, ["cell"])
        .withColumn("block", all_blocks)
        .drop("blocks"),
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        orders = (degrees_of_freedom / 2 + n for n in range(int(value) + 100))
        log_terms = (
            order * math.log(value / 2) - math.lgamma(order + 1) for order in orders
        )
        return math.fsum(math.exp(term - value / 2) for term in log_terms)

    low, high = 0.0, 2.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _Search:
    """Per-cell search. A visit is a query (id, vector) routed to a cell with a distance ``bound``."""

    projection: np.ndarray
    k: int
    test: StoppingCriterion
    skip_own_id: bool
    block_queries: int

    def run(self, visits: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the nearest neighbours found for each visit."""
        group_keys = ["cell", "block"]
        visit_blocks, cell_blocks = split_into_blocks(visits, cells, self.block_queries)
        groups = visit_blocks.groupBy(*group_keys).cogroup(
            cell_blocks.toDF(*cell_blocks.columns).groupBy(*group_keys)
        )
        return groups.applyInArrow(
            lambda queries, members: self._search_cell(queries, members),
            _NEIGHBOURS_SCHEMA,
        )

    def other_visits(self, home_visits: DataFrame, index: ProjectionIndex) -> DataFrame:
        """Route each query to every non-home cell that the stopping criterion cannot prune."""
        regions = index.regions
        first_cells = index.first_cells

        def iter_candidate_cells(point: np.ndarray, bound: float) -> Iterator[int]:
            threshold = self.test.reach(point, bound)
            for _, region in takewhile(
                lambda leaf: leaf[0] <= threshold, regions.nearest_first(point)
            ):
                yield from range(first_cells[region], first_cells[region + 1])

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = (
                    _to_matrix(batch["vector"], len(self.projection)) @ self.projection
                )
                rows, cells = [], []
                for row, point in enumerate(points):
                    candidate_cells = set(
                        iter_candidate_cells(point, batch["bound"][row].as_py())
                    )
                    cells += candidate_cells - {batch["cell"][row].as_py()}
                    rows += [row] * (len(cells) - len(rows))
                    if cells and (
                        len(cells) >= _VISITS_PER_BATCH or row == len(points) - 1
                    ):
                        yield batch.drop_columns("cell").take(rows).append_column(
                            "cell", cells
                        )
                        rows, cells = [], []

        return home_visits.mapInArrow(
            route_queries, home_visits.drop("cell").schema.add("cell", "long")
        )

    def _search_cell(self, visits: pa.Table, members: pa.Table) -> pa.Table:
        bounds = visits["bound"].to_numpy()
        search = CellSearch(
            self._projected(visits), bounds, self.k, self.test, self.skip_own_id
        )
        return pa.table(
            search.run(self._projected(members)), names=["query_id", "id", "distance"]
        )

    def _projected(self, table: pa.Table) -> Vectors:
        values = _to_matrix(table["vector"], len(self.projection))
        return Vectors(table["id"].to_numpy(), values, values @ self.projection)


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    is_finite = forall("vector", lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    valid_df = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_region(projection: np.ndarray, regions: KdTree) -> Column:
    @arrow_udf("bigint")
    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(
            regions.locate(_to_matrix(vectors, len(projection)) @ projection)
        )

    return locate("vector").cast("int")


def _assign_cell(first_cells: list[int]) -> Column:
    starts = large_literal(first_cells, "array<bigint>")
    region = col("region")
    offset = pmod(xxhash64(region, "id"), starts[region + 1] - starts[region])
    return (starts[region] + offset).alias("cell")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)
