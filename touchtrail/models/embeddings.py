"""Channel embeddings learned from the preceding and following touches in journeys.

Channels are represented by their positive pointwise mutual information (PPMI) with neighbours, and
that matrix is reduced by a truncated SVD, which is what word2vec does implicitly (Levy and
Goldberg, NeurIPS 2014). The matrix covers all channels and contexts and is stored as a table of
non-zero entries. Its leading singular vectors are found by subspace iteration, in which each matrix
product is a join and an aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from touchtrail.functions.channels import strip_placement
from touchtrail.models.markov import count_transitions
from touchtrail.models.training import as_lists, as_matrix, sum_over_batches
from touchtrail.operators.skew import Lookup, lookup_join, with_totals
from touchtrail.workspace import checkpointed, tabled

# Extra dimensions beyond those requested, to speed up convergence.
_OVERSAMPLING_DIMENSIONS = 16
_CANDIDATES_PER_PASS = 10_000


def embed_channels(
    steps: DataFrame,
    dimensions: int = 16,
    min_similarity: float = 0.7,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each channel's unit embedding ``vector`` and role, computed across all projects.

    Roles come from leader clustering. In descending order of touches, a channel becomes a leader
    unless its cosine ``similarity`` to an existing leader is at least ``min_similarity``.
    ``plays_role_of`` is the nearest leader. A channel with no informative context has a zero vector
    and no role. Subspace iteration stops once the relative gain in explained variance is within
    ``tolerance``.
    """
    counts = checkpointed(_count_cooccurrences(steps))
    channels = counts.groupBy("channel").agg(expr("sum(count) div 2").alias("touches"))
    ppmi = tabled(lookup_join(_compute_ppmi(counts), channels, ["channel"]))
    vectors = channels.join(
        _reduce_dimensions(ppmi, dimensions, tolerance), "channel", "left"
    )
    zero_vector = array_repeat(lit(0.0), dimensions)
    return _assign_roles(
        tabled(vectors.withColumn("vector", coalesce("vector", zero_vector))),
        min_similarity,
    )


def _count_cooccurrences(steps: DataFrame) -> DataFrame:
    """Count channel-context pairs.

    Each touch counts twice, for its incoming and outgoing transitions. Self-transitions have a null
    ``context``.
    """
    source = col("from_channel")
    target = col("to_channel")

    def build_pair(
        channel: Column, prefix: str, neighbour: Column, fallback: Column
    ) -> Column:
        context = coalesce(concat(lit(prefix), strip_placement(neighbour)), fallback)
        return struct(
            channel.alias("channel"),
            when(~source.eqNullSafe(target), context).alias("context"),
        )

    pairs = array(
        build_pair(target, "after ", source, lit("start")),
        build_pair(source, "before ", target, col("to_kind")),
    )
    return (
        count_transitions(steps)
        .select(inline(pairs), "moves")
        .filter(isnotnull("channel"))
        .groupBy("channel", "context")
        .agg(F.sum("moves").alias("count"))
    )


def _compute_ppmi(counts: DataFrame) -> DataFrame:
    """Return positive PMI entries, L2-normalized per channel. Add-one smoothing damps rare pairs."""
    pairs = counts.dropna(subset="context")
    total_count = F.sum("count")
    contexts = Lookup(
        pairs.groupBy("context").agg(total_count.alias("usual")), all=F.sum("usual")
    )
    marginals = with_totals(
        contexts.join(pairs, ["context"]), ["channel"], own=total_count
    )
    expected = col("usual") / lit(contexts.totals["all"]) * col("own")
    pmi = marginals.withColumn("value", log((col("count") + 1) / (expected + 1)))
    ppmi = with_totals(
        pmi.filter("value > 0"), ["channel"], squares=expr("sum(value * value)")
    )
    return ppmi.selectExpr("channel", "context", "value / sqrt(squares) AS value")


def _reduce_dimensions(ppmi: DataFrame, dimensions: int, tolerance: float) -> DataFrame:
    """Project each channel onto the leading components and normalize it to unit length.

    Channels with more touches carry more weight in fitting the components.
    """
    width = dimensions + _OVERSAMPLING_DIMENSIONS
    random_vector = expr(
        f"transform(sequence(1, {width}), n -> hash(n, context) / 1e9)"
    ).alias("vector")
    basis = tabled(ppmi.select("context").distinct().select("context", random_vector))
    explained = 0.0
    while True:
        eigenvalues, eigenvectors = _eigendecompose_gram(basis, lit(1.0), width)
        is_nonzero = eigenvalues > 1e-12 * eigenvalues[0]
        whitening = (
            eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
        )
        orthonormal = Lookup(basis.withColumn("vector", _multiply_by_matrix(whitening)))
        projected = Lookup(
            _sparse_matmul(
                orthonormal.join(ppmi, ["context"]), width, "channel", "touches"
            )
        )
        variances, components = _eigendecompose_gram(
            projected.table, sqrt("touches"), width
        )
        prev_explained = explained
        explained = variances[:dimensions].sum()
        if explained - prev_explained <= tolerance * explained:
            break
        weighted = projected.join(ppmi, ["channel", "touches"])
        weighted = weighted.withColumn("value", col("value") * sqrt("touches"))
        basis = tabled(_sparse_matmul(weighted, width, "context"))
    return projected.table.select(
        "channel",
        _multiply_by_matrix(components[:, :dimensions], unit=True).alias("vector"),
    )


def _sparse_matmul(joined: DataFrame, width: int, *keys: str) -> DataFrame:
    sums = ", ".join(f"sum(value * vector[{n}])" for n in range(width))
    return joined.groupBy(*keys).agg(expr(f"array({sums})").alias("vector"))


def _eigendecompose_gram(
    df: DataFrame, weight: Column, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted Gram matrix's eigenvalues, in descending order, and its eigenvectors.

    Each eigenvector's sign is chosen so that its sum is non-negative.
    """

    def compute_gram(batch: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
        vectors = as_matrix(batch["vector"], width)
        return (vectors.T * batch["weight"].to_numpy()) @ vectors

    weighted = df.select("vector", weight.alias("weight"))
    values, vectors = np.linalg.eigh(
        sum_over_batches(weighted, compute_gram, np.empty(0), (width, width))
    )
    return values[::-1], (vectors * np.where(vectors.sum(axis=0) < 0, -1, 1))[:, ::-1]


def _multiply_by_matrix(matrix: np.ndarray, unit: bool = False) -> Column:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        rows = as_matrix(vectors, len(matrix)) @ matrix
        norms = np.linalg.norm(rows, axis=1, keepdims=True) if unit else 1.0
        return as_lists(
            np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 1e-9)
        )

    return multiply("vector")


def _assign_roles(channels: DataFrame, min_similarity: float) -> DataFrame:
    """Add cluster leaders until every channel with a non-zero vector has a role.

    Leaders are a minimum angle apart, which bounds their number.
    """
    leader_names, leader_vectors = [], []
    unassigned = channels.filter("exists(vector, x -> x != 0)")
    while candidates := unassigned.orderBy(desc("touches"), "channel").take(
        _CANDIDATES_PER_PASS
    ):
        vectors = np.array([row.vector for row in candidates])
        best_similarity = np.full(len(candidates), -np.inf)
        for i, row in enumerate(candidates):
            if best_similarity[i] < min_similarity:
                leader_names.append(row.channel)
                leader_vectors.append(row.vector)
                best_similarity = np.maximum(best_similarity, vectors @ vectors[i])
        role = _nearest_leader(leader_names, leader_vectors)
        is_leader = role["plays_role_of"] == col("channel")
        unassigned = channels.filter((role["similarity"] < min_similarity) & ~is_leader)
    assigned = channels.withColumn(
        "role", _nearest_leader(leader_names, leader_vectors)
    )
    return assigned.select("channel", "touches", "vector", "role.*")


def _nearest_leader(
    leader_names: list[str], leader_vectors: list[list[float]]
) -> Column:
    @arrow_udf("plays_role_of string, similarity double")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        vectors = as_matrix(embeddings, len(embeddings[0]))
        best_index = np.zeros(len(embeddings), int)
        best_cosine = np.full(len(embeddings), -np.inf)
        for i, leader_vector in enumerate(leader_vectors):
            cosine = vectors @ leader_vector
            best_index = np.where(cosine > best_cosine, i, best_index)
            best_cosine = np.maximum(best_cosine, cosine)
        is_zero = ~vectors.any(axis=1)
        columns = [
            pa.array(leader_names, pa.string()).take(
                pa.array(best_index, mask=is_zero)
            ),
            pa.array(np.clip(best_cosine, -1, 1), mask=is_zero),
        ]
        return pa.StructArray.from_arrays(columns, ["plays_role_of", "similarity"])

    return find_nearest("vector")
