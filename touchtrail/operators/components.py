"""Connected components by graph contraction.

Based on Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each iteration merges every node with a neighbour and keeps only the edges between merged
groups, until no edges remain. Most components converge in one iteration, and a chain halves in
length each time. No iteration adds edges or collects a node's neighbours, regardless of its degree.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from touchtrail.operators.skew import Lookup
from touchtrail.workspace import materialize_with_metrics, tabled

_EDGES_PER_FILE = 25_000


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one member's ID.

    ``edges`` has the endpoint columns ``one`` and ``other``, which must be non-null and of the same
    type. Duplicate edges, reversed edges and cycles are allowed. Nodes with different values in
    the ``scope`` columns are distinct.
    """
    join_keys = [*scope, "node"]
    edge_columns = [
        *scope,
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
    ]
    remaining = materialize_with_metrics(edges.select(*edge_columns).distinct(), tabled)
    label_history: list[Lookup] = []
    while remaining.row_count:
        num_files = _target_file_count(remaining.row_count)
        labels = Lookup(
            _label_by_min_hash(remaining.rows, scope, seed=len(label_history)).coalesce(
                num_files
            )
        )
        source_labelled = labels.join_for_reuse(
            remaining.rows.withColumnRenamed("one", "node"), join_keys
        )
        by_target = source_labelled.select(
            *scope, col("component").alias("one"), col("other").alias("node")
        )
        contracted = labels.join(by_target, join_keys).withColumnRenamed(
            "component", "other"
        )
        cross_edges = contracted.filter("one != other").select(*edge_columns).distinct()
        remaining = materialize_with_metrics(cross_edges.coalesce(num_files), tabled)
        label_history.append(labels)
    if not label_history:
        return _label_by_min_hash(remaining.rows, scope, seed=0)

    final_labels = label_history.pop()
    for labels in reversed(label_history):
        members = labels.table.select(
            *scope, col("node").alias("member"), col("component").alias("node")
        )
        component = coalesce("component", "node").alias("component")
        relabelled = final_labels.join(members, join_keys, "left")
        final_labels = Lookup(
            relabelled.select(*scope, col("member").alias("node"), component)
        )
    return final_labels.table


def _target_file_count(num_edges: int) -> int:
    """Scale the output file count with the edge count, which shrinks every iteration."""
    return num_edges // _EDGES_PER_FILE + 1


def _label_by_min_hash(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Set each node's ``component`` to the lowest-hash node among itself and its neighbours.

    Ordering by ID instead would remove only one edge per iteration from a chain of ascending IDs.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("one") < hash_node("other"), col("one")).otherwise(
        col("other")
    )
    endpoints = explode(array("one", "other")).alias("node")
    return (
        edges.select(*scope, endpoints, min_hash_node.alias("candidate"))
        .groupBy("node", *scope)
        .agg(min_by("candidate", hash_node("candidate")).alias("component"))
    )
