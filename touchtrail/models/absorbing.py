"""Absorbing Markov chain statistics for all projects at once. Walks end in conversion or drop-off.

Let ``L`` be the diagonal matrix of state visit counts minus the matrix of transition counts, and
let ``G`` be its inverse. Then, without simulation or a step limit:

* ``G @ conversions`` is the conversion probability from each state;
* ``G @ continuations`` is the expected number of remaining touches;
* ``sum(solve(G[S, S], conversion_prob[S]))`` is the number of conversions lost if every walk that
  reaches the states ``S`` drops off, which needs only the columns of ``G`` for ``S``.

``G`` is never materialized. Each quantity is a linear solve with the sparse ``L``, whose size
scales with distinct transitions rather than hits. For removal effects, a project's channels are
distributed across multiple tasks.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
)

from touchtrail.settings import get_shuffle_partitions
from touchtrail.workspace import checkpointed

BLOCK_CHANNELS = 128

_SOLVE_BATCH_SIZE = 32
_RESTART_ITERATIONS = 20
_RESIDUAL_TOLERANCE = 1e-15


def compute_absorption_stats(moves: DataFrame) -> DataFrame:
    """Return each state's ``channel``, ``visits``, ``conversion_chance`` and ``touches_to_come``.

    The input holds, per ``projectid``, the transition count (``moves``) from a ``state`` of some
    ``channel`` to a ``next_state``. Absorbing transitions have a null ``next_state`` and record how
    many were ``conversions``.
    """
    stats_schema = "visits bigint, conversion_chance double, touches_to_come double"
    schema = f"projectid bigint, channel string, {stats_schema}"
    return moves.groupBy("projectid").applyInArrow(_solve_absorption_stats, schema)


def compute_removal_losses(
    moves: DataFrame, block_channels: int = BLOCK_CHANNELS
) -> DataFrame:
    """Return the conversions each ``channel`` ``closed`` and those ``lost`` if it is removed."""
    moves, num_tasks = checkpointed(moves), get_shuffle_partitions(moves.sparkSession)
    num_blocks = least(
        floor(count_distinct("channel") / block_channels) + 1, lit(num_tasks)
    )
    with_blocks = moves.join(
        moves.groupBy("projectid").agg(num_blocks.alias("blocks")), "projectid"
    )
    replicated = with_blocks.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    task = pmod(F.hash("projectid") + col("block"), lit(num_tasks)).cast("int")
    in_block = pmod(F.hash("channel"), "blocks") == col("block")
    partitioned = replicated.withColumns(
        {"task": task, "is_own": in_block}
    ).repartitionById(num_tasks, "task")
    schema = "projectid bigint, channel string, closed bigint, lost double"
    return partitioned.groupBy("task", "projectid").applyInArrow(
        _solve_removal_losses, schema
    )


class _AbsorbingChain:
    """One project's ``L``, scaled to a unit diagonal so that it has the form ``I - Q``.

    No state has more incoming than outgoing transitions. ``Q`` (applied by ``_onward``) therefore
    never increases a vector's norm, which guarantees that ``solve`` converges.
    """

    def __init__(self, moves: pa.Table) -> None:
        # Every state has an outgoing transition, so the source states cover all states.
        state_ids = pc.unique(moves["state"])
        source = pc.index_in(moves["state"], state_ids).to_numpy()
        target = pc.index_in(moves["next_state"], state_ids).fill_null(-1).to_numpy()
        counts = moves["moves"].to_numpy()
        self.states = moves.take(np.unique(source, return_index=True)[1])
        self.visits = np.bincount(source, counts)
        self.conversions = np.bincount(source, moves["conversions"].to_numpy())
        self.continuations = np.bincount(source, counts * (target >= 0))
        self._scale = 1 / np.sqrt(np.bincount(source, counts * (target != source)))

        off_diagonal = np.flatnonzero((target >= 0) & (target != source))
        off_diagonal = off_diagonal[np.argsort(source[off_diagonal], kind="stable")]
        self._targets = target[off_diagonal].astype(np.intp)
        self._sources, self._starts = np.unique(source[off_diagonal], return_index=True)
        self._weights = (counts * self._scale[source] * self._scale[target])[
            off_diagonal
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Compute ``G @ b`` for each row ``b`` of ``rhs`` by restarted minimal-residual iteration.

        A state that cannot reach the non-zero entries of ``b`` only ever receives zero updates, so
        its solution is exactly 0.
        """
        residual = rhs * self._scale
        solution = np.zeros_like(residual)
        threshold = _RESIDUAL_TOLERANCE * _row_norms(residual)
        basis = []
        while (_row_norms(residual) > threshold).any():
            direction = residual
            matvec = residual - self._onward(residual)
            for prev_direction, prev_matvec in basis:
                projection = np.vecdot(matvec, prev_matvec)[:, None]
                direction = direction - projection * prev_direction
                matvec = matvec - projection * prev_matvec
            is_active = (_row_norms(residual) > threshold) & (
                _row_norms(matvec) > 1e-9 * _row_norms(residual)
            )
            inv_norm = np.divide(
                1, _row_norms(matvec), out=np.zeros_like(threshold), where=is_active
            )
            direction = inv_norm * direction
            matvec = inv_norm * matvec
            step_size = np.vecdot(residual, matvec)[:, None]
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            basis.append((direction, matvec))
            if len(basis) == _RESTART_ITERATIONS:
                # Fixed-point steps propagate along long chains, where restarts alone converge slowly.
                for _ in range(_RESTART_ITERATIONS):
                    solution = solution + residual
                    residual = self._onward(residual)
                basis = []
        return solution * self._scale

    def _onward(self, rows: np.ndarray) -> np.ndarray:
        product = np.zeros_like(rows)
        for row, result in zip(rows, product, strict=True):
            terms = self._weights * row[self._targets]
            result[self._sources] = np.add.reduceat(terms, self._starts)
        return product


def _solve_absorption_stats(moves: pa.Table) -> pa.Table:
    chain = _AbsorbingChain(moves)
    conversion_prob, remaining_touches = chain.solve(
        np.stack([chain.conversions, chain.continuations])
    )
    key_columns = {name: chain.states[name] for name in ("projectid", "channel")}
    stats = {"conversion_chance": conversion_prob, "touches_to_come": remaining_touches}
    return pa.table(key_columns | {"visits": chain.visits.astype(np.int64)} | stats)


def _solve_removal_losses(moves: pa.Table) -> pa.Table:
    chain = _AbsorbingChain(moves)
    (conversion_prob,) = chain.solve(chain.conversions[None])
    block_states = chain.states.append_column(
        "number", [np.arange(len(conversion_prob))]
    ).filter(pc.field("is_own"))
    channels = block_states.group_by(["projectid", "channel"]).aggregate(
        [("number", "list")]
    )
    state_groups = channels["number_list"].to_pylist()

    state_to_group = {state: states for states in state_groups for state in states}
    columns = {}
    for batch in batched(state_to_group, _SOLVE_BATCH_SIZE):
        solutions = chain.solve(np.equal.outer(batch, np.arange(len(conversion_prob))))
        columns |= {
            state: solutions[i, state_to_group[state]] for i, state in enumerate(batch)
        }
    lost = [
        np.linalg.solve(np.transpose([*map(columns.get, s)]), conversion_prob[s]).sum()
        for s in state_groups
    ]
    closed = [int(chain.conversions[states].sum()) for states in state_groups]
    key_columns = {name: channels[name] for name in ("projectid", "channel")}
    return pa.table(
        key_columns | {"closed": np.array(closed, np.int64), "lost": np.array(lost)}
    )


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(rows, rows))[:, None]
