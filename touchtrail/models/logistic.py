"""Per-project ridge logistic regression estimating each channel's effect on conversion odds.

The weights are a table with a row per project and channel. Each iteration joins them to the
journeys, sums the loss and its derivatives per channel, and takes one L-BFGS step for every project
that has not converged. The number of iterations therefore grows with neither projects nor channels.
The intercept is the weight of a sentinel channel present in every journey.
"""

import logging
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    col,
    collect_set,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    sort_array,
    when,
)

from touchtrail.models.training import as_lists, as_matrix, index_channels
from touchtrail.operators.journeys import JOURNEY_KEYS
from touchtrail.operators.skew import Lookup
from touchtrail.workspace import checkpointed, materialize_with_metrics, tabled

log = logging.getLogger(__name__)

# Channel names are never empty and "" sorts first, so this is each project's first feature.
_INTERCEPT = ""
_LBFGS_HISTORY_SIZE = 8
# Per feature: the accepted weight, its gradient, and the history of (step, gradient delta) pairs.
_LBFGS_STATE_WIDTH = 2 + 2 * _LBFGS_HISTORY_SIZE
_CHANNEL_COLUMNS = ["projectid", "channel", "all_journeys", "feature"]


def fit_channel_effects(
    steps: DataFrame, penalty: float = 0.0005, tolerance: float = 2e-6
) -> DataFrame:
    """Fit weights minimizing mean log loss plus ``penalty`` x squared weights, within ``tolerance``.

    Only projects with both converted and open journeys are fitted. The intercept has a null channel
    and is not penalised.
    """
    journeys = steps.groupBy(*JOURNEY_KEYS).agg(
        array_prepend(sort_array(collect_set("channel")), _INTERCEPT).alias("channels"),
        F.max("is_conversion").alias("converted"),
    )
    count_cols = ("journeys", "conversions")
    example_channels = checkpointed(
        journeys.groupBy("projectid", "channels")
        .agg(F.count("*").alias("journeys"), count_if("converted").alias("conversions"))
        .withColumn("example", monotonically_increasing_id())
    ).select("projectid", "example", *count_cols, explode("channels").alias("channel"))
    totals = (F.sum(name).alias(f"all_{name}") for name in count_cols)
    channel_totals = example_channels.groupBy("projectid", "channel").agg(*totals)
    has_both_outcomes = col("all_conversions").between(1, col("all_journeys") - 1)
    eligible_projects = channel_totals.filter(
        (col("channel") == _INTERCEPT) & has_both_outcomes
    )
    channels = index_channels(
        channel_totals.join(eligible_projects.select("projectid"), "projectid", "semi")
    )
    indexed = channels.join(example_channels, ["projectid", "channel"])
    entries = tabled(indexed.select("example", "feature", *count_cols))

    log_odds = expr("ln(all_conversions / (all_journeys - all_conversions))")
    initial_state = channels.table.select(
        *_CHANNEL_COLUMNS,
        when(col("channel") == _INTERCEPT, log_odds).otherwise(0.0).alias("weight"),
        lit(True).alias("is_open"),
        lit(np.inf).alias("objective"),
        array_repeat(lit(0.0), _LBFGS_STATE_WIDTH).alias("memory"),
    )
    state = materialize_with_metrics(initial_state, tabled, open=count_if("is_open"))
    for iteration in count():
        if not state.totals["open"]:
            break
        loss_terms = _aggregate_loss_terms(
            Lookup(state.narrowed("is_open", "feature", "weight")), entries
        )
        projects = state.rows.join(loss_terms, "feature", "left").groupBy("projectid")
        updated = projects.applyInArrow(
            lambda t: _line_search_step(t, penalty, tolerance), state.rows.schema
        )
        state = materialize_with_metrics(updated, tabled, open=count_if("is_open"))
    log.info("fitted %d weights in %d passes", state.row_count, iteration)
    return state.rows.select(
        "projectid",
        nullif("channel", lit(_INTERCEPT)).alias("channel"),
        col("all_journeys").alias("journeys"),
        "weight",
    )


def _aggregate_loss_terms(weights: Lookup, entries: DataFrame) -> DataFrame:
    """Sum the loss, gradient and Hessian diagonal per feature, over the journeys containing it."""
    margin = col("margin")
    journeys = col("journeys")
    conversions = col("conversions")
    log_partition = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    probability = exp(margin - log_partition)
    return (
        weights.join(entries, ["feature"])
        .withColumn("margin", F.sum("weight").over(Window.partitionBy("example")))
        .groupBy("feature")
        .agg(
            F.sum(journeys * log_partition - conversions * margin).alias("loss"),
            F.sum(journeys * probability - conversions).alias("slope"),
            F.sum(journeys * probability * (1 - probability)).alias("curvature"),
        )
    )


def _line_search_step(project: pa.Table, penalty: float, tolerance: float) -> pa.Table:
    """Accept the trial weights and propose the next step, or backtrack by halving the step."""
    if not project["is_open"][0].as_py():
        return project.drop_columns(["loss", "slope", "curvature"])
    project = project.sort_by("channel")
    weights = project["weight"].to_numpy()
    journeys = project["all_journeys"][0]
    ridge = 2 * penalty
    loss, loss_gradient, curvature = (
        project[name].to_numpy() / journeys.as_py()
        for name in ("loss", "slope", "curvature")
    )
    penalised = np.r_[0, weights[1:]]
    objective = loss[0] + penalty * penalised @ penalised
    gradient = loss_gradient + ridge * penalised

    memory = as_matrix(project["memory"], _LBFGS_STATE_WIDTH).T
    best_objective = project["objective"][0].as_py()
    step = weights - memory[0]
    is_active = _optimality_gap_bound(gradient, curvature, ridge) > tolerance
    if objective <= best_objective + 1e-4 * memory[1] @ step:
        history = np.vstack([step, gradient - memory[1], memory[2:-2]]) * np.isfinite(
            best_objective
        )
        memory = np.vstack([weights, gradient, history])
        best_objective = objective
        step = -_lbfgs_direction(gradient, curvature, history, ridge)
    else:
        step = step / 2
    updates = {
        "weight": memory[0] + step if is_active else weights,
        "is_open": np.full(len(weights), is_active),
        "objective": np.full(len(weights), best_objective),
        "memory": as_lists(memory.T),
    }
    return pa.table({name: project[name] for name in _CHANNEL_COLUMNS} | updates)


def _lbfgs_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: np.ndarray, ridge: float
) -> np.ndarray:
    """Run the two-loop recursion, preconditioned by a Newton step assuming independent channels."""
    pairs = zip(history[::2], history[1::2], strict=True)
    newest_first = [
        (step, grad_delta) for step, grad_delta in pairs if step @ grad_delta > 0
    ]
    alphas = []
    for step, grad_delta in newest_first:
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    frequency = curvature / curvature[0]
    direction = (gradient - frequency * gradient[0]) / (
        curvature * (1 - frequency) + ridge
    )
    direction[0] = gradient[0] / curvature[0] - frequency @ direction
    for (step, grad_delta), alpha in zip(newest_first[::-1], alphas[::-1], strict=True):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction


def _optimality_gap_bound(
    gradient: np.ndarray, curvature: np.ndarray, ridge: float
) -> float:
    """Bound the objective's gap to its minimum using only the ridge term's strong convexity."""
    residual_gradient = gradient - curvature / curvature[0] * gradient[0]
    return (
        residual_gradient @ residual_gradient / ridge + gradient[0] ** 2 / curvature[0]
    ) / 2
