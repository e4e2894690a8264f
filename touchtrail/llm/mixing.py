"""Resample a corpus to target domain weights, using soft domain assignments.

A classifier gives each document a posterior over the domains. At a given *sampling rate*, the
document contributes rate x tokens x posterior expected tokens to each domain. Projected gradient
descent finds the rates, between 0 and a maximum, that fit those totals to their targets by least
squares.

A document's gradient is its posterior times the per-domain residuals. Each step is therefore one
aggregation over a narrow table that collects only a few sums per domain, and any document's rate
can be computed from its posterior and the list of steps. Text is never shuffled or joined, and only
built-in Spark expressions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    transform,
)

from touchtrail.functions.naming import unique_column_name
from touchtrail.llm.columns import large_literal, deterministic_uniform
from touchtrail.llm.domains import DomainClassifier
from touchtrail.workspace import tabled

log = logging.getLogger(__name__)

# Each iteration runs a line search over these step sizes. A step size of 1 never overshoots.
_STEP_SIZES = (1.0, 1.5, 2.0, 4.0, 8.0, 16.0, 64.0, 256.0)


@dataclass(frozen=True)
class Mixture:
    """Target mixture: ``weights`` by domain, and ``volume`` as a multiple of the corpus tokens.

    ``max_rate`` caps each document's sampling rate. Domains without a weight have a target of zero,
    and the weight of a domain unknown to the classifier is redistributed among the others. The fit
    converges once no target is missed by more than ``tolerance`` times the sum of the targets.
    """

    weights: Mapping[str, float]
    volume: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.max_rate, self.tolerance) <= 0:
            raise ValueError("volume, max_rate and tolerance must be positive")
        if min(self.weights.values(), default=0) < 0:
            raise ValueError("weights must not be negative")


@dataclass(frozen=True)
class SamplingRates:
    """A fitted sampling rate model, with the target and expected token counts per domain."""

    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    targets: Sequence[float] = ()
    expected: Sequence[float] = ()

    def of(self, posterior: Column) -> Column:
        """Compute a document's sampling rate by replaying the descent steps on its posterior."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = sum(
                (posterior[i] * step[i] for i in range(len(self.targets))), rate
            )
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        return aggregate(
            large_literal(self.steps, "array<array<double>>"),
            lit(self.start),
            apply_step,
        )


def plan_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``tokens``, ``posterior`` by domain, ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of the id and text. Token counts come
    from ``tokens`` if given, with null treated as 0, and default to word counts.

    Null or empty text has no words, so its rate is based on the priors. Ids may be null. Duplicate
    rows are each counted and get the same result. Other columns are ignored, and empty input yields
    empty output. If the classifier knows none of the weighted domains, there are no targets and
    every rate is at most 1.
    """
    memberships = _compute_memberships(
        documents, classifier, mixture, id_column, text_column, tokens
    )
    rates = fit_rates(memberships, classifier.domains, mixture)
    domains = large_literal(classifier.domains, "array<string>")
    return memberships.withColumn("rate", rates.of(col("posterior"))).select(
        "doc_id",
        "tokens",
        map_from_arrays(domains, "posterior").alias("posterior"),
        "rate",
        floor(col("rate") + col("draw")).cast("int").alias("copies"),
    )


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Emit each row as many times as ``plan_mixture`` specifies, with its columns unchanged."""
    memberships = _compute_memberships(
        documents, classifier, mixture, id_column, text_column, tokens
    )
    rates = fit_rates(memberships, classifier.domains, mixture)
    posterior = classifier.membership(text_column)["posterior"]
    rate = transform(array(posterior), lambda probs: rates.of(probs))[0]
    copies = floor(
        rate + deterministic_uniform(mixture.seed, id_column, text_column)
    ).cast("int")
    copy_column = unique_column_name("copy", documents)
    return documents.withColumn(
        copy_column, explode(array_repeat(lit(0), copies))
    ).drop(copy_column)


def fit_rates(
    memberships: DataFrame, domains: Sequence[str], mixture: Mixture
) -> SamplingRates:
    """Fit rates to the ``tokens`` and ``posterior`` of ``memberships``, from a uniform start.

    Each domain's squared residual is divided by its available tokens, and each document's step by
    its token count, so small domains converge as fast as large ones and long documents are not
    favoured. Stops when the targets are met, or logs a warning and stops when the loss plateaus.
    """
    weights = [mixture.weights.get(domain, 0.0) for domain in domains]
    if not sum(weights):
        return SamplingRates(min(1.0, mixture.max_rate), mixture.max_rate)
    (available_tokens,) = _expected_tokens(memberships, ["1"], len(domains))
    targets = [
        mixture.volume * sum(available_tokens) * weight / sum(weights)
        for weight in weights
    ]
    scales = [1 / max(tokens, 1.0) for tokens in available_tokens]
    start = float(min(mixture.volume, mixture.max_rate))
    rates = SamplingRates(
        start,
        float(mixture.max_rate),
        (),
        targets,
        [start * count for count in available_tokens],
    )
    rate_exprs = [
        f"least(greatest(rate + {size} * slope, 0), {rates.max_rate}D)"
        for size in _STEP_SIZES
    ]

    def residuals(expected: Sequence[float]) -> list[float]:
        return [
            target - tokens for target, tokens in zip(targets, expected, strict=True)
        ]

    def loss(expected: Sequence[float]) -> float:
        return sum(
            scale * residual**2
            for scale, residual in zip(scales, residuals(expected), strict=True)
        )

    while max(map(abs, residuals(rates.expected))) > mixture.tolerance * sum(targets):
        direction = [
            scale * residual
            for scale, residual in zip(scales, residuals(rates.expected), strict=True)
        ]
        slope = sum(
            col("posterior")[i] * component for i, component in enumerate(direction)
        )
        slopes_df = memberships.withColumns(
            {"rate": rates.of(col("posterior")), "slope": slope}
        )
        candidates = zip(
            _expected_tokens(slopes_df, rate_exprs, len(domains)),
            _STEP_SIZES,
            strict=True,
        )
        expected, step_size = min(candidates, key=lambda candidate: loss(candidate[0]))
        if loss(expected) > (1 - mixture.tolerance) * loss(rates.expected):
            shortfalls = dict(
                zip(domains, map(round, residuals(rates.expected)), strict=True)
            )
            log.warning(
                "the corpus cannot meet the mixture; tokens short by domain: %s",
                shortfalls,
            )
            break
        step = [step_size * component for component in direction]
        rates = replace(rates, steps=(*rates.steps, step), expected=expected)
    return rates


def _compute_memberships(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    tokens: Column | None,
) -> DataFrame:
    """Classify each text once and materialize the narrow table that each descent step scans."""
    classified_df = documents.select(
        col(id_column).alias("doc_id"),
        deterministic_uniform(mixture.seed, id_column, text_column).alias("draw"),
        (lit(None) if tokens is None else greatest(tokens, lit(0))).alias("given"),
        inline(array(classifier.membership(text_column))),
    )
    token_count = coalesce(col("given").cast("bigint"), "words").alias("tokens")
    return tabled(classified_df.select("doc_id", "draw", token_count, "posterior"))


def _expected_tokens(
    memberships: DataFrame, rate_exprs: Sequence[str], num_domains: int
) -> list[list[float]]:
    """Return the expected tokens per domain for each SQL expression in ``rate_exprs``."""

    def build_totals_expr(rate_expr: str) -> str:
        sums = (
            f"coalesce(sum({rate_expr} * tokens * posterior[{i}]), 0)"
            for i in range(num_domains)
        )
        return f"array({', '.join(sums)})"

    return list(memberships.selectExpr(*map(build_totals_expr, rate_exprs)).first())
