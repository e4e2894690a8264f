"""Test that fitted sampling rates meet feasible targets and minimize the error on infeasible ones."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when

from tests.llm.corpus import (
    assert_rows_kept,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from touchtrail.llm.domains import fit_domain_classifier
from touchtrail.llm.mixing import Mixture, fit_rates, mix_documents, plan_mixture
from touchtrail.llm.queries import LOW_QUALITY_DOMAIN, mixture_rates

DOMAINS = ("code", "law", "news")


def generate_domain_text(domain, seed, num_words=40):
    return generate_text(seed, num_words, vocabulary=50, prefix=domain)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (domain, generate_domain_text(domain, n))
        for domain in DOMAINS
        for n in range(30)
    ]
    rows += [(None, "no domain"), ("law", None)]
    training_df = documents(spark, rows, "domain string, text string")
    return fit_domain_classifier(training_df, "domain", buckets=2_048)


def fit_sampling_rates(spark, tokens, posteriors, mixture):
    rows = zip(range(len(tokens)), tokens.tolist(), posteriors.tolist(), strict=True)
    memberships_df = spark.createDataFrame(
        rows, "n int, tokens bigint, posterior array<double>"
    )
    rates = fit_rates(memberships_df, DOMAINS, mixture)
    rate_rows = memberships_df.select("n", rates.of(col("posterior"))).collect()
    return np.array([rate for _, rate in sorted(rate_rows)])


def test_classifier_posteriors_for_unseen_mixed_and_null_texts(spark, classifier):
    texts = [
        *(generate_domain_text(domain, 99) for domain in DOMAINS),
        "code1 law1 code2 law2",
        None,
    ]
    texts_df = spark.createDataFrame(enumerate(texts), "n int, text string")
    memberships = [
        row[1]
        for row in sorted(texts_df.select("n", classifier.membership("text")).collect())
    ]
    assert [row.words for row in memberships] == [40, 40, 40, 4, 0]
    assert np.allclose([row.posterior for row in memberships[:3]], np.eye(3), atol=0.01)
    assert min(memberships[3].posterior[:2]) > 0.25 > memberships[3].posterior[2]
    assert memberships[4].posterior == pytest.approx([30 / 91, 31 / 91, 30 / 91])


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 900, 500)
    posteriors = rng.dirichlet([1.2, 0.5, 0.2], 500)
    feasible_targets = (
        (np.where(posteriors[:, 0] < 0.4, 2.4, 0.05) * tokens)
        @ posteriors
        / tokens.sum()
    )
    weights = dict(zip(DOMAINS, feasible_targets.tolist(), strict=True)) | {
        "unknown": 5
    }
    rates = fit_sampling_rates(
        spark, tokens, posteriors, Mixture(weights, float(feasible_targets.sum()), 2.5)
    )
    assert (rates.min(), rates.max()) == (0, 2.5)
    assert (rates * tokens) @ posteriors / tokens.sum() == pytest.approx(
        feasible_targets, abs=1e-4
    )


def test_infeasible_targets_get_least_squares_fit(spark, caplog):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 90, 60)
    posteriors = rng.dirichlet([2, 1, 0.1], 60)
    rates = fit_sampling_rates(
        spark, tokens, posteriors, Mixture({"law": 1, "news": 2}, max_rate=2)
    )
    domain_tokens = tokens @ posteriors
    targets = tokens.sum() * np.array([0, 1, 2]) / 3

    def residuals(rates):
        return targets - (rates * tokens) @ posteriors

    optimal_rates = np.ones(60)
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates + posteriors @ (residuals(optimal_rates) / domain_tokens),
            0,
            2,
        )
    assert (residuals(rates) ** 2 / domain_tokens).sum() <= 1.001 * (
        residuals(optimal_rates) ** 2 / domain_tokens
    ).sum()
    assert "cannot meet" in caplog.text


def test_sampled_counts_match_plan_including_edge_cases(spark, classifier):
    rows = [
        (n, generate_domain_text(DOMAINS[min(n % 8, 2)], n)) for n in range(1_600)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    mixture = Mixture({"code": 2, "law": 1, "news": 2})
    fixed_token_count = when(isnotnull("doc_id"), 10)
    plan = plan_mixture(
        docs_df, classifier, mixture, tokens=fixed_token_count
    ).collect()
    assert Counter(row.doc_id for row in plan) == Counter(doc_id for doc_id, _ in rows)
    assert all(abs(row.copies - row.rate) < 1 and list(row.posterior) for row in plan)

    mixed_df = mix_documents(docs_df, classifier, mixture, tokens=fixed_token_count)
    sampled = [row[:2] for row in mixed_df.collect()]
    assert_rows_kept(mixed_df, docs_df, sampled)
    assert Counter(n for n, _ in sampled) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )
    domain_counts = Counter((text or "")[:3] for _, text in sampled)
    assert [domain_counts[d[:3]] / len(sampled) for d in DOMAINS] == pytest.approx(
        [0.4, 0.2, 0.4], abs=0.03
    )


def test_keeps_all_rows_without_training_examples(spark):
    empty_classifier = fit_domain_classifier(
        spark.createDataFrame([], "kind string, text string"), "kind"
    )
    docs_df = documents(spark, make_edge_case_rows())
    assert_rows_kept(
        mix_documents(docs_df, empty_classifier, Mixture({"law": 1}, 0.5)),
        docs_df,
        make_edge_case_rows(),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["none", "wordless"])
def test_plans_one_copy_per_row_when_corpus_has_no_tokens(spark, classifier, rows):
    plan = plan_mixture(
        documents(spark, rows), classifier, Mixture({"law": 1})
    ).collect()
    assert [(row.tokens, row.copies) for row in plan] == [(0, 1)] * len(rows)


def test_predicts_domains_and_preserves_token_total_on_sample_data(spark, small_dir):
    languages = dict(read_sample_rows(small_dir, "documents", "doc_id", "lang"))
    quality_labels = dict(read_sample_rows(small_dir, "labels", "doc_id", "quality"))
    rows = mixture_rates(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    held_out = [
        row
        for row in rows
        if row.doc_id not in quality_labels and row.domain != LOW_QUALITY_DOMAIN
    ]
    assert np.mean([row.domain == languages[row.doc_id] for row in held_out]) > 0.95
    total_tokens = sum(row.tokens for row in rows)
    assert sum(row.rate * row.tokens for row in rows) == pytest.approx(
        total_tokens, rel=1e-3
    )
