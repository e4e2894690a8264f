"""Test toxicity scoring on held-out texts. The "toxic" texts use harmless placeholder words."""

import random
import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_rows_kept,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from touchtrail.llm.factorization import FactorizationMachine
from touchtrail.llm.queries import toxicity_scores
from touchtrail.llm.terms import term_buckets
from touchtrail.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def held_out_accuracy(spark, examples, **fit_params):
    df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    train_labels = [(n, label) for n, (_, label) in enumerate(examples) if n % 5]
    model = fit_toxicity(
        df, spark.createDataFrame(train_labels, LABELS_SCHEMA), **fit_params
    )
    scored_rows = score_toxicity(df.filter("doc_id % 5 = 0"), model).collect()
    return np.mean(
        [(row.score >= 0.5) == examples[row.doc_id][1] for row in scored_rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, 300) + f" Grumble{n}" * (n % 8 == 0))
        for n in range(800)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(800)]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (8, 0),
        (-5, 0),
        (1_000_000, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows()),
        documents(spark, labels, LABELS_SCHEMA),
        max_examples=400,
    )


def test_terms_are_distinct_words_and_stems_regardless_of_position():
    def hash_terms(text):
        return set(term_buckets(text.encode()).tolist())

    assert hash_terms("“Grüße”, 42_x—grüße!") == hash_terms("grüße") | hash_terms(
        "42"
    ) | hash_terms("x")
    assert [len(hash_terms(word)) for word in ("", "?", "abc", "abcd", "abcdefgh")] == [
        0,
        0,
        1,
        2,
        5,
    ]
    assert len(hash_terms("grumble") & hash_terms("grumpy")) == 1
    anagrams = ["".join(letters) for letters in permutations("abcdefg")]
    assert len(hash_terms(" ".join(anagrams))) > 0.995 * (840 + 2_520 + 3 * 5_040)
    assert hash_terms(" ".join(anagrams * 60)) == hash_terms(" ".join(anagrams))


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-0.3, rng.normal(size=8), rng.normal(size=(3, 5)))
    for terms in ([], [6], [0, 7], [0, 2, 3, 4, 5]):
        pairs = combinations([fm.factors[:, term] for term in terms if term < 5], 2)
        log_odds = -0.3 + fm.weights[terms].sum() + sum(a @ b for a, b in pairs)
        (probability,) = fm.chances([np.array(terms, int)])
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_that_linear_model_misses(spark):
    """The label depends on the adjective-noun combination, so neither word is predictive alone."""
    adjectives = ["soggy", "rusty", "limp", "creaky"]
    nouns = ["elves", "robots", "imps", "droids"]
    rng, examples = random.Random(0), []
    for n in range(1_500):
        adjective_index = rng.randrange(4)
        noun_index = rng.randrange(4)
        text = f"{adjectives[adjective_index]} {generate_text(n, 15, 200)} {nouns[noun_index]}"
        examples.append((text, int(adjective_index % 2 == noun_index % 2)))
    assert held_out_accuracy(spark, examples) > 0.97
    assert held_out_accuracy(spark, examples, rank=0) < 0.65


def test_distinguishes_insult_group_pairs_from_same_category_pairs_in_long_texts(spark):
    insults = ["soggy", "rusty", "limp"]
    groups = ["elves", "robots", "imps"]
    rng, examples = random.Random(1), []
    for n in range(3_000):
        toxic_pair = [rng.choice(insults), rng.choice(groups)]
        suffixes = [
            toxic_pair,
            toxic_pair,
            rng.sample(insults, 2),
            rng.sample(groups, 2),
            [],
            [],
        ]
        suffix_index = rng.randrange(6)
        filler = generate_text(n, rng.choice([50, 300, 1_500]), 5_000)
        examples.append(
            (" ".join([filler, *suffixes[suffix_index]]), int(suffix_index < 2))
        )
    assert held_out_accuracy(spark, examples) > 0.97
    assert held_out_accuracy(spark, examples, rank=0) < 0.87


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 30, 300) * 5_000 + " GRUMBLING"),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.doc_id for row in scored_rows if row.score >= 0.5] == [1]
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("clean", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_drops_only_toxic_rows(spark, model, clean):
    df = documents(
        spark,
        [*clean, *[(n, f"{generate_text(n, 30, 300)} grumbles") for n, _ in clean]],
    )
    assert_rows_kept(drop_toxic(df, model), df, clean)


@pytest.mark.parametrize(
    "labels", [[], [(-5, 0)], [(-5, 1)]], ids=["none", "clean", "toxic"]
)
def test_keeps_all_rows_when_training_data_lacks_a_class(spark, labels):
    df = documents(spark, make_edge_case_rows())
    untrained_model = fit_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_rows_kept(drop_toxic(df, untrained_model), df, make_edge_case_rows())


def test_scores_sample_documents_without_label_leakage(spark, small_dir, tmp_path):
    labels = dict(read_sample_rows(small_dir, "labels", "doc_id", "toxic"))
    rows = sorted(toxicity_scores(spark, small_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.92

    flipped_labels = labels | {row.doc_id: 1 - labels[row.doc_id] for row in eval_rows}
    spark.createDataFrame(flipped_labels.items(), LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df = documents(
        spark, read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == rows
