"""Test secret findings against Python regex matching, and incremental scans. All secrets are fake."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from touchtrail.llm import secret_scan
from touchtrail.llm.queries import secret_findings
from touchtrail.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    Rule,
    read_ledger,
    scan_secrets,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
HISTORY_SCHEMA = "path string, revision int, text string"


def brute_force_secret_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(span[1] for span in spans)
    serialized = ",".join(span[2] for span in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_findings_match_brute_force_on_sample_edge_case_and_fuzzed_documents(
    spark, small_dir, tmp_path
):
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "apikey",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "😀",
        "é",
        "\n",
    ]
    fragments += ["AKIA", "EXAMPLE", "0123abcd", "deadbeef", "to\u212aen", "ſecret"]
    rng = random.Random(0)
    rows = [
        *read_sample_rows(small_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(),
    ]
    rows += [(-n, "".join(rng.choices(fragments, k=60))) for n in range(10, 600)]
    rows.append((-1, "😀 token=0123456789abcdef " * 30_000))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter(
        (doc_id, *brute_force_secret_scan(text)) for doc_id, text in rows
    )
    assert (
        Counter(map(tuple, secret_findings(spark, str(tmp_path)).collect())) == expected
    )


def test_assignment_span_includes_key_even_when_value_span_is_cached(spark, tmp_path):
    # Fake credentials. The second match meets the minimum length, but its value does not.
    df = documents(spark, [(1, "😀 token = 'made-up-value' password=too-short")])

    def get_spans(rule):
        (row,) = scan_secrets(df, str(tmp_path), rules=[rule]).collect()
        return [(finding.start, finding.end) for finding in row.findings]

    assignment_rule = GENERIC_RULES[0]
    assert get_spans(replace(assignment_rule, spans_match=False)) == [(11, 24)]
    assert get_spans(assignment_rule) == [(2, 24)]


def test_detects_known_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 20,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_password": "made-up",
    }
    texts = [f"é {secret} é" for secret in secrets.values()] + [
        "db://me:made-up@host.example"
    ]
    df = documents(spark, list(enumerate(texts)))
    results = scan_secrets(df, str(tmp_path), rules=FORMAT_RULES).collect()
    spans = [
        (f.kind, texts[row.doc_id][f.start : f.end])
        for row in results
        for f in row.findings
    ]
    assert sorted(spans) == sorted(secrets.items())


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def run_scan(rows, *rules):
        df = spark.createDataFrame(rows, HISTORY_SCHEMA)
        results = scan_secrets(
            df, str(tmp_path), ("path", "revision"), rules=rules
        ).collect()
        pair_count = sum(
            len(row.rule_versions)
            for row in read_ledger(spark, str(tmp_path)).collect()
        )
        return {
            row[:2]: [(f.kind, f.start, f.end) for f in row.findings] for row in results
        }, pair_count

    pin_rule = Rule("pin", r"\d{4}")
    word_rule = Rule("word", "open")
    updated_pin_rule = Rule("pin", r"\d{5}")
    history = [
        ("a", 1, "pin 1234"),
        ("a", 2, "clean"),
        ("a", 3, "pin 1234"),
        ("b", 1, "pin 1234"),
    ]
    initial_findings = {row[:2]: [("pin", 4, 8)] for row in history} | {("a", 2): []}
    assert run_scan(history, pin_rule, word_rule) == (initial_findings, 4)
    assert run_scan(history, pin_rule, word_rule) == (initial_findings, 4)
    assert len(list(tmp_path.iterdir())) == 1

    history += [("c", 1, "open 98765"), ("moved", 1, "clean")]
    new_findings = {("c", 1): [("word", 0, 4), ("pin", 5, 9)], ("moved", 1): []}
    assert run_scan(history, pin_rule, word_rule) == (
        initial_findings | new_findings,
        6,
    )
    previous_runs = set(tmp_path.iterdir())
    updated_findings = {row[:2]: [] for row in history} | {
        ("c", 1): [("word", 0, 4), ("pin", 5, 10)]
    }
    assert run_scan(history, updated_pin_rule, word_rule) == (updated_findings, 9)

    (last_run,) = set(tmp_path.iterdir()) - previous_runs
    (last_run / "_SUCCESS").unlink()
    assert run_scan(history, updated_pin_rule, word_rule) == (updated_findings, 9)


@pytest.mark.parametrize("filter_words", [1, 1 << 21], ids=["overfull", "roomy"])
def test_scans_each_blob_rule_pair_once_regardless_of_filter_size(
    spark, tmp_path, monkeypatch, filter_words
):
    scan_counts = Counter()
    original_scan = secret_scan._scan

    def spy_on_scan(pending_df, rules):
        scan_counts.update(
            (row.text, rule)
            for row in pending_df.collect()
            for rule in row.rule_versions
        )
        return original_scan(pending_df, rules)

    monkeypatch.setattr(secret_scan, "_scan", spy_on_scan)
    monkeypatch.setattr(secret_scan, "_MAX_FILTER_WORDS", filter_words)
    rows = [(n, f"pin {n if n % 3 else n % 60}") for n in range(1_500)]
    pin_rule = Rule("pin", r"\d{4}")
    word_rule = Rule("word", "pin")
    for num_rows, rules in (
        (900, [pin_rule]),
        (1_000, [pin_rule]),
        (1_500, [pin_rule, word_rule]),
    ):
        scan_secrets(documents(spark, rows[:num_rows]), str(tmp_path), rules=rules)
        assert scan_counts == {
            (text, rule.version): 1 for _, text in rows[:num_rows] for rule in rules
        }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_skew_from_heavily_duplicated_blob(spark, tmp_path):
    rows = [
        (n // 2, "f" * 16 + " " + "0" * 20 if n % 3 == 0 else f"text {n}")
        for n in range(600)
    ]
    results = scan_secrets(documents(spark, [*rows, *rows]), str(tmp_path)).collect()
    assert Counter(len(row.findings) for row in results) == {2: 400, 0: 800}
    assert {(f.start, f.end) for row in results for f in row.findings} == {
        (0, 16),
        (17, 37),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert scan_secrets(documents(spark, []), str(tmp_path / "ledger")).collect() == []
