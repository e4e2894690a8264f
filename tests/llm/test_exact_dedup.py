"""Test exact deduplication against a brute-force reference, and the Bloom filter's error rates."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_rows_kept,
    documents,
    make_edge_case_rows,
    generate_text,
)
from touchtrail.llm.bloom import might_be_duplicate, build_duplicate_filter
from touchtrail.llm.exact_dedup import drop_duplicates, find_duplicates

ROWS = [
    *(
        (n, "the same" + " " * (n % 7) if n % 3 == 0 else generate_text(n, 8))
        for n in range(600)
    ),
    *enumerate(
        ["a b", "ab", "a\x0bb", "a\u00a0b", "a\x1cb", "AB", "😀😀 ", "😀\t😀"], 700
    ),
    (None, "a\nb"),
    *make_edge_case_rows(),
]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        normalized = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(normalized.encode()).digest()].append((doc_id, text))
    return groups


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("filter_bytes", [1 << 20, 8], ids=["roomy", "saturated"])
def test_find_duplicates_assigns_every_row_to_its_group(spark, filter_bytes):
    actual = find_duplicates(
        documents(spark, ROWS), max_filter_bytes=filter_bytes
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in brute_force_duplicate_groups(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    )


@pytest.mark.parametrize(
    "rows", [ROWS, [(1, "a"), (2, "b")], []], ids=["odd", "unique", "none"]
)
def test_drop_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = documents(spark, rows)
    expected = [group[0] for group in brute_force_duplicate_groups(rows).values()]
    assert_rows_kept(drop_duplicates(docs_df), docs_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicates(documents(spark, [])).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    value_expr = "if(id < 600000, id, id % 20000)"
    digests_df = spark.range(650_000, numPartitions=9).selectExpr(
        f"unhex(sha2(string({value_expr}), 256)) AS digest"
    )
    bloom_filter = build_duplicate_filter(digests_df, 650_000, max_bytes=1 << 20)
    is_candidate = might_be_duplicate(
        bloom_filter, [hashlib.sha256(b"%d" % n).digest() for n in range(600_000)]
    )
    assert is_candidate[:20_000].all() and is_candidate[20_000:].mean() < 0.005
    assert bloom_filter.nbytes <= 8 * 21_000
