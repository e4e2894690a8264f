"""Test SimHash fingerprints and near-duplicate clusters against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_rows_kept,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from touchtrail.llm.popcount_grid import popcount_embedding, link_fingerprints
from touchtrail.llm.queries import near_duplicates
from touchtrail.llm.simhash import drop_near_duplicates, find_near_duplicates

BASE_TEXT = generate_text("base", 400)
ROWS = [
    *(
        (n, f"{BASE_TEXT} {n % 50}" if n % 3 == 0 else generate_text(n, n % 40))
        for n in range(300)
    ),
    *enumerate(
        ["Two Words", "two\x0bwords", "two\u00a0words", "É é é", "é é é", "a a a a b"],
        400,
    ),
    (None, BASE_TEXT),
    *make_edge_case_rows(),
]


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_components(fingerprints, radius=3):
    unsigned = np.array(
        [fingerprint % (1 << 64) for fingerprint in fingerprints], np.uint64
    )
    pairs = np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius)
    return find_connected_components(
        fingerprints, ((fingerprints[i], fingerprints[j]) for i, j in pairs)
    )


def expected_rows(rows):
    """Return each row's ID, fingerprint and cluster representative (the row with the lowest ID)."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = brute_force_components(fingerprints)
    representatives = {}
    return [
        (row[0], fingerprint, representatives.setdefault(components[fingerprint], row))
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    ]


def generate_fingerprints():
    """Generate random fingerprints with neighbors 1 to 5 bits away, a long chain and a dense cluster."""
    rng = random.Random(0)

    def flip_bits(value, num_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(1_000))]
    fingerprints += [
        flip_bits(value, 1 + n % 5) for n, value in enumerate(fingerprints)
    ]
    for _ in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    fingerprints += [
        flip_bits(fingerprints[9], rng.randrange(9), bit_width=24) for _ in range(1_000)
    ]
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("segments", [2, 8, 32])
def test_embedding_hamming_distance_equals_popcount_manhattan_distance(spark, segments):
    df = spark.createDataFrame(zip(generate_fingerprints()[::10]), "f bigint")
    values, embeddings = (
        np.array(df.select("f", popcount_embedding("f", segments)).collect())
        .view("u8")
        .T
    )
    popcounts = (values[:, None] >> np.arange(64, dtype="u8") & 1).reshape(
        len(values), segments, -1
    )
    popcounts = popcounts.sum(axis=2).astype(int)
    manhattan = np.abs(popcounts[:, None] - popcounts).sum(axis=2)
    assert (np.bitwise_count(embeddings[:, None] ^ embeddings) == manhattan).all()
    assert (manhattan <= np.bitwise_count(values[:, None] ^ values)).all()


@pytest.mark.parametrize(
    ("radius", "segments", "cell_points"),
    [(3, 32, 2_048), (3, 16, 20), (5, 32, 30), (0, 4, 50)],
)
def test_connected_components_match_brute_force(spark, radius, segments, cell_points):
    fingerprints = generate_fingerprints()
    df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    edges = link_fingerprints(
        df, len(fingerprints), radius, segments, cell_points
    ).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, radius
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_assigns_edge_case_rows_to_expected_clusters(spark):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    expected = Counter(
        (doc_id, value, representative[0])
        for doc_id, value, representative in expected_rows(ROWS)
    )
    assert (
        Counter(
            (doc_id, value % (1 << 64), cluster_id)
            for doc_id, value, cluster_id in actual
        )
        == expected
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "none"])
def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    df = documents(spark, rows)
    assert_rows_kept(
        drop_near_duplicates(df), df, {row[2] for row in expected_rows(rows)}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, small_dir):
    expected = expected_rows(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    actual = sorted(near_duplicates(spark, small_dir).collect())
    assert actual == [
        (doc_id, f"{value:016x}", representative[0])
        for doc_id, value, representative in expected
    ]
