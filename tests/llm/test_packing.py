"""Test that packing places each token exactly once, respects capacities and uses few sequences."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from touchtrail.llm.packing import (
    TOKEN_TYPE,
    BestFit,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from touchtrail.llm.queries import TOKENIZER_FILE, packed_documents
from touchtrail.llm.tokens import build_encoder, read_tokenizer


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_pieces(rows, size):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = [0, *reversed(range(len(token_ids) - size, 0, -size))]
        for piece_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)], strict=True)
        ):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], TOKEN_TYPE
            ).tobytes()


def validate_and_count_sequences(rows, fit):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        assert (
            [sum(lengths), len(lengths), sum(n * n for n in lengths)] <= fit.capacity
        ).all()
    return len(sequences)


def brute_force_pack(lengths, fit):
    free_capacity, placements = [], []
    scale = np.array(fit.weights) / np.square(fit.capacity, dtype=float)
    for length in lengths:
        demand = np.array([length, 1, length * length])
        candidates = [
            (
                (
                    (remaining - demand) ** 2
                    if fit.rule == "norm"
                    else remaining * demand
                )
                @ scale,
                sequence_id,
            )
            for sequence_id, remaining in enumerate(free_capacity)
            if (remaining >= demand).all()
        ]
        sequence_id = min(candidates)[1] if candidates else len(free_capacity)
        free_capacity += [] if candidates else [fit.capacity]
        placements.append((sequence_id, fit.tokens - free_capacity[sequence_id][0]))
        free_capacity[sequence_id] = free_capacity[sequence_id] - demand
    return placements


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    fragments = [
        "a",
        "Zebra",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "12",
        "½",
    ]
    fragments += [
        "é",
        "e\u0301",
        "漢",
        "😀",
        "!",
        "...",
        "\0",
        "<|endoftext|>",
        " " * 999,
        "\n" * 1001,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2_000)]
    encode = build_encoder(read_tokenizer(tokenizer_path(name)))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for text in [*texts, " " * 1_500_000 + "x", "ab" * 100_000]:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_placement_batched_by_length_matches_brute_force(rule):
    fit = BestFit(
        tokens=64, documents=4, attention=2_048, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = -np.sort(-np.random.default_rng(0).integers(1, 45, 400))
    assert list(zip(*fit.place(lengths), strict=True)) == brute_force_pack(lengths, fit)


@pytest.mark.parametrize(
    ("fit", "sequences"),
    [(BestFit(60), 1), (BestFit(60, documents=2), 3), (BestFit(60, attention=300), 2)],
)
def test_each_capacity_limit_is_enforced(fit, sequences):
    assert len(set(fit.place(np.full(6, 10))[0])) == sequences


@pytest.mark.parametrize("length", [0, 11, 65])
def test_empty_or_oversized_piece_raises(length):
    with pytest.raises(ValueError, match="fits in no sequence"):
        BestFit(64, attention=100).place(np.array([length]))


def test_packing_round_trips_edge_case_documents(spark):
    rows = [*make_edge_case_rows(), *((n, " a" * n) for n in (62, 63, 64, 127, 128))]
    rows += [(n, generate_text(n, n % 40)) for n in range(200, 400)]
    fit = BestFit(64, documents=4)
    pieces_df = tokenize_and_split(
        documents(spark, rows), tokenizer_path(), end_id=2, max_tokens=64
    )
    packed_df = pack_pieces(pieces_df, fit, pool_pieces=1_000)
    expected = list(expected_pieces(rows, 64))
    assert Counter(row[:5] for row in packed_df.collect()) == Counter(expected)

    sequences = assemble_sequences(packed_df).collect()
    unpacked_pieces = Counter()
    assert len(sequences) == validate_and_count_sequences(packed_df.collect(), fit)
    for row in sequences:
        parts = np.split(
            np.frombuffer(row.tokens, TOKEN_TYPE), np.cumsum(row.lengths)[:-1]
        )
        unpacked_pieces.update(
            zip(row.doc_ids, (part.tobytes() for part in parts), strict=True)
        )
    assert unpacked_pieces == Counter((piece[0], piece[4]) for piece in expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packs_input_skewed_by_duplicate_rows(spark):
    columns = (
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "1 + id % 3 * 20 AS length",
    )
    pieces_df = spark.range(900).selectExpr(
        *columns, "'mine' AS pool", "'mine' AS offset"
    )
    rows = pack_pieces(pieces_df, BestFit(64), pool_pieces=100).collect()
    assert len(rows) == 900 and {row.pool for row in rows} == {"mine"}
    assert validate_and_count_sequences(rows, BestFit(64)) < 330


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), tokenizer_path(), 2)
        ).collect()
        == []
    )


def test_sequence_count_is_near_optimal_on_sample_data(spark, small_dir):
    rows = packed_documents(spark, small_dir).collect()
    expected = expected_pieces(
        read_sample_rows(small_dir, "documents", "doc_id", "text"), 1_024
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lower_bound = math.ceil(sum(row.length for row in rows) / 1_024)
    assert validate_and_count_sequences(rows, BestFit()) <= 1.01 * lower_bound
