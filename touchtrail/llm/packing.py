"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths,
assuming no cross-document attention). Pieces are placed in descending order of length. Among the
sequences with enough of every capacity, each piece goes to the best fit, scored by the weighted
residual norm or dot product of Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin
Packing" (2011).

Pieces are hash-partitioned into pools of bounded size, which are packed in parallel. Every pool
sees the full length distribution, so the overhead is little more than its last, partial sequence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from touchtrail.functions.naming import unique_column_name
from touchtrail.llm.columns import text_bytes
from touchtrail.llm.tokens import build_encoder, read_tokenizer
from touchtrail.operators.skew import salt, estimate_salts_per_key
from touchtrail.workspace import materialize_with_metrics, tabled

TOKEN_TYPE = np.dtype("<u4")

_BATCH_TOKENS = 1 << 20
_PIECE_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class BestFit:
    """Sequence capacities and the heuristic for choosing among feasible sequences.

    ``attention`` defaults to the cost of one full-length piece. ``weights`` apply to tokens,
    documents and attention, each normalised by its capacity. The ``norm`` rule minimises the
    weighted squared residual capacity after placement; ``dot`` minimises the weighted dot product
    of demand and free capacity. The default weights favour tokens, giving the fewest sequences.
    """

    tokens: int = 1_024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            self.capacity.min() < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                "capacities must be positive, weights not negative, rule norm or dot"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence and offset. ``lengths`` must be in descending order.

        The sequence chosen for a piece remains the best fit for the next piece of the same length
        while it has capacity, so all pieces of one length are placed in a single step.
        """
        capacity = self.capacity
        scale = np.array(self.weights) / np.square(capacity, dtype=float)
        residual = np.tile(capacity, (len(lengths), 1))
        sequences = np.zeros_like(lengths)
        offsets = np.zeros_like(lengths)
        num_open = num_placed = 0
        for length, count in reversed(
            [*zip(*np.unique(lengths, return_counts=True), strict=True)]
        ):
            demand = np.array([length, 1, length * length])
            if length < 1 or (demand > capacity).any():
                raise ValueError(f"a piece of {length} tokens fits in no sequence")
            feasible = np.flatnonzero(residual[:num_open, 0] >= length)
            feasible = feasible[(residual[feasible] >= demand).all(axis=1)]
            cost = np.square(residual[feasible] - demand, dtype=float)
            if self.rule == "dot":
                cost = residual[feasible] * demand.astype(float)
            ranked = feasible[np.argsort(cost @ scale, kind="stable")[:count]]
            candidates = np.append(ranked, np.arange(num_open, num_open + count))
            free_slots = (residual[candidates] // demand).min(axis=1)
            starts = np.minimum(np.cumsum(free_slots) - free_slots, count)
            allocated = np.minimum(free_slots, count - starts)

            targets = np.repeat(candidates, allocated)
            slots = np.arange(count) - np.repeat(starts, allocated)
            sequences[num_placed : num_placed + count] = targets
            offsets[num_placed : num_placed + count] = (
                self.tokens - residual[targets, 0] + slots * length
            )
            residual[candidates] -= np.outer(allocated, demand)
            num_open = max(num_open, targets.max() + 1)
            num_placed = num_placed + count
        return sequences, offsets


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 1_024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``max_tokens``.

    Returns ``doc_id``, a 0-based ``piece`` index, its ``start`` in the document, its ``length``,
    and its ``tokens`` as bytes of ``TOKEN_TYPE``. Only a document's first piece can be partial.

    A null or empty text yields one piece containing ``end_id``. Every row is treated as a document,
    even with a null or duplicate id. Other columns are dropped. Empty input gives empty output.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    end_bytes = np.array(end_id, TOKEN_TYPE).tobytes()
    itemsize = TOKEN_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer.value)
        for batch in batches:
            rows, pieces, buffered_tokens = [], [], 0
            for row, text in enumerate(batch["text"]):
                ids = encode(text.as_py().decode(errors="replace"))
                token_bytes = ids.astype(TOKEN_TYPE, copy=False).tobytes() + end_bytes
                start = 0
                ends = range(len(ids) % max_tokens + 1, len(ids) + 2, max_tokens)
                for piece, end in enumerate(ends):
                    pieces.append(
                        (
                            piece,
                            start,
                            end - start,
                            token_bytes[start * itemsize : end * itemsize],
                        )
                    )
                    start = end
                rows += [row] * len(ends)
                buffered_tokens += start
                if buffered_tokens >= _BATCH_TOKENS or row == len(batch) - 1:
                    output_batch = pa.RecordBatch.from_struct_array(
                        pa.array(pieces, _PIECE_TYPE)
                    )
                    yield output_batch.add_column(
                        0, "doc_id", batch["doc_id"].take(rows)
                    )
                    rows, pieces, buffered_tokens = [], [], 0

    texts = documents.select(id_column, text_bytes(text_column)).toDF("doc_id", "text")
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, tokens binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, strategy: BestFit = BestFit(), pool_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``. Other columns are shuffled too, so
    drop the tokens if only the plan is needed. A task packs about ``pool_pieces`` pieces at a time.
    Null and duplicate ids are allowed, and length ties are broken by a hash of id and piece. A
    length that is null, below 1 or over capacity raises an error. Empty input gives empty output.
    """
    materialized = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), tabled
    )
    hash_column = unique_column_name("draw", pieces)
    pool_column = unique_column_name("pool", pieces)
    key_columns = ["doc_id", "piece"]
    salts = estimate_salts_per_key(materialized.rows, key_columns)
    salt_columns = [] if salts is None else [salt(salts), "length"]
    num_pools = max(1, math.ceil(materialized.row_count / pool_pieces))
    hashed = materialized.rows.withColumn(
        hash_column, xxhash64(*key_columns, *salt_columns)
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (hash_column, "ascending")])
        sequences, offsets = strategy.place(
            table["length"].fill_null(0).to_numpy().astype(np.int64)
        )
        sequence_ids = sequences * num_pools + table[pool_column][0].as_py()
        packed = table.drop_columns([hash_column, pool_column]).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    schema = f"{materialized.rows.schema.toDDL()}, sequence_id bigint, offset bigint"
    with_pool = hashed.withColumn(pool_column, pmod(hash_column, lit(num_pools)))
    return with_pool.groupBy(pool_column).applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens`` and per-piece ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "tokens"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
