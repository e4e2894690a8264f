"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "id key row range task place weight digest rank serial blob carrier draw pool copy tokens "
    "posterior rate score label fingerprint first content notices n_words shard slot piece length "
    "vector cell page payload original _salt a.b"
).split()


def generate_text(seed, num_words, vocabulary=2_000, prefix="w"):
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_rows(first_id=1_000_000):
    """Return rows covering nulls, blank, non-ASCII and very long texts, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Ünï 😀 çode\u00a0İ\0",
        generate_text("long", 250_000),
    ]
    return [
        *enumerate(texts, first_id),
        (None, None),
        (None, generate_text("unnumbered", 30)),
        (-5, generate_text("repeated", 30)),
        (-5, generate_text("repeated", 30)),
        (-7, generate_text("one of two", 30)),
        (-7, generate_text("other of two", 30)),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a DataFrame from ``rows``, adding extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema)
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(lit(f"my {name}").alias(name) for name in extra_columns))


def assert_rows_kept(result_df, input_df, expected):
    """Assert that exactly the ``expected`` (id, text) rows remain, with all input columns unchanged."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert all(
        row[2:] == tuple(f"my {name}" for name in input_df.columns[2:]) for row in rows
    )


def read_sample_rows(data_dir, table, *columns):
    rows = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
