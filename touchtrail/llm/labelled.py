"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64


def sample_labels(labels: DataFrame, max_rows: int, id_column: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``labels``, regardless of partitioning.

    Selects the rows with the smallest id hashes. A pre-filter limits the sort to roughly twice the
    sample size.
    """
    id_hash = xxhash64(id_column)
    candidates_df = labels.filter(
        (id_hash / float(1 << 64) + 0.5) * labels.count() <= 2 * max_rows + 100
    )
    return candidates_df.orderBy(id_hash, *labels.columns).limit(max_rows)


def join_documents(
    sample: DataFrame, documents: DataFrame, id_column: str
) -> DataFrame:
    """Join ``documents`` to a bounded ``sample``, deduplicating by id to stay within its size."""
    return documents.join(broadcast(sample), id_column).dropDuplicates([id_column])
