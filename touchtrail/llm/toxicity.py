"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot express that an insult is toxic when it appears with a mention of a group but
harmless with a mention of an object. A factorization machine also learns these pairwise
interactions. A text's terms are its distinct words and their stems.

The model is trained on a bounded sample of labelled texts. A small hyperparameter grid is searched
in parallel, one task per candidate, and the best is selected using a validation set. Scoring reads
each text once and requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, xxhash64

from touchtrail.llm.columns import per_text, text_bytes
from touchtrail.llm.factorization import (
    Trainer,
    FactorizationMachine,
    Hyperparameters,
    count_document_frequencies,
)
from touchtrail.llm.labelled import sample_labels, join_documents
from touchtrail.llm.terms import BUCKETS, term_buckets

# Minimum document frequency for a term to get a linear weight and latent factors, respectively.
_WEIGHT_SUPPORT, _FACTOR_SUPPORT = 3, 20
_HYPERPARAMETER_GRID = (
    Hyperparameters(doubt=0.0, pace=0.5, shrinkage=0.6),
    Hyperparameters(doubt=2.0, pace=0.5, shrinkage=0.3),
    Hyperparameters(doubt=4.0, pace=0.5, shrinkage=0.05),
)
# One in this many examples is held out for validation during the grid search.
_VALIDATION_STRIDE = 5
_FIT_RESULT_SCHEMA = "loss double, setting int, bias double, buckets binary, weights binary, factors binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with at most ``BUCKETS`` terms; term ``n`` is bucket ``buckets[n]``."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is toxic, based only on the full text.

        A null or empty text has no terms, so its score is determined by the bias alone.
        """
        broadcast_model = spark.sparkContext.broadcast((self.buckets, *self.machine))

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buckets, *parameters = broadcast_model.value
            model = FactorizationMachine(*parameters)
            bucket_index = _build_bucket_index(buckets)
            for texts in batches:
                features = (
                    _lookup_known_terms(term_buckets(text.as_py()), bucket_index)
                    for text in texts
                )
                yield pa.array(model.chances(features))

        return toxicity(text_bytes(text_column))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 12_000,
    rank: int = 8,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, up to half of them per class.

    The bias is corrected for this downsampling, so scores reflect the true rate of toxic texts. A
    ``rank`` of 0 gives a linear model. Gradient descent runs for ``steps`` batches, then half as
    many more with the validation set included; stopping there prevents overfitting.

    Null ids and labels other than 0 and 1 are ignored. Labels are deduplicated by id, and an id is
    toxic if any of its labels is 1. If either class has no examples, every score is 0.
    """
    valid_labels_df = (
        labels.select(id_column, col(label_column).cast("int"))
        .toDF("id", "label")
        .dropna()
    )
    valid_labels_df = (
        valid_labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    max_per_class = max(1, max_examples // 2)
    class_counts = dict(valid_labels_df.groupBy("label").count().collect())
    non_toxic_df, toxic_df = (
        sample_labels(valid_labels_df.filter(col("label") == n), max_per_class, "id")
        for n in (0, 1)
    )
    texts_df = documents.select(id_column, text_column).toDF("id", "text")
    examples_df = join_documents(non_toxic_df.union(toxic_df), texts_df, "id").select(
        xxhash64(lit(1), "id").alias("draw"),
        "label",
        per_text(term_buckets, "text", "array<int>").alias("buckets"),
    )
    trials_df = examples_df.withColumn(
        "setting", explode(lit([*range(len(_HYPERPARAMETER_GRID))]))
    )
    grouped_trials = trials_df.repartitionById(
        len(_HYPERPARAMETER_GRID), "setting"
    ).groupBy("setting")
    results_df = grouped_trials.applyInArrow(
        lambda sample: _fit_candidate(sample, rank, steps), _FIT_RESULT_SCHEMA
    )
    best = results_df.orderBy("loss", "setting").first()
    if best is None:
        return ToxicityModel(
            np.empty(0, int),
            FactorizationMachine(-math.inf, np.empty(0), np.empty((0, 0))),
        )

    bias_correction = math.log(
        max(class_counts.get(1, 0), max_per_class)
        / max(class_counts.get(0, 0), max_per_class)
    )
    factors = np.frombuffer(best.factors).reshape(max(rank, 1), -1)
    model = FactorizationMachine(
        best.bias + bias_correction, np.frombuffer(best.weights), factors
    )
    return ToxicityModel(np.frombuffer(best.buckets, np.int32), model)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` to every row, including duplicates. Empty input stays empty."""
    return documents.withColumn(
        "score", model.score(documents.sparkSession, text_column)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(
        model.score(documents.sparkSession, text_column) < threshold
    )


def _fit_candidate(sample: pa.Table, rank: int, steps: int) -> pa.Table:
    """Fit one hyperparameter candidate on the training split, then continue on all examples.

    The reported loss is the held-out validation loss plus the final model's loss on all examples.
    """
    order = np.argsort(sample["draw"].to_numpy())
    hashed_texts = [sample["buckets"][index].values.to_numpy() for index in order]
    labels = sample["label"].to_numpy()[order]
    doc_frequencies = count_document_frequencies(hashed_texts, BUCKETS)
    buckets = np.flatnonzero(doc_frequencies >= _WEIGHT_SUPPORT).astype(np.int32)
    buckets = buckets[np.argsort(-doc_frequencies[buckets], kind="stable")]
    bucket_index = _build_bucket_index(buckets)
    support = doc_frequencies[buckets]
    features = [_lookup_known_terms(text, bucket_index) for text in hashed_texts]

    grid_index = sample["setting"][0]
    num_factor_terms = np.sum(support >= _FACTOR_SUPPORT)
    trainer = Trainer(
        features,
        labels,
        support,
        num_factor_terms,
        rank,
        _HYPERPARAMETER_GRID[grid_index.as_py()],
    )
    validation_size = len(features) // _VALIDATION_STRIDE
    validation_loss = trainer.descend(
        np.arange(validation_size, len(features)), steps
    ).loss(features[:validation_size], labels[:validation_size])
    model = trainer.descend(np.arange(len(features)), steps // 2)
    result = {
        "loss": validation_loss + model.loss(features, labels),
        "setting": grid_index,
        "bias": model.bias,
        "buckets": buckets.tobytes(),
        "weights": model.weights.tobytes(),
        "factors": model.factors.tobytes(),
    }
    has_both_labels = labels.min() < labels.max()
    return pa.Table.from_pylist([result]).filter([has_both_labels])


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in ``buckets``, or -1 if it is absent."""
    bucket_index = np.full(BUCKETS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _lookup_known_terms(buckets: np.ndarray, bucket_index: np.ndarray) -> np.ndarray:
    term_ids = bucket_index[buckets]
    return term_ids[term_ids >= 0]
