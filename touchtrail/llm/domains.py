"""A naive Bayes domain classifier, fitted and applied using only built-in Spark expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
)

from touchtrail.llm.columns import large_literal, text_or_empty

# Sentinel bucket appended once per example, so the same aggregation also counts documents.
_DOCUMENT_COUNT_BUCKET = -1


@dataclass(frozen=True)
class DomainClassifier:
    """Holds the log prior and the word bucket log-likelihoods of each domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_shares: tuple[list[float], ...]

    def membership(self, text_column: str) -> Column:
        """Return a struct of the word count (``words``) and the ``posterior`` over ``domains``.

        Words are not independent, so the plain product of their likelihoods would be overconfident.
        The log-likelihood is divided by the square root of the word count, which keeps posteriors
        soft for mixed and short texts. A text with no words gets the priors.
        """
        tables = [
            large_literal(log_probs, "array<double>") for log_probs in self.log_shares
        ]
        fields = [f"domain_{i}" for i in range(len(tables))]
        initial = struct(
            lit(0).alias("words"), *(lit(0.0).alias(field) for field in fields)
        )

        def add_word(acc: Column, bucket: Column) -> Column:
            updated = (
                (acc[f] + t[bucket]).alias(f)
                for f, t in zip(fields, tables, strict=True)
            )
            return struct((acc["words"] + 1).alias("words"), *updated)

        def finish(acc: Column) -> Column:
            temperature = sqrt(greatest(acc["words"], lit(1)))
            logits = [
                acc[f] / temperature + p
                for f, p in zip(fields, self.log_priors, strict=True)
            ]
            posterior = _softmax(array(*logits).cast("array<double>")).alias(
                "posterior"
            )
            return struct(acc["words"].cast("bigint").alias("words"), posterior)

        buckets = len(self.log_shares[0]) if tables else 1
        return aggregate(_word_buckets(text_column, buckets), initial, add_word, finish)


def fit_domain_classifier(
    examples: DataFrame,
    domain_column: str,
    text_column: str = "text",
    buckets: int = 16_384,
) -> DomainClassifier:
    """Fit a classifier on hashed word counts, collecting only ``buckets`` counts per domain.

    Examples with a null domain are ignored, and duplicates are counted every time they occur. Empty
    input yields a classifier with no domains and empty posteriors.
    """
    bucket_ids = array_append(
        _word_buckets(text_column, buckets), _DOCUMENT_COUNT_BUCKET
    )
    counts_df = (
        examples.select(col(domain_column).cast("string"), explode(bucket_ids))
        .toDF("domain", "bucket")
        .dropna()
        .groupBy("domain", "bucket")
        .count()
        .groupBy("domain")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))))
    )
    domain_counts = dict(sorted(counts_df.collect(), key=lambda row: row.domain))
    doc_counts = [
        counts.pop(_DOCUMENT_COUNT_BUCKET) for counts in domain_counts.values()
    ]
    bucket_totals = [
        1 + sum(counts.get(b, 0) for counts in domain_counts.values())
        for b in range(buckets)
    ]
    smoothing = buckets / sum(bucket_totals)

    def compute_log_probs(counts: dict[int, int]) -> list[float]:
        """Smooth towards the pooled distribution to avoid extreme estimates from few examples."""
        total = sum(counts.values()) + buckets
        probs = (
            (counts.get(b, 0) + smoothing * bucket_totals[b]) / total
            for b in range(buckets)
        )
        return [round(math.log(prob), 3) for prob in probs]

    log_priors = tuple(math.log(count / sum(doc_counts)) for count in doc_counts)
    return DomainClassifier(
        tuple(domain_counts),
        log_priors,
        tuple(map(compute_log_probs, domain_counts.values())),
    )


def _word_buckets(text_column: str, buckets: int) -> Column:
    words = regexp_extract_all(text_or_empty(text_column), lit(r"\S+"), 0)
    return transform(words, lambda word: pmod(F.hash(word), lit(buckets)))


def _softmax(logits: Column) -> Column:
    def normalise(scores: Column) -> Column:
        def sum_shifted_exp(score: Column) -> Column:
            return aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - score))

        return transform(scores, lambda score: 1 / sum_shifted_exp(score))

    return transform(array(logits), normalise)[0]
