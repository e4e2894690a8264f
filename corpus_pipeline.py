"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing the ``labels`` table. Every stage except the last is a filter: it returns a subset of its
input rows with all columns unchanged, including extra columns of any name. Any value may be null,
texts are never truncated, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from touchtrail.llm import queries
from touchtrail.llm.columns import limit_arrow_batch_size
from touchtrail.llm.exact_dedup import drop_duplicates
from touchtrail.llm.mixing import Mixture, mix_documents
from touchtrail.llm.simhash import drop_near_duplicates
from touchtrail.llm.toxicity import drop_toxic
from touchtrail.workspace import tabled

# Upsampling would undo the two deduplication stages, so the mixture only downsamples.
MIXTURE = Mixture(queries.DOMAIN_WEIGHTS, volume=0.6, max_rate=1.0)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Identical texts get the same result. All documents are kept unless the labels include both
    toxic and clean examples.
    """
    limit_arrow_batch_size(spark)
    model = queries.toxicity_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, threshold=queries.TOXICITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the longest in each group.

    Ties are broken by smallest id, nulls last. Blank texts collapse to one row, as do duplicate rows.
    """
    limit_arrow_batch_size(spark)
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, blank texts form a single group, and duplicate rows collapse to one.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents at rates fitted to the target domain weights.

    Sampling uses a hash of id and text, so duplicate rows are kept or dropped together. The rate for
    empty text comes from the domain priors. With no labelled documents there is no target to fit,
    so all documents are kept.
    """
    classifier = queries.domain_classifier(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return mix_documents(docs, classifier, MIXTURE)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence.

    Empty text yields one piece containing only the end token. Rows with null or duplicate ids are
    also packed.
    """
    limit_arrow_batch_size(spark)
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = tabled(stage(spark, docs, sf_dir))
    return docs
