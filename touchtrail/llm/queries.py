"""Queries that run each corpus operator with production settings on a table in a data directory.

The directory holds ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic) for
a subset of them, ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Results
contain digests instead of texts and tokens, which keeps them small and auditable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    map_entries,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from touchtrail.llm.columns import text_bytes
from touchtrail.llm.domains import DomainClassifier, fit_domain_classifier
from touchtrail.llm.exact_dedup import find_duplicates
from touchtrail.llm.labelled import sample_labels, join_documents
from touchtrail.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from touchtrail.llm.licenses import notice_confidence, scan_licenses
from touchtrail.llm.mixing import Mixture, plan_mixture
from touchtrail.llm.neighbours import build_index, nearest_neighbours
from touchtrail.llm.packing import BestFit, tokenize_and_split, pack_pieces
from touchtrail.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from touchtrail.llm.sharding import assign_shards
from touchtrail.llm.simhash import find_near_duplicates
from touchtrail.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from touchtrail.llm.warc import read_archives, resolve_revisits, write_archives
from touchtrail.sources.tables import table_path
from touchtrail.workspace import make_unique_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
NUM_NEIGHBOURS = 10
QUERY_ID_STRIDE = 100
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
PACKING_STRATEGY = BestFit(tokens=1_024)
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# A high-quality document's domain is its language; all low-quality documents share one domain.
LOW_QUALITY_DOMAIN = "poor"
DOMAIN_WEIGHTS = {
    "en": 0.52,
    "de": 0.16,
    "fr": 0.16,
    "es": 0.11,
    LOW_QUALITY_DOMAIN: 0.05,
}
MAX_DOMAIN_EXAMPLES = 20_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping equal texts adjacent."""
    text = text_bytes("text")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assigned = assign_shards(
        records, NUM_SHARDS, key=col("text_crc32"), size=col("size")
    )
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector, scored by Euclidean distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    neighbours = nearest_neighbours(build_index(vectors), queries, NUM_NEIGHBOURS)
    return neighbours.withColumnsRenamed({"id": "vec_id", "distance": "score"})


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS fault
FROM payloads
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``output`` and list their records."""
    output_dir = output or make_unique_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    digests = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    captures = read_archives(spark, output_dir).withColumns(digests)
    metadata = captures.drop("payload", "archive", "url", "declared_digest")
    resolved = resolve_revisits(metadata, *digests)
    return resolved.select("page_id", *digests, "record_type", "refers_to", "fault")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect document licenses by name (``base_labels``) and by name or notice (``labels``)."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    notices = col("notices")
    name_matches = F.filter(
        notices, lambda notice: notice["template"] < len(NAME_TEMPLATES)
    )
    return scan_licenses(documents, (*NAME_TEMPLATES, *NOTICE_TEMPLATES)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        notice_confidence(notices).alias("score"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return packing_plan(read_corpus_table(spark, data_dir), tokenizer_dir)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        documents, tokenizer_path, END_OF_DOCUMENT, PACKING_STRATEGY.tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"), PACKING_STRATEGY
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's generic secret counts and digest, plus the ``spans`` of all findings.

    Pass the ``ledger`` directory of a previous run to scan only new texts and rules.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    documents = read_corpus_table(spark, data_dir)
    ledger = ledger or make_unique_path(spark, "ledger")
    generic_findings = F.filter(
        "findings", lambda finding: finding["rule"] < len(GENERIC_RULES)
    )
    return scan_secrets(
        documents, ledger, rules=(*GENERIC_RULES, *FORMAT_RULES)
    ).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in GENERIC_RULES),
        sha2(format_spans(generic_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication, ignoring whitespace."""
    duplicates = find_duplicates(read_corpus_table(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates for a corpus of the same size matching ``DOMAIN_WEIGHTS``.

    ``domain`` is a document's most likely domain, and ``membership`` is its posterior probability.
    """
    documents = read_corpus_table(spark, data_dir)
    classifier = domain_classifier(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    entries = map_entries("posterior")
    top_domain = array_max(transform(entries, lambda e: struct(e["value"], e["key"])))
    return plan_mixture(documents, classifier, Mixture(DOMAIN_WEIGHTS)).select(
        "doc_id",
        "tokens",
        top_domain["key"].alias("domain"),
        top_domain["value"].alias("membership"),
        "rate",
        "copies",
    )


def domain_classifier(documents: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a domain classifier on at most ``MAX_DOMAIN_EXAMPLES`` quality-labelled documents."""
    quality_labels = labels.select("doc_id", "quality").dropna()
    sample = sample_labels(quality_labels, MAX_DOMAIN_EXAMPLES, "doc_id")
    examples = join_documents(
        sample, documents.select("doc_id", "text", "lang"), "doc_id"
    )
    domain = when(col("quality") == 0, LOW_QUALITY_DOMAIN).otherwise(col("lang"))
    return fit_domain_classifier(examples.withColumn("domain", domain), "domain")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. ``held_out`` rows are excluded from training."""
    documents = read_corpus_table(spark, data_dir)
    model = toxicity_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(documents, labels.filter(~_is_held_out()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    duplicates = find_near_duplicates(
        read_corpus_table(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return duplicates.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
