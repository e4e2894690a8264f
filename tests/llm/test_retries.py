"""Test that results are unchanged when tasks fail midway and are retried, as after executor loss."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, length, to_json

from tests.llm.corpus import generate_text
from touchtrail.llm.domains import fit_domain_classifier
from touchtrail.llm.exact_dedup import drop_duplicates, find_duplicates
from touchtrail.llm.licenses import scan_licenses
from touchtrail.llm.mixing import Mixture, mix_documents
from touchtrail.llm.neighbours import build_index, nearest_neighbours
from touchtrail.llm.queries import packing_plan
from touchtrail.llm.secret_scan import scan_secrets
from touchtrail.llm.sharding import assign_shards
from touchtrail.llm.simhash import drop_near_duplicates
from touchtrail.llm.toxicity import fit_toxicity, score_toxicity
from touchtrail.llm.warc import read_archives, resolve_revisits, write_archives


def fail_first_attempt(rows):
    """Pass ``rows`` through unchanged, but fail each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return rows.mapInArrow(inject_failure, rows.schema)


def shards(rows, folder):
    return assign_shards(rows, 4, col("text"), length("text"), ranges_per_shard=4)


def neighbours(rows, folder):
    vectors_df = rows.selectExpr(
        "doc_id AS vec_id", "array(sin(doc_id), cos(doc_id)) AS embedding"
    )
    return nearest_neighbours(build_index(vectors_df, cell_vectors=64), vectors_df, k=3)


def archives(rows, folder):
    write_archives(
        rows, folder, "doc_id", "lang", "text", segment_bytes=200, records_per_file=50
    )
    captures_df = resolve_revisits(read_archives(rows.sparkSession, folder), "payload")
    return captures_df.select(
        "page_id", "refers_to", col("payload").cast("string"), "fault"
    )


def licenses(rows, folder):
    return scan_licenses(rows).select("doc_id", to_json("notices"))


def sequences(rows, folder):
    return packing_plan(rows)


def secrets(rows, folder):
    return scan_secrets(rows, folder).select("doc_id", to_json("findings"))


def copies(rows, folder):
    return find_duplicates(rows).join(drop_duplicates(rows), "doc_id", "left")


def mixture(rows, folder):
    classifier = fit_domain_classifier(rows, "lang", buckets=512)
    return mix_documents(rows, classifier, Mixture({"a": 1, "b": 3}))


def toxicity(rows, folder):
    labels_df = rows.selectExpr("doc_id", "int(lang = 'a') AS toxic")
    return score_toxicity(rows, fit_toxicity(rows, labels_df, steps=10))


def near_copies(rows, folder):
    return drop_near_duplicates(rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where each text appears three times and ends with a license name and a fake secret."""
    texts = [
        f"{generate_text(n, 40, 50, 'ab'[n % 2])} MIT License token={n:016}"
        for n in range(80)
    ]
    rows = [(n, texts[n % 80], "ab"[n % 2]) for n in range(240)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string"
    ).coalesce(2)


@pytest.mark.parametrize(
    "operator",
    [
        shards,
        neighbours,
        archives,
        licenses,
        sequences,
        secrets,
        copies,
        mixture,
        toxicity,
        near_copies,
    ],
)
def test_task_retries_do_not_change_results(corpus, tmp_path, operator):
    baseline_rows = operator(corpus, f"{tmp_path}/calm").collect()
    retried_rows = operator(fail_first_attempt(corpus), f"{tmp_path}/shaken").collect()
    assert baseline_rows and Counter(retried_rows) == Counter(baseline_rows)
