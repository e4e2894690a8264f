"""Test the pipeline stages on synthetic data. "Toxic" texts use a harmless placeholder word."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from touchtrail.llm import queries
from touchtrail.workspace import tabled

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
LANGUAGES = ("en", "en", "en", "de", "de", "fr", "es")


def write_corpus_tables(spark, data_dir, rows, labels):
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    def make_text(n):
        base_text = generate_text(
            n, 120, 400, "junk" if n % 11 == 0 else LANGUAGES[n % 7]
        )
        return base_text + " grumble grumbling" * (n % 10 == 0)

    rows = [(n, make_text(n), LANGUAGES[n % 7], "web", None) for n in range(1_400)]
    rows += [
        (2_000 + n, make_text(n).replace(" ", "", 1), None, None, None)
        for n in range(1, 10)
    ]
    rows += [(3_000 + n, make_text(n).upper(), None, None, None) for n in range(11, 20)]
    labels = [(n, int(n % 11 > 0), int(n % 10 == 0)) for n in range(700)]
    data_dir = write_corpus_tables(spark, tmp_path, rows, labels)

    docs_df, ids_by_stage = queries.read_corpus_table(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = tabled(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    clean_ids = [n for n in range(1_400) if n % 10]
    assert ids_by_stage[0] == [*clean_ids, *range(2_001, 2_010), *range(3_011, 3_020)]
    assert ids_by_stage[1] == [*clean_ids, *range(3_011, 3_020)]
    assert ids_by_stage[2] == clean_ids

    assert (
        len(set(ids_by_stage[3]))
        == len(ids_by_stage[3])
        == pytest.approx(0.6 * len(clean_ids), rel=0.06)
    )
    domain_counts = Counter(
        queries.LOW_QUALITY_DOMAIN if n % 11 == 0 else LANGUAGES[n % 7]
        for n in ids_by_stage[3]
    )
    shares = {
        domain: count / len(ids_by_stage[3]) for domain, count in domain_counts.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(row.doc_id for row in pieces_df.collect()) == ids_by_stage[3]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_labels(spark, tmp_path, name, stage):
    rows = [
        (*row, "en" if n % 2 else None, None, None)
        for n, row in enumerate(make_edge_case_rows())
    ]
    labels = [(-5, 1, 0), (-5, 0, 0), (-7, None, None), (None, 1, 1), (1_000_001, 1, 0)]
    data_dir = write_corpus_tables(spark, tmp_path, rows, labels)
    docs_df = queries.read_corpus_table(spark, data_dir)
    result_df = tabled(stage(spark, docs_df, data_dir))
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert Counter() < Counter(result_df.collect()) <= Counter(docs_df.collect())


@pytest.mark.parametrize(
    ("rows", "left"), [(make_edge_case_rows(), 8), ([], 0)], ids=["odd", "none"]
)
def test_pipeline_handles_edge_cases_without_labels(spark, tmp_path, rows, left):
    data_dir = write_corpus_tables(
        spark, tmp_path, [(*row, None, None, None) for row in rows], []
    )
    assert corpus_pipeline.run(spark, data_dir).filter("piece = 0").count() == left


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["archived pages", "exact duplicates"],
)
def test_queries_match_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        expected = conn.sql(statement)
        result_df = query(spark, small_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
