"""Test the jobs on the sample tables, and the pipeline on a synthetic corpus with known cases."""

import random

import duckdb
import pytest

import corpus_pipeline
from tests.compare import sort_rows, rows
from tests.llm.samples import make_corpus_df, random_text, add_conflicting_columns
from waypost.llm import jobs
from waypost.llm.definitions import sql_definition
from waypost.sources.tables import get_table_path
from waypost.workspace import materialize


@pytest.mark.parametrize(
    "job", [jobs.document_quality, jobs.near_duplicates, jobs.passage_removals]
)
def test_job_matches_sql_definition(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{get_table_path(data_dir, 'documents')}'"
        )
        relation = connection.sql(sql_definition(job.__name__))
        columns = relation.columns
        expected = sort_rows(relation.fetchall())
    result_df = job(spark, data_dir)
    assert result_df.columns == columns
    assert rows(result_df) == [pytest.approx(row, abs=1e-12) for row in expected]


def write_corpus(spark, data_dir, **tables):
    for name, records in tables.items():
        make_corpus_df(spark, name, records).write.parquet(
            get_table_path(str(data_dir), name)
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_text, long_text, unique_text, item = (
        random_text(rng, count) for count in (300, 40_000, 80, 30)
    )
    repeated_passage = " ".join(long_text.split()[100:160])
    texts = [
        (1, clean_text),
        (1, clean_text),
        (2, long_text),
        (3, "too short"),
        (4, None),
        (5, f"{clean_text} and more"),
        (6, f"{unique_text}\n{repeated_passage}"),
        (7, repeated_passage),
        (8, f"{random_text(rng, 70)} {item.upper()}"),
        (None, random_text(rng, 90)),
    ]
    data_dir = write_corpus(spark, tmp_path, benchmark=[(1, item)])
    docs = make_corpus_df(
        spark, "documents", [(*text, None, None, None) for text in texts]
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        last_input_df = docs
        docs = materialize(
            stage(
                spark, add_conflicting_columns(docs, "kept", "n_words", "ids"), data_dir
            )
        )
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in rows(docs.select("doc_id").distinct())
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [1, 2, 5, 6, 7, 8],
        "ngram_jaccard_join": [1, 2, 6, 7, 8],
        "substring_dedup": [1, 2, 6, 8],
        "benchmark_decontamination": [1, 2, 6],
        "packing": [1, 2, 6],
    }
    expected = [
        (1, clean_text, None),
        (2, long_text, None),
        (6, unique_text, len(unique_text)),
    ]
    assert rows(last_input_df, "doc_id", "text", "n_chars") == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], benchmark=[])
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
