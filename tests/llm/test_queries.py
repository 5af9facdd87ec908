"""Tests for the corpus queries and pipeline on sample and empty tables."""

import html
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    document,
    documents,
    with_conflicting_columns,
)
from tests.support.rows import (
    make_arrow_table,
    assert_tables_equal,
    index_by_key,
    records,
    read_table_records,
)
from vaultpulse.catalog import load_sql_definition
from vaultpulse.llm import queries
from vaultpulse.llm.tables import CORPUS_SCHEMAS
from vaultpulse.llm.token_shards import read_token_shards
from vaultpulse.sources.storage import staged
from vaultpulse.sources.tables import table_path


def write_corpus(folder, **tables):
    for name, ddl in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.exact_copy_groups, queries.deduplicated_lines]
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as conn:
        conn.register(
            "documents", pq.read_table(table_path(sample_tables, "documents"))
        )
        assert_tables_equal(
            query(spark, sample_tables),
            conn.sql(load_sql_definition(query.__name__)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    ("query", "column", "table", "truth"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang"),
        (queries.quality_scores, "predicted", "labels", "quality"),
    ],
)
def test_held_out_accuracy(spark, sample_tables, query, column, table, truth):
    predictions = index_by_key(query(spark, sample_tables).filter("held_out"), "doc_id")
    rows = [
        row
        for row in read_table_records(sample_tables, table)
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]][column] == row[truth] for row in rows])
        > 0.95
    )


def test_language_model_outperforms_count_baseline_on_held_out_documents(
    spark, sample_tables
):
    held_out = queries.language_model_scores(spark, sample_tables).filter("held_out")
    assert (
        held_out.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.1
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_tables
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [
        normalize_text(row) for row in read_table_records(sample_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_records(sample_tables, "documents")
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        index_by_key(
            queries.benchmark_leaks(spark, sample_tables).filter("contaminated"),
            "doc_id",
        ).keys()
        == expected
    )


def test_page_texts_extracts_article_blocks(spark, sample_tables):
    actual = index_by_key(queries.page_texts(spark, sample_tables), "page_id")
    for page in read_table_records(sample_tables, "pages"):
        blocks = re.split(
            "<[^>]*>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copy_groups,
        queries.language_model_scores,
        queries.benchmark_leaks,
        queries.quality_scores,
        queries.document_languages,
        queries.source_mix,
        queries.page_texts,
        queries.deduplicated_lines,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert (
        query(
            spark, write_corpus(tmp_path, benchmark=[(1, TextGenerator().text(20))])
        ).collect()
        == []
    )


def test_each_pipeline_stage_outputs_expected_documents(
    spark, tmp_path, folder, settings
):
    generator = TextGenerator()
    benchmark_item = generator.text(30)
    clean = [
        (doc_id, generator.text(100), "north", "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    clean += [(None, generator.text(100), None, None)]
    duplicates = [clean[0], (100, clean[1][1]), (101, generator.edited(clean[2][1], 1))]
    contaminated = [(102, f"{generator.text(80)} {benchmark_item}")]
    non_alpha = list(enumerate(EDGE_CASE_TEXTS[:5], start=200))
    tables_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_item)])
    settings({corpus_pipeline.TOKEN_FOLDER: folder})

    docs, stage_counts = (
        with_conflicting_columns(
            documents(spark, clean + duplicates + contaminated + non_alpha)
        ),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = staged(stage(spark, docs, tables_dir))
        stage_counts.append(Counter(row["doc_id"] for row in records(docs)))
    assert stage_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    source_counts = [
        sum(stage_counts[3][doc_id] for doc_id in range(start, 60, 3))
        for start in range(3)
    ]
    assert source_counts == pytest.approx([36.25, 14.5, 7.25], abs=0.5)
    assert (
        stage_counts[4]
        == stage_counts[3]
        == Counter(row["doc_id"] for row in records(read_token_shards(spark, folder)))
    )


def test_interrupted_pipeline_resumes_after_last_checkpointed_stage(
    spark, tmp_path, folder, settings, monkeypatch
):
    generator, calls = TextGenerator(), []
    tables_dir = write_corpus(
        tmp_path,
        documents=[document(doc_id, generator.text(20)) for doc_id in range(6)],
    )
    settings(
        {
            corpus_pipeline.TOKEN_FOLDER: folder,
            corpus_pipeline.STAGE_FOLDER: str(tmp_path / "stages"),
        }
    )

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 0")

    def write_and_fail_once(spark, docs, sf_dir):
        calls.append("write")
        tokens = corpus_pipeline.write_tokens(spark, docs, sf_dir)
        if calls.count("write") == 1:
            raise InterruptedError
        return tokens

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("drop", drop_first), ("write", write_and_fail_once)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tables_dir)
    assert sorted(
        row["doc_id"] for row in records(corpus_pipeline.run(spark, tables_dir))
    ) == [1, 2, 3, 4, 5]
    assert calls == ["drop", "write", "write"]
    with pytest.raises(ValueError, match="another run"):
        corpus_pipeline.run(spark, f"{tables_dir}/other")
