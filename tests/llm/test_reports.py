"""Tests for the reports and the pipeline on sample, edge-case and empty corpora."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reachmart.llm import reports
from reachmart.llm.__main__ import main
from reachmart.session import materialize_as_table
from reachmart.specs import load_sql_definition
from tests.llm import brute_force
from tests.llm.support import (
    SCHEMAS,
    replace_words,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows


def read_column_by_id(corpus: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{corpus}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("report", "name"),
    [
        (reports.host_quality, "text_measurements"),
        (reports.archived_pages, "page_records"),
        (reports.license_findings, "license_mentions"),
    ],
)
def test_reports_match_sql_definitions(spark, sample_source, report, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_source}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_sql_definition(name)))
    assert_same_rows(
        report(spark, sample_source).select(expected.column_names), expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("report", "find"),
    [
        (reports.secret_findings, brute_force.strict_secrets),
        (reports.personal_data_findings, brute_force.strict_personal_data),
    ],
)
def test_span_reports_match_brute_force(spark, sample_source, report, find):
    texts = read_column_by_id(sample_source, "documents", "text")
    report_df = report(spark, sample_source)
    kinds = [column.removeprefix("n_") for column in report_df.columns[1:-2]]
    for doc_id, *counts, digest, reported_spans in report_df.collect():
        spans = find(texts.pop(doc_id))
        assert counts == [sum(span[0] == kind for span in spans) for kind in kinds]
        assert digest == brute_force.sha256(brute_force.format_spans(spans))
        assert all(
            brute_force.format_spans([span]) in reported_spans.split(",")
            for span in spans
        )
    assert not texts


def test_benchmark_overlap_matches_brute_force(spark, sample_source):
    texts, items = (
        read_column_by_id(sample_source, table, "text")
        for table in ("documents", "benchmark")
    )
    assert to_sorted_rows(
        reports.benchmark_overlap(spark, sample_source).drop("longest_match", "hits")
    ) == [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in sorted(
            brute_force.benchmark_overlaps(texts, list(items.items())).items()
        )
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("report", "prediction", "table", "label"),
    [
        (reports.document_languages, "lang_pred", "documents", "lang"),
        (reports.quality_scores, "predicted", "labels", "quality"),
    ],
)
def test_held_out_accuracy(spark, sample_source, report, prediction, table, label):
    true_labels = read_column_by_id(sample_source, table, label)
    rows = report(spark, sample_source).collect()
    is_correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct) > 50
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.side_by_side
@pytest.mark.parametrize("report", [corpus_pipeline.run, *reports.REPORTS])
def test_empty_corpus_returns_no_rows(spark, tmp_path_factory, report):
    assert (
        report(spark, write_corpus(tmp_path_factory.mktemp(report.__name__))).collect()
        == []
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("report", reports.REPORTS)
def test_reports_include_rows_with_all_null_non_key_columns(
    spark, tmp_path_factory, report
):
    tables = dict.fromkeys(SCHEMAS, [(1,), (2,), (2,), (None,)])
    corpus = write_corpus(tmp_path_factory.mktemp(report.__name__), **tables)
    assert {row[0] for row in report(spark, corpus).collect()} >= {1, 2}


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    # The password is a dummy test value.
    question = prose(900, 30)
    secret = "password=MadeUpForThisTest"
    texts = {
        doc_id: prose(doc_id, lang="de" if doc_id % 3 else "en") for doc_id in range(20)
    } | {
        20: None,
        21: "",
        22: "12 34",
        23: prose(0),
        24: replace_words(prose(0), 60),
        25: f"{prose(25)} {question}",
        26: f"{prose(26, 40_000)} {secret}",
    }
    rows = [
        (doc_id, text, "de" if doc_id < 20 and doc_id % 3 else "en", None, None)
        for doc_id, text in texts.items()
    ]
    corpus = write_corpus(
        tmp_path, documents=[*rows, rows[1]], benchmark=[(1, question)]
    )
    docs_df = input_df = with_clashing_columns(
        reports.read_table(spark, corpus), "score", "class_id", "token_ids"
    )
    dropped_ids_by_stage = {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize_as_table(
            stage(spark, docs_df, corpus)
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage[stage_name] = [
            doc_id
            for (doc_id,) in to_sorted_rows(
                previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert dropped_ids_by_stage == dict(
        language_id=[20, 21, 22],
        near_dedup=[1, 23, 24],
        decontamination=[25],
        secret_scan=[],
    )
    texts[26] = texts[26].replace(secret, "password=[SECRET]")
    expected = [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in (*range(20), 26)
    ]
    assert to_sorted_rows(docs_df.select("doc_id", "text", "n_chars")) == expected
    assert (
        corpus_pipeline.encode_tokens(spark, docs_df, corpus)
        .filter("lossless AND size(token_ids) > 0")
        .count()
        == 21
    )


def test_cli_writes_report(spark, tmp_path):
    main(
        [
            "document_tokens",
            write_corpus(tmp_path, documents=[(7, "the")]),
            str(tmp_path / "tokens"),
        ]
    )
    assert to_sorted_rows(
        pq.read_table(tmp_path / "tokens", columns=["doc_id", "n_tokens"])
    ) == [(7, 1)]
