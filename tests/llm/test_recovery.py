"""Tests that results are unchanged when every task that reads the corpus fails once after emitting its rows."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

import corpus_pipeline
from reachmart.llm import archive_writer
from reachmart.llm.archive_reader import locate_records, read_records
from reachmart.llm.frames import map_batches
from reachmart.llm.quality_rules import evaluate_documents
from reachmart.llm.reports import read_table
from tests.support import assert_same_rows, to_sorted_rows

STEPS = dict(corpus_pipeline.STAGES) | {
    "quality_rules": lambda spark, docs_df, corpus: evaluate_documents(docs_df)
}


def with_one_time_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.side_by_side
@pytest.mark.parametrize("step", STEPS)
def test_task_retries_do_not_change_results(spark, sample_source, step):
    docs_df = read_table(spark, sample_source)
    retried_rows, baseline_rows = (
        to_sorted_rows(STEPS[step](spark, df, sample_source))
        for df in (with_one_time_failure(docs_df), docs_df)
    )
    assert retried_rows == baseline_rows != []


def test_packages_from_failed_attempts_do_not_duplicate_records(
    spark, sample_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        archive_writer,
        "map_batches",
        lambda *args: with_one_time_failure(map_batches(*args)),
    )
    pages_df = read_table(spark, sample_source, "pages").repartition(3)
    packages_df = archive_writer.write_packages(pages_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.wacz"))) == 2 * packages_df.count()
    payloads_df = read_records(locate_records(packages_df)).selectExpr(
        "string(payload)"
    )
    assert_same_rows(payloads_df, pages_df.selectExpr("coalesce(html, '')"))
