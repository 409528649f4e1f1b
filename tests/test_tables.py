"""Tests for table publishing: write failures, concurrent writers, partitions and catalog views."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reachmart.sources.files import escape_glob
from reachmart.sources.tables import (
    FOLDERS_PER_TIER,
    ConcurrentWriteError,
    MissingTableError,
    Partitioning,
    Table,
)
from reachmart.sources.warehouse import purge_superseded_folders
from tests.support import make_df, to_sorted_rows


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "a table [1]")


def make_colours_df(spark, *rows: tuple):
    return make_df(spark, rows, "colour string, number long")


def make_colour_partitioning() -> Partitioning:
    return Partitioning("shade", F.col("colour"))


def test_reading_unpublished_table_raises(spark, location):
    assert not Table(spark, location).exists
    with pytest.raises(MissingTableError):
        Table(spark, location).read()


def test_failed_write_leaves_rows_and_progress_unchanged(spark, location):
    Table(spark, location).replace(spark.range(3), {"step": 1})
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        Table(spark, location).replace(failing_df, {"step": 2})
    table = Table(spark, location)
    assert (to_sorted_rows(table.read()), table.progress) == (
        [(0,), (1,), (2,)],
        {"step": 1},
    )


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, location):
    table = Table(spark, location).replace(spark.range(2))
    snapshot_df = table.read()
    for _ in range(11):
        table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert to_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert to_sorted_rows(Table(spark, location).read()) == [(11,), (12,)]


def test_stale_writer_raises_concurrent_write_error(spark, location):
    first_writer = Table(spark, location)
    stale_writer = Table(spark, location)
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(5))
    assert Table(spark, location).read().count() == 1


def test_replaces_and_reads_partitions_by_value(spark, location):
    special_chars_value = "a/b=c [1]: 100%"
    table = Table(spark, location, make_colour_partitioning()).replace(
        make_colours_df(spark, ("red", 1), (special_chars_value, 2), (None, 3))
    )
    assert table.partitions == {"red", special_chars_value, "unknown"}
    table.append(make_colours_df(spark, ("red", 4)))
    assert to_sorted_rows(table.read(["red"])) == [("red", 1), ("red", 4)]
    table.replace_partitions(["red", "unknown"], make_colours_df(spark, ("red", 5)))
    assert to_sorted_rows(Table(spark, location).read()) == [
        (special_chars_value, 2),
        ("red", 5),
    ]
    assert to_sorted_rows(table.read(["green"])) == []


def test_append_rejects_schema_mismatch(spark, location):
    table = Table(spark, location).replace(spark.range(1))
    with pytest.raises(ValueError, match="don't fit"):
        table.append(make_colours_df(spark, ("red", 1)))


def test_purging_superseded_folders_leaves_only_current_rows(spark, location):
    table = Table(spark, location, make_colour_partitioning()).replace(
        make_colours_df(spark, ("red", 0))
    )
    table.replace(make_colours_df(spark, ("red", 1), ("blue", 2)))
    table.replace_partitions(["red"], make_colours_df(spark, ("red", 3)))
    assert purge_superseded_folders([table]) == []
    on_disk_df = spark.read.parquet(
        escape_glob(table.data.location), recursiveFileLookup=True
    )
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(on_disk_df)
        == [("blue", 2), ("red", 3)]
    )


def test_catalog_view_reflects_every_write(spark, location):
    table = Table(
        spark, location, make_colour_partitioning(), view="spark_catalog.paint.colours"
    ).replace(make_colours_df(spark))
    assert (
        spark.table("paint.colours").columns,
        spark.table("paint.colours").count(),
    ) == (["colour", "number"], 0)
    table.append(make_colours_df(spark, ("red", 1), ("blue, light", 2)))
    Table(spark, location, make_colour_partitioning()).replace_partitions(
        ["red"], make_colours_df(spark, ("red", 3))
    )
    assert to_sorted_rows(spark.table("paint.colours")) == [
        ("blue, light", 2),
        ("red", 3),
    ]


def test_purge_reports_but_does_not_delete_folders_from_other_runs(spark, location):
    table = Table(spark, location).replace(spark.range(1))
    (other_run_dir := Path(table.data.location) / "write=0-earlier").mkdir()
    assert (
        purge_superseded_folders([table]) == [str(other_run_dir)]
        and other_run_dir.exists()
    )


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, location):
    Table(spark, location).replace(spark.range(1)).replace(spark.range(2))
    with pytest.raises(AnalysisException):
        spark.read.parquet(escape_glob(location))


def test_appended_deltas_are_merged_on_read_and_compacted(spark, location):
    merge_sql = "SELECT colour, sum(number) AS number FROM {rows} GROUP BY colour"
    table = Table(
        spark, location, make_colour_partitioning(), view="spark_catalog.paint.totals"
    )
    for step in range(2 * FOLDERS_PER_TIER + 1):
        table.append(
            make_colours_df(spark, ("red", 1), *[("blue", 1)] * (step < 2)),
            {"step": step},
            merge_sql,
        )
    assert (
        len(table.folders(["red"])),
        len(table.folders(["blue"])),
        table.progress,
    ) == (3, 2, {"step": step})
    expected_totals = [("blue", 2), ("red", step + 1)]
    assert (
        to_sorted_rows(Table(spark, location).read())
        == to_sorted_rows(spark.table("paint.totals"))
        == expected_totals
    )
    assert (
        to_sorted_rows(table.rewrite(lambda df: df.filter("colour = 'red'")).read())
        == expected_totals[1:]
    )
