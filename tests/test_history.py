"""Tests for history tables: backfilling one run overwrites only that run's rows."""

import pytest

from reachmart.plans.history import (
    campaign_mart_backfill,
    run_metrics_history,
    user_mart_versions,
)
from reachmart.sources.feeds import CLICKS
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_edge_case_rows,
    write_feed_files,
    to_sorted_rows,
)

SUNDAY = "2025-03-23"


@pytest.mark.parametrize("job", [run_metrics_history, campaign_mart_backfill])
def test_backfilling_one_run_leaves_other_runs_unchanged(
    spark, awkward_source, warehouse, tmp_path, job
):
    corrected_source = write_feed_files(
        tmp_path / "corrected", make_edge_case_rows(seed=2)
    )
    original = to_sorted_rows(job(spark, awkward_source, warehouse=warehouse))
    corrected = [
        row
        for row in to_sorted_rows(job(spark, corrected_source))
        if str(row[0]) == SUNDAY
    ]
    assert corrected and not set(corrected) <= set(original)
    stored = job(spark, corrected_source, warehouse=warehouse, runs=[SUNDAY])
    assert_same_rows(
        stored, [row for row in original if str(row[0]) != SUNDAY] + corrected
    )


def test_retry_does_not_duplicate_user_versions(spark, awkward_source, warehouse):
    user_mart_versions(spark, awkward_source, warehouse=warehouse)
    retried = user_mart_versions(spark, awkward_source, warehouse=warehouse)
    assert_matches_definition(retried, awkward_source, "user_versions")


@pytest.mark.parametrize(
    "job", [run_metrics_history, campaign_mart_backfill, user_mart_versions]
)
def test_null_load_times_produce_no_runs(spark, tmp_path, job):
    assert job(
        spark,
        write_feed_files(
            tmp_path, {CLICKS: [{"user_id": "ann", "campaign_id": "spring"}]}
        ),
    ).isEmpty()


def test_rejects_non_sunday_run_dates(spark, awkward_source):
    with pytest.raises(ValueError, match="Sundays"):
        campaign_mart_backfill(spark, awkward_source, runs=["2025-03-24"])
