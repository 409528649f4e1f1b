"""Tests that after user erasure every table matches a full refresh from the remaining rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reachmart.analytics.audiences import RETARGETING_EXPORT, retargeting_audience
from reachmart.plans.erasure import (
    get_deleted_accounts,
    erase_deleted_accounts,
    erase_users,
    user_erasure,
)
from reachmart.plans.incremental import incremental_refresh
from reachmart.plans.refresh import rebuild_tables, refresh_and_export
from reachmart.sources.feeds import BEHAVIORS, read_feeds
from reachmart.sources.warehouse import ERASED_USERS, open_environment
from reachmart.streaming.landing import stream_land_feeds
from reachmart.streaming.marts import stream_campaign_mart, stream_user_mart
from reachmart.streaming.timelines import APP_SESSIONS, stream_user_sessions
from tests.support import (
    assert_matches_definition,
    assert_matches_full_refresh,
    make_edge_case_rows,
    write_feed_files,
    new_warehouse,
)


@pytest.fixture
def remaining_source(tmp_path) -> str:
    rows = make_edge_case_rows(seed=1)
    erased_user_ids = {
        row["user_id"]
        for row in rows[BEHAVIORS]
        if row["event_name"] == "account_deleted"
    } - {None}
    assert erased_user_ids
    remaining_rows = {
        feed: [row for row in rows[feed] if row["user_id"] not in erased_user_ids]
        for feed in rows
    }
    return write_feed_files(tmp_path / "remaining", remaining_rows)


def test_erasure_recovers_from_interruption_and_is_idempotent(
    spark, awkward_source, remaining_source, warehouse, environment, stop_at
):
    feeds = read_feeds(spark, awkward_source)
    rebuild_tables(feeds, environment)
    with stop_at(warehouse, "user_impressions"):
        erase_users(get_deleted_accounts(feeds[BEHAVIORS]), environment)
    for _ in range(2):
        erase_users(get_deleted_accounts(feeds[BEHAVIORS]), environment)
        assert_matches_full_refresh(environment, remaining_source)


def test_later_merges_do_not_restore_erased_rows(
    spark, awkward_source, remaining_source, warehouse, environment
):
    incremental_refresh(spark, awkward_source, warehouse=warehouse)
    erase_deleted_accounts(spark, awkward_source, warehouse)
    incremental_refresh(spark, awkward_source, warehouse=warehouse)
    assert_matches_full_refresh(environment, remaining_source)
    assert "2025-03-02" in environment.raw.table("user_sends").partitions


def test_erasure_covers_tables_written_by_other_jobs(
    spark, awkward_source, remaining_source, warehouse, environment
):
    stream_user_sessions(spark, awkward_source, warehouse=warehouse)
    retargeting_audience(spark, awkward_source, warehouse=warehouse)
    user_erasure(spark, awkward_source, warehouse=warehouse)
    assert_matches_definition(
        environment.processed.read(APP_SESSIONS), remaining_source, "app_sessions"
    )
    assert_matches_definition(
        environment.exports.read(RETARGETING_EXPORT),
        remaining_source,
        "unmoved_viewers",
    )


def all_streams(spark, source, warehouse):
    for stream in (stream_land_feeds, stream_user_mart, stream_campaign_mart):
        stream(spark, source, warehouse=warehouse)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("before", "after"),
    [
        (refresh_and_export, refresh_and_export),
        (refresh_and_export, incremental_refresh),
        (incremental_refresh, incremental_refresh),
        (refresh_and_export, all_streams),
        (all_streams, all_streams),
    ],
)
def test_erased_user_is_absent_from_tables_and_files_after_later_writes(
    spark, tmp_path_factory, before, after
):
    folder = tmp_path_factory.mktemp("erasure")
    batches = [make_edge_case_rows(seed, size=50) for seed in (2, 3)]
    for rows in batches:
        rows[BEHAVIORS] = [{"user_id": "guest", "event_name": "account_deleted"}]
        remaining_rows = {
            feed: [row for row in rows[feed] if row["user_id"] != "guest"]
            for feed in rows
        }
        expected_source = write_feed_files(folder / "remaining", remaining_rows)
    warehouse = new_warehouse(folder)
    source = write_feed_files(folder / "feeds", batches[0])
    before(spark, source, warehouse=warehouse)
    erase_deleted_accounts(spark, source, warehouse)
    after(spark, write_feed_files(folder / "feeds", batches[1]), warehouse=warehouse)

    assert_matches_full_refresh(
        open_environment(spark, warehouse=warehouse), expected_source
    )
    files = [
        file
        for file in Path(warehouse.location).rglob("*.parquet")
        if ERASED_USERS not in file.parts
    ]
    assert "guest" not in {
        row.get("user_id")
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    }
