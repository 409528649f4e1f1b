"""Tests that incremental loads and merges match a full refresh across multiple runs, retries and interruptions."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reachmart.functions.clock import DAY
from reachmart.marts.campaigns import CAMPAIGN_AUDIENCE, CAMPAIGN_MART
from reachmart.marts.users import USER_MART
from reachmart.plans.compaction import compact, compact_raw_layer, get_partition_sizes
from reachmart.plans.incremental import (
    incremental_refresh,
    load_new_rows,
    merge_campaign_mart,
    merge_user_mart,
)
from reachmart.plans.landing import land_feeds, union_raw_tables
from reachmart.plans.refresh import rebuild_tables
from reachmart.sources.arrivals import register_arrivals, register_load_times
from reachmart.sources.feeds import (
    ALL_FEEDS,
    CLICKS,
    filter_loaded_before,
    pick,
    read_feeds,
)
from reachmart.sources.tables import Partitioning, Table
from reachmart.sources.warehouse import open_environment, list_superseded_folders
from tests.support import (
    START_TIME,
    assert_matches_definition,
    assert_matches_full_refresh,
    make_edge_case_rows,
    write_feed_files,
    get_final_plan,
    new_warehouse,
    to_sorted_rows,
)

MIDPOINT_LOAD_TIME = datetime(2025, 3, 16)


def load_raw(feeds, environment):
    return union_raw_tables(
        load_new_rows(register_load_times(feeds, environment.raw), environment.raw)
    )


def merge_users(feeds, environment):
    return merge_user_mart(
        register_load_times(feeds, environment.raw), environment.processed
    )


def merge_campaigns(feeds, environment):
    return merge_campaign_mart(
        register_load_times(feeds, environment.raw), environment.processed
    )


DEFINITIONS = {
    load_raw: "raw_layer",
    merge_users: "user_mart",
    merge_campaigns: "campaign_mart",
}


@pytest.fixture
def feeds(spark, awkward_source):
    return read_feeds(spark, awkward_source)


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", DEFINITIONS)
def test_incremental_runs_with_lagging_feed_and_retry_match_full_refresh(
    spark, feeds, awkward_source, tmp_path, job
):
    environment = open_environment(spark, warehouse=new_warehouse(tmp_path))
    job(filter_loaded_before(feeds, datetime(2020, 1, 1)), environment)
    job(
        {**feeds, CLICKS: filter_loaded_before(feeds, MIDPOINT_LOAD_TIME)[CLICKS]},
        environment,
    )
    files = job(feeds, environment).inputFiles()
    retried = job(feeds, environment)
    assert sorted(retried.inputFiles()) == sorted(files)
    assert_matches_definition(retried, awkward_source, DEFINITIONS[job])


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", DEFINITIONS)
def test_incremental_run_does_not_require_processed_events(
    spark, feeds, awkward_source, tmp_path, job
):
    environment = open_environment(spark, warehouse=new_warehouse(tmp_path))
    job(filter_loaded_before(feeds, MIDPOINT_LOAD_TIME), environment)
    recent_feeds = {
        feed: df.filter(f"loaded_at >= timestamp_ntz'{MIDPOINT_LOAD_TIME}'")
        for feed, df in feeds.items()
    }
    assert_matches_definition(
        job(recent_feeds, environment), awkward_source, DEFINITIONS[job]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", DEFINITIONS)
def test_full_refresh_between_incremental_runs_does_not_double_count(
    spark, feeds, awkward_source, tmp_path, job
):
    environment = open_environment(spark, warehouse=new_warehouse(tmp_path))
    job(filter_loaded_before(feeds, MIDPOINT_LOAD_TIME), environment)
    rebuild_tables(filter_loaded_before(feeds, datetime(2025, 3, 30)), environment)
    assert_matches_definition(job(feeds, environment), awkward_source, DEFINITIONS[job])


@pytest.mark.side_by_side
@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (load_raw, "user_clicks"),
        (merge_users, USER_MART),
        (merge_campaigns, CAMPAIGN_AUDIENCE),
        (merge_campaigns, CAMPAIGN_MART),
    ],
)
def test_retry_completes_interrupted_run(
    spark, feeds, awkward_source, tmp_path, stop_at, job, table, moment
):
    warehouse = new_warehouse(tmp_path)
    environment = open_environment(spark, warehouse=warehouse)
    job(filter_loaded_before(feeds, MIDPOINT_LOAD_TIME), environment)
    with stop_at(warehouse, table, moment):
        job(feeds, environment)
    assert_matches_definition(job(feeds, environment), awkward_source, DEFINITIONS[job])


def test_failed_merge_leaves_previous_mart_readable(
    feeds, warehouse, environment, stop_at
):
    previous_rows = to_sorted_rows(
        merge_users(filter_loaded_before(feeds, MIDPOINT_LOAD_TIME), environment)
    )
    with stop_at(warehouse, USER_MART):
        merge_users(feeds, environment)
    assert to_sorted_rows(environment.processed.read(USER_MART)) == previous_rows


def test_late_rows_are_appended_to_event_date_partition_without_rewrite(
    feeds, environment
):
    files_before = set(
        load_raw(
            filter_loaded_before(pick(feeds, [CLICKS]), MIDPOINT_LOAD_TIME), environment
        ).inputFiles()
    )
    files_after = set(load_raw(pick(feeds, [CLICKS]), environment).inputFiles())
    assert files_before < files_after
    for files in (files_before, files_after - files_before):
        assert "event_date=2025-03-02" in {Path(file).parent.name for file in files}
    partition_df = environment.raw.table(CLICKS.raw_table).read(["2025-03-02"])
    assert (
        partition_df.count()
        == feeds[CLICKS].filter("time BETWEEN 1740873600 AND 1740959999").count()
    )


def make_event_rows(index: int, loaded_at: datetime | None) -> dict:
    row = {
        "user_id": f"user-{index % 3}",
        "campaign_id": f"campaign-{index % 2}",
        "time": START_TIME,
    }
    return {feed: [row | {"loaded_at": loaded_at}] for feed in ALL_FEEDS}


def test_ingests_files_with_equal_earlier_and_null_load_times(
    spark, tmp_path, warehouse, environment
):
    folder = tmp_path / "my feeds, 100%"
    write_feed_files(folder, make_event_rows(0, None))
    incremental_refresh(
        spark,
        write_feed_files(folder, make_event_rows(0, MIDPOINT_LOAD_TIME)),
        warehouse=warehouse,
    )
    for index, loaded_at in enumerate(
        [MIDPOINT_LOAD_TIME, datetime(2025, 3, 1), None, datetime(2025, 3, 17)]
    ):
        source = write_feed_files(folder, make_event_rows(index, loaded_at))
    arrivals = register_arrivals(spark, source, environment.raw)
    pending_feeds = arrivals.lacking(
        arrivals.update(environment.processed.table(USER_MART)), [CLICKS]
    )
    assert len(pending_feeds[CLICKS].inputFiles()) == 4
    incremental_refresh(spark, source, warehouse=warehouse)
    assert_matches_full_refresh(environment, source)


def test_rewritten_source_file_is_not_double_counted(
    spark, tmp_path, warehouse, environment
):
    source = write_feed_files(
        tmp_path / "feeds", make_event_rows(0, MIDPOINT_LOAD_TIME)
    )
    incremental_refresh(spark, source, warehouse=warehouse)
    (file,) = Path(source, "card_clicks.parquet").iterdir()
    file.rename(file.with_name("merged.parquet"))
    incremental_refresh(spark, source, warehouse=warehouse)
    assert_matches_full_refresh(environment, source)


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", DEFINITIONS)
def test_ingests_earlier_null_and_equal_load_times_without_file_tracking(
    spark, tmp_path, job
):
    environment = open_environment(spark, warehouse=new_warehouse(tmp_path))
    for index, load_times in enumerate(
        [[MIDPOINT_LOAD_TIME], [datetime(2025, 3, 1), None], [MIDPOINT_LOAD_TIME]]
    ):
        for loaded_at in load_times:
            source = write_feed_files(
                tmp_path / job.__name__, make_event_rows(index, loaded_at)
            )
        assert_matches_definition(
            job(read_feeds(spark, source), environment), source, DEFINITIONS[job]
        )


def test_compaction_recovers_from_interruption_and_allows_later_loads(
    spark, tmp_path, warehouse, environment, stop_at
):
    def load_batch(seed: int) -> str:
        source = write_feed_files(
            tmp_path / "feeds", make_edge_case_rows(seed, size=24)
        )
        load_new_rows(
            register_arrivals(spark, source, environment.raw), environment.raw
        )
        return source

    load_batch(5)
    load_batch(6)
    clicks = environment.raw.table(CLICKS.raw_table)
    already_compact = {
        folders[0]
        for partition in clicks.partitions
        if len(folders := clicks.folders([partition])) == 1
    }
    with stop_at(warehouse, CLICKS.raw_table):
        compact_raw_layer(spark, warehouse)
    report = (
        compact_raw_layer(spark, warehouse).filter("feed = 'card_clicks'").collect()
    )
    assert (
        sum(row.row_count for row in report),
        max(row.files_before for row in report),
    ) == (52, 2)
    assert {row.files_after for row in report} == {1} and list_superseded_folders(
        environment.stores()
    ) == []
    assert already_compact and already_compact < set(
        environment.raw.table(CLICKS.raw_table).folders()
    )

    files = set(Path(warehouse.location).rglob("*"))
    compact_raw_layer(spark, warehouse)
    assert set(Path(warehouse.location).rglob("*")) == files
    incremental_refresh(spark, source := load_batch(7), warehouse=warehouse)
    assert_matches_full_refresh(environment, source)


def load_clicks_twice(spark, folder, environment) -> str:
    """Load two batches of clicks with duplicates, nulls and near-identical IDs.

    One date partition appears only in the first batch, and the other four feeds stay empty.
    """
    clicks = [
        {"user_id": user, "time": time}
        for user in ("ann", "ann", "Ann", "", None)
        for time in (START_TIME, None, 0)
    ]
    for rows in ([*clicks, {"time": START_TIME + DAY}], clicks):
        source = write_feed_files(folder, {CLICKS: rows})
        load_new_rows(
            register_arrivals(spark, source, environment.raw), environment.raw
        )
    return source


def stored_bytes(table: Table, partition: str | None) -> int:
    (folder,) = table.folders([partition])
    return sum(
        file.stat().st_size
        for file in Path(table.data.location, folder).glob("*.parquet")
    )


def test_compaction_lists_each_folder_only_once(
    spark, tmp_path, warehouse, environment, monkeypatch
):
    load_clicks_twice(spark, tmp_path / "feeds", environment)
    original_files, listings = Table.files, []

    def files_spy(table, *partitions):
        listings.append(listing := original_files(table, *partitions))
        return listing

    monkeypatch.setattr(Table, "files", files_spy)
    plan = get_final_plan(compact_raw_layer(spark, warehouse))
    assert set(
        Counter(file for listing in listings for file in listing.inputFiles()).values()
    ) == {1}
    assert "binaryFile" not in plan


def test_compaction_report_handles_duplicates_null_users_and_invalid_times(
    spark, tmp_path, warehouse, environment
):
    load_clicks_twice(spark, tmp_path / "feeds", environment)
    report = to_sorted_rows(compact_raw_layer(spark, warehouse))
    clicks = environment.raw.table(CLICKS.raw_table)
    assert report == [
        (CLICKS.name, None, 20, 3, 2, 1, stored_bytes(clicks, "unknown")),
        (
            CLICKS.name,
            date(2025, 3, 2),
            10,
            3,
            2,
            1,
            stored_bytes(clicks, "2025-03-02"),
        ),
        (CLICKS.name, date(2025, 3, 3), 1, 0, 1, 1, stored_bytes(clicks, "2025-03-03")),
    ]


def test_compaction_reports_one_row_per_unpartitioned_table_even_if_empty(
    spark, tmp_path, warehouse, environment
):
    for time in (START_TIME, START_TIME + DAY):
        source = write_feed_files(
            tmp_path / "feeds", {CLICKS: [{"user_id": "ann", "time": time}, {}]}
        )
    land_feeds(read_feeds(spark, source), environment.raw)
    stats_by_feed = {
        feed: tuple(stats)
        for feed, *stats in compact_raw_layer(spark, warehouse).collect()
    }
    for feed in ALL_FEEDS:
        counts = (4, 1, 2) if feed is CLICKS else (0, 0, 1)
        assert stats_by_feed[feed.name] == (
            None,
            *counts,
            1,
            stored_bytes(environment.raw.table(feed.raw_table), None),
        )


def test_large_partition_is_compacted_into_multiple_files(spark, environment):
    table = environment.raw.table(
        "large", Partitioning("day", F.lit("one"), rebalance=False)
    )
    table.replace(
        spark.range(100_000, numPartitions=60).select(F.xxhash64("id").alias("noise"))
    )
    compact(table, min_file_bytes=40_000)
    ((_, file_count, size_bytes),) = get_partition_sizes(table).collect()
    assert (
        1 < file_count <= 1 + size_bytes // 40_000
        and table.read().distinct().count() == 100_000
    )
