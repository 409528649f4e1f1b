"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import threading
import time
from functools import partial

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from reachmart.functions.clock import HOUR, WEEK
from reachmart.jobs import JOBS
from reachmart.plans.refresh import user_mart_publish
from reachmart.sources.feeds import (
    ALL_FEEDS,
    BEHAVIORS,
    CLICKS,
    IMPRESSIONS,
    PURCHASES,
    SENDS,
    FeedSchemaError,
    read_feed,
    get_table_location,
)
from reachmart.streaming.landing import stream_deduplicate_purchases
from reachmart.streaming.marts import (
    SEND_PROFILE,
    stream_send_profile,
    stream_user_mart,
)
from reachmart.streaming.runner import StreamConfig
from reachmart.streaming.timelines import (
    stream_campaign_hourly,
    stream_impression_outcomes,
    stream_user_sessions,
)
from tests.exact_results import DEFINITIONS
from tests.support import (
    START_TIME,
    assert_matches_definition,
    make_edge_case_rows,
    write_feed_files,
    epoch_to_datetime,
    new_warehouse,
    to_sorted_rows,
)

OUTPUT_TABLES = {
    "stream_land_feeds": "user_clicks",
    "stream_deduplicate_purchases": "purchase_events_deduplicated",
    "stream_user_mart": "agg_user_events",
    "stream_campaign_mart": "campaign_popularity",
    "stream_send_profile": "send_profile",
    "stream_campaign_hourly": "campaign_hourly",
    "stream_impression_outcomes": "impression_outcomes",
    "stream_user_sessions": "app_sessions",
}


@pytest.fixture
def after_delivering(spark, tmp_path, warehouse):
    """Return a function that appends rows to the feeds and runs a job, resuming streams from their checkpoints."""
    return lambda job, rows, **kwargs: job(
        spark, write_feed_files(tmp_path / "feeds", rows), warehouse=warehouse, **kwargs
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_matches_batch_with_out_of_order_data_and_failures_before_and_after_commit(
    spark, stop_at, tmp_path, name
):
    rows = make_edge_case_rows(seed=3)
    source_dir = tmp_path / name
    warehouse = new_warehouse(tmp_path)
    batches = [{feed: rows[feed][i::4] for feed in rows} for i in range(4)]
    run_stream = partial(JOBS[name], spark, warehouse=warehouse)
    run_stream(write_feed_files(source_dir, batches[0]))
    with stop_at(warehouse, OUTPUT_TABLES[name], "before"):
        run_stream(write_feed_files(source_dir, batches[1]))
    with stop_at(warehouse, OUTPUT_TABLES[name], "after"):
        run_stream(write_feed_files(source_dir, batches[2]))
    run_stream(
        write_feed_files(source_dir, batches[3]), pace=StreamConfig(max_batch_bytes=1)
    )
    assert_matches_definition(
        run_stream(write_feed_files(source_dir, {})), str(source_dir), DEFINITIONS[name]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_handles_initially_empty_feed_directories(spark, tmp_path, empty_source, name):
    source_dir = tmp_path / name
    for feed in ALL_FEEDS:
        (source_dir / f"{feed.name}.parquet").mkdir(parents=True)
    run_stream = partial(JOBS[name], spark, warehouse=new_warehouse(tmp_path))
    assert_matches_definition(
        run_stream(str(source_dir)), empty_source, DEFINITIONS[name]
    )
    assert_matches_definition(
        run_stream(write_feed_files(source_dir, make_edge_case_rows(seed=4, size=40))),
        str(source_dir),
        DEFINITIONS[name],
    )


def make_user_events(*timestamps: int, **overrides) -> list[dict]:
    base_event = {
        "user_id": "ann",
        "content_card_id": "a",
        "campaign_id": "spring",
    } | overrides
    return [base_event | {"time": timestamp} for timestamp in timestamps]


def test_late_event_merges_sessions_ending_weeks_apart(after_delivering):
    long_session_times = range(START_TIME + 3600, START_TIME + 2 * WEEK + 1, 1800)
    assert (
        after_delivering(
            stream_user_sessions,
            {BEHAVIORS: make_user_events(START_TIME, *long_session_times)},
        ).count()
        == 2
    )
    merged_df = after_delivering(
        stream_user_sessions, {BEHAVIORS: make_user_events(START_TIME + 1800)}
    )
    assert to_sorted_rows(merged_df) == [
        ("ann", START_TIME, START_TIME + 2 * WEEK, len(long_session_times) + 2)
    ]


def test_clicks_match_impressions_across_week_boundary_in_either_arrival_order(
    after_delivering,
):
    def process_batch(rows) -> list[tuple]:
        return to_sorted_rows(
            after_delivering(stream_impression_outcomes, rows).select(
                "time", "click_time"
            )
        )

    assert process_batch({IMPRESSIONS: make_user_events(START_TIME - 1)}) == [
        (START_TIME - 1, None)
    ]
    assert process_batch({CLICKS: make_user_events(START_TIME + HOUR - 1)}) == [
        (START_TIME - 1, START_TIME + HOUR - 1)
    ]
    assert process_batch({CLICKS: make_user_events(START_TIME + 5)}) == [
        (START_TIME - 1, START_TIME + 5)
    ]
    assert process_batch({IMPRESSIONS: make_user_events(START_TIME - 9)}) == [
        (START_TIME - 9, START_TIME + 5),
        (START_TIME - 1, START_TIME + 5),
    ]


def test_duplicate_with_earlier_load_time_replaces_stored_record(after_delivering):
    after_delivering(
        stream_deduplicate_purchases,
        {
            PURCHASES: make_user_events(
                2, 2, loaded_at=epoch_to_datetime(START_TIME + 5 * WEEK)
            )
        },
    )
    deduplicated_df = after_delivering(
        stream_deduplicate_purchases,
        {PURCHASES: make_user_events(3, loaded_at=epoch_to_datetime(START_TIME))},
    )
    assert to_sorted_rows(deduplicated_df.select("event_id", "time")) == [
        (0, 3),
        (1, 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        stream_campaign_hourly,
        stream_impression_outcomes,
        stream_user_sessions,
        stream_deduplicate_purchases,
    ],
)
def test_micro_batch_does_not_rewrite_files_of_other_weeks(after_delivering, job):
    def make_week_rows(week_index: int):
        event_time = START_TIME + week_index * WEEK + 2 * HOUR
        return {
            feed: make_user_events(
                event_time, event_id=week_index, loaded_at=epoch_to_datetime(event_time)
            )
            for feed in ALL_FEEDS
        }

    assert set(after_delivering(job, make_week_rows(1)).inputFiles()) < set(
        after_delivering(job, make_week_rows(0)).inputFiles()
    )


def test_stream_requires_new_generation_after_refresh_overwrites_table(
    after_delivering, tmp_path
):
    after_delivering(stream_user_mart, {SENDS: make_user_events(1)})
    after_delivering(user_mart_publish, {SENDS: make_user_events(2)})
    with pytest.raises(StreamingQueryException, match="new generation"):
        after_delivering(stream_user_mart, {SENDS: make_user_events(3)})
    rebuilt_df = after_delivering(
        stream_user_mart, {}, pace=StreamConfig(generation="second")
    )
    assert to_sorted_rows(rebuilt_df) == [("ann", 3, None, None, None)]


def test_running_stream_picks_up_new_files_from_catalog_table(
    spark, tmp_path, warehouse, environment
):
    def wait_for_profile(expected_row: tuple) -> None:
        deadline = time.monotonic() + 90
        while not (
            (table := environment.processed.table(SEND_PROFILE)).exists
            and to_sorted_rows(table.read()) == [expected_row]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)

    source_dir = write_feed_files(
        tmp_path / "feeds", {SENDS: make_user_events(1, device_id="phone")}
    )
    spark.sql("CREATE DATABASE arriving")
    spark.catalog.createTable("arriving.card_sends", f"{source_dir}/card_sends.parquet")
    job_kwargs = {"warehouse": warehouse, "pace": StreamConfig(interval="1 second")}
    stream_thread = threading.Thread(
        target=stream_send_profile, args=(spark, "catalog:arriving"), kwargs=job_kwargs
    )
    stream_thread.start()
    try:
        wait_for_profile((1, 1, 1))
        write_feed_files(
            tmp_path / "feeds", {SENDS: make_user_events(2, device_id="tablet")}
        )
        wait_for_profile((2, 1, 2))
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name",
    [
        "stream_user_mart",
        "stream_campaign_hourly",
        "stream_impression_outcomes",
        "stream_user_sessions",
    ],
)
def test_micro_batch_writes_only_changed_keys(spark, tmp_path, name):
    run_stream = partial(JOBS[name], spark, warehouse=new_warehouse(tmp_path))
    files_before = set(
        run_stream(
            write_feed_files(tmp_path / name, make_edge_case_rows(seed=3))
        ).inputFiles()
    )
    late_rows = {
        feed: make_user_events(START_TIME + 5 * HOUR, user_id="guest")
        for feed in ALL_FEEDS
    }
    files_after = set(
        run_stream(write_feed_files(tmp_path / name, late_rows)).inputFiles()
    )
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(stream_send_profile, "device_id"), (stream_user_mart, "user_id")],
)
def test_stream_fails_on_missing_column(spark, awkward_source, tmp_path, job, column):
    read_feed(spark, awkward_source, SENDS).drop(column).write.parquet(
        invalid_sends_path := str(tmp_path / "sends")
    )
    source = {
        feed.name: get_table_location(awkward_source, feed.name) for feed in ALL_FEEDS
    } | {SENDS.name: invalid_sends_path}
    with pytest.raises((FeedSchemaError, AnalysisException), match=column):
        job(spark, source)
