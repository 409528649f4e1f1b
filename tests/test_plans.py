"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from reachmart.analytics.attribution import attribute_last_click
from reachmart.analytics.response import funnel
from reachmart.functions.clock import DAY
from reachmart.jobs import JOBS
from reachmart.models.clicks import first_views
from reachmart.models.uplift import estimate_uplift
from reachmart.operators.skew import HOT_KEY_SETTING
from reachmart.plans.incremental import merge_user_mart
from reachmart.plans.rehearsals import LAST_REFRESH
from reachmart.quality.tracking import count_orphans
from reachmart.sources.arrivals import register_load_times
from reachmart.sources.feeds import (
    CLICKS,
    IMPRESSIONS,
    PURCHASES,
    SENDS,
    USER_MART_FEEDS,
    filter_loaded_before,
    read_feeds,
)
from tests.support import START_TIME, make_feeds, get_final_plan, to_sorted_rows

# Expected number of (feed scans, hash-partitioned shuffles) for each job.
PLAN_BUDGETS = {
    "user_engagement": (4, 1),
    "campaign_popularity": (2, 2),
    "send_profile": (1, 1),
    "card_popularity": (2, 4),
    "engagement_cube": (2, 3),
    "user_sessions": (4, 2),
    "cohort_retention": (4, 4),
    "linear_attribution": (4, 4),
    "feed_column_profile": (5, 2),
    "approx_feed_profile": (5, 2),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", PLAN_BUDGETS)
def test_scan_and_shuffle_counts_match_budget(
    spark, sample_source, many_partitions, job
):
    plan = get_final_plan(JOBS[job](spark, sample_source))
    shuffles = re.findall(r"- Exchange hashpartitioning", plan)
    assert (plan.count("FileScan parquet"), len(shuffles)) == PLAN_BUDGETS[job]
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_user_mart_prunes_columns_and_has_no_joins(spark, sample_source):
    plan = get_final_plan(JOBS["user_engagement"](spark, sample_source))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<user_id:string>"}
    assert "Join" not in plan


def test_campaign_mart_prunes_columns_and_pushes_down_filter(spark, sample_source):
    plan = get_final_plan(JOBS["campaign_popularity"](spark, sample_source))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<user_id:string,campaign_id:string>"
    }
    assert set(re.findall(r"PushedFilters: (\S+),", plan)) == {
        "[IsNotNull(campaign_id)]"
    }
    assert "Join" not in plan


def test_cube_shuffles_only_counts_after_exploding_into_subtotals(
    spark, sample_source, many_partitions
):
    plan_after_explode, _ = get_final_plan(
        JOBS["engagement_cube"](spark, sample_source)
    ).split("Generate inline")
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan_after_explode
    )
    assert "user_id" not in shuffle_keys


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(node.plan())
    node_counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    children = node.children()
    return node_counts + [
        count
        for index in range(children.size())
        for count in get_shuffle_row_counts(children.apply(index))
    ]


def test_uplift_shuffles_do_not_fan_out_sends_by_week_or_weekday(
    spark, many_partitions
):
    sends = [
        {
            "user_id": f"user-{day}",
            "campaign_id": f"campaign-{day}-{i}",
            "time": START_TIME + day * DAY,
        }
        for day in range(42)
        for i in range(10)
    ]
    estimates_df = estimate_uplift(make_feeds(spark, {SENDS: sends}))
    assert len(estimates_df.collect()) == len(sends)
    assert max(
        get_shuffle_row_counts(estimates_df._jdf.queryExecution().executedPlan())
    ) <= len(sends)


def test_orphan_lookup_has_one_row_per_user_and_shown_card(spark, many_partitions):
    card_events = [
        {"user_id": f"user-{i}", "content_card_id": "a", "time": START_TIME}
        for i in range(40)
    ]
    orphans_df = count_orphans(
        make_feeds(
            spark,
            {
                SENDS: card_events,
                IMPRESSIONS: card_events[:10],
                CLICKS: card_events[:3],
            },
        )
    )
    assert to_sorted_rows(orphans_df) == [
        (CLICKS.name, None, 3, 0),
        (IMPRESSIONS.name, None, 10, 0),
    ]
    _, child_count, lookup_count, parent_count = get_shuffle_row_counts(
        orphans_df._jdf.queryExecution().executedPlan()
    )
    assert (child_count, lookup_count, parent_count) == (13, 10, 50)


def test_count_orphans_handles_duplicates_ties_nulls_and_unmatched_cards(spark):
    def make_events(*rows: tuple) -> list[dict]:
        return [
            dict(zip(("user_id", "content_card_id", "time", "campaign_id"), row))
            for row in rows
        ]

    invalid_rows = (
        (None, "a", 5, "x"),
        ("ann", None, 5, "x"),
        ("ann", "a", 0, "x"),
        ("ann", "a", None, "x"),
    )
    rows_by_feed = {
        SENDS: make_events(
            ("ann", "a", 10, "other"), ("never shown", "a", 1, "x"), *invalid_rows
        ),
        IMPRESSIONS: make_events(
            *[("ann", "a", 9, "x")] * 2,
            ("ann", "a", 10, "x"),
            ("", "", 5, None),
            *invalid_rows,
        ),
        CLICKS: make_events(
            ("ann", "a", 8, "x"),
            ("ann", "a", 9, "x"),
            ("never shown", "a", 7, "x"),
            ("", "", 5, ""),
        ),
    }
    assert to_sorted_rows(count_orphans(make_feeds(spark, rows_by_feed))) == [
        (CLICKS.name, "", 1, 0),
        (CLICKS.name, "x", 3, 2),
        (IMPRESSIONS.name, None, 1, 1),
        (IMPRESSIONS.name, "x", 3, 2),
    ]


def test_incremental_read_pushes_down_load_time_filter(
    spark, sample_source, environment
):
    feeds = read_feeds(spark, sample_source, USER_MART_FEEDS)
    merge_user_mart(
        register_load_times(filter_loaded_before(feeds, LAST_REFRESH), environment.raw),
        environment.processed,
    )
    arrivals = register_load_times(feeds, environment.raw)
    unprocessed_feeds = arrivals.lacking(
        arrivals.update(environment.processed.table("agg_user_events")), [CLICKS]
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(loaded_at",
        get_final_plan(unprocessed_feeds[CLICKS]),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "budget"),
    [
        (funnel, [1, 1, 1, 3]),
        (count_orphans, [1, 2, 1, 0]),
        (first_views, [0, 1, 1, 0]),
        (
            lambda feeds: attribute_last_click(feeds[PURCHASES], feeds[CLICKS]),
            [0, 0, 3, 4],
        ),
    ],
    ids=["funnel", "orphans", "first views", "last click"],
)
def test_feed_scan_counts_match_budget_with_hot_keys(
    spark, awkward_source, many_partitions, setting, job, budget
):
    setting(HOT_KEY_SETTING, "3")
    scan_counters = {
        feed: spark.sparkContext.accumulator(0) for feed in USER_MART_FEEDS
    }

    def with_scan_counter(df, counter):
        return df.mapInArrow(lambda batches: counter.add(1) or batches, df.schema)

    feeds = read_feeds(spark, awkward_source, USER_MART_FEEDS)
    job(
        {feed: with_scan_counter(df, scan_counters[feed]) for feed, df in feeds.items()}
    ).collect()
    assert [counter.value for counter in scan_counters.values()] == budget
