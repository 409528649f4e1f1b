"""Tests for how the marts handle nulls, duplicates and unmatched keys, using hand-computed examples."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachmart.marts.campaigns import (
    build_campaign_mart,
    get_campaign_interactions,
    compute_exact_reach,
    score,
    compute_score_bounds,
    with_popularity,
)
from reachmart.marts.profiles import profile_sends, profile_user_mart
from reachmart.marts.users import build_user_mart
from reachmart.sources.feeds import (
    CLICKS,
    IMPRESSIONS,
    PURCHASES,
    SENDS,
    USER_MART_FEEDS,
)
from tests.support import make_feeds, assert_same_rows, make_df, to_sorted_rows

REACH_SCHEMA = "campaign_id string, num_clicks long, num_impressions long"


def make_events(*rows: tuple) -> list[dict]:
    return [dict(zip(("user_id", "campaign_id", "device_id"), row)) for row in rows]


@pytest.fixture(scope="module")
def feeds(spark):
    return make_feeds(
        spark,
        {
            SENDS: make_events(
                ("a", "c1", "d1"),
                ("a", "c1", "d1"),
                ("b", None, "d2"),
                (None, "c1"),
                (None, "c2", "d2"),
            ),
            IMPRESSIONS: make_events(
                ("a", "c1"),
                ("a", "c1"),
                ("b", "c1"),
                ("c", "c1"),
                ("a", "c2"),
                ("b", "c3"),
                (None, "c5"),
                ("c", None),
            ),
            CLICKS: make_events(
                ("a", "c1"),
                ("a", "c1"),
                ("b", "c1"),
                ("a", "c2"),
                ("d", "c4"),
                (None, "c5"),
                ("d", None),
            ),
            PURCHASES: make_events(("a",), ("e",), ("e",)),
        },
    )


def test_user_mart_has_null_counts_for_missing_users_and_one_null_user_row_per_feed(
    feeds,
):
    assert_same_rows(
        build_user_mart(feeds),
        [
            ("a", 2, 3, 3, 1),
            ("b", 1, 2, 1, None),
            ("c", None, 2, None, None),
            ("d", None, None, 2, None),
            ("e", None, None, None, 2),
            (None, 2, None, None, None),
            (None, None, 1, None, None),
            (None, None, None, 1, None),
        ],
    )


def test_popularity_is_null_for_single_feed_campaigns_and_zero_for_anonymous_only_campaigns(
    feeds,
):
    assert_same_rows(
        build_campaign_mart(feeds),
        [
            ("c1", 2, 3, 7, 100.0),
            ("c2", 1, 1, 3, 1 + 3 * 99 / 7),
            ("c3", None, 1, None, None),
            ("c4", 1, None, None, None),
            ("c5", 0, 0, 0, 1.0),
        ],
    )
    assert to_sorted_rows(
        compute_score_bounds(compute_exact_reach(get_campaign_interactions(feeds)))
    ) == [(3, 1, 1, 0, 7, True)]


def test_profiles(feeds):
    assert to_sorted_rows(profile_sends(feeds[SENDS])) == [(5, 2, 2)]
    assert to_sorted_rows(profile_user_mart(build_user_mart(feeds))) == [(8, 5, 3, 1)]


def test_scaled_scores_are_neither_rounded_nor_clamped(spark):
    scaled_df = score(
        make_df(spark, [("low", 0, 0), ("top", 0, 23)], REACH_SCHEMA)
    ).select("scaled_popularity")
    assert to_sorted_rows(scaled_df) == [(1.0,), (99.99999999999999,)]


def test_equal_scores_scale_to_null(spark):
    scaled_df = score(make_df(spark, [("a", 1, 1), ("b", 0, 3)], REACH_SCHEMA)).select(
        "scaled_popularity"
    )
    assert to_sorted_rows(scaled_df) == [(None,), (None,)]


def test_popularity_weights_are_configurable(spark):
    assert (
        with_popularity(make_df(spark, [("a", 2, 3)], REACH_SCHEMA), 10, 2)
        .first()
        .popularity
        == 26
    )


id_strategy = st.sampled_from(["a", "b", "", None])
events_strategy = st.lists(st.tuples(id_strategy, id_strategy), max_size=8)
feeds_strategy = st.fixed_dictionaries(
    {
        feed: events_strategy.map(lambda rows: make_events(*rows))
        for feed in USER_MART_FEEDS
    }
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=feeds_strategy)
def test_user_mart_matches_chained_full_outer_joins(spark, rows):
    feeds = make_feeds(spark, rows)
    joined_df, *other_dfs = (
        feeds[feed].groupBy("user_id").agg(F.count("*").alias(feed.label))
        for feed in USER_MART_FEEDS
    )
    for counts_df in other_dfs:
        joined_df = joined_df.join(counts_df, "user_id", "full")
    assert_same_rows(build_user_mart(feeds), joined_df)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=feeds_strategy)
def test_campaign_mart_ignores_duplicate_events(spark, rows):
    duplicated_rows = {feed: events * 3 for feed, events in rows.items()}
    assert_same_rows(
        build_campaign_mart(make_feeds(spark, duplicated_rows)),
        build_campaign_mart(make_feeds(spark, rows)),
    )
