"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reachmart.estimates.profiles import (
    KEY_COLUMNS,
    approx_engagement_quantiles,
    approx_feed_profile,
    approx_heavy_keys,
)
from reachmart.estimates.reach import approx_campaign_popularity, approx_reach_rollup
from reachmart.estimates.similarity import (
    approx_similar_audiences,
    find_similar_audiences,
)
from reachmart.sources.feeds import ALL_FEEDS, CARD_FEEDS
from reachmart.specs import load_sql_definition
from tests.support import to_sorted_rows, run_sql

DATASETS = ["large", "awkward", "empty"]


def approx_count(count: int | None):
    return pytest.approx(count, rel=0.05, abs=2) if count else count


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASETS)
def test_feed_profile(spark, sources, data):
    source = sources[data]
    sql = f"""
        SELECT coalesce(feed, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT device_id)
        FROM ({load_sql_definition("feed_rows")}) GROUP BY ROLLUP (feed)
    """
    exact = {feed.name: (0, 0, 0) for feed in ALL_FEEDS} | {
        row[0]: row[1:] for row in to_sorted_rows(run_sql(source, sql))
    }
    expected = [
        (feed, rows, approx_count(users), approx_count(devices))
        for feed, (rows, users, devices) in sorted(exact.items())
    ]
    assert to_sorted_rows(approx_feed_profile(spark, source)) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASETS)
def test_campaign_popularity(spark, sources, data):
    source = sources[data]
    estimated = to_sorted_rows(approx_campaign_popularity(spark, source))
    exact = to_sorted_rows(run_sql(source, load_sql_definition("campaign_mart")))
    assert [row[:3] for row in estimated] == [
        (row[0], approx_count(row[1]), approx_count(row[2])) for row in exact
    ]
    scored_rows = [row for row in estimated if None not in row[1:3]]
    scores = [row[3] for row in scored_rows]
    for _, clickers, viewers, popularity, scaled_score in scored_rows:
        assert popularity == 2 * clickers + viewers
        assert scaled_score == 1 + (popularity - min(scores)) * (
            99 / (max(scores) - min(scores))
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASETS)
def test_reach_rollup(spark, sources, data):
    source = sources[data]
    sql = f"""
        SELECT campaign_id, grain, period_start, count(*), count(DISTINCT user_id)
        FROM (
            SELECT campaign_id, user_id, unnest(['week', 'month', 'all']) AS grain,
                   unnest([week_start, date_trunc('month', event_date)::DATE, NULL]) AS period_start
            FROM ({load_sql_definition("timed_user_rows")}) WHERE feed = 'card_impressions' AND campaign_id IS NOT NULL
        )
        GROUP BY ALL
    """
    expected = [
        (*row[:-1], approx_count(row[-1]))
        for row in to_sorted_rows(run_sql(source, sql))
    ]
    assert to_sorted_rows(approx_reach_rollup(spark, source)) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASETS)
def test_engagement_quantiles(spark, sources, data):
    source = sources[data]
    users = [
        user
        for user in run_sql(source, load_sql_definition("user_mart")).to_pylist()
        if user["user_id"] is not None
    ]
    estimated = to_sorted_rows(approx_engagement_quantiles(spark, source))
    assert len(estimated) == 20
    for metric, percentile, user_count, value in estimated:
        counts = sorted(user[metric] for user in users if user[metric])
        target_rank, tolerance = len(counts) * percentile / 100, 0.001 * len(counts) + 1
        allowed_values = [
            count
            for rank, count in enumerate(counts, 1)
            if abs(rank - target_rank) <= tolerance
        ]
        assert user_count == len(counts)
        assert value in (allowed_values or [None])


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASETS)
def test_heavy_keys(spark, sources, data):
    source = sources[data]
    estimated = {
        row[:3]: row[3] for row in to_sorted_rows(approx_heavy_keys(spark, source))
    }
    for feed in CARD_FEEDS:
        rows = run_sql(source, f"FROM {feed.name}")
        for column in KEY_COLUMNS:
            for value, count in Counter(rows[column].drop_null().to_pylist()).items():
                estimated_count = estimated.pop((feed.name, column, value), None)
                if estimated_count is None:
                    assert count < 0.01 * len(rows)
                else:
                    assert abs(estimated_count - count) <= 0.005 * len(rows) <= count
    assert not estimated


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASETS)
def test_similar_audiences(spark, sources, data):
    source = sources[data]
    audiences = defaultdict(set)
    for campaign, user in to_sorted_rows(
        run_sql(source, "SELECT campaign_id, user_id FROM card_sends").drop_null()
    ):
        audiences[campaign].add(user)
    exact = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(audiences, 2)
    }
    estimated = {
        (a, b): similarity
        for a, b, similarity in approx_similar_audiences(spark, source).collect()
    }
    similar_pairs = [pair for pair, similarity in exact.items() if similarity >= 0.6]
    assert len(estimated.keys() & similar_pairs) >= int(0.9 * len(similar_pairs))
    assert all(pair in estimated for pair in similar_pairs if exact[pair] == 1)
    assert all(
        exact[pair] >= 0.4 and abs(similarity - exact[pair]) <= 0.05
        for pair, similarity in estimated.items()
    )


def test_similarity_when_audiences_far_exceed_sketch_size(spark):
    def make_sends(campaign_id: str, first_user_id: int):
        users = spark.range(first_user_id, first_user_id + 100_000)
        return users.select(
            F.lit(campaign_id).alias("campaign_id"),
            F.col("id").cast("string").alias("user_id"),
        )

    sends = (
        make_sends("a", 0)
        .union(make_sends("b", 0))
        .union(make_sends("c", 20_000))
        .union(make_sends("d", 65_000))
    )
    two_thirds = pytest.approx(2 / 3, abs=0.03)
    assert to_sorted_rows(find_similar_audiences(sends)) == [
        ("a", "b", 1.0),
        ("a", "c", two_thirds),
        ("b", "c", two_thirds),
    ]
