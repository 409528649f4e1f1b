"""Tests that models beat their naive baselines on held-out weeks, with no data leakage from those weeks."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from reachmart.functions.clock import DAY, HOUR, WEEK
from reachmart.marts.users import COUNT_COLUMNS
from reachmart.models.clicks import click_prediction
from reachmart.models.fitting import CUTOFF
from reachmart.models.forecast import campaign_reach_forecast
from reachmart.models.propensity import purchase_propensity
from reachmart.models.recommendations import (
    campaign_recommendations,
    build_click_histories,
    rank_candidates,
)
from reachmart.models.segments import segment_users, user_segments
from reachmart.models.send_hours import best_send_hour
from reachmart.models.uplift import campaign_uplift, estimate_uplift
from reachmart.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from reachmart.sources.feeds import (
    BEHAVIORS,
    CLICKS,
    IMPRESSIONS,
    PURCHASES,
    SENDS,
    read_feed,
)
from reachmart.specs import load_sql_definition
from tests.support import (
    START_TIME,
    make_feeds,
    assert_same_rows,
    make_edge_case_rows,
    write_feed_files,
    make_df,
    to_sorted_rows,
    run_sql,
)

BUYERS_SQL = f"""
    SELECT user_id,
           bool_or(feed = 'purchase_events' AND time >= {CUTOFF} AND time < {CUTOFF + 14 * DAY}),
           count(*) FILTER (feed = 'purchase_events' AND time < {CUTOFF})
    FROM events GROUP BY user_id HAVING min(time) < {CUTOFF}
"""
FIRST_VIEWS_SQL = f"""
    SELECT views.user_id, views.campaign_id,
           count(*) FILTER (clicks.campaign_id = views.campaign_id AND time - seen BETWEEN 0 AND {DAY}) > 0,
           count(*) FILTER (time < {CUTOFF})
    FROM (
        SELECT user_id, campaign_id, min(time) AS seen FROM events
        WHERE feed = 'card_impressions' AND campaign_id IS NOT NULL GROUP BY ALL HAVING seen >= {CUTOFF}
    ) AS views
    LEFT JOIN (FROM events WHERE feed = 'card_clicks' AND campaign_id IS NOT NULL) AS clicks USING (user_id)
    GROUP BY ALL
"""
VIEWERS_SQL = f"""
    SELECT campaign_id,
           count(DISTINCT user_id) FILTER (feed = 'card_impressions' AND time BETWEEN {CUTOFF - WEEK} AND {CUTOFF - 1}),
           count(DISTINCT user_id) FILTER (feed = 'card_impressions' AND time BETWEEN {CUTOFF} AND {CUTOFF + WEEK - 1})
    FROM events WHERE campaign_id IS NOT NULL AND feed <> 'card_clicks'
    GROUP BY campaign_id HAVING min(time) < {CUTOFF}
"""
CLICKERS_SQL = f"""
    SELECT DISTINCT user_id, campaign_id, time >= {CUTOFF} FROM events
    WHERE feed = 'card_clicks' AND campaign_id IS NOT NULL
"""

DATASET_NAMES = ["large", "awkward", "empty"]


def query_events(source: str, sql: str) -> list[tuple]:
    return to_sorted_rows(
        run_sql(
            source, f"WITH events AS ({load_sql_definition('timed_user_rows')}) {sql}"
        )
    )


def is_early(row: dict) -> bool:
    return (row["time"] or 0) < CUTOFF


def log_loss(labels: np.ndarray, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    num_positives = labels.sum()
    return (pd.Series(scores).rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "sql"),
    [(purchase_propensity, BUYERS_SQL), (click_prediction, FIRST_VIEWS_SQL)],
    ids=["purchase", "click"],
)
@pytest.mark.parametrize("data", DATASET_NAMES)
def test_predicted_probabilities_beat_constant_and_event_count_baselines(
    spark, sources, data, job, sql
):
    source = sources[data]
    predictions = to_sorted_rows(job(spark, source))
    expected = query_events(source, sql)
    assert [row[:-1] for row in predictions] == [row[:-1] for row in expected]
    assert all(0 < row[-1] < 1 for row in predictions)
    if data == "large":
        labels = np.array([row[-2] for row in predictions])
        probabilities = np.array([row[-1] for row in predictions])
        assert log_loss(labels, probabilities) < 0.95 * log_loss(labels, labels.mean())
        assert (
            roc_auc(labels, probabilities)
            > roc_auc(labels, [row[-1] for row in expected]) + 0.03
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASET_NAMES)
def test_forecast_beats_last_week_baseline(spark, sources, data):
    source = sources[data]
    forecasts = to_sorted_rows(campaign_reach_forecast(spark, source))
    assert [row[:-1] for row in forecasts] == query_events(source, VIEWERS_SQL)
    assert all(0 <= row[-1] < math.inf for row in forecasts)
    if data == "large":
        last_week, actual, forecast = np.array([row[1:] for row in forecasts]).T
        assert np.abs(forecast - actual).sum() < 0.6 * np.abs(last_week - actual).sum()


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASET_NAMES)
def test_recommendations_exclude_clicked_campaigns_and_beat_popularity_baseline(
    spark, sources, data
):
    source = sources[data]
    train_clicks = defaultdict(set)
    test_clicks = defaultdict(set)
    for user, campaign, is_test in query_events(source, CLICKERS_SQL):
        (test_clicks if is_test else train_clicks)[user].add(campaign)
    popular = [
        name
        for name, _ in Counter(
            name for names in train_clicks.values() for name in sorted(names)
        ).most_common()
    ]
    recommendations = defaultdict(list)
    for user, rank, campaign, score in to_sorted_rows(
        campaign_recommendations(spark, source)
    ):
        recommendations[user].append((-score, campaign))
        assert rank == len(recommendations[user])
    assert recommendations.keys() <= train_clicks.keys()

    hits = baseline_hits = 0
    for user, clicked in train_clicks.items():
        eligible = [campaign for campaign in popular if campaign not in clicked]
        recommended = {campaign for _, campaign in recommendations[user]}
        assert recommendations[user] == sorted(recommendations[user])
        assert recommended <= set(eligible) and len(recommended) == len(
            recommendations[user]
        ) == min(5, len(eligible))
        hits += len(recommended & test_clicks[user])
        baseline_hits += len(set(eligible[:5]) & test_clicks[user])
    if data == "large":
        assert hits > 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, sample_source):
    histories_df = build_click_histories(
        read_feed(spark, sample_source, CLICKS), CUTOFF
    )
    scores = {
        (row.seed.seed, row.campaign_id): row.score
        for row in rank_candidates(histories_df, CUTOFF).collect()
    }
    recent_clicks = defaultdict(list)
    for user, _, campaign in to_sorted_rows(
        histories_df.select("user_id", "recency", "campaign_id")
    ):
        recent_clicks[user].append(campaign)
    expected = []
    for user, clicked in recent_clicks.items():
        seeds, candidates = [None, *clicked], {
            campaign for _, campaign in scores
        } - set(clicked)
        ranking = sorted(
            (-max(scores.get((seed, campaign), 0) for seed in seeds), campaign)
            for campaign in candidates
        )
        expected += [
            (user, rank, campaign, -score)
            for rank, (score, campaign) in enumerate(ranking[:5], 1)
        ]
    assert_same_rows(campaign_recommendations(spark, sample_source), expected)
    is_personalized = [
        score > scores[None, campaign] for _, _, campaign, score in expected
    ]
    assert np.mean(is_personalized) > 0.25


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (purchase_propensity, "purchased"),
        (campaign_recommendations, ""),
        (campaign_reach_forecast, "actual_viewers"),
    ],
)
def test_held_out_rows_do_not_leak_into_scores(
    spark, awkward_source, tmp_path, job, outcome
):
    train_rows = {
        feed: list(filter(is_early, rows))
        for feed, rows in make_edge_case_rows(seed=1).items()
    }
    train_source = write_feed_files(tmp_path / job.__name__, train_rows)
    assert_same_rows(
        job(spark, train_source).drop(outcome), job(spark, awkward_source).drop(outcome)
    )


def test_held_out_clicks_and_other_users_impressions_do_not_leak_into_click_scores(
    spark, awkward_source, tmp_path
):
    filtered_rows = {
        feed: [
            row
            for row in rows
            if is_early(row) or (feed == IMPRESSIONS and row["user_id"] == "guest")
        ]
        for feed, rows in make_edge_case_rows(seed=1).items()
    }
    expected = to_sorted_rows(
        click_prediction(spark, write_feed_files(tmp_path, filtered_rows)).drop(
            "clicked"
        )
    )
    assert expected
    assert_same_rows(
        click_prediction(spark, awkward_source)
        .where("user_id = 'guest'")
        .drop("clicked"),
        expected,
    )


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def compute_best_known_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(60):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASET_NAMES)
def test_segments_are_close_to_best_known_kmeans_cost(spark, sources, data):
    source = sources[data]
    users = to_sorted_rows(user_segments(spark, source))
    mart_rows = to_sorted_rows(run_sql(source, load_sql_definition("user_mart")))
    expected_counts = [
        (user, *(count or 0 for count in counts))
        for user, *counts in mart_rows
        if user is not None
    ]
    assert [row[:-1] for row in users] == expected_counts
    assert len({row[1:] for row in users}) == len({row[1:-1] for row in users})
    if data == "large":
        points = np.log1p([row[1:-1] for row in users])
        segments = np.array([row[-1] for row in users])
        assert set(segments) == set(range(5))
        distances = squared_distances(
            points, [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.99
        assert distances[
            np.arange(len(points)), segments
        ].sum() <= 1.05 * compute_best_known_cost(points)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "sends", [[3], [100, 101, 102, 103, 104], [1, 100, 101, 102, 103, 10**9]]
)
def test_segmentation_uses_as_many_segments_as_possible_with_few_distinct_points(
    spark, sends
):
    users = [
        (f"{count}-{copy}", count, None, None, None)
        for count in sends
        for copy in range(3)
    ]
    mart_df = make_df(
        spark,
        users,
        "user_id string, " + ", ".join(f"{column} long" for column in COUNT_COLUMNS),
    )
    assert {user.segment for user in segment_users(mart_df).collect()} == set(
        range(min(len(sends), 5))
    )


def test_uplift_recovers_simulated_effect_and_controls_for_selection_bias(spark):
    rng = random.Random(9)
    launch_time = START_TIME + 4 * WEEK
    rows, true_effect = defaultdict(list), 0
    for i in range(4000):
        user = {"user_id": f"user-{i}"}
        is_frequent_buyer = i % 4 == 0
        rows[BEHAVIORS].append(user | {"time": START_TIME})
        rows[PURCHASES] += [user | {"time": launch_time - DAY}] * (
            2 * is_frequent_buyer
        )
        num_purchases = rng.random() < (0.7 if is_frequent_buyer else 0.05)
        for campaign in ("effective", "useless"):
            if rng.random() < (0.6 if is_frequent_buyer else 0.1):
                rows[SENDS].append(
                    user | {"time": launch_time, "campaign_id": campaign}
                )
                if campaign == "effective" and rng.random() < 0.4:
                    num_purchases = num_purchases + 1
                    true_effect = true_effect + 1
        rows[PURCHASES] += [user | {"time": launch_time + 8 * DAY}] * num_purchases
    rows[SENDS].append(
        {"user_id": "newcomer", "time": launch_time, "campaign_id": "welcome"}
    )

    effective, useless, welcome = sorted(
        estimate_uplift(make_feeds(spark, rows)).collect()
    )
    assert (
        abs(effective.incremental_purchases - true_effect)
        < 3 * effective.standard_error
        < true_effect / 3
    )
    assert (
        abs(useless.incremental_purchases)
        < 3 * useless.standard_error
        < true_effect / 3
    )
    assert effective.matched_recipients == effective.recipients
    assert tuple(welcome) == ("welcome", 1, 0, None, None, None, None)


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASET_NAMES)
def test_uplift_reports_every_sent_campaign(spark, sources, data):
    source = sources[data]
    sql = "SELECT DISTINCT campaign_id FROM events WHERE feed = 'card_sends' AND campaign_id IS NOT NULL"
    estimates = sorted(campaign_uplift(spark, source).collect())
    assert [(row.campaign_id,) for row in estimates] == query_events(source, sql)
    assert all(0 <= row.matched_recipients <= row.recipients for row in estimates)


@pytest.mark.side_by_side
@pytest.mark.parametrize(("wait", "caused"), [(-DAY, 0), (-1, 0), (1, 100)])
def test_uplift_counts_only_purchases_after_the_send(spark, wait, caused):
    monday = START_TIME + DAY
    friday = START_TIME + 5 * DAY + 12 * HOUR
    recipients, controls = (
        [{"user_id": f"{group}-{i}"} for i in range(100)]
        for group in ("sent", "control")
    )
    purchases = [user | {"time": monday} for user in recipients + controls]
    purchases += [user | {"time": friday + wait} for user in recipients]
    purchases += [
        user | {"time": friday + DAY, "properties": '{"price": -5}'}
        for user in recipients
    ]
    sends = [user | {"time": friday, "campaign_id": "spring"} for user in recipients]
    result_df = estimate_uplift(
        make_feeds(spark, {SENDS: sends, PURCHASES: purchases})
    ).drop("standard_error")
    assert to_sorted_rows(result_df) == [("spring", 100, 100, caused, 0.0, caused)]


def test_uplift_matches_dormant_and_new_recipients_to_controls_in_the_same_stratum(
    spark,
):
    launch_time = START_TIME + 8 * WEEK
    rows = defaultdict(list)
    rows[BEHAVIORS] = [
        {"user_id": f"dormant-{i}", "time": START_TIME} for i in range(2)
    ]
    rows[PURCHASES] = [
        {"user_id": f"new-{i}", "time": launch_time + DAY} for i in range(2)
    ]
    rows[SENDS] = [
        {"user_id": f"{group}-0", "time": launch_time, "campaign_id": group}
        for group in ("dormant", "new")
    ]
    result_df = estimate_uplift(make_feeds(spark, rows)).drop("standard_error")
    assert to_sorted_rows(result_df) == [
        ("dormant", 1, 1, 0, 0.0, 0.0),
        ("new", 1, 1, 1, 1.0, 0.0),
    ]


def compute_uplift_brute_force(rows: dict) -> list[tuple]:
    event_times = defaultdict(list)
    send_times = defaultdict(list)
    for feed, events in rows.items():
        for event in events:
            event_times[event["user_id"], feed].append(event["time"] - START_TIME)
    for event in rows[SENDS]:
        send_times[event["campaign_id"], event["user_id"]].append(
            event["time"] - START_TIME
        )
    users = {user for user, _ in event_times}
    engagement_feeds = (IMPRESSIONS, CLICKS, BEHAVIORS)

    def count_events(user: str, start: int, end: int, feeds=(PURCHASES,)) -> int:
        return sum(
            start <= time < end for feed in feeds for time in event_times[user, feed]
        )

    def get_stratum(user: str, day: int) -> tuple:
        week = day - day % WEEK
        bucket_specs = (([PURCHASES], 1), (engagement_feeds, 2), ([SENDS], 2))
        buckets = (
            math.ceil(
                math.log2(1 + count_events(user, week - 4 * WEEK, week, feeds)) / width
            )
            for feeds, width in bucket_specs
        )
        flags = (
            count_events(user, week - WEEK, week, engagement_feeds),
            count_events(user, 0, week, rows),
            count_events(user, week, day),
        )
        return *buckets, *map(bool, flags)

    treatment_groups = defaultdict(list)
    totals = defaultdict(lambda: np.zeros(5))
    for (campaign, user), times in send_times.items():
        for time in set(times):
            if not any(
                time - time % WEEK - 4 * WEEK <= other_time < time
                for other_time in times
            ):
                day = time - time % DAY
                treatment_groups[campaign, day, get_stratum(user, day)].append(
                    (user, time)
                )
    for (campaign, day, stratum), treated in treatment_groups.items():
        num_treated, end = len(treated), day - day % WEEK + 2 * WEEK
        stratum_users = [user for user in users if get_stratum(user, day) == stratum]
        controls = [
            user
            for user in stratum_users
            if not any(
                end - 6 * WEEK <= time < end for time in send_times[campaign, user]
            )
        ]
        totals[campaign][0] += num_treated
        if controls:
            observed = sum(count_events(user, time, end) for user, time in treated)
            first_day_exposure = sum(day + DAY - time for _, time in treated) / DAY
            counterfactuals = [
                first_day_exposure * count_events(user, day, day + DAY)
                + num_treated * count_events(user, day + DAY, end)
                for user in controls
            ]
            variance = (
                num_treated
                * (1 + num_treated / len(controls))
                * statistics.variance(
                    count_events(user, day, end) for user in stratum_users
                )
            )
            totals[campaign][1:] += (
                num_treated,
                observed,
                statistics.mean(counterfactuals),
                variance,
            )
    return [
        (
            campaign,
            recipients,
            matched,
            observed,
            expected,
            observed - expected,
            math.sqrt(variance),
        )
        for campaign, (
            recipients,
            matched,
            observed,
            expected,
            variance,
        ) in totals.items()
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_uplift_matches_brute_force(spark, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    rng = random.Random(4)
    campaign_weeks = {"always-on": range(12), "once": [5], "recurring": [0, 4, 9, 10]}

    def make_event(campaign: str) -> dict:
        time = (
            START_TIME
            + rng.choice(campaign_weeks[campaign]) * WEEK
            + rng.randrange(0, WEEK, 8 * HOUR)
        )
        return {
            "user_id": f"user-{int(200 * rng.random() ** 2)}",
            "time": time,
            "campaign_id": campaign,
        }

    feed_sizes = {IMPRESSIONS: 200, CLICKS: 50, BEHAVIORS: 50, PURCHASES: 900}
    rows = {
        feed: [make_event("always-on") for _ in range(size)]
        for feed, size in feed_sizes.items()
    }
    rows[SENDS] = [
        make_event(campaign) for campaign in campaign_weeks for _ in range(200)
    ]
    assert_same_rows(
        estimate_uplift(make_feeds(spark, rows)), compute_uplift_brute_force(rows)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", DATASET_NAMES)
def test_send_hours_beat_fixed_hour_and_per_user_mode_baselines(spark, sources, data):
    activity_filter = "feed IN ('card_impressions', 'card_clicks', 'custom_events')"
    sql = f"SELECT DISTINCT user_id, time // 3600, time >= {CUTOFF} FROM events WHERE {activity_filter}"
    counts = defaultdict(lambda: np.zeros((2, 24), int))
    for user, hour, is_test in query_events(sources[data], sql):
        counts[user][int(is_test), hour % 24] += 1
    hourly_hits = {
        user: test + np.roll(test, 1) + np.roll(test, -1)
        for user, (train, test) in counts.items()
        if train.any()
    }
    predictions = to_sorted_rows(best_send_hour(spark, sources[data]))
    assert [row[0] for row in predictions] == sorted(hourly_hits)
    assert all(
        (test_count, hits) == (counts[user][1].sum(), hourly_hits[user][hour])
        for user, hour, test_count, hits in predictions
    )
    if data == "large":
        mode_baseline_hits = sum(
            hits[counts[user][0].argmax()] for user, hits in hourly_hits.items()
        )
        assert sum(row[-1] for row in predictions) > 1.05 * max(
            mode_baseline_hits, sum(hourly_hits.values()).max()
        )


def test_held_out_activity_does_not_leak_into_send_hours(
    spark, awkward_source, tmp_path
):
    train_source = write_feed_files(
        tmp_path,
        {
            feed: list(filter(is_early, rows))
            for feed, rows in make_edge_case_rows(seed=1).items()
        },
    )
    send_hour_dfs = (
        best_send_hour(spark, source).select("user_id", "send_hour")
        for source in (train_source, awkward_source)
    )
    assert_same_rows(*send_hour_dfs)


@pytest.mark.parametrize(
    "job", [click_prediction, campaign_recommendations, campaign_uplift]
)
def test_splitting_hot_keys_preserves_results(spark, awkward_source, setting, job):
    expected = to_sorted_rows(job(spark, awkward_source))
    setting(HOT_KEY_SETTING, "3")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(job(spark, awkward_source), expected)
