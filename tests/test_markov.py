"""Tests removal effects against a brute-force reference that re-solves the Markov chain per removed campaign."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from reachmart.analytics.markov import markov_attribution, compute_removal_effects
from reachmart.operators.skew import HOT_KEY_SETTING
from reachmart.sources.feeds import CLICKS, PURCHASES
from reachmart.specs import load_sql_definition
from tests.support import (
    START_TIME,
    assert_same_rows,
    write_feed_files,
    get_final_plan,
    make_df,
    to_sorted_rows,
    run_sql,
)

BEGIN, CONVERSION, LOSS = range(3)


def build_user_journeys(source: str) -> list[list]:
    timelines = defaultdict(list)
    sql = f"SELECT user_id, time, feed, campaign_id FROM ({load_sql_definition('timed_user_rows')})"
    for user, _, feed, campaign in to_sorted_rows(run_sql(source, sql)):
        if feed == PURCHASES.name or (feed == CLICKS.name and campaign is not None):
            timelines[user].append(campaign if feed == CLICKS.name else CONVERSION)
    journeys = []
    for timeline in timelines.values():
        path = [BEGIN]
        for state in [*timeline, LOSS]:
            if state in (CONVERSION, LOSS):
                journeys += [[*path, state]] if len(path) > 1 else []
                path = [BEGIN]
            elif state != path[-1]:
                path.append(state)
    return journeys


def compute_removal_effects_brute_force(source: str) -> list[tuple]:
    transitions = Counter(
        transition
        for journey in build_user_journeys(source)
        for transition in pairwise(journey)
    )
    campaigns = sorted({origin for origin, _ in transitions} - {BEGIN})
    state_index = {
        state: i for i, state in enumerate([BEGIN, CONVERSION, LOSS, *campaigns])
    }
    counts = np.zeros((len(state_index), len(state_index)))
    for (origin, target), count in transitions.items():
        counts[state_index[origin], state_index[target]] = count

    def solve_conversion_probs(removed_state: object) -> np.ndarray:
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[state_index[removed_state]] = 0
        return np.linalg.solve(
            np.eye(len(state_index)) - transition_matrix,
            np.eye(len(state_index))[CONVERSION],
        )

    baseline = solve_conversion_probs(removed_state=LOSS)
    return [
        (
            name,
            baseline[state_index[name]],
            1 - solve_conversion_probs(name)[BEGIN] / baseline[BEGIN],
        )
        for name in campaigns
    ]


def test_matches_brute_force_on_sample_feeds(spark, sample_source):
    assert_same_rows(
        markov_attribution(spark, sample_source),
        compute_removal_effects_brute_force(sample_source),
    )


@pytest.mark.parametrize("hot_key_rows", ["1000", "3"])
def test_matches_brute_force_on_edge_case_feeds(
    spark, awkward_source, setting, hot_key_rows
):
    setting(HOT_KEY_SETTING, hot_key_rows)
    assert_same_rows(
        markov_attribution(spark, awkward_source),
        compute_removal_effects_brute_force(awkward_source),
    )


def test_twenty_thousand_campaigns_are_solved_in_parallel(spark):
    # 200 journeys each pass through 100 campaigns unique to that journey; half of the journeys convert.
    paths = [
        [
            None,
            *(f"{journey_id}-{step}" for step in range(100)),
            *[None] * (journey_id % 2),
        ]
        for journey_id in range(200)
    ]
    transitions = [(*transition, 1) for path in paths for transition in pairwise(path)]
    effects = compute_removal_effects(
        make_df(spark, transitions, "origin string, target string, steps long")
    )
    assert_same_rows(
        effects.groupBy(*effects.columns[1:]).count(),
        [(0.0, 0.0, 10_000), (1.0, 0.01, 10_000)],
    )
    assert f"splits={spark.sparkContext.defaultParallelism}" in get_final_plan(effects)


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    source = write_feed_files(
        tmp_path,
        {CLICKS: [{"user_id": "ann", "time": START_TIME, "campaign_id": "spring"}]},
    )
    assert to_sorted_rows(markov_attribution(spark, source)) == [("spring", 0.0, None)]


def test_empty_feeds_return_no_rows(spark, empty_source):
    assert markov_attribution(spark, empty_source).isEmpty()
