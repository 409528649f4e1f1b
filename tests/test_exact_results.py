"""Tests that every job with an exact result matches its SQL definition."""

from itertools import product

import pytest

from reachmart.jobs import JOBS
from reachmart.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from reachmart.plans.refresh import UnscalableScoresError
from tests.exact_results import DEFINITIONS
from tests.support import assert_matches_definition

REQUIRES_SCALABLE_SCORES = {
    "weekly_refresh",
    "campaign_mart_publish",
    "refresh_two_environments",
}
CASES = [
    *product(["sample", "awkward"], DEFINITIONS),
    *product(["empty"], sorted(DEFINITIONS.keys() - REQUIRES_SCALABLE_SCORES)),
]
SKEW_HANDLING_CASES = [
    "campaign_click_latency",
    "campaign_funnel",
    "campaign_mart_upsert",
    "campaign_popularity_by_identity",
    "campaign_revenue",
    "card_click_test",
    "checkout_abandonment",
    "custom_event_transitions",
    "identity_clusters",
    "last_click_attribution",
    "orphan_card_events",
    "send_cap_breaches",
    "stream_impression_outcomes",
    "user_erasure",
]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("data", "job"), CASES)
def test_job_matches_definition(spark, sources, data, job):
    assert_matches_definition(
        JOBS[job](spark, sources[data]), sources[data], DEFINITIONS[job]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", SKEW_HANDLING_CASES)
def test_job_matches_definition_with_hot_keys_split_and_broadcast_disabled(
    spark, awkward_source, many_partitions, setting, job
):
    setting(HOT_KEY_SETTING, "3")
    setting(BROADCAST_SETTING, "0")
    assert_matches_definition(
        JOBS[job](spark, awkward_source), awkward_source, DEFINITIONS[job]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", sorted(REQUIRES_SCALABLE_SCORES))
def test_publishing_campaign_mart_raises_on_empty_feeds(spark, empty_source, job):
    with pytest.raises(UnscalableScoresError):
        JOBS[job](spark, empty_source)
