"""Tests that the development sample selects users by ID alone and retains all of their rows."""

import math

from reachmart.plans.sampling import dev_user_sample, sample_users
from reachmart.sources.feeds import ALL_FEEDS, CLICKS, read_feeds
from reachmart.specs import load_sql_definition
from tests.support import to_sorted_rows, run_sql


def get_counts_per_user(source: str) -> list[tuple]:
    count_exprs = ", ".join(
        f"count(*) FILTER (feed = '{feed.name}')" for feed in ALL_FEEDS
    )
    sql = f"SELECT user_id, {count_exprs} FROM ({load_sql_definition('feed_rows')}) WHERE user_id IS NOT NULL GROUP BY user_id"
    return to_sorted_rows(run_sql(source, sql))


def test_samples_ten_percent_of_users_with_all_their_rows(spark, sample_source):
    all_users = get_counts_per_user(sample_source)
    sampled_users = to_sorted_rows(dev_user_sample(spark, sample_source))
    assert set(sampled_users) <= set(all_users)
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )

    click_users_df = (
        sample_users(read_feeds(spark, sample_source, [CLICKS]))[CLICKS]
        .select("user_id")
        .distinct()
    )
    assert to_sorted_rows(click_users_df) == [
        (user_id,) for user_id, _, _, click_count, _, _ in sampled_users if click_count
    ]


def test_full_sample_excludes_anonymous_rows(spark, awkward_source):
    assert to_sorted_rows(
        dev_user_sample(spark, awkward_source, share=1.0)
    ) == get_counts_per_user(awkward_source)
