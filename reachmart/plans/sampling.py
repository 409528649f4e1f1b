"""Deterministic user sampling for a small development dataset that keeps each sampled user's full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null
from reachmart.plans.landing import land_feeds
from reachmart.sources.feeds import (
    Feeds,
    Source,
    read_feeds,
    feed_count_aggregates,
    union_feeds,
)
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment

DEV_SAMPLE_FRACTION = 0.1


def is_sampled(share: float) -> Column:
    """Sample by a hash of ``user_id``, so the sample is consistent across feeds and runs without a join."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("development sample"), "user_id"), 11)
        / 2**53
    )
    return all_not_null("user_id") & (normalized_hash < share)


def sample_users(feeds: Feeds, share: float = DEV_SAMPLE_FRACTION) -> Feeds:
    """Return all rows for approximately ``share`` of the users. A larger sample is a superset of a smaller one."""
    return {feed: df.filter(is_sampled(share)) for feed, df in feeds.items()}


def dev_user_sample(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    share: float = DEV_SAMPLE_FRACTION,
) -> DataFrame:
    """Load a user sample (10% by default) into the local raw layer and return each user's row count per feed."""
    raw_feeds = land_feeds(
        sample_users(read_feeds(spark, source), share),
        open_environment(spark, LOCAL, warehouse).raw,
    )
    return (
        union_feeds(raw_feeds, "user_id")
        .groupBy("user_id")
        .agg(*feed_count_aggregates(raw_feeds))
    )
