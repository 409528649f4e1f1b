"""Campaign audience reports: overlap, retargeting and frequency cap violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import WEEK, has_valid_time
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.marts.campaigns import get_campaign_interactions
from reachmart.operators.overlap import find_overlapping_sets, with_pair_attributes
from reachmart.operators.scans import with_sliding_total
from reachmart.operators.skew import find_hot_keys, salted_join
from reachmart.sources.feeds import (
    CLICKS,
    PURCHASES,
    REACH_FEEDS,
    SENDS,
    Feeds,
    Source,
    read_feed,
    read_feeds,
)
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment

RETARGETING_EXPORT = "retargeting_export"
MIN_RETARGETING_IMPRESSIONS = 3
WEEKLY_SEND_CAP = 5


def get_audience_members(card_events: DataFrame) -> DataFrame:
    """Map card events with a non-null campaign and user to ``set_id`` (campaign) and ``member`` (user) rows."""
    return (
        card_events.filter(all_not_null("campaign_id", "user_id"))
        .select("campaign_id", "user_id")
        .toDF("set_id", "member")
    )


def audience_overlap(clicks: DataFrame) -> DataFrame:
    """Return the campaign pairs that share at least two clickers, with their Jaccard similarity."""
    members = get_audience_members(clicks).distinct()
    pairs = with_pair_attributes(
        find_overlapping_sets(members),
        members.groupBy("set_id").agg(F.count("*").alias("users")),
    )
    shared_users = F.col("shared")
    return pairs.select(
        F.col("set_a").alias("campaign_a"),
        F.col("set_b").alias("campaign_b"),
        "users_a",
        "users_b",
        shared_users.alias("shared_users"),
        (shared_users / (F.col("users_a") + F.col("users_b") - shared_users)).alias(
            "jaccard"
        ),
    )


def unmoved_viewers(
    feeds: Feeds, min_impressions: int = MIN_RETARGETING_IMPRESSIONS
) -> DataFrame:
    """Find each campaign's users with at least ``min_impressions``, no click, and no purchase since the first view."""
    is_valid = all_not_null("user_id") & (F.col("clicked") | has_valid_time())
    touches = get_campaign_interactions(feeds, "event_id", "time").filter(is_valid)
    viewers = touches.groupBy("campaign_id", "user_id").agg(
        F.count_distinct("event_id").alias("impressions"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.bool_or("clicked").alias("clicked"),
    )
    purchases = feeds[PURCHASES].filter(all_not_null_with_valid_time("user_id"))
    buyers = purchases.groupBy("user_id").agg(F.max("time").alias("last_purchase"))
    return (
        viewers.filter(~F.col("clicked") & (F.col("impressions") >= min_impressions))
        .join(buyers, "user_id", "left")
        .filter(
            F.isnull("last_purchase") | (F.col("last_purchase") < F.col("first_seen"))
        )
        .select("campaign_id", "user_id", "impressions", "last_seen")
    )


def cap_breaches(
    sends: DataFrame, cap: int = WEEKLY_SEND_CAP, period: int = WEEK
) -> DataFrame:
    """Count each campaign's sends to users who already had at least ``cap`` sends in the preceding ``period``."""
    join_keys = ["user_id", "time"]
    valid_sends = sends.filter(all_not_null_with_valid_time("user_id")).select(
        "event_id", *join_keys, "campaign_id"
    )
    deduplicated_sends = valid_sends.distinct()
    prior_send_counts = with_sliding_total(
        deduplicated_sends.groupBy(*join_keys).count(),
        ["user_id"],
        "count",
        -period,
        -1,
    )
    violations = prior_send_counts.filter(F.col("sliding_total") >= cap).select(
        *join_keys, F.col("user_id").alias("affected_user")
    )
    return (
        salted_join(
            deduplicated_sends,
            violations,
            join_keys,
            "left",
            find_hot_keys(valid_sends, join_keys),
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("sends"),
            F.count("affected_user").alias("breaching_sends"),
            F.count_distinct("affected_user").alias("affected_users"),
        )
    )


def campaign_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of campaigns that were clicked by the same users."""
    return audience_overlap(read_feed(spark, source, CLICKS))


def retargeting_audience(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite and return the export of users who viewed a campaign repeatedly without clicking or purchasing."""
    exports = open_environment(spark, environment, warehouse).exports
    exports.replace(
        {
            RETARGETING_EXPORT: unmoved_viewers(
                read_feeds(spark, source, (*REACH_FEEDS, PURCHASES))
            )
        }
    )
    return exports.read(RETARGETING_EXPORT)


def send_cap_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Report each campaign's sends to users who had already been sent five cards in the preceding week."""
    return cap_breaches(read_feed(spark, source, SENDS))
