"""Detect card tracking anomalies: orphan events with no parent event, and click bursts too fast to be human."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import MINUTE, min_time_where
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.operators.scans import with_sliding_total
from reachmart.operators.skew import splittable_join
from reachmart.sources.feeds import (
    CARD_FEEDS,
    CLICKS,
    IMPRESSIONS,
    SENDS,
    Feeds,
    Source,
    is_from_feed,
    read_feed,
    read_feeds,
    union_feeds,
)

MIN_BURST_CLICKS = 10


def count_orphans(feeds: Feeds) -> DataFrame:
    """Count, per campaign, the impressions with no send and the clicks with no impression at or before their time.

    An event is an orphan if and only if the earliest parent event for its user and card is missing or later.
    One lookup row holds both the first send and first impression times. User-card pairs with no impression
    need no lookup row, since all of their clicks are orphans.
    """
    # Listing the card first puts it next to its campaign in the shuffled row, so the two compress together.
    join_keys = ["content_card_id", "user_id"]
    parent_events_df = union_feeds(
        {SENDS: feeds[SENDS], IMPRESSIONS: feeds[IMPRESSIONS]}, *join_keys, "time"
    )
    first_times_df = (
        parent_events_df.filter(all_not_null_with_valid_time(*join_keys))
        .groupBy(*join_keys)
        .agg(
            min_time_where(is_from_feed(SENDS)).alias("sent"),
            min_time_where(is_from_feed(IMPRESSIONS)).alias("shown"),
        )
        .filter(all_not_null("shown"))
    )
    child_events_df = (
        union_feeds(
            {IMPRESSIONS: feeds[IMPRESSIONS], CLICKS: feeds[CLICKS]},
            *join_keys,
            "time",
            "campaign_id"
        )
        .filter(all_not_null_with_valid_time(*join_keys))
        .select(
            *join_keys, "time", is_from_feed(CLICKS).alias("clicked"), "campaign_id"
        )
    )
    feed_name = F.when(F.col("clicked"), CLICKS.name).otherwise(IMPRESSIONS.name)
    parent_time = F.when(F.col("clicked"), F.col("shown")).otherwise(F.col("sent"))
    is_orphan = parent_time.isNull() | (parent_time > F.col("time"))
    return (
        splittable_join(child_events_df, first_times_df, join_keys, "left")
        .groupBy(feed_name.alias("feed"), "campaign_id")
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_orphan).alias("orphan_rows")
        )
    )


def find_bursts(
    clicks_df: DataFrame,
    min_clicks: int = MIN_BURST_CLICKS,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Return users with at least ``min_clicks`` clicks in a sliding window of ``window_seconds``, with their peak window."""
    distinct_clicks_df = (
        clicks_df.filter(all_not_null_with_valid_time("user_id"))
        .select("user_id", "time", "event_id")
        .distinct()
    )
    window_totals_df = with_sliding_total(
        distinct_clicks_df.groupBy("user_id", "time").count(),
        ["user_id"],
        "count",
        0,
        window_seconds - 1,
    )
    peak_sort_key = F.struct(
        "sliding_total", (-F.col("time")).alias("earliness"), "time"
    )
    return (
        window_totals_df.groupBy("user_id")
        .agg(F.max(peak_sort_key).alias("peak"), F.sum("count").alias("total_clicks"))
        .select("user_id", "peak.sliding_total", "peak.time", "total_clicks")
        .withColumnsRenamed({"sliding_total": "peak_clicks", "time": "peak_start"})
        .filter(F.col("peak_clicks") >= min_clicks)
    )


def orphan_card_events(spark: SparkSession, source: Source) -> DataFrame:
    """Report tracking errors per campaign: impressions without a prior send, and clicks without a prior impression."""
    return count_orphans(read_feeds(spark, source, CARD_FEEDS))


def click_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the users with ten or more clicks in a minute, who distort the user mart's click counts."""
    return find_bursts(read_feed(spark, source, CLICKS))
