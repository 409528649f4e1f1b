"""Campaign response analytics: conversion funnel, click latency, frequency response and card A/B tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import WEEK
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.marts.campaigns import get_campaign_interactions
from reachmart.operators.as_of import as_of_join
from reachmart.operators.quantiles import cumulative_histogram, nearest_rank
from reachmart.operators.skew import splittable_join, with_group_aggregates
from reachmart.session import materialize
from reachmart.sources.feeds import (
    CLICKS,
    IMPRESSIONS,
    PURCHASES,
    REACH_FEEDS,
    SENDS,
    USER_MART_FEEDS,
    Feeds,
    Source,
    read_feeds,
    union_all,
)

_USER_CAMPAIGN_KEYS = ["user_id", "campaign_id"]


def funnel(feeds: Feeds, purchase_within: int = WEEK) -> DataFrame:
    """Count each campaign's users at each ordered funnel stage: send, impression, click and purchase."""
    stage_dfs = {}
    for stage, feed in (
        ("sent_users", SENDS),
        ("viewed_users", IMPRESSIONS),
        ("clicked_users", CLICKS),
    ):
        events = (
            feeds[feed]
            .filter(all_not_null_with_valid_time(*_USER_CAMPAIGN_KEYS))
            .select(*_USER_CAMPAIGN_KEYS, "time")
        )
        if stage_dfs:
            previous_stage = list(stage_dfs.values())[-1].withColumnRenamed(
                "time", "since"
            )
            events = splittable_join(
                events, previous_stage, _USER_CAMPAIGN_KEYS
            ).filter(F.col("time") >= F.col("since"))
        stage_dfs[stage] = materialize(
            events.groupBy(*_USER_CAMPAIGN_KEYS).agg(F.min("time").alias("time"))
        )

    purchases = (
        feeds[PURCHASES]
        .filter(all_not_null_with_valid_time("user_id"))
        .select("user_id", "time")
    )
    clickers = as_of_join(
        stage_dfs["clicked_users"],
        purchases,
        ["user_id"],
        purchase_within,
        forward=True,
    )
    stage_dfs["purchased_users"] = clickers.filter(all_not_null("match"))
    user_stages = union_all(
        df.select("campaign_id", F.lit(stage).alias("stage"))
        for stage, df in stage_dfs.items()
    )
    return user_stages.groupBy("campaign_id").agg(
        *(F.count_if(F.col("stage") == stage).alias(stage) for stage in stage_dfs)
    )


def click_latency(sends: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and mean seconds from the latest prior send to a click, per campaign."""
    sends, clicks = (
        events.filter(all_not_null_with_valid_time(*_USER_CAMPAIGN_KEYS)).select(
            *_USER_CAMPAIGN_KEYS, "time"
        )
        for events in (sends, clicks)
    )
    matched_clicks = as_of_join(clicks, sends, _USER_CAMPAIGN_KEYS).filter(
        all_not_null("match")
    )
    delays = matched_clicks.select(
        "campaign_id", (F.col("time") - F.col("match.time")).alias("delay")
    )
    return (
        cumulative_histogram(delays, ["campaign_id"], "delay")
        .groupBy("campaign_id")
        .agg(
            F.sum("frequency").alias("matched_clicks"),
            nearest_rank("delay", 50).alias("median_seconds"),
            nearest_rank("delay", 90).alias("p90_seconds"),
            (
                F.sum(F.col("delay").cast("double") * F.col("frequency"))
                / F.sum("frequency")
            ).alias("mean_seconds"),
        )
    )


def _compute_click_share(viewers: DataFrame, *keys: str) -> DataFrame:
    counts = viewers.groupBy(*keys).agg(
        F.count("*").alias("viewers"), F.count_if("clicked").alias("clickers")
    )
    return counts.withColumn("click_share", F.col("clickers") / F.col("viewers"))


def response_by_frequency(feeds: Feeds) -> DataFrame:
    """Compute the share of viewers who clicked, by campaign and distinct impression count."""
    interactions = get_campaign_interactions(feeds, "event_id").filter(
        all_not_null("user_id")
    )
    users = interactions.groupBy(*_USER_CAMPAIGN_KEYS).agg(
        F.count_distinct(F.when(~F.col("clicked"), F.col("event_id"))).alias(
            "frequency"
        ),
        F.bool_or("clicked").alias("clicked"),
    )
    return _compute_click_share(
        users.filter(F.col("frequency") > 0), "campaign_id", "frequency"
    )


def compare_cards(feeds: Feeds) -> DataFrame:
    """Run a two-proportion z-test of each card's click share against the rest of its campaign.

    Users who viewed multiple cards in a campaign are excluded because they belong to no single test arm.
    """
    interactions = get_campaign_interactions(feeds, "content_card_id").filter(
        all_not_null("user_id", "content_card_id")
    )
    viewed_cards = (
        interactions.groupBy(*_USER_CAMPAIGN_KEYS, "content_card_id")
        .agg(
            F.bool_or(~F.col("clicked")).alias("viewed"),
            F.bool_or("clicked").alias("clicked"),
        )
        .filter("viewed")
    )
    users = viewed_cards.groupBy(*_USER_CAMPAIGN_KEYS).agg(
        F.count("*").alias("cards"),
        F.min("content_card_id").alias("content_card_id"),
        F.bool_or("clicked").alias("clicked"),
    )
    card_stats = materialize(
        _compute_click_share(
            users.filter(F.col("cards") == 1), "campaign_id", "content_card_id"
        )
    )
    campaign_totals = {
        "all_viewers": F.sum("viewers"),
        "all_clickers": F.sum("clickers"),
    }

    other_viewers = F.nullifzero(F.col("all_viewers") - F.col("viewers"))
    other_share = (F.col("all_clickers") - F.col("clickers")) / other_viewers
    pooled_share = F.col("all_clickers") / F.col("all_viewers")
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / F.col("viewers") + 1 / other_viewers)
    )
    z_score = F.try_divide(F.col("click_share") - other_share, standard_error)
    return with_group_aggregates(card_stats, ["campaign_id"], campaign_totals).select(
        *card_stats.columns, z_score.alias("z_score")
    )


def campaign_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Build each campaign's conversion funnel from send to impression, click and purchase."""
    return funnel(read_feeds(spark, source, USER_MART_FEEDS))


def campaign_click_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Measure send-to-click latency per campaign."""
    feeds = read_feeds(spark, source, (SENDS, CLICKS))
    return click_latency(feeds[SENDS], feeds[CLICKS])


def frequency_response(spark: SparkSession, source: Source) -> DataFrame:
    """Report the share of viewers who click, by campaign and impression frequency."""
    return response_by_frequency(read_feeds(spark, source, REACH_FEEDS))


def card_click_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether each card's click share differs from that of the other cards in its campaign."""
    return compare_cards(read_feeds(spark, source, REACH_FEEDS))
