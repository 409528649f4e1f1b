"""Popularity scores at finer grains: per content card and per week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.clock import epoch_to_week_start
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.marts.campaigns import (
    get_campaign_interactions,
    compute_exact_reach,
    score,
    with_popularity,
)
from reachmart.session import materialize
from reachmart.sources.feeds import REACH_FEEDS, Feeds, Source, read_feeds

TOP_N_CAMPAIGNS = 10


def score_cards(feeds: Feeds) -> DataFrame:
    """Score each card with the campaign popularity formula, normalized within its campaign."""
    touches = get_campaign_interactions(feeds, "content_card_id").filter(
        all_not_null("content_card_id")
    )
    return score(
        compute_exact_reach(touches, ["campaign_id", "content_card_id"]),
        within=["campaign_id"],
    )


def weekly_chart(feeds: Feeds, top_n: int = TOP_N_CAMPAIGNS) -> DataFrame:
    """Return each week's ``top_n`` campaigns by popularity, with their overall rank in the previous week.

    Avoids ranking any week in full. The top-k limit is applied in each task before the shuffle, and a top
    campaign's previous rank is the number of campaigns that sorted at or ahead of it that week.
    """
    touches = get_campaign_interactions(feeds, "time").filter(
        all_not_null_with_valid_time("campaign_id")
    )
    weekly_reach = compute_exact_reach(
        touches.withColumn("week_start", epoch_to_week_start(F.col("time"))),
        ["week_start", "campaign_id"],
    )
    sort_key = F.struct((-F.col("popularity")).alias("deficit"), "campaign_id")
    scored = materialize(
        with_popularity(weekly_reach)
        .filter(all_not_null("popularity"))
        .withColumn("standing", sort_key)
    )

    rank = F.row_number().over(Window.partitionBy("week_start").orderBy("standing"))
    top_campaigns = scored.withColumn("place", rank).filter(F.col("place") <= top_n)
    previous_week = scored.select(
        F.date_add("week_start", 7).alias("week_start"), "campaign_id", "standing"
    )
    join_keys = ["week_start", "campaign_id"]
    returning_campaigns = previous_week.join(top_campaigns, join_keys, "left_semi")
    previous_ranks = (
        previous_week.select("week_start", F.col("standing").alias("rival"))
        .join(returning_campaigns, "week_start")
        .groupBy(*join_keys)
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_place")
        )
    )
    return top_campaigns.join(previous_ranks, join_keys, "left").select(
        *join_keys, "popularity", "place", "previous_place"
    )


def card_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Report the popularity of each content card within its campaign."""
    return score_cards(read_feeds(spark, source, REACH_FEEDS))


def weekly_top_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """List each week's ten most popular campaigns with their rank in the previous week."""
    return weekly_chart(read_feeds(spark, source, REACH_FEEDS))
