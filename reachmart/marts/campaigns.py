"""The campaign mart: each campaign's reach by clicks and by impressions, scored from 1 to 100.

``num_clicks`` and ``num_impressions`` count distinct users, not events. They are 0 if a campaign has only
anonymous rows in a feed and null if it has no rows there. A campaign with a null count is not scored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null
from reachmart.operators.scaling import min_max_scale
from reachmart.sources.feeds import (
    CLICKS,
    REACH_FEEDS,
    Feeds,
    Source,
    is_from_feed,
    pick,
    read_feeds,
    union_feeds,
)

CAMPAIGN_MART = "campaign_popularity"
CAMPAIGN_AUDIENCE = "campaign_audience"
REACH_COLUMNS = ["num_clicks", "num_impressions"]

# Score weights per clicking and per viewing user, and the range of the published score.
CLICK_WEIGHT = 2
IMPRESSION_WEIGHT = 1
MIN_SCALED_SCORE = 1
MAX_SCALED_SCORE = 100


def get_campaign_interactions(feeds: Feeds, *columns: str | Column) -> DataFrame:
    """Return the impressions and clicks that belong to a campaign as ``campaign_id, user_id, *columns, clicked``."""
    interactions = union_feeds(
        pick(feeds, REACH_FEEDS), "campaign_id", "user_id", *columns
    ).filter(all_not_null("campaign_id"))
    return interactions.withColumn("clicked", is_from_feed(CLICKS)).drop("feed")


def count_reach(
    audience: DataFrame, keys: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Count clicking and viewing users per key. ``audience`` must already be deduplicated."""
    has_user_id = all_not_null("user_id").cast("long")
    return audience.groupBy(*keys).agg(
        F.sum(F.when(F.col("clicked"), has_user_id)).alias("num_clicks"),
        F.sum(F.when(~F.col("clicked"), has_user_id)).alias("num_impressions"),
    )


def compute_exact_reach(
    interactions: DataFrame, keys: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Compute exact reach per key. The first shuffle key includes ``user_id`` to avoid skew from hot campaigns."""
    return count_reach(
        interactions.select(*keys, "user_id", "clicked").distinct(), keys
    )


def sum_reach_counts(counts: DataFrame) -> DataFrame:
    """Sum each campaign's partial reach counts, which must cover disjoint sets of users."""
    return counts.groupBy("campaign_id").agg(
        *(F.sum(column).alias(column) for column in REACH_COLUMNS)
    )


def with_popularity(
    counts: DataFrame,
    click_weight: int = CLICK_WEIGHT,
    impression_weight: int = IMPRESSION_WEIGHT,
) -> DataFrame:
    """Add the weighted score ``popularity`` to reach counts."""
    weighted_score = (
        F.col("num_clicks") * click_weight
        + F.col("num_impressions") * impression_weight
    )
    return counts.withColumn("popularity", weighted_score)


def score(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``popularity`` and ``scaled_popularity``, which is null unless there are at least two distinct scores."""
    scored = with_popularity(counts)
    return min_max_scale(
        scored,
        "popularity",
        "scaled_popularity",
        MIN_SCALED_SCORE,
        MAX_SCALED_SCORE,
        within,
    )


def build_campaign_mart(feeds: Feeds) -> DataFrame:
    """Score every campaign that has impressions or clicks."""
    return score(compute_exact_reach(get_campaign_interactions(feeds)))


def compute_score_bounds(counts: DataFrame) -> DataFrame:
    """Return a one-row summary: scored and unscored campaign counts, min and max scores, and whether they differ."""
    min_popularity = F.min("popularity")
    max_popularity = F.max("popularity")
    return with_popularity(counts).agg(
        F.count("popularity").alias("scored_campaigns"),
        F.count_if(F.isnull("num_impressions")).alias("click_only"),
        F.count_if(F.isnull("num_clicks")).alias("impression_only"),
        min_popularity.alias("min_popularity"),
        max_popularity.alias("max_popularity"),
        F.coalesce(min_popularity < max_popularity, F.lit(False)).alias("scalable"),
    )


def campaign_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the campaign mart directly from the source feeds, without persisting anything."""
    return build_campaign_mart(read_feeds(spark, source, REACH_FEEDS))


def campaign_score_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Check, before publishing, whether the campaign scores can be scaled and how many are missing."""
    return compute_score_bounds(
        compute_exact_reach(
            get_campaign_interactions(read_feeds(spark, source, REACH_FEEDS))
        )
    )
