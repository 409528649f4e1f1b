"""Dashboard reports on campaign volume and reach."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.clock import epoch_to_date
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.marts.campaigns import get_campaign_interactions
from reachmart.sources.feeds import (
    CARD_FEEDS,
    IMPRESSIONS,
    REACH_FEEDS,
    Feeds,
    Source,
    is_from_feed,
    read_feeds,
    feed_count_aggregates,
    union_feeds,
)

CUBE_DIMENSIONS = ("campaign_id", "platform", "country")


def daily_performance(feeds: Feeds) -> DataFrame:
    """Compute volumes and click rate per campaign and day. Cumulative reach counts each viewer from their first day."""
    keys = ["campaign_id", "event_date"]
    events = (
        union_feeds(feeds, "campaign_id", "user_id", "time")
        .filter(all_not_null_with_valid_time("campaign_id"))
        .withColumn("event_date", epoch_to_date(F.col("time")))
    )
    new_viewers = (
        events.filter(is_from_feed(IMPRESSIONS) & all_not_null("user_id"))
        .groupBy("campaign_id", "user_id")
        .agg(F.min("event_date").alias("event_date"))
        .groupBy(*keys)
        .count()
    )
    return (
        events.groupBy(*keys)
        .agg(*feed_count_aggregates(CARD_FEEDS))
        .join(new_viewers, keys, "left")
        .withColumn("click_rate", F.try_divide("clicks", "impressions"))
        .withColumn("new_viewers", F.coalesce("count", F.lit(0)))
        .withColumn(
            "total_viewers",
            F.sum("new_viewers").over(
                Window.partitionBy("campaign_id").orderBy("event_date")
            ),
        )
        .drop("count")
    )


def reach_cube(feeds: Feeds) -> DataFrame:
    """Count exact distinct viewers and clickers for every grouping set of campaign, platform and country.

    Events are pre-aggregated to one row per user at the finest grain, so even the most active user has fewer
    rows than the result. Those rows are repartitioned by user before being exploded into the eight grouping
    sets. The exploded rows are deduplicated and counted within each partition, so they are never shuffled.
    """
    touches = get_campaign_interactions(
        feeds, _normalize_dimension("platform"), _normalize_dimension("country")
    ).withColumn("viewed", ~F.col("clicked"))
    flags = [F.bool_or(flag).alias(flag) for flag in ("viewed", "clicked")]
    user_cell_keys = (*CUBE_DIMENSIONS, "user_id")
    base_cells = touches.groupBy(*user_cell_keys).agg(*flags).repartition("user_id")
    grouping_sets = (
        F.struct(
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in CUBE_DIMENSIONS
            )
        )
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    )
    # Unlike Spark's built-in grouping sets, the inline generator preserves the partitioning by user.
    user_cells = (
        base_cells.select(
            "user_id", "viewed", "clicked", F.inline(F.array(*grouping_sets))
        )
        .groupBy(*user_cell_keys)
        .agg(*flags)
    )
    return user_cells.groupBy(*CUBE_DIMENSIONS).agg(
        F.count_if(all_not_null("user_id") & F.col("viewed")).alias("viewers"),
        F.count_if(all_not_null("user_id") & F.col("clicked")).alias("clickers"),
    )


def _normalize_dimension(column: str) -> Column:
    return F.coalesce(
        F.nullif(F.lower(F.trim(column)), F.lit("")), F.lit("unknown")
    ).alias(column)


def campaign_daily_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report each campaign's daily sends, impressions, clicks, click rate and cumulative reach."""
    return daily_performance(read_feeds(spark, source, CARD_FEEDS))


def engagement_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Report exact reach by campaign, platform and country, with all subtotals. A null dimension marks a subtotal."""
    return reach_cube(read_feeds(spark, source, REACH_FEEDS))
