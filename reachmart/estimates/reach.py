"""Approximate campaign reach. Only bounded-size HyperLogLog sketches are shuffled, never user ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import epoch_to_date, week_start
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.functions.sketches import (
    build_hll_sketch,
    hash_id,
    merge_salt,
    estimate_hll_union,
)
from reachmart.marts.campaigns import get_campaign_interactions, score
from reachmart.session import materialize
from reachmart.sources.feeds import (
    IMPRESSIONS,
    REACH_FEEDS,
    Feeds,
    Source,
    read_feed,
    read_feeds,
)
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment

DAILY_REACH_TABLE = "campaign_daily_reach"


def estimate_reach(feeds: Feeds) -> DataFrame:
    """Estimate ``num_clicks`` and ``num_impressions`` per campaign, with the exact mart's null and zero semantics."""
    salted_groups = get_campaign_interactions(feeds).groupBy(
        "campaign_id", "clicked", merge_salt()
    )
    user_counts = (
        salted_groups.agg(build_hll_sketch(hash_id("user_id")).alias("users"))
        .groupBy("campaign_id", "clicked")
        .agg(estimate_hll_union("users").alias("users"))
    )

    def user_count_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("users")))

    return user_counts.groupBy("campaign_id").agg(
        user_count_where(F.col("clicked")).alias("num_clicks"),
        user_count_where(~F.col("clicked")).alias("num_impressions"),
    )


def build_daily_sketches(impressions: DataFrame) -> DataFrame:
    """Aggregate the impression count and an HLL sketch of viewers per campaign and day."""
    return (
        impressions.filter(all_not_null_with_valid_time("user_id", "campaign_id"))
        .groupBy("campaign_id", epoch_to_date(F.col("time")).alias("event_date"))
        .agg(
            F.count("*").alias("impressions"),
            build_hll_sketch(hash_id("user_id")).alias("viewers"),
        )
    )


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly, monthly and all-time impressions and estimated viewers."""
    day = F.col("event_date")
    period_starts = {
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("campaign_id", "grain", "period_start")
        .agg(
            F.sum("impressions").alias("impressions"),
            estimate_hll_union("viewers").alias("viewers"),
        )
    )


def approx_campaign_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the campaign mart from estimated reach when exact distinct counts are too expensive."""
    # Estimates can vary with merge order, so materialize them to keep the scores and their bounds consistent.
    return score(materialize(estimate_reach(read_feeds(spark, source, REACH_FEEDS))))


def approx_reach_rollup(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write daily reach sketches per campaign and roll them up into weekly, monthly and all-time reach."""
    daily_table = open_environment(spark, environment, warehouse).processed.table(
        DAILY_REACH_TABLE
    )
    return roll_up_reach(
        daily_table.replace(
            build_daily_sketches(read_feed(spark, source, IMPRESSIONS))
        ).read()
    )
