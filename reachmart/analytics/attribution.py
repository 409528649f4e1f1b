"""Rule-based attribution of purchases to the campaigns a buyer interacted with in a lookback window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.analytics.revenue import get_priced_events
from reachmart.functions.clock import WEEK
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.marts.campaigns import get_campaign_interactions
from reachmart.operators.as_of import as_of_join
from reachmart.session import materialize, materialize_as_table
from reachmart.sources.feeds import (
    CLICKS,
    PURCHASES,
    REACH_FEEDS,
    Feeds,
    Source,
    read_feeds,
    union_all,
)


def _split_matchable(
    purchases: DataFrame, *required_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split purchases into those with a valid time and non-null user and ``required_columns``, and the rest."""
    is_matchable = all_not_null_with_valid_time("user_id", *required_columns)
    return purchases.filter(is_matchable), purchases.filter(
        ~F.coalesce(is_matchable, F.lit(False))
    )


def attribute_last_click(
    purchases: DataFrame, clicks: DataFrame, lookback: int = WEEK
) -> DataFrame:
    """Add the ``campaign_id`` and ``click_time`` of the buyer's last click within ``lookback`` to each purchase."""
    matchable, unmatchable = _split_matchable(purchases)
    valid_clicks = clicks.filter(
        all_not_null_with_valid_time("user_id", "campaign_id")
    ).select("user_id", "time", "campaign_id")
    attributed = as_of_join(matchable, valid_clicks, ["user_id"], lookback).select(
        *matchable.columns, "match.campaign_id", F.col("match.time").alias("click_time")
    )
    return union_all([attributed, unmatchable])


def revenue_by_last_click(
    purchases: DataFrame, clicks: DataFrame, lookback: int = WEEK
) -> DataFrame:
    """Aggregate purchases, buyers and net revenue by last-clicked campaign. Redelivered events are deduplicated.

    Refunds don't count as purchases. Each is deducted from the campaign of the user's latest purchase of
    that product as of the refund, and is left unattributed if there is no such purchase.
    """
    events = materialize(get_priced_events(purchases))
    sales = events.filter(~F.col("is_refund"))
    join_keys = ["user_id", "product_id"]
    refunds, unmatchable_refunds = _split_matchable(
        events.filter("is_refund"), "product_id"
    )
    joined_refunds = as_of_join(
        refunds,
        sales.filter(all_not_null_with_valid_time(*join_keys)).select(
            *join_keys, "time"
        ),
        join_keys,
    )
    # Backdate each refund to its purchase time so that both match the same click.
    # Avoid a checkpoint: it would retain constraints on the columns of ``events``, which break a union with them.
    backdated_refunds = materialize_as_table(
        joined_refunds.withColumn("time", F.col("match.time")).drop("match")
    )
    return (
        attribute_last_click(
            union_all([sales, backdated_refunds, unmatchable_refunds.drop("time")]),
            clicks,
            lookback,
        )
        .groupBy("campaign_id")
        .agg(
            F.count_if(~F.col("is_refund")).alias("purchases"),
            F.count_distinct(F.when(~F.col("is_refund"), F.col("user_id"))).alias(
                "buyers"
            ),
            F.zeroifnull(F.sum("amount")).alias("net_revenue"),
        )
    )


def compute_linear_attribution(feeds: Feeds, lookback: int = WEEK) -> DataFrame:
    """Split each purchase equally among the campaigns its buyer viewed or clicked within ``lookback``.

    Avoids joining purchases to campaigns. A sweep line over each user's timeline counts the active
    campaigns at each second and keeps running totals of purchases and per-campaign credit. A campaign's
    credit for an active interval is the difference between the running totals at its end and its start.

    Time is bucketed into periods the length of the attribution window, and each is swept independently.
    This bounds skew from hot users: a window partition has at most one row per second and four per campaign.
    """
    matchable, unmatchable = _split_matchable(feeds[PURCHASES])
    period_length = lookback + 1
    period = F.floor(F.col("time") / period_length).alias("period")
    purchase_count = F.count("*").alias("bought")
    touches = get_campaign_interactions(feeds, "time").filter(
        all_not_null_with_valid_time("user_id")
    )
    timeline = (
        union_all(
            [
                _aggregate_touch_bounds(touches, period_length),
                matchable.groupBy("user_id", period, "time").agg(purchase_count),
            ]
        )
        .repartition("user_id", "period")
        .select(
            "user_id",
            "period",
            "campaign_id",
            "bought",
            F.inline(_build_sweep_events(period_length)),
        )
        .filter(F.isnotnull("time"))
    )

    period_window = Window.partitionBy("user_id", "period").orderBy("time")
    preceding_window = period_window.rangeBetween(Window.unboundedPreceding, -1)
    # Use decimals for exact subtraction; doubles would lose small differences between large running totals.
    credit_share = F.try_divide("bought", "in_play").cast("decimal(32, 18)")
    running_totals = timeline.withColumn(
        "in_play", F.sum("change").over(period_window)
    ).withColumns(
        {
            "purchases": F.sum("bought").over(preceding_window),
            "credit": F.sum(credit_share).over(preceding_window),
        }
    )

    def sum_attributed(total_col: str) -> Column:
        change = F.col("change")
        unattributed = F.when(F.col("in_play") == 0, F.col("bought"))
        return F.sum(
            F.when(change < 0, F.col(total_col))
            .when(change > 0, -F.col(total_col))
            .otherwise(unattributed)
        )

    return (
        union_all(
            [running_totals, unmatchable.agg(purchase_count, F.lit(0).alias("in_play"))]
        )
        .groupBy("campaign_id")
        .agg(
            sum_attributed("purchases").alias("purchases"),
            sum_attributed("credit").cast("double").alias("credit"),
        )
        .filter(F.col("purchases") > 0)
    )


def _aggregate_touch_bounds(touches: DataFrame, period_length: int) -> DataFrame:
    """Return ``first_touch`` and the ``expiry`` of the prior period's last touch, per user, campaign and period."""
    time = F.col("time")
    touch_period = F.floor(F.col("time") / period_length)
    exploded = touches.withColumn(
        "period", F.explode(F.array(touch_period, touch_period + 1))
    )
    return exploded.groupBy("user_id", "campaign_id", "period").agg(
        F.min(F.when(F.col("period") == touch_period, time)).alias("first_touch"),
        F.max(F.when(F.col("period") > touch_period, time + period_length)).alias(
            "expiry"
        ),
    )


def _build_sweep_events(period_length: int) -> Column:
    """Build a row's sweep-line events: a purchase (0), or the start (+1) and end (-1) of a campaign's interval.

    Within a period, a campaign is active until ``expiry``, and again from ``first_touch`` to the period's end.
    """
    has_carryover = F.isnotnull("expiry")
    has_new_touch = F.isnotnull("first_touch")
    changes = [
        (F.col("time"), 0),
        (F.when(has_carryover, F.col("period") * period_length), +1),
        (F.when(has_carryover, F.least("expiry", "first_touch")), -1),
        (F.col("first_touch"), +1),
        (F.when(has_new_touch, (F.col("period") + 1) * period_length), -1),
    ]
    return F.array(
        *(
            F.struct(event_time.alias("time"), F.lit(change).alias("change"))
            for event_time, change in changes
        )
    )


def last_click_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each purchase to the last campaign its buyer clicked in the preceding week."""
    feeds = read_feeds(spark, source, (PURCHASES, CLICKS))
    return attribute_last_click(
        feeds[PURCHASES].select("event_id", "user_id", "time"), feeds[CLICKS]
    )


def campaign_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report net revenue per campaign by last-click attribution. Unattributed purchases have a null campaign."""
    feeds = read_feeds(spark, source, (PURCHASES, CLICKS))
    return revenue_by_last_click(feeds[PURCHASES], feeds[CLICKS])


def linear_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Split each purchase among its buyer's campaigns in the prior week. Unattributed ones have a null campaign."""
    return compute_linear_attribution(
        read_feeds(spark, source, (*REACH_FEEDS, PURCHASES))
    )
