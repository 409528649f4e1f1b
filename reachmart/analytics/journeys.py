"""User journey reports: sessions, custom event transitions and checkout abandonment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.analytics.activity import build_user_timeline
from reachmart.analytics.revenue import get_valid_sales
from reachmart.functions.clock import HOUR, WEEK, epoch_to_date, load_epoch_seconds
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.operators.as_of import as_of_join
from reachmart.operators.scans import distinct_with_previous
from reachmart.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from reachmart.operators.skew import with_group_aggregates
from reachmart.session import materialize
from reachmart.sources.feeds import (
    ACTIVITY_FEEDS,
    BEHAVIORS,
    PURCHASES,
    Feeds,
    Source,
    read_feed,
    read_feeds,
    feed_count_aggregates,
)

CHECKOUT_EVENT = "checkout_started"


def sessionize(feeds: Feeds, gap: int = SESSION_GAP) -> DataFrame:
    """Split each user's events into sessions at gaps over ``gap`` seconds, and count each feed's rows per session."""
    return merge_spans(
        build_activity_spans(
            build_user_timeline(feeds), feed_count_aggregates(feeds), gap
        ),
        gap,
    )


def compute_event_transitions(
    behaviors: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Compute the count, mean duration and share of transitions between consecutive custom events in a session."""
    events = behaviors.filter(all_not_null_with_valid_time("user_id", "event_name"))
    transitions = materialize(
        distinct_with_previous(events, ["user_id"], ["time", "event_id", "event_name"])
        .withColumn("seconds", F.col("time") - F.col("previous.time"))
        .filter(F.col("seconds") <= gap)
        .groupBy(
            F.col("previous.event_name").alias("from_event"),
            F.col("event_name").alias("to_event"),
        )
        .agg(F.count("*").alias("transitions"), F.avg("seconds").alias("mean_seconds"))
    )
    with_totals = with_group_aggregates(
        transitions, ["from_event"], {"departures": F.sum("transitions")}
    )
    return with_totals.select(
        *transitions.columns,
        (F.col("transitions") / F.col("departures")).alias("share")
    )


def checkout_outcomes(
    behaviors: DataFrame,
    purchases: DataFrame,
    completion_window: int = HOUR,
    recovery_window: int = WEEK,
) -> DataFrame:
    """Count each day's distinct checkouts by outcome: completed, recovered, abandoned or pending.

    Refunds don't count as purchases. A checkout with no purchase is ``pending`` if its ``recovery_window`` is
    still open at the feeds' latest load time, and ``abandoned`` otherwise.
    """
    is_valid = all_not_null_with_valid_time("user_id")
    checkouts = behaviors.filter(
        is_valid & (F.col("event_name") == CHECKOUT_EVENT)
    ).select("event_id", "user_id", "time")
    sales = get_valid_sales(purchases).select("user_id", "time")
    latest_load = (
        behaviors.select("loaded_at")
        .union(purchases.select("loaded_at"))
        .agg(F.max("loaded_at"))
    )
    (as_of_time,) = latest_load.toDF("loaded_at").select(load_epoch_seconds()).first()
    is_window_open = (
        F.lit(False)
        if as_of_time is None
        else F.col("time") + recovery_window > as_of_time
    )
    time_to_purchase = F.col("match.time") - F.col("time")
    return (
        as_of_join(checkouts, sales, ["user_id"], recovery_window, forward=True)
        .distinct()
        .groupBy(epoch_to_date(F.col("time")).alias("event_date"))
        .agg(
            F.count("*").alias("checkouts"),
            F.count_if(time_to_purchase <= completion_window).alias("completed"),
            F.count_if(time_to_purchase > completion_window).alias("recovered"),
            F.count_if(time_to_purchase.isNull() & ~is_window_open).alias("abandoned"),
            F.count_if(time_to_purchase.isNull() & is_window_open).alias("pending"),
        )
    )


def user_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each user's impressions, clicks, purchases and custom events."""
    return sessionize(read_feeds(spark, source, ACTIVITY_FEEDS))


def custom_event_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Report transitions between custom events to show how users navigate the app."""
    return compute_event_transitions(read_feed(spark, source, BEHAVIORS))


def checkout_abandonment(spark: SparkSession, source: Source) -> DataFrame:
    """Count each day's checkouts that were completed within an hour, recovered within a week, abandoned or pending."""
    feeds = read_feeds(spark, source, (BEHAVIORS, PURCHASES))
    return checkout_outcomes(feeds[BEHAVIORS], feeds[PURCHASES])
