"""Deduplicate feeds to one row per event. Delivery is at-least-once, and duplicates may have different values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.session import run_in_parallel
from reachmart.sources.feeds import CARD_FEEDS, Feed, Source, read_feeds, union_feeds
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment


def delivery_order(columns: Sequence[str]) -> Column:
    """Return a sort key struct for an event's deliveries: ``loaded_at`` (nulls first), then ``columns`` (nulls last)."""
    tiebreakers = [
        expr
        for column in columns
        for expr in (F.isnull(column).alias(f"no_{column}"), F.col(column))
    ]
    return F.struct("loaded_at", *tiebreakers)


def get_first_deliveries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``loaded_at`` from the first delivery of each ``event_id``, with a ``deliveries`` count.

    Uses an aggregation instead of a window so that heavily duplicated events are combined before the shuffle.
    """
    first_delivery = F.min(delivery_order(columns)).alias("first")
    events_df = df.groupBy("event_id").agg(
        first_delivery, F.count("*").alias("deliveries")
    )
    return events_df.select(
        "event_id",
        *(f"first.{column}" for column in (*columns, "loaded_at")),
        "deliveries",
    )


def card_events_deduplicate(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Deduplicate each card feed by event, write it to ``<feed>_deduplicated``, and return the union of the three tables."""
    processed = open_environment(spark, environment, warehouse).processed
    feeds = read_feeds(spark, source, CARD_FEEDS)

    def deduplicate_feed(feed: Feed) -> DataFrame:
        deduplicated_df = get_first_deliveries(feeds[feed], feed.raw_columns).drop(
            "loaded_at"
        )
        return (
            processed.table(f"{feed.name}_deduplicated").replace(deduplicated_df).read()
        )

    return union_feeds(
        dict(zip(feeds, run_in_parallel(spark, deduplicate_feed, feeds))), "*"
    )
