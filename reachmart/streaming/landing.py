"""Streaming ingestion: append feeds to the raw layer and deduplicate purchases by event ID."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import load_date, week_start
from reachmart.plans.landing import union_raw_tables, read_landed
from reachmart.quality.redeliveries import delivery_order, get_first_deliveries
from reachmart.session import materialize
from reachmart.sources.feeds import ALL_FEEDS, PURCHASES, Source, select_raw_columns
from reachmart.sources.tables import Partitioning
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment
from reachmart.streaming.runner import (
    MicroBatch,
    StreamConfig,
    StreamJob,
    run_streams,
    stream_feeds,
)

DEDUPLICATED_PURCHASES = "purchase_events_deduplicated"


def append_rows(table_name: str, batch: MicroBatch) -> None:
    """Append a micro-batch to a table unchanged."""
    if update := batch.update(table_name):
        update.append(batch.rows)


def merge_purchases(batch: MicroBatch) -> None:
    """Upsert purchases, keeping each event's first delivery regardless of arrival order.

    Deduplication runs against the target table, so duplicates are detected however late they arrive. New events
    are appended. A weekly partition is rewritten only in the rare case that an earlier delivery replaces a row in it.
    """
    by_load_week = Partitioning("load_week", week_start(load_date()))
    if not (update := batch.update(DEDUPLICATED_PURCHASES, by_load_week)):
        return
    incoming_df = get_first_deliveries(batch.rows, PURCHASES.raw_columns).drop(
        "deliveries"
    )
    if update.is_first:
        update.replace(incoming_df)
        return

    sort_key = delivery_order(PURCHASES.raw_columns)
    # When IDs increase over time, Parquet min/max statistics let this range filter skip nearly all of the history.
    min_id, max_id = batch.rows.agg(F.min("event_id"), F.max("event_id")).first()
    existing_df = update.table.read().filter(F.col("event_id").between(min_id, max_id))
    existing_df = existing_df.select(
        "event_id", sort_key.alias("held"), by_load_week.label.alias("held_in")
    )
    joined_df = incoming_df.join(existing_df, "event_id", "left")
    upserts_df = materialize(
        joined_df.filter(F.isnull("held") | (sort_key < F.col("held"))).drop("held")
    )
    affected_weeks = {
        week for (week,) in upserts_df.select("held_in").dropna().distinct().collect()
    }
    unchanged_df = update.table.read(affected_weeks).join(
        upserts_df, "event_id", "left_anti"
    )
    update.table.replace_partitions(
        affected_weeks,
        unchanged_df.unionByName(upserts_df.drop("held_in")),
        update.progress,
    )


def stream_land_feeds(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Ingest all five feeds exactly once as their files arrive and return the union of the raw tables."""
    raw = open_environment(spark, environment, warehouse).raw
    jobs = [
        StreamJob(
            feed.raw_table,
            select_raw_columns(feed, stream_df),
            partial(append_rows, feed.raw_table),
        )
        for feed, stream_df in stream_feeds(spark, source, ALL_FEEDS, pace).items()
    ]
    run_streams(jobs, raw, pace)
    return union_raw_tables(read_landed(raw, ALL_FEEDS))


def stream_deduplicate_purchases(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Deduplicate the at-least-once purchase feed into a table with one row per event and return it."""
    processed = open_environment(spark, environment, warehouse).processed
    columns = ["event_id", *PURCHASES.raw_columns]
    deliveries_df = stream_feeds(spark, source, [PURCHASES], pace)[PURCHASES].select(
        *columns, "loaded_at"
    )
    run_streams(
        [StreamJob(DEDUPLICATED_PURCHASES, deliveries_df, merge_purchases)],
        processed,
        pace,
    )
    return processed.read(DEDUPLICATED_PURCHASES).select(*columns)
