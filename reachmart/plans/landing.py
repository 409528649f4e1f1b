"""Land the feeds in the raw layer, projected to four columns and otherwise unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.session import run_in_parallel
from reachmart.sources.feeds import (
    BEHAVIORS,
    CARD_FEEDS,
    PURCHASES,
    Feed,
    Feeds,
    Source,
    select_raw_columns,
    read_feeds,
    union_all,
)
from reachmart.sources.warehouse import LOCAL, Namespace, Warehouse, open_environment


def land_feeds(feeds: Feeds, raw: Namespace) -> Feeds:
    """Overwrite each feed's raw table and return the stored tables. Requires no shuffle.

    Required columns are validated for all feeds before any table is written.
    """
    projected_feeds = {feed: select_raw_columns(feed, df) for feed, df in feeds.items()}
    stored_dfs = run_in_parallel(
        raw.spark,
        lambda feed: raw.table(feed.raw_table).replace(projected_feeds[feed]).read(),
        feeds,
    )
    return dict(zip(feeds, stored_dfs))


def read_landed(raw: Namespace, feeds: Sequence[Feed]) -> Feeds:
    """Read the raw table of each feed."""
    return dict(
        zip(
            feeds,
            run_in_parallel(raw.spark, lambda feed: raw.read(feed.raw_table), feeds),
        )
    )


def union_raw_tables(raw_feeds: Feeds) -> DataFrame:
    """Union raw tables into one DataFrame, with a ``raw_table`` column identifying each row's source."""
    return union_all(
        df.select(F.lit(feed.raw_table).alias("raw_table"), "*")
        for feed, df in raw_feeds.items()
    )


def land_card_feeds(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land sends, impressions and clicks with a common schema, and return the union of the three stored tables."""
    raw = open_environment(spark, environment, warehouse).raw
    return union_raw_tables(land_feeds(read_feeds(spark, source, CARD_FEEDS), raw))


def land_purchases(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land the purchases with their JSON text unparsed, and return the stored table."""
    raw = open_environment(spark, environment, warehouse).raw
    return land_feeds(read_feeds(spark, source, [PURCHASES]), raw)[PURCHASES]


def land_custom_events(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land the custom events with their JSON text unparsed, and return the stored table."""
    raw = open_environment(spark, environment, warehouse).raw
    return land_feeds(read_feeds(spark, source, [BEHAVIORS]), raw)[BEHAVIORS]
