"""Schemas and readers for the five source feeds.

A *source* is either a directory containing ``<feed>.parquet`` (a file or a directory) for every feed, or
``catalog:<database>`` for feeds that are tables or views in the session's catalog. For feeds with custom
names or in different locations, pass a mapping from each feed name to its Parquet location or to
``catalog:<table>``.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reachmart.session import run_in_parallel
from reachmart.sources.files import escape_glob

CATALOG_PREFIX = "catalog:"

_NON_TEXT_TYPES = {
    "event_id": LongType(),
    "time": LongType(),
    "loaded_at": TimestampNTZType(),
}


class FeedSchemaError(ValueError):
    """A required feed column is missing or has the wrong type."""


@dataclass(frozen=True)
class Feed:
    """An event feed. ``details`` are its feed-specific columns, of which the raw layer keeps ``kept_details``."""

    name: str
    label: str
    details: tuple[str, ...]
    kept_details: tuple[str, ...]

    @property
    def subject(self) -> str:
        """The column that identifies the event's subject: a content card, product or event name."""
        return self.details[0]

    @property
    def raw_table(self) -> str:
        return f"user_{self.label}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return ("user_id", "time", *self.kept_details)

    @property
    def count_column(self) -> str:
        """The name of the feed's event count column in the user mart."""
        return f"number_{self.label}"

    @property
    def schema(self) -> StructType:
        names = (
            "event_id",
            "user_id",
            "time",
            *self.details,
            "device_id",
            "platform",
            "country",
            "loaded_at",
        )
        return StructType(
            [
                StructField(name, _NON_TEXT_TYPES.get(name, StringType()))
                for name in names
            ]
        )


_CARD_COLUMNS = ("content_card_id", "campaign_id")
_PRODUCT_COLUMNS = ("product_id", "properties")

SENDS = Feed("card_sends", "sends", _CARD_COLUMNS, _CARD_COLUMNS)
IMPRESSIONS = Feed("card_impressions", "impressions", _CARD_COLUMNS, _CARD_COLUMNS)
CLICKS = Feed("card_clicks", "clicks", _CARD_COLUMNS, _CARD_COLUMNS)
PURCHASES = Feed("purchase_events", "purchases", _PRODUCT_COLUMNS, _PRODUCT_COLUMNS)
BEHAVIORS = Feed(
    "custom_events",
    "behaviors",
    ("event_name", "properties", "ad_id"),
    ("properties", "ad_id"),
)

ALL_FEEDS = (SENDS, IMPRESSIONS, CLICKS, PURCHASES, BEHAVIORS)
CARD_FEEDS = (SENDS, IMPRESSIONS, CLICKS)
USER_MART_FEEDS = (SENDS, IMPRESSIONS, CLICKS, PURCHASES)
REACH_FEEDS = (IMPRESSIONS, CLICKS)
ACTIVITY_FEEDS = (IMPRESSIONS, CLICKS, PURCHASES, BEHAVIORS)

Feeds = Mapping[Feed, DataFrame]
Source = str | Mapping[str, str]


def get_table_location(source: Source, name: str) -> str:
    """Resolve a feed or other source table to a Parquet location or ``catalog:<table>``."""
    if isinstance(source, str):
        return (
            f"{source}.{name}"
            if source.startswith(CATALOG_PREFIX)
            else f"{source}/{name}.parquet"
        )
    if name not in source:
        raise ValueError(f"The source names no table or location for {name}")
    return source[name]


def read_source_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if (location := get_table_location(source, name)).startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(escape_glob(location))


def read_feed(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read a feed with its actual schema, so a missing column raises an error instead of reading as null."""
    return read_source_table(spark, source, feed.name)


def read_feeds(
    spark: SparkSession, source: Source, feeds: Sequence[Feed] = ALL_FEEDS
) -> Feeds:
    """Read several feeds, listing their files in parallel."""
    return dict(
        zip(
            feeds,
            run_in_parallel(spark, lambda feed: read_feed(spark, source, feed), feeds),
        )
    )


def stream_feed(
    spark: SparkSession, source: Source, feed: Feed, max_batch_bytes: int
) -> DataFrame:
    """Read a feed as a stream of incoming files, using its declared schema.

    Columns missing from the existing files are omitted, so using one raises an error instead of returning null.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    if (location := get_table_location(source, feed.name)).startswith(CATALOG_PREFIX):
        df = reader.table(location.removeprefix(CATALOG_PREFIX))
        return df.to(_declared_schema(feed, df.columns))
    try:
        schema = _declared_schema(feed, read_feed(spark, source, feed).columns)
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        schema = feed.schema
    # By default Spark skips files modified over a week before the newest one, which can drop copied files.
    reader = reader.option("maxFileAge", "36500d").schema(schema)
    # A literal path must be a directory; a glob with a single alternative can also match a file.
    parent, separator, name = escape_glob(location.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def require_columns(feed: Feed, df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``FeedSchemaError`` unless ``df`` has all the given columns, ignoring the case of its column names."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise FeedSchemaError(
            f"{feed.name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_schema(feed: Feed, df: DataFrame) -> None:
    """Raise ``FeedSchemaError`` unless ``df`` has every declared column with its declared type."""
    require_columns(feed, df, feed.schema.names)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in feed.schema
        if actual_types[field.name] != field.dataType
    ]
    if mismatches:
        raise FeedSchemaError(
            f"{feed.name} has columns of the wrong type: {'; '.join(mismatches)}"
        )


def select_raw_columns(feed: Feed, df: DataFrame) -> DataFrame:
    """Select the four raw-layer columns and lowercase their names, leaving values and types unchanged."""
    require_columns(feed, df, feed.raw_columns)
    original_names = {name.lower(): name for name in df.columns}
    return df.select(*(original_names[name] for name in feed.raw_columns)).toDF(
        *feed.raw_columns
    )


def pick(feeds: Feeds, selected_feeds: Iterable[Feed]) -> Feeds:
    """Return only the selected feeds."""
    return {feed: feeds[feed] for feed in selected_feeds}


def filter_loaded_before(feeds: Feeds, cutoff: datetime) -> Feeds:
    """Keep rows loaded before the UTC ``cutoff``. Rows with a null load time are always kept."""
    cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    is_loaded = F.col("loaded_at").isNull() | (F.col("loaded_at") < cutoff_ts)
    return {feed: df.filter(is_loaded) for feed, df in feeds.items()}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_feeds(feeds: Feeds, *columns: str | Column) -> DataFrame:
    """Union the given columns of all feeds, adding a ``feed`` column with each row's feed name.

    Aggregating the union combines the feeds in one shuffle, whereas chained outer joins would need several.
    """
    return union_all(
        df.select(F.lit(feed.name).alias("feed"), *columns)
        for feed, df in feeds.items()
    )


def is_from_feed(feed: Feed) -> Column:
    """Return a predicate matching the ``union_feeds`` rows that came from ``feed``."""
    return F.col("feed") == feed.name


def feed_count_aggregates(feeds: Iterable[Feed]) -> list[Column]:
    """Return one row count aggregate per feed for ``union_feeds`` output, aliased to the feed's label."""
    return [F.count_if(is_from_feed(feed)).alias(feed.label) for feed in feeds]


def _declared_schema(feed: Feed, columns: Iterable[str]) -> StructType:
    actual_columns = set(map(str.lower, columns))
    return StructType([field for field in feed.schema if field.name in actual_columns])
