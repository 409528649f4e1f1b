"""Track feed deliveries so that tables can be loaded incrementally, exactly once.

A ledger lists every delivery with its size and the number of the run that first saw it. Each table commits
its last processed run number atomically with its rows, so retries are idempotent and a failed run leaves
the table unchanged.

A delivery is a file or, when a feed cannot be tracked by file, all its rows with the same load time.
Deliveries may arrive in any order. If a recorded delivery changes, the ledger starts a new series, which
triggers a full refresh of the tables.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.operators.skew import get_broadcast_limit, total_bytes
from reachmart.session import materialize
from reachmart.sources.feeds import (
    ALL_FEEDS,
    CATALOG_PREFIX,
    Feed,
    Feeds,
    Source,
    read_feeds,
    require_columns,
    union_feeds,
    get_table_location,
)
from reachmart.sources.files import escape_glob
from reachmart.sources.tables import Table, Update, empty_dataframe
from reachmart.sources.warehouse import Namespace

LEDGER_TABLE = "feed_deliveries"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Arrivals:
    """A set of feeds, their up-to-date ledger, and a function that reads the rows for given ledger entries."""

    feeds: Feeds
    ledger: Table
    read: Callable[[DataFrame, Sequence[Feed]], Feeds]

    def update(self, table: Table) -> Update | None:
        """Return the pending update for ``table``, or None if it is already up to date."""
        if table.progress == self.ledger.progress:
            return None
        return Update(
            table,
            self.ledger.progress,
            table.progress.get("series") != self.ledger.progress["series"],
        )

    def lacking(self, update: Update, feeds: Sequence[Feed]) -> Feeds:
        """Return the rows ``update`` must load. Deliveries not yet in the ledger are left for a later run."""
        entries = self.ledger.read().filter(
            F.col("run") > (0 if update.is_first else update.table.progress["run"])
        )
        return self.read(
            entries.filter(F.col("feed").isin([feed.name for feed in feeds])), feeds
        )


def register_arrivals(spark: SparkSession, source: Source, raw: Namespace) -> Arrivals:
    """Record new feed files in the ledger for incremental reads. Catalog tables are tracked by load time."""
    feeds = read_feeds(spark, source)
    locations = {feed: get_table_location(source, feed.name) for feed in ALL_FEEDS}
    if any(location.startswith(CATALOG_PREFIX) for location in locations.values()):
        return register_load_times(feeds, raw)

    def read_deliveries(entries: DataFrame, selected_feeds: Sequence[Feed]) -> Feeds:
        # Safe to collect: the driver already holds these paths to plan a scan of the feeds.
        files = entries.select("feed", "delivery").collect()

        def read_feed_files(feed: Feed) -> DataFrame:
            paths = [escape_glob(path) for name, path in files if name == feed.name]
            schema = feeds[feed].schema
            return (
                spark.read.schema(schema).parquet(*paths)
                if paths
                else empty_dataframe(spark, schema)
            )

        return {feed: read_feed_files(feed) for feed in selected_feeds}

    listings = {
        feed: spark.read.load(escape_glob(location), "binaryFile")
        for feed, location in locations.items()
    }
    if any(
        set(map(str.lower, listings[feed].columns)) & set(feed.raw_columns)
        for feed in feeds
    ):
        # Partition columns are encoded in directory names and would be lost when reading individual files.
        return register_load_times(feeds, raw)
    current_df = union_feeds(
        listings, F.col("path").alias("delivery"), F.col("length").alias("size")
    )
    # A missing file may have been compacted into a new one, whose rows would then be double-counted.
    return Arrivals(
        feeds,
        _append_to_ledger(
            current_df, raw.table(LEDGER_TABLE), "file", may_expire=False
        ),
        read_deliveries,
    )


def register_load_times(feeds: Feeds, raw: Namespace) -> Arrivals:
    """Record new load times and their row counts in the ledger. Null is treated as its own load time."""
    for feed, df in feeds.items():
        require_columns(feed, df, ["loaded_at"])
    delivery = F.coalesce(F.col("loaded_at").cast("string"), F.lit("")).alias(
        "delivery"
    )
    counts_df = (
        union_feeds(feeds, "loaded_at")
        .groupBy("feed", "loaded_at")
        .agg(F.count("*").alias("size"))
    )
    time_type = counts_df.schema[1].dataType

    def read_deliveries(entries: DataFrame, selected_feeds: Sequence[Feed]) -> Feeds:
        load_time = F.col("delivery").try_cast(time_type)
        aggregates = (
            F.min(load_time).cast("string"),
            F.bool_or(load_time.isNull()),
            total_bytes(["feed", "delivery"]),
        )
        min_load_time, has_null, size_bytes = entries.agg(*aggregates).first()
        keys_df = entries.select(F.struct("feed", load_time).alias("load"))
        keys_df = (
            F.broadcast(keys_df)
            if size_bytes <= get_broadcast_limit(raw.spark)
            else keys_df
        )
        # This predicate only enables file skipping; the semi join selects the exact rows.
        is_recent = (F.col("loaded_at") >= F.lit(min_load_time).cast(time_type)) | (
            F.isnull("loaded_at") & bool(has_null)
        )
        return {
            feed: feeds[feed]
            .filter(is_recent)
            .join(
                keys_df, F.struct(F.lit(feed.name), "loaded_at") == keys_df.load, "semi"
            )
            for feed in selected_feeds
        }

    ledger = _append_to_ledger(
        counts_df.select("feed", delivery, "size"),
        raw.table(LEDGER_TABLE),
        "load time",
        may_expire=True,
    )
    return Arrivals(feeds, ledger, read_deliveries)


def _append_to_ledger(
    current_df: DataFrame, ledger: Table, unit: str, may_expire: bool
) -> Table:
    """Append new ``feed, delivery, size`` rows under the next run number, or reset the ledger to a new series."""
    if ledger.progress.get("unit") == unit:
        recorded_df = ledger.read().select(
            "feed", "delivery", F.col("size").alias("listed")
        )
        joined_df = current_df.join(
            recorded_df, ["feed", "delivery"], "left" if may_expire else "full"
        )
        diff_df = materialize(joined_df.filter(~F.equal_null("size", "listed")))
        diff_count, changed_count = diff_df.agg(F.count("*"), F.count("listed")).first()
        if not diff_count:
            return ledger
        if not changed_count:
            run = ledger.progress["run"] + 1
            return ledger.append(
                diff_df.drop("listed").withColumn("run", F.lit(run)),
                ledger.progress | {"run": run},
            )
        logger.warning(
            "%d deliveries changed after they were loaded, so everything is loaded anew",
            changed_count,
        )
    return ledger.replace(
        current_df.withColumn("run", F.lit(1)),
        {"unit": unit, "series": uuid.uuid4().hex, "run": 1},
    )
