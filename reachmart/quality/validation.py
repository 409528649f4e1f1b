"""Row-level validation: valid rows are accepted, and invalid rows are quarantined with their rejection reasons.

A feed's accepted and quarantined rows are the two partitions of the table ``<feed>_validated``. This
needs a single pass and no shuffle, and guarantees that both outputs come from the same run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import has_valid_time
from reachmart.functions.identifiers import is_blank
from reachmart.functions.properties import is_json_object
from reachmart.session import run_in_parallel
from reachmart.sources.feeds import (
    Feed,
    Feeds,
    Source,
    read_feeds,
    require_schema,
    union_feeds,
)
from reachmart.sources.tables import Partitioning, Table
from reachmart.sources.warehouse import LOCAL, Namespace, Warehouse, open_environment

REJECTION_REASONS = ["missing_user", "missing_subject", "bad_time", "bad_properties"]
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_rejection_flags(feed: Feed, df: DataFrame) -> DataFrame:
    """Add a non-null boolean column for each validation rule, true where the row fails it."""
    has_properties = F.isnotnull("properties")
    bad_properties = (
        has_properties & ~is_json_object(F.col("properties"))
        if "properties" in feed.details
        else False
    )
    return df.withColumns(
        {
            "missing_user": is_blank("user_id"),
            "missing_subject": is_blank(feed.subject),
            "bad_time": F.isnull("time") | ~has_valid_time(),
            "bad_properties": F.lit(bad_properties),
        }
    )


def _validated_table(feed: Feed, namespace: Namespace) -> Table:
    status = F.when(F.greatest(*REJECTION_REASONS), QUARANTINED).otherwise(ACCEPTED)
    return namespace.table(
        f"{feed.name}_validated", Partitioning("verdict", status, rebalance=False)
    )


def validate_feeds(feeds: Feeds, namespace: Namespace) -> None:
    """Validate every feed's schema, then overwrite its accepted and quarantined rows."""
    for feed, df in feeds.items():
        require_schema(feed, df)
    run_in_parallel(
        namespace.spark,
        lambda feed: _validated_table(feed, namespace).replace(
            with_rejection_flags(feed, feeds[feed])
        ),
        feeds,
    )


def read_accepted(feed: Feed, namespace: Namespace) -> DataFrame:
    """Return the valid rows in the feed's original schema, ready to load into the raw layer."""
    return _validated_table(feed, namespace).read([ACCEPTED]).drop(*REJECTION_REASONS)


def read_quarantined(feed: Feed, namespace: Namespace) -> DataFrame:
    """Return the invalid rows with all their original columns and the rejection flags."""
    return _validated_table(feed, namespace).read([QUARANTINED])


def feed_validation(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate all five feeds and return the quarantined events with their rejection reasons."""
    raw = open_environment(spark, environment, warehouse).raw
    feeds = read_feeds(spark, source)
    validate_feeds(feeds, raw)
    return union_feeds(
        {feed: read_quarantined(feed, raw) for feed in feeds},
        "event_id",
        *REJECTION_REASONS,
    )
