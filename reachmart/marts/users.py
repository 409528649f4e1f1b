"""The user mart: send, impression, click and purchase counts per user.

The result is equivalent to a full outer join of four per-user counts. A user who is absent from a feed
gets a null count, never 0, and since null join keys never match, each feed's anonymous events form a
separate row. It is computed as a union and a single aggregation, which takes one shuffle instead of six.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.sources.feeds import (
    USER_MART_FEEDS,
    Feeds,
    Source,
    is_from_feed,
    pick,
    read_feeds,
    union_feeds,
)

USER_MART = "agg_user_events"
COUNT_COLUMNS = [feed.count_column for feed in USER_MART_FEEDS]

# SQL equivalent of ``sum_user_counts``, used to aggregate the counts appended to a stored mart.
SUM_COUNTS_SQL = f"""
    SELECT user_id, {", ".join(f"sum({column}) AS {column}" for column in COUNT_COLUMNS)} FROM {{rows}}
    GROUP BY user_id, {", ".join(f"user_id IS NULL AND {column} IS NULL" for column in COUNT_COLUMNS)}
"""


def to_unit_counts(feeds: Feeds) -> DataFrame:
    """Return one row per event in the mart schema, with 1 in its feed's count column and null in the others."""
    unit_counts = [
        F.when(is_from_feed(feed), F.lit(1).cast("long")).alias(feed.count_column)
        for feed in USER_MART_FEEDS
    ]
    return union_feeds(pick(feeds, USER_MART_FEEDS), "user_id").select(
        F.col("user_id").alias("user_id"), *unit_counts
    )


def anonymous_key() -> Column:
    """Return a grouping key for anonymous rows: the index of their non-null count column. Null if ``user_id`` is set."""
    feed_index = F.coalesce(
        *(
            F.when(F.isnotnull(column), index)
            for index, column in enumerate(COUNT_COLUMNS)
        )
    )
    return F.when(F.isnull("user_id"), feed_index).alias("anonymous_key")


def sum_user_counts(counts: DataFrame) -> DataFrame:
    """Sum rows in the mart schema per user. Map-side partial aggregation reduces hot keys before the shuffle."""
    totals = [F.sum(column).alias(column) for column in COUNT_COLUMNS]
    return counts.groupBy("user_id", anonymous_key()).agg(*totals).drop("anonymous_key")


def build_user_mart(feeds: Feeds) -> DataFrame:
    """Count the rows of the four feeds per user, including redelivered duplicates."""
    return sum_user_counts(to_unit_counts(feeds))


def user_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the user mart directly from the source feeds, without persisting it."""
    return build_user_mart(read_feeds(spark, source, USER_MART_FEEDS))
