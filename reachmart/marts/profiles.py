"""Single-row data profiles reported on every refresh, and their conversion to long-format run metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.sources.feeds import SENDS, Source, read_feed, require_columns

SEND_PROFILE_STEP = "send_profile"
USER_MART_STEP = "engagement_stats"


def profile_sends(sends: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct devices. Requires the source feed: the landed copy has no device ids."""
    require_columns(SENDS, sends, ("user_id", "device_id"))
    return sends.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("unique_user_count"),
        F.count_distinct("device_id").alias("unique_device_id"),
    )


def profile_user_mart(user_mart: DataFrame) -> DataFrame:
    """Return the row count, non-null user count, and max and min clicks among users who clicked.

    Non-null user ids are unique in the mart, so a plain count avoids the shuffle of a distinct count.
    """
    return user_mart.agg(
        F.count("*").alias("row_count"),
        F.count("user_id").alias("unique_user_count"),
        F.max("number_clicks").alias("user_max_clicks"),
        F.min("number_clicks").alias("user_min_clicks"),
    )


def unpivot_metrics(step: str, profile: DataFrame) -> DataFrame:
    """Unpivot a single-row profile into ``step, metric, value`` rows, keeping null values."""
    return profile.withColumn("step", F.lit(step)).unpivot(
        "step", profile.columns, "metric", "value"
    )


def send_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the source send feed: rows, distinct users and distinct devices."""
    return profile_sends(read_feed(spark, source, SENDS))
