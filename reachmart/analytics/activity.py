"""User activity reports: feed coverage, rolling active users and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.clock import epoch_to_date, epoch_to_week_start
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.marts.users import COUNT_COLUMNS, build_user_mart
from reachmart.sources.feeds import (
    ACTIVITY_FEEDS,
    USER_MART_FEEDS,
    Feeds,
    Source,
    read_feeds,
    union_feeds,
)

COVERAGE_FLAG_COLUMNS = ("was_sent", "has_viewed", "has_clicked", "has_purchased")
ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def build_user_timeline(feeds: Feeds) -> DataFrame:
    """Return ``feed, user_id, time`` for every row with a non-null user and a valid time."""
    return union_feeds(feeds, "user_id", "time").filter(
        all_not_null_with_valid_time("user_id")
    )


def compute_feed_coverage(user_mart: DataFrame) -> DataFrame:
    """Segment non-null users by the combination of feeds they appear in. Returns at most 15 rows."""
    flags = [
        F.isnotnull(count_col).alias(flag_col)
        for flag_col, count_col in zip(COVERAGE_FLAG_COLUMNS, COUNT_COLUMNS)
    ]
    segments = (
        user_mart.filter(all_not_null("user_id"))
        .groupBy(*flags)
        .agg(
            F.count("*").alias("user_count"),
            F.sum(sum(map(F.zeroifnull, COUNT_COLUMNS))).alias("event_rows"),
        )
    )
    segments_with_total = segments.agg(
        F.collect_list(F.struct("*")).alias("groups"),
        F.sum("user_count").alias("all_users"),
    )
    return segments_with_total.select(F.inline("groups"), "all_users").select(
        *COVERAGE_FLAG_COLUMNS,
        "user_count",
        (F.col("user_count") / F.col("all_users")).alias("user_share"),
        "event_rows",
    )


def rolling_actives(timeline: DataFrame) -> DataFrame:
    """Count exact distinct users over the trailing 1, 7 and 28 days for each day with activity.

    For any date, a user is counted only under their most recent active day. This turns distinct counts
    into sums, so only daily totals are exploded across the following days, never user-level rows.
    Each user's window partition has one row per day, regardless of their event volume.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    active_days = timeline.select(
        "user_id", epoch_to_date(F.col("time")).alias("day")
    ).distinct()
    days_until_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    interval_length = F.least(days_until_next, F.lit(max_window_days)).alias("length")
    interval_counts = (
        active_days.select("day", interval_length).groupBy("day", "length").count()
    )
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("event_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(
                    f"active_{days}d"
                )
                for days in ACTIVITY_WINDOW_DAYS
            )
        )
        .filter(all_not_null("active_1d"))
        .withColumn(
            "stickiness", F.col("active_1d") / F.col(f"active_{max_window_days}d")
        )
    )


def compute_cohort_retention(timeline: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week.

    Both windows have at most one row per week in each partition.
    """
    active_weeks = timeline.select(
        "user_id", epoch_to_week_start(F.col("time")).alias("week")
    ).distinct()
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return cohorts.select(
        "cohort_week", "weeks_since", cohort_users.alias("cohort_users"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def user_mart_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Segment users by the feeds they appear in, such as sends without impressions or purchases without clicks."""
    return compute_feed_coverage(
        build_user_mart(read_feeds(spark, source, USER_MART_FEEDS))
    )


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily, weekly and 28-day active users for each day. Sends don't count as activity."""
    return rolling_actives(
        build_user_timeline(read_feeds(spark, source, ACTIVITY_FEEDS))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group users into cohorts by first active week, and report how many are active in each later week."""
    return compute_cohort_retention(
        build_user_timeline(read_feeds(spark, source, ACTIVITY_FEEDS))
    )
