"""Feed delivery monitoring: late-arriving data and daily volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.clock import load_date, load_epoch_seconds, epoch_to_week_start
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.operators.quantiles import cumulative_histogram, nearest_rank
from reachmart.sources.feeds import Feeds, Source, read_feeds, union_feeds

BASELINE_DAYS = 7
ALERT_FACTOR = 2


def compute_load_delays(feeds: Feeds) -> DataFrame:
    """Compute load delays in seconds per feed and event week, and count the rows that missed that week's refresh."""
    week_start = epoch_to_week_start(F.col("time"))
    delays_df = (
        union_feeds(feeds, "time", "loaded_at")
        .filter(all_not_null_with_valid_time("loaded_at"))
        .withColumns(
            {
                "week_start": week_start,
                "delay": load_epoch_seconds() - F.col("time"),
                "missed": load_date() >= F.date_add(week_start, 7),
            }
        )
    )
    histogram_df = cumulative_histogram(
        delays_df, ["feed", "week_start"], "delay", F.count_if("missed").alias("missed")
    )
    return histogram_df.groupBy("feed", "week_start").agg(
        F.sum("frequency").alias("row_count"),
        F.sum("missed").alias("missed_refresh"),
        F.sum(F.when(F.col("delay") < 0, F.col("frequency")).otherwise(0)).alias(
            "negative_delays"
        ),
        nearest_rank("delay", 95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def volume_alerts(
    feeds: Feeds, baseline_days: int = BASELINE_DAYS, alert_factor: int = ALERT_FACTOR
) -> DataFrame:
    """Count rows per feed and load date, flagging days more than ``alert_factor`` times above or below the trailing mean."""
    feed_window = Window.partitionBy("feed").orderBy("load_date")
    daily_counts_df = (
        union_feeds(feeds, load_date().alias("load_date"))
        .filter(all_not_null("load_date"))
        .groupBy("feed", "load_date")
        .count()
    )
    gap_filled_df = (
        daily_counts_df.withColumn(
            "quiet_until",
            F.coalesce(
                F.date_sub(F.lead("load_date").over(feed_window), 1), "load_date"
            ),
        )
        .select(
            "feed",
            "count",
            F.posexplode(F.sequence("load_date", "quiet_until")).alias(
                "quiet_days", "load_date"
            ),
        )
        .withColumn(
            "row_count", F.when(F.col("quiet_days") == 0, F.col("count")).otherwise(0)
        )
    )
    trailing_window = feed_window.rowsBetween(-baseline_days, -1)
    baseline = F.when(
        F.count("*").over(trailing_window) == baseline_days,
        F.avg("row_count").over(trailing_window),
    )
    row_count = F.col("row_count")
    return gap_filled_df.select(
        "feed", "load_date", row_count, baseline.alias("baseline")
    ).withColumn(
        "alert",
        F.when(row_count * alert_factor < F.col("baseline"), "low").when(
            row_count > F.col("baseline") * alert_factor, "high"
        ),
    )


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each feed's load delays and the number of events that missed their weekly refresh."""
    return compute_load_delays(read_feeds(spark, source))


def feed_volume_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag drops and spikes in each feed's daily load volume relative to the previous seven days."""
    return volume_alerts(read_feeds(spark, source))
