"""Approximate data profiling: distinct id counts, engagement percentiles and heavy-hitter keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null
from reachmart.functions.sketches import (
    build_hll_sketch,
    hash_id,
    merge_salt,
    estimate_hll_union,
)
from reachmart.marts.users import COUNT_COLUMNS, build_user_mart
from reachmart.sources.feeds import (
    CARD_FEEDS,
    USER_MART_FEEDS,
    Feeds,
    Source,
    read_feeds,
    union_feeds,
    union_all,
)

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

KEY_COLUMNS = ["user_id", "device_id", "campaign_id"]
HEAVY_HITTER_MIN_SHARE = 0.01


def estimate_distinct_ids(feeds: Feeds) -> DataFrame:
    """Count rows and estimate distinct users and devices per feed, with an ``all`` row across feeds."""
    partial_sketches = (
        union_feeds(feeds, "user_id", "device_id")
        .groupBy("feed", merge_salt())
        .agg(
            F.count("*").alias("rows"),
            build_hll_sketch(hash_id("user_id")).alias("users"),
            build_hll_sketch(hash_id("device_id")).alias("devices"),
        )
    )
    feed_names_df = partial_sketches.sparkSession.tvf.explode(
        F.lit([feed.name for feed in feeds])
    ).toDF("feed")
    return (
        union_all([partial_sketches, feed_names_df])
        .rollup("feed")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            estimate_hll_union("users").alias("unique_user_count"),
            estimate_hll_union("devices").alias("unique_device_id"),
        )
        .fillna({"feed": "all"})
    )


def estimate_engagement_percentiles(user_mart: DataFrame) -> DataFrame:
    """Estimate percentiles of each count column over the non-null user ids that appear in its feed."""
    fractions = [percentile / 100 for percentile in PERCENTILES]

    def summarize_metric(count_column: str) -> Column:
        values = F.percentile_approx(count_column, fractions, PERCENTILE_ACCURACY)
        return F.struct(
            F.lit(count_column).alias("metric"),
            F.count(count_column).alias("user_count"),
            values.alias("values"),
        )

    return (
        user_mart.filter(all_not_null("user_id"))
        .agg(F.array(*map(summarize_metric, COUNT_COLUMNS)).alias("metrics"))
        .select(F.inline("metrics"))
        .select(
            "*", F.posexplode(F.lit(list(PERCENTILES))).alias("position", "percentile")
        )
        .select(
            "metric",
            "percentile",
            "user_count",
            F.get("values", "position").alias("value"),
        )
    )


def find_heavy_hitters(
    feeds: Feeds, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return every id that accounts for at least ``min_share`` of a feed's rows, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The sketch
    is sized to keep that below ``0.25 * min_share``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = round(16 / min_share)
    top_k = round(2 / min_share) + 1
    key_values = union_feeds(feeds, *KEY_COLUMNS).unpivot(
        "feed", KEY_COLUMNS, "column_name", "value"
    )
    merged_sketches = (
        key_values.groupBy("feed", "column_name", merge_salt())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
        .groupBy("feed", "column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    return (
        merged_sketches.select(
            "feed",
            "column_name",
            "rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(
            all_not_null("item")
            & (F.col("count") >= F.col("rows") * (0.75 * min_share))
        )
        .select(
            "feed",
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def approx_feed_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile all five feeds in one pass, with estimated distinct users and devices."""
    return estimate_distinct_ids(read_feeds(spark, source))


def approx_engagement_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of sends, impressions, clicks and purchases per user."""
    return estimate_engagement_percentiles(
        build_user_mart(read_feeds(spark, source, USER_MART_FEEDS))
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the users, devices and campaigns that account for 1% or more of a card feed's rows."""
    return find_heavy_hitters(read_feeds(spark, source, CARD_FEEDS))
