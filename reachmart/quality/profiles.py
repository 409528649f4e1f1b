"""Exact data profiling of the feeds' string columns and JSON members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.properties import (
    parse_tagged_members,
    member_name,
    member_type,
)
from reachmart.sources.feeds import (
    BEHAVIORS,
    PURCHASES,
    Feed,
    Feeds,
    Source,
    read_feeds,
    union_feeds,
    union_all,
)


def profile_text_columns(feeds: Feeds) -> DataFrame:
    """Profile nulls, empty strings, cardinality, skew and maximum length of each string column in one scan per feed."""
    unpivoted_df = union_all(
        _unpivot_text_columns(feed, df) for feed, df in feeds.items()
    )
    value_counts_df = unpivoted_df.groupBy("feed", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    frequency = F.col("rows")
    return value_counts_df.groupBy("feed", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(F.isnull("value"), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("value") == "", frequency).otherwise(0)).alias(
            "empty_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.when(F.isnotnull("value"), frequency)).alias("top_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def _unpivot_text_columns(feed: Feed, df: DataFrame) -> DataFrame:
    """Unpivot string columns to one row per value, plus a zero-weight row per column so empty feeds are still reported."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    names = F.lit(string_columns).cast("array<string>")
    values = F.array(
        *(F.col("`" + name.replace("`", "``") + "`") for name in string_columns)
    ).cast("array<string>")
    unpivot_expr = F.explode(F.map_from_arrays(names, values)).alias(
        "column_name", "value"
    )
    unpivoted_df = df.select(unpivot_expr, F.lit(1).alias("rows"))
    placeholders_df = (
        df.sparkSession.tvf.explode(names)
        .toDF("column_name")
        .withColumn("rows", F.lit(0))
    )
    return union_all([unpivoted_df, placeholders_df]).withColumn(
        "feed", F.lit(feed.name)
    )


def profile_properties(feeds: Feeds) -> DataFrame:
    """Count rows by feed, top-level JSON member and type. A member listed more than once for a feed has inconsistent types."""
    return (
        union_feeds(feeds, parse_tagged_members(F.col("properties")).alias("members"))
        .select("feed", F.inline(_deduplicate_map_entries(F.col("members"))))
        .groupBy(
            "feed",
            member_name(F.col("key")).alias("property"),
            member_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def _deduplicate_map_entries(members: Column) -> Column:
    """Return a map's entries, one per key. In the rare case of duplicate keys, sorting makes the duplicates adjacent."""
    entries = F.map_entries(members)
    keys = F.map_keys(members)
    next_keys = F.slice(F.sort_array(keys), 2, F.size(keys))
    last_per_key = F.zip_with(
        F.sort_array(entries),
        next_keys,
        lambda entry, next_key: F.when(~next_key.eqNullSafe(entry.key), entry),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), F.array_compact(last_per_key)
    ).otherwise(entries)


def feed_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every string column of all five feeds."""
    return profile_text_columns(read_feeds(spark, source))


def property_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the JSON keys and value types in the properties of purchases and custom events."""
    return profile_properties(read_feeds(spark, source, (PURCHASES, BEHAVIORS)))
