"""Dry runs that test a load, a merge or a logic change against the real feeds before rollout.

Each uses its own scratch warehouse. Most first publish the tables as of ``last_refresh``, then
run the job under test against the current feeds and report what changed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import event_date
from reachmart.marts.campaigns import REACH_COLUMNS
from reachmart.marts.users import (
    COUNT_COLUMNS,
    USER_MART,
    anonymous_key,
    build_user_mart,
)
from reachmart.plans.audit import (
    diff_user_marts,
    reconcile_row_counts,
    with_change_type,
)
from reachmart.plans.incremental import (
    load_new_rows,
    merge_campaign_mart,
    merge_user_mart,
)
from reachmart.plans.landing import land_feeds
from reachmart.plans.refresh import (
    count_rows,
    publish_user_mart,
    read_refresh_tables,
    rebuild_tables,
)
from reachmart.session import run_in_parallel
from reachmart.sources.arrivals import register_load_times
from reachmart.sources.feeds import (
    REACH_FEEDS,
    USER_MART_FEEDS,
    Feeds,
    Source,
    filter_loaded_before,
    read_feeds,
    union_feeds,
    union_all,
)
from reachmart.sources.warehouse import LOCAL, PRODUCTION, Warehouse, open_environment

LAST_REFRESH = datetime(2025, 3, 23)


def refresh_two_environments(
    spark: SparkSession, source: Source, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Refresh production as of ``last_refresh`` and local as of now, and return table row counts for both."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, source)
    prod_env, local_env = (
        open_environment(spark, name, warehouse) for name in (PRODUCTION, LOCAL)
    )
    rebuild_tables(filter_loaded_before(feeds, last_refresh), prod_env)
    rebuild_tables(feeds, local_env)
    return union_all(
        count_rows(read_refresh_tables(env)).select(
            F.lit(env.name).alias("environment"), "*"
        )
        for env in (prod_env, local_env)
    )


def raw_layer_incremental_load(
    spark: SparkSession, source: Source, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Append rows loaded since ``last_refresh`` to the raw layer, and count rows per feed and event date before and after."""
    raw = open_environment(spark).raw
    feeds = read_feeds(spark, source)
    event_date_col = event_date().alias("event_date")

    def load_and_tag(input_feeds: Feeds, is_after: bool) -> DataFrame:
        return union_feeds(
            load_new_rows(register_load_times(input_feeds, raw), raw),
            event_date_col,
            F.lit(is_after).alias("is_after"),
        )

    before_df = load_and_tag(filter_loaded_before(feeds, last_refresh), False)
    after_df = load_and_tag(feeds, True)
    return (
        before_df.unionByName(after_df)
        .groupBy("feed", "event_date")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
        )
    )


def user_mart_upsert(
    spark: SparkSession, source: Source, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Merge the rows loaded since ``last_refresh`` into the user mart, and label each row with its change type."""
    env = open_environment(spark)
    feeds = read_feeds(spark, source, USER_MART_FEEDS)
    before_df = merge_user_mart(
        register_load_times(filter_loaded_before(feeds, last_refresh), env.raw),
        env.processed,
    )
    after_df = merge_user_mart(register_load_times(feeds, env.raw), env.processed)
    return with_change_type(
        before_df, after_df, F.struct("user_id", anonymous_key()), COUNT_COLUMNS
    )


def campaign_mart_upsert(
    spark: SparkSession, source: Source, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Merge the rows loaded since ``last_refresh`` into the campaign mart, and flag campaigns whose reach changed."""
    env = open_environment(spark)
    feeds = read_feeds(spark, source, REACH_FEEDS)
    before_df = merge_campaign_mart(
        register_load_times(filter_loaded_before(feeds, last_refresh), env.raw),
        env.processed,
    )
    after_df = merge_campaign_mart(register_load_times(feeds, env.raw), env.processed)
    return with_change_type(before_df, after_df, F.col("campaign_id"), REACH_COLUMNS)


def mart_reconciliation(
    spark: SparkSession, source: Source, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Publish the raw layer and user mart as of ``last_refresh``, and reconcile row counts against the current feeds."""
    env = open_environment(spark)
    feeds = read_feeds(spark, source, USER_MART_FEEDS)
    land_feeds(filter_loaded_before(feeds, last_refresh), env.raw)
    publish_user_mart(env.raw, env.processed)
    return reconcile_row_counts(feeds, env)


def mart_environment_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user mart values that would change if redelivered events were deduplicated."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, source, USER_MART_FEEDS)
    feeds_by_env = {
        PRODUCTION: feeds,
        LOCAL: {
            feed: df.select("event_id", "user_id").distinct()
            for feed, df in feeds.items()
        },
    }

    def publish_mart(env_name: str) -> DataFrame:
        mart_table = open_environment(spark, env_name, warehouse).processed.table(
            USER_MART
        )
        return mart_table.replace(build_user_mart(feeds_by_env[env_name])).read()

    return diff_user_marts(*run_in_parallel(spark, publish_mart, (PRODUCTION, LOCAL)))
