"""Read-only comparisons of stored tables with each other and with the sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null
from reachmart.marts.users import COUNT_COLUMNS, USER_MART, build_user_mart
from reachmart.plans.landing import read_landed
from reachmart.sources.feeds import USER_MART_FEEDS, Feed, Feeds, Source, read_feeds
from reachmart.sources.warehouse import (
    LOCAL,
    PRODUCTION,
    Environment,
    Warehouse,
    open_environment,
)


def with_change_type(
    before: DataFrame, after: DataFrame, key: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Mark each row of ``after`` as ``inserted``, ``updated`` or ``unchanged`` in the column ``change``."""
    previous_values = before.select(
        key.alias("_key"), F.struct(*value_cols).alias("_earlier")
    )
    change_type = (
        F.when(F.isnull("_earlier"), "inserted")
        .when(F.col("_earlier") == F.struct(*value_cols), "unchanged")
        .otherwise("updated")
    )
    return (
        after.withColumn("_key", key)
        .join(previous_values, "_key", "left")
        .select(*after.columns, change_type.alias("change"))
    )


def _align_user_marts(**marts: DataFrame) -> DataFrame:
    """Full outer join two user marts on ``user_id``, with each mart's counts in a struct named after its keyword."""
    left, right = (
        mart.select("user_id", F.struct(*COUNT_COLUMNS).alias(name))
        for name, mart in marts.items()
    )
    return left.join(right, "user_id", "full")


def diff_user_marts(production: DataFrame, development: DataFrame) -> DataFrame:
    """Return one row per non-null ``user_id`` and metric on which the two marts differ."""
    comparisons = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col("production")[metric].alias("production_value"),
            F.col("development")[metric].alias("development_value"),
        )
        for metric in COUNT_COLUMNS
    ]
    return (
        _align_user_marts(production=production, development=development)
        .filter(all_not_null("user_id"))
        .select("user_id", F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("production_value", "development_value"))
    )


def reconcile_row_counts(feeds: Feeds, environment: Environment) -> DataFrame:
    """Report each feed's row counts in the source, raw layer and user mart, and its missing or undercounted users."""
    landed = read_landed(environment.raw, USER_MART_FEEDS)
    user_counts = _align_user_marts(
        source=build_user_mart(feeds), mart=environment.processed.read(USER_MART)
    )

    def summarize_feed(feed: Feed) -> Column:
        source_count = F.col("source")[feed.count_column]
        mart_count = F.col("mart")[feed.count_column]
        return F.struct(
            F.lit(feed.name).alias("feed"),
            F.coalesce(F.sum(source_count), F.lit(0)).alias("source_rows"),
            landed[feed].agg(F.count("*")).scalar().alias("landed_rows"),
            F.coalesce(F.sum(mart_count), F.lit(0)).alias("mart_total"),
            F.count_if(
                all_not_null("user_id") & source_count.isNotNull() & mart_count.isNull()
            ).alias("users_missing"),
            F.count_if(mart_count < source_count).alias("users_behind"),
        )

    return user_counts.agg(
        F.array(*map(summarize_feed, USER_MART_FEEDS)).alias("feeds")
    ).select(F.inline("feeds"))


def audit_environment(
    spark: SparkSession, source: Source, warehouse: Warehouse, environment: str = LOCAL
) -> DataFrame:
    """Reconcile an environment's published raw layer and user mart with the feeds."""
    return reconcile_row_counts(
        read_feeds(spark, source, USER_MART_FEEDS),
        open_environment(spark, environment, warehouse),
    )


def diff_environments(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """List the values that differ between the published production and local user marts."""
    production, local = (
        open_environment(spark, name, warehouse).processed
        for name in (PRODUCTION, LOCAL)
    )
    return diff_user_marts(production.read(USER_MART), local.read(USER_MART))
