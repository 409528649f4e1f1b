"""The weekly refresh and its steps: land the feeds, publish both marts and record run metrics.

Each table is overwritten independently and atomically, so an interrupted refresh can safely be rerun.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmart.marts.campaigns import (
    CAMPAIGN_MART,
    get_campaign_interactions,
    compute_exact_reach,
    score,
    compute_score_bounds,
)
from reachmart.marts.profiles import (
    SEND_PROFILE_STEP,
    USER_MART_STEP,
    unpivot_metrics,
    profile_sends,
    profile_user_mart,
)
from reachmart.marts.users import USER_MART, build_user_mart
from reachmart.plans.history import RUN_METRICS, RUN_TABLE_SIZES, record_metrics
from reachmart.plans.landing import land_feeds, read_landed
from reachmart.session import (
    build_aggregate_pushdown_session,
    run_in_parallel,
    materialize,
)
from reachmart.sources.exports import Exports
from reachmart.sources.feeds import (
    ALL_FEEDS,
    REACH_FEEDS,
    SENDS,
    USER_MART_FEEDS,
    Feeds,
    Source,
    read_feeds,
    union_all,
)
from reachmart.sources.tables import MissingTableError, Table, empty_dataframe
from reachmart.sources.warehouse import (
    LOCAL,
    Environment,
    Namespace,
    Warehouse,
    open_environment,
)

TABLE_ROWS_STEP = "table_rows"
MART_FEEDS = {USER_MART: USER_MART_FEEDS, CAMPAIGN_MART: REACH_FEEDS}

logger = logging.getLogger(__name__)


class UnscalableScoresError(ValueError):
    """Raised when campaigns have fewer than two distinct scores, so min-max scaling is undefined."""


def publish_user_mart(raw: Namespace, processed: Namespace) -> DataFrame:
    """Rebuild the user mart from the raw layer and return the stored table."""
    return (
        processed.table(USER_MART)
        .replace(build_user_mart(read_landed(raw, USER_MART_FEEDS)))
        .read()
    )


def publish_campaign_mart(
    raw: Namespace, processed: Namespace, must_scale: bool = True
) -> DataFrame:
    """Rebuild the campaign mart from the raw layer and return the stored table.

    Scores that can't be scaled indicate bad input. Unless ``must_scale`` is False, they raise
    ``UnscalableScoresError`` and the existing mart is left unchanged.
    """
    reach_df = materialize(
        compute_exact_reach(get_campaign_interactions(read_landed(raw, REACH_FEEDS)))
    )
    if must_scale and not (bounds := compute_score_bounds(reach_df).first()).scalable:
        raise UnscalableScoresError(
            f"{CAMPAIGN_MART} needs two different scores, but found {bounds.asDict()}"
        )
    return processed.table(CAMPAIGN_MART).replace(score(reach_df)).read()


def publish_marts(
    raw: Namespace,
    processed: Namespace,
    marts: Sequence[str] = tuple(MART_FEEDS),
    must_scale: bool = True,
) -> dict[str, DataFrame]:
    """Rebuild the given marts from the raw layer only. Fails before any write if a raw table is missing."""
    if unknown_marts := set(marts) - MART_FEEDS.keys():
        raise ValueError(
            f"Unknown marts {sorted(unknown_marts)}; choose from {', '.join(MART_FEEDS)}"
        )
    required_tables = sorted(
        {feed.raw_table for mart in marts for feed in MART_FEEDS[mart]}
    )
    if missing_tables := [
        name for name in required_tables if not raw.table(name).exists
    ]:
        raise MissingTableError(f"{raw.location} lacks {', '.join(missing_tables)}")

    def publish_mart(mart: str) -> DataFrame:
        if mart == USER_MART:
            return publish_user_mart(raw, processed)
        return publish_campaign_mart(raw, processed, must_scale)

    return dict(zip(marts, run_in_parallel(raw.spark, publish_mart, marts)))


def rebuild_tables(
    feeds: Feeds, environment: Environment, must_scale: bool = True
) -> None:
    """Overwrite an environment's five raw tables, then rebuild both marts from them."""
    land_feeds(feeds, environment.raw)
    publish_marts(environment.raw, environment.processed, must_scale=must_scale)
    logger.info("Rebuilt the raw layer and both marts in %s", environment.name)


def get_refresh_tables(environment: Environment) -> dict[str, Table]:
    """Return the seven tables that a refresh writes, keyed by name."""
    raw_tables = {
        feed.raw_table: environment.raw.table(feed.raw_table) for feed in ALL_FEEDS
    }
    return raw_tables | {mart: environment.processed.table(mart) for mart in MART_FEEDS}


def read_refresh_tables(environment: Environment) -> dict[str, DataFrame]:
    """Read each table returned by ``get_refresh_tables``."""
    tables = get_refresh_tables(environment)
    return dict(
        zip(tables, run_in_parallel(environment.spark, Table.read, tables.values()))
    )


def count_rows(
    table_dfs: Mapping[str, DataFrame],
    count_column: str = "row_count",
    separately: bool = False,
) -> DataFrame:
    """Return the row count for each ``table_name``. Parquet provides this without reading any column.

    By default all tables are counted in one pass. Set ``separately`` for tables read through
    ``build_aggregate_pushdown_session``, where counts come from the Parquet footers without a scan.
    """
    if separately:
        # A pushed-down count is null for an empty table. Spark assumes counts are non-null and optimizes away a bare zeroifnull.
        row_count = F.zeroifnull(F.nullifzero(F.count("*"))).alias(count_column)
        return union_all(
            df.agg(F.lit(name).alias("table_name"), row_count)
            for name, df in table_dfs.items()
        )
    tagged_df = union_all(
        df.select(F.lit(name).alias("table_name")) for name, df in table_dfs.items()
    )
    counts_df = tagged_df.agg(
        *(F.count_if(F.col("table_name") == name).alias(name) for name in table_dfs)
    )
    return counts_df.unpivot([], list(table_dfs), "table_name", count_column)


def refresh(feeds: Feeds, environment: Environment, run_id: str) -> DataFrame:
    """Rebuild all seven tables, record the run's metrics under ``run_id`` and return the metrics."""
    send_profile_df = profile_sends(feeds[SENDS])
    rebuild_tables(feeds, environment)
    table_dfs = read_refresh_tables(environment)
    user_profile_df = profile_user_mart(table_dfs[USER_MART])
    metrics_by_table = {
        RUN_METRICS: unpivot_metrics(SEND_PROFILE_STEP, send_profile_df).union(
            unpivot_metrics(USER_MART_STEP, user_profile_df)
        ),
        RUN_TABLE_SIZES: count_rows(table_dfs)
        .toDF("metric", "value")
        .withColumn("step", F.lit(TABLE_ROWS_STEP)),
    }

    def write_metrics(table_name: str) -> DataFrame:
        metrics_df = metrics_by_table[table_name].withColumn("run_id", F.lit(run_id))
        return (
            record_metrics(metrics_df, [run_id], environment.processed, table_name)
            .read([run_id])
            .drop("run_id")
        )

    return union_all(
        run_in_parallel(environment.spark, write_metrics, metrics_by_table)
    )


def weekly_refresh(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run a full refresh in one environment and return the send and user mart profiles and table row counts.

    Schedule it for Sundays at 00:00 UTC. ``run_id`` defaults to the current UTC date.
    """
    env = open_environment(spark, environment, warehouse)
    return refresh(
        read_feeds(spark, source), env, run_id or datetime.now(UTC).date().isoformat()
    )


def user_mart_publish(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    raw: str | None = None,
    processed: str | None = None,
) -> DataFrame:
    """Land all five feeds, publish the user mart from the raw tables and return it."""
    env = open_environment(spark, environment, warehouse, raw, processed)
    land_feeds(read_feeds(spark, source), env.raw)
    return publish_user_mart(env.raw, env.processed)


def campaign_mart_publish(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    raw: str | None = None,
    processed: str | None = None,
) -> DataFrame:
    """Land impressions and clicks, publish the campaign mart from the raw tables and return it."""
    env = open_environment(spark, environment, warehouse, raw, processed)
    land_feeds(read_feeds(spark, source, REACH_FEEDS), env.raw)
    return publish_campaign_mart(env.raw, env.processed)


def rebuild_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    environment: str = LOCAL,
    raw: str | None = None,
    processed: str | None = None,
    marts: Sequence[str] = tuple(MART_FEEDS),
) -> DataFrame:
    """Rebuild the marts from the existing raw layer, regardless of which job loaded it, and return their union."""
    env = open_environment(spark, environment, warehouse, raw, processed)
    mart_dfs = publish_marts(env.raw, env.processed, marts)
    return union_all(
        df.select(F.lit(mart).alias("table_name"), "*") for mart, df in mart_dfs.items()
    )


def refresh_and_export(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the seven tables, export them as plain Parquet, and return the row counts an external reader sees.

    Each is exported to ``<warehouse>/<dev or prod>_exports/<table>``. No export changes unless the whole run succeeds.
    """
    env = open_environment(spark, environment, warehouse)
    rebuild_tables(read_feeds(spark, source), env)
    env.exports.replace(table_dfs := read_refresh_tables(env))
    export_reader = Exports(
        build_aggregate_pushdown_session(spark), env.exports.location
    )
    exported_dfs = run_in_parallel(
        spark, lambda name: export_reader.read(name, StructType()), table_dfs
    )
    counts_df = materialize(
        count_rows(dict(zip(table_dfs, exported_dfs)), separately=True)
    )
    # A union uses the session of its left operand, so this binds the result to the caller's session.
    return empty_dataframe(spark, counts_df.schema).union(counts_df)


def user_mart_statistics(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Profile an environment's published user mart, which must exist and is not modified.

    If no warehouse is given, the mart is first built from ``source`` in a scratch warehouse.
    """
    mart_table = open_environment(spark, environment, warehouse).processed.table(
        USER_MART
    )
    if warehouse is None:
        mart_table.replace(build_user_mart(read_feeds(spark, source, USER_MART_FEEDS)))
    return profile_user_mart(mart_table.read())
