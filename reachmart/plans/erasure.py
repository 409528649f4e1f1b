"""Erase users who deleted their accounts from every table of an environment.

Their IDs are added to a suppression list that every later write to the environment checks, so no refresh, merge,
stream or export reintroduces them. The tables are then rewritten without them. Superseded folders that this
run wrote are deleted; those from earlier runs are reported, and the erasure is complete once the operator
has purged them (``python -m reachmart superseded``). Streaming checkpoints aren't modified.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmart.functions.identifiers import all_not_null
from reachmart.marts.campaigns import (
    CAMPAIGN_AUDIENCE,
    CAMPAIGN_MART,
    count_reach,
    score,
)
from reachmart.operators.skew import fits_broadcast
from reachmart.plans.refresh import (
    count_rows,
    publish_campaign_mart,
    rebuild_tables,
    get_refresh_tables,
)
from reachmart.session import run_in_parallel, materialize
from reachmart.sources.feeds import BEHAVIORS, Source, read_feed, read_feeds
from reachmart.sources.tables import Table, empty_dataframe
from reachmart.sources.warehouse import (
    LOCAL,
    Environment,
    Warehouse,
    has_user_identifier,
    open_environment,
    purge_superseded_folders,
)

DELETION_EVENT = "account_deleted"

logger = logging.getLogger(__name__)


def get_deleted_accounts(behaviors: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every account deletion among the custom events."""
    return behaviors.filter(
        (F.col("event_name") == DELETION_EVENT) & all_not_null("user_id")
    ).select("user_id")


def erase_users(users: DataFrame, environment: Environment) -> list[str]:
    """Remove ``users`` and previously erased users from all tables and exports, and rescore the campaigns.

    Returns the superseded folders that remain to be purged. The suppression list is stored first and every later
    step only removes rows, so an interrupted run is safe to retry. Streams and merges resume where they left off.
    """
    spark = environment.spark
    raw = environment.raw
    processed = environment.processed
    exports = environment.exports
    suppression_table = Table(spark, processed.erased_users)
    all_erased_users = (
        suppression_table.read().unionByName(users)
        if suppression_table.exists
        else users
    )
    requires_shuffle = not fits_broadcast(
        suppression_table.replace(all_erased_users.distinct()).read()
    )

    tables = [
        table
        for table in raw.tables() + processed.tables()
        if table.location != suppression_table.location
    ]
    pii_tables = [
        table
        for table in tables
        if table.exists and has_user_identifier(table.schema.names)
    ]
    run_in_parallel(
        spark,
        lambda table: table.rewrite(
            processed.without_erased, rebalance=requires_shuffle
        ),
        pii_tables,
    )
    exports.replace(
        {
            name: df
            for name in exports.names()
            if has_user_identifier((df := exports.read(name)).columns)
        }
    )

    mart = processed.table(CAMPAIGN_MART)
    audience = processed.table(CAMPAIGN_AUDIENCE)
    if mart.progress and audience.exists:
        mart.replace(score(count_reach(audience.read())), audience.progress)
    elif mart.exists:
        publish_campaign_mart(raw, processed, must_scale=False)

    if remaining_folders := purge_superseded_folders(environment.stores()):
        logger.warning(
            "%d superseded folders of earlier runs may still hold erased users",
            len(remaining_folders),
        )
    return remaining_folders


def erase_deleted_accounts(
    spark: SparkSession, source: Source, warehouse: Warehouse, environment: str = LOCAL
) -> DataFrame:
    """Permanently erase deleted accounts, and report the row counts of raw tables and marts before and after."""
    target_env = open_environment(spark, environment, warehouse)

    def count_table_rows(count_col: str) -> DataFrame:
        if not (
            tables := {
                name: table.read()
                for name, table in get_refresh_tables(target_env).items()
                if table.exists
            }
        ):
            return empty_dataframe(
                spark, StructType.fromDDL(f"table_name string, {count_col} long")
            )
        return count_rows(tables, count_col)

    counts_before = materialize(count_table_rows("rows_before"))
    erase_users(get_deleted_accounts(read_feed(spark, source, BEHAVIORS)), target_env)
    return counts_before.join(count_table_rows("rows_after"), "table_name")


def user_erasure(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the seven tables, erase the deleted accounts from them, and report row counts before and after."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rebuild_tables(
        read_feeds(spark, source),
        open_environment(spark, environment, warehouse),
        must_scale=False,
    )
    return erase_deleted_accounts(spark, source, warehouse, environment)
