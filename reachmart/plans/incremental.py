"""Incremental loads that update stored tables from the deliveries they have not yet processed.

All tables track progress against one ledger (see ``sources.arrivals``), so after a run they reflect the same
rows, regardless of load times. Shuffle and write volume scale with the new rows, not with the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import event_date
from reachmart.marts.campaigns import (
    CAMPAIGN_AUDIENCE,
    CAMPAIGN_MART,
    sum_reach_counts,
    get_campaign_interactions,
    count_reach,
    score,
)
from reachmart.marts.users import SUM_COUNTS_SQL, USER_MART, build_user_mart
from reachmart.operators.skew import join_lookup
from reachmart.plans.refresh import count_rows
from reachmart.session import run_in_parallel, materialize
from reachmart.sources.arrivals import Arrivals, register_arrivals
from reachmart.sources.feeds import (
    REACH_FEEDS,
    USER_MART_FEEDS,
    Feed,
    Feeds,
    Source,
    select_raw_columns,
    require_columns,
)
from reachmart.sources.tables import Partitioning
from reachmart.sources.warehouse import LOCAL, Namespace, Warehouse, open_environment


def load_new_rows(arrivals: Arrivals, raw: Namespace) -> Feeds:
    """Append new rows to the raw tables, partitioned by event date, and return the stored tables.

    Late-arriving rows go to a new file in their event date's partition. Rows with an invalid time go to
    the ``unknown`` partition.
    """
    _require_raw_columns(arrivals.feeds)

    def load_feed(feed: Feed) -> DataFrame:
        table = raw.table(feed.raw_table, Partitioning("event_date", event_date()))
        if update := arrivals.update(table):
            update.append(
                select_raw_columns(feed, arrivals.lacking(update, [feed])[feed])
            )
        return table.read()

    return dict(
        zip(arrivals.feeds, run_in_parallel(raw.spark, load_feed, arrivals.feeds))
    )


def merge_user_mart(arrivals: Arrivals, processed: Namespace) -> DataFrame:
    """Append the counts of new rows to the stored user mart, which sums them, and return the mart."""
    mart_table = processed.table(USER_MART)
    if update := arrivals.update(mart_table):
        update.append(
            build_user_mart(arrivals.lacking(update, USER_MART_FEEDS)), SUM_COUNTS_SQL
        )
    return mart_table.read()


def merge_campaign_mart(arrivals: Arrivals, processed: Namespace) -> DataFrame:
    """Merge newly reached users into the stored campaign mart, rescale all scores, and return the mart.

    Distinct counts are not additive, so the underlying users are stored in ``campaign_audience``. If the mart
    is out of sync with that table, e.g. after a failure between the two writes, it is recomputed from the table.
    """
    audience_table = processed.table(CAMPAIGN_AUDIENCE)
    mart_table = processed.table(CAMPAIGN_MART)
    was_in_sync = mart_table.progress == audience_table.progress
    if audience_update := arrivals.update(audience_table):
        interactions_df = get_campaign_interactions(
            arrivals.lacking(audience_update, REACH_FEEDS)
        ).distinct()
        if audience_update.is_first:
            audience_update.replace(interactions_df)
        else:
            new_interactions_df = materialize(
                _find_new_interactions(
                    processed.without_erased(interactions_df), audience_table.read()
                )
            )
            audience_update.append(new_interactions_df)
            if was_in_sync:
                incremental_update = arrivals.update(mart_table)
                incremental_update.replace(
                    score(
                        sum_reach_counts(
                            incremental_update.with_stored(
                                count_reach(new_interactions_df)
                            )
                        )
                    )
                )
    if full_update := arrivals.update(mart_table):
        full_update.replace(score(count_reach(audience_table.read())))
    return mart_table.read()


def incremental_refresh(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update all seven tables with the data delivered since the last run and return their row counts."""
    env = open_environment(spark, environment, warehouse)
    arrivals = register_arrivals(spark, source, env.raw)
    _require_raw_columns(arrivals.feeds)
    step_namespaces = {
        load_new_rows: env.raw,
        merge_user_mart: env.processed,
        merge_campaign_mart: env.processed,
    }
    raw_feeds, user_mart_df, campaign_mart_df = run_in_parallel(
        spark, lambda step: step(arrivals, step_namespaces[step]), step_namespaces
    )
    raw_dfs = {feed.raw_table: df for feed, df in raw_feeds.items()}
    return count_rows(
        raw_dfs | {USER_MART: user_mart_df, CAMPAIGN_MART: campaign_mart_df}
    )


def _require_raw_columns(feeds: Feeds) -> None:
    for feed, df in feeds.items():
        require_columns(feed, df, feed.raw_columns)


def _find_new_interactions(
    interactions_df: DataFrame, audience_df: DataFrame
) -> DataFrame:
    """Return the interactions that are not yet in the audience table.

    The audience is first reduced with a semi join, which is applied during the scan if there are few interactions.
    """
    join_key = F.struct(*interactions_df.columns).alias("touch")
    incoming_df = materialize(interactions_df.select(join_key))
    existing_df = join_lookup(
        audience_df.select(join_key), incoming_df, ["touch"], "left_semi"
    )
    return incoming_df.join(existing_df, "touch", "left_anti").select("touch.*")
