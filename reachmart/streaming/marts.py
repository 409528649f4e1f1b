"""Streaming updates to the user mart, campaign mart and send profile between batch refreshes.

Counts are added incrementally to the stored table. IDs are deduplicated in Spark's state store, which
turns distinct counts into plain counts, so a micro-batch never has to read earlier events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.marts.campaigns import (
    CAMPAIGN_AUDIENCE,
    CAMPAIGN_MART,
    sum_reach_counts,
    get_campaign_interactions,
    count_reach,
    score,
)
from reachmart.marts.users import (
    SUM_COUNTS_SQL,
    USER_MART,
    sum_user_counts,
    to_unit_counts,
)
from reachmart.session import run_in_parallel, materialize
from reachmart.sources.feeds import (
    REACH_FEEDS,
    SENDS,
    USER_MART_FEEDS,
    Source,
    require_columns,
)
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment
from reachmart.streaming.runner import (
    MicroBatch,
    StreamConfig,
    StreamJob,
    run_streams,
    stream_feeds,
)

SEND_PROFILE = "send_profile"

_DISTINCT_METRICS = {"user_id": "unique_user_count", "device_id": "unique_device_id"}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines
    them on the map side. A row is new if all of its occurrences have the same batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def add_user_counts(batch: MicroBatch) -> None:
    """Append one row of counts per user in the batch; the mart sums it with that user's existing rows."""
    if update := batch.update(USER_MART):
        update.append(sum_user_counts(batch.rows), SUM_COUNTS_SQL)


def add_campaign_reach(batch: MicroBatch) -> None:
    """Add newly reached users to the mart and rescore all campaigns, since one user can change the scaling bounds.

    The users are also stored in ``campaign_audience``, which is used to recompute the mart after a user erasure.
    """
    # Spark commits a batch's state only when the batch is evaluated, so materialize replayed batches too.
    new_audience_df = materialize(batch.namespace.without_erased(batch.rows))
    writers = {
        CAMPAIGN_AUDIENCE: lambda update: update.append(new_audience_df),
        CAMPAIGN_MART: lambda update: update.replace(
            score(sum_reach_counts(update.with_stored(count_reach(new_audience_df))))
        ),
    }
    updates = {name: update for name in writers if (update := batch.update(name))}
    run_in_parallel(
        batch.namespace.spark, lambda name: writers[name](updates[name]), updates
    )


def build_profile_increments(sends_df: DataFrame) -> DataFrame:
    """Return a stream with one ``metric`` row for each send and each previously unseen user or device ID."""
    require_columns(SENDS, sends_df, _DISTINCT_METRICS)
    ids_df = (
        sends_df.select(*_DISTINCT_METRICS)
        .toDF(*_DISTINCT_METRICS.values())
        .unpivot([], None, "metric", "id")
    )
    return (
        deduplicate_stream(ids_df.dropna())
        .select("metric")
        .unionByName(sends_df.select(F.lit("row_count").alias("metric")))
    )


def add_to_send_profile(batch: MicroBatch) -> None:
    """Add a batch of increments to the stored single-row profile."""
    metrics = ["row_count", *_DISTINCT_METRICS.values()]
    batch_counts_df = materialize(
        batch.rows.agg(
            *(F.count_if(F.col("metric") == name).alias(name) for name in metrics)
        )
    )
    if update := batch.update(SEND_PROFILE):
        update.replace(
            update.with_stored(batch_counts_df).agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
        )


def stream_user_mart(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update the user mart from incoming events and return it."""
    processed = open_environment(spark, environment, warehouse).processed
    counts_df = to_unit_counts(stream_feeds(spark, source, USER_MART_FEEDS, pace))
    run_streams([StreamJob(USER_MART, counts_df, add_user_counts)], processed, pace)
    return processed.read(USER_MART)


def stream_campaign_mart(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update the campaign mart with exact reach and return it. Scores that can't be scaled stay null."""
    processed = open_environment(spark, environment, warehouse).processed
    new_interactions_df = deduplicate_stream(
        get_campaign_interactions(stream_feeds(spark, source, REACH_FEEDS, pace))
    )
    run_streams(
        [StreamJob(CAMPAIGN_MART, new_interactions_df, add_campaign_reach)],
        processed,
        pace,
    )
    return processed.read(CAMPAIGN_MART)


def stream_send_profile(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update and return the send feed's row, distinct user and distinct device counts."""
    processed = open_environment(spark, environment, warehouse).processed
    increments_df = build_profile_increments(
        stream_feeds(spark, source, [SENDS], pace)[SENDS]
    )
    run_streams(
        [StreamJob(SEND_PROFILE, increments_df, add_to_send_profile)], processed, pace
    )
    return processed.read(SEND_PROFILE)
