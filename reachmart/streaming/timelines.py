"""Streaming event-time tables that handle late data: hourly counts, impression outcomes and sessions.

Spark's windowed operators either drop rows older than the watermark or keep all history in state. These
jobs are stateless instead. Each micro-batch appends a row for every hour, impression or session that it
changes, and the table merges those with its existing rows on read and during compaction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import HOUR, epoch_to_week_start
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.operators.as_of import as_of_join
from reachmart.operators.sessions import (
    build_activity_spans,
    merge_spans,
    merge_spans_sql,
)
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize
from reachmart.sources.feeds import (
    BEHAVIORS,
    CARD_FEEDS,
    CLICKS,
    IMPRESSIONS,
    REACH_FEEDS,
    Source,
    is_from_feed,
    union_feeds,
    union_all,
)
from reachmart.sources.tables import Partitioning, Table
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment
from reachmart.streaming.runner import (
    MicroBatch,
    StreamConfig,
    StreamJob,
    run_streams,
    stream_feeds,
)

CAMPAIGN_HOURLY = "campaign_hourly"
IMPRESSION_OUTCOMES = "impression_outcomes"
CLICK_TIMES = "impression_outcome_clicks"
APP_SESSIONS = "app_sessions"

CLICK_WINDOW = HOUR

_USER_CARD_KEYS = ["user_id", "content_card_id"]

_SUM_HOURLY_COUNTS_SQL = """
    SELECT campaign_id, hour_start, sum(sends) AS sends, sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM {rows} GROUP BY campaign_id, hour_start
"""
_FIRST_CLICKS_SQL = """
    SELECT event_id, user_id, content_card_id, time, min(click_time) AS click_time
    FROM {rows} GROUP BY event_id, user_id, content_card_id, time
"""


def _weekly_partitioning(epoch_column: str) -> Partitioning:
    return Partitioning("week", epoch_to_week_start(F.col(epoch_column)))


def _read_rows_near_events(
    table: Table, events_df: DataFrame, seconds_before: int, seconds_after: int
) -> DataFrame:
    """Read the rows that match an event's user and card and fall in an hour overlapping the window around it."""
    time = F.col("time")
    hours = F.sequence(
        F.floor((time - seconds_before) / HOUR), F.floor((time + seconds_after) / HOUR)
    )
    lookup_keys_df = materialize(
        events_df.select(*_USER_CARD_KEYS, F.explode(hours).alias("hour")).distinct()
    )
    weeks = _weekly_partitioning("time").labels_of(
        lookup_keys_df.select((F.col("hour") * HOUR).alias("time"))
    )
    stored_df = table.read_unfolded(weeks).withColumn("hour", F.floor(time / HOUR))
    return join_lookup(
        stored_df, lookup_keys_df, [*_USER_CARD_KEYS, "hour"], "left_semi"
    ).drop("hour")


def to_hourly_unit_counts(events_df: DataFrame) -> DataFrame:
    """Map unioned card events to the hourly table's schema, with a count of 1 in the column for each event's feed."""
    count_columns = [
        is_from_feed(feed).cast("long").alias(feed.label) for feed in CARD_FEEDS
    ]
    hour_start = F.col("time") - F.col("time") % HOUR
    return events_df.filter(all_not_null_with_valid_time("campaign_id")).select(
        "campaign_id", hour_start.alias("hour_start"), *count_columns
    )


def add_hourly_counts(batch: MicroBatch) -> None:
    """Aggregate a batch by campaign and event-time hour and append the counts."""
    if update := batch.update(CAMPAIGN_HOURLY, _weekly_partitioning("hour_start")):
        update.append(
            batch.rows.sparkSession.sql(_SUM_HOURLY_COUNTS_SQL, rows=batch.rows),
            _SUM_HOURLY_COUNTS_SQL,
        )


def match_impressions(batch: MicroBatch) -> None:
    """Record the first click within an hour after each impression, regardless of arrival order.

    Clicks are stored in a separate table. The batch's events are joined with each other and with stored events
    in the click window. Only new impressions and those matched to an earlier click than before are written.
    """
    events_df = materialize(batch.rows)
    clicks_df = events_df.filter(is_from_feed(CLICKS)).select(*_USER_CARD_KEYS, "time")
    impressions_df = events_df.filter(is_from_feed(IMPRESSIONS)).withColumn(
        "click_time", F.lit(None).cast("long")
    )
    if update := batch.update(CLICK_TIMES, _weekly_partitioning("time")):
        update.append(clicks_df.distinct())
    if update := batch.update(IMPRESSION_OUTCOMES, _weekly_partitioning("time")):
        if not update.is_first:
            stored_clicks_df = _read_rows_near_events(
                batch.namespace.table(CLICK_TIMES), impressions_df, 0, CLICK_WINDOW
            )
            impressions_df = union_all(
                [
                    impressions_df,
                    materialize(
                        _read_rows_near_events(update.table, clicks_df, CLICK_WINDOW, 0)
                    ),
                ]
            )
            clicks_df = clicks_df.unionByName(materialize(stored_clicks_df))
        first_click_time = F.least("click_time", "match.time")
        outcomes_df = (
            as_of_join(
                impressions_df, clicks_df, _USER_CARD_KEYS, CLICK_WINDOW, forward=True
            )
            .filter(
                is_from_feed(IMPRESSIONS)
                | ~first_click_time.eqNullSafe(F.col("click_time"))
            )
            .groupBy("event_id", *_USER_CARD_KEYS, "time")
            .agg(F.min(first_click_time).alias("click_time"))
        )
        update.append(outcomes_df, _FIRST_CLICKS_SQL)


def extend_sessions(batch: MicroBatch) -> None:
    """Sessionize a batch and append the result; the table merges it with overlapping or adjacent stored sessions."""
    if update := batch.update(APP_SESSIONS, _weekly_partitioning("session_end")):
        spans_df = build_activity_spans(batch.rows, [F.count("*").alias("event_rows")])
        update.append(merge_spans(spans_df), merge_spans_sql(["event_rows"]))


def stream_campaign_hourly(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update and return hourly send, impression and click counts per campaign."""
    processed = open_environment(spark, environment, warehouse).processed
    events_df = union_feeds(
        stream_feeds(spark, source, CARD_FEEDS, pace), "campaign_id", "time"
    )
    run_streams(
        [
            StreamJob(
                CAMPAIGN_HOURLY, to_hourly_unit_counts(events_df), add_hourly_counts
            )
        ],
        processed,
        pace,
    )
    return processed.read(CAMPAIGN_HOURLY)


def stream_impression_outcomes(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update and return impressions with the time of the first click within the next hour, if any."""
    processed = open_environment(spark, environment, warehouse).processed
    feeds = stream_feeds(spark, source, REACH_FEEDS, pace)
    events_df = union_feeds(feeds, "event_id", *_USER_CARD_KEYS, "time").filter(
        all_not_null_with_valid_time(*_USER_CARD_KEYS)
    )
    run_streams(
        [StreamJob(IMPRESSION_OUTCOMES, events_df, match_impressions)], processed, pace
    )
    return processed.read(IMPRESSION_OUTCOMES)


def stream_user_sessions(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally sessionize custom events and return users' app sessions, including open ones."""
    processed = open_environment(spark, environment, warehouse).processed
    events_df = stream_feeds(spark, source, [BEHAVIORS], pace)[BEHAVIORS].filter(
        all_not_null_with_valid_time("user_id")
    )
    run_streams(
        [StreamJob(APP_SESSIONS, events_df.select("user_id", "time"), extend_sessions)],
        processed,
        pace,
    )
    return processed.read(APP_SESSIONS)
