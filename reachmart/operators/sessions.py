"""Sessionization by merging time spans.

Events less than one gap apart always share a session, so they are first aggregated into gap-sized
time buckets on the map side. The subsequent window processes at most 48 rows per user and day,
regardless of how many events the user has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.clock import MINUTE

SESSION_GAP = 30 * MINUTE


def build_activity_spans(
    events: DataFrame, counters: Sequence[Column], gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate events into partial sessions: ``user_id, session_start, session_end, *counters``."""
    time_buckets = events.groupBy(
        "user_id", F.floor(F.col("time") / (gap + 1)).alias("_slot")
    )
    return time_buckets.agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        *counters,
    ).drop("_slot")


def merge_spans_sql(counters: Sequence[str], gap: int = SESSION_GAP) -> str:
    """Build a query over ``{rows}`` that merges a user's spans at most ``gap`` seconds apart and sums their counters.

    Sessions are spans themselves, so the same query can merge late-arriving events into a stored session table.
    """
    counter_sums = "".join(f", sum({counter}) AS {counter}" for counter in counters)
    window_spec = "PARTITION BY user_id ORDER BY session_start"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""
        SELECT user_id, min(session_start) AS session_start, max(session_end) AS session_end{counter_sums}
        FROM (
            SELECT *, count_if(pause > {gap}) OVER ({window_spec}) AS session
            FROM (SELECT *, session_start - max(session_end) OVER ({window_spec} {preceding_frame}) AS pause FROM {{rows}})
        )
        GROUP BY user_id, session
    """


def merge_spans(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge spans into sessions; see ``merge_spans_sql``."""
    counters = [
        column
        for column in spans.columns
        if column not in ("user_id", "session_start", "session_end")
    ]
    return spans.sparkSession.sql(merge_spans_sql(counters, gap), rows=spans)
