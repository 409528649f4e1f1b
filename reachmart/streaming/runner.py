"""Run streaming queries that write to tables with exactly-once semantics.

Spark replays the last micro-batch after a restart. To make writes idempotent, each table records
the stream ID and batch ID atomically with the data, and batches already committed are skipped.

No stream sets a watermark: results must match the batch jobs no matter how late a row arrives.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachmart.session import run_in_parallel
from reachmart.sources.feeds import Feed, Feeds, Source, stream_feed
from reachmart.sources.tables import Partitioning, Update, empty_dataframe
from reachmart.sources.warehouse import Namespace


class CheckpointMismatchError(RuntimeError):
    """Raised when a table's committed batches don't match the stream's checkpoint."""


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and checkpoint settings for a stream.

    The stream triggers every ``interval`` until stopped. Without one, it processes the available data and exits.
    ``generation`` names the checkpoint. Changing it rebuilds the tables from the start of the feeds.
    """

    interval: str | None = None
    max_batch_bytes: int = 256 * 2**30
    generation: str = "main"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger and the metadata needed to write them idempotently. Spark batch IDs start at 0."""

    rows: DataFrame
    namespace: Namespace
    stream_id: str
    number: int

    def update(
        self, table_name: str, partitioning: Partitioning | None = None
    ) -> Update | None:
        """Start a table update for this batch, or return None if the batch is already committed to the table."""
        table = self.namespace.table(table_name, partitioning)
        last_batch_id = (
            table.progress.get("batch")
            if table.progress.get("stream") == self.stream_id
            else None
        )
        if last_batch_id is not None and last_batch_id >= self.number:
            return None
        if self.number > 0 and last_batch_id != self.number - 1:
            raise CheckpointMismatchError(
                f"Another job has replaced {table.location}; restart the stream under a new generation"
            )
        return Update(
            table,
            {"stream": self.stream_id, "batch": self.number},
            is_first=self.number <= 0,
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches to the table ``name``."""

    name: str
    rows: DataFrame
    apply: Callable[[MicroBatch], None]

    def start(self, namespace: Namespace, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query, or resume it from the checkpoint in its table's directory."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(MicroBatch(batch_df, namespace, stream_id, batch_id))

        trigger = (
            {"processingTime": config.interval}
            if config.interval
            else {"availableNow": True}
        )
        checkpoint_path = (
            f"{namespace.location}/{self.name}/_checkpoints/{config.generation}"
        )
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_path)


def stream_feeds(
    spark: SparkSession, source: Source, feeds: Sequence[Feed], config: StreamConfig
) -> Feeds:
    """Open each feed as a streaming DataFrame."""
    streams = run_in_parallel(
        spark,
        lambda feed: stream_feed(spark, source, feed, config.max_batch_bytes),
        feeds,
    )
    return dict(zip(feeds, streams))


def run_streams(
    jobs: Sequence[StreamJob], namespace: Namespace, config: StreamConfig
) -> None:
    """Run the jobs concurrently until all have terminated. If one fails, stop the others."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(namespace, config))
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    for job, query in zip(jobs, queries):
        # Feeds with no files yet never trigger a batch, so create an empty table for downstream readers.
        if not namespace.table(job.name).exists:
            job.apply(
                MicroBatch(
                    empty_dataframe(namespace.spark, job.rows.schema),
                    namespace,
                    query.id,
                    number=-1,
                )
            )
