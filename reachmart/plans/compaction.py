"""Compact the small files that incremental loads leave in the raw layer, without changing the data.

Each table is published atomically and keeps its load progress, so an interrupted run loses nothing and later
loads resume where they left off.
"""

import logging
import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import event_date
from reachmart.session import run_in_parallel
from reachmart.sources.feeds import ALL_FEEDS, Feed, union_all
from reachmart.sources.tables import Table
from reachmart.sources.warehouse import (
    LOCAL,
    Warehouse,
    open_environment,
    purge_superseded_folders,
)

# A partition needs compaction if it has more than 1 + (partition bytes // MIN_FILE_BYTES) files.
MIN_FILE_BYTES = 32 * 2**20

# The target file size is this multiple of the minimum, because rows compress better once they are merged.
_PLANNED_SIZES = 4

_FILE_METRICS = ("files_before", "files_after", "bytes_after")

logger = logging.getLogger(__name__)


def get_partition_sizes(
    table: Table, partitions: Collection[str | None] | None = None
) -> DataFrame:
    """Return ``files`` and ``bytes`` for all or the given partitions. ``partition`` is null if unpartitioned."""
    return (
        table.files(partitions)
        .groupBy("partition")
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def compact(
    table: Table, min_file_bytes: int = MIN_FILE_BYTES
) -> tuple[list[Row], list[Row]]:
    """Rewrite the partitions that need compaction, using one task per output file.

    Returns the ``get_partition_sizes`` rows before and after. Listing files costs one task per folder, so only
    rewritten partitions are measured again.
    """
    sizes_before = sizes = get_partition_sizes(table).collect()
    while target_file_counts := _plan_file_counts(sizes, min_file_bytes):
        table.rewrite(
            lambda df: _repartition_for_files(df, target_file_counts),
            target_file_counts,
        )
        sizes = [
            size for size in sizes if size.partition not in target_file_counts
        ] + get_partition_sizes(table, target_file_counts).collect()
    return sizes_before, sizes


def _plan_file_counts(sizes: list[Row], min_file_bytes: int) -> dict[str | None, int]:
    """Return the target file count for each partition that needs compaction."""
    return {
        partition: math.ceil(size_bytes / (_PLANNED_SIZES * min_file_bytes))
        for partition, num_files, size_bytes in sizes
        if num_files > 1 + size_bytes // min_file_bytes
    }


def _repartition_for_files(
    df: DataFrame, target_file_counts: dict[str | None, int]
) -> DataFrame:
    """Distribute each table partition's rows across as many tasks as its target file count."""
    if None in target_file_counts:
        return df.repartition(target_file_counts[None])
    partition_col = F.col(df.columns[-1])
    num_files = F.map_from_arrays(
        F.lit(list(target_file_counts)), F.lit(list(target_file_counts.values()))
    )[partition_col]
    file_index = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_files)
    return df.repartition(sum(target_file_counts.values()), partition_col, file_index)


def _build_file_metrics(
    spark: SparkSession, sizes_before: list[Row], sizes_after: list[Row]
) -> DataFrame:
    """Convert the sizes returned by ``compact`` to metric rows to be summed by ``event_date``."""
    records = [
        {"partition": partition, "files_before": num_files}
        for partition, num_files, _ in sizes_before
    ]
    records += [
        {"partition": partition, "files_after": num_files, "bytes_after": size_bytes}
        for partition, num_files, size_bytes in sizes_after
    ]
    schema = pa.schema(
        {"partition": pa.string()} | dict.fromkeys(_FILE_METRICS, pa.int64())
    )
    metrics = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return metrics.select(
        F.col("partition").try_cast("date").alias("event_date"), *_FILE_METRICS
    )


def compact_raw_layer(
    spark: SparkSession, warehouse: Warehouse, environment: str = LOCAL
) -> DataFrame:
    """Compact an environment's raw tables, and report daily row, user and file counts.

    A table that isn't partitioned by date is reported under a null date. Superseded files are deleted if this
    run wrote them; ``python -m reachmart superseded`` lists those from earlier runs.
    """
    raw = open_environment(spark, environment, warehouse).raw

    def compact_feed(feed: Feed) -> DataFrame:
        table = raw.table(feed.raw_table)
        sizes_before, sizes_after = compact(table)
        if remaining_folders := purge_superseded_folders([table]):
            logger.warning(
                "%d superseded folders of earlier runs remain in %s",
                len(remaining_folders),
                table.location,
            )
        partition_date = F.when(F.lit(bool(table.partitions)), event_date()).alias(
            "event_date"
        )
        counts = F.count("*").alias("row_count"), F.count_distinct("user_id").alias(
            "unique_user_count"
        )
        metric_dfs = table.read().groupBy(partition_date).agg(
            *counts
        ), _build_file_metrics(spark, sizes_before, sizes_after)
        return union_all(metric_dfs).withColumn("feed", F.lit(feed.name))

    metric_cols = "row_count", "unique_user_count", *_FILE_METRICS
    by_feed_and_date = union_all(
        run_in_parallel(spark, compact_feed, ALL_FEEDS)
    ).groupBy("feed", "event_date")
    return by_feed_and_date.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )
