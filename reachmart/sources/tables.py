"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed run would
destroy the table. Instead, each write goes to a new directory and is then committed by a numbered JSON
manifest that lists the table's directories::

    user_clicks/
        _versions/0000000002.json
        _data/write=0-3f1c.../event_date=2025-03-02/part-*.parquet

The manifest also records the writer's progress through its input. Because data and progress are committed
together, a retried job knows exactly what is already in the table. A table supports one writer at a
time; concurrent writes are detected unless both commit at the same instant.

Parquet readers ignore names that start with an underscore, so reading the table's directory directly
fails instead of mixing versions. External systems should use a catalog view or an export (see ``exports``).
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmart.sources.files import Folder, escape_glob

# Tiered compaction: appends merge this many directories of a partition into one in the next tier. Write
# amplification and directories per partition therefore grow only logarithmically with the number of appends.
FOLDERS_PER_TIER = 8

RowFilter = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table has no committed version."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first; this job's write did not take effect."""


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Partition spec that stores rows in ``<name>=<value>`` directories. ``name`` is not a column of the table.

    ``rebalance`` shuffles before writing to produce well-sized files, splitting large partitions across tasks.
    """

    name: str
    value: Column
    rebalance: bool = True

    @property
    def label(self) -> Column:
        return F.coalesce(self.value.cast("string"), F.lit("unknown"))

    def labels_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {value for (value,) in df.select(self.label).distinct().collect()}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partitioned_by: str | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)
    view: str | None = None
    fold: str | None = None


class Table:
    """A snapshot of a table as of when this handle was opened, plus the writes made through the handle.

    Once a table has been written with a ``view``, every write updates that catalog view to the new files.
    ``row_filter`` is applied to all incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning | None = None,
        view: str | None = None,
        row_filter: RowFilter = lambda df: df,
    ) -> None:
        self.spark = spark
        self.location = location
        self.partitioning = partitioning
        self.data = Folder(spark, f"{location}/_data")
        self._admit = row_filter
        self._folder = Folder(spark, location)
        self._version = _Version()
        if latest_manifest := self._folder.last_name("_versions/*.json"):
            self._version = _Version(
                **json.loads(self._folder.read_text(f"_versions/{latest_manifest}"))
            )
        self.view = view or self._version.view

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise MissingTableError(f"Nothing has been published at {self.location}")
        return StructType.fromJson(self._version.schema)

    @property
    def progress(self) -> dict:
        """The input position recorded by the last commit."""
        return self._version.progress

    @property
    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self._version.folders)) - {None}

    def folders(self, partitions: Collection[str | None] | None = None) -> list[str]:
        """List the active directories under ``data``, optionally limited to the given partitions."""
        return [
            folder
            for folder in self._version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. Later writes don't affect the returned DataFrame."""
        return self._folded(self.read_unfolded(partitions))

    def read_unfolded(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the rows as stored, without merging the deltas from separate appends."""
        return self._scan(self.folders(partitions))

    def files(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """List each data file's ``partition`` and ``bytes`` without reading it, optionally filtered by partition."""
        if not (folders := self.folders(partitions)):
            return empty_dataframe(
                self.spark, StructType.fromDDL("partition string, bytes long")
            )
        files_df = self.spark.read.load(
            self._paths(folders), "binaryFile", recursiveFileLookup=True
        )
        encoded_value = F.regexp_extract(
            "path", r"/_data/write=[^/]*/[^/=]*=([^/]*)/[^/]*$", 1
        )
        partition = F.url_decode(
            F.replace(F.nullif(encoded_value, F.lit("")), F.lit("+"), F.lit("%2B"))
        )
        return files_df.select(
            partition.alias("partition"), F.col("length").alias("bytes")
        )

    def replace(self, df: DataFrame, progress: dict | None = None) -> Self:
        """Overwrite the table with ``df``."""
        return self._publish(self._admit(df), self.partitioning, [], progress)

    def append(
        self,
        df: DataFrame,
        progress: dict | None = None,
        merge_query: str | None = None,
    ) -> Self:
        """Append ``df`` as new files, then compact any full tiers.

        With ``merge_query``, the rows are deltas. The query runs over ``{rows}`` and combines deltas into fewer
        rows of the same form, for example by summing them. Subsequent reads and compactions apply it.
        """
        self._publish(
            self._admit(df), self.partitioning, self.folders(), progress, merge_query
        )
        while folders_to_compact := _find_full_tier_folders(self.folders()):
            retained_folders = [
                folder for folder in self.folders() if folder not in folders_to_compact
            ]
            compacted_df = self._folded(self._scan(sorted(folders_to_compact)))
            tier = _parse_tier(min(folders_to_compact)) + 1
            self._publish(
                compacted_df,
                self.partitioning,
                retained_folders,
                progress,
                merge_query,
                tier,
            )
        return self

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, progress: dict | None = None
    ) -> Self:
        """Drop the given partitions and append ``df`` in a single commit."""
        if not partitions:
            return self.append(df, progress)
        retained_folders = [
            folder
            for folder in self.folders()
            if _parse_partition_value(folder) not in partitions
        ]
        return self._publish(
            self._admit(df), self.partitioning, retained_folders, progress
        )

    def rewrite(
        self,
        transform: RowFilter,
        partitions: Collection[str | None] | None = None,
        rebalance: bool = False,
    ) -> Self:
        """Rewrite the table or the given partitions with ``transform``, preserving partitioning and progress.

        For a partitioned table, ``transform`` receives the partition value as the last column. Set ``rebalance``
        if it shuffles on any other key; otherwise every task would write a file to every partition.
        """
        if not (target_folders := set(self.folders(partitions))):
            return self
        partition_col = self._version.partitioned_by
        reader = self.spark.read.schema(
            self.schema.add(partition_col, "string") if partition_col else self.schema
        )
        df = (
            reader.option("basePath", self.data.location)
            .parquet(*self._paths(sorted(target_folders)))
            .drop("write")
        )
        partitioning = (
            Partitioning(partition_col, F.col(partition_col), rebalance)
            if partition_col
            else None
        )
        retained_folders = [
            folder for folder in self.folders() if folder not in target_folders
        ]
        tier = max(map(_parse_tier, target_folders)) + 1
        return self._publish(
            transform(df).to(df.schema),
            partitioning,
            retained_folders,
            self.progress,
            self._version.fold,
            tier,
        )

    def superseded_folders(self) -> list[str]:
        """List the directories under ``data`` left by previous versions and failed writes."""
        active_folders = set(self._version.folders)
        partitioned_write_dirs = (
            set(map(_parse_write_dir, active_folders)) - active_folders
        )
        stored_folders = []
        for write_dir in self.data.names("write=*"):
            partition_dirs = (
                self.data.names(f"{write_dir}/*=*")
                if write_dir in partitioned_write_dirs
                else []
            )
            stored_folders += [
                f"{write_dir}/{partition_dir}" for partition_dir in partition_dirs
            ] or [write_dir]
        return [folder for folder in stored_folders if folder not in active_folders]

    def _folded(self, df: DataFrame) -> DataFrame:
        return (
            self.spark.sql(merge_query, rows=df)
            if (merge_query := self._version.fold)
            else df
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema
        return (
            self.spark.read.schema(schema).parquet(*self._paths(folders))
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [escape_glob(f"{self.data.location}/{folder}") for folder in folders]

    def _publish(
        self,
        df: DataFrame,
        partitioning: Partitioning | None,
        retained_folders: list[str],
        progress: dict | None,
        merge_query: str | None = None,
        tier: int = 0,
    ) -> Self:
        partition_col = partitioning.name if partitioning else None
        schema = StructType(
            [column for column in df.schema if column.name != partition_col]
        )
        if retained_folders and (schema.simpleString(), partition_col) != (
            self.schema.simpleString(),
            self._version.partitioned_by,
        ):
            raise ValueError(
                f"Rows of {schema.simpleString()}, partitioned by {partition_col}, don't fit {self.location}"
            )

        folders = retained_folders + self._write(df, partitioning, tier)
        version = _Version(
            self._version.number + 1,
            schema.jsonValue(),
            partition_col,
            folders,
            progress or {},
            self.view,
            merge_query,
        )
        try:
            self._folder.create_text(
                f"_versions/{version.number:010d}.json", json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed while this job was writing it"
            ) from error
        self._version = version
        if self.view:
            self._point_view()
        logger.info("Published version %d of %s", version.number, self.location)
        return self

    def _write(
        self, df: DataFrame, partitioning: Partitioning | None, tier: int
    ) -> list[str]:
        write_dir = self.data.new_name(f"write={tier}-")
        if partitioning is None:
            df.write.parquet(f"{self.data.location}/{write_dir}")
            return [write_dir]
        output_df = df.withColumn(partitioning.name, partitioning.label)
        if partitioning.rebalance:
            output_df = output_df.hint("rebalance", partitioning.name)
        output_df.write.partitionBy(partitioning.name).parquet(
            f"{self.data.location}/{write_dir}"
        )
        return [
            f"{write_dir}/{partition_dir}"
            for partition_dir in self.data.names(f"{write_dir}/*=*")
        ]

    def _point_view(self) -> None:
        folders = [escape_glob(folder) for folder in self._version.folders]
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        relation = f"parquet.`{escape_glob(self.data.absolute_location)}/{pattern}`"
        template = self._version.fold or "SELECT * FROM {rows}"
        query = (
            template.format(rows=relation)
            if folders
            else _empty_select_sql(self.schema)
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.view.rpartition('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {query}")


@dataclass(frozen=True)
class Update:
    """A pending write to a table. The initial load (``is_first``) overwrites any data left by other jobs."""

    table: Table
    progress: dict
    is_first: bool

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows stored by previous updates."""
        return (
            df
            if self.is_first
            else self.table.read().select(*df.columns).unionByName(df)
        )

    def replace(self, df: DataFrame) -> None:
        self.table.replace(df, self.progress)

    def append(self, df: DataFrame, merge_query: str | None = None) -> None:
        """Append as in ``Table.append``. The initial load is stored as is, so ``df`` must already be merged."""
        if self.is_first:
            self.replace(df)
        else:
            self.table.append(df, self.progress, merge_query)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(_empty_select_sql(schema))


def _empty_select_sql(schema: StructType) -> str:
    columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return f"SELECT {columns} WHERE false"


def _parse_partition_value(folder: str) -> str | None:
    _, _, partition_dir = folder.partition("/")
    return unquote(partition_dir.partition("=")[2]) or None


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_tier(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


def _find_full_tier_folders(folders: Sequence[str]) -> set[str]:
    """Return the directories to compact next: those in the lowest tier with a full (tier, partition) group."""
    group_by_folder = {
        folder: (_parse_tier(folder), _parse_partition_value(folder))
        for folder in folders
    }
    full_groups = {
        group
        for group, count in Counter(group_by_folder.values()).items()
        if count >= FOLDERS_PER_TIER
    }
    lowest_tier = min((tier for tier, _ in full_groups), default=None)
    return {
        folder
        for folder, group in group_by_folder.items()
        if group in full_groups and group[0] == lowest_tier
    }
