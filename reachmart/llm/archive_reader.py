"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

A package stores its WARC files uncompressed under ``archive/`` and their CDXJ indexes under
``indexes/``. One task per package reads the ZIP directory and the indexes to find each record's byte
range. These locations form a DataFrame that can be filtered so that only the remaining ranges are read.
The number of read tasks scales with their total size, even if they are all in a single package.
"""

import json
import math
import posixpath
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmart.llm.frames import map_batches
from reachmart.llm.warc_records import RECORD_SCHEMA, parse_record
from reachmart.llm.zip_directory import (
    STORED,
    ArchiveError,
    iter_member_lines,
    member_lines,
    read_directory,
)
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table
from reachmart.sources.files import Folder, escape_glob

MANIFEST = "manifest"
MANIFEST_COLUMNS = "package string, records long"
TASK_BYTES = 32 * 2**20

# Records that start within the same byte range of this size are fetched in a single read.
_READ_RANGE_BYTES = 2**20
_LOCATIONS_PER_BATCH = 10_000
_INDEX_NAME_PATTERN = re.compile(r"indexes/.+\.cdxj?(\.gz)?")


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a location on shared disk or an Arrow-supported store such as HDFS or S3."""
    if location.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths in the folder's manifest, falling back to all ``.wacz`` files under the folder."""
    if Folder(spark, folder).exists(MANIFEST):
        return spark.read.schema(MANIFEST_COLUMNS).parquet(
            f"{escape_glob(folder)}/{MANIFEST}"
        )
    files_df = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter="*.wacz",
        recursiveFileLookup=True,
    )
    return files_df.select(F.col("path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the ``url``, ``timestamp``, ``mime``, ``offset`` and ``length`` of every index entry per ``package``.

    Null and duplicate packages are skipped. A package with an invalid layout raises ``ArchiveError``.
    """
    schema = StructType.fromDDL(
        "package string, url string, timestamp string, mime string, offset long, length long"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (
            package for batch in batches for package in batch["package"].to_pylist()
        ):
            try:
                for entries in batched(
                    _read_index_entries(package), _LOCATIONS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(entries, arrow_schema)
            except ArchiveError as error:
                raise ArchiveError(f"{package}: {error}") from error

    paths_df = packages.select("package").dropna().distinct()
    return map_batches(
        paths_df.repartition(packages.sparkSession.sparkContext.defaultParallelism),
        read_indexes,
        schema,
    )


def read_records(locations: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Return one row per location with its ``package``, ``offset`` and the parsed record.

    A corrupt record doesn't fail the job; its row has the reason in ``error`` and null record fields.
    """
    schema = StructType.fromDDL(
        f"package string, offset long, {RECORD_SCHEMA}, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for package, package_entries in groupby(entries, itemgetter("package")):
            with _open_package(package) as file:
                for _, range_entries in groupby(package_entries, itemgetter("stretch")):
                    yield pa.RecordBatch.from_pylist(
                        list(_read_record_range(file, list(range_entries))),
                        arrow_schema,
                    )

    range_id = F.floor(F.col("offset") / min(_READ_RANGE_BYTES, task_bytes)).alias(
        "stretch"
    )
    ranges_df = materialize_as_table(
        locations.select("package", range_id, "offset", "length")
    )
    (total_bytes,) = ranges_df.agg(F.zeroifnull(F.sum("length"))).first()
    num_partitions = max(
        math.ceil(total_bytes / task_bytes),
        locations.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = ranges_df.repartition(
        num_partitions, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return map_batches(sorted_df, read_partition, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct with the ``columns`` (such as the payload) of the record each revisit refers to.

    The struct is null for non-revisits and when the referenced record isn't in ``records``. The input is
    materialized first, so select only the columns you need. The join tolerates skew, such as a single response
    referenced by a third of all records.
    """
    records = materialize_as_table(records.drop("response"))
    target_ids_df = materialize_as_table(
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    targets_by_id = join_lookup(
        records, target_ids_df, ["record_id"], "left_semi"
    ).groupBy("record_id")
    responses_df = materialize_as_table(
        targets_by_id.agg(F.any_value(F.struct(*columns))).toDF("refers_to", "response")
    )
    return join_lookup(records, responses_df, ["refers_to"], "left")


def _open_package(package: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(package)
    return filesystem.open_input_file(path)


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = read_directory(file)
        archive_ranges = {
            posixpath.basename(member.name): (
                iter_member_lines(file, member),
                member.stored_bytes,
            )
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
        ]
        if not indexes:
            raise ArchiveError("no CDXJ index")
        for line in (line for index in indexes for line in member_lines(file, index)):
            if line.strip() and not line.startswith(b"!"):
                yield {"package": package} | _parse_index_line(line, archive_ranges)


def _parse_index_line(line: bytes, archive_ranges: dict[str, tuple[int, int]]) -> dict:
    """Parse a CDXJ line, converting its WARC-relative offset to a package-relative one."""
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        entry = json.loads(json_block)
        name = posixpath.basename(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (ValueError, KeyError, TypeError) as error:
        raise ArchiveError(f"not a CDXJ line: {line[:200]!r}") from error
    archive_offset, archive_size = archive_ranges.get(name, (0, 0))
    if not 0 <= offset < offset + length <= archive_size:
        raise ArchiveError(
            f"no uncompressed member {name} holds bytes {offset} to {offset + length}"
        )
    location = {
        "timestamp": timestamp,
        "offset": archive_offset + offset,
        "length": length,
    }
    return location | {"url": entry.get("url"), "mime": entry.get("mime")}


def _read_record_range(file: pa.NativeFile, entries: list[dict]) -> Iterator[dict]:
    base_offset = entries[0]["offset"]
    data = file.read_at(
        max(entry["offset"] + entry["length"] for entry in entries) - base_offset,
        base_offset,
    )
    for entry in entries:
        start = entry["offset"] - base_offset
        try:
            yield entry | parse_record(data[start : start + entry["length"]])
        except ArchiveError as error:
            yield entry | {"error": str(error)}
