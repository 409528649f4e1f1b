"""Plain Parquet directories at fixed locations, for consumers that don't use this library.

A new version is staged under ``_data`` and then swapped with the current one, so a location only ever
holds one complete version and a failed write leaves it unchanged. The swap is two renames. These are
instant on a file system, but an object store copies the data, so readers should wait for it to finish.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachmart.session import run_in_parallel
from reachmart.sources.files import Folder, escape_glob
from reachmart.sources.tables import RowFilter

# Marker file holding an export's staging directory name. The export moves back there when it is replaced.
_ORIGIN = "_origin"


class Exports:
    """A directory of exports, each at ``<location>/<name>``. ``row_filter`` is applied to every write."""

    def __init__(
        self, spark: SparkSession, location: str, row_filter: RowFilter = lambda df: df
    ) -> None:
        self.spark = spark
        self.location = location
        self.data = Folder(spark, f"{location}/_data")
        self._admit = row_filter
        self._folder = Folder(spark, location)

    def names(self) -> list[str]:
        return self._folder.names("[^_.]*")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read an export as plain Parquet. Passing ``schema`` avoids a schema inference job."""
        return self.spark.read.load(
            escape_glob(f"{self.location}/{name}"), "parquet", schema
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage all tables first, then swap each with its previous version."""
        staging_dirs = {name: self.data.new_name() for name in tables}

        def stage_export(name: str) -> None:
            self._admit(tables[name]).write.parquet(
                f"{self.data.location}/{staging_dirs[name]}"
            )
            self.data.create_text(f"{staging_dirs[name]}/{_ORIGIN}", staging_dirs[name])

        run_in_parallel(self.spark, stage_export, tables)
        for name, staging_dir in staging_dirs.items():
            self._exchange(name, f"_data/{staging_dir}")

    def superseded_folders(self) -> list[str]:
        """List the directories under ``data`` left by previous versions and failed writes."""
        return self.data.names("*")

    def _exchange(self, name: str, staging_path: str) -> None:
        if not self._folder.exists(name):
            self._folder.rename(staging_path, name)
            return
        backup_path = (
            f"_data/{uuid.UUID(self._folder.read_text(f'{name}/{_ORIGIN}')).hex}"
        )
        self._folder.rename(name, backup_path)
        try:
            self._folder.rename(staging_path, name)
        except BaseException:
            self._folder.rename(backup_path, name)
            raise
