"""Environments and their namespaces. All environments read the same sources but have separate tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reachmart.functions.names import quoted
from reachmart.operators.skew import join_lookup
from reachmart.session import new_scratch_dir
from reachmart.sources.exports import Exports
from reachmart.sources.files import Folder
from reachmart.sources.tables import Partitioning, Table

LOCAL = "local"
PRODUCTION = "production"

# Namespace prefix for each environment, as in dev_raw and prod_processed.
NAMESPACE_PREFIXES = {LOCAL: "dev", PRODUCTION: "prod"}

ERASED_USERS = "erased_users"


def has_user_identifier(columns: Iterable[str]) -> bool:
    """Return whether ``columns`` includes ``user_id``, ignoring case."""
    return "user_id" in map(str.lower, columns)


@dataclass(frozen=True)
class Namespace:
    """A directory of tables. If ``database`` is set, they can also be queried as ``<database>.<table>``.

    Incoming rows for users listed in the table at ``erased_users`` are filtered out on write.
    """

    spark: SparkSession
    location: str
    database: str | None = None
    erased_users: str | None = None

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        view = f"{self.database}.{name}" if self.database else None
        return Table(
            self.spark,
            f"{self.location}/{name}",
            partitioning,
            view,
            self.without_erased,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def tables(self) -> list[Table]:
        """List every table with a directory in this namespace, including those with no committed version."""
        return [
            self.table(name) for name in Folder(self.spark, self.location).names("*")
        ]

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of users currently listed as erased."""
        erased_table = self.erased_users and Table(self.spark, self.erased_users)
        if erased_table and erased_table.exists and has_user_identifier(df.columns):
            return join_lookup(
                df, erased_table.read(), ["user_id"], "left_anti"
            ).select(*map(quoted, df.columns))
        return df


@dataclass(frozen=True)
class Environment:
    """A deployment with ingested feeds in ``raw``, derived tables in ``processed``, and its ``exports``."""

    name: str
    raw: Namespace
    processed: Namespace
    exports: Exports

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def stores(self) -> list[Table | Exports]:
        """Return all of the environment's tables and its exports."""
        return [*self.raw.tables(), *self.processed.tables(), self.exports]


def list_superseded_folders(stores: Iterable[Table | Exports]) -> list[str]:
    """List the locations of directories that the tables and exports no longer reference."""
    return [
        f"{store.data.location}/{folder}"
        for store in stores
        for folder in store.superseded_folders()
    ]


def purge_superseded_folders(stores: Iterable[Table | Exports]) -> list[str]:
    """Delete the superseded directories written by this run, and return the locations of those from other runs.

    This invalidates DataFrames that were read from a previous version.
    """
    folders = (
        (store.data, folder)
        for store in stores
        for folder in store.superseded_folders()
    )
    return [
        f"{data_dir.location}/{folder}"
        for data_dir, folder in folders
        if not data_dir.remove_if_own(folder)
    ]


@dataclass(frozen=True)
class Warehouse:
    """The root directory of all environments and, optionally, the catalog in which their tables are registered."""

    location: str
    catalog: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse under the checkpoint directory, for trial runs."""
        return cls(new_scratch_dir(spark))

    def folder(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def namespace(
        self, spark: SparkSession, name: str, erased_users_path: str | None = None
    ) -> Namespace:
        database = f"{self.catalog}.{name}" if self.catalog else None
        return Namespace(spark, self.folder(name), database, erased_users_path)


def open_environment(
    spark: SparkSession,
    name: str = LOCAL,
    warehouse: Warehouse | None = None,
    raw_name: str | None = None,
    processed_name: str | None = None,
) -> Environment:
    """Open the named environment, using a scratch warehouse if none is given.

    ``raw_name`` and ``processed_name`` override the environment's default namespace names.
    """
    if name not in NAMESPACE_PREFIXES:
        raise ValueError(
            f"Unknown environment {name!r}; choose from {', '.join(NAMESPACE_PREFIXES)}"
        )
    warehouse = warehouse or Warehouse.scratch(spark)
    prefix = NAMESPACE_PREFIXES[name]
    erased_users_path = warehouse.folder(f"{prefix}_processed/{ERASED_USERS}")
    raw = warehouse.namespace(spark, raw_name or f"{prefix}_raw", erased_users_path)
    processed = warehouse.namespace(
        spark, processed_name or f"{prefix}_processed", erased_users_path
    )
    exports = Exports(
        spark, warehouse.folder(f"{prefix}_exports"), processed.without_erased
    )
    return Environment(name, raw, processed, exports)
