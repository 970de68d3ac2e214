"""Register Parquet folders as external tables in the session catalog."""

import hashlib
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import ClassVar
from weakref import WeakSet

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from curvematch.errors import TableError
from curvematch.files import Location
from curvematch.functions.sql_text import quoted, string
from curvematch.runtime import run_concurrently
from curvematch.sources.commits import CommitLog
from curvematch.sources.releases import TableSet
from curvematch.sources.tables import Table

OWNER_PROPERTY = "curvematch.source"

# File listings are cached per session, so refresh every session that has registered a table when a location changes.
_sessions: WeakSet[SparkSession] = WeakSet()


class CatalogTable:
    """The external table `name` in `database`, owned by the dataset stored at the path `owner`."""

    def __init__(self, spark: SparkSession, database: str, name: str, owner: str):
        self._spark = spark
        self._name = f"{quoted(database)}.{quoted(name)}"
        self._owner = Location(spark, owner).qualified()

    def is_registered(self) -> bool:
        """Return whether the table exists in the catalog and belongs to this owner."""
        if not self._spark.catalog.tableExists(self._name):
            return False
        return (
            dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect()).get(
                OWNER_PROPERTY
            )
            == self._owner
        )

    def require_available(self) -> None:
        """Raise a `TableError` if the name is already used by another table."""
        if self._spark.catalog.tableExists(self._name) and not self.is_registered():
            raise TableError(
                f"the catalog already has a table {self._name} that is not from {self._owner}"
            )

    def point_at(self, folder: str, schema: StructType, keys: Sequence[str]) -> None:
        """Create the table at `folder`, or atomically update its location.

        Also computes table statistics and column statistics for `keys`.
        """
        self.require_available()
        location = string(Location(self._spark, folder).qualified())
        if self.is_registered():
            self._spark.sql(f"ALTER TABLE {self._name} SET LOCATION {location}")
        else:
            props = f"TBLPROPERTIES ({string(OWNER_PROPERTY)} = {string(self._owner)})"
            self._spark.sql(
                f"CREATE TABLE {self._name} ({schema.toDDL()}) USING parquet LOCATION {location} {props}"
            )
        self._spark.sql(
            f"ANALYZE TABLE {self._name} COMPUTE STATISTICS FOR COLUMNS {', '.join(map(quoted, keys))}"
        )
        _sessions.add(self._spark)
        for session in list(_sessions):
            if session.sparkContext is self._spark.sparkContext:
                session.catalog.refreshTable(self._name)


class CatalogTableSet(TableSet):
    """A table set that supports catalog registration.

    `named` maps each table to register to the columns for which statistics are computed.
    """

    named: ClassVar[Mapping[str, Sequence[str]]]

    def register_tables(self, database: str | None = None) -> None:
        """Register the `named` tables in `database` (default: the current database) and compute their statistics.

        They are standard external Parquet tables, visible to any session or tool that shares the catalog, and are
        updated whenever an analysis is published through that catalog. Because anyone can write to them, each is backed
        by a copy of the data, and registering again restores a modified table. Raises `TableError` without making any
        changes if a name is already used by another table.
        """
        database = database or self.spark.catalog.currentDatabase()
        snapshot = self.pinned()
        for name in self.named:
            self._catalog_table(database, name).require_available()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        if database not in self._databases():
            self._registrations().append({"names": [*self._databases(), database]})
        snapshot._show_in({database, *self._followers()})

    def publish(self) -> None:
        """Atomically publish the current table versions, then update the registered catalog tables."""
        super().publish()
        if registered_databases := self._followers():
            type(self)(self.spark, self.output).pinned()._show_in(registered_databases)

    def retire(self) -> list[str]:
        return super().retire() + [
            folder for name in self.named for folder in self._copy(name).retire()
        ]

    def _show_in(self, databases: Collection[str]) -> None:
        """Create or update the tables in `databases`. All copies are written before any table location changes."""
        folders = run_concurrently(
            self.spark, *(partial(self._intact_copy, name) for name in self.named)
        )
        location_updates = [
            partial(
                self._catalog_table(database, name).point_at,
                folder,
                self.schemas[name],
                keys,
            )
            for (name, keys), folder in zip(self.named.items(), folders, strict=True)
            for database in databases
        ]
        run_concurrently(self.spark, *location_updates)

    def _intact_copy(self, name: str) -> str:
        """Return the path to a copy of the published table.

        The previous copy is reused as long as its file listing and the published version are unchanged.
        """
        table_copy = self._copy(name)
        fingerprint_log = CommitLog(self.spark, f"{self.output}/named/{name}/seals")

        def compute_fingerprint() -> dict[str, object]:
            files = sorted(
                file
                for folder in table_copy.folders()
                for file in Location(self.spark, folder).entries()
            )
            return {
                "version": self._versions()[name],
                "files": hashlib.sha256("/".join(files).encode()).hexdigest(),
            }

        if fingerprint_log.last() != compute_fingerprint():
            table_copy.replace(self.read(name))
            fingerprint_log.append(compute_fingerprint())
        return table_copy.folders()[0]

    def _registrations(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.output}/named/databases")

    def _databases(self) -> list[str]:
        """Return the databases in which the tables have been registered, across all catalogs."""
        return self._registrations().last().get("names", [])

    def _followers(self) -> set[str]:
        """Return the databases in this session's catalog where any of the tables is still registered."""
        return {
            db
            for db in self._databases()
            for name in self.named
            if self._catalog_table(db, name).is_registered()
        }

    def _catalog_table(self, database: str, name: str) -> CatalogTable:
        return CatalogTable(self.spark, database, name, self.output)

    def _copy(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/named/{name}", self.schemas[name])
