"""Groups of related tables whose versions are published atomically as releases."""

import uuid
from collections.abc import Mapping, Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curvematch.errors import TableError
from curvematch.files import Location
from curvematch.sources.commits import CommitLog
from curvematch.sources.statements import create_restricted_session, require_read_only
from curvematch.sources.tables import Table


class TableSet:
    """The tables that a subclass declares in `schemas`, stored under one output location.

    Readers see the table versions published by the last completed job, or those of a given `release`.
    Writes from running or interrupted jobs are not visible. `exported` lists the tables intended for
    external tools.
    """

    schemas: ClassVar[Mapping[str, StructType]]
    exported: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, output: str, release: int | None = None):
        self.spark = spark
        self.output = output
        self._release = release
        self._releases = CommitLog(spark, f"{output}/releases")

    def table(self, name: str) -> Table:
        """Return the named table for writing."""
        return Table(self.spark, f"{self.output}/{name}", self.schemas[name])

    def is_foreign(self) -> bool:
        """Return whether a different type of table set has been published at this location."""
        return not self._releases.last().keys() <= self.schemas.keys()

    def require_own(self) -> None:
        """Raise a `TableError` if writing here would corrupt a different type of table set."""
        if self.is_foreign():
            raise TableError(f"{self.output} holds another kind of analysis")

    def require_apart(self, location: str) -> None:
        """Raise a `TableError` if `location` resolves to the output location or a path within one of its tables."""
        output_path, other_path = (
            f"{Location(self.spark, path).qualified()}/"
            for path in (self.output, location)
        )
        if other_path == output_path or other_path.startswith(
            tuple(f"{output_path}{name}/" for name in self.schemas)
        ):
            raise TableError(f"{location} is where the analysis keeps its own tables")

    def create(self) -> None:
        """Publish empty tables unless a release already exists."""
        self.rewind()
        if not self._releases.latest():
            self.publish()

    def publish(self) -> None:
        """Atomically publish the current version of every table."""
        versions = {name: self.table(name).version() for name in self.schemas}
        if versions != self._releases.last():
            self._releases.append(versions)

    def rewind(self) -> None:
        """Roll back unpublished writes so that the next write starts from the latest release."""
        self.require_own()
        published_versions = self._releases.last()
        for name in self.schemas:
            self.table(name).restore(published_versions.get(name, 0))

    def pinned(self) -> Self:
        """Return a snapshot pinned to the current release. Raises `TableError` if nothing has been published."""
        release = self._release or self._releases.latest()
        if not release:
            raise TableError(f"there is no finished analysis at {self.output}")
        return type(self)(self.spark, self.output, release)

    def earlier(self, n_releases: int = 1) -> Self:
        """The tables as they were that many releases before. Raises `TableError` if those rows have been retired."""
        release = self.pinned()._release - n_releases
        if n_releases < 0 or release < 1:
            raise TableError(
                f"{self.output} has no release {n_releases} before the present one"
            )
        snapshot = type(self)(self.spark, self.output, release)
        for name, version in snapshot._versions().items():
            if not all(
                Location(self.spark, folder).exists()
                for folder in self.table(name).folders(version)
            ):
                raise TableError(
                    f"the rows of release {release} of {self.output} have been retired"
                )
        return snapshot

    def read(self, name: str) -> DataFrame:
        return self.table(name).read(self._versions()[name])

    def edition(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's published rows may have changed."""
        return self.table(name).edition(self._versions()[name])

    def counts(self, name: str) -> dict[str, int]:
        """Return the count metrics observed while writing the table's published rows."""
        return self.table(name).counts(self._versions()[name])

    def retire(self) -> list[str]:
        """Delete data written by this process that a later job has superseded.

        Returns the obsolete folders written by other processes and logs a warning about them. They are no longer
        read, so the caller or a retention job may delete them.
        """
        versions = type(self)(self.spark, self.output)._versions()
        return [
            folder
            for name, version in versions.items()
            for folder in self.table(name).retire(version)
        ]

    def register_views(self, prefix: str = "") -> None:
        """Register the published tables as temp views named `<prefix><table>`. Call again to pick up a new release."""
        snapshot = self.pinned()
        for name, schema in self.schemas.items():
            # Add a projection, because Spark allows INSERT into a view that is a bare scan.
            snapshot.read(name).select(*schema.names).createOrReplaceTempView(
                prefix + name
            )

    def sql(self, text: str, /, **parameters: object) -> DataFrame:
        """Run a query, DESCRIBE, EXPLAIN or SHOW statement that references the stored tables by name.

        Any other statement raises a `StatementError` without running. Named markers such as `:run` are bound to values
        from `parameters`, which are never parsed as SQL. The statement runs in an isolated session with the same
        configuration, so the caller's views are unaffected.

        Two parameter types register additional views instead. A DataFrame is registered under its parameter name.
        Another table set, such as an archive or an `earlier` release, exposes its tables as `<parameter>_<table>`.
        """
        session = create_restricted_session(self.spark)
        bind_values = {}
        require_read_only(session, text)
        for name, value in parameters.items():
            if isinstance(value, TableSet):
                value._in_session(session).register_views(f"{name}_")
            elif not isinstance(value, DataFrame):
                bind_values[name] = value
            elif name.lower() in self.schemas:
                raise TableError(f"the parameter {name} has the name of a stored table")
            else:
                _share_temp_view(value, session, name)
        self._in_session(session).register_views()
        return session.sql(text, bind_values)

    def _in_session(self, session: SparkSession) -> Self:
        return type(self)(session, self.output, self._release)

    def _versions(self) -> dict[str, int]:
        published_versions = self._releases.read(self.pinned()._release)
        return {name: published_versions.get(name, 0) for name in self.schemas}


def _share_temp_view(df: DataFrame, session: SparkSession, name: str) -> None:
    """Register `df` as a temp view in another session via a short-lived global temp view."""
    global_view = f"lent_{uuid.uuid4().hex}"
    df.createGlobalTempView(global_view)
    try:
        session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{global_view}"
        ).createTempView(name)
    finally:
        # The public `Catalog.dropGlobalTempView` would also uncache the caller's DataFrame.
        session._jsparkSession.sessionState().catalog().dropGlobalTempView(global_view)
