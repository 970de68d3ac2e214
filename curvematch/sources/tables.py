"""Typed Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write goes
to a new folder under `data/`, and is then committed by a small numbered file under `commits/` that
lists the table's folders. A failed write therefore leaves the table unchanged, and a previously read
DataFrame stays valid until `Table.retire` is called. A table supports one writer at a time.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, unix_date, zeroifnull
from pyspark.sql.types import StructType

from curvematch.errors import TableError
from curvematch.files import Location
from curvematch.functions.numeric import floor_div
from curvematch.functions.sql_text import quoted
from curvematch.runtime import default_settings
from curvematch.sources.commits import CommitLog

logger = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 256
IDS_PER_STRIPE = 512

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Folders under `data/` created by this process, keyed by table location. Only these are ever deleted.
_own_writes_by_table: dict[str, set[str]] = defaultdict(set)


class TransactionId(NamedTuple):
    """Identifies a transaction so that a table can detect replays and keep writes idempotent."""

    writer: str
    number: int = 0


class PartitionLayout(NamedTuple):
    """Partitions rows by `key`, modulo `n_partitions` if set, and sorts each partition for data skipping.

    A table stores its partition count; the value here applies only when the table is created or replaced.
    With `gather=False`, writes skip the shuffle and each task writes a file to every partition it has rows for.
    """

    key: Column
    order: tuple[str, ...]
    n_partitions: int | None
    gather: bool = True


class _Commit(NamedTuple):
    version: int
    schema: StructType
    n_partitions: int | None
    folders: list[str]
    stamp: TransactionId | None
    counts: dict[str, int] | None


def partition_by_id(
    name: str, n_partitions: int = DEFAULT_PARTITIONS
) -> PartitionLayout:
    """Partition by ranges of consecutive ids, which tend to be active at the same time."""
    return PartitionLayout(floor_div(name, IDS_PER_STRIPE), (name,), n_partitions)


def partition_by_day(
    date_col: Column | str, *sort_cols: str, gather: bool = True
) -> PartitionLayout:
    """Partition by date, as days since the Unix epoch, so that partition size does not grow with history."""
    return PartitionLayout(unix_date(date_col), sort_cols, None, gather)


class Table:
    """A versioned Parquet table stored at `location`.

    `schema` is required only to create the table. With a `layout`, such as `partition_by_id` or `partition_by_day`,
    a merge rewrites only the affected partitions. `counts` are named row-count aggregates, collected as observed
    metrics during writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        layout: PartitionLayout | None = None,
        counts: Sequence[Column] = (),
    ):
        self.spark = spark
        self.location = location
        self._declared = schema
        self._layout = layout
        self._counts = counts
        self._commits = CommitLog(spark, f"{location}/commits")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._commits.latest()

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        commit = self._at()
        if not commit.version:
            self._commit(commit, [], None)
        return self

    def folders(self, version: int | None = None) -> list[str]:
        """Return the data folders of `version`, which defaults to the latest."""
        return [f"{self.location}/{folder}" for folder in self._at(version).folders]

    def edition(self, version: int | None = None) -> str:
        """Return a fingerprint that differs between any two writes to any tables, unless both produced no files."""
        return " ".join(self._at(version).folders)

    def counts(self, version: int | None = None) -> dict[str, int]:
        """Return the table-wide `counts`. A scan is needed only after a merge that observed just some of the rows."""
        return (
            self._at(version).counts
            or self.read(version).agg(*self._counts).first().asDict()
        )

    def holds(self, stamp: TransactionId | None) -> bool:
        """Return whether the latest commit is transaction `stamp` or a later one from the same writer."""
        return _is_already_applied(self._at().stamp, stamp)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        commit = self._at(version)
        return self._scan(commit.schema, commit.folders)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        commit = self._at()
        return self._scan(commit.schema, self._folders_near(commit, rows))

    def read_from(self, first: int) -> DataFrame:
        """Read only the partitions numbered `first` or higher."""
        commit = self._at()
        folders = [
            folder
            for folder in commit.folders
            if int(folder.partition("/_part=")[2] or first) >= first
        ]
        return self._scan(commit.schema, folders)

    def replace(self, rows: DataFrame, stamp: TransactionId | None = None) -> None:
        """Overwrite the table with `rows`. Like every write, this is skipped if `stamp` has already been applied."""
        commit = self._at()._replace(n_partitions=self._declared_partitions())
        if not _is_already_applied(commit.stamp, stamp):
            new_folders, counts = self._write(commit, rows)
            self._commit(commit, new_folders, stamp, counts)

    def restore(self, version: int) -> None:
        """Restore the table to an earlier `version` without copying data. Version 0 is the empty table."""
        current, target = self._at(), self._at(version)
        if current.folders != target.folders:
            self._commit(
                target._replace(version=current.version),
                target.folders,
                target.stamp,
                target.counts,
            )

    def append(self, rows: DataFrame, stamp: TransactionId | None = None) -> None:
        commit = self._at()
        if not _is_already_applied(commit.stamp, stamp):
            self._rewrite(commit, set(), lambda _: rows, stamp)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        stamp: TransactionId | None = None,
    ) -> None:
        """Rewrite the partitions affected by `changes_df` by applying `merge_fn` to their existing rows."""
        commit = self._at()
        if not _is_already_applied(commit.stamp, stamp):
            self._rewrite(
                commit, self._folders_near(commit, changes_df), merge_fn, stamp
            )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        stamp: TransactionId | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Delete existing rows whose `keys` match `scope` (null-safe) and insert `rows`. `scope` defaults to `rows`."""
        scope = (rows if scope is None else scope).select(*keys)

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            scope_df = _conform(self._in_stored_partitions(scope), existing_df.schema)
            delete_keys_df = scope_df.select(
                struct(*keys).alias("_replaced")
            ).distinct()
            unmatched_df = existing_df.join(
                delete_keys_df, struct(*keys) == col("_replaced"), "left_anti"
            )
            return unmatched_df.unionByName(rows, allowMissingColumns=True)

        self.merge(scope, apply_upsert, stamp)

    def free(self, *retained_versions: int) -> list[str]:
        """Delete folders written by this process that neither the current version nor `retained_versions` reference.

        This invalidates DataFrames read from those folders. Returns the unreferenced folders written by other
        processes, which are safe to delete.
        """
        referenced = {
            folder
            for version in (None, *retained_versions)
            for folder in self._at(version).folders
        }
        referenced_write_dirs = {
            folder.partition("/_part=")[0] for folder in referenced
        }
        skipped_folders = []
        for write_dir in sorted(
            {f"data/{name}" for name in self._folder("data").entries()} - referenced
        ):
            for folder in (
                sorted(set(self._partitions_of(write_dir)) - referenced)
                if write_dir in referenced_write_dirs
                else [write_dir]
            ):
                if write_dir in _own_writes_by_table[self.location]:
                    self._folder(folder).remove()
                else:
                    skipped_folders.append(f"{self.location}/{folder}")
        _own_writes_by_table[self.location] &= referenced_write_dirs
        return skipped_folders

    def retire(self, *retained_versions: int) -> list[str]:
        """Call `free` and log a warning if any unreferenced folders remain."""
        if skipped := self.free(*retained_versions):
            logger.warning(
                "%d folders of replaced rows are from another process and stay: %s",
                len(skipped),
                skipped,
            )
        return skipped

    def _folder(self, name: str) -> Location:
        return Location(self.spark, f"{self.location}/{name}")

    def _partitions_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder(write_dir).entries()
            if name.startswith("_part=")
        ]

    def _declared_partitions(self) -> int | None:
        return self._layout.n_partitions if self._layout else DEFAULT_PARTITIONS

    def _partition(self, commit: _Commit) -> Column:
        key = zeroifnull(self._layout.key)
        return pmod(key, lit(commit.n_partitions)) if commit.n_partitions else key

    def _folders_near(self, commit: _Commit, rows: DataFrame) -> set[str]:
        if self._layout is None or not commit.folders:
            return set(commit.folders)
        # Collects only one id per partition. Unpartitioned folders may contain any row, so always include them.
        part_ids = {
            "",
            *(
                str(part_id)
                for (part_id,) in rows.select(self._partition(commit))
                .distinct()
                .collect()
            ),
        }
        return {
            folder
            for folder in commit.folders
            if folder.partition("/_part=")[2] in part_ids
        }

    def _in_stored_partitions(self, rows: DataFrame) -> DataFrame:
        """Filter out `rows` that map to a new partition, since they cannot match existing rows."""
        commit = self._at()
        part_ids = sorted({folder.partition("/_part=")[2] for folder in commit.folders})
        if self._layout is None or not part_ids or "" in part_ids:
            return rows
        return rows.withColumn("_part", self._partition(commit)).where(
            f"_part IN ({', '.join(part_ids)})"
        )

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return _conform(self.spark.range(0).select(), schema).limit(0)
        paths = [f"{self.location}/{folder}" for folder in sorted(folders)]
        # By default Spark launches one listing task per folder, and task startup costs far more than the listing.
        with default_settings(
            self.spark,
            {LISTING_TASKS_SETTING: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _rewrite(
        self,
        commit: _Commit,
        affected_folders: set[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        stamp: TransactionId | None,
    ) -> None:
        new_folders, counts = self._write(
            commit, merge_fn(self._scan(commit.schema, affected_folders))
        )
        unchanged_folders = [
            folder for folder in commit.folders if folder not in affected_folders
        ]
        if unchanged_folders:
            is_additive = counts and commit.counts and not affected_folders
            counts = (
                {name: count + commit.counts[name] for name, count in counts.items()}
                if is_additive
                else None
            )
        self._commit(commit, unchanged_folders + new_folders, stamp, counts)

    def _write(
        self, commit: _Commit, rows: DataFrame
    ) -> tuple[list[str], dict[str, int] | None]:
        """Write `rows` without committing, and return the new folders and their observed counts."""
        unknown_cols = [
            name for name in rows.columns if name not in commit.schema.names
        ]
        if unknown_cols:
            raise TableError(
                f"the table at {self.location} has no columns named {', '.join(unknown_cols)}"
            )
        rows, observation, write_dir = (
            _conform(rows, commit.schema),
            Observation(),
            f"data/{uuid.uuid4().hex}",
        )
        if self._layout is not None:
            rows = rows.withColumn("_part", self._partition(commit))
            rows = rows.hint("rebalance", "_part") if self._layout.gather else rows
        # Observe after the last shuffle so that retried tasks are not double-counted.
        rows = rows.observe(observation, *self._counts) if self._counts else rows
        _own_writes_by_table[self.location].add(write_dir)
        folder = f"{self.location}/{write_dir}"
        codec = get_compression_codec(self.spark)
        if self._layout is None:
            rows.write.parquet(folder, compression=codec)
        else:
            sorted_df = rows.sortWithinPartitions("_part", *self._layout.order)
            sorted_df.write.partitionBy("_part").parquet(folder, compression=codec)
        return (
            [write_dir] if self._layout is None else self._partitions_of(write_dir)
        ), (observation.get if self._counts else None)

    def _at(self, version: int | None = None) -> _Commit:
        if version := self.version() if version is None else version:
            record = self._commits.read(version)
            schema = StructType.fromJson(record["schema"])
            stamp = record["stamp"] and TransactionId(*record["stamp"])
            return _Commit(
                version,
                schema,
                record["n_partitions"],
                record["folders"],
                stamp,
                record.get("counts"),
            )
        if self._declared is None:
            raise TableError(f"there is no table at {self.location}")
        return _Commit(0, self._declared, self._declared_partitions(), [], None, None)

    def _commit(
        self,
        base: _Commit,
        folders: list[str],
        stamp: TransactionId | None,
        counts: dict | None = None,
    ) -> None:
        record = {"schema": base.schema.jsonValue(), "n_partitions": base.n_partitions}
        self._commits.write(
            base.version + 1,
            record | {"folders": folders, "stamp": stamp, "counts": counts},
        )


def overwrite_table(
    rows: DataFrame, location: str, schema: StructType | None = None
) -> DataFrame:
    """Overwrite the table at `location` with `rows` and read it back."""
    table = Table(rows.sparkSession, location, schema or rows.schema)
    table.replace(rows)
    return table.read()


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if explicitly set, otherwise zstd.

    Ids, timestamps and measured values compress poorly with Spark's default codec.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _is_already_applied(
    committed: TransactionId | None, wanted: TransactionId | None
) -> bool:
    return bool(
        committed
        and wanted
        and committed.writer == wanted.writer
        and committed.number >= wanted.number
    )


def _conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null."""
    input_cols = set(rows.columns)
    source_exprs = [
        quoted(name) if name in input_cols else "NULL" for name in schema.names
    ]
    return rows.selectExpr(
        *(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for expr, field in zip(source_exprs, schema, strict=True)
        )
    )
