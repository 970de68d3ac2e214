"""Export a stored analysis of runs or submissions as plain Parquet directories for use by external tools."""

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from curvematch.errors import TableError
from curvematch.files import Location, TemporaryFolder
from curvematch.runtime import run_concurrently
from curvematch.sources.releases import TableSet

# File names encode the table version (`edition`), write id and file count, so an export needs no manifest.
_FILE_NAME_PATTERN = re.compile(
    r"export-(?P<edition>\w{16})-(?P<write>\w{8})-\d+-of-(?P<n_files>\d+)\.parquet"
)

# Paths of the files exported by this process. The library never deletes any others.
_own_files: set[str] = set()


def export_analysis(
    store: TableSet, location: str, discard: Callable[[str], object] | None = None
) -> None:
    """Sync the Parquet files in each `location/<table>` directory with that table's published rows.

    All new files are written before old ones are deleted, so a failed write leaves the previous export intact.
    Up-to-date tables are skipped, and files that are not part of an export are left untouched.

    The library only deletes files written by the current process. Paths of outdated files from an earlier process
    are passed to the `discard` callback. Without one, they cause a `TableError` before anything is changed.
    """
    store = store.pinned()
    store.require_apart(location)
    folders = [_ExportFolderState(store, name, location) for name in store.exported]
    outdated_paths = [path for folder in folders for path in folder.outdated]
    unowned_paths = [path for path in outdated_paths if path not in _own_files]
    if unowned_paths and discard is None:
        raise TableError(
            f"{len(unowned_paths)} files that another process exported, such as {unowned_paths[0]}, must go first"
        )

    _write([folder for folder in folders if not folder.is_complete], store, location)
    for path in outdated_paths:
        file = Location(store.spark, path)
        if path in _own_files:
            file.remove()
            _own_files.remove(path)
        else:
            discard(path)
        if file.exists():
            raise TableError(f"the replaced rows in {path} are still there")


class _ExportFolderState:
    """Export state of one table: whether its current version is fully exported, and which files are outdated."""

    def __init__(self, store: TableSet, name: str, location: str):
        folder = Location(store.spark, f"{location}/{name}")
        self.name, self.path = name, folder.qualified()
        self.edition = hashlib.sha256(store.edition(name).encode()).hexdigest()[:16]
        files = list(filter(None, map(_FILE_NAME_PATTERN.fullmatch, folder.entries())))
        file_counts = Counter(
            file["write"] for file in files if file["edition"] == self.edition
        )
        complete_write_id = next(
            (
                file["write"]
                for file in files
                if file_counts[file["write"]] == int(file["n_files"])
            ),
            None,
        )
        self.is_complete = complete_write_id is not None
        self.outdated = [
            f"{self.path}/{file.group()}"
            for file in files
            if file["write"] != complete_write_id
        ]


def _write(folders: list[_ExportFolderState], store: TableSet, location: str) -> None:
    """Write the tables to a staging directory, then move the files into place, rolling back all moves on error."""
    write_id = uuid.uuid4().hex[:8]
    spark = store.spark
    staging_dir = f"{location}/_staging-{write_id}"
    with ExitStack() as cleanup, ExitStack() as rollback:
        cleanup.callback(TemporaryFolder(spark, staging_dir).remove)
        run_concurrently(
            spark,
            *(
                partial(store.read(f.name).write.parquet, f"{staging_dir}/{f.name}")
                for f in folders
            ),
        )
        for folder in folders:
            part_files = [
                name
                for name in Location(spark, f"{staging_dir}/{folder.name}").entries()
                if name.startswith("part-")
            ]
            for part_no, part_file in enumerate(sorted(part_files), 1):
                path = f"{folder.path}/export-{folder.edition}-{write_id}-{part_no:05d}-of-{len(part_files):05d}.parquet"
                if not Location(
                    spark, f"{staging_dir}/{folder.name}/{part_file}"
                ).rename_to(Location(spark, path)):
                    raise TableError(f"cannot write {path}")
                rollback.callback(Location(spark, path).remove)
                _own_files.add(path)
        rollback.pop_all()
