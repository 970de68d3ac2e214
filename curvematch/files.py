"""File operations not covered by the DataFrame API, for any file system that Spark can access."""

from collections.abc import Container, Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# A JVM call costs far more than listing a small folder, so paths are listed in batches of this size.
PATHS_PER_CALL = 2_000


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the normalized absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def entries(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def n_files(self) -> int:
        """Count the files in this folder recursively."""
        return self._system.getContentSummary(self._path).getFileCount()

    def files(
        self, excluded_paths: Container[str] = ()
    ) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time in milliseconds.

        Files whose qualified paths are in `excluded_paths` are skipped at almost no cost.
        """
        root = self.qualified()
        pending = [root]
        while pending:
            batch = {pending.pop() for _ in range(min(len(pending), PATHS_PER_CALL))}
            for path in self._list(batch):
                if path in batch:
                    status = self._system.getFileStatus(
                        getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(path)
                    )
                    yield path.removeprefix(root).lstrip(
                        "/"
                    ), status.getLen(), status.getModificationTime()
                elif path not in excluded_paths:
                    pending.append(path)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fail without overwriting if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename_to(self, target: "Location") -> bool:
        """Rename the file unless `target` already exists. Return whether the rename succeeded."""
        self._system.mkdirs(target._path.getParent())
        return not target.exists() and self._system.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the current process."""
        self._system.delete(self._path, True)

    def _list(self, paths: Iterable[str]) -> list[str]:
        """Return the qualified paths of the direct children of `paths`. Listing a file returns the file itself."""
        jvm = self._spark._jvm
        hadoop = jvm.org.apache.hadoop
        names = jvm.java.util.regex.Pattern.compile("\0").split("\0".join(paths))
        children = hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(hadoop.util.StringUtils.stringToPath(names))
        )
        return list(
            filter(
                None,
                jvm.scala.Predef.genericWrapArray(children).mkString("\0").split("\0"),
            )
        )


class TemporaryFolder(Location):
    """A new folder that is deleted on application exit if not removed earlier. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._path)
