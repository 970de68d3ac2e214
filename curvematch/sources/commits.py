"""A commit log of small, versioned records, each written atomically."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from curvematch.errors import TableError
from curvematch.files import Location


class CommitLog:
    """A log of JSON files in `folder`, with consecutive versions starting at 1. Other files are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses binary search to avoid listing a long history."""
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2 + 1,
                key=lambda n: not self._file(n).exists(),
            )
            - 1
        )

    def read(self, version: int) -> dict:
        return json.loads(self._file(version).read_text())

    def last(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        return self.read(latest_version) if (latest_version := self.latest()) else {}

    def append(self, record: dict) -> None:
        self.write(self.latest() + 1, record)

    def write(self, version: int, record: dict) -> None:
        temp_file = Location(self._spark, f"{self._folder}/draft-{uuid.uuid4().hex}")
        temp_file.write_text(json.dumps(record))
        if not temp_file.rename_to(self._file(version)):
            raise TableError(f"another writer has committed to {self._folder}")

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")
