"""Append a stream to Parquet files using Spark's built-in exactly-once file sink."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curvematch.files import Location
from curvematch.runtime import union_all
from curvematch.sources.commits import CommitLog
from curvematch.streaming.batches import StreamConfig

_PREFIX = "stream-"


class FileSink:
    """An append-only streaming Parquet sink under `location`.

    Spark logs the files of each committed batch, and Spark readers of the sink directory see only those. It also skips
    any batch whose ID is already in that log, which would silently drop the first batches of a stream with a new
    checkpoint. Each checkpoint therefore writes to its own directory, `location/stream-<id>`.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema

    def start(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        commit_log = CommitLog(self.spark, f"{config.checkpoint}/sink")
        if not commit_log.latest():
            commit_log.write(1, {"folder": f"{_PREFIX}{uuid.uuid4().hex}"})
        writer = config.writer(stream.to(self.schema))
        return writer.format("parquet").start(
            f"{self.location}/{commit_log.read(1)['folder']}"
        )

    def folders(self) -> list[str]:
        """List the output directories. There is one per checkpoint, so usually just one."""
        names = Location(self.spark, self.location).entries()
        return [
            f"{self.location}/{name}"
            for name in sorted(names)
            if name.startswith(_PREFIX)
        ]

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        dfs = [
            self.spark.read.schema(self.schema).parquet(folder)
            for folder in self.folders()
        ]
        return union_all(dfs or [self.spark.createDataFrame([], self.schema).limit(0)])
