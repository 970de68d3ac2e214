"""Read incoming files as a stream and process each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curvematch.runtime import default_settings, create_scratch_folder, scratch_scope
from curvematch.sources.tables import TransactionId, Table, get_compression_codec

# State is never evicted and would outgrow the heap, so use RocksDB with changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Callback that receives a micro-batch and the transaction id that its writes must use.
BatchHandler = Callable[[DataFrame, TransactionId], None]


class StreamConfig(NamedTuple):
    """Checkpoint location and trigger for a streaming query.

    `every` is a trigger interval such as "1 minute". If unset, the query processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` with an explicit schema, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file source options that lift the file age limit and optionally cap the files per micro-batch.

    A moved file keeps its modification time, and by default Spark skips files a week older than the newest it has seen.
    """
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def for_each_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and the transaction id that its writes must use.

    The transaction id uses the query id stored in the checkpoint, not the checkpoint path. A new checkpoint is
    therefore a new stream, which reads its source from the beginning.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, TransactionId(query_id, batch_id))

    return (
        config.writer(stream_df)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def for_each_update(
    aggregated_df: DataFrame, config: StreamConfig, handler: BatchHandler
) -> StreamingQuery:
    """Run a stateful aggregation in update mode and call `handler` with the rows that each micro-batch changes."""
    spark = aggregated_df.sparkSession

    def process_updates(updates_df: DataFrame, txn_id: TransactionId) -> None:
        # Evaluating the batch updates the state, so materialize it once and in full. Read it back in the caller's
        # session, since adaptive query execution is disabled in a stateful query's session.
        folder = f"{create_scratch_folder(spark, 'changes')}/rows"
        updates_df.write.parquet(folder, compression=get_compression_codec(spark))
        handler(spark.read.schema(updates_df.schema).parquet(folder), txn_id)

    # A query captures its configuration at startup.
    with default_settings(spark, STATE_STORE_SETTINGS):
        return for_each_batch(aggregated_df, config, process_updates, "update")


def upsert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    txn_id: TransactionId,
    scope: DataFrame | None = None,
) -> None:
    """Upsert a micro-batch and delete obsolete data, retaining the previous version for concurrent readers."""
    table.upsert(batch_df, keys, txn_id, scope)
    table.free(table.version() - 1)
