"""Streaming jobs that label points as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curvematch.functions.clock import utc_day
from curvematch.functions.numeric import canonicalize
from curvematch.operators.assignment import (
    LABELLED_SCHEMA,
    POINT_COLUMNS,
    assign_points,
)
from curvematch.operators.model import Model
from curvematch.operators.reports import label_counts
from curvematch.operators.selection import FitInputs
from curvematch.operators.versions import (
    VERSION_KEY,
    VERSIONED_MODEL_SCHEMA,
    assign_as_of,
    model_versions,
)
from curvematch.schemas import BIGINT, DOUBLE, STRING, TEST_POINTS, TIMESTAMP, schema
from curvematch.sources.tables import (
    TransactionId,
    Table,
    partition_by_day,
    overwrite_table,
)
from curvematch.streaming.batches import StreamConfig, for_each_update, upsert
from curvematch.streaming.sinks import FileSink

LIVE_LABELS_SCHEMA = schema(
    point_id=BIGINT,
    run_id=BIGINT,
    model_at=TIMESTAMP,
    delta_y=DOUBLE,
    ideal_func_no=STRING,
)
MEASUREMENTS_SCHEMA = StructType(
    [
        *TEST_POINTS,
        *schema(
            measured_at=TIMESTAMP,
            delta_y=DOUBLE,
            ideal_func_no=STRING,
            n_deliveries=BIGINT,
            last_received_at=TIMESTAMP,
        ),
    ]
)

# Observation name under which each micro-batch's progress reports the `label_counts` of its appended points.
LABEL_METRICS = "labels"

# Deduplication key: deliveries that match on these columns are the same measurement.
_MEASUREMENT_KEY = ["run_id", "x", "y", "measured_at"]


def labels_table(spark: SparkSession, location: str) -> FileSink:
    return FileSink(spark, location, LABELLED_SCHEMA)


def assign_stream(
    points_df: DataFrame, model: Model, sink: FileSink, config: StreamConfig
) -> StreamingQuery:
    """Label incoming points with a fixed model, append them to `sink` and observe `LABEL_METRICS`.

    A model too large to broadcast uses a bucketed lookup, which spreads a skewed run across many tasks.
    """
    labelled_df = assign_points(points_df.select(*POINT_COLUMNS), model.prepared())
    return sink.start(labelled_df.observe(LABEL_METRICS, *label_counts()), config)


def store_model_versions(
    inputs: FitInputs, corrections_df: DataFrame, location: str
) -> Model:
    """Fit every version of every run's model and store them, with their start times, at `location`."""
    return inputs.model_of(
        overwrite_table(
            model_versions(inputs, corrections_df), location, VERSIONED_MODEL_SCHEMA
        ),
        VERSION_KEY,
    )


def live_labels_table(spark: SparkSession, location: str) -> FileSink:
    return FileSink(spark, location, LIVE_LABELS_SCHEMA)


def assign_stream_live_model(
    points_df: DataFrame, versioned_model: Model, sink: FileSink, config: StreamConfig
) -> StreamingQuery:
    """Label each incoming point with the model version in effect at its `received_at`, and append it to `sink`."""
    labelled_df = assign_as_of(
        points_df.select(*POINT_COLUMNS, "received_at"), versioned_model.prepared()
    )
    return sink.start(labelled_df.observe(LABEL_METRICS, *label_counts()), config)


def measurements_table(spark: SparkSession, location: str) -> Table:
    """Return the measurements table, partitioned by day and written without a shuffle.

    Each micro-batch is already evenly distributed and fully rewrites the affected partitions, so small files do not
    accumulate.
    """
    return Table(
        spark,
        location,
        MEASUREMENTS_SCHEMA,
        partition_by_day(utc_day("measured_at"), "run_id", gather=False),
    )


def stream_upsert_results(
    points_df: DataFrame, model: Model, target_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate deliveries and upsert one labelled row per measurement, regardless of how late duplicates arrive."""
    model = model.prepared()
    grouped_points = points_df.withColumns(
        {"x": canonicalize("x"), "y": canonicalize("y")}
    ).groupBy(*_MEASUREMENT_KEY)
    agg_exprs = (
        "min(point_id) AS point_id",
        "count(*) AS n_deliveries",
        "max(received_at) AS last_received_at",
    )

    def upsert_batch(updates_df: DataFrame, txn_id: TransactionId) -> None:
        upsert(
            target_table,
            assign_points(updates_df, model),
            _MEASUREMENT_KEY,
            txn_id,
            scope=updates_df,
        )

    return for_each_update(
        grouped_points.agg(*map(expr, agg_exprs)), config, upsert_batch
    )
