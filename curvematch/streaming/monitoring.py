"""Monitor incoming points with hourly counts and alerts for bursts of unmatched points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from curvematch.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    utc_hour,
)
from curvematch.functions.numeric import floor_div
from curvematch.operators.assignment import assign_points
from curvematch.operators.model import Model
from curvematch.operators.ordering import PrecedingMax, RunningSum, with_window_columns
from curvematch.operators.reports import label_counts
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, union_all
from curvematch.schemas import BIGINT, TIMESTAMP, schema
from curvematch.sources.tables import TransactionId, Table, partition_by_day
from curvematch.streaming.batches import (
    StreamConfig,
    for_each_batch,
    for_each_update,
    upsert,
)

HOURLY_COUNTS_SCHEMA = schema(
    run_id=BIGINT,
    hour_start=TIMESTAMP,
    n_points=BIGINT,
    n_matched=BIGINT,
    n_unmatched=BIGINT,
    n_late=BIGINT,
)
BURSTS_SCHEMA = schema(
    run_id=BIGINT, started_at=TIMESTAMP, ended_at=TIMESTAMP, n_points=BIGINT
)

LATE_AFTER_MICROS = MICROS_PER_HOUR

# A gap longer than `BURST_GAP_MICROS` ends a burst; a burst of at least `MIN_BURST` points raises an alert.
BURST_GAP_MICROS = 60 * MICROS_PER_SECOND
MIN_BURST = 10

_BURST_END_KEY = ["run_id", "ended_at"]


def hourly_counts_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        location,
        HOURLY_COUNTS_SCHEMA,
        partition_by_day(utc_day("hour_start"), "run_id"),
    )


def stream_match_counts(
    points: DataFrame, model: Model, counts: Table, config: StreamConfig
) -> StreamingQuery:
    """Count matched, unmatched and late points by run and event-time hour, without dropping late data."""
    labelled = assign_points(points.where("measured_at IS NOT NULL"), model.prepared())
    n_late = count_if(
        micros_between("measured_at", "received_at") > LATE_AFTER_MICROS
    ).alias("n_late")
    totals = labelled.groupBy(
        "run_id", utc_hour("measured_at").alias("hour_start")
    ).agg(*label_counts(), n_late)

    def upsert_counts(updates: DataFrame, txn_id: TransactionId) -> None:
        upsert(counts, updates, ["run_id", "hour_start"], txn_id)

    return for_each_update(totals, config, upsert_counts)


class BurstTables:
    """`bursts` stores every burst, since later points may extend or merge them; `alerts` stores the large ones."""

    def __init__(self, spark: SparkSession, output: str):
        partitioning = partition_by_day(utc_day("ended_at"), "run_id")
        self.bursts = Table(spark, f"{output}/bursts", BURSTS_SCHEMA, partitioning)
        self.alerts = Table(spark, f"{output}/alerts", BURSTS_SCHEMA, partitioning)


def stream_unmatched_bursts(
    points: DataFrame,
    model: Model,
    tables: BurstTables,
    config: StreamConfig,
    min_points: int = MIN_BURST,
) -> StreamingQuery:
    """Raise an alert as soon as a run's burst of unmatched points reaches `min_points`, and keep it up to date.

    Each micro-batch reads only the daily partitions from its earliest point (minus the burst gap) onwards, and
    rewrites only those that contain a changed burst.
    """
    model = model.prepared()

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        unmatched = assign_points(batch, model).where("delta_y IS NULL")
        partials = materialize(
            _join_on_run(_build_partial_bursts(unmatched), model.runs(), "left_semi")
        )
        earliest_micros = partials.agg(unix_micros(F.min("started_at"))).first()[0]
        if earliest_micros is None:
            return
        recent = tables.bursts.read_from(
            (earliest_micros - BURST_GAP_MICROS) // MICROS_PER_DAY
        )
        changes = materialize(
            _compute_burst_changes(
                materialize(_filter_bursts_within_gap(recent, partials)), partials
            )
        )
        # Write `bursts` last: once the batch is committed there, a replay can no longer recompute its changes.
        for table, min_size in ((tables.alerts, min_points), (tables.bursts, 1)):
            table_changes = changes.where(col("n_points") >= min_size)
            upsert(
                table,
                table_changes.where("is_new").drop("is_new"),
                _BURST_END_KEY,
                txn_id,
                table_changes,
            )

    tables.alerts.create()
    tables.bursts.create()
    return for_each_batch(
        points.select("run_id", "x", "y", "received_at"), config, process_batch
    )


def _join_on_run(bursts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    return join_per_key(bursts, runs, ["run_id"], how, spread_by=["started_at"])


def _build_partial_bursts(unmatched: DataFrame) -> DataFrame:
    """Pre-aggregate points by run and time bucket. A bucket is one burst gap wide, so its points share a burst."""
    bucket = floor_div(unix_micros("received_at"), BURST_GAP_MICROS).alias("slot")
    bounds = [
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
    ]
    return (
        unmatched.groupBy("run_id", bucket)
        .agg(*bounds, count("*").alias("n_points"))
        .drop("slot")
    )


def _filter_bursts_within_gap(stored: DataFrame, partials: DataFrame) -> DataFrame:
    spans = partials.groupBy("run_id").agg(
        F.min("started_at").alias("first_at"), F.max("ended_at").alias("last_at")
    )
    gap_micros = greatest(
        micros_between("ended_at", "first_at"), micros_between("last_at", "started_at")
    )
    return (
        _join_on_run(stored, spans, "inner")
        .where(gap_micros <= BURST_GAP_MICROS)
        .select(*BURSTS_SCHEMA.names)
    )


def _compute_burst_changes(stored: DataFrame, partials: DataFrame) -> DataFrame:
    """Return the `stored` bursts that `partials` extend or merge, plus their replacements flagged with `is_new`."""
    states = [
        stored.withColumn("is_new", lit(False)),
        _join_up(stored, partials).withColumn("is_new", lit(True)),
    ]
    counted = (
        union_all(states)
        .groupBy(*BURSTS_SCHEMA.names)
        .agg(expr("any(is_new) AS is_new"), expr("count(*) n"))
    )
    return counted.where("n = 1").drop("n")


def _join_up(stored: DataFrame, partials: DataFrame) -> DataFrame:
    """Merge bursts that overlap or lie within the burst gap. Runs with many bursts are processed in chunks."""
    aggs = [expr("max(ended_at) AS ended_at"), expr("sum(n_points) AS n_points")]
    by_start = materialize(
        union_all([stored, partials]).groupBy("run_id", "started_at").agg(*aggs)
    )
    with_prev_end = with_window_columns(
        by_start, ["run_id"], ["started_at"], reached=PrecedingMax(col("ended_at"))
    )
    burst_id = RunningSum(
        when(micros_between("reached", "started_at") > BURST_GAP_MICROS, 1).otherwise(0)
    )
    sessionized = with_window_columns(
        materialize(with_prev_end), ["run_id"], ["started_at"], burst=burst_id
    )
    return (
        sessionized.groupBy("run_id", "burst")
        .agg(F.min("started_at").alias("started_at"), *aggs)
        .drop("burst")
    )
