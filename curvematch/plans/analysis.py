"""End-to-end analysis on typed tables: store the inputs, fit the model, label points and store the results for SQL."""

import logging
import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from curvematch.errors import DataLoadError, TableError
from curvematch.functions.numeric import TOLERANCE_FACTOR
from curvematch.functions.sql_text import quoted
from curvematch.operators.assignment import LABEL_COLUMNS, assign_points
from curvematch.operators.catalogue import Catalogue
from curvematch.operators.model import MODEL_SCHEMA, Model, validate_tolerance_factor
from curvematch.operators.ordering import with_row_ids
from curvematch.operators.reports import table_counts
from curvematch.operators.selection import FitInputs, select_best_fit
from curvematch.runtime import run_concurrently, union_all
from curvematch.schemas import (
    BIGINT,
    BOOLEAN,
    CANDIDATE_COLUMNS,
    INPUT_SCHEMAS,
    INT,
    SERIES_COLUMNS,
    STRING,
    TIMESTAMP,
    double_fields,
    require_columns,
    schema,
)
from curvematch.sources.catalog import CatalogTableSet
from curvematch.sources.inputs import read_input, require_rows
from curvematch.sources.tables import PartitionLayout, TransactionId, Table

logger = logging.getLogger(__name__)

STORED_SCHEMAS = {
    "fit_runs": schema(run_id=BIGINT, catalogue_id=BIGINT, opened_at=TIMESTAMP),
    "training_data": schema(
        id=BIGINT, run_id=BIGINT, **double_fields("x", *SERIES_COLUMNS)
    ),
    "ideal_functions": schema(
        id=BIGINT, catalogue_id=BIGINT, **double_fields("x", *CANDIDATE_COLUMNS)
    ),
    "model": MODEL_SCHEMA,
    "test_results": schema(
        id=BIGINT,
        run_id=BIGINT,
        **double_fields("x", "y", "delta_y"),
        ideal_func_no=STRING,
    ),
}

NUMBERED_TABLES = ("training_data", "ideal_functions", "test_results")

LOAD_TOTALS = ("n_training_rows", "n_winners", "n_points", "n_matched", "n_relabelled")

# Metadata tables, published atomically with the data tables.
METADATA_SCHEMAS = {
    "settings": schema(**double_fields("factor")),
    "run_activity": schema(
        run_id=BIGINT, last_active_at=TIMESTAMP, is_archived=BOOLEAN
    ),
    "load_log": schema(
        load_no=INT,
        run_id=BIGINT,
        **dict.fromkeys(LOAD_TOTALS, BIGINT),
        last_training_id=BIGINT,
        last_point_id=BIGINT,
    ),
}

_SCHEMAS = STORED_SCHEMAS | METADATA_SCHEMAS

# Ordering and timestamp columns that are accepted in the input but not stored.
METADATA_COLUMNS = ("row_id", "point_id", "measured_at", "received_at")


def get_partition_column(table_name: str) -> str:
    """Return the partition column of a stored table."""
    return "catalogue_id" if table_name == "ideal_functions" else "run_id"


class AnalysisInputs(NamedTuple):
    """The four typed input tables."""

    fit_runs: DataFrame
    training_data: DataFrame
    ideal_functions: DataFrame
    test_points: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "AnalysisInputs":
        """Read the input tables. Raises `DataLoadError` if any is missing, empty or lacks a required column."""
        readers = [
            lambda name=name: require_rows(read_input(spark, input_dir, name), name)
            for name in cls._fields
        ]
        return cls(*run_concurrently(spark, *readers))

    def for_fit(self) -> FitInputs:
        return FitInputs(
            self.fit_runs,
            self.training_data,
            Catalogue.from_sheets(self.ideal_functions),
        )

    def require_storable(self) -> None:
        """Raise `DataLoadError` for missing columns, or extra series or candidate columns that would be dropped."""
        for name, df in self._asdict().items():
            require_columns(df, INPUT_SCHEMAS[name].names, name)
        for name, df in zip(NUMBERED_TABLES, self[1:], strict=True):
            extra_columns = [
                column
                for column in df.columns
                if column not in (*_SCHEMAS[name].names, *METADATA_COLUMNS)
            ]
            if extra_columns:
                raise DataLoadError(
                    f"the input of {name} has columns that its table lacks: {', '.join(extra_columns)}"
                )

    def stored_form(self, table_name: str) -> DataFrame:
        """Return the rows to store in a table, with ids assigned in input order. Points are not yet labelled."""
        match table_name:
            case "fit_runs":
                return self.fit_runs.select(
                    *(
                        name
                        for name in _SCHEMAS[table_name].names
                        if name in self.fit_runs.columns
                    )
                )
            case "training_data":
                return _with_sequential_ids(
                    self.training_data, "row_id", "run_id", SERIES_COLUMNS
                )
            case "ideal_functions":
                return _with_sequential_ids(
                    self.ideal_functions, "row_id", "catalogue_id", CANDIDATE_COLUMNS
                )
            case "test_results":
                return _with_sequential_ids(
                    self.test_points, "point_id", "run_id", ("y",)
                )
            case "run_activity":
                arrival_events = [
                    _to_activity_events(df, "received_at")
                    for df in (self.training_data, self.test_points)
                ]
                return get_latest_activity(
                    union_all(
                        [
                            _to_activity_events(self.fit_runs, "opened_at"),
                            *arrival_events,
                        ]
                    )
                )
        raise KeyError(table_name)


class AnalysisReport(NamedTuple):
    """Row counts for each written table, and the number of matched and unmatched points."""

    n_training_rows: int
    n_ideal_rows: int
    n_points: int
    n_matched: int
    n_unmatched: int


class AnalysisStore(CatalogTableSet):
    """The input, model, result and metadata tables for multiple runs under one output location."""

    schemas = _SCHEMAS
    named = {name: ("id", get_partition_column(name), "x") for name in NUMBERED_TABLES}
    exported = ("fit_runs", *NUMBERED_TABLES)

    def table(self, name: str, layout: PartitionLayout | None = None) -> Table:
        return Table(
            self.spark,
            f"{self.output}/{name}",
            _SCHEMAS[name],
            layout,
            table_counts(name),
        )

    def fit_inputs(self) -> FitInputs:
        """Return the stored fit inputs, with `id` renamed to `row_id`."""
        runs, training, ideal_functions = map(
            self.pinned().read, ("fit_runs", "training_data", "ideal_functions")
        )
        catalogue = Catalogue.from_sheets(
            ideal_functions.withColumnRenamed("id", "row_id")
        )
        return FitInputs(runs, training.withColumnRenamed("id", "row_id"), catalogue)

    def model(self) -> Model:
        """The stored model, with the tolerance factor of the stored labels, so that it labels further points alike."""
        snapshot = self.pinned()
        factor = _get_stored_factor(snapshot.read("settings"), TOLERANCE_FACTOR)
        return replace(
            snapshot.fit_inputs().model_of(snapshot.read("model")), factor=factor
        )

    def set_factor(self, factor: float) -> None:
        """Record the tolerance factor of the labels that are published next."""
        self.table("settings").replace(
            self.spark.range(1, numPartitions=1).select(lit(factor).alias("factor"))
        )

    def agree_on_factor(self, requested_factor: float | None) -> float:
        """The tolerance factor for labels that are added to the stored ones. The first labels settle it.

        Raises `TableError` if another is `wanted`, since the labels of one analysis must be comparable.
        """
        factor = _get_stored_factor(self.table("settings").read())
        if factor is None:
            factor = TOLERANCE_FACTOR if requested_factor is None else requested_factor
            validate_tolerance_factor(factor)
            self.set_factor(factor)
        elif requested_factor not in (None, factor):
            raise TableError(
                f"{self.output} is labelled with the factor {factor}, not {requested_factor}; relabel it first"
            )
        return factor

    def labelled(self) -> DataFrame:
        """Return the stored results, with `id` renamed to `point_id`."""
        return self.read("test_results").withColumnRenamed("id", "point_id")

    def report(self) -> AnalysisReport:
        """Return the counts observed while the published tables were written."""
        training_counts, ideal_counts, result_counts = map(
            self.pinned().counts, NUMBERED_TABLES
        )
        return AnalysisReport(
            training_counts["n_rows"], ideal_counts["n_rows"], **result_counts
        )

    def run_totals(self) -> DataFrame:
        """Return per-run totals aggregated from the stored tables."""
        snapshot = self.pinned()
        totals = snapshot.read("fit_runs").select("run_id")
        for name, agg_exprs in {
            "training_data": ["count(*) AS n_training_rows"],
            "model": ["count(ideal_func_no) AS n_winners"],
            "test_results": [
                "count(*) AS n_points",
                "count(delta_y) AS n_matched",
                "sum(delta_y) AS sum_delta_y",
            ],
        }.items():
            totals = totals.join(
                snapshot.read(name).groupBy("run_id").agg(*map(expr, agg_exprs)),
                "run_id",
                "left",
            )
        return totals.fillna(
            0, ["n_training_rows", "n_winners", "n_points", "n_matched"]
        )


def analyse_tables(
    spark: SparkSession,
    input_dir: str,
    output: str,
    job_id: str | None = None,
    factor: float = TOLERANCE_FACTOR,
) -> AnalysisReport:
    """Analyse the Parquet tables in `input_dir` and overwrite the stored tables under `output`.

    Rerunning with the same `job_id` resumes an interrupted job and skips completed work.
    """
    store = AnalysisStore(spark, output)
    run_analysis(AnalysisInputs.read(spark, input_dir), store, job_id, factor)
    report = store.report()
    logger.info("analysis stored under %s: %s", output, report)
    return report


def run_analysis(
    inputs: AnalysisInputs,
    store: AnalysisStore,
    job_id: str | None = None,
    factor: float = TOLERANCE_FACTOR,
) -> None:
    for written_tables in run_analysis_stages(inputs, store, job_id, factor):
        logger.info(
            "stored: %s",
            ", ".join(written_tables) or "nothing, this stage was already finished",
        )


def run_analysis_stages(
    inputs: AnalysisInputs,
    store: AnalysisStore,
    job_id: str | None = None,
    factor: float = TOLERANCE_FACTOR,
) -> Iterator[list[str]]:
    """Run the analysis in stages, yielding the names of the tables written by each stage.

    Each table commits the job's transaction id atomically with its rows. This acts as a durable checkpoint:
    tables already committed by this job are skipped. The job's writes are not visible to readers until the last
    stage completes.
    """
    validate_tolerance_factor(factor)
    inputs.require_storable()
    store.require_own()
    txn_id = TransactionId(job_id or uuid.uuid4().hex)
    tables = {
        name: store.table(name).create() for name in (*STORED_SCHEMAS, "run_activity")
    }
    fit_inputs = inputs.for_fit()

    def build_results() -> DataFrame:
        store.set_factor(factor)
        return assign_points(
            inputs.stored_form("test_results"),
            fit_inputs.model_of(tables["model"].read()),
            factor,
        )

    input_tables = ("fit_runs", "training_data", "ideal_functions", "run_activity")
    stages = [
        {name: partial(inputs.stored_form, name) for name in input_tables}
        | {"model": lambda: select_best_fit(fit_inputs)},
        {"test_results": build_results},
    ]
    for stage in stages:
        pending = {
            name: build
            for name, build in stage.items()
            if not tables[name].holds(txn_id)
        }
        writes = [
            lambda name=name, build=build: tables[name].replace(build(), txn_id)
            for name, build in pending.items()
        ]
        run_concurrently(store.spark, *writes)
        if stage is stages[-1]:
            store.table("load_log").restore(0)
            store.publish()
        yield list(pending)


def relabel(store: AnalysisStore, factor: float) -> None:
    """Label the stored points again with another tolerance factor, which later loads keep. Nothing is fitted."""
    validate_tolerance_factor(factor)
    snapshot = store.pinned()
    store.rewind()
    points = snapshot.read("test_results").drop(*LABEL_COLUMNS)
    store.table("test_results").replace(assign_points(points, snapshot.model(), factor))
    store.set_factor(factor)
    store.publish()


def get_latest_activity(events: DataFrame) -> DataFrame:
    """Aggregate events into one `run_activity` row per run. `last_active_at` is null if it is null in any event."""
    last_active_at = expr(
        "if(every(last_active_at IS NOT NULL), max(last_active_at), NULL) AS last_active_at"
    )
    return events.groupBy("run_id").agg(
        last_active_at, expr("any(is_archived) AS is_archived")
    )


def _get_stored_factor(
    settings: DataFrame, default: float | None = None
) -> float | None:
    row = settings.first()
    return row["factor"] if row else default


def _to_activity_events(df: DataFrame, timestamp_col: str) -> DataFrame:
    timestamp_expr = timestamp_col if timestamp_col in df.columns else "NULL"
    return df.selectExpr(
        "run_id",
        f"timestamp({timestamp_expr}) AS last_active_at",
        "false AS is_archived",
    )


def _with_sequential_ids(
    df: DataFrame, order_col: str, partition_col: str, curve_columns: tuple[str, ...]
) -> DataFrame:
    value_exprs = [
        f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
        for name in ("x", *curve_columns)
    ]
    return with_row_ids(
        df.selectExpr(order_col, partition_col, *value_exprs), order_col
    ).drop(order_col)
