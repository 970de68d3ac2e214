"""Incrementally update stored readings, models and labels after corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.types import StructType

from curvematch.functions.numeric import nan_to_null_columns
from curvematch.operators.assignment import (
    LABELLED_SCHEMA,
    assign_points,
    filter_by_runs,
)
from curvematch.operators.corrections import (
    get_valid_corrections,
    apply_corrections,
    corrected_runs,
    drop_withdrawn,
    get_invalid_corrections,
)
from curvematch.operators.model import FIT_COLUMNS, Model
from curvematch.operators.selection import FitInputs, select_best_fit
from curvematch.runtime import materialize, run_concurrently
from curvematch.schemas import (
    BIGINT,
    SERIES_COLUMNS,
    TRAINING_CORRECTIONS,
    TRAINING_DATA,
    schema,
)
from curvematch.sources.tables import Table, partition_by_id

# Original readings have a `row_id`; corrections have a `correction_id`.
READINGS_SCHEMA = StructType([*schema(row_id=BIGINT), *TRAINING_CORRECTIONS])

_SERIES_KEYS = ["run_id", "series_name"]


class TrainingStore:
    """The training readings under `output`, and a quarantine table for corrections with a missing `x`."""

    def __init__(self, spark: SparkSession, output: str):
        self.readings = Table(
            spark, f"{output}/training_data", READINGS_SCHEMA, partition_by_id("run_id")
        )
        self.quarantine = Table(
            spark,
            f"{output}/quarantined_corrections",
            TRAINING_CORRECTIONS,
            partition_by_id("run_id"),
        )

    def load(self, training: DataFrame) -> None:
        """Overwrite all readings."""
        self.readings.replace(
            training.select(*TRAINING_DATA.names).withColumns(
                nan_to_null_columns("x", *SERIES_COLUMNS)
            )
        )

    def merge(self, corrections: DataFrame) -> None:
        """Update, insert and soft-delete readings. The merge is idempotent and independent of batching and order."""
        valid_corrections = get_valid_corrections(corrections)

        def merge_corrections(existing: DataFrame) -> DataFrame:
            prior_corrections = existing.where("correction_id IS NOT NULL").drop(
                "row_id"
            )
            return apply_corrections(
                existing.where("correction_id IS NULL"),
                prior_corrections.unionByName(valid_corrections),
            )

        run_concurrently(
            corrections.sparkSession,
            lambda: self.readings.merge(valid_corrections, merge_corrections),
            lambda: self.quarantine.upsert(
                get_invalid_corrections(corrections).select(*valid_corrections.columns),
                ["run_id", "correction_id"],
            ),
        )

    def read(self) -> DataFrame:
        """Return the current readings, excluding withdrawn ones."""
        return drop_withdrawn(self.readings.read()).select(
            "row_id", "correction_id", "run_id", "x", *SERIES_COLUMNS
        )


def results_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, LABELLED_SCHEMA, partition_by_id("run_id"))


def refit_corrected_runs(
    model_table: Table, inputs: FitInputs, corrections: DataFrame
) -> DataFrame:
    """Refit the corrected runs and upsert them into `model_table`.

    Returns the updated model with each series' previous best-fit function and maximum deviation.
    """
    previous_fits = model_table.read().selectExpr(
        *_SERIES_KEYS, "ideal_func_no AS old_func_no", "max_dev AS old_max_dev"
    )
    corrected_inputs = corrected_runs(inputs, corrections)
    model_table.upsert(
        select_best_fit(corrected_inputs), ["run_id"], scope=corrected_inputs.runs
    )
    return (
        model_table.read()
        .select(*FIT_COLUMNS)
        .join(previous_fits, _SERIES_KEYS, "left")
        .join(
            corrected_inputs.runs.selectExpr("run_id", "true AS refitted"),
            "run_id",
            "left",
        )
        .fillna(False, ["refitted"])
    )


def reassign_points(results: Table, old_model: Model, new_model: Model) -> DataFrame:
    """Relabel the stored points of runs whose model changed, and upsert the points whose label changed.

    Returns those points with their old and new labels and the `change` type: gained, lost or moved.
    """
    compare_columns = [*_SERIES_KEYS, "ideal_func_no", "max_dev"]
    changed_runs = materialize(
        new_model.rows.select(*compare_columns)
        .subtract(old_model.rows.select(*compare_columns))
        .select("run_id")
        .distinct()
    )
    stored_points = filter_by_runs(results.read_near(changed_runs), changed_runs)
    relabelled = assign_points(
        stored_points.withColumnsRenamed(
            {"ideal_func_no": "old_func_no", "delta_y": "old_delta_y"}
        ),
        new_model,
    )
    changed_points = materialize(
        relabelled.where("ideal_func_no IS DISTINCT FROM old_func_no")
    )
    results.upsert(
        changed_points.select(*LABELLED_SCHEMA.names), ["run_id", "point_id"]
    )
    change_type = (
        when(isnull("old_func_no"), "gained")
        .when(isnull("ideal_func_no"), "lost")
        .otherwise("moved")
    )
    return changed_points.withColumn("change", change_type).selectExpr(
        "point_id",
        "run_id",
        "change",
        "old_func_no",
        "old_delta_y",
        "ideal_func_no AS new_func_no",
        "delta_y AS new_delta_y",
    )
