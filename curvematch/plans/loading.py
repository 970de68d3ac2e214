"""Read fit inputs, and save and load fitted models."""

from pyspark.sql import SparkSession

from curvematch.operators.catalogue import Catalogue
from curvematch.operators.model import MODEL_SCHEMA, Model
from curvematch.operators.selection import FitInputs, select_best_fit
from curvematch.runtime import run_concurrently
from curvematch.sources.inputs import read_input
from curvematch.sources.tables import Table, partition_by_id


def read_fit_inputs(spark: SparkSession, input_dir: str) -> FitInputs:
    """Read the runs, training data and catalogues from `input_dir`, validating their required columns."""
    return FitInputs(
        *run_concurrently(
            spark,
            lambda: read_input(spark, input_dir, "fit_runs"),
            lambda: read_input(spark, input_dir, "training_data"),
            lambda: Catalogue.from_sheets(
                read_input(spark, input_dir, "ideal_functions")
            ),
        )
    )


def model_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, MODEL_SCHEMA, partition_by_id("run_id"))


def fit_and_save(inputs: FitInputs, location: str) -> Model:
    """Select the best-fit functions and overwrite the saved model at `location`."""
    table = model_table(inputs.runs.sparkSession, location)
    table.replace(select_best_fit(inputs))
    return inputs.model_of(table.read())


def load_model(location: str, catalogue: Catalogue) -> Model:
    """Load a saved model to label points against `catalogue` without refitting."""
    df = Table(catalogue.grid.sparkSession, location).read()
    return Model(
        df, catalogue, n_series=df.selectExpr("ifnull(max(series_rank), 1)").first()[0]
    )
