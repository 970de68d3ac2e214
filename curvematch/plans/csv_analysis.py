"""Run the analysis on CSV input of any size: three files for a single run, or three directories for multiple runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curvematch.errors import DataLoadError
from curvematch.functions.sql_text import string_array
from curvematch.operators.assignment import LABELLED_SCHEMA, assign_points
from curvematch.operators.ordering import with_row_ids
from curvematch.operators.selection import fit_model
from curvematch.plans.analysis import (
    AnalysisInputs,
    AnalysisReport,
    AnalysisStore,
    run_analysis,
)
from curvematch.plans.publishing import publish_analysis
from curvematch.runtime import materialize, run_concurrently
from curvematch.schemas import (
    IDEAL_FUNCTIONS,
    TEST_POINTS,
    TRAINING_DATA,
    double_fields,
    schema,
)
from curvematch.sources.csv_files import FILE_ORDER_COLUMNS, read_csv, read_header
from curvematch.sources.tables import Table
from curvematch.sources.uploads import REQUIRED_COLUMNS

# Used as both `run_id` and `catalogue_id` in a single-run analysis.
SINGLE_RUN_ID = 1


def analyse_files(
    spark: SparkSession, train_path: str, ideal_path: str, test_path: str, output: str
) -> AnalysisReport:
    """Analyse one run's training, ideal function and test files, and write the tables and reports under `output`.

    All three files are validated before anything is written. Ties are broken by column order in the file.
    """
    training, ideal_functions, points = run_concurrently(
        spark,
        lambda: _read_csv_with_row_ids(spark, train_path, "train", "row_id", "run_id"),
        lambda: _read_csv_with_row_ids(
            spark, ideal_path, "ideal", "row_id", "catalogue_id"
        ),
        lambda: _read_csv_with_row_ids(spark, test_path, "test", "point_id", "run_id"),
    )
    runs = spark.range(SINGLE_RUN_ID, SINGLE_RUN_ID + 1, numPartitions=1).selectExpr(
        "id AS run_id",
        "id AS catalogue_id",
        f"{_curve_order_sql(training, 'train')} AS series_order",
        f"{_curve_order_sql(ideal_functions, 'ideal')} AS candidate_order",
    )
    store = AnalysisStore(spark, output)
    run_analysis(AnalysisInputs(runs, training, ideal_functions, points), store)
    publish_analysis(store)
    return store.report()


def analyse_csv_folders(
    runs: DataFrame, train_dir: str, ideal_dir: str, test_dir: str, output: str
) -> DataFrame:
    """Fit and label from three CSV directories whose rows already have ids, and write the results to `output`."""
    spark = runs.sparkSession
    inputs = AnalysisInputs(
        runs,
        *run_concurrently(
            spark,
            lambda: read_csv(spark, train_dir, TRAINING_DATA),
            lambda: read_csv(spark, ideal_dir, IDEAL_FUNCTIONS),
            lambda: read_csv(spark, test_dir, TEST_POINTS),
        ),
    )
    table = Table(spark, output, LABELLED_SCHEMA)
    table.replace(assign_points(inputs.test_points, fit_model(inputs.for_fit())))
    return table.read()


def _read_csv_with_row_ids(
    spark: SparkSession, path: str, kind: str, id_col: str, partition_col: str
) -> DataFrame:
    required_columns = REQUIRED_COLUMNS[kind]
    df = read_csv(spark, path, schema(**double_fields(*required_columns)), ordered=True)
    extra_columns = [
        name for name in read_header(spark, path) if name not in required_columns
    ]
    if extra_columns:
        raise DataLoadError(
            f"{path} has columns that its table lacks: {', '.join(extra_columns)}"
        )
    df_with_ids = with_row_ids(df, *FILE_ORDER_COLUMNS, name=id_col).drop(
        *FILE_ORDER_COLUMNS
    )
    return materialize(
        df_with_ids.withColumn(partition_col, lit(SINGLE_RUN_ID).cast("bigint"))
    )


def _curve_order_sql(df: DataFrame, kind: str) -> str:
    return string_array(
        name for name in df.columns if name in REQUIRED_COLUMNS[kind][1:]
    )
