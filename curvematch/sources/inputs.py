"""Read input tables from a data folder, each stored as a `<name>.parquet` file or folder."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from curvematch.errors import DataLoadError
from curvematch.runtime import run_concurrently
from curvematch.schemas import INPUT_SCHEMAS, require_columns


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table. Raises `DataLoadError` if the table or a required column is missing."""
    path = f"{folder}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise DataLoadError(
            f"cannot read {name} from {path}: {error.getMessage()}"
        ) from error
    return require_columns(df, INPUT_SCHEMAS[name].names, name)


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently."""
    return run_concurrently(
        spark, *(partial(read_input, spark, folder, name) for name in names)
    )


def require_rows(df: DataFrame, source_name: str) -> DataFrame:
    """Return `df`, or raise `DataLoadError` if it has no rows."""
    if df.isEmpty():
        raise DataLoadError(f"{source_name} is empty")
    return df
