"""Column names and declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curvematch.errors import DataLoadError

# The standard sheets hold four observed series and fifty candidate curves in addition to their x column.
SERIES_COLUMNS = tuple(f"y{number}" for number in range(1, 5))
CANDIDATE_COLUMNS = tuple(f"y{number}" for number in range(1, 51))

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to `DOUBLE`, for unpacking into `schema`."""
    return dict.fromkeys(names, DOUBLE)


FIT_RUNS = schema(run_id=BIGINT, catalogue_id=BIGINT)
TRAINING_DATA = schema(
    row_id=BIGINT, run_id=BIGINT, **double_fields("x", *SERIES_COLUMNS)
)
IDEAL_FUNCTIONS = schema(
    row_id=BIGINT, catalogue_id=BIGINT, **double_fields("x", *CANDIDATE_COLUMNS)
)
TEST_POINTS = schema(point_id=BIGINT, run_id=BIGINT, x=DOUBLE, y=DOUBLE)
TIMED_POINTS = StructType(
    [*TEST_POINTS, *schema(measured_at=TIMESTAMP, received_at=TIMESTAMP)]
)
TRAINING_CORRECTIONS = schema(
    correction_id=BIGINT,
    run_id=BIGINT,
    **double_fields("x", *SERIES_COLUMNS),
    withdrawn=BOOLEAN,
    issued_at=TIMESTAMP,
)
CSV_UPLOADS = schema(
    file_id=BIGINT,
    submission_id=BIGINT,
    kind=STRING,
    received_at=TIMESTAMP,
    content=STRING,
)
STUDY_SERIES = schema(series_id=BIGINT, study_id=BIGINT, x=DOUBLE, y=DOUBLE)
STUDY_CANDIDATES = schema(
    sample_id=BIGINT,
    study_id=BIGINT,
    candidate_id=BIGINT,
    edition=INT,
    x=DOUBLE,
    y=DOUBLE,
)
STUDY_POINTS = schema(point_id=BIGINT, study_id=BIGINT, x=DOUBLE, y=DOUBLE)
SERIES_LABELS = schema(series_id=BIGINT, family=STRING)

# Required columns for each input table. Extra columns are allowed.
INPUT_SCHEMAS = {
    "fit_runs": FIT_RUNS,
    "training_data": TRAINING_DATA,
    "ideal_functions": IDEAL_FUNCTIONS,
    "test_points": TEST_POINTS,
    "training_corrections": TRAINING_CORRECTIONS,
    "csv_uploads": CSV_UPLOADS,
    "study_series": STUDY_SERIES,
    "study_candidates": STUDY_CANDIDATES,
    "study_points": STUDY_POINTS,
    "series_labels": SERIES_LABELS,
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return `df`, or raise a `DataLoadError` listing any missing required columns."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise DataLoadError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
