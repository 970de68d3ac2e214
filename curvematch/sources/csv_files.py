"""Read large CSV files and folders in parallel with strict validation, and write them without loss of precision."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from curvematch.errors import DataLoadError
from curvematch.functions import csv_text
from curvematch.functions.sql_text import quoted, string
from curvematch.runtime import materialize
from curvematch.schemas import DOUBLE, STRING, require_columns
from curvematch.sources.inputs import require_rows

# Sort keys that restore the original file and line order of the rows returned by `read_csv`.
FILE_ORDER_COLUMNS = ("_file", "_offset", "_line")

_DIALECT_OPTIONS = {"escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Without these options, Spark resolves columns by position, and column pruning hides rows with the wrong field count.
_STRICT_READ_OPTIONS = {
    "header": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}

# Matches job failures caused by invalid data rather than cluster problems.
_DATA_ERROR_PATTERN = re.compile(
    r"\[(?:MALFORMED_CSV_RECORD|USER_RAISED_EXCEPTION)\].*|.*CSV header.*(?:\n.*){0,4}"
)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, ordered: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, resolving the columns of `schema` by name.

    Columns keep their header order, and those not in `schema` are dropped. If `ordered` is true,
    `FILE_ORDER_COLUMNS` are appended. The input is parsed once, eagerly, so all data errors raise
    `DataLoadError` immediately: missing or empty input, missing, duplicate or inconsistent headers,
    rows with the wrong field count, and non-numeric values.
    """
    header = read_header(spark, path)
    raw_df = spark.read.options(**_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS).csv(
        path, StructType([StructField(name, STRING) for name in header])
    )
    require_columns(raw_df, schema.names, path)
    columns = [_parse_column(schema[name]) for name in header if name in schema.names]
    if ordered:
        order_exprs = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id()",
        )
        columns += [
            F.expr(expr).alias(name)
            for expr, name in zip(order_exprs, FILE_ORDER_COLUMNS, strict=True)
        ]
    try:
        return require_rows(materialize(raw_df.select(*columns)), path)
    except (PySparkException, Py4JJavaError) as error:
        error_match = _DATA_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise DataLoadError(
            f"cannot read {path}: {error_match.group().strip()}"
        ) from error


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of one of the files in a folder."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        raise DataLoadError(f"cannot read {path}: {error.getMessage()}") from error
    header_row = (
        lines.where("trim(value) <> ''").selectExpr(csv_text.cells("value")).first()
    )
    if header_row is None:
        raise DataLoadError(f"{path} is empty")
    column_names = list(header_row[0])
    if len({name.lower() for name in column_names}) < len(column_names):
        raise DataLoadError(
            f"{path} repeats a name in its header: {','.join(column_names)}"
        )
    return column_names


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder, encoding missing values as NA and infinities as inf and -inf."""

    def format_double(name: str) -> str:
        non_finite_cases = "WHEN double('NaN') THEN NULL WHEN double('inf') THEN 'inf' WHEN double('-inf') THEN '-inf'"
        return f"CASE {name} {non_finite_cases} ELSE string({name}) END AS {name}"

    columns = [
        (
            format_double(quoted(field.name))
            if field.dataType == DOUBLE
            else quoted(field.name)
        )
        for field in df.schema
    ]
    df.selectExpr(*columns).write.options(**_DIALECT_OPTIONS).csv(
        folder, header=True, nullValue="NA"
    )


def _parse_column(field: StructField) -> Column:
    column = quoted(field.name)
    type_name = field.dataType.simpleString()
    cast_expr = f"try_cast({column} AS {type_name})"
    if field.dataType == DOUBLE:
        cast_expr = f"if({csv_text.is_number(column)}, {cast_expr}, NULL)"
    error_message = f"concat({string(f'column {field.name} needs a {type_name} but holds ')}, {column})"
    fallback_expr = f"if({column} IS NULL OR {csv_text.is_missing(column)}, NULL, raise_error({error_message}))"
    return F.expr(f"coalesce({cast_expr}, {fallback_expr}) AS {column}")
