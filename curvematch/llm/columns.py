"""Helpers for adding columns to a DataFrame without colliding with its existing columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    ifnull,
    lit,
    regexp_count,
    transform,
)

from curvematch.functions.sql_text import quoted
from curvematch.llm.kernels.memory import release_free_memory
from curvematch.llm.kernels.texts import iter_batch_slices

MEGABYTE = 1 << 20


def null_to_empty(text: Column | str) -> Column:
    return ifnull(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a proxy for the token count before tokenization."""
    return regexp_count(text, lit(r"\S+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
    size: int = MEGABYTE,
) -> Column:
    """Apply `kernel` as an Arrow UDF to slices of about `size` bytes or tokens of the first input.

    Rows are never split, so memory usage scales with the longest text rather than with Spark's batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes multiple inputs as a tuple and a single input as a plain array.
            columns = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in iter_batch_slices(columns[0], size):
                yield kernel(*(column[batch_slice] for column in columns))
        release_free_memory()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*inputs)


def isolate_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns`, aliasing all existing columns except `doc_id` and `text` to avoid name collisions."""
    aliased_columns = [
        col(quoted(name)).alias(alias) for alias, name in _column_aliases(df).items()
    ]
    return df.select(
        *aliased_columns,
        *(column.alias(name) for name, column in working_columns.items()),
    )


def restore_columns(
    isolated_df: DataFrame, original_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Undo `isolate_columns` and append `new_columns`, which replace same-named columns of `original_df`."""
    names = {
        alias: name
        for alias, name in _column_aliases(original_df).items()
        if name.lower() not in new_columns
    }
    return isolated_df.select(*names, *new_columns.values()).toDF(
        *names.values(), *new_columns
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column."""
    isolated_df = isolate_columns(df, fields=struct)
    field_names = isolated_df.schema["fields"].dataType.names
    return restore_columns(
        isolated_df, df, **{name: col("fields")[name] for name in field_names}
    )


def _column_aliases(df: DataFrame) -> dict[str, str]:
    indexed_names = enumerate(df.columns)
    return {
        name if name.lower() in ("doc_id", "text") else f"hidden_{index}": name
        for index, name in indexed_names
    }
