"""Order conversation turns without shuffling their texts or sending a long conversation to a single task."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from curvematch.llm.columns import null_to_empty
from curvematch.llm.kernels.digests import digest_runs
from curvematch.llm.shuffles import with_bloom_filter_flag, store
from curvematch.operators.ordering import (
    GroupCount,
    RunningSum,
    ChunkedWindowFunction,
    with_window_columns,
    row_number,
)
from curvematch.operators.skew import join_per_key
from curvematch.runtime import union_all

# Prefix lengths for range-partitioning distinct texts; they limit the size of the broadcast chunk boundaries.
ROLE_BYTES, TEXT_BYTES = 32, 256


class _TextRank(RunningSum):
    """Row number ordered by full role and text, which can be long and so are excluded from chunk boundaries."""

    def local(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        return super().local(window, ["role", "text"])


def conversation_key() -> Column:
    """Wrap `conv_id` in a struct to make it a null-safe key."""
    return struct(col("conv_id").cast("long").alias("conv_id")).alias("conv")


def conversation_rows(turns: DataFrame) -> DataFrame:
    """Select the `conv` key, `turn`, `role` and `text`, replacing a null role or text with an empty string."""
    return turns.select(
        conversation_key(),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )


def turn_content_hash() -> Column:
    """Return the SHA-256 hash of a row's role and text, truncated to 128 bits."""
    serialized = concat(octet_length("role").cast("string"), lit(":"), "role", "text")
    return unhex(substring(sha2(serialized, 256), 1, 32))


def with_turn_positions(
    df: DataFrame,
    window_funcs: Mapping[str, ChunkedWindowFunction] | None = None,
    **metrics: Column,
) -> DataFrame:
    """Return `conv`, `turn`, the `metrics`, a 1-based `position` and `n_turns` for each row of `conversation_rows`.

    Rows are ordered by turn, nulls first, with ties broken by role and text. Only the distinct texts of tied rows are
    shuffled. This gives each row a compact, unique sort key, so a large conversation is split across tasks even if
    all its rows have the same turn number or are exact duplicates.

    Each entry in `window_funcs` adds a column computed over the conversation, and may use the metrics and position.
    """
    keyed = df.withColumn("place", struct("conv", "turn"))
    ties = store(keyed.groupBy("place").count().where("count > 1"))
    columns = ["conv", "turn", monotonically_increasing_id().alias("row_no")]
    columns += [value.alias(name) for name, value in metrics.items()]
    if ties.isEmpty():
        ranked = store(keyed.select(*columns, lit(0).alias("tie_rank")))
    else:
        ranked = _with_tie_ranks(
            with_bloom_filter_flag(keyed, ties, "place", "is_tied"), columns
        )
    order_by = ["turn", "tie_rank", "row_no"]
    ordered = with_window_columns(
        ranked, ["conv"], order_by, position=row_number(), n_turns=GroupCount()
    )
    # Order by the materialized keys, not by position, so finding chunk boundaries does not recompute row numbers.
    return (
        with_window_columns(ordered, ["conv"], order_by, **window_funcs)
        if window_funcs
        else ordered
    ).drop("tie_rank", "row_no")


def digest_by_key(pieces: DataFrame, key: str, separator: str) -> DataFrame:
    """Return the hex `sha256` per `key` of its `piece` strings, ordered by `place` and joined with `separator`.

    SHA-256 cannot be partially aggregated, so each key's pieces stream through one hasher without being collected.
    """
    schema = pieces.select(key, lit(None).cast("string").alias("sha256")).schema
    ordered = (
        pieces.repartition(key)
        .sortWithinPartitions(key, "place")
        .select(key, col("piece").cast("binary"))
    )
    return ordered.mapInArrow(
        partial(digest_runs, to_arrow_schema(schema), separator.encode()), schema
    )


def _with_tie_ranks(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Select `columns` and add `tie_rank`, which ranks all rows flagged `is_tied` by role and text."""
    projected = store(
        df.select(*columns, when(col("is_tied"), turn_content_hash()).alias("tie"))
    )
    prefixes = store(df.where("is_tied").select("role", "text").distinct()).selectExpr(
        "*",
        f"substring(binary(role), 1, {ROLE_BYTES}) AS role_start",
        # If the role may have been truncated, the text prefix is not a valid secondary sort key.
        f"substring(binary(text), 1, if(octet_length(role) < {ROLE_BYTES}, {TEXT_BYTES}, 0)) AS text_start",
    )
    ranked_texts = with_window_columns(
        prefixes, [], ["role_start", "text_start"], tie_rank=_TextRank(lit(1))
    )
    ranks = store(ranked_texts.select(turn_content_hash().alias("tie"), "tie_rank"))
    tied = store(
        join_per_key(
            projected.where("tie IS NOT NULL"), ranks, ["tie"], spread_by=["row_no"]
        )
    )
    return union_all([tied, projected.where("tie IS NULL")]).drop("tie")
