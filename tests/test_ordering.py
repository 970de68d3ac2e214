"""Tests that chunked window functions match native Spark windows over whole groups."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id

from curvematch.operators import ordering
from curvematch.operators.ordering import (
    PrecedingMax,
    GroupCount,
    FollowingMin,
    Lag,
    RunningSum,
    with_window_columns,
    with_row_ids,
)
from tests.support import assert_rows, collect_rows, get_shuffled_columns


@pytest.fixture
def skewed(spark):
    """Return skewed rows: half have key 0, some have a null key, and a third tie on the first sort column."""
    return spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 37, 5)) AS key",
        "if(id % 3 = 0, 7, nullif(pmod(hash(id), 500), 3)) AS at",
        "id",
        "pmod(hash(id, 1), 1000) AS value",
    )


@pytest.mark.parametrize(
    ("rows_per_chunk", "max_cuts"), [(20, 10_000), (1, 9), (10**9, 10_000)]
)
def test_chunked_windows_match_native_windows(
    skewed, monkeypatch, rows_per_chunk, max_cuts
):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", rows_per_chunk)
    monkeypatch.setattr(ordering, "MAX_CUTS", max_cuts)
    value = col("value")
    sparse_id = expr("if(value < 9, id, NULL)")
    window_functions = {
        "a": RunningSum(value),
        "b": GroupCount(),
        "c": Lag(value),
        "d": PrecedingMax(sparse_id),
        "e": FollowingMin(sparse_id),
    }
    window = "PARTITION BY key ORDER BY at, id"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(value) OVER ({window})",
        "count(*) OVER (PARTITION BY key)",
        f"lag(value) OVER ({window})",
        f"max(if(value < 9, id, NULL)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"min(if(value < 9, id, NULL)) OVER ({window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_rows(
        with_window_columns(skewed, ["key"], ["at", "id"], **window_functions),
        expected_df,
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_row_ids_are_consecutive_in_sort_order(spark, monkeypatch, n_rows):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", 50)
    numbered_rows = collect_rows(
        with_row_ids(spark.range(n_rows).selectExpr("xxhash64(id) AS key"), "key")
    )
    assert [row_id for _, row_id in sorted(numbered_rows)] == list(range(1, n_rows + 1))


def test_hot_key_is_spread_across_partitions(spark, many_tasks):
    numbered_df = with_window_columns(
        spark.range(4000).selectExpr("id DIV 9999 AS key", "id"),
        ["key"],
        ["id"],
        place=ordering.row_number(),
    )
    partition_counts = collect_rows(
        numbered_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("place"))
    )
    assert max(count for _, count in partition_counts) < 4000 / 4


@pytest.mark.parametrize("extra", [[-(2**63), 2**63 - 1], [7, 7], [None]])
def test_row_ids_avoid_payload_shuffle_for_unique_dense_keys(spark, monkeypatch, extra):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", 50)
    keys_df = (
        spark.range(-2000, 2000)
        .where("hash(id) % 3 != 0")
        .union(spark.range(1).select(explode(lit(extra))))
    )
    numbered_df = with_row_ids(
        keys_df.selectExpr("id AS key", "string(id) AS payload"), "key"
    )
    expected = sorted(
        collect_rows(keys_df), key=lambda row: (row[0] is not None, row[0])
    )
    assert_rows(
        numbered_df.select("id", "key"),
        [(row_id, key) for row_id, (key,) in enumerate(expected, 1)],
    )
    assert numbered_df.columns == ["key", "payload", "id"]
    assert any(
        "payload" in columns for columns in get_shuffled_columns(numbered_df)
    ) == (extra[0] in (7, None))
