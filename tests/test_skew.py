"""Tests that hot keys are split across partitions without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from curvematch import assign_points, runtime
from curvematch.operators.skew import (
    split_into_tiles,
    join_per_key,
    with_group_aggregates,
)
from tests.frames import make_model
from tests.limits import setting
from tests.support import assert_rows, max_partition_fraction, collect_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, rows, many_tasks, how
):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    joined_df = join_per_key(rows, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows(joined_df, rows.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_keeps_all_hot_keys_when_broadcast_limit_is_exceeded(spark, rows, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_LISTED_ROWS", 5)
    keys_df = rows.select("key").distinct()
    assert runtime.materialize_special_keys(keys_df).inputFiles()
    assert_rows(runtime.materialize_special_keys(keys_df), keys_df)


def test_tiled_join_matches_plain_join_and_bounds_tile_size(spark):
    left_df, right_df = (
        spark.range(90).selectExpr("id DIV 80 AS key", f"id AS {name}") for name in "ab"
    )
    tiled_left_df, tiled_right_df, tile_keys = split_into_tiles(
        left_df, right_df, ["key"], size=10
    )
    assert_rows(
        tiled_left_df.join(tiled_right_df, tile_keys).select("key", "a", "b"),
        left_df.join(right_df, "key"),
    )
    assert all(
        row[-1] <= 20
        for df in (tiled_left_df, tiled_right_df)
        for row in collect_rows(df.groupBy(*tile_keys).count())
    )


def test_group_aggregates_match_window_and_balance_partitions(rows, many_tasks):
    result_df = with_group_aggregates(
        rows, ["key"], spread_by=["id"], having="first < 99", first=F.min("id")
    )
    assert_rows(
        result_df,
        rows.dropna()
        .selectExpr("*", "min(id) OVER (PARTITION BY key) AS first")
        .where("first < 99"),
    )
    assert max_partition_fraction(result_df) < 0.5


def test_assignment_spreads_points_with_same_x_across_partitions(spark, many_tasks):
    model = make_model(spark, range(50), {"line": range(50)}, ("line", 1.0))
    skewed_df = runtime.materialize(
        spark.range(20_000).selectExpr("1L AS run_id", "7D AS x", "id / 1000 AS y")
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"),
    ):
        labelled_df = runtime.materialize(
            assign_points(skewed_df, model).withColumn("task", spark_partition_id())
        )
    assert (
        max(count for _, count in collect_rows(labelled_df.groupBy("task").count()))
        < 20_000 / 3
    )
