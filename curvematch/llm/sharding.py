"""Bin-pack indivisible groups of rows into fixed-capacity shards using best-fit decreasing.

Spark computes a histogram of group sizes, which has at most sqrt(2 * total size) + 1 entries. The packing is planned
from this histogram alone and is identical to placing the groups one at a time. Spark then ranks the groups within
each size and joins them to the plan to look up their shards.
"""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, struct, xxhash64

from curvematch.llm.bin_packing import (
    Placement,
    best_fit_decreasing,
    find_min_capacity,
    rebalance_bins,
)
from curvematch.llm.columns import isolate_columns, restore_columns
from curvematch.llm.shuffles import store, with_exclusive_prefix_sum
from curvematch.operators.skew import join_per_key, with_block_counts

# Equal-sized groups are joined to their placements in pages of this many, so a common size does not become a hot key.
GROUPS_PER_PAGE = 128


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` column, co-locating rows with the same `group` key. The key should be short.

    Pass either the shard `capacity`, or `n_shards` to search for the smallest capacity that needs at most that many
    shards. With `n_shards`, shards are then rebalanced so that none exceeds the smallest by more than one of its own
    groups. A group that exceeds the capacity, such as a very long text, gets a dedicated shard. Equal-sized groups are
    placed in hash order. Null is a valid group key, null or negative sizes count as 0, and duplicate rows all count.
    Other columns pass through, and empty input produces no shards.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = greatest(size.cast("long"), lit(0))
    keyed = isolate_columns(rows, size=size, group=struct(group.alias("key")))
    groups = store(keyed.groupBy("group").agg(F.sum("size").alias("size")))
    histogram = groups.groupBy("size").count().toArrow().to_pydict()
    size_counts = dict(zip(histogram["size"], histogram["count"], strict=True))
    plan = best_fit_decreasing(
        size_counts, capacity or find_min_capacity(size_counts, n_shards)
    )
    plan = rebalance_bins(plan, n_shards) if n_shards else plan
    sharded = join_per_key(
        keyed,
        store(_assign_groups_to_shards(groups, plan)),
        ["group"],
        spread_by=["doc_id"],
    )
    return restore_columns(sharded, rows, shard=col("shard"))


def with_slots(sharded: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add `slot`, a consecutive zero-based row index within each `shard`, ordered by the hash of `id_cols`.

    Rows with equal `id_cols` values, including nulls, get adjacent slots in nondeterministic order.
    """
    keyed = _with_slot_order(sharded, id_cols)
    ranked = with_exclusive_prefix_sum(
        keyed, "slot", lit(1), "shard", "draw", ties=["identity"]
    )
    return restore_columns(ranked, sharded, slot=col("slot"))


def write_shards(
    sharded: DataFrame,
    path: str,
    id_cols: Sequence[str] = ("doc_id",),
    rows_per_part: int = 250_000,
) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with rows in slot order across the numbered part files.

    Shards of up to `rows_per_part` rows are written as one file. Larger shards are split to allow parallel writes.
    """
    (rows,) = with_block_counts(
        [_with_slot_order(sharded, id_cols)], ["shard"], rows_per_part
    )
    part_index = expr(
        "least(floor((draw / pow(2, 64) + 0.5) * _n_blocks[0]), _n_blocks[0] - 1)"
    )
    ordered = rows.repartitionByRange("shard", part_index).sortWithinPartitions(
        "shard", "draw", "identity"
    )
    restore_columns(ordered, sharded, shard=col("shard")).write.partitionBy(
        "shard"
    ).parquet(path)


def _with_slot_order(sharded: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return isolate_columns(
        sharded, shard=col("shard"), draw=xxhash64(*id_cols), identity=struct(*id_cols)
    )


def _assign_groups_to_shards(groups: DataFrame, plan: Iterable[Placement]) -> DataFrame:
    plan_table = pa.table(pd.DataFrame(plan, columns=Placement._fields, dtype="int64"))
    placements = groups.sparkSession.createDataFrame(plan_table)
    pages = expr(
        f"sequence(first div {GROUPS_PER_PAGE}, (first + n_items - 1) div {GROUPS_PER_PAGE})"
    )
    hashed = groups.withColumn("draw", xxhash64("group"))
    ranked = with_exclusive_prefix_sum(
        hashed, "number", lit(1), "size", "draw", ties=["group"]
    )
    return (
        ranked.withColumn("page", expr(f"number div {GROUPS_PER_PAGE}"))
        # Force a sort-merge join: the exploded placements grow with the group count, which Spark's estimate misses.
        .join(
            placements.withColumn("page", explode(pages)).hint("merge"),
            ["size", "page"],
        )
        .where("number >= first AND number < first + n_items")
        .select("group", col("bin").cast("int").alias("shard"))
    )
