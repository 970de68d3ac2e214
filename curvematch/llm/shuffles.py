"""Utilities for reducing shuffle volume, mitigating skew and cleaning up shuffle files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from curvematch.runtime import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum Bloom filter size in 64-bit words. This bounds the broadcast size regardless of the number of keys.
SIEVE_WORDS = 1 << 19

# A `doc_id` with more rows than this is treated as skewed, e.g. a placeholder id or a heavily duplicated row.
MAX_ROWS_PER_ID = 16


def n_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def n_blocks(spark: SparkSession, n_bytes: int, bytes_per_block: float) -> int:
    """Return the number of blocks needed to stay within `bytes_per_block` and use all cores."""
    return max(ceil(n_bytes / bytes_per_block), spark.sparkContext.defaultParallelism)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in this context completes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with transient_shuffles(df.sparkSession):
        return materialize(df)


def with_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every row whose `key` is in `lookup`. False positives are possible.

    Uses a single-hash Bloom filter. `rows` is not shuffled, so wide rows can be filtered out map-side.
    """

    def with_bloom_bit(df: DataFrame) -> DataFrame:
        key_hash = xxhash64(key)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return df.withColumns(
            {"_word": pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS)), "_bit": bit_mask}
        )

    bloom_filter = (
        with_bloom_bit(lookup).groupBy("_word").agg(bit_or("_bit").alias("_bits"))
    )
    joined = with_bloom_bit(rows).join(broadcast(bloom_filter), "_word", "left")
    return joined.withColumn(flag_col, expr("ifnull(_bits, 0) & _bit != 0")).drop(
        "_word", "_bit", "_bits"
    )


def bloom_semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` on `key` to a `lookup` of any size, dropping most unmatched rows before the shuffle."""
    candidates = (
        with_bloom_filter_flag(rows, lookup, key, "_likely")
        .where("_likely")
        .drop("_likely")
    )
    return candidates.join(lookup.select(key).hint("merge"), key, "left_semi")


def split_skewed_ids(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those safe to partition by `doc_id` and those that may be skewed. Nulls count as one id.

    The skewed rows are materialized with a `_number` salt that distributes even identical rows and is stable across
    task retries.
    """
    skewed_ids = store(
        rows.groupBy("doc_id").count().where(col("count") > MAX_ROWS_PER_ID)
    )
    if skewed_ids.isEmpty():
        return rows, rows.limit(0).withColumn("_number", lit(0))
    flagged = with_bloom_filter_flag(rows, skewed_ids, "doc_id", "_crowded")
    non_skewed, skewed = (
        flagged.where(col("_crowded") == flag).drop("_crowded")
        for flag in (False, True)
    )
    return non_skewed, store(
        skewed.withColumn("_number", monotonically_increasing_id())
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    weight: Column,
    key: str,
    draw: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` within each non-null `key`, ordered by the 64-bit hash column `draw`.

    The leading bits of the hash split each key into more ranges than there are shuffle partitions, so no single task
    processes an entire key. The result is independent of the partition count.
    """
    n_bits = n_partitions(rows.sparkSession).bit_length()
    bucketed = rows.withColumn("_range", shiftright(draw, 64 - n_bits))
    preceding_ranges = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = bucketed.groupBy(key, "_range").agg(F.sum(weight).alias("_total"))
    offsets = range_totals.select(
        key, "_range", F.sum("_total").over(preceding_ranges).alias("_offset")
    )
    preceding_rows = (
        Window.partitionBy(key, "_range")
        .orderBy(draw, *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = zeroifnull("_offset") + zeroifnull(F.sum(weight).over(preceding_rows))
    return (
        bucketed.join(offsets, [key, "_range"])
        .withColumn(name, prefix_sum)
        .drop("_range", "_offset")
    )
