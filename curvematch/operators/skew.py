"""Joins and repartitioning that stay balanced under data skew.

Spark's adaptive skew join optimization is skipped when one side was just aggregated by the join key, or
when the next step groups by it. Both are typical here, so skewed keys are detected and split explicitly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_set,
    count,
    explode,
    expr,
    ifnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from curvematch.functions.sql_text import quoted
from curvematch.runtime import (
    can_broadcast,
    materialize_special_keys,
    create_scratch_folder,
    union_all,
)
from curvematch.sources.lookups import BucketedLookup

# A key with more rows than this is considered skewed and is split across salt buckets.
ROWS_PER_PART = 25_000

# A stream's skewed keys are not known in advance, so every lookup key is replicated across this many salt buckets.
COPIES_PER_KEY = 32

# Returns each row's contribution to the block size for one side of a join.
WeightFunction = Callable[[DataFrame], Column]


def one_per_row(side: DataFrame) -> Column:
    return lit(1)


def gather(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, salting skewed keys to spread them across tasks.

    If no key is skewed, aggregations and windows on these keys need no further shuffle.
    """
    skewed_keys = _find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return rows.repartition(*keys)
    salted_rows = _with_salt_bucket_count(rows, keys, skewed_keys).withColumn(
        "_salt", _salt(_get_non_array_columns(rows))
    )
    return salted_rows.repartition(*keys, "_salt").drop("_salt", "_n_parts")


def join_per_key(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `rows` to a `lookup` that has one or a few rows per key.

    If the lookup is too large to broadcast, the rows of each skewed key are salted by a hash of `spread_by`,
    and only those keys' lookup rows are replicated. Detecting skew takes an extra pass over the keys of `rows`.
    For a stream, such a lookup is stored once in salted buckets instead, so that no micro-batch shuffles it.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return rows.join(lookup, keys, how)
    if rows.isStreaming:
        bucketed_lookup = BucketedLookup.write(
            lookup,
            create_scratch_folder(lookup.sparkSession, "lookup"),
            keys,
            COPIES_PER_KEY,
        )
        return bucketed_lookup.join(rows, how, spread_by)
    skewed_keys = _find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return rows.join(lookup, keys, how)
    salted_rows = _with_salt_bucket_count(rows, keys, skewed_keys).withColumn(
        "_salt", _salt(spread_by)
    )
    replicated_lookup = _with_salt_bucket_count(lookup, keys, skewed_keys).withColumn(
        "_salt", explode(expr("sequence(0, _n_parts - 1)"))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt", "_n_parts"
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add per-group `aggregates` to each row, keeping only groups with non-null `keys` that satisfy `having`.

    Unlike a window, this does not move a whole group into one partition. Every group is salted, with as many salts as
    there are shuffle partitions, and its aggregates are replicated only to the salts it uses. `rows` is computed twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(*map(quoted, spread_by)), lit(n_salts))
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    group_aggregates = (
        salted_rows.groupBy(*keys)
        .agg(collect_set("_salt").alias("_salt"), *agg_exprs)
        .where(having)
    )
    return salted_rows.join(
        group_aggregates.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `_salt` column that splits each skewed key into moderately sized buckets and is 0 for all other keys."""
    skewed_keys = _find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return rows.withColumn("_salt", lit(0))
    return (
        _with_salt_bucket_count(rows, keys, skewed_keys)
        .withColumn("_salt", _salt(_get_non_array_columns(rows)))
        .drop("_n_parts")
    )


def with_block_counts(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    size: int,
    weight: WeightFunction = one_per_row,
) -> list[DataFrame]:
    """Add the array `_n_blocks` to each join side: the number of blocks of `size` the row's group needs per side."""
    weights = union_all(
        side.select(*keys, weight(side).alias(f"weight_{index}"))
        for index, side in enumerate(sides)
    )
    block_counts_sql = ", ".join(
        f"greatest(ceil(sum(weight_{index}) / {size:d}), 1)"
        for index in range(len(sides))
    )
    block_counts = weights.groupBy(*keys).agg(
        expr(f"array({block_counts_sql}) AS _n_blocks")
    )
    skewed_keys = materialize_special_keys(
        block_counts.where("array_max(_n_blocks) > 1")
    )
    default_counts = expr(f"array_repeat(1L, {len(sides)})")
    if skewed_keys is None:
        return [side.withColumn("_n_blocks", default_counts) for side in sides]
    sides_with_counts = [side.join(skewed_keys, list(keys), "left") for side in sides]
    return [
        side.withColumn("_n_blocks", ifnull("_n_blocks", default_counts))
        for side in sides_with_counts
    ]


def split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: int,
    weight: WeightFunction = one_per_row,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare a block join where both sides may be skewed. Return both sides and the join keys identifying a tile.

    Each left-right pair of rows with equal `keys` shares exactly one tile. A tile's total weight per side is
    at most roughly `size`.
    """
    left, right = with_block_counts([left, right], keys, size, weight)
    return (
        _assign_and_replicate_blocks(left, own=0, other=1),
        _assign_and_replicate_blocks(right, own=1, other=0),
        [*keys, "_block_0", "_block_1"],
    )


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    bucket_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_PART).alias("_n_parts")
    )
    # Wrap the keys in a struct so that skewed null keys also match in the join.
    return materialize_special_keys(
        bucket_counts.where("_n_parts > 1").select(
            struct(*keys).alias("_key"), "_n_parts"
        )
    )


def _with_salt_bucket_count(
    side: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    return (
        side.withColumn("_key", struct(*keys))
        .join(skewed_keys, "_key", "left")
        .drop("_key")
        .fillna(1, ["_n_parts"])
    )


def _salt(spread_by: Sequence[str]) -> Column:
    return pmod(xxhash64(*map(quoted, spread_by)), "_n_parts")


def _get_non_array_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]


def _assign_and_replicate_blocks(side: DataFrame, own: int, other: int) -> DataFrame:
    """Hash each row into one block on its own side and replicate it for every block on the other side."""
    hash_columns_sql = ", ".join(map(quoted, _get_non_array_columns(side)))
    return side.selectExpr(
        "* EXCEPT (_n_blocks)",
        f"pmod(xxhash64({own}, {hash_columns_sql}), _n_blocks[{own}]) AS _block_{own}",
        f"explode(sequence(0L, _n_blocks[{other}] - 1)) AS _block_{other}",
    )
