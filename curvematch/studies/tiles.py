"""Cogroup two tables by key into tiles of bounded size and apply a kernel to each tile.

A small group forms a single tile. A large one is hash-partitioned into blocks on both sides, so no task holds more
than two blocks. Kernels return per-row results, never the individual pairs they compared.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from curvematch.operators.skew import split_into_tiles, with_block_counts
from curvematch.studies.kernels.packed import collect_tile

# Upper bound on the average number of samples, packed or not, on one side of a tile.
SAMPLES_PER_BLOCK = 200_000

Kernel = Callable[[pa.Table, pa.Table], Iterator[dict]]


def tiled(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    passthrough_cols: Sequence[str],
    **added_cols: DataType,
) -> DataFrame:
    """Apply `kernel` per tile, so that each pair of rows with equal `keys` appears in exactly one tile.

    The output contains the `passthrough_cols` from either side and the `added_cols` produced by the kernel.
    Both inputs are scanned first to measure group sizes, so materialize any input that is expensive to compute.
    """
    column_types = {
        field.name: field.dataType for field in [*right.schema, *left.schema]
    } | added_cols
    schema = StructType(
        [
            StructField(name, column_types[name])
            for name in [*passthrough_cols, *added_cols]
        ]
    )
    left, right, tile_keys = split_into_tiles(
        left, right, keys, SAMPLES_PER_BLOCK, _n_samples
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    tiles = left.groupBy(*tile_keys).cogroup(
        right.toDF(*right.columns).groupBy(*tile_keys)
    )
    return tiles.applyInArrow(collect_tile(kernel, to_arrow_schema(schema)), schema)


def with_lane_counts(keys: Sequence[str], *sides: DataFrame) -> list[DataFrame]:
    """Add `n_lanes` to each side: the number of partitions its group needs for each partition to fit in one tile.

    Callers that only compare nearby rows can then partition a group by proximity, which avoids replicating rows.
    """
    with_counts = with_block_counts(sides, keys, SAMPLES_PER_BLOCK, _n_samples)
    return [
        side.selectExpr(
            "* EXCEPT (_n_blocks)", "2 * array_max(_n_blocks) - 1 AS n_lanes"
        )
        for side in with_counts
    ]


def _n_samples(side: DataFrame) -> Column:
    return size("xs") if "xs" in side.columns else lit(1)
