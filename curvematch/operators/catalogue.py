"""Catalogues of tabulated candidate curves, prepared for lookups by position."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    isnotnull,
    min_by,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from curvematch.functions.numeric import canonicalize, nan_to_null
from curvematch.functions.sql_text import quoted, string_array
from curvematch.operators.skew import (
    split_into_tiles,
    gather,
    join_per_key,
    with_block_counts,
    with_salt,
)
from curvematch.runtime import materialize, create_scratch_folder
from curvematch.schemas import CANDIDATE_COLUMNS, require_columns
from curvematch.sources.lookups import BucketedLookup

# Maximum number of catalogue values (64 MB) in a join hash table, whether broadcast or built in one task.
MAX_HASHED_VALUES = 8_000_000

# Target rows per join side in each salt bucket (lane) when the catalogue is not broadcast.
ROWS_PER_LANE = 20_000

# For streaming, a catalogue is hash-partitioned into pages of up to roughly this many positions, with a minimum page
# count to spread a skewed run across tasks. It is replicated until there is one page per RUNS_PER_PAGE runs.
POSITIONS_PER_PAGE = 256
MIN_PAGES = 4
RUNS_PER_PAGE = 16

# Joining curves to every grid position fans out, so both sides are split into blocks of this many rows.
ROWS_PER_TILE_SIDE = 1000


@dataclass(frozen=True)
class Catalogue:
    """All catalogues in a dataset.

    `grid` has one row per `catalogue_id` and `x`. Its `curves` array holds every candidate's value at that
    position; a candidate's index in that array, and in `names`, is its *slot*. `join_hint` is the join
    strategy chosen from the grid's measured size.
    """

    grid: DataFrame
    names: tuple[str, ...]
    join_hint: str

    @classmethod
    def from_sheets(
        cls, wide_df: DataFrame, names: Sequence[str] = CANDIDATE_COLUMNS
    ) -> "Catalogue":
        """Build a catalogue from a wide table of `row_id`, `catalogue_id`, `x` and one column per candidate in `names`.

        Deduplicate on `catalogue_id` and `x`, keeping the lowest `row_id`. Rows with a missing x are dropped.
        """
        require_columns(
            wide_df, ["row_id", "catalogue_id", "x", *names], "ideal_functions"
        )
        curves = expr(
            f"CAST(array({', '.join(map(quoted, names))}) AS array<double>) AS curves"
        )
        grid = (
            wide_df.select(
                "catalogue_id", canonicalize("x").alias("x"), "row_id", curves
            )
            .where("x IS NOT NULL")
            .groupBy("catalogue_id", "x")
            .agg(min_by("curves", "row_id").alias("curves"))
        )
        return cls(grid, tuple(names), _join_hint(wide_df, len(names)))

    @staticmethod
    def from_buckets(buckets: BucketedLookup, names: Sequence[str]) -> "Catalogue":
        """Load the catalogues written by `bucketed`."""
        return _BucketedCatalogue(
            buckets.rows().drop("_position"), tuple(names), "merge", buckets
        )

    def bucketed(
        self, location: str, n_copies: int = 1, n_buckets: int | None = None
    ) -> "Catalogue":
        """Return a bucketed copy, written to the new directory `location`, so `lookup` never shuffles the grid."""
        grid = self.grid.withColumn("_position", _position("x"))
        bucket_keys = ["catalogue_id", "_position"]
        return self.from_buckets(
            BucketedLookup.write(grid, location, bucket_keys, n_copies, n_buckets),
            self.names,
        )

    def prepared(self) -> "Catalogue":
        """Materialize or bucket the grid for repeated lookups across batches."""
        if self.join_hint == "broadcast":
            return self.materialized()
        return self.bucketed(create_scratch_folder(self.grid.sparkSession, "grid"))

    def materialized(self) -> "Catalogue":
        """Return a copy with the grid materialized to avoid recomputing it on each lookup."""
        return replace(self, grid=materialize(self.grid))

    def without_broadcast(self) -> "Catalogue":
        """Return a catalogue that uses a shuffle join, for when it is used too little to justify a broadcast."""
        return (
            replace(self, join_hint="shuffle_hash")
            if self.join_hint == "broadcast"
            else self
        )

    def positions(self) -> DataFrame:
        """Return the distinct (`catalogue_id`, `x`) pairs."""
        return self.grid.select("catalogue_id", "x")

    def lookup(
        self,
        rows: DataFrame,
        how: str = "left",
        x_col: str = "x",
        output_col: str = "curves",
    ) -> DataFrame:
        """Add the candidate values as `output_col`, joining on `catalogue_id` and an exact match of `x_col`."""
        return rows.join(
            self.grid.toDF("catalogue_id", x_col, output_col).hint(self.join_hint),
            ["catalogue_id", x_col],
            how,
        )

    def align(self, readings: DataFrame) -> DataFrame:
        """Inner-join readings to their catalogue's grid, adding the candidate values as `curves`.

        Unlike `lookup`, this keeps a run's rows co-located unless the run is skewed, so partial aggregation by run
        reduces them before wide rows are shuffled. To do so, a large catalogue is replicated to as many salt
        buckets as its readings need, and is partitioned by x only if it has many rows itself.
        """
        if self.join_hint == "broadcast":
            return self.lookup(gather(readings, "run_id"), "inner")
        rows, grid = with_block_counts(
            [readings, self.grid], ["catalogue_id"], ROWS_PER_LANE
        )
        n_replicas = "ceil(_n_blocks[0] / _n_blocks[1])"
        page_sql = "pmod(xxhash64(x), _n_blocks[1])"
        rows = with_salt(rows, ["run_id"])
        rows = rows.withColumn(
            "_lane", expr(f"pmod(xxhash64(run_id, _salt), {n_replicas})")
        )
        grid = grid.withColumn("_lane", expr(f"explode(sequence(0, {n_replicas} - 1))"))
        # The join reuses the explicit partition ids; hash partitioning on all join keys would split a run by x.
        n_partitions = _num_shuffle_partitions(readings)
        partition_id = expr(
            f"int(pmod(xxhash64(catalogue_id, _lane, {page_sql}), {n_partitions}))"
        )
        rows, grid = (
            df.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")
            for df in (rows, grid)
        )
        aligned = rows.join(grid.hint("merge"), ["catalogue_id", "_lane", "x", "_task"])
        return aligned.select(*map(quoted, readings.columns), "curves")

    def lookup_by_run(self, readings: DataFrame, runs: DataFrame) -> DataFrame:
        """Look up candidate values for streaming readings of `runs`, keeping each run in a few partitions.

        As with `align`, partial aggregation by run then reduces the data before wide rows are shuffled. A large
        catalogue is written once, bucketed by page, and each reading scans a single page for its position.
        """
        if self.join_hint == "broadcast":
            return self.prepared().lookup(readings)
        n_partitions = _num_shuffle_partitions(runs)
        join_keys = ["catalogue_id"]
        n_pages = expr(
            f"greatest(ceil(count(*) / {POSITIONS_PER_PAGE}), {MIN_PAGES}) AS _n_pages"
        )
        n_replicas = expr(
            f"ceil(least(count / {RUNS_PER_PAGE}, {n_partitions}) / _n_pages) AS _n_lanes"
        )
        sizes = (
            self.positions()
            .groupBy(*join_keys)
            .agg(n_pages)
            .join(runs.groupBy(*join_keys).count(), join_keys)
        )
        layout = materialize(sizes.select(*join_keys, "_n_pages", n_replicas))
        page_sql = "pmod(xxhash64(x), _n_pages) AS _page"
        grid = join_per_key(self.grid, layout, join_keys, spread_by=["x"]).selectExpr(
            *join_keys,
            "x AS _x",
            "curves",
            page_sql,
            "explode(sequence(0L, _n_lanes - 1)) AS _lane",
        )
        pages = BucketedLookup.write(
            grid,
            create_scratch_folder(runs.sparkSession, "grid"),
            [*join_keys, "_page", "_lane"],
        )
        rows = join_per_key(
            readings, layout, join_keys, "left", spread_by=["run_id", "x"]
        )
        rows = rows.fillna(n_partitions, ["_n_pages", "_n_lanes"])
        rows = rows.selectExpr(
            *map(quoted, readings.columns),
            page_sql,
            "pmod(xxhash64(run_id), _n_lanes) AS _lane",
        )
        return pages.search(rows, expr("x >= _x AND x <= _x"), ["run_id"]).drop(
            "_page", "_lane", "_x"
        )

    def along_grid(self, rows: DataFrame) -> DataFrame:
        """Join each row to every `x` of its `catalogue_id`, adding the candidate values at that position."""
        if self.join_hint == "broadcast":
            # The join has a high fan-out, so repartition first regardless of input size.
            return rows.repartition(_num_shuffle_partitions(rows)).join(
                broadcast(self.grid), "catalogue_id"
            )
        rows, grid, tile_keys = split_into_tiles(
            rows, self.grid, ["catalogue_id"], ROWS_PER_TILE_SIDE
        )
        repartitioned = rows.repartition(_num_shuffle_partitions(rows), *tile_keys)
        return repartitioned.join(grid.hint("merge"), tile_keys).drop(*tile_keys[1:])

    def name_of(self, slot: str) -> Column:
        """Return the name of the candidate at `slot`, given as a SQL expression."""
        return expr(f"get({string_array(self.names)}, {slot})")

    def slot_of(self, name: str) -> Column:
        """Return the slot for the candidate name in column `name`, or null if it is unknown."""
        return expr(
            f"CAST(nullif(array_position({string_array(self.names)}, {name}), 0) - 1 AS int)"
        )


@dataclass(frozen=True)
class _BucketedCatalogue(Catalogue):
    buckets: BucketedLookup

    def lookup(
        self,
        rows: DataFrame,
        how: str = "left",
        x_col: str = "x",
        output_col: str = "curves",
    ) -> DataFrame:
        lookup_table = replace(
            self.buckets,
            copies=self.buckets.copies.drop("x").withColumnRenamed(
                "curves", output_col
            ),
        )
        return lookup_table.join(
            rows.withColumn("_position", _position(x_col)), how, _numeric_columns(rows)
        ).drop("_position")

    def prepared(self) -> Catalogue:
        return self


def get_candidate_value(slot: Column | str, curves_col: str = "curves") -> Column:
    """Return the candidate value at `slot` in the `curves_col` array, or null if it is missing."""
    return nan_to_null(get(curves_col, slot))


def _position(x: str) -> Column:
    """Return an exact integer join key for x; the hash is collision-free on a single 64-bit value."""
    return when(isnotnull(x), xxhash64(col(x).cast("double") + 0.0))


def _numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def _join_hint(wide_df: DataFrame, n_candidates: int) -> str:
    """Choose a join strategy from the row count, because Spark's size estimates treat an array as a single value.

    Positions are unique, so a shuffle distributes them evenly and the size of each partition is predictable too.
    """
    n_values = wide_df.count() * (n_candidates + 2)
    if n_values <= MAX_HASHED_VALUES:
        return "broadcast"
    return (
        "shuffle_hash"
        if n_values <= MAX_HASHED_VALUES * _num_shuffle_partitions(wide_df)
        else "merge"
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
