"""Index a very large candidate set as a tree of cells of similar curves, so that a search can prune most of it.

Each cell is split recursively around pivots sampled from its members, and is summarized by a bounding box: the range
of its members' values at each x, and where values may be missing. The search descends only into cells whose box could
contain a close enough candidate, so each series is compared with a few boxes per level instead of all of them.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from curvematch.functions.numeric import is_finite
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize_special_keys, materialize
from curvematch.schemas import BIGINT, DOUBLE
from curvematch.studies import curves
from curvematch.studies.curves import get_metadata_columns, unpack, wide_hash
from curvematch.studies.kernels.routing import (
    cells_within_reach,
    likeliest_cells,
    nearest_pivots,
)
from curvematch.studies.tiles import tiled

# Upper bounds on the average number of children per cell and of members per leaf cell.
FAN_OUT = 64
CANDIDATES_PER_LEAF = 6

# Number of cells kept per series and level in the beam search for a good initial candidate.
BEAM_WIDTH = 3


class Cells:
    """A tree index for each group of `keys`, where `members` assigns the group's candidates to a leaf `cell`.

    `candidates` must be packed and have their group size in `count`. Only the first `n_copies` of identical curves
    are kept, since later duplicates cannot rank in the results. With `covering`, a series is routed only to cells
    that have values at all of its x positions. Index quality affects performance, never the result.
    """

    def __init__(
        self, candidates: DataFrame, keys: Sequence[str], n_copies: int, covering: bool
    ):
        self._groups = list(keys)
        self._covering = covering
        self.keys = [*keys, "cell"]
        members = materialize(
            self._first_copies(candidates, n_copies).withColumn(
                "cell", lit(0).cast(BIGINT)
            )
        )
        max_group_size = members.agg(F.max("count")).first()[0] or 1
        self.n_levels = max(ceil(log(max_group_size / CANDIDATES_PER_LEAF, FAN_OUT)), 1)
        members = members.drop("count").withColumn("path", array("cell"))
        for level in range(self.n_levels):
            members = materialize(self._around_pivots(members, self.n_levels - level))
            members = (members if level else self._narrowed(members)).withColumn(
                "path", expr("path || array(cell)")
            )
        self.members = members.drop("path")
        self._boxes = materialize(self._bounding_boxes(members))

    def likeliest(self, series: DataFrame) -> DataFrame:
        """Route each series to a few leaf cells, using beam search on the distance to each cell's mean curve."""
        id_cols = get_metadata_columns(series)
        kernel = partial(likeliest_cells, covering=self._covering, width=BEAM_WIDTH)
        rank = row_number().over(
            Window.partitionBy(*id_cols).orderBy("distance", "cell")
        )

        def beam_step(
            queries: DataFrame, boxes: DataFrame, keys: list[str]
        ) -> DataFrame:
            distances = tiled(
                queries, boxes, keys, kernel, id_cols, cell=BIGINT, distance=DOUBLE
            )
            return (
                distances.withColumn("_place", rank)
                .where(col("_place") <= BEAM_WIDTH)
                .select(*id_cols, "cell")
            )

        return self._descend(series, id_cols, beam_step)

    def within_reach(self, series: DataFrame) -> DataFrame:
        """Route each series to every `cell` that may contain a candidate with an SSE within the series' `limit`."""
        id_cols = get_metadata_columns(series.drop("limit"))
        kernel = partial(cells_within_reach, covering=self._covering)
        return self._descend(
            series, id_cols, lambda *args: tiled(*args, kernel, id_cols, cell=BIGINT)
        )

    def _descend(
        self,
        series: DataFrame,
        id_cols: list[str],
        step: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        """Traverse the tree level by level, calling `step` to select the child cells to visit for each series."""
        keys = [*self._groups, "parent"]
        routes = step(
            series.withColumn("parent", lit(0).cast(BIGINT)),
            self._boxes.where("level = 0"),
            keys,
        )
        for level in range(1, self.n_levels):
            queries = series.join(
                materialize(routes).withColumnRenamed("cell", "parent"), id_cols
            )
            routes = step(queries, self._boxes.where(col("level") == level), keys)
        return routes

    def _first_copies(self, candidates: DataFrame, n_copies: int) -> DataFrame:
        dedup_window = Window.partitionBy(*wide_hash(*self._groups, "xs", "ys"))
        rank = row_number().over(
            dedup_window.orderBy("candidate_id", *get_metadata_columns(candidates))
        )
        return (
            candidates.withColumn("_copy", rank)
            .where(col("_copy") <= n_copies)
            .drop("_copy")
        )

    def _around_pivots(self, members: DataFrame, n_levels_left: int) -> DataFrame:
        """Sample pivots per cell for an even fan-out over the remaining levels; assign each curve to the nearest."""
        packed = members.drop("path")
        id_cols = get_metadata_columns(packed)
        stride = (
            f"ceil(count / pow(count / {CANDIDATES_PER_LEAF}, 1 / {n_levels_left}))"
        )
        counted = join_per_key(
            packed,
            materialize(packed.groupBy(*self.keys).count()),
            self.keys,
            spread_by=id_cols,
        )
        pivots = materialize(
            counted.withColumn("pivot", xxhash64(*id_cols)).where(
                f"pmod(pivot, {stride}) = 0"
            )
        )
        nearest = (
            tiled(
                packed,
                pivots,
                self.keys,
                nearest_pivots,
                id_cols,
                pivot=BIGINT,
                distance=DOUBLE,
            )
            .groupBy(*id_cols)
            .agg(expr("min_by(pivot, struct(distance, pivot)) AS pivot"))
        )
        return (
            members.join(nearest, id_cols, "left")
            .withColumn("cell", xxhash64("cell", "pivot"))
            .drop("pivot")
        )

    def _narrowed(self, members: DataFrame) -> DataFrame:
        """Split cells with too many distinct x values for one bounding box into cells with identical `xs`."""
        widths = (
            unpack(members).groupBy(*self.keys).agg(count_distinct("x").alias("width"))
        )
        wide_cells = materialize_special_keys(
            widths.where(col("width") > curves.MAX_PACKED_SAMPLES)
        )
        if wide_cells is None:
            return members
        cell_id = expr("if(width IS NULL, cell, xxhash64(cell, xs))")
        return materialize(
            members.join(wide_cells, self.keys, "left")
            .withColumn("cell", cell_id)
            .drop("width")
        )

    def _bounding_boxes(self, members: DataFrame) -> DataFrame:
        """Compute the min, max, mean and coverage of the finite values at each x, for the cells on all levels.

        `shares` is the fraction of members with a value at each x. No member is missing more than `n_gaps` values.
        """
        box_key = [*self._groups, "level", "parent", "cell"]
        aggs = (
            "min(y) AS low",
            "max(y) AS high",
            "avg(y) AS middle",
            "count(*) AS n_values",
        )
        samples = unpack(self._on_every_level(members)).where(is_finite("y"))
        stats = samples.groupBy(*box_key, "x").agg(*map(expr, aggs))
        packed = stats.groupBy(*box_key).agg(
            collect_list(struct("x", "low", "high", "middle", "n_values")).alias("at")
        )
        min_length = F.min(size(F.filter("ys", is_finite))).alias("shortest")
        sizes = (
            self._on_every_level(members)
            .groupBy(*box_key)
            .agg(count("*").alias("n_members"), min_length)
        )
        return packed.join(sizes, box_key).selectExpr(
            *box_key,
            "size(at) - shortest AS n_gaps",
            "at.x AS xs",
            "at.low AS lows",
            "at.high AS highs",
            "at.middle AS middles",
            "transform(at.n_values, n -> n / n_members) AS shares",
        )

    def _on_every_level(self, members: DataFrame) -> DataFrame:
        edges_sql = ", ".join(
            f"struct({level}, path[{level}], path[{level + 1}])"
            for level in range(self.n_levels)
        )
        return members.selectExpr(
            *self._groups,
            "xs",
            "ys",
            f"inline(array({edges_sql})) AS (level, parent, cell)",
        )
