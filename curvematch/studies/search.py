"""Find the candidates with the lowest sum of squared errors (SSE) for each series, without enumerating all pairs.

The search combines three strategies, each returning only a few candidates per series:

* Moderately sized groups are searched tile by tile with matrix products.
* In very large groups, candidates are first indexed by a tree of cells of similar curves. Each series probes its
  nearest cells, then only those whose bounding box could still contain a better match.
* Curves too long to pack are pruned using segment summaries, and only the remaining pairs are joined on x.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, row_number, size, when

from curvematch.functions.numeric import TIE_MARGIN
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize_special_keys, materialize, union_all
from curvematch.schemas import BIGINT, DOUBLE
from curvematch.studies import tiles
from curvematch.studies.cells import Cells
from curvematch.studies.curves import SERIES_KEY, Curves, get_metadata_columns, unpack
from curvematch.studies.kernels import least_squares
from curvematch.studies.long_curves import LongCurves
from curvematch.studies.tiles import tiled

# Building the cell index takes dozens of extra jobs, so it only pays off if it prunes at least this many pairs.
MIN_PAIRS_SPARED = 1_000_000_000

# Building the cell index shuffles every candidate about a dozen times. That is not worthwhile if the series fill at
# most FEW_SERIES_BLOCKS tile blocks and the candidates fill at least FEW_SERIES_RATIO times as many.
FEW_SERIES_BLOCKS = 4
FEW_SERIES_RATIO = 4

_SCORE_TYPES = {"sse": DOUBLE, "max_dev": DOUBLE, "n_overlap": BIGINT}


@dataclass(frozen=True)
class SearchConfig:
    """Options for a candidate search.

    Series are joined to candidates on `keys`, and the top `keep` are returned per series. With `covering`, a
    candidate must have a value at every sample. A `slack` above 1 enables approximate search, where a result may be
    that many times worse than the best. Approximate search uses the cell index for groups of any size and prunes more
    cells. Only groups with few series and many candidates are still searched tile by tile.
    """

    keys: tuple[str, ...] = ("study_id",)
    keep: int = 1
    covering: bool = False
    slack: float = 1.0


def shortlist_pairs(
    series: Curves, candidates: Curves, config: SearchConfig
) -> DataFrame:
    """Return a shortlist of exactly scored, eligible pairs that includes each series' best matches."""
    keys, packed = list(config.keys), candidates.packed
    results = [
        _search_long(curves, config)
        for curves in iter_long_curves(series, candidates, keys)
    ]
    if config.slack > 1:
        queries, unindexed = series.packed, _find_groups_with_few_series(
            series.packed, packed, keys
        )
        if unindexed is not None:
            results.append(
                _search_tiles(
                    *(
                        side.join(unindexed, keys, "left_semi")
                        for side in (queries, packed)
                    ),
                    keys,
                    config,
                )
            )
            queries, packed = (
                side.join(unindexed, keys, "left_anti") for side in (queries, packed)
            )
        with_counts = join_per_key(
            packed,
            materialize(packed.groupBy(*keys).count()),
            keys,
            spread_by=["candidate_id"],
        )
        return union_all([_search_cells(queries, with_counts, config), *results])
    large_groups = find_large_groups(series.packed, packed, keys)
    if large_groups is not None:
        results.append(
            _search_cells(series.packed, packed.join(large_groups, keys), config)
        )
        packed = packed.join(large_groups, keys, "left_anti")
    return union_all([_search_tiles(series.packed, packed, keys, config), *results])


def find_best_candidates(
    series: Curves, candidates: Curves, config: SearchConfig
) -> DataFrame:
    """Return the top `keep` candidates per series with their rank in `place`, breaking ties by lowest id."""
    return _rank_pairs(shortlist_pairs(series, candidates, config), config).where(
        col("place") <= config.keep
    )


def with_tied_sse(pairs: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add `tied_sse`, which is equal for SSEs of the same series that differ only by rounding error.

    Packed and long curves sum their squared errors differently, so their raw SSEs do not tie reliably.
    """
    window = Window.partitionBy(*series).orderBy("sse")
    is_tied = col("sse") <= lag("sse").over(window) * (1 + TIE_MARGIN)
    with_group_starts = pairs.withColumn(
        "tied_sse", when(is_tied, None).otherwise(col("sse"))
    )
    return with_group_starts.withColumn("tied_sse", F.max("tied_sse").over(window))


def iter_long_curves(
    series: Curves, candidates: Curves, keys: Sequence[str]
) -> Iterator[LongCurves]:
    """Yield the parts of a search in which at least one side is too long to pack."""
    if series.oversized is not None:
        yield LongCurves(series.oversized, candidates.samples(), keys)
    if candidates.oversized is not None:
        yield LongCurves(unpack(series.packed), candidates.oversized, keys)


def find_large_groups(
    series: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return groups worth indexing, with their candidate `count`. A curve is compared to at most sqrt(count) pivots."""
    curves = union_all(
        [
            series.selectExpr(*keys, "1 AS series"),
            candidates.selectExpr(*keys, "1 AS candidate"),
        ]
    )
    sizes = curves.groupBy(*keys).agg(
        expr("double(count(series)) AS n_series"), count("candidate").alias("count")
    )
    pairs_pruned = expr("n_series * count - (n_series + count) * sqrt(count)")
    return materialize_special_keys(
        sizes.where(pairs_pruned >= MIN_PAIRS_SPARED).drop("n_series")
    )


def _find_groups_with_few_series(
    series: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return the groups where tiled search is cheaper than a cell index and scales linearly with the candidates."""
    sides = {"series": series, "candidates": candidates}
    sample_counts = union_all(
        side.select(*keys, size("xs").alias(name)) for name, side in sides.items()
    )
    blocks = sample_counts.groupBy(*keys).agg(
        *((F.sum(name) / tiles.SAMPLES_PER_BLOCK).alias(name) for name in sides)
    )
    has_few_series = f"candidates > 1 AND series <= least({FEW_SERIES_BLOCKS}, candidates / {FEW_SERIES_RATIO})"
    return materialize_special_keys(blocks.where(has_few_series).select(*keys))


def _rank_pairs(pairs: DataFrame, config: SearchConfig) -> DataFrame:
    series_keys = list(dict.fromkeys([*config.keys, *SERIES_KEY]))
    tiebreak_cols = [
        name
        for name in pairs.columns
        if name not in (*series_keys, *_SCORE_TYPES, "candidate_id")
    ]
    window = Window.partitionBy(*series_keys).orderBy(
        "tied_sse", "candidate_id", *tiebreak_cols
    )
    return (
        with_tied_sse(pairs, series_keys)
        .withColumn("place", row_number().over(window))
        .drop("tied_sse")
    )


def _limits(
    scores: DataFrame, series_keys: Sequence[str], config: SearchConfig
) -> DataFrame:
    """Return each series' pruning `limit`: its `keep`-th best SSE in the initial `scores`, divided by `slack`."""
    kth_best = _rank_pairs(scores, config).where(col("place") == config.keep)
    return kth_best.select(*series_keys, (col("sse") / config.slack).alias("limit"))


def _search_long(curves: LongCurves, config: SearchConfig) -> DataFrame:
    initial_scores = curves.score(
        curves.likeliest(config.keep, config.covering), config.covering
    )
    limits = materialize(
        _limits(
            initial_scores,
            get_metadata_columns(curves.series),
            replace(config, slack=1.0),
        )
    )
    return materialize(curves.score(curves.within_reach(limits), config.covering))


def _search_tiles(
    series: DataFrame, candidates: DataFrame, keys: Sequence[str], config: SearchConfig
) -> DataFrame:
    kernel = partial(
        least_squares.best_pairs, keep=config.keep, covering=config.covering
    )
    return tiled(
        series,
        candidates,
        keys,
        kernel,
        get_metadata_columns(series, candidates),
        **_SCORE_TYPES,
    )


def _search_cells(
    series: DataFrame, candidates: DataFrame, config: SearchConfig
) -> DataFrame:
    keys = get_metadata_columns(series)
    cells = Cells(candidates, config.keys, config.keep, config.covering)

    def probe_cells(routes: DataFrame) -> DataFrame:
        return _search_tiles(
            series.join(routes, keys), cells.members, cells.keys, config
        ).drop("cell")

    nearest_cells = materialize(cells.likeliest(series))
    initial_scores = materialize(probe_cells(nearest_cells))
    feasible = cells.within_reach(
        series.join(_limits(initial_scores, keys, config), keys, "left").fillna(
            math.inf, ["limit"]
        )
    )
    return initial_scores.unionByName(
        probe_cells(
            materialize(feasible.join(nearest_cells, [*keys, "cell"], "left_anti"))
        )
    )
