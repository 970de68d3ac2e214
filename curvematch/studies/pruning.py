"""Use greedy set cover to prune each study's catalogue to a few candidates that still fit every series closely.

Links between series and the candidates that cover them are counted in tiles. In sparse studies they are materialized,
and each connected component that fits in one task is solved there. Each remaining uncovered series votes for its
covering candidate with the highest marginal gain. A candidate that gets the votes of all its series cannot lose any of
them to an earlier selection, so all such candidates are selected at once and the remaining links are recounted.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from curvematch.operators.ordering import with_window_columns, row_number
from curvematch.operators.skew import join_per_key, with_group_aggregates
from curvematch.runtime import materialize_special_keys, materialize, union_all
from curvematch.schemas import BIGINT
from curvematch.studies.cells import Cells
from curvematch.studies.components import find_component_roots
from curvematch.studies.curves import (
    CANDIDATE_KEY,
    SERIES_KEY,
    Curves,
    filter_by_curves,
)
from curvematch.studies.kernels.least_squares import (
    count_within,
    favourites,
    pairs_within,
)
from curvematch.studies.kernels.set_cover import greedy_cover
from curvematch.studies.search import (
    SearchConfig,
    find_best_candidates,
    find_large_groups,
    iter_long_curves,
)
from curvematch.studies.selection import model_of, pack_studies
from curvematch.studies.tiles import tiled

# A candidate covers (serves) a series if its SSE is at most this multiple of the best candidate's.
SERVING_FACTOR = 2.0

# Maximum links per task. Larger studies are materialized only if they average few links per series.
LINKS_PER_TASK = 2_000_000
LINKS_PER_SERIES = 32

_STUDY_KEY = ["study_id"]
_LINK_KEY = [*SERIES_KEY, "candidate_id"]


class Pruning(NamedTuple):
    """The selected candidates with their `pick_no` and count of newly covered series, and the model restricted to them."""

    picks: DataFrame
    model: DataFrame


def prune_catalogue(
    series: DataFrame, candidates: DataFrame, factor: float = SERVING_FACTOR
) -> Pruning:
    """Repeatedly select the candidate covering the most uncovered series (lowest id on ties) until all are covered."""
    if not factor >= 1:
        raise ValueError("the factor must be at least 1")
    packed_series, packed_candidates = pack_studies(series, candidates)
    best_matches = find_best_candidates(
        packed_series, packed_candidates, SearchConfig()
    )
    limits = materialize(
        best_matches.select(*SERIES_KEY, (col("sse") * factor).alias("limit"))
    )
    selected = materialize(
        union_all(_CoverageMatcher(packed_series, packed_candidates, limits).picks())
    )
    # Marginal gains never increase, so sorting by gain recovers the greedy selection order.
    ranked = selected.withColumn("rank", -col("n_served"))
    numbered = with_window_columns(
        ranked, _STUDY_KEY, ["rank", "candidate_id"], pick_no=row_number()
    )
    pruned_catalogue = packed_candidates.transform(
        lambda curves: filter_by_curves(curves, selected, CANDIDATE_KEY)
    )
    return Pruning(
        numbered.selectExpr(*CANDIDATE_KEY, "int(pick_no)", "n_served"),
        model_of(
            series,
            find_best_candidates(packed_series, pruned_catalogue, SearchConfig()),
        ),
    )


class _CoverageMatcher:
    """Matches each series to the candidates whose SSE is within its `limit`."""

    def __init__(self, series: Curves, candidates: Curves, limits: DataFrame):
        self._limits = limits
        self._meetings = list(
            _meetings(
                materialize(series.packed.join(limits, SERIES_KEY)), candidates.packed
            )
        )
        matched = series.transform(
            lambda curves: filter_by_curves(curves, limits, SERIES_KEY)
        )
        self._long_pairs = [
            materialize(curves.within(limits))
            for curves in iter_long_curves(matched, candidates, _STUDY_KEY)
        ]

    def picks(self) -> Iterator[DataFrame]:
        """Yield the candidates selected in each step, with `n_served`."""
        uncovered = self._limits
        while True:
            gains = materialize(self._gains(uncovered))
            small_partitions = _find_small_partitions(
                materialize(self._links(_filter_to_sparse_studies(uncovered, gains)))
            )
            yield small_partitions.groupBy(*_STUDY_KEY, "part").applyInArrow(
                greedy_cover, gains.schema
            )
            uncovered = materialize(
                uncovered.join(small_partitions, SERIES_KEY, "left_anti")
            )
            if uncovered.isEmpty():
                return
            votes = materialize(self._votes(uncovered, gains))
            selected = (
                votes.groupBy(*CANDIDATE_KEY, "n_served")
                .count()
                .where("count = n_served")
                .drop("count")
            )
            yield selected
            uncovered = materialize(
                filter_by_curves(votes, selected, CANDIDATE_KEY, "left_anti").select(
                    *SERIES_KEY
                )
            )
            if uncovered.isEmpty():
                return

    def _links(self, series: DataFrame) -> DataFrame:
        links = [_filter_by_series(pairs, series) for pairs in self._long_pairs]
        for queries, candidates, keys in self._meetings:
            links.append(
                tiled(
                    _filter_by_series(queries, series),
                    candidates,
                    keys,
                    pairs_within,
                    _LINK_KEY,
                )
            )
        return union_all(links).select(*_LINK_KEY)

    def _gains(self, uncovered: DataFrame) -> DataFrame:
        counts = [
            _filter_by_series(pairs, uncovered).withColumn("n_within", lit(1))
            for pairs in self._long_pairs
        ]
        for series, candidates, keys in self._meetings:
            queries = _filter_by_series(series, uncovered).withColumn(
                "n_series", lit(1)
            )
            counts.append(
                tiled(
                    queries,
                    candidates,
                    keys,
                    count_within,
                    CANDIDATE_KEY,
                    n_within=BIGINT,
                )
            )
        return (
            union_all(counts)
            .where("n_within > 0")
            .groupBy(*CANDIDATE_KEY)
            .agg(F.sum("n_within").alias("n_served"))
        )

    def _votes(self, uncovered: DataFrame, gains: DataFrame) -> DataFrame:
        vote_cols = [*SERIES_KEY, "candidate_id", "n_served"]
        matches = [
            _filter_by_series(pairs, uncovered).join(gains, CANDIDATE_KEY)
            for pairs in self._long_pairs
        ]
        for series, candidates, keys in self._meetings:
            candidates_with_gain = candidates.join(gains, CANDIDATE_KEY)
            matches.append(
                tiled(
                    _filter_by_series(series, uncovered),
                    candidates_with_gain,
                    keys,
                    favourites,
                    vote_cols,
                )
            )
        best = expr("min(struct(-n_served, candidate_id, n_served)) AS best")
        return (
            union_all(matches)
            .groupBy(*SERIES_KEY)
            .agg(best)
            .select("*", "best.*")
            .select(*vote_cols)
        )


def _meetings(
    series: DataFrame, candidates: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame, list[str]]]:
    """Yield (series, candidates, join keys) tuples, keyed by study or, for very large studies, by cell."""
    large_studies = find_large_groups(series, candidates, _STUDY_KEY)
    if large_studies is not None:
        cells = Cells(
            candidates.join(large_studies, _STUDY_KEY),
            _STUDY_KEY,
            n_copies=1,
            covering=False,
        )
        yield series.join(
            materialize(cells.within_reach(series)), SERIES_KEY
        ), cells.members, cells.keys
        candidates = candidates.join(large_studies, _STUDY_KEY, "left_anti")
    yield series, candidates, _STUDY_KEY


def _filter_to_sparse_studies(series: DataFrame, gains: DataFrame) -> DataFrame:
    """Return the keys of `series` in studies with few enough links to materialize."""
    sizes = (
        union_all([series, gains])
        .groupBy(*_STUDY_KEY)
        .agg(expr("count(series_id) n"), expr("sum(n_served) links"))
    )
    sparse_studies = sizes.where(
        f"links <= greatest({LINKS_PER_TASK}, {LINKS_PER_SERIES} * n)"
    )
    return materialize(
        filter_by_curves(series.select(*SERIES_KEY), sparse_studies, _STUDY_KEY)
    )


def _find_small_partitions(links: DataFrame) -> DataFrame:
    """Return the links whose partition (`part`) fits in one task: the whole study, or else the connected component."""
    large_studies = materialize_special_keys(
        links.groupBy(*_STUDY_KEY).count().where(col("count") > LINKS_PER_TASK)
    )
    if large_studies is None:
        return links.withColumn("part", lit(0))
    endpoint_exprs = (
        "struct(1 AS side, series_id AS id) AS node",
        "struct(0 AS side, candidate_id AS id) AS root",
    )
    edges = links.join(large_studies, _STUDY_KEY, "left_semi").selectExpr(
        "*", *endpoint_exprs
    )
    roots = find_component_roots(edges, _STUDY_KEY).selectExpr(
        *_STUDY_KEY, "node", "root.id AS part"
    )
    labelled = join_per_key(
        edges, roots, [*_STUDY_KEY, "node"], spread_by=_LINK_KEY
    ).select(*_LINK_KEY, "part")
    fits_task = f"n <= {LINKS_PER_TASK}"
    small_parts = with_group_aggregates(
        labelled,
        [*_STUDY_KEY, "part"],
        spread_by=_LINK_KEY,
        having=fits_task,
        n=count("*"),
    )
    return materialize(
        union_all(
            [small_parts.drop("n"), links.join(large_studies, _STUDY_KEY, "left_anti")]
        )
    )


def _filter_by_series(rows: DataFrame, series: DataFrame) -> DataFrame:
    return rows.join(series.select(*SERIES_KEY), SERIES_KEY, "left_semi")
