"""Detect duplicate and near-duplicate candidates."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from curvematch.functions.numeric import canonicalize, is_finite
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize
from curvematch.schemas import BIGINT
from curvematch.studies.components import find_component_roots
from curvematch.studies.curves import (
    CANDIDATE_KEY,
    get_candidate_samples,
    fingerprint,
    listed,
    pack,
)
from curvematch.studies.kernels.neighbours import link_neighbours
from curvematch.studies.tiles import tiled, with_lane_counts

# Two curves with the same x positions are linked if they differ by at most this much at every position.
LINK_DISTANCE = 0.05

# Height of the strips (y buckets) used to partition curves across tasks, as a multiple of the link distance.
STRIP_HEIGHT = 16

# Curves too long to pack are first compared at this many positions.
N_PROBES = 256

_POSITIONS_KEY = ["study_id", "positions"]


def find_duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates that duplicate a curve with a lower id and so can never be selected.

    Curves are compared by fingerprint, so neither a curve nor a group of duplicates is collected into one task.
    """
    with_ids = _with_canonical_ids(
        get_candidate_samples(candidates).where("y IS NOT NULL")
    )
    return with_ids.where("candidate_id <> original_id").selectExpr(
        *CANDIDATE_KEY, "original_id", "n_copies AS n_alike", "curve.n AS n_samples"
    )


def group_similar_candidates(
    candidates: DataFrame, within: float = LINK_DISTANCE
) -> DataFrame:
    """Group linked candidates into connected components and count each candidate's direct links.

    Exact duplicates are reduced to one canonical candidate. These are partitioned by their y value at one
    position, since linked curves are close there too, and the resulting links are merged across partitions.
    """
    if not within > 0:
        raise ValueError("the link distance must be positive")
    samples = materialize(
        get_candidate_samples(candidates).where(is_finite("x") & is_finite("y"))
    )
    height = min_by("y", xxhash64("x")).alias("height")
    with_ids = materialize(
        _with_canonical_ids(
            samples, height, fingerprint("x").cast("string").alias("positions")
        )
    )
    canonical = with_ids.where("candidate_id = original_id").select(
        *CANDIDATE_KEY, "positions", "height", "n_copies"
    )

    curves = pack(
        join_per_key(samples, canonical, CANDIDATE_KEY, "left_semi", spread_by=["x"]),
        CANDIDATE_KEY,
    )
    links = _link_packed(curves.packed.join(canonical, CANDIDATE_KEY), within)
    if curves.oversized is not None:
        links = links.unionByName(_link_oversized(curves.oversized, canonical, within))
    links = materialize(links.withColumnRenamed("candidate_id", "node"))

    node_key = ["study_id", "node"]
    group_key = ["study_id", "group_id"]
    nodes = materialize(
        canonical.withColumnRenamed("candidate_id", "node")
        .join(
            links.groupBy(*node_key).agg(expr("sum(n_near) - 1 AS n_links")), node_key
        )
        .join(find_component_roots(links, ["study_id"]), node_key, "left")
        .selectExpr(
            "study_id",
            "node AS original_id",
            "ifnull(root, node) AS group_id",
            "n_copies",
            "n_links",
        )
    )
    group_sizes = nodes.groupBy(*group_key).agg(F.sum("n_copies").alias("group_size"))
    members = join_per_key(
        with_ids,
        nodes.drop("n_copies"),
        ["study_id", "original_id"],
        spread_by=["candidate_id"],
    )
    members = join_per_key(members, group_sizes, group_key, spread_by=["candidate_id"])
    # A candidate with no finite samples has no curve and forms a singleton group.
    return (
        candidates.select(*CANDIDATE_KEY)
        .distinct()
        .join(members, CANDIDATE_KEY, "left")
        .selectExpr(
            *CANDIDATE_KEY,
            "ifnull(group_id, candidate_id) AS group_id",
            "group_size",
            "n_links",
        )
        .fillna({"group_size": 1, "n_links": 0})
    )


def _with_canonical_ids(samples: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each candidate with the lowest id and the count of the candidates in its study that share its `curve`."""
    fingerprints = materialize(
        samples.groupBy(*CANDIDATE_KEY).agg(
            fingerprint("x", canonicalize("y")).alias("curve"), *aggregates
        )
    )
    duplicate_groups = fingerprints.groupBy("study_id", "curve").agg(
        F.min("candidate_id").alias("original_id"), count("*").alias("n_copies")
    )
    return join_per_key(
        fingerprints,
        duplicate_groups,
        ["study_id", "curve"],
        spread_by=["candidate_id"],
    )


def _get_neighbour_strips(within: float) -> list[Column]:
    """Return a curve's own strip, followed by the strips that may contain its neighbours."""
    return [
        floor((col("height") + offset * within) / (STRIP_HEIGHT * within))
        for offset in (0, -2, 2)
    ]


def _link_packed(curves: DataFrame, within: float) -> DataFrame:
    """Return links from each candidate to a connected `root`, with partial neighbour counts `n_near` (self included)."""
    (curves,) = with_lane_counts(_POSITIONS_KEY, curves)
    lanes = [pmod(strip, "n_lanes") for strip in _get_neighbour_strips(within)]
    return tiled(
        curves.withColumn("lane", lanes[0]),
        curves.withColumn("lane", explode(array_distinct(array(*lanes)))),
        [*_POSITIONS_KEY, "lane"],
        partial(link_neighbours, within=within),
        CANDIDATE_KEY,
        root=BIGINT,
        n_near=BIGINT,
    )


def _link_oversized(
    samples: DataFrame, canonical: DataFrame, within: float
) -> DataFrame:
    """Compute the same links as `_link_packed` for curves too long to pack.

    Linked curves are close at any subset of their positions, so a few probes split the curves into groups. Within a
    group, only positions whose y range exceeds `within` can still rule out a link. Tight near-duplicates have none.
    """
    probe = pmod(xxhash64("x"), lit(N_PROBES)).alias("probe")
    probes = samples.groupBy(*CANDIDATE_KEY, probe).agg(
        min_by("y", xxhash64("x")).alias("y")
    )
    probe_curves = materialize(
        listed(probes.withColumnRenamed("probe", "x"), CANDIDATE_KEY).join(
            canonical, CANDIDATE_KEY
        )
    )
    probe_links = materialize(_link_packed(probe_curves, within))
    roots = find_component_roots(
        probe_links.withColumnRenamed("candidate_id", "node"), ["study_id"]
    )
    groups = materialize(
        canonical.join(probe_links, CANDIDATE_KEY, "left_semi")
        .join(roots.withColumnRenamed("node", "candidate_id"), CANDIDATE_KEY, "left")
        .withColumn("positions", expr("string(ifnull(root, candidate_id))"))
        .drop("root")
    )
    group_samples = join_per_key(
        samples,
        groups.select(*CANDIDATE_KEY, "positions"),
        CANDIDATE_KEY,
        spread_by=["x"],
    )
    group_x_key = [*_POSITIONS_KEY, "x"]
    wide_ranges = (
        group_samples.groupBy(*group_x_key)
        .agg(expr("max(y) - min(y) AS spread"))
        .where(col("spread") > within)
    )
    discriminating = join_per_key(
        group_samples,
        materialize(wide_ranges),
        group_x_key,
        "left_semi",
        spread_by=["candidate_id"],
    )
    # Add the height as a sentinel at x = inf, where no real sample can be, to retain curves with no discriminating position.
    sentinels = groups.selectExpr(*CANDIDATE_KEY, "double('inf') AS x", "height AS y")
    reduced = pack(
        materialize(discriminating.select(*sentinels.columns).union(sentinels)),
        CANDIDATE_KEY,
    )
    links = _link_packed(reduced.packed.join(groups, CANDIDATE_KEY), within)
    if reduced.oversized is None:
        return links
    return links.unionByName(_link_by_join(reduced.oversized, groups, within))


def _link_by_join(samples: DataFrame, canonical: DataFrame, within: float) -> DataFrame:
    """Link curves that are still too long to pack by joining those in the same group and of similar height on x."""
    curves = canonical.join(samples.select(*CANDIDATE_KEY).distinct(), CANDIDATE_KEY)
    strips = _get_neighbour_strips(within)
    neighbours = curves.select(
        *_POSITIONS_KEY,
        explode(array_distinct(array(*strips))).alias("strip"),
        col("candidate_id").alias("root"),
        col("height").alias("root_height"),
        col("n_copies").alias("n_near"),
    )
    return (
        curves.withColumn("strip", strips[0])
        .join(neighbours, [*_POSITIONS_KEY, "strip"])
        .where(F.abs(expr("height - root_height")) <= within)
        .join(samples, CANDIDATE_KEY)
        .join(
            samples.selectExpr("study_id", "candidate_id AS root", "x", "y AS root_y"),
            ["study_id", "root", "x"],
        )
        .groupBy(*CANDIDATE_KEY, "root", "n_near")
        .agg(F.max(F.abs(expr("y - root_y"))).alias("distance"))
        .where(col("distance") <= within)
        .drop("distance")
    )
