"""Learn representative curves from each study's series, using k-means with support for missing values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    expr,
    ifnull,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from curvematch.functions.numeric import is_finite
from curvematch.functions.sql_text import double
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize_special_keys, materialize
from curvematch.schemas import BIGINT, DOUBLE, INT, schema
from curvematch.studies.curves import SERIES_KEY, get_series_samples
from curvematch.studies.seeding import initialize_clusters

LEARNED_CURVES_SCHEMA = schema(
    sample_id=BIGINT,
    study_id=BIGINT,
    candidate_id=BIGINT,
    edition=INT,
    x=DOUBLE,
    y=DOUBLE,
)

N_CLUSTERS = 8

# A series needs reassignment if another centroid reduces its error by more than this fraction.
# Iteration stops once at most `MAX_REASSIGNED_FRACTION` of all series need reassignment.
MIN_GAIN = 0.005
MAX_REASSIGNED_FRACTION = 0.03

# Errors below this fraction of a series' own sum of squares are treated as floating-point noise.
NOISE_FLOOR = 1e-24


class Clustering(NamedTuple):
    """`members` holds each series' `cluster_no` and error; `curves` holds the centroids as a candidates table."""

    members: DataFrame
    curves: DataFrame


class _ClusteringIteration(NamedTuple):
    """One iteration's centroid `curves`, each series' `errors` against them, and the fraction to be reassigned."""

    curves: DataFrame
    errors: DataFrame
    unsettled_share: float


def learn_candidate_curves(
    series: DataFrame, n_clusters: int = N_CLUSTERS, edition: int = 1
) -> Clustering:
    """Group each study's series into at most `n_clusters` clusters, whose centroids can serve as candidates.

    `initialize_clusters` finds the initial clusters by bisection. Each iteration recomputes the centroids, reassigns
    series to the nearest one, and reseeds empty clusters with poorly fitted series. It stops when nearly all
    assignments are stable and no cluster can be reseeded. Every reassignment lowers the error, so it always converges.
    """
    samples = get_series_samples(series).where(is_finite("x") & is_finite("y"))
    means = materialize(samples.groupBy("study_id", "x").agg(avg("y").alias("mean")))
    with_means = join_per_key(
        samples, means, ["study_id", "x"], spread_by=["series_id", "y"]
    )
    initial = initialize_clusters(
        with_means.withColumn("y", col("y") - col("mean")), n_clusters
    )
    centroids, errors, _ = _iterate_until_converged(
        samples, _evaluate_clusters(samples, initial, n_clusters), n_clusters
    )

    non_empty = errors.select("study_id", "cluster").distinct()
    numbered = non_empty.withColumn(
        "cluster_no",
        row_number().over(Window.partitionBy("study_id").orderBy("cluster")),
    )
    members = join_per_key(
        errors, numbered, ["study_id", "cluster"], spread_by=["series_id"]
    )
    candidates = (
        centroids.selectExpr("study_id", "x", "posexplode(means) AS (cluster, y)")
        .where("y IS NOT NULL")
        .join(numbered, ["study_id", "cluster"])
        .selectExpr(
            "study_id",
            "bigint(cluster_no) AS candidate_id",
            f"{edition:d} AS edition",
            "x",
            "y",
        )
    )
    return Clustering(
        members.selectExpr(
            *SERIES_KEY, "n_samples", "cluster_no", "errors[cluster] AS sse"
        ),
        candidates.select(
            xxhash64("study_id", "candidate_id", "x").alias("sample_id"), "*"
        ),
    )


def _iterate_until_converged(
    samples: DataFrame, current: _ClusteringIteration, n_clusters: int
) -> _ClusteringIteration:
    nearest = expr("int(array_position(errors, array_min(errors))) - 1")
    while True:
        members = current.errors.withColumn(
            "cluster", when(_needs_reassignment(), nearest).otherwise(col("cluster"))
        )
        seeds = materialize_special_keys(
            _select_empty_cluster_seeds(members, n_clusters)
        )
        if seeds is not None:
            members = members.join(seeds, SERIES_KEY, "left").withColumn(
                "cluster", ifnull("founded", "cluster")
            )
        elif current.unsettled_share <= MAX_REASSIGNED_FRACTION:
            return current
        current = _evaluate_clusters(samples, members, n_clusters)


def _select_empty_cluster_seeds(members: DataFrame, n_clusters: int) -> DataFrame:
    """Select at most one seed series per empty cluster, with the target cluster in the `founded` column.

    Each cluster with at least half the error of its study's worst cluster contributes one seed. As in k-means++, seeds
    are sampled in proportion to their error, so a few outliers do not use up the empty clusters.
    """
    error = expr("errors[cluster]")
    uniform = (pmod(xxhash64(*SERIES_KEY), lit(1 << 32)) + 0.5) / (1 << 32)
    sampling_key = when(
        error > col("noise"), struct(error / -log(uniform), "series_id")
    )
    seed_id = when(count("*") > 1, F.max(sampling_key)["series_id"])
    clusters = members.groupBy("study_id", "cluster").agg(
        F.sum(error).alias("error"), seed_id.alias("series_id")
    )
    studies = clusters.groupBy("study_id").agg(
        expr(
            f"array_except(sequence(0, {n_clusters - 1}), collect_list(cluster)) AS empty"
        ),
        expr(
            "sort_array(collect_list(if(series_id IS NULL, NULL, struct(series_id, error)))) AS offers"
        ),
    )
    seed_ids_sql = (
        "filter(offers, offer -> 2 * offer.error >= array_max(offers.error)).series_id"
    )
    seeds = studies.selectExpr(
        "study_id", f"inline(arrays_zip({seed_ids_sql}, empty)) AS (series_id, founded)"
    )
    return seeds.dropna()


def _evaluate_clusters(
    samples: DataFrame, members: DataFrame, n_clusters: int
) -> _ClusteringIteration:
    """Compute centroids and per-series errors, using the study mean at any x where a cluster has no samples."""
    assigned = join_per_key(
        samples,
        members.select(*SERIES_KEY, "cluster"),
        SERIES_KEY,
        spread_by=["x", "y"],
    )
    means_sql = ", ".join(
        f"avg(if(cluster = {cluster}, y, NULL))" for cluster in range(n_clusters)
    )
    by_position = assigned.groupBy("study_id", "x")
    centroids = materialize(
        by_position.agg(expr(f"array({means_sql}) AS means"), avg("y").alias("overall"))
    )
    sse_sql = ", ".join(
        f"sum(pow(y - ifnull(means[{cluster}], overall), 2))"
        for cluster in range(n_clusters)
    )
    aggs = (
        "count(*) AS n_samples",
        f"array({sse_sql}) AS errors",
        f"sum(y * y) * {double(NOISE_FLOOR)} AS noise",
    )
    with_centroids = join_per_key(
        assigned, centroids, ["study_id", "x"], spread_by=["series_id", "y"]
    )
    errors = materialize(
        with_centroids.groupBy(*SERIES_KEY, "cluster").agg(*map(expr, aggs))
    )
    return _ClusteringIteration(
        centroids,
        errors,
        errors.agg(avg(_needs_reassignment().cast("int"))).first()[0] or 0.0,
    )


def _needs_reassignment() -> Column:
    current_error = expr("errors[cluster]")
    return is_finite(current_error) & (
        array_min("errors") < current_error * (1 - MIN_GAIN) - col("noise")
    )
