"""Compute initial cluster assignments for each study's series, for k-means to refine.

Individual noisy series make poor seeds, so the clusters are found by bisection, with merges and splits, on blocks of
bounded size. For a large study, the per-block clusters are reclustered as weighted vectors until one block remains
(Guha et al., "Clustering Data Streams", 2003). Every sample of every series is used.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from curvematch.operators.skew import with_block_counts
from curvematch.runtime import materialize
from curvematch.studies.kernels.bisection import cluster_block

ITEMS_PER_BLOCK = 512

# Signed feature hashing maps x positions into this many columns, which bounds a block's width.
N_COLUMNS = 2048

# When a study spans several blocks, each block emits this many times the final number of clusters.
OVERCLUSTERING_FACTOR = 2

_ITEM_KEY = ["study_id", "item"]


def initialize_clusters(deviations: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each series an initial `cluster`, given its deviations `y` from the study mean at each `x`."""
    x_hash = xxhash64("x")
    feature_index = pmod(x_hash, lit(N_COLUMNS)).alias("x")
    signed_y = when(x_hash < 0, -col("y")).otherwise(col("y")).alias("total")
    entries = deviations.select(
        "study_id",
        col("series_id").alias("item"),
        feature_index,
        signed_y,
        expr("1D AS weight"),
    )
    return _cluster(entries, n_clusters).withColumnRenamed("item", "series_id")


def _cluster(entries: DataFrame, n_clusters: int) -> DataFrame:
    features = entries.groupBy(*_ITEM_KEY, "x").agg(
        F.sum("total").alias("total"), F.sum("weight").alias("weight")
    )
    vectors = features.groupBy(*_ITEM_KEY).agg(
        collect_list(struct("x", "total", "weight")).alias("at")
    )
    items = materialize(
        vectors.selectExpr(
            *_ITEM_KEY, "at.x AS xs", "at.total AS totals", "at.weight AS weights"
        )
    )
    n_intermediate = OVERCLUSTERING_FACTOR * n_clusters

    def assign_clusters(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        labels = cluster_block(
            n_clusters if block["is_only"][0].as_py() else n_intermediate, block
        )
        return block.select([*_ITEM_KEY, "block", "is_only"]).append_column(
            "cluster", pa.array(labels, pa.int32())
        )

    (with_counts,) = with_block_counts(
        [items], ["study_id"], max(ITEMS_PER_BLOCK, 4 * n_intermediate)
    )
    partitioned = with_counts.selectExpr(
        "*",
        "pmod(xxhash64(item), _n_blocks[0]) AS block",
        "_n_blocks[0] = 1 AS is_only",
    )
    schema = partitioned.selectExpr(
        *_ITEM_KEY, "block", "is_only", "int(NULL) AS cluster"
    ).schema.simpleString()
    labels = materialize(
        partitioned.groupBy("study_id", "block").applyInArrow(assign_clusters, schema)
    )
    final_labels = labels.where("is_only").select(*_ITEM_KEY, "cluster")
    intermediate = labels.where("NOT is_only").selectExpr(
        *_ITEM_KEY, f"block * {n_intermediate} + cluster AS summary"
    )
    if intermediate.isEmpty():
        return final_labels
    explode_expr = "inline(arrays_zip(xs, totals, weights)) AS (x, total, weight)"
    summary_labels = _cluster(
        items.join(intermediate, _ITEM_KEY).selectExpr(
            "study_id", "summary AS item", explode_expr
        ),
        n_clusters,
    )
    propagated_labels = intermediate.join(
        summary_labels.withColumnRenamed("item", "summary"), ["study_id", "summary"]
    )
    return final_labels.unionByName(propagated_labels.drop("summary"))
