"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
logarithmic in the component size, and neighbours are only aggregated, never collected into lists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from curvematch.operators.skew import with_group_aggregates
from curvematch.runtime import materialize


def find_component_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Given edges from a `node` to a smaller `root`, map each non-root node to the smallest node in its component."""
    keys = list(keys)
    edges = edges.select(*keys, "node", "root").where("root < node")
    while not _is_star_forest(edges, keys):
        edges = materialize(_small_star(_large_star(edges, keys), keys))
    return edges


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, recording the node in `via`."""
    endpoints = edges.withColumn("end", explode(array("node", "root")))
    joined = with_group_aggregates(
        endpoints, [*keys, "end"], spread_by=["node", "root"], lowest=F.min("root")
    )
    return joined.where("end = root").selectExpr(
        *keys, "node", "lowest AS root", "end AS via"
    )


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = with_group_aggregates(
        edges, [*keys, "node"], spread_by=["via"], lowest=F.min("root")
    )
    return joined.selectExpr(
        *keys, "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Return True if every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        *keys, "stack(2, node, true, root, false) AS (end, has_root)"
    )
    nodes = endpoints.groupBy(*keys, "end").agg(
        expr("any(has_root) AND count(*) > 1 AS is_open")
    )
    return nodes.where("is_open").isEmpty()
