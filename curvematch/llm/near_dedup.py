"""Cluster near-duplicates with min-max hashing, verifying every link against the full shingle sets.

Each permutation yields two signature values, a set's minimum and maximum hash, so half as many are needed.
Sets that match in a signature band share an LSH bucket. The pairs within a bucket are never enumerated:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the most central member of its buckets, and the links form connected components.
3. Nodes in a bucket that still spans multiple components go through an exact prefix filter, which prunes those
   whose rare shingles show they cannot reach the threshold (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008).
4. The remaining nodes, typically texts from one template, are packed into blocks of neighbours. Two blocks that share
   a bucket are compared in one task, which emits only the components it can merge.

Two similar sets therefore end up in the same cluster unless none of their bands match.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    ifnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from curvematch.llm.columns import isolate_columns, map_texts, restore_columns
from curvematch.llm.kernels.overlaps import link_tile
from curvematch.llm.kernels.shingles import compare, list_shingles, sketch
from curvematch.llm.shuffles import bloom_semi_join, with_bloom_filter_flag, store
from curvematch.operators.skew import (
    split_into_tiles,
    join_per_key,
    with_block_counts,
    with_group_aggregates,
)
from curvematch.studies.components import find_component_roots

# Approximate block size in shingles. Each set is charged a minimum size, which also bounds the sets per block.
SHINGLES_PER_BLOCK = 1 << 19
MIN_SHINGLES_PER_SET = 512

# Approximate maximum number of blocks on each side when one task pairs up a bucket's blocks.
BLOCKS_PER_TASK = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`.

    Words are whitespace-separated and ASCII-lowercased. A text with fewer words forms a single shingle. The band count
    is chosen so that a pair exactly at the threshold is missed with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations_per_band: int = 3
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** (2 * self.permutations_per_band)
        return ceil(log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (lowest id in its cluster) and `kept` (the ids match).

    A text that is null or has no words has no shingles or links; a long text is shingled in full in one task. Duplicate
    rows get identical results, and rows that share only their id are separate documents. A null `doc_id` sorts last.
    Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, similarity or SimilarityConfig()).selectExpr(
        "node.doc_id",
        "n_shingles",
        "root.doc_id AS component_id",
        "node.doc_id <=> root.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep only the first row of each cluster found by `cluster_near_duplicates`, with its columns unchanged."""
    nodes = (
        _assign_components(docs, similarity or SimilarityConfig())
        .groupBy("node", "root")
        .count()
    )
    duplicate_nodes = store(nodes.where("count > 1 OR node != root"))
    flagged = with_bloom_filter_flag(
        isolate_columns(docs, node=_node_key()), duplicate_nodes, "node", "is_affected"
    )
    root_rows = flagged.where("is_affected").join(
        duplicate_nodes.where("node != root"), "node", "left_anti"
    )
    deduplicated = flagged.where("NOT is_affected").unionByName(
        root_rows.dropDuplicates(["node"])
    )
    return restore_columns(deduplicated, docs)


def _node_key() -> Column:
    """Build a key that identifies a document and sorts by `doc_id`, nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `node`, `n_shingles`, and the `root` of its cluster."""
    texts = docs.select(_node_key().alias("node"), "text")
    kernel = partial(
        sketch,
        similarity.shingle_words,
        similarity.n_bands,
        similarity.permutations_per_band,
    )
    sketch_expr = map_texts(
        kernel, "n_shingles long, digest binary, buckets array<long>", "text"
    )
    sketches = store(
        texts.select("node", sketch_expr.alias("sketch")).select("node", "sketch.*")
    )
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    distinct_sets = store(
        by_digest.agg(
            F.min("node").alias("node"), any_value("buckets").alias("buckets")
        )
    )

    members = store(_members_of_shared_buckets(distinct_sets))
    texts = store(bloom_semi_join(texts, members, "node"))
    roots = find_component_roots(
        _confirm(_pairs_with_centres(members), texts, similarity), []
    )
    roots = _link_remaining_candidates(members, roots, texts, similarity)

    non_empty_docs = _with_roots(sketches.where("n_shingles > 0"), roots)
    clusters = with_group_aggregates(
        non_empty_docs, ["digest"], spread_by=["node"], lowest=F.min("root")
    )
    empty_docs = sketches.where("n_shingles = 0").select("node", "n_shingles", "node")
    return clusters.selectExpr("node", "n_shingles", "lowest AS root").union(empty_docs)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("root", ifnull("root", "node"))


def _spans_multiple_components() -> Column:
    return F.min("root") != F.max("root")


def _members_of_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. A node's `centrality` is the total size of its shared buckets."""
    entries = distinct_sets.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    candidates = (
        with_bloom_filter_flag(entries, shared_buckets, "bucket", "is_likely")
        .where("is_likely")
        .drop("is_likely")
    )
    members = with_group_aggregates(
        candidates,
        ["bucket"],
        spread_by=["node"],
        having="n_members > 1",
        n_members=count("*"),
    )
    return members.withColumn(
        "centrality", F.sum("n_members").over(Window.partitionBy("node"))
    )


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    centre = F.max(struct("centrality", "node"))["node"]
    pairs = with_group_aggregates(members, ["bucket"], spread_by=["node"], other=centre)
    return pairs.where("node != other").select("node", "other")


def _link_remaining_candidates(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Extend `roots` with links the centre comparisons missed. Two-member buckets are already fully compared."""
    unresolved = store(
        _filter_multi_component_buckets(
            _with_roots(members.where("n_members > 2"), roots)
        )
    )
    if unresolved.isEmpty():
        return roots
    shingle_sets = _with_shingles(
        unresolved.select("node", "root").distinct(), texts, similarity
    )
    candidates = store(_prefix_filter_nodes(shingle_sets, similarity.percent))
    if candidates.isEmpty():
        return roots
    members = store(
        _filter_multi_component_buckets(
            unresolved.join(candidates, "node", "left_semi")
        )
    )
    links = _links_between_blocks(
        members, store(_assign_blocks(shingle_sets, members)), similarity.percent
    )
    return (
        roots if links.isEmpty() else find_component_roots(roots.unionByName(links), [])
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the centrality and root of the bucket `centre`."""
    aggregates = {
        "spans": _spans_multiple_components(),
        "centre": F.max(struct("centrality", "root")),
    }
    members = members.select("bucket", "node", "root", "centrality")
    return with_group_aggregates(
        members, ["bucket"], spread_by=["node"], having="spans", **aggregates
    ).drop("spans")


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each node's `shingles` and a compact id, `number`, which is stable because the result is materialized."""
    shingles = map_texts(
        partial(list_shingles, similarity.shingle_words), "array<long>", "text"
    )
    new_columns = {"shingles": shingles, "number": monotonically_increasing_id()}
    return store(nodes.join(texts, "node").withColumns(new_columns).drop("text"))


def _prefix_filter_nodes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return every `node` that could link to another component, based on the rarest shingle the two sets share.

    With shingles ordered from rare to frequent, the overlap is at most `remains`, each set's count from that one on.
    """

    def can_reach_threshold(other_size_column: str) -> Column:
        return (100 + percent) * col("remains") >= percent * (
            col("size") + col(other_size_column)
        )

    entries = shingle_sets.select("number", explode("shingles").alias("shingle"))
    shared = with_group_aggregates(
        entries,
        ["shingle"],
        spread_by=["number"],
        having="n_sets > 1",
        n_sets=count("*"),
    )
    by_frequency_desc = Window.partitionBy("number").orderBy(desc("n_sets"), "shingle")
    prefixes = (
        shared.withColumn("remains", row_number().over(by_frequency_desc).cast("long"))
        .join(
            shingle_sets.selectExpr(
                "number", "node", "root", "bigint(size(shingles)) AS size"
            ),
            "number",
        )
        .where(f"100 * remains >= {percent} * size")
    )
    # The smaller set of a linked pair must be able to reach the threshold against a set of its own size.
    aggregates = {
        "spans": _spans_multiple_components(),
        "least_size": F.min(when(can_reach_threshold("size"), col("size"))),
    }
    candidates = with_group_aggregates(
        prefixes, ["shingle"], spread_by=["number"], having="spans", **aggregates
    )
    return candidates.where(can_reach_threshold("least_size")).select("node").distinct()


def _assign_blocks(shingle_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each member's shingle set to a `block`, grouping by the root of its most central neighbour.

    That root's component gets separate blocks, so it is never compared with itself, regardless of its size.
    """

    def weight(df: DataFrame) -> Column:
        return greatest(size(df.shingles), lit(MIN_SHINGLES_PER_SET))

    centre_roots = members.groupBy("node").agg(F.max("centre")["root"].alias("home"))
    keyed_sets = shingle_sets.join(centre_roots, "node").withColumn(
        "home", xxhash64("home", expr("root = home"))
    )
    (keyed_sets,) = with_block_counts(
        [keyed_sets], ["home"], SHINGLES_PER_BLOCK, weight
    )
    block = xxhash64("home", pmod(xxhash64("node"), col("_n_blocks")[0]))
    return keyed_sets.select(block.alias("block"), "node", "root", "shingles")


def _links_between_blocks(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Compare blocks that share a bucket. Every cross-component pair has a member outside the centre's component."""
    member_blocks = members.join(shingle_sets.select("node", "block"), "node")
    non_centre_blocks = (
        member_blocks.where("root != centre.root").select("bucket", "block").distinct()
    )
    all_blocks = member_blocks.selectExpr("bucket", "block AS other").distinct()
    non_centre_blocks, all_blocks, join_keys = split_into_tiles(
        non_centre_blocks, all_blocks, ["bucket"], BLOCKS_PER_TASK
    )
    tiles = non_centre_blocks.join(all_blocks, join_keys).selectExpr(
        "least(block, other) AS first", "greatest(block, other) AS second"
    )
    tile_blocks = store(tiles.distinct()).selectExpr(
        "*", "explode(array_distinct(array(first, second))) AS block"
    )
    block_sets = shingle_sets.select(
        "block", "root", xxhash64("root").alias("component"), "shingles"
    )
    by_tile = join_per_key(
        tile_blocks, block_sets, ["block"], spread_by=["first", "second"]
    ).groupBy("first", "second")
    pair_schema = shingle_sets.selectExpr("root AS node", "root AS other").schema
    return _pairs_to_links(
        by_tile.applyInArrow(lambda tile: link_tile(percent, tile), pair_schema)
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links for the candidate `pairs` whose exact Jaccard similarity meets the threshold."""
    other_texts = texts.selectExpr("node AS other", "text AS other_text")
    with_texts = join_per_key(
        store(pairs.distinct()), other_texts, ["other"], spread_by=["node"]
    ).join(texts, "node")
    kernel = partial(compare, similarity.shingle_words)
    overlap = map_texts(kernel, "n_shared long, n_together long", "text", "other_text")
    compared = with_texts.select("node", "other", overlap.alias("overlap"))
    return _pairs_to_links(
        compared.where(
            f"100 * overlap.n_shared >= {similarity.percent} * overlap.n_together"
        )
    )


def _pairs_to_links(pairs: DataFrame) -> DataFrame:
    """Materialize each pair as a link from the higher `node` to the lower one, its `root`."""
    return store(
        pairs.selectExpr("greatest(node, other) AS node", "least(node, other) AS root")
    )
