"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing in each subtree.

Subtree totals use a depth-band rollup. The trie is split into fixed-height bands, and each node is exploded only to
its ancestors within the same band. The band roots form a trie that is shallower by a factor of the band height. It is
rolled up recursively, and its totals are then propagated to the bands above. This bounds the fan-out per node by the
band height, and the number of rounds is the base-`band_height` logarithm of the maximum conversation length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    lpad,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from curvematch.llm.columns import word_count
from curvematch.llm.shuffles import store
from curvematch.llm.turns import (
    conversation_key,
    conversation_rows,
    with_turn_positions,
    turn_content_hash,
)
from curvematch.operators.skew import join_per_key
from curvematch.runtime import union_all

ROOT_ID = bytes(16)

_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie:
    """A trie with one node per distinct conversation prefix, i.e. a leading sequence of (role, text) turns.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Rows are ordered by turn (nulls
    first), with ties broken by role and text. Duplicate rows count as separate turns. Null roles and texts are treated
    as empty, and texts are only hashed and counted, regardless of length. Rows with a null `conv_id` form a single
    conversation. `conversations` can supply additional ids; those without turns belong only to the root. Empty input
    produces no nodes, not even a root.

    `tokens` computes a turn's token count from its `role` and `text`, and defaults to the word count. `node_id` is a
    128-bit hash of the prefix, so it is stable across tries.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
        band_height: int = 8,
    ):
        if band_height < 2:
            raise ValueError("a band must be at least two turns high")
        self._rows = conversation_rows(turns)
        self._band_height = band_height
        turn_nodes = store(
            _assign_prefix_nodes(
                self._rows, word_count("text") if tokens is None else tokens
            )
        )
        self._paths = union_all([turn_nodes, store(_starts(turn_nodes, conversations))])

    def nodes(self) -> DataFrame:
        """Return each `node_id` with its `parent_id`, `depth` and the metrics below. A subtree includes its root.

        - `conv_id` and `parent_conv_id`: the minimum conversation id of the node and of its parent.
        - `n_convs` and `n_ends`: the number of conversations that share the prefix, and the number that end there.
        - `n_tokens` and `n_children`: the token count of the node's last turn, and its number of children.
        - `n_leaves`: the number of leaves in the subtree.
        - `saved_tokens`: the sum of `(n_convs - 1) * n_tokens` over the subtree.
        """
        by_node = _with_ancestors(self._paths, self._band_height).groupBy(
            "node_id", "depth", "ancestors"
        )
        nodes = store(
            by_node.agg(
                expr("min(conv.conv_id) AS conv_id"),
                expr("count(*) AS n_convs"),
                expr("count_if(depth = n_turns) AS n_ends"),
                expr("ifnull(max(n_tokens), 0) AS n_tokens"),
            ).withColumn("parent_id", try_element_at("ancestors", lit(-1)))
        )
        metrics = nodes.selectExpr(
            "*",
            "bigint(n_ends = n_convs) AS n_leaves",
            "(n_convs - 1) * n_tokens AS saved_tokens",
        )
        height = nodes.agg(F.max("depth")).first()[0] or 0
        parents = nodes.where("n_ends < n_convs").selectExpr(
            "node_id AS parent_id", "conv_id AS parent_conv_id"
        )
        child_counts = nodes.groupBy(col("parent_id").alias("node_id")).agg(
            count("*").alias("n_children")
        )
        return (
            join_per_key(
                nodes.drop("ancestors"),
                parents,
                ["parent_id"],
                "left",
                spread_by=["node_id"],
            )
            .join(
                _subtree_totals(metrics, self._paths, height, self._band_height),
                "node_id",
            )
            .join(child_counts, "node_id", "left")
            .fillna(0, ["n_children"])
        )

    def ends(self) -> DataFrame:
        """Return each `conv_id` with its terminal `node_id`."""
        return self._paths.where("depth = n_turns").select("conv.conv_id", "node_id")

    def turns(self) -> DataFrame:
        """Return the `role` and `text` of the last turn for each non-root `node_id`."""
        last_turns = (
            self._paths.where("depth > 0").select("node_id", "content").distinct()
        )
        texts = self._rows.select(
            turn_content_hash().alias("content"), "role", "text"
        ).dropDuplicates(["content"])
        return join_per_key(last_turns, texts, ["content"], spread_by=["node_id"]).drop(
            "content"
        )


@dataclass(frozen=True)
class _RunningXor:
    """Cumulative XOR of `value`, up to and including the current row."""

    value: Column

    def local(self, rows: WindowSpec, order: Sequence[str]) -> Column:
        return bit_xor(self.value).over(
            rows.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order: Sequence[str]) -> Column:
        return bit_xor(self.value)

    def carried(self, summary: Column, chunk_window: WindowSpec) -> Column:
        return bit_xor(summary).over(
            chunk_window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local: Column, carried: Column) -> Column:
        return local.bitwiseXOR(zeroifnull(carried))


def _assign_prefix_nodes(rows: DataFrame, tokens: Column) -> DataFrame:
    """Map each turn to the node of the prefix it ends. Turns are hashed with their depth, so order matters."""
    hash_scans = {
        half: _RunningXor(xxhash64(lit(half), "position", "content"))
        for half in ("high", "low")
    }
    node_id = unhex(concat(*(lpad(F.hex(half), 16, "0") for half in hash_scans))).alias(
        "node_id"
    )
    hashed = with_turn_positions(
        rows, hash_scans, content=turn_content_hash(), n_tokens=tokens.cast("long")
    )
    return hashed.select(
        "conv",
        col("position").alias("depth"),
        "n_turns",
        node_id,
        "content",
        "n_tokens",
    )


def _starts(turn_nodes: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one root-node row per conversation."""
    all_convs = turn_nodes.where("depth = 1").select("conv", "n_turns")
    if conversations is not None:
        all_convs = union_all([all_convs, conversations.select(conversation_key())])
    turn_counts = all_convs.groupBy("conv").agg(
        expr("ifnull(max(n_turns), 0) AS n_turns")
    )
    return turn_counts.withColumns(
        {"depth": lit(0).cast("long"), "node_id": lit(ROOT_ID)}
    )


def _with_ancestors(paths: DataFrame, band_height: int) -> DataFrame:
    """Add `ancestors`, ordered from the band root down. A node at the bottom of one band is a root of the next."""
    node_band = expr(f"(depth + {band_height - 1}) div {band_height}")
    child_band = expr(f"depth div {band_height} + 1")
    window = (
        Window.partitionBy("conv", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    banded = paths.withColumn(
        "band", explode(array_distinct(array(node_band, child_band)))
    )
    return banded.withColumn("ancestors", collect_list("node_id").over(window)).where(
        col("band") == node_band
    )


def _subtree_totals(
    nodes: DataFrame, paths: DataFrame, height: int, band_height: int
) -> DataFrame:
    """Sum the `_TOTAL_COLUMNS` of `nodes` over the subtree of each `node_id`."""
    node_id = col("node_id")
    if height <= band_height:
        return _sum_totals_by_node(nodes, explode(array_append("ancestors", node_id)))

    is_band_root = col("depth") % band_height == 0
    band_sums = _sum_totals_by_node(
        nodes, when(is_band_root, node_id).otherwise(get("ancestors", 0))
    )
    root_paths = paths.where(is_band_root).selectExpr(
        "conv", "node_id", f"depth div {band_height} AS depth"
    )
    roots = (
        _with_ancestors(root_paths, band_height)
        .select("node_id", "depth", "ancestors")
        .distinct()
    )
    roots = store(roots.join(band_sums, "node_id"))
    root_totals = store(
        _subtree_totals(roots, root_paths, height // band_height, band_height)
    )

    inner_ancestors = F.slice("ancestors", 2, band_height)
    inner = nodes.where(~is_band_root).select(
        array_append(inner_ancestors, node_id).alias("receivers"), *_TOTAL_COLUMNS
    )
    boundary = (
        nodes.where(is_band_root)
        .select("node_id", inner_ancestors.alias("receivers"))
        .join(root_totals, "node_id")
    )
    return _sum_totals_by_node(
        union_all([inner, boundary]), explode("receivers")
    ).unionByName(root_totals)


def _sum_totals_by_node(df: DataFrame, target_node_id: Column) -> DataFrame:
    contributions = df.select(target_node_id.alias("node_id"), *_TOTAL_COLUMNS)
    return contributions.groupBy("node_id").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
