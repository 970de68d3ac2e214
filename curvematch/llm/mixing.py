"""Mix sources to target weights by hierarchical budgeting, using only Spark expressions.

The levels, such as domain, language and source, form a tree. Each node's token budget is split among its children
by weight. Budget beyond a child's capacity is redistributed to its siblings, and only moves further up the tree once
the whole parent is exhausted. Each leaf is then sampled in seeded, shuffled epochs until its budget is reached.
Documents are only filtered against one row per leaf, so they need no Spark shuffle as long as there are few leaves.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from curvematch.llm.columns import isolate_columns, restore_columns
from curvematch.llm.shuffles import n_partitions, store, with_exclusive_prefix_sum
from curvematch.runtime import can_broadcast


@dataclass(frozen=True)
class MixtureLevel:
    """A column and the weights of its values relative to their siblings. Unlisted values and nulls use `default`."""

    column: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight_of(self, value: Column) -> Column:
        weight_expr = lit(float(self.default))
        for name, weight in self.weights.items():
            weight_expr = when(value == name, float(weight)).otherwise(weight_expr)
        return weight_expr


class Mixture:
    """A plan for sampling about `budget` tokens from `docs`, or `share` times their total token count.

    No document is sampled more than `max_epochs` times; if that cannot fill the budget, all are sampled that often.
    Nodes without a positive weight get no budget. A null level is treated as a regular value, and null or negative
    `tokens` count as 0. Rows of a leaf with the same `doc_id` and `text` are sampled together, and texts are never
    truncated. Other columns pass through regardless of their names. Empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        levels: Sequence[MixtureLevel],
        tokens: Column,
        *,
        budget: int | None = None,
        share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        if not levels or max_epochs < 1 or share < 0 or (budget or 0) < 0:
            raise ValueError(
                "a mixture needs a level, at least one epoch, and a budget that is not negative"
            )
        self._docs, self._seed = docs, seed
        self._rows = isolate_columns(
            docs,
            leaf=array(*(level.column.cast("string") for level in levels)),
            identity=xxhash64("doc_id", "text"),
            tokens=greatest(tokens.cast("long"), lit(0)),
        )
        self._units = store(
            self._rows.groupBy("leaf", "identity").agg(F.sum("tokens").alias("tokens"))
        )
        leaves = store(
            self._units.groupBy("leaf").agg(F.sum("tokens").alias("available"))
        )
        if budget is None:
            budget = round(share * (leaves.agg(F.sum("available")).first()[0] or 0))
        self._budgets = store(_allocate_budget(leaves, levels, budget, max_epochs))

    def budgets(self) -> DataFrame:
        """Return each `leaf` (an array with one value per level), its `available` tokens per epoch and its `budget`."""
        return self._budgets

    def select(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the sampled documents, once per epoch they appear in. `epoch_column`, if set, holds the 0-based epoch.

        Each leaf yields the shortest prefix of its epochs that reaches its budget, overshooting by under one document.
        """
        leaves = self._budgets.where("budget > 0").selectExpr(
            "leaf",
            "int(budget div available) AS last_epoch",
            "budget % available AS remainder",
        )
        sort_key = xxhash64(lit(self._seed), "last_epoch", "identity")
        partial_epoch = self._join_leaves(self._units, leaves.where("remainder > 0"))
        ordered = with_exclusive_prefix_sum(
            partial_epoch.withColumn("draw", sort_key),
            "before",
            col("tokens"),
            "leaf",
            "draw",
        )
        cutoffs = (
            ordered.where("before < remainder")
            .groupBy("leaf")
            .agg(F.max("draw").alias("last_draw"))
        )
        rows = self._join_leaves(
            self._rows, store(leaves.join(cutoffs, "leaf", "left"))
        )
        n_epochs = col("last_epoch") + when(sort_key <= col("last_draw"), 1).otherwise(
            0
        )
        sampled = rows.where(n_epochs > 0).withColumn(
            "epoch", explode(sequence(lit(0), n_epochs - 1))
        )
        return restore_columns(
            sampled,
            self._docs,
            **({epoch_column: col("epoch")} if epoch_column else {}),
        )

    def _join_leaves(self, df: DataFrame, leaves: DataFrame) -> DataFrame:
        """Join each row to its leaf. If `leaves` is too large to broadcast, salt the join key to avoid skew."""
        if can_broadcast(leaves):
            return df.join(leaves, "leaf")
        salt = pmod("identity", lit(n_partitions(df.sparkSession))).alias("salt")
        salted_leaves = leaves.join(self._units.select("leaf", salt).distinct(), "leaf")
        return df.select("*", salt).join(salted_leaves, ["leaf", "salt"])


def _has_positive_weight(levels: Sequence[MixtureLevel]) -> Column:
    """Check whether all weights on the path to a `leaf` are positive."""
    return (
        array_min(
            array(
                *(
                    level.weight_of(col("leaf")[depth])
                    for depth, level in enumerate(levels)
                )
            )
        )
        > 0
    )


def _allocate_budget(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget top-down. A node is identified by its path, and its capacity is the sum over its leaves."""
    capacity = when(
        _has_positive_weight(levels), col("available") * max_epochs
    ).otherwise(0)
    parents = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node")).agg(
            F.sum("available").alias("available"), F.sum(capacity).alias("capacity")
        )
        weight = level.weight_of(col("node")[depth])
        nodes = nodes.withColumns(
            {"parent": F.slice("node", 1, depth), "weight": weight}
        )
        if parents is None:
            nodes = nodes.withColumn("to_split", lit(budget))
        else:
            nodes = nodes.join(
                parents.selectExpr("node AS parent", "budget AS to_split"), "parent"
            )
        parents = _split_among_siblings(nodes)
    return parents.selectExpr("node AS leaf", "available", "budget")


def _split_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate `min(capacity, rate * weight)` to each node, at the rate that uses up `to_split` (water-filling).

    Siblings saturate in order of capacity per unit weight. Assuming the first k are saturated gives a lower bound on
    the rate that is exact for the true k, so the rate is the maximum over all k.
    """
    siblings = Window.partitionBy("parent")
    saturation_rate = try_divide("capacity", "weight")
    by_saturation = siblings.orderBy(saturation_rate, "node")
    used_capacity = zeroifnull(
        F.sum("capacity").over(by_saturation.rowsBetween(Window.unboundedPreceding, -1))
    )
    # Sum in reverse order, because Spark recomputes an UNBOUNDED FOLLOWING frame for every row.
    remaining_weight = F.sum("weight").over(
        siblings.orderBy(saturation_rate.desc(), desc("node"))
    )
    # Round the running total rather than each share, so the integer budgets preserve the sum.
    running_total = F.round(F.sum("share").over(by_saturation)).cast("long")
    return (
        nodes.withColumn(
            "weight", when(col("capacity") > 0, col("weight")).otherwise(0.0)
        )
        .withColumn(
            "rate", try_divide(col("to_split") - used_capacity, remaining_weight)
        )
        .withColumn(
            "share", least("capacity", F.max("rate").over(siblings) * col("weight"))
        )
        .withColumn("running", running_total)
        .withColumn(
            "budget",
            least(
                "capacity", col("running") - lag("running", 1, 0).over(by_saturation)
            ),
        )
    )
