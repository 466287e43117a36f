"""Mix data sources to target weights using hierarchical token budgets.

Documents belong to the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down in proportion to the weights. A node's shortfall is redistributed to its
siblings, and propagates upward only when they are all exhausted too. Each leaf then samples its
documents epoch by epoch, each epoch in a seeded order, until it reaches its budget.

Texts are never sorted. Only token counts are sorted, to find one cutoff per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetdeed.llm.frames import restore_columns, stash_columns
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import running
from fleetdeed.sources.scratch import materialize

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and sampling limits for a data mixture.

    Attributes:
        weights: Node weights relative to siblings, keyed by path from the root. `WILDCARD` matches
            any name at its level, and the first matching path applies. Weight 0 excludes a subtree.
        default_weight: Weight of nodes that match no path.
        levels: Columns that define the hierarchy, from the top down. Null is treated as ''.
        budget: Target token count. Defaults to the total across all documents.
        max_epochs: Maximum number of passes over a leaf. May be fractional.
        seed: Random seed for the document order in each epoch.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    levels: Sequence[str] = ("domain", "lang", "source")
    budget: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.default_weight,
                self.max_epochs,
                self.budget or 0,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError("Weights, the budget and max_epochs can't be negative.")
        if any(not 0 < len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(
                f"A weight's path must name 1 to {len(self.levels)} levels."
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first `depth` names in `path`."""
        cases = []
        for pattern, weight in self.weights.items():
            if len(pattern) == depth:
                names = (
                    path[i] if name == WILDCARD else lit(name)
                    for i, name in enumerate(pattern)
                )
                cases.append(
                    when(F.slice(path, 1, depth) == array(*names), float(weight))
                )
        return coalesce(*cases, lit(float(self.default_weight)))


def build_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return a row each time a document is sampled, with `n_tokens`, `epoch` (from 0) and `draw`.

    Sort a leaf by epoch, draw and doc_id to get its read order. A sample is included if it starts
    within the leaf's budget, so a leaf exceeds its budget by less than one document.

    `tokens` is a document's token count and defaults to the word count of `text`. Documents without
    tokens (null or empty texts) are never sampled. Rows in a leaf with the same doc_id, including
    null, are kept or dropped together. The new columns overwrite existing ones of the same name.
    """
    if tokens is None:
        tokens = regexp_count("text", lit(r"\S+"))
    names = (coalesce(col(level).cast("string"), lit("")) for level in config.levels)
    stashed = stash_columns(
        docs, "doc_id", leaf=array(*names), tokens=zeroifnull(tokens.cast("long"))
    )
    token_counts = materialize(stashed.drop("row")).where(col("tokens") > 0)
    leaf_totals = token_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    plan = _build_sampling_plan(
        token_counts, compute_leaf_budgets(leaf_totals, config), config.seed
    )

    in_last_epoch = _epoch_sort_key(config.seed, col("full_epochs")) <= col("last_turn")
    n_epochs = col("full_epochs") + when(in_last_epoch, 1).otherwise(0)
    epochs = when((col("tokens") > 0) & (n_epochs > 0), sequence(lit(0), n_epochs - 1))
    return restore_columns(
        skew_join(stashed, plan, ["leaf"]).withColumn("epoch", explode(epochs)),
        n_tokens=col("tokens"),
        epoch=col("epoch"),
        draw=_epoch_sort_key(config.seed, col("epoch"))["draw"],
    )


def compute_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token `budget` to each `leaf` (a list of names), given its available tokens (`supply`).

    If the target exceeds the tree's total capacity, every leaf is allocated its full capacity.
    """
    leaf, node = col("leaf"), col("node")
    depths = range(1, len(config.levels) + 1)
    is_included = (
        array_min(array(*(config.weight(leaf, depth) for depth in depths))) > 0
    )
    capacity = when(is_included, floor(col("supply") * config.max_epochs)).otherwise(0)
    leaves = materialize(
        leaf_totals.select("leaf", "supply", capacity.alias("capacity"))
    )

    total_budget = F.sum("supply") if config.budget is None else lit(config.budget)
    budgets = leaves.groupBy(F.slice(leaf, 1, 0).alias("node")).agg(
        total_budget.alias("budget")
    )
    for depth in depths:
        children = (
            leaves.where(col("capacity") > 0)
            .groupBy(F.slice(leaf, 1, depth).alias("node"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("weight", config.weight(node, depth))
            .withColumn("parent", F.slice(node, 1, depth - 1))
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.toDF("parent", "shared"), "parent")
        )
    budget = coalesce(F.round("budget").cast("long"), lit(0)).alias("budget")
    leaf_budgets = leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left")
    return leaf_budgets.select(leaf, "supply", budget)


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal budget per unit of weight, up to capacity.

    Children are sorted by when they reach capacity. Each yields the rate that would use up the
    parent's budget if only the preceding ones were exhausted. The final rate is the maximum.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "node"
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(name: str) -> Column:
        return coalesce(F.sum(name).over(preceding_window), lit(0))

    remaining_weight = greatest(
        F.sum("weight").over(full_window) - sum_preceding("weight"), "weight"
    )
    rates = children.withColumn(
        "rate", (col("shared") - sum_preceding("capacity")) / remaining_weight
    )
    budget = least("capacity", F.max("rate").over(full_window) * col("weight"))
    return rates.select("node", budget.alias("budget"))


def _epoch_sort_key(seed: int, epoch: Column) -> Column:
    """Return a document's seeded sort key within an epoch."""
    return struct(xxhash64(lit(seed), epoch, "doc_id").alias("draw"), "doc_id")


def _build_sampling_plan(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's `full_epochs` and the cutoff key (`last_turn`) of its partial epoch."""
    epochs = materialize(
        budgets.selectExpr(
            "leaf",
            "int(budget div supply) AS full_epochs",
            "budget % supply AS remainder",
        )
    )
    partial_epoch = skew_join(
        token_counts, epochs.where(col("remainder") > 0), ["leaf"]
    ).select(
        "leaf",
        "tokens",
        "remainder",
        _epoch_sort_key(seed, col("full_epochs")).alias("turn"),
    )
    cutoffs = (
        running(partial_epoch, ["leaf"], ["turn"], spent=(F.sum, col("tokens")))
        .where(col("spent") - col("tokens") < col("remainder"))
        .groupBy("leaf")
        .agg(F.max("turn").alias("last_turn"))
    )
    return materialize(epochs.drop("remainder").join(cutoffs, "leaf", "left"))
