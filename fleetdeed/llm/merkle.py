"""A Merkle manifest: one digest that stands for a whole dataset, and a short proof for each row.

Publish the root. Whoever holds a row and its proof can then check, without the other rows, that it
belongs to the dataset unchanged. Rows form one tree per group, such as a language, and the groups'
subroots form one more.

A leaf's rank, written in digits, is its path through the tree. A *tier* cuts the ranks into blocks
of bounded size, and within a block groups one digit away after another, nesting each run of nodes
in the struct of their parent. The blocks' roots are the leaves of the next tier. Proofs then come
from unnesting the tiers, top first. Nothing is joined, no row holds more than a block, and all of
it is built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from fleetdeed.llm.frames import restore_columns
from fleetdeed.operators.ordering import number_rows
from fleetdeed.sources.scratch import materialize_with_metrics

# For each level, from the leaf up, the digests that stand before and after the proven node.
_PROOF_SCHEMA = "array<struct<before array<string>, after array<string>>>"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """How nodes are combined.

    Attributes:
        fan_out: So many consecutive nodes become one; the last run of a level may have fewer.
        block_levels: How many levels a block spans. It bounds the size of a row, and never affects
            a digest.
    """

    fan_out: int = 2
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs a fan-out of 2 or more, and a level in each block."
            )

    def levels_for(self, nodes: int) -> int:
        """How many levels the next tier spans, above trees of at most so many nodes."""
        height = next(levels for levels in count(1) if self.fan_out**levels >= nodes)
        return min(height, self.block_levels)


def hash_leaf(*fields: Column | str) -> Column:
    """The SHA-256 of a row's fields, each as its byte count, ':' and its text, or '-' if null.

    The counts keep the fields apart, so moving text from one field to the next changes the digest.
    """
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    framed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in framed)), 256)


def hash_digests(digests: Column) -> Column:
    """The SHA-256 of an array of digests, which are hashed as their hexadecimal text."""
    return sha2(concat_ws("", digests), 256)


def get_sibling_digests(proof: Column) -> Column:
    """All digests of a proof, level by level and from left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to. It is the manifest's only if both are genuine."""

    def parent(node: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["before"], node, step["after"]), 256)

    return aggregate(proof, leaf, parent)


def build_manifest(
    rows: DataFrame,
    leaf: Column,
    group: str,
    order: str,
    carried: Sequence[Column | str] = (),
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """For each row, its `order`, `group` and `carried` columns, `leaf`, `subroot`, `root`, `proof`.

    A group's leaves ascend by `order`. While it has several nodes, each run of them is replaced by
    its digest, a last run of one too. What remains is the subroot: for a lone leaf, that leaf. The
    subroots ascend by group and give the root in the same way.

    Nulls come first, and a null group is one more group. Ties go by the leaf's digest, and each
    copy of a row is a leaf of its own. No rows give no rows, and so no root. The rows are read
    once, and only digests and carried columns move on, so texts may be of any length. Other columns
    are ignored, and a carried one gives way to an output of the same name.
    """
    kept = struct(order, group, *carried).alias("row")
    leaves = rows.select(
        col(group).alias("tree"),
        col(order).alias("order"),
        struct(leaf.alias("digest"), kept).alias("node"),
    )
    leaves, seen = materialize_with_metrics(leaves, size=F.count("*"))
    groups = _Forest.grown(leaves, seen["size"], shape)
    subroots = groups.roots().select(
        lit(0).alias("tree"),
        col("tree").alias("order"),
        struct("digest", "tree").alias("node"),
    )
    top = _Forest.grown(subroots, groups.size, shape)

    no_steps = array().cast(_PROOF_SCHEMA).alias("proof")
    root = top.roots().select("tree", col("digest").alias("root"), no_steps)
    proven_subroots = top.proven_leaves(root).select(
        "node.tree", col("node.digest").alias("subroot"), "root", "proof"
    )
    proven = groups.proven_leaves(proven_subroots).withColumn("row", col("node.row"))
    outputs = {name: col(name) for name in ("subroot", "root", "proof")}
    return restore_columns(proven, leaf=col("node.digest"), **outputs)


@dataclass(frozen=True)
class _Forest:
    """So many trees as stored tiers, lowest first, each with the number of levels that it spans.

    A tier has a nested `node` for each `tree` and `rank`.
    """

    size: int
    tiers: list[tuple[DataFrame, int]]
    fan_out: int

    @staticmethod
    def grown(leaves: DataFrame, width: int, shape: MerkleTreeConfig) -> "_Forest":
        """From each leaf's `tree`, its `order` there, and a `node` that starts with its digest.

        No tree has more than `width` leaves.
        """
        numbered = number_rows(leaves, ["tree"], ["order", "node.digest"])
        nodes = numbered.withColumn("rank", col("position") - 1)
        tiers = []
        while True:
            levels = shape.levels_for(width)
            blocks = _build_subtrees(nodes, levels, shape.fan_out)
            blocks, seen = materialize_with_metrics(
                blocks, size=F.count("*"), last_rank=F.max("rank")
            )
            tiers.append((blocks, levels))
            if not seen["last_rank"]:
                return _Forest(seen["size"], tiers, shape.fan_out)
            nodes = blocks.withColumn("node", struct("node.digest"))
            width = seen["last_rank"] + 1

    def roots(self) -> DataFrame:
        """Each `tree` with its `digest`."""
        top, _ = self.tiers[-1]
        return top.select("tree", "node.digest")

    def proven_leaves(self, roots: DataFrame) -> DataFrame:
        """Hand the columns of each tree's row down to its leaves, and lengthen their `proof`."""
        inherited = roots.drop("tree").columns
        nodes = roots.withColumn("rank", lit(0))
        for tier, levels in reversed(self.tiers):
            # A block meets its row from above in the shuffle, so neither is ever copied.
            both = tier.unionByName(nodes.drop("node"), allowMissingColumns=True)
            filled = (
                first(name, ignorenulls=True).alias(name)
                for name in ("node", *inherited)
            )
            nodes = both.groupBy("tree", "rank").agg(*filled)
            for _ in range(levels):
                nodes = _explode_children(nodes, self.fan_out)
        return nodes


def _build_subtrees(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """One nested node per block. The blocks are shuffled once, for all of their levels."""
    digits = [f"digit_{level}" for level in range(levels)]

    def rank_at(level: int) -> Column:
        return expr(f"rank DIV {fan_out**level}")

    nodes = nodes.select(
        "tree",
        rank_at(len(digits)).alias("block"),
        *((rank_at(level) % fan_out).alias(name) for level, name in enumerate(digits)),
        "node",
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        path = ["block", *reversed(digits[level + 1 :])]
        run = sort_array(collect_list(struct(digit, "node")))["node"]
        digests = col("children.digest")
        digest = when(_is_root(sum(map(col, path)), digests), digests[0])
        parent = struct(
            digest.otherwise(hash_digests(digests)).alias("digest"), "children"
        )
        nodes = nodes.groupBy("tree", *path).agg(run.alias("children"))
        nodes = nodes.select("tree", *path, parent.alias("node"))
    return nodes.withColumnRenamed("block", "rank")


def _explode_children(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The nodes one level down, each with its siblings in front of its parent's proof."""
    digests = col("node.children.digest")
    rank = col("rank")
    proof = col("proof")

    def proven(child: Column, place: Column) -> Column:
        before = F.slice(digests, 1, place)
        after = F.slice(digests, place + 2, fan_out)
        step = array(struct(before.alias("before"), after.alias("after")))
        longer = when(_is_root(rank, digests), proof).otherwise(concat(step, proof))
        return struct(
            (rank * fan_out + place).alias("rank"),
            child.alias("node"),
            longer.alias("proof"),
        )

    unchanged = nodes.drop("rank", "node", "proof").columns
    return nodes.select(*unchanged, inline(transform("node.children", proven)))


def _is_root(rank: Column, run: Column) -> Column:
    """Whether a run is the first of its level and has one node, which then moves up as it is."""
    return (rank == 0) & (F.size(run) == 1)
