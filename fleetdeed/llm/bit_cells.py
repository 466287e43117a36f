"""Verify cells (buckets) of candidate fingerprints without an all-pairs comparison.

Split the bits that vary within a cell into d + 1 disjoint masks. Two fingerprints within Hamming
distance d match under at least one mask, so the cell can be subdivided by each masked value without
losing an edge. Spark splits cells this way until each fits in a task. The task continues splitting,
but only where more than a few members are outside the cell's largest connected component, since
edges within a component are redundant.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    explode,
    lit,
    shiftleft,
    transform,
    xxhash64,
)

from fleetdeed.operators.components import merge_roots
from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.scratch import materialize, materialize_with_metrics

# Maximum number of members outside a cell's largest component to compare against the whole cell.
_FEW_OUTSIDERS = 48
# Above this many members, each mask's subcells are processed separately to bound memory usage.
_MEMBERS_AT_ONCE = 1 << 15


def assign_bounded_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign each distinct `fingerprint` to one or more cells, so near matches share a `cell`.

    Each cell has at most `cell_rows` members. `cell_rows` must be at least `2 ** max_distance`.
    """
    members = fingerprints.select(lit(-1).cast("long").alias("cell"), "fingerprint")
    bounded_dfs = []
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    subcell_id = xxhash64("cell", "share", col("fingerprint").bitwiseAND(col("share")))
    while True:
        members = materialize(members)
        sizes = members.groupBy("cell").agg(F.count("*").alias("size"), varying_bits)
        oversized, metrics = materialize_with_metrics(
            sizes.where(col("size") > cell_rows), cells=F.count("*")
        )
        if not metrics["cells"]:
            return reduce(DataFrame.union, bounded_dfs, members)
        bounded_dfs.append(skew_join(members, oversized, ["cell"], "left_anti"))
        masks = oversized.select(
            "cell", _split_mask(col("varying"), max_distance + 1).alias("shares")
        )
        members = (
            skew_join(members, masks, ["cell"])
            .withColumn("share", explode("shares"))
            .select(subcell_id.alias("cell"), "fingerprint")
        )


def _split_mask(mask: Column, count: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `count` masks."""
    single_bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_submask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % count == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(count))), build_submask)


class _Cells(NamedTuple):
    """Node ids stored contiguously by cell, with the size of each cell."""

    nodes: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(nodes: np.ndarray, *keys: np.ndarray) -> "_Cells":
        """Create one cell for each run of equal keys."""
        key_changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
        return _Cells(nodes, np.diff(np.flatnonzero(np.r_[True, key_changes, True])))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def numbers(self) -> np.ndarray:
        """Return the cell index of each member."""
        return np.arange(len(self.sizes)).repeat(self.sizes)

    def where(self, cell_mask: np.ndarray) -> "_Cells":
        return _Cells(self.nodes[cell_mask.repeat(self.sizes)], self.sizes[cell_mask])


class UnionFind:
    """Task-local connected components of fingerprints. `comparisons` counts the pairs checked."""

    def __init__(self, fingerprints: np.ndarray):
        self._fingerprints, self._node_at = np.unique(fingerprints, return_inverse=True)
        self._bits = self._fingerprints.view(np.uint64)
        self._root = np.arange(len(self._bits))
        self.comparisons = 0

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Union pairs of fingerprints, given by their indices in the constructor's input array."""
        merge_roots(
            self._root, self._node_at[left_indices], self._node_at[right_indices]
        )

    def link_within(self, cell_ids: np.ndarray, max_distance: int) -> None:
        """Union the fingerprints within `max_distance` in each cell. `cell_ids` must be sorted."""
        pending = [_Cells.of(self._node_at, cell_ids)] if len(cell_ids) else []
        while pending:
            cells = pending.pop()
            cells = self._settle(cells.where(cells.sizes > 1), max_distance)
            if len(cells.nodes) > _MEMBERS_AT_ONCE:
                pending += self._split(cells, max_distance + 1)
            elif len(cells.nodes):
                subcells = self._split(cells, max_distance + 1)
                pending.append(_Cells(*map(np.concatenate, zip(*subcells))))

    def stars(self) -> pa.RecordBatch:
        """Return each non-root fingerprint as `node`, with its component's minimum as `root`."""
        roots = self._fingerprints[self._root]
        is_child = roots != self._fingerprints
        return pa.record_batch(
            {"node": self._fingerprints[is_child], "root": roots[is_child]}
        )

    def _settle(self, cells: _Cells, max_distance: int) -> _Cells:
        """Resolve cells with few members outside their largest component, and return the rest."""
        if not len(cells.nodes):
            return cells
        # Comparing neighbours in sorted order is cheap and connects most of a dense cluster.
        cell_ids = cells.numbers()
        nodes = cells.nodes[np.argsort(cell_ids * len(self._root) + cells.nodes)]
        adjacent = np.flatnonzero(cell_ids[1:] == cell_ids[:-1])
        merge_roots(
            self._root,
            *self._linked(nodes[adjacent], nodes[adjacent + 1], max_distance)
        )

        cells, outlier_counts = self._outsiders_first(cells)
        is_resolvable = outlier_counts <= _FEW_OUTSIDERS
        nodes = cells.nodes
        starts = cells.starts()[cell_ids]
        pair_counts = np.minimum(
            np.arange(len(nodes)) - starts, (outlier_counts * is_resolvable)[cell_ids]
        )
        indices = np.arange(len(nodes))
        edges = [np.empty((2, 0), np.intp)]
        for offset in range(pair_counts.max()):
            indices = indices[pair_counts[indices] > offset]
            edges.append(
                self._linked(
                    nodes[starts[indices] + offset], nodes[indices], max_distance
                )
            )
        merge_roots(self._root, *np.hstack(edges))
        return cells.where(~is_resolvable)

    def _outsiders_first(self, cells: _Cells) -> tuple[_Cells, np.ndarray]:
        """Sort each cell with its largest component last, and count the members outside it."""
        cell_ids = cells.numbers()
        components = cell_ids * len(self._root) + self._root[cells.nodes]
        order = np.argsort(components)
        sizes = _Cells.of(order, components[order]).sizes
        size_by_node = sizes.repeat(sizes)
        order = order[
            np.argsort(cell_ids * (size_by_node.max() + 1) + size_by_node, stable=True)
        ]
        max_sizes = np.maximum.reduceat(size_by_node, cells.starts())
        return _Cells(cells.nodes[order], cells.sizes), cells.sizes - max_sizes

    def _linked(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> np.ndarray:
        self.comparisons += len(left)
        is_match = (
            np.bitwise_count(self._bits[left] ^ self._bits[right]) <= max_distance
        )
        return np.stack([left[is_match], right[is_match]])

    def _split(self, cells: _Cells, count: int) -> list[_Cells]:
        """Split each cell's varying bits into `count` masks and group members by masked value."""
        bits = self._bits[cells.nodes]
        cell_ids = cells.numbers()
        starts = cells.starts()
        varying_bits = np.bitwise_or.reduceat(bits, starts) ^ np.bitwise_and.reduceat(
            bits, starts
        )
        masks = np.zeros((count, len(varying_bits)), np.uint64)
        for index in range(np.bitwise_count(varying_bits).max()):
            lowest_bit = varying_bits & -varying_bits
            masks[index % count] |= lowest_bit
            varying_bits ^= lowest_bit

        def group_by_value(values: np.ndarray) -> _Cells:
            order = np.lexsort([values, cell_ids])
            return _Cells.of(cells.nodes[order], cell_ids, values[order])

        return [group_by_value(bits & mask[cell_ids]) for mask in masks]
