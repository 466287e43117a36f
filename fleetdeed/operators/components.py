"""Connected components of a graph of any size and diameter.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) converge in a logarithmic number of iterations, and never increase the edge
count or collect a node's neighbours. Between iterations, each task contracts its edges locally,
which greatly reduces the number of iterations needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum ID in its component.

    Root nodes have no row of their own.
    """
    contracted_edges = _contract_batches(edges)
    while not _has_converged(contracted_edges):
        contracted_edges = _contract_batches(_small_star(_large_star(contracted_edges)))
    return contracted_edges


def merge_roots(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run a local union-find, updating `parent` in place to each component's minimum node index."""
    while (parent[left] != parent[right]).any():
        endpoint_roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node ID to the smaller, dropping duplicates and self-loops."""
    src, dst = edges.columns
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.where(col(src) != col(dst)).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return _orient_edges(joined.select("node", coalesce("least", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["node"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), "least")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star: a node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).isEmpty()


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with one star per component within the batch."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.unique(pa.concat_arrays(batch.columns)).sort()
            left, right = (
                pc.index_in(column, ids).to_numpy() for column in batch.columns
            )
            parent = np.arange(len(ids))
            merge_roots(parent, left, right)
            non_roots = np.flatnonzero(parent != np.arange(len(ids)))
            yield pa.record_batch(
                [ids.take(non_roots), ids.take(parent[non_roots])], batch.schema.names
            )

    oriented_edges = _orient_edges(edges)
    return materialize(
        oriented_edges.mapInArrow(contract_partition, oriented_edges.schema)
    )
