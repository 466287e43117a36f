"""Approximate nearest neighbour search using adaptive dimension sampling within inverted lists.

Vectors are randomly rotated, so that any subset of dimensions gives an unbiased distance estimate,
and are stored in column blocks. A scan accumulates distances block by block. After each block, a
hypothesis test prunes candidates whose partial distance makes them unlikely to beat the current
k-th neighbour (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable
and Efficient Distance Comparison Operations", 2023). Exact distances are computed for the rest.

Input rows have `vec_id` and `embedding`; other columns are ignored. A row is dropped if its ID or
vector is null, or if the vector is zero or has a null or non-finite component. Rows are
deduplicated. Distance is undefined across dimensionalities, so each gets its own index.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import inf, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from fleetdeed.llm.frames import bounded_sample
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import first_per_key
from fleetdeed.sources.scratch import materialize

_COLUMNS_PER_BLOCK = 16
_MAX_VALUES_PER_BATCH = 1 << 23
_KMEANS_PASSES = 10
_CALIBRATION_QUERIES = 400
# The list count scales with sqrt(row count), capped to leave enough sampled rows per list.
_LISTS_PER_ROOT, _SAMPLED_PER_LIST = 4, 4
# The nearest 1/N of the probed lists are scanned first, to bound the distance for the rest.
_INITIAL_PROBES = 8
# Limits of the float32 values stored in column blocks.
_LARGEST = 3.4e38
_SMALLEST = 1.2e-38
_PRECISION = 1.2e-7
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_HITS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexOptions:
    """Options for building a vector index.

    Attributes:
        k: Number of neighbours returned per query.
        target_recall: Searches probe enough lists to reach this recall on a few hundred
            calibration queries, whose exact neighbours are found in one pass over all rows.
        significance: Margin of the hypothesis test. At 2.1, well under 1% are wrongly pruned.
        sample_rows, sample_values: Size limits for the sample used to fit the centroids.
        part_values: Approximate number of values per list part. Parts are scanned independently.
    """

    k: int = 10
    target_recall: float = 0.97
    significance: float = 2.1
    sample_rows: int = 32_000
    sample_values: int = 1 << 24
    part_values: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True, eq=False)
class _CoarseQuantizer:
    """The rotation matrix and list centroids. The sample size bounds the number of centroids."""

    rotation: np.ndarray
    centroids: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.rotation)

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
            -1, self.dimension
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.rotation).clip(-_LARGEST, _LARGEST)

    def column_blocks(self) -> list[slice]:
        starts = range(0, self.dimension, _COLUMNS_PER_BLOCK)
        return [
            slice(start, min(start + _COLUMNS_PER_BLOCK, self.dimension))
            for start in starts
        ]


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index of equal-length vectors, stored as list `parts`. Queries scan `probes` lists."""

    parts: DataFrame
    geometry: _CoarseQuantizer
    probes: int
    options: IndexOptions
    # Optional accumulator for the number of candidates scanned and values read.
    meter: Accumulator | None = None

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours, excluding itself: `query_id`, `rank`, `vec_id`, `score`.

        The score is the exact Euclidean distance in double precision. Ranks start at 1, with ties
        broken by the smaller vec_id. The nearest lists are scanned first to get an upper bound on
        the k-th neighbour's distance. If they have fewer than k rows, all lists are probed.
        """
        query_df = materialize(
            _filter_valid_vectors(queries, self.geometry.dimension).toDF(
                "query_id", "embedding"
            )
        )
        initial_hits = materialize(
            self._best(self._scan(query_df.withColumn("radius", lit(inf)), True))
        )
        radii = initial_hits.where(col("rank") == self.options.k).select(
            "query_id", col("score").alias("radius")
        )
        extra_hits = self._scan(
            query_df.join(radii, "query_id", "left").fillna(inf, "radius"), False
        )
        return self._best(initial_hits.drop("rank").unionByName(extra_hits).distinct())

    def recall(self, queries: DataFrame) -> float:
        """Return the recall of `search`, using an exhaustive scan as ground truth."""
        exhaustive = replace(
            self,
            probes=len(self.geometry.centroids),
            options=replace(self.options, significance=inf),
        )
        hits = self.search(queries).select("query_id", "vec_id", lit(1).alias("found"))
        ground_truth = exhaustive.search(queries).join(
            hits, ["query_id", "vec_id"], "left"
        )
        n_found, n_expected = ground_truth.agg(count("found"), count("*")).first()
        return n_found / n_expected if n_expected else 1.0

    def effort(self, queries: DataFrame) -> tuple[float, float]:
        """Return the fraction of rows scanned per query and the fraction of their values read."""
        sc = self.parts.sparkSession.sparkContext
        accumulator = sc.accumulator(np.zeros(2), AddingAccumulatorParam(0))
        n_queries = (
            replace(self, meter=accumulator).search(queries).where("rank = 1").count()
        )
        (n_rows,), (n_scanned, n_values) = (
            self.parts.agg(F.sum(F.size("members"))).first(),
            accumulator.value,
        )
        return (
            (
                n_scanned / (n_queries * n_rows),
                n_values / (n_scanned * self.geometry.dimension),
            )
            if n_queries
            else (0, 0)
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(col("rank") <= self.options.k)

    def _scan(self, queries: DataFrame, is_first_pass: bool) -> DataFrame:
        """Return the top hits per part: the nearest lists on the first pass, otherwise the rest."""
        quantizer = self.geometry
        probes = self.probes
        options = self.options
        accumulator = self.meter
        batch_rows = max(1, options.part_values // max(quantizer.centroids.shape))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, batch_rows):
                ranks = _rank_inverted_lists(
                    quantizer.matrix(batch["embedding"]), quantizer.centroids
                )
                is_probed = (ranks < probes) | np.isinf(batch["radius"].to_numpy())[
                    :, None
                ]
                is_nearest = ranks <= probes // _INITIAL_PROBES
                scan_mask = is_nearest if is_first_pass else is_probed & ~is_nearest
                for list_id in np.flatnonzero(scan_mask.any(axis=0)):
                    list_queries = batch.filter(scan_mask[:, list_id]).to_struct_array()
                    group = pa.ListArray.from_arrays(
                        [0, len(list_queries)], list_queries
                    )
                    yield pa.record_batch({"list": [list_id], "visitors": group})

        def scan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _split_batches(batches, 1):
                part = _InvertedListPart(row, quantizer, options)
                query_batch = pa.RecordBatch.from_struct_array(
                    row["visitors"].flatten()
                )
                yield from map(
                    part.nearest, _split_batches([query_batch], part.visitors_at_once)
                )
                if accumulator is not None:
                    accumulator.add(part.effort)

        query_type = queries.schema.simpleString()
        per_list = queries.mapInArrow(
            route_queries, f"list long, visitors array<{query_type}>"
        )
        per_part = skew_join(per_list, self.parts.select("list", "part"), ["list"])
        return skew_join(per_part, self.parts, ["list", "part"]).mapInArrow(
            scan_parts, _HITS_SCHEMA
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """Run `VectorIndex.search` for each query against the vectors of the same dimension."""
    results = (
        index.search(queries) for index in build_indexes(vectors, options).values()
    )
    empty_hits = vectors.sparkSession.createDataFrame([], _RANKED_HITS_SCHEMA)
    return reduce(DataFrame.union, results, empty_hits.limit(0))


def build_indexes(
    vectors: DataFrame, options: IndexOptions = IndexOptions()
) -> dict[int, VectorIndex]:
    """Build one index per vector length, covering every valid row."""
    dim_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("embedding")).count().collect()
    )
    return {
        dim: _build_index(_filter_valid_vectors(vectors, dim), dim, n_rows, options)
        for dim, n_rows in dim_counts
    }


def _build_index(
    vectors: DataFrame, dimension: int, n_rows: int, options: IndexOptions
) -> VectorIndex:
    limit = min(options.sample_rows, max(2, options.sample_values // dimension))
    sample = bounded_sample(vectors, "vec_id", limit, n_rows).toArrow()
    quantizer = _fit_quantizer(sample["embedding"], dimension, n_rows, options)
    part_rows = max(1, options.part_values // dimension)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, max(1, options.part_values // len(quantizer.centroids))
        ):
            distances = _relative_distances(
                quantizer.matrix(batch["embedding"]), quantizer.centroids
            )
            yield batch.append_column("list", pa.array(distances.argmin(axis=1)))

    def pack_part(table: pa.Table) -> pa.Table:
        rotated = quantizer.rotated(quantizer.matrix(table["embedding"])).astype("<f4")
        columns = b"".join(
            rotated[:, block].tobytes() for block in quantizer.column_blocks()
        )
        members = (
            table.select(["vec_id", "embedding"]).to_struct_array().combine_chunks()
        )
        packed = table.select(["list", "part"]).slice(0, 1)
        packed = packed.append_column(
            "members", pa.ListArray.from_arrays([0, len(table)], members)
        )
        return packed.append_column("columns", pa.array([columns]))

    row_type = vectors.schema.simpleString()
    assigned = materialize(
        vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, list long")
    )
    part_counts = assigned.groupBy("list").agg(
        ceil(count("*") / part_rows).alias("parts")
    )
    parts = (
        skew_join(assigned, materialize(part_counts), ["list"])
        .withColumn("part", pmod(xxhash64("vec_id"), col("parts")))
        .groupBy("list", "part")
        .applyInArrow(
            pack_part,
            f"list long, part long, members array<{row_type}>, columns binary",
        )
    )
    probes = _calibrate_probes(
        assigned, sample[:_CALIBRATION_QUERIES], quantizer, options
    )
    return VectorIndex(materialize(parts), quantizer, probes, options)


class _InvertedListPart:
    """A task-local view of one stored part of an inverted list."""

    def __init__(
        self, row: pa.RecordBatch, quantizer: _CoarseQuantizer, options: IndexOptions
    ):
        ids, vectors = row["members"].flatten().flatten()
        self._ids = ids.to_numpy()
        self._vectors = quantizer.matrix(vectors)
        self._columns = np.frombuffer(row["columns"][0].as_buffer(), "<f4")
        self._geometry, self._options = quantizer, options
        self.visitors_at_once = max(1, _MAX_VALUES_PER_BATCH // self._vectors.size)
        self.effort = np.zeros(2)

    def nearest(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the k nearest vectors within each query's search radius."""
        query_ids = query_batch["query_id"].to_numpy()
        radii = query_batch["radius"].to_numpy()
        queries = self._geometry.matrix(query_batch["embedding"])
        k = self._options.k
        rotated, (first_block, *other_blocks) = (
            self._geometry.rotated(queries),
            self._geometry.column_blocks(),
        )

        # Every pair needs the first block, so compute it with a single matrix multiplication.
        partial = _relative_distances(rotated[:, first_block], self._block(first_block))
        partial += np.square(rotated[:, first_block]).sum(axis=1, keepdims=True)
        partial[query_ids[:, None] == self._ids] = np.nan
        self.effort += partial.size, partial.size * first_block.stop
        if len(self._ids) > k and np.isinf(radii).any():
            candidates = self._vectors[np.argpartition(partial, k - 1)[:, :k]]
            radii = np.minimum(
                radii, _euclidean_distances(candidates, queries[:, None]).max(axis=1)
            )

        query_idx, vec_idx = np.nonzero(
            partial <= self._plausible(queries, radii, first_block.stop)[:, None]
        )
        partial = partial[query_idx, vec_idx]
        for block in other_blocks:
            diffs = self._block(block)[vec_idx] - rotated[query_idx, block]
            partial += np.einsum("ij,ij->i", diffs, diffs)
            self.effort[1] += diffs.size
            mask = partial <= self._plausible(queries, radii, block.stop)[query_idx]
            query_idx = query_idx[mask]
            vec_idx = vec_idx[mask]
            partial = partial[mask]

        distances = _euclidean_distances(self._vectors[vec_idx], queries[query_idx])
        top_idx = np.lexsort((self._ids[vec_idx], distances, query_idx))
        top_idx = top_idx[
            np.arange(len(top_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        hits = (
            query_ids[query_idx[top_idx]],
            self._ids[vec_idx[top_idx]],
            distances[top_idx],
        )
        return pa.record_batch(list(hits), ["query_id", "vec_id", "score"])

    def _block(self, block: slice) -> np.ndarray:
        size = len(self._ids)
        return (
            self._columns[block.start * size : block.stop * size]
            .reshape(size, -1)
            .astype(float)
        )

    def _plausible(
        self, queries: np.ndarray, radii: np.ndarray, n_dims: int
    ) -> np.ndarray:
        """Return the pruning threshold for partial squared distances, allowing for rounding."""
        scale = sqrt(n_dims / queries.shape[1]) * (
            1 + self._options.significance / sqrt(n_dims)
        )
        tolerance = _PRECISION * (np.linalg.norm(queries, axis=1) + radii) + _SMALLEST
        return np.square(radii * min(scale, 1.0) + tolerance)


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=-1))


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return valid vectors. If `dimension` is given, also filter by it and deduplicate by ID."""
    is_finite = forall("embedding", lambda value: F.abs(value) < inf)
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    if dimension is None:
        return valid_df
    return first_per_key(
        valid_df.where(F.size("embedding") == dimension), ["vec_id"], "embedding"
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _relative_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which preserves their order."""
    return np.square(others).sum(axis=1) - 2 * points @ others.T


def _rank_inverted_lists(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of every list for each point, by centroid distance."""
    return (
        _relative_distances(points, centroids)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )


def _fit_quantizer(
    sample: pa.ChunkedArray, dimension: int, n_rows: int, options: IndexOptions
) -> _CoarseQuantizer:
    """Generate a random rotation and fit the list centroids with k-means on the sample."""
    rng = np.random.default_rng(options.seed)
    rotation = np.linalg.qr(rng.standard_normal((dimension, dimension))).Q
    single_list = _CoarseQuantizer(rotation, np.zeros((1, dimension)))
    points = rng.permutation(np.unique(single_list.matrix(sample), axis=0))
    max_lists = min(len(points) // _SAMPLED_PER_LIST, n_rows // (2 * options.k))
    n_lists = min(_LISTS_PER_ROOT * isqrt(n_rows), max_lists)
    if n_lists < 2:
        return single_list

    centroids = points[:n_lists].copy()
    chunks = np.array_split(points, -(-len(points) * n_lists // options.part_values))
    for _ in range(_KMEANS_PASSES):
        labels = np.concatenate(
            [_relative_distances(c, centroids).argmin(axis=1) for c in chunks]
        )
        for list_id in np.unique(labels):
            centroids[list_id] = points[labels == list_id].mean(axis=0)
    return _CoarseQuantizer(rotation, centroids)


def _calibrate_probes(
    assigned: DataFrame,
    sample: pa.Table,
    quantizer: _CoarseQuantizer,
    options: IndexOptions,
) -> int:
    """Return the number of lists to probe to reach the target recall on the sample queries."""
    ids = sample["vec_id"].to_numpy()
    queries = quantizer.matrix(sample["embedding"])
    k = options.k
    if len(quantizer.centroids) == 1:
        return 1

    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dists, list_ids = np.full((len(ids), k), inf), np.zeros((len(ids), k), np.int64)
        for batch in _split_batches(batches, _MAX_VALUES_PER_BATCH // (8 * len(ids))):
            batch_dists = _relative_distances(
                queries, quantizer.matrix(batch["embedding"])
            )
            batch_dists[ids[:, None] == batch["vec_id"].to_numpy()] = inf
            dists = np.hstack([dists, batch_dists])
            list_ids = np.hstack(
                [list_ids, np.broadcast_to(batch["list"], batch_dists.shape)]
            )
            top_idx = np.argpartition(dists, k - 1)[:, :k]
            dists, list_ids = (
                np.take_along_axis(a, top_idx, axis=1) for a in (dists, list_ids)
            )
        query_idx = np.repeat(np.arange(len(ids)), k)
        yield pa.record_batch(
            {"trial": query_idx, "gap": dists.ravel(), "list": list_ids.ravel()}
        )

    rank = row_number().over(Window.partitionBy("trial").orderBy("gap", "list"))
    candidates = assigned.mapInArrow(
        find_local_top_k, "trial long, gap double, list long"
    )
    top_k = candidates.withColumn("place", rank).where(col("place") <= k).toArrow()
    list_ranks = _rank_inverted_lists(queries, quantizer.centroids)[
        top_k["trial"], top_k["list"]
    ]
    return int(np.quantile(list_ranks, options.target_recall, method="higher")) + 1
