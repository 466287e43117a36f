"""Near-duplicate detection using SimHash (Charikar, 2002) with Golay-code blocking keys.

Fingerprints are deduplicated, joined on their fuzzy keys and verified by Hamming distance. Each
task emits only a spanning forest, so a cluster of near duplicates never expands into all of its
pairs. A large cluster would create dozens of hot buckets with mostly the same members, so hot
buckets are merged and repartitioned by `bit_cells`. No matches are missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)

from fleetdeed.llm.bit_cells import UnionFind, assign_bounded_cells
from fleetdeed.llm.frames import (
    full_batches,
    apply_per_row,
    restore_columns,
    stash_columns,
    whole_text,
)
from fleetdeed.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from fleetdeed.operators.components import find_connected_components
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import first_per_key
from fleetdeed.sources.scratch import materialize, materialize_with_metrics

_SHINGLE_SEED = 42
# Expected number of fingerprints sampled from a bucket at the hot-key threshold.
_SAMPLES_PER_BUCKET = 3
# Each fingerprint explodes into dozens of keys, so size these tasks by rows, not input bytes.
_FINGERPRINTS_PER_TASK = 30_000
_LINKS_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting and matching documents.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance between matching fingerprints; at most 3.
        bucket_rows: Approximate fingerprint count at which a key's bucket is considered hot.
        cell_rows: Number of fingerprints from hot buckets that one task searches together.
        links_per_task: Number of edges a task merges in memory. Like `bucket_rows` and
            `cell_rows`, this affects load balancing but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_rows: int = 96
    cell_rows: int = 50_000
    links_per_task: int = 1_000_000

    def __post_init__(self):
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"The fuzzy keys cover distances of 0 to {MAX_DISTANCE} bits."
            )
        if self.cell_rows < 2**self.max_distance:
            raise ValueError(
                f"Cells of {2**self.max_distance} fingerprints can't always be split."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority vote of the shingle hashes as a signed 64-bit integer.

        Words are split on ASCII whitespace, with A-Z lowercased. Returns 0 if there are no words.
        """
        words = text.lower().split()
        shifted_words = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).view("<i8").item()


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` (16 hex digits) and `component_id` of each row.

    `component_id` is the smallest doc_id in the row's connected component. Null and empty texts
    have fingerprint 0 and are matched normally. Duplicate rows produce duplicate results. Null
    doc_ids are included, but `component_id` is null only if every doc_id in the component is null.
    Other columns are ignored.
    """
    members = _assign_groups(docs, col("doc_id"), config)
    component_ids = members.groupBy("group").agg(F.min("member").alias("component_id"))
    return skew_join(members, component_ids, ["group"]).select(
        col("member").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from `find_near_duplicate_groups`.

    Exactly one row per group is kept with its columns unchanged, even with duplicate rows or null
    ids. Selection uses only fingerprints, so texts are shuffled at most once, and not at all if
    few rows are dropped.
    """
    row_key = struct(
        isnull("doc_id").alias("nameless"), "doc_id", xxhash64("text").alias("content")
    )
    members = _assign_groups(docs, row_key, config)
    groups = members.groupBy("group").agg(
        F.min("member").alias("keeper"), count("*").alias("n")
    )
    is_canonical = col("member").eqNullSafe(col("keeper"))
    grouped = skew_join(members, groups.where("n > 1"), ["group"])
    duplicates = (
        grouped.groupBy("member", "keeper")
        .count()
        .where(~is_canonical | (col("count") > 1))
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicates, stay=count_if(is_canonical)
    )

    keyed_docs = stash_columns(docs, member=row_key)
    deduplicated = skew_join(keyed_docs, duplicate_keys, ["member"], "left_anti")
    if metrics["stay"]:
        canonical_copies = skew_join(
            keyed_docs, duplicate_keys.where(is_canonical), ["member"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(canonical_copies, ["member"])
        )
    return restore_columns(deduplicated)


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the smallest in its connected component."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in full_batches(batches, config.links_per_task):
            union_find = UnionFind(np.concatenate(batch.columns))
            union_find.link(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
            yield union_find.stars()

    cells = assign_candidate_cells(fingerprints, config)
    edges, num_tasks = _materialize_with_task_count(
        _find_spanning_links(cells, config.max_distance), config.links_per_task
    )
    star_edges = materialize(
        edges.coalesce(num_tasks).mapInArrow(contract_edges, _LINKS_SCHEMA)
    )
    # Star graphs from different tasks may still share nodes.
    return (
        find_connected_components(star_edges) if num_tasks > 1 else star_edges
    ).toDF("fingerprint", "root")


def assign_candidate_cells(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each distinct `fingerprint` to several cells so that matching pairs share a `cell`.

    A cell is either a fuzzy key's bucket or a partition of the merged hot buckets.
    """
    distinct, num_tasks = _materialize_with_task_count(
        fingerprints.select("fingerprint").distinct(), _FINGERPRINTS_PER_TASK
    )
    buckets = _explode_fuzzy_keys(distinct.repartition(num_tasks))
    hot_keys, metrics = materialize_with_metrics(
        _find_hot_keys(distinct, config.bucket_rows), keys=count("*")
    )
    if not metrics["keys"]:
        return buckets
    hot_fingerprints = (
        skew_join(buckets, hot_keys, ["cell"], "left_semi")
        .select("fingerprint")
        .distinct()
    )
    bounded_cells = assign_bounded_cells(
        hot_fingerprints, config.max_distance, config.cell_rows
    )
    return skew_join(buckets, hot_keys, ["cell"], "left_anti").unionByName(
        bounded_cells
    )


def _materialize_with_task_count(
    df: DataFrame, rows_per_task: int
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the number of tasks needed to process it."""
    materialized, metrics = materialize_with_metrics(df, count=count("*"))
    return materialized, max(1, ceil(metrics["count"] / rows_per_task))


def _find_spanning_links(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges with the same connectivity as all matching pairs within each cell."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_ids, fingerprints in _rebatch_by_cell(batches):
            union_find = UnionFind(fingerprints)
            union_find.link_within(cell_ids, max_distance)
            yield union_find.stars()

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_candidates, _LINKS_SCHEMA)
    )


def _assign_groups(
    docs: DataFrame, member_key: Column, config: SimHashConfig
) -> DataFrame:
    """Return each row's `member`, `fingerprint` and `group` (its component's smallest fingerprint)."""
    fingerprint = apply_per_row(config.fingerprint, "long", whole_text().cast("binary"))
    members = materialize(
        docs.select(member_key.alias("member"), fingerprint.alias("fingerprint"))
    )
    roots = cluster_fingerprints(members, config)
    return skew_join(members, roots, ["fingerprint"], "left").select(
        "member", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )


def _explode_fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, source_fingerprints = generate_fuzzy_keys(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch({"cell": keys, "fingerprint": source_fingerprints})

    return fingerprints.mapInArrow(explode_batches, "cell long, fingerprint long")


def _find_hot_keys(fingerprints: DataFrame, min_bucket_size: int) -> DataFrame:
    """Return the keys, as `cell`, with an estimated `min_bucket_size` or more fingerprints.

    Bucket sizes are estimated by sampling, like the boundaries in range partitioning.
    """
    stride = max(1, min_bucket_size // _SAMPLES_PER_BUCKET)
    sampled_keys = _explode_fuzzy_keys(
        fingerprints.where(pmod(xxhash64("fingerprint", lit(1)), stride) == 0)
    )
    return (
        sampled_keys.groupBy("cell")
        .count()
        .where(col("count") * stride >= min_bucket_size)
        .select("cell")
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell so that no cell spans two batches.

    A batch that completes no cell is buffered and yields nothing.
    """
    buffered = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete_cells, buffered = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        if complete_cells.size:
            yield complete_cells
    yield buffered
