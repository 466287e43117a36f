"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes separate minhashes for every hash table. Here each text gets a few small
collections of minhashes, each hashed to a *half-key*, and every pair of collections forms a table.
By default, 96 minhashes replace the 2,208 that those 276 tables would need. Texts that share a
bucket key are candidates, and matches are verified against their full shingle sets.

A bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are collapsed into one node.
2. Each candidate is compared with its *anchor*, the most representative text in any of its buckets.
   This connects a cluster of near-duplicates with one comparison per member.
3. Buckets that still span several components use prefix filtering. A text's *prefix* is its rarest
   shingles, and two matching texts must share one of them. A cluster's template, or a widely quoted
   passage, is too common to appear in the prefix of a text that diverges from it.
4. Texts in different components with overlapping prefixes are compared in blocks of bounded size,
   so no match between candidates is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from fleetdeed.llm.frames import whole_text
from fleetdeed.llm.shingles import compute_half_keys, compute_shingle_sets
from fleetdeed.llm.words import offsets, apply_per_chunk
from fleetdeed.operators.components import find_connected_components
from fleetdeed.operators.joins import semi_join, skew_join
from fleetdeed.operators.ordering import first_per_key
from fleetdeed.sources.scratch import (
    materialize,
    materialize_with_metrics,
    shuffles_released,
)

_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        min_percent: Minimum Jaccard similarity for a match, checked with integer arithmetic.
        collections: Half-keys per text. Higher values reduce false negatives.
        minhashes: Minhashes per half-key. Higher values reduce false-positive candidates.
        seed: Random seed for the permutations.
        shelf_shingles: Approximate number of shingles a task holds per comparison block. Does not
            affect which candidates match.
    """

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 24
    minhashes: int = 4
    seed: int = 0
    shelf_shingles: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")
        if (
            min(
                self.shingle_words,
                self.minhashes,
                self.shelf_shingles,
                self.collections - 1,
            )
            < 1
        ):
            raise ValueError(
                "All sizes must be positive, with two collections or more."
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets this similar share fewer than two half-keys."""
        p_match = similarity**self.minhashes
        n_others = self.collections - 1
        return (1 - p_match) ** n_others * (1 + n_others * p_match)

    def links(self, overlap, size, other_size):
        """Check the Jaccard threshold from set sizes and overlap. Accepts columns or arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle set of each text."""
        return compute_shingle_sets(texts, self.shingle_words)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the shingle count (`n_shingles`) and half-keys (`halves`) of each text."""
        sets = self.sets(texts)
        half_keys = compute_half_keys(sets, self.collections, self.minhashes, self.seed)
        return pa.StructArray.from_arrays(
            [sets.value_lengths(), half_keys], ["n_shingles", "halves"]
        )


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    The component ID is the smallest doc_id among transitive matches, and that document is kept.
    Words are split on ASCII whitespace with A-Z lowercased, and texts are never truncated.
    Shingles are compared by their 64-bit hashes. `MinHashConfig.miss_chance` gives the probability
    of missing a match.

    A null text, or one without words, has no shingles and matches nothing. Duplicate rows produce
    duplicate results. A row with a null doc_id is matched normally but is never kept. Extra
    columns are ignored, and empty input produces empty output.
    """
    text = whole_text()
    texts = docs.select(
        "doc_id", unhex(sha2(text, 256)).alias("digest"), text.alias("text")
    )
    sketch = apply_per_chunk(
        minhash.sketches, "n_shingles long, halves array<long>", col("text")
    )
    sketched = texts.withColumn("sketch", sketch).select("doc_id", "digest", "sketch.*")
    with shuffles_released(docs.sparkSession):
        sketches = materialize(sketched)
        non_empty = sketches.where("n_shingles > 0")
        deduplicated = first_per_key(non_empty, ["digest"], asc_nulls_last("doc_id"))
        nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        members = materialize(assign_lsh_buckets(nodes))
        shingle_sets = materialize(
            _build_candidate_shingle_sets(texts, nodes, members, minhash)
        )
        roots = _find_connected_components(members, shingle_sets, minhash)

    grouped = _with_group(nodes, roots)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    digest_components = skew_join(
        grouped.select("digest", "group"), component_ids, ["group"]
    )
    component = coalesce("component_id", "doc_id")
    return skew_join(sketches, digest_components, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).eqNullSafe(True).alias("kept"),
    )


def assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Assign each `node` to LSH buckets by its `halves`, dropping single-member buckets.

    Rows hold the bucket's `key`, its most representative node (`leader`) and that node's score
    (`typical`). Near-duplicates collide in most tables, so buckets are deduplicated by membership.
    """
    bucket_keys = _build_bucket_keys(materialize(_find_shared_half_keys(nodes)))
    buckets = (
        bucket_keys.groupBy("key")
        .agg(
            count("*").alias("size"),
            bit_xor(xxhash64("node")).alias("membership"),
            max_by("node", "typical").alias("leader"),
            F.max("typical").alias("typical"),
        )
        .where("size > 1")
        .groupBy("membership", "leader", "typical")
        .agg(F.min("key").alias("key"))
    )
    return skew_join(
        bucket_keys.select("key", "node"), buckets.drop("membership"), ["key"]
    )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return the half-keys each node shares with others, since only these can form a shared key.

    The `typical` score sums their frequencies. A fraction derived from the node's hash breaks ties.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_counts = half_keys.groupBy("half").count().where("count > 1")
    score = F.sum("count") + xxhash64("node") / 2.0**65
    return (
        skew_join(half_keys, shared_counts, ["half"])
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"), score.alias("typical"))
        .where(F.size("halves") > 1)
    )


def _build_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Return one row per pair of a node's half-keys, hashed into a bucket `key`."""
    remaining = F.slice("halves", col("place") + 2, F.size("halves"))
    return (
        nodes.select("*", posexplode("halves").alias("place", "first"))
        .withColumn("second", explode(remaining))
        .select("node", "typical", xxhash64("first", "second").alias("key"))
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the `anchor`, `n_shingles` and `shingles` of each node that is in a bucket.

    Shingle sets are larger than their texts, so they are recomputed for these candidates only.
    """
    anchors = members.groupBy("node").agg(max_by("leader", "typical").alias("anchor"))
    candidates = anchors.join(nodes.select("node", "digest", "n_shingles"), "node")
    with_text = first_per_key(
        skew_join(texts.drop("doc_id"), candidates, ["digest"]), ["node"]
    )
    shingles = apply_per_chunk(minhash.sets, "array<long>", col("text")).alias(
        "shingles"
    )
    return with_text.select("node", "anchor", "n_shingles", shingles)


def _find_connected_components(
    members: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Map each matched `node` to the `root` of its component, omitting the roots themselves."""
    anchors = sets.select(col("node").alias("anchor"), col("shingles").alias("theirs"))
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    pairs = skew_join(sets.where("node <> anchor"), anchors, ["anchor"])
    matches = pairs.where(minhash.links(overlap, col("n_shingles"), F.size("theirs")))
    roots = find_connected_components(matches.select("node", "anchor"))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _find_block_links(batches, minhash)
        while chunk := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), ["node", "root"])

    block_links, metrics = materialize_with_metrics(
        open_comparisons(members, _with_group(sets, roots), minhash)
        .join(sets.select("node", "shingles"), "node")
        .repartition("shelf")
        .sortWithinPartitions("shelf", "visits")
        .select(*_ShingleSetEntry._fields)
        .mapInArrow(compare_blocks, "node long, root long"),
        links=count("*"),
    )
    return (
        find_connected_components(roots.union(block_links))
        if metrics["links"]
        else roots
    )


def open_comparisons(
    members: DataFrame, nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Assign nodes to comparison blocks (`shelf`), on the build side or the probe side (`visits`).

    Nodes with the same anchor share blocks of bounded size, so a pair is compared once however many
    buckets it shares. The smaller group probes the larger: an outlier near a huge cluster probes
    only blocks with an overlapping prefix, and cluster members are not compared with each other.
    """
    group_sizes = nodes.groupBy("group").agg(count("*").alias("size"))
    n_blocks = ceil(F.sum("n_shingles") / minhash.shelf_shingles).alias("shelves")
    assigned = skew_join(nodes, nodes.groupBy("anchor").agg(n_blocks), ["anchor"])
    assigned = skew_join(assigned, group_sizes, ["group"]).select(
        "node",
        "n_shingles",
        struct("size", "group").alias("standing"),
        xxhash64("anchor", pmod(F.hash("node"), col("shelves"))).alias("shelf"),
    )
    ranked = members.select("key", "node").join(materialize(assigned), "node")
    rank_bounds = F.min("standing").alias("low"), F.max("standing").alias("top")
    buckets = ranked.groupBy("key").agg(
        *rank_bounds, F.min("n_shingles").alias("smallest")
    )
    mixed = skew_join(ranked, buckets.where("low < top"), ["key"])
    pending = materialize(
        mixed.groupBy(*assigned.columns).agg(F.min("smallest").alias("smallest"))
    )

    prefixes = materialize(_explode_prefix_shingles(pending, nodes, minhash))
    # Shingles from the same passage occur in the same nodes, so keep only one of them.
    cross_group_shingles = (
        prefixes.groupBy("shingle")
        .agg(*rank_bounds, bit_xor(xxhash64("node")).alias("holders"))
        .where("low < top")
        .groupBy("holders", "low", "top")
        .agg(F.min("shingle").alias("shingle"))
    )
    candidates = materialize(skew_join(prefixes, cross_group_shingles, ["shingle"]))

    build_side = candidates.where("standing > low")
    probe_side = candidates.where("standing < top")
    blocks = build_side.groupBy("shingle", "shelf").agg(F.max("standing").alias("best"))
    probes = skew_join(probe_side.drop("shelf"), blocks, ["shingle"]).where(
        "standing < best"
    )

    def tag_side(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.select(
            "shelf", lit(is_probe).alias("visits"), "node", "standing.group"
        )

    return tag_side(build_side, False).union(tag_side(probes, True)).distinct()


def _explode_prefix_shingles(
    pending: DataFrame, nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return a row for each `shingle` that could be the rarest one a node shares with a match.

    The overlap is then limited to that shingle and the more frequent ones. These must be enough to
    match the `smallest` set in the node's buckets, since a larger set would need a larger overlap.
    """
    node_shingles = semi_join(nodes, pending, ["node"]).select(
        "node", explode("shingles").alias("shingle")
    )
    # Spark estimates exploded sets from compressed file size and may broadcast without the hint.
    shared_counts = (
        node_shingles.groupBy("shingle").count().where("count > 1").hint("merge")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = col("at_most")
    return (
        skew_join(node_shingles, shared_counts, ["shingle"])
        .withColumn("at_most", row_number().over(frequency_window).cast("long"))
        .join(pending, "node")
        .where(
            minhash.links(
                max_overlap, col("n_shingles"), greatest("smallest", max_overlap)
            )
        )
        .select("shingle", "node", "standing", "shelf")
    )


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    group = coalesce("root", "node")
    return nodes.join(roots, "node", "left").withColumn("group", group).drop("root")


class _ShingleSetEntry(NamedTuple):
    shelf: int
    visits: bool
    group: int
    shingles: np.ndarray


def _find_block_links(
    batches: Iterator[pa.RecordBatch], minhash: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield pairs of matching groups. Each block's build rows must precede its probe rows."""

    def iter_entries() -> Iterator[_ShingleSetEntry]:
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield from map(_ShingleSetEntry, *columns)

    for (_, is_probe), entries in groupby(
        iter_entries(), attrgetter("shelf", "visits")
    ):
        if not is_probe:
            block = _ShingleSetBlock(list(entries), minhash)
            continue
        for probe in entries:
            yield from ((probe.group, group) for group in block.join(probe))


class _ShingleSetBlock:
    """A block of shingle sets that can be intersected with a probe set in one pass."""

    def __init__(self, entries: list[_ShingleSetEntry], minhash: MinHashConfig):
        self._minhash = minhash
        self._groups = np.array([entry.group for entry in entries])
        self._sizes = np.array([len(entry.shingles) for entry in entries])
        self._starts = offsets(self._sizes)[:-1]
        all_shingles = np.concatenate([entry.shingles for entry in entries])
        self._known, self._places = np.unique(all_shingles, return_inverse=True)

    def join(self, probe: _ShingleSetEntry) -> np.ndarray:
        """Return the groups that match `probe` and merge them into its group."""
        positions = np.searchsorted(self._known, probe.shingles) % len(self._known)
        is_shared = np.zeros(len(self._known), np.int32)
        is_shared[positions[self._known[positions] == probe.shingles]] = 1
        overlap = np.add.reduceat(
            is_shared.take(self._places), self._starts, dtype=np.int32
        )
        is_match = self._minhash.links(
            overlap.astype(np.int64), self._sizes, len(probe.shingles)
        )
        groups = np.unique(self._groups[is_match & (self._groups != probe.group)])
        if len(groups):
            self._groups[np.isin(self._groups, groups)] = probe.group
        return groups
