"""Shuffle narrow integer rows as compressed packets.

N-gram jobs shuffle at least one row per corpus token, which as plain Spark rows takes several times
the size of the text. Instead, each task groups its rows by target shard and compresses each group
column by column. Spark then shuffles one row per packet, at a few bytes per token.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, sequence

from fleetdeed.llm.frames import full_batches
from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Table = pa.Table | pa.RecordBatch

PACKET_SCHEMA = "shard long, rows long, packet binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FEW_VALUES = 256
# ID bytes benefit from entropy coding but rarely repeat, so keep the match search cheap.
_COMPRESSION_PARAMS = {"window_log": 17, "hash_log": 6, "min_match": 7}
# Target shard count and minimum rows per shard for small corpora, to keep all cores busy.
_FEW_SHARDS, _FEW_ROWS = 48, 25_000


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These affect performance only, never results.

    Attributes:
        rows_per_shard: Approximate number of rows a task holds in memory at a time.
        fan_out: Maximum number of packets a task splits its rows into, to avoid small packets.
            Higher shard counts take several shuffles, each to a narrower range of shards.
        waves: Number of passes the largest steps split the shards across. Only one wave's shuffle
            files are on disk at a time.
    """

    rows_per_shard: int = 1_000_000
    fan_out: int = 1024
    waves: int = 2


class PartitionedPackets(NamedTuple):
    """Packets, plus counts of `rows` per `shard` that are cheaper to compute than the packets."""

    packets: DataFrame
    sizes: DataFrame


class Route:
    """Hash-partitions rows into shards by `key`, sized for the estimated row count `rows`.

    With `by_value`, the key must be a single column, and each distinct value gets its own shard.
    """

    def __init__(
        self,
        columns: Sequence[str],
        key: Sequence[str],
        rows: int,
        sharding: ShardingConfig,
        by_value: bool = False,
    ):
        self.columns, self.key = list(columns), list(key)
        self.sharding = sharding
        self._rows = rows
        self._by_value = by_value
        self._shards = 1 + max(
            rows // sharding.rows_per_shard, min(rows // _FEW_ROWS, _FEW_SHARDS)
        )
        # Number of shards per packet at each shuffle stage, from first to last.
        self._ranges = [1]
        while self._ranges[0] * sharding.fan_out < self._shards:
            self._ranges.insert(0, self._ranges[0] * sharding.fan_out)

    def alike(self, columns: Sequence[str], key: Sequence[str]) -> "Route":
        """Return a co-partitioned route for another schema: equal keys map to the same shard."""
        return Route(columns, key, self._rows, self.sharding, self._by_value)

    def in_wave(self, table: Table, wave: int, waves: int) -> Table:
        """Filter to the rows where `shard % waves == wave`. Runs on executors."""
        return table.filter(self._destinations(table, 1) % waves == wave)

    def deal(self, table: Table) -> pa.RecordBatch:
        """Pack a table into `PACKET_SCHEMA` rows to pass to `deliver`. Runs on executors."""
        return self._split(table, self._ranges[0])

    def deliver(self, packets_df: DataFrame) -> DataFrame:
        """Repartition and split the packets from `deal`, as needed, until each targets one shard.

        Later shuffles partition by packet hash, so a task retried after executor loss must produce
        identical packets. Each task therefore sorts its input instead of relying on fetch order.
        """
        for current_range, next_range in zip(self._ranges, self._ranges[1:]):
            packets_df = (
                packets_df.repartition("shard", pmod(F.hash("packet"), current_range))
                .sortWithinPartitions("shard", "packet")
                .mapInArrow(self._resplit(next_range), PACKET_SCHEMA)
            )
        return packets_df

    def send(
        self,
        rows: DataFrame,
        to_tables: Callable[[Batches], Iterator[Table]] = full_batches,
    ) -> PartitionedPackets:
        """Pack each partition's rows, as transformed by `to_tables`, into single-shard packets."""

        def build_packets(batches: Batches) -> Batches:
            return map(self.deal, to_tables(batches))

        def count_rows_per_shard(batches: Batches) -> Batches:
            for table in to_tables(batches):
                shards, counts = (
                    pa.array(self._destinations(table, 1)).value_counts().flatten()
                )
                yield pa.record_batch(
                    {"shard": shards.cast(pa.int64()), "rows": counts}
                )

        packets_df = rows.mapInArrow(build_packets, PACKET_SCHEMA)
        return PartitionedPackets(
            self.deliver(packets_df),
            rows.mapInArrow(count_rows_per_shard, "shard long, rows long"),
        )

    def gather(self, packets: Iterable[pa.BinaryScalar]) -> pa.Table:
        """Unpack packets into a single table, skipping nulls. Runs on executors."""
        num_columns = len(self.columns)
        parts = [
            unpack_columns(packet.as_py(), num_columns)
            for packet in packets
            if packet.is_valid
        ]
        return pa.table(
            list(np.hstack([np.empty((num_columns, 0), np.int64), *parts])),
            self.columns,
        )

    def gather_totals(self, batches: Batches) -> pa.Table:
        """Incrementally sum a shard's packets by key using `totals`.

        Runs on executors. Memory use scales with the number of distinct keys.
        """
        aggregated = self.gather([])
        for batch in self._unpacked(batches):
            aggregated = totals(
                pa.concat_tables([aggregated, pa.table(batch)]), self.key
            )
        return aggregated

    def _unpacked(self, batches: Batches) -> Batches:
        packets = (packet.as_py() for batch in batches for packet in batch["packet"])
        columns = (
            list(unpack_columns(packet, len(self.columns))) for packet in packets
        )
        tables = (pa.record_batch(arrays, self.columns) for arrays in columns)
        return full_batches(tables, self.sharding.rows_per_shard)

    def _resplit(self, shards_per_packet: int) -> Callable[[Batches], Batches]:
        def resplit(batches: Batches) -> Batches:
            return (
                self._split(batch, shards_per_packet)
                for batch in self._unpacked(batches)
            )

        return resplit

    def _split(self, table: Table, shards_per_packet: int) -> pa.RecordBatch:
        destinations = self._destinations(table, shards_per_packet)
        order = np.argsort(destinations, kind="stable")
        shards, sizes = map(
            np.asarray, pa.array(destinations[order]).value_counts().flatten()
        )
        ends = np.cumsum(sizes)
        columns = [table[name].to_numpy().take(order) for name in self.columns]
        row_slices = map(slice, ends - sizes, ends)
        compressor = _new_compressor()
        packed = [
            pack_columns([column[row_slice] for column in columns], compressor)
            for row_slice in row_slices
        ]
        packets = pa.array(packed, "binary")
        return pa.record_batch(
            {"shard": shards.astype(np.int64), "rows": sizes, "packet": packets}
        )

    def _destinations(self, table: Table, shards_per_packet: int) -> np.ndarray:
        if self._by_value and shards_per_packet == 1:
            return table[self.key[0]].to_numpy()
        shard = (_hash_keys(table, self.key) >> 32) * self._shards >> 32
        return shard.astype(np.min_scalar_type(self._shards)) // shards_per_packet


def _hash_keys(table: Table, key: Sequence[str]) -> np.ndarray:
    hashes = np.zeros(len(table), np.uint64)
    for name in key:
        hashes += np.asarray(table[name], np.int64).view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return hashes


def compute_shard_replication(
    sizes_df: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Compute the replication factor (`copies`) of each requested `shard` from its request count."""
    num_replicas = greatest(
        F.round(F.sum("rows") / sharding.rows_per_shard).cast("int"), lit(1)
    )
    return materialize(sizes_df.groupBy("shard").agg(num_replicas.alias("copies")))


def group_requests_with_entries(
    requests_df: DataFrame, entries_df: DataFrame, replication_df: DataFrame
) -> GroupedData:
    """Group request packets (`questions`) with all the entry packets (`entries`) of their shard.

    To handle skew from hot keys, a heavily requested shard is replicated and its requests are
    salted across the replicas.
    """
    salted_requests_df = skew_join(requests_df, replication_df, ["shard"]).select(
        "shard",
        pmod(F.hash("packet"), col("copies")).alias("copy"),
        col("packet").alias("questions"),
    )
    replicated_entries_df = skew_join(entries_df, replication_df, ["shard"]).select(
        "shard",
        explode(sequence(lit(0), col("copies") - 1)).alias("copy"),
        col("packet").alias("entries"),
    )
    return salted_requests_df.unionByName(
        replicated_entries_df, allowMissingColumns=True
    ).groupBy("shard", "copy")


def left_join(
    rows: pa.Table, key: Sequence[str], entries: pa.Table, entry_key: Sequence[str]
) -> pa.Table:
    """Left join `rows` to `entries`, which has one row per key. Unmatched rows get nulls.

    A hash lookup followed by a key comparison is twice as fast as a join on the key columns.
    """
    hash_index = pd.Index(_hash_keys(entries, entry_key))
    if hash_index.empty or not hash_index.is_unique:
        return rows.join(entries, key, entry_key, use_threads=False)
    indices = hash_index.get_indexer(_hash_keys(rows, key))
    unmatched = np.zeros(len(rows), bool)
    for left_col, right_col in zip(key, entry_key):
        unmatched |= rows[left_col].to_numpy() != entries[right_col].to_numpy()[indices]
    for name in entries.drop_columns(entry_key).column_names:
        rows = rows.append_column(
            name, pa.array(entries[name].to_numpy()[indices], mask=unmatched)
        )
    return rows


def totals(table: pa.Table, key: Sequence[str]) -> pa.Table:
    """Group a table by `key` and sum the remaining columns.

    Composite keys are mostly distinct, so a hash table of them outgrows the CPU cache. They use
    sort-based aggregation on the key hash instead, with hash aggregation only for colliding keys.
    """
    if len(key) == 1 or not len(table):
        return _grouped_totals(table, key)
    # Store the row index in the low bits so a plain sort can replace the much slower `argsort`.
    index_mask = np.uint64((1 << len(table).bit_length()) - 1)
    hashes = _hash_keys(table, key)
    hashes &= ~index_mask
    hashes |= np.arange(len(table), dtype=np.uint64)
    hashes.sort()
    order = (hashes & index_mask).view(np.int64)

    sorted_keys = {name: table[name].to_numpy().take(order) for name in key}
    key_changed = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in sorted_keys.values())
    )
    group_ends = np.flatnonzero(np.append(key_changed, True))
    agg_columns = {
        name: column.take(group_ends) for name, column in sorted_keys.items()
    }
    for name in table.drop_columns(key).column_names:
        agg_columns[name] = np.diff(
            table[name].to_numpy().take(order).cumsum().take(group_ends), prepend=0
        )

    aggregated = pa.table(agg_columns)
    hashes = hashes.take(group_ends) | index_mask
    collisions = hashes[1:] == hashes[:-1]
    if not collisions.any():
        return aggregated
    has_collision = np.append(collisions, False) | np.append(False, collisions)
    parts = aggregated.filter(~has_collision), _grouped_totals(
        aggregated.filter(has_collision), key
    )
    return pa.concat_tables(parts).combine_chunks()


def _grouped_totals(table: pa.Table, key: Sequence[str]) -> pa.Table:
    value_cols = [name for name in table.column_names if name not in key]
    aggregated = table.group_by(key, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    sum_cols = (f"{name}_sum" for name in value_cols)
    return aggregated.select([*key, *sum_cols]).rename_columns([*key, *value_cols])


def _new_compressor() -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, **_COMPRESSION_PARAMS
    )
    return zstandard.ZstdCompressor(compression_params=parameters)


def pack_columns(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress non-empty, equal-length integer columns into a packet.

    Each column is split into byte planes (bytes of equal significance). Most planes are constant,
    so a packet stores the row count, the first row, a mask of the varying bits, and only the
    planes that vary.
    """
    values = np.ascontiguousarray(columns, "<i8")
    varying_bits = np.bitwise_or.reduce(values, axis=1) ^ np.bitwise_and.reduce(
        values, axis=1
    )
    header = np.array([values.shape[1], *values[:, 0], *varying_bits], "<i8")
    planes = _get_varying_byte_planes(values, varying_bits)
    size = header.nbytes + sum(map(len, planes))
    stream = (compressor or _new_compressor()).compressobj(size=size)
    parts = [stream.compress(header)]
    for plane in planes:
        parts.append(stream.compress(plane.copy()))
        if len(plane) > _FEW_VALUES:
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack_columns(packet: bytes, num_columns: int) -> np.ndarray:
    """Decompress a packet into its `num_columns` integer columns."""
    _freeze_gc_once()
    payload = zstandard.decompress(packet)
    header = np.frombuffer(payload, "<i8", 1 + 2 * num_columns)
    first_row, varying_bits = header[1:].reshape(2, num_columns)
    values = np.empty((num_columns, header[0]), "<i8")
    values[:] = first_row[:, None]
    stored_planes = np.frombuffer(payload, np.uint8)[header.nbytes :].reshape(
        -1, header[0]
    )
    for plane, plane_bytes in zip(
        _get_varying_byte_planes(values, varying_bits), stored_planes
    ):
        plane[:] = plane_bytes
    return values


@cache
def _freeze_gc_once() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Workers run a collection after every task, which is significant overhead for short tasks.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def _get_varying_byte_planes(
    values: np.ndarray, varying_bits: np.ndarray
) -> list[np.ndarray]:
    """Return a view across all rows for each column byte flagged in `varying_bits`."""
    byte_indices = np.flatnonzero(varying_bits.astype("<i8").view(np.uint8)).tolist()
    return [values.view(np.uint8)[index // 8, index % 8 :: 8] for index in byte_indices]
