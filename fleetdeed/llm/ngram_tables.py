"""Sharded n-gram tables, with lookups that route each request to its shard.

N-grams are partitioned by a hash of all their words, so frequent words or contexts cause no skew.
Tables stay packed from the count that builds them through to the lookups that read them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetdeed.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    PartitionedPackets,
    Route,
    left_join,
    group_requests_with_entries,
    pack_columns,
    compute_shard_replication,
    unpack_columns,
)

_ROWS_PER_BATCH = 1 << 16


def to_packet(table: pa.Table, shard: int = 0) -> pa.RecordBatch:
    """Serialize a table to one `PACKET_SCHEMA` row, or no rows if it is empty. Runs in a task."""
    packets = (
        [pack_columns([column.to_numpy() for column in table.columns])]
        if len(table)
        else []
    )
    return pa.record_batch(
        {
            "shard": np.full(len(packets), shard),
            "rows": np.full(len(packets), len(table)),
            "packet": pa.array(packets, "binary"),
        }
    )


@dataclass(frozen=True)
class Rows:
    """Integer `columns` that exist only inside tasks, as Arrow `tables` derived from `source`."""

    source: DataFrame
    tables: Callable[[Batches], Iterator[pa.Table]]
    columns: Sequence[str]

    @staticmethod
    def unpacked(packets: DataFrame, columns: Sequence[str]) -> "Rows":
        """Return rows that are lazily deserialized from `packets`."""

        def unpack_tables(batches: Batches) -> Iterator[pa.Table]:
            for packet in (
                packet.as_py() for batch in batches for packet in batch["packet"]
            ):
                yield pa.table(list(unpack_columns(packet, len(columns))), columns)

        return Rows(packets.select("packet"), unpack_tables, columns)

    def select(self, **columns: str | int) -> "Rows":
        """Project to the given columns, each an existing column name or an integer literal."""

        def project(table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    name: (
                        table[value]
                        if isinstance(value, str)
                        else pa.repeat(value, len(table))
                    )
                    for name, value in columns.items()
                }
            )

        return self._changed(project, list(columns))

    def in_wave(self, route: Route, wave: int, waves: int) -> "Rows":
        """Filter to the rows routed to the shards processed in the given wave."""
        if waves == 1:
            return self
        return self._changed(
            partial(route.in_wave, wave=wave, waves=waves), self.columns
        )

    def apply(self, func: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
        """Map each table to `PACKET_SCHEMA` rows with `func`, without a shuffle."""
        tables = self.tables
        return self.source.mapInArrow(
            lambda batches: map(func, tables(batches)), PACKET_SCHEMA
        )

    def _changed(
        self, transform: Callable[[pa.Table], pa.Table], columns: Sequence[str]
    ) -> "Rows":
        tables = self.tables
        return Rows(
            self.source, lambda batches: map(transform, tables(batches)), columns
        )


@dataclass(frozen=True)
class ShardedTable:
    """A table stored as packets and sharded by `route`, with one row per key."""

    packets: DataFrame
    route: Route

    def scan(self) -> Rows:
        """Return all rows for processing inside tasks."""
        return Rows.unpacked(self.packets, self.route.columns)

    def frame(self) -> DataFrame:
        """Unpack all rows into a regular Spark DataFrame."""
        rows = self.scan()
        tables = rows.tables

        def unpack_batches(batches: Batches) -> Batches:
            for table in tables(batches):
                yield from table.to_batches(_ROWS_PER_BATCH)

        return rows.source.mapInArrow(
            unpack_batches, ", ".join(f"{name} long" for name in rows.columns)
        )

    def look_up(
        self,
        requests: Sequence[Rows],
        key: Sequence[str],
        func: Callable[[pa.Table], pa.RecordBatch],
        schema: str = PACKET_SCHEMA,
        waves: int = 1,
    ) -> Iterator[DataFrame]:
        """Left-join `requests` to this table on their `key` columns and apply `func` to the result.

        Yields one DataFrame per wave. Each wave shuffles only its own shards of both sides.
        """
        entry_route = self.route
        request_route = self.route.alike(requests[0].columns, key)

        def join_shard(packets: pa.Table) -> pa.Table:
            left = request_route.gather(packets["questions"])
            right = entry_route.gather(packets["entries"])
            return pa.table(
                func(left_join(left, request_route.key, right, entry_route.key))
            )

        def partition_requests(parts: Sequence[Rows]) -> PartitionedPackets:
            routed = (request_route.send(rows.source, rows.tables) for rows in parts)
            return PartitionedPackets(
                *(reduce(DataFrame.union, frames) for frames in zip(*routed))
            )

        replication = compute_shard_replication(
            partition_requests(requests).sizes, entry_route.sharding
        )
        for wave in range(waves):
            wave_requests = partition_requests(
                [rows.in_wave(request_route, wave, waves) for rows in requests]
            )
            entries = self.packets.where(col("shard") % waves == wave)
            yield group_requests_with_entries(
                wave_requests.packets, entries, replication
            ).applyInArrow(join_shard, schema)


def sum_by_shard(route: Route, packets: DataFrame, max_count: int = 0) -> DataFrame:
    """Sum partitioned packets by key and return one packet per shard.

    The `tally` column is a histogram of the last column's totals, from 0 to `max_count` inclusive.
    """

    def aggregate_shard(shard: tuple, batches: Batches) -> Batches:
        table = route.gather_totals(batches)
        # Sort by the first key column, since a sorted column compresses to almost nothing.
        table = table.take(np.argsort(table[route.key[0]].to_numpy()))
        counts = table[route.columns[-1]].to_numpy()
        histogram = np.bincount(counts[counts <= max_count], minlength=max_count + 1)
        yield to_packet(table, shard[0].as_py()).append_column("tally", [histogram])

    shards = route.deliver(packets).groupBy("shard")
    return shards.applyInArrow(aggregate_shard, f"{PACKET_SCHEMA}, tally array<long>")
