"""Versioned Parquet tables with atomic multi-table commits.

A commit writes new table folders and then publishes a small manifest that references them. Readers
rely only on manifests, so files from an interrupted run are never visible. Files are immutable. A
store supports one writer at a time.

A keyed table consists of several bucketed Spark tables: a base, plus a delta for each recent
upsert. Commits periodically compact the deltas and, once they are large enough, merge them into
one slice of the base. No commit rewrites more of the base than that slice.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, rank
from pyspark.sql.types import StructType

from fleetdeed.sources import bucketed
from fleetdeed.sources.bucketed import BUCKET, BucketedTable, LookupKeys
from fleetdeed.sources.files import Folder, TemporaryFolder
from fleetdeed.sources.results import run_concurrently
from fleetdeed.sources.scratch import input_bytes, small_tasks

# Number of deltas (appends or upserts) at which a table's deltas are compacted into one part.
CHANGES_PER_COMPACTION = 8
# Minimum delta-to-base size ratio for merging deltas into the base.
COMPACTION_RATIO = 1 / 32

# A bucket's slice is its ID modulo the slice count, so a base needs at least one bucket per slice.
_SLICES = tuple(range(8))
_TOMBSTONE_COLUMN = "is_cleared"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows. Set `key` and `by` to allow a later `Upsert`.

    Tables with the same `size` get the same bucket count. The size is estimated by default.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    by: str = ""
    size: int | None = None


@dataclass(frozen=True)
class Append:
    """Append these rows to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert these rows, replacing all existing rows with the same key. Keys must not be null.

    Attributes:
        by: The key column used for bucketing and lookups.
        cleared: Additional keys whose existing rows are deleted even if they have no replacement.
    """

    rows: DataFrame
    key: Sequence[str]
    by: str
    cleared: DataFrame | None = None


Change = Replace | Append | Upsert


class _Part(NamedTuple):
    """A folder of data files. Only the buckets in its `slices` are still active."""

    folder: str
    slices: Sequence[int] = _SLICES
    buckets: int = 0
    slice_bytes: int = 0
    is_lopsided: bool = False
    heavy: Sequence[int] = ()

    def heavy_buckets(self) -> Sequence[int]:
        """Return the buckets too large for one task, or all buckets if a skewed part lists none."""
        return self.heavy or range(self.buckets if self.is_lopsided else 0)


@dataclass(frozen=True)
class _Layout:
    """A table's parts, oldest first. With a `key`, the latest delta in `recent` takes priority."""

    schema: dict
    key: Sequence[str] = ()
    by: str = ""
    base: Sequence[_Part] = ()
    recent: Sequence[_Part] = ()

    @classmethod
    def parsed(cls, base: list, recent: list, **metadata) -> "_Layout":
        return cls(
            **metadata,
            base=[*map(_Part._make, base)],
            recent=[*map(_Part._make, recent)],
        )


@dataclass(frozen=True)
class Snapshot:
    """The tables and the writer's progress as of one commit. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    version: int = 0
    progress: Mapping[str, int | None] = field(default_factory=dict)
    layouts: Mapping[str, _Layout] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.layouts

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(self.layouts[table])

    def size(self, table: str) -> int:
        """Return the size of a keyed table in bytes."""
        layout = self.layouts[table]
        return sum(
            part.slice_bytes * len(part.slices)
            for part in (*layout.base, *layout.recent)
        )

    def near(self, table: str, keys: DataFrame | LookupKeys) -> DataFrame:
        """Look up the rows whose bucketing column (`by`) matches a value in `keys`."""
        layout = self.layouts[table]
        return self.read(
            layout,
            keys if isinstance(keys, LookupKeys) else LookupKeys(keys, layout.by),
        )

    def read(
        self, layout: _Layout, keys: LookupKeys | None = None, markers: bool = False
    ) -> DataFrame:
        """Read and merge a layout's base and deltas, including tombstones if `markers` is set."""
        schema = StructType.fromJson(layout.schema)
        key_cols = list(layout.key)
        if not key_cols:
            paths = (
                f"{self.root}/{part.folder}" for part in (*layout.base, *layout.recent)
            )
            return self.spark.read.schema(schema).parquet(*paths)

        def read_part(age: int, part: _Part) -> DataFrame:
            table = self.table(layout, part)
            df = table.having(keys, part.heavy_buckets()) if keys else table.rows()
            in_active_slice = (col(BUCKET) % len(_SLICES)).isin(*part.slices)
            return df.where(in_active_slice).select(
                *table.schema.names, lit(age).alias("_age")
            )

        def union_parts(parts: Sequence[_Part]) -> DataFrame:
            return reduce(
                DataFrame.union, map(read_part, range(len(parts), 0, -1), parts)
            )

        def keep_latest(df: DataFrame) -> DataFrame:
            key_window = Window.partitionBy(*dict.fromkeys([layout.by, *key_cols]))
            return df.withColumn("_last", F.min("_age").over(key_window)).where(
                "_age = _last"
            )

        df = deltas = union_parts(layout.recent or layout.base)
        if self._merges_in_buckets(layout, keys):
            (base,) = layout.base
            # Spark only recognizes both sides as co-partitioned if `by` has no table qualifier.
            bucketed_deltas = deltas.toDF(*deltas.columns).repartition(
                base.buckets, layout.by
            )
            df = keep_latest(
                bucketed_deltas.union(read_part(len(layout.recent) + 1, base))
            ).drop("_last")
        else:
            if len(layout.recent) > 1:
                age_rank = rank().over(Window.partitionBy(key_cols).orderBy("_age"))
                df = deltas.withColumn("_age", age_rank).where("_age = 1")
            if layout.recent and layout.base:
                unchanged = union_parts(layout.base).join(
                    deltas.select(key_cols), key_cols, "anti"
                )
                df = df.unionByName(unchanged)
        df = df.drop("_age")
        return (
            df
            if markers
            else df.where(isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )

    def table(self, layout: _Layout, part: _Part) -> BucketedTable:
        """Return one part of a keyed table as a `BucketedTable`."""
        schema = StructType.fromJson(layout.schema)
        path = f"{self.root}/{part.folder}"
        schema.add(_TOMBSTONE_COLUMN, "boolean")
        return BucketedTable(self.spark, path, schema, layout.by, part.buckets)

    def _merges_in_buckets(self, layout: _Layout, keys: LookupKeys | None) -> bool:
        """Return whether to co-partition the deltas with the base to avoid shuffling the base.

        This helps once deltas exceed the broadcast threshold, provided each bucket fits one task.
        """
        if (
            len(layout.base) != 1
            or layout.by not in layout.key
            or (keys and keys.listed)
        ):
            return False
        if any(part.is_lopsided for part in (*layout.base, *layout.recent)):
            return False
        delta_bytes = sum(part.slice_bytes * len(part.slices) for part in layout.recent)
        broadcast_threshold = max(self.spark._jconf.autoBroadcastJoinThreshold(), 0)
        return (
            broadcast_threshold
            < delta_bytes
            <= layout.base[0].buckets * bucketed.BUCKET_BYTES
        )


class SnapshotStore:
    """A folder of versioned snapshots.

    All snapshots are retained unless `keep` sets a retention count. In that case, each commit
    deletes files referenced only by expired snapshots, but only if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("At least the latest snapshot must be kept.")
        self.spark = spark
        self.root = str(root)
        self._keep = keep
        self._manifests = Folder(spark, f"{root}/manifests")
        self._own_folders: list[TemporaryFolder] = []

    def latest(self) -> Snapshot:
        """Find the latest committed snapshot by exponential search, as versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self._manifests.has(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.at(bisect_left(range(1, upper_bound), True, key=is_missing))

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version."""
        if version == 0:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(self._manifests.read_text(f"{version}.json"))
        layouts = {
            name: _Layout.parsed(**layout)
            for name, layout in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, manifest["progress"], layouts)

    def commit(
        self,
        parent: Snapshot,
        changes: Mapping[str, Change | None],
        **progress: int | None,
    ) -> Snapshot:
        """Commit a new snapshot on top of `parent`, inheriting unspecified tables and progress.

        A change of None drops the table. Raises FileExistsError if another snapshot has already
        been committed on top of `parent`.
        """
        writes = {
            name: partial(self._changed, parent, name, c)
            for name, c in changes.items()
            if c
        }
        layouts = {
            name: layout
            for name, layout in parent.layouts.items()
            if name not in changes
        }
        with small_tasks(self.spark):
            layouts |= zip(writes, run_concurrently(self.spark, writes.values()))

        version = parent.version + 1
        progress = {**parent.progress, **progress}
        table_metadata = {table: asdict(layout) for table, layout in layouts.items()}
        manifest = json.dumps({"progress": progress, "tables": table_metadata})
        self._manifests.publish_text(f"{version}.json", manifest)
        self._remove_unused(version)
        return Snapshot(self.spark, self.root, version, progress, layouts)

    def write_part(
        self,
        table: str,
        layout: _Layout,
        df: DataFrame,
        size: int | None = None,
        slices=_SLICES,
    ) -> _Part:
        """Write a part that stays invisible until committed. `size` determines the bucket count."""
        self._own_folders.append(
            folder := TemporaryFolder(self.spark, self.root, table)
        )
        part = _Part(f"{folder.name}/rows", slices)
        if not layout.key:
            df.write.parquet(f"{self.root}/{part.folder}")
            return part
        min_buckets = 1 if layout.base and slices == _SLICES else len(_SLICES)
        part = part._replace(
            buckets=max(
                bucketed.choose_bucket_count(size or input_bytes(df)), min_buckets
            )
        )
        target = self.at(0).table(layout, part)
        bytes_written, skewed_buckets = target.write(
            df.to(target.schema.toNullable()), layout.key
        )
        slice_bytes = bytes_written // len(slices)
        return part._replace(
            slice_bytes=slice_bytes,
            is_lopsided=bool(skewed_buckets),
            heavy=skewed_buckets,
        )

    def _changed(self, parent: Snapshot, table: str, change: Change) -> _Layout:
        df = change.rows
        layout = parent.layouts.get(table)
        if layout is None or isinstance(change, Replace):
            key_args = () if isinstance(change, Append) else (change.key, change.by)
            layout = _Layout(df.schema.jsonValue(), *key_args)
            size = getattr(change, "size", None)
            return replace(layout, base=[self.write_part(table, layout, df, size)])
        if isinstance(change, Upsert) != bool(layout.key):
            raise ValueError(
                f"{table} takes upserts if it has a key, and appends if it has none."
            )
        if layout.key and change.cleared is not None:
            tombstones = change.cleared.select(
                *layout.key, lit(True).alias(_TOMBSTONE_COLUMN)
            ).distinct()
            df = df.unionByName(tombstones, allowMissingColumns=True)
        if len(layout.recent) >= CHANGES_PER_COMPACTION:
            layout = self._compacted(parent, table, layout)
        return replace(
            layout, recent=[*layout.recent, self.write_part(table, layout, df)]
        )

    def _compacted(self, parent: Snapshot, table: str, layout: _Layout) -> _Layout:
        write = partial(self.write_part, table, layout)
        deltas = parent.read(replace(layout, base=[]), markers=True)
        if not layout.key:
            return replace(layout, base=[*layout.base, write(deltas)], recent=[])
        (oldest, *other_parts), delta_slice_bytes = layout.base, sum(
            part.slice_bytes for part in layout.recent
        )
        if delta_slice_bytes < COMPACTION_RATIO * oldest.slice_bytes:
            return replace(layout, recent=[write(deltas)])

        slice_id, *remaining_slices = oldest.slices
        in_slice = bucketed.bucket_id(layout.by, len(_SLICES)) == slice_id
        df = parent.read(
            replace(layout, base=[oldest._replace(slices=[slice_id])])
        ).where(in_slice)
        merged_part = write(
            df, len(_SLICES) * (oldest.slice_bytes + delta_slice_bytes), [slice_id]
        )
        base = [
            part
            for part in (
                oldest._replace(slices=remaining_slices),
                *other_parts,
                merged_part,
            )
            if part.slices
        ]
        return replace(layout, base=base, recent=[write(deltas.where(~in_slice))])

    def _remove_unused(self, latest_version: int) -> None:
        if self._keep is None:
            self._own_folders.clear()
            return
        retained = (
            self.at(version)
            for version in range(
                latest_version, max(latest_version - self._keep, 0), -1
            )
        )
        layouts = (
            layout for snapshot in retained for layout in snapshot.layouts.values()
        )
        in_use = {
            part.folder.split("/")[0]
            for layout in layouts
            for part in (*layout.base, *layout.recent)
        }
        for folder in self._own_folders:
            if folder.name not in in_use:
                bucketed.unregister_table(self.spark, f"{folder.path}/rows")
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in in_use
        ]
