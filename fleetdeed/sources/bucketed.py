"""Partitioned and bucketed Parquet tables, optimized for lookups on a single key column.

The key's hash determines both a row's partition and its bucket. Files are sorted by the key and
have a Bloom filter on it, so read cost scales with the number of keys rather than the table size:

- Small key sets are pushed down as filters, which skip partitions, row groups and pages.
- Larger key sets skip partitions at runtime through dynamic partition pruning.
- At any size, a bucketed join shuffles only the keys, not the table.

Spark reads bucketing metadata only from its catalog, so each table is registered as external.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod
from pyspark.sql.types import StructType

from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.files import Folder
from fleetdeed.sources.scratch import stored_bytes

BUCKET = "bucket_no"
# Target bucket size. Once a table reaches MAX_BUCKETS, its buckets grow instead, which bounds the
# metadata that the catalog and the planner have to track.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 8192
# Maximum number of keys inlined into a query as literals.
FEW_KEYS = 256

# A key lookup reads a row group's Bloom filter and one page per column, so both are kept small. The
# adaptive Bloom filter is sized between 1 KiB and 1 MiB to fit its row group.
_FILE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 1000,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.enabled#{by}": True,
    "parquet.bloom.filter.candidates.number#{by}": 11,
}
# A bucket, and so its table, is skewed if it exceeds this multiple of the expected bucket size.
_MAX_SKEW_RATIO = 4
_catalog_lock = Lock()


def choose_bucket_count(size: int) -> int:
    """Return a power-of-two bucket count for a table of `size` bytes."""
    return min(1 << (size // BUCKET_BYTES).bit_length(), MAX_BUCKETS)


def bucket_id(key: str, buckets: int) -> Column:
    """Return the bucket ID of a key column, matching Spark's own bucket assignment."""
    return pmod(F.hash(key), buckets)


def unregister_table(spark: SparkSession, path: str) -> None:
    """Drop a table from the catalog if it is registered, leaving its data files in place."""
    spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(spark, path)}")


def _catalog_name(spark: SparkSession, path: str) -> str:
    identity = f"{spark.sparkContext.applicationId} {path}"
    return f"fleetdeed_{sha256(identity.encode()).hexdigest()[:32]}"


class LookupKeys:
    """The distinct non-null values of a column, reusable as lookup keys across tables."""

    def __init__(self, rows: DataFrame, column: str, are_distinct: bool = False):
        values = rows.select(column).dropna()
        self.values = values if are_distinct else values.distinct()
        self._bytes = stored_bytes(self.values)
        # Collect through Arrow so that timestamps stay unambiguous in any local time zone.
        sample = (
            self.values.select(column, F.hash(column)).limit(FEW_KEYS + 1).toArrow()
        )
        self._hashes = dict(zip(*sample.to_pydict().values()))
        self.listed = list(self._hashes) if len(self._hashes) <= FEW_KEYS else None

    def dealt(self, buckets: int) -> DataFrame:
        """Repartition the keys to one partition per bucket, unless Spark will broadcast them."""
        if self._fit_a_broadcast():
            return self.values
        return self.values.repartition(buckets, *self.values.columns)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter an unbucketed table to these keys, unless that would require a shuffle."""
        (column,) = self.values.columns
        if self.listed is not None:
            return rows.where(col(column).isin(self.listed))
        return (
            rows.join(self.values, column, "left_semi")
            if self._fit_a_broadcast()
            else rows
        )

    def known_buckets(self, buckets: int) -> set[int]:
        """Return the bucket IDs of all keys if they are `listed`, otherwise of a sample."""
        return {key_hash % buckets for key_hash in self._hashes.values()}

    def _fit_a_broadcast(self) -> bool:
        return (
            self._bytes <= self.values.sparkSession._jconf.autoBroadcastJoinThreshold()
        )


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table stored at `path` and bucketed on the column `by`."""

    spark: SparkSession
    path: str
    schema: StructType
    by: str
    buckets: int

    def write(self, rows: DataFrame, order: Sequence[str]) -> tuple[int, list[int]]:
        """Write the table sorted by `by` and `order`; return its byte size and skewed bucket IDs.

        Rebalancing spreads a hot key across multiple tasks, each of which writes its own file.
        """
        order = list(dict.fromkeys([self.by, *order]))
        bucketed_df = rows.select(
            *self.schema.names, bucket_id(self.by, self.buckets).alias(BUCKET)
        )
        options = {
            name.format(by=self.by): value for name, value in _FILE_OPTIONS.items()
        }
        writer = bucketed_df.hint("rebalance", BUCKET).write.options(**options)
        writer = (
            writer.partitionBy(BUCKET).bucketBy(self.buckets, self.by).sortBy(*order)
        )
        folder = Folder(self.spark, self.path)
        writer.saveAsTable(self._name(), "parquet", path=folder.full_path())

        partition_dirs = (name for name in folder.names() if name.startswith(BUCKET))
        bucket_sizes = {
            int(name.partition("=")[2]): folder.size(name) for name in partition_dirs
        }
        total_bytes = sum(bucket_sizes.values())
        skew_limit = _MAX_SKEW_RATIO * max(total_bytes / self.buckets, BUCKET_BYTES)
        return total_bytes, sorted(
            bucket for bucket, size in bucket_sizes.items() if size > skew_limit
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the `BUCKET` column.

        A redundant predicate ties `BUCKET` to the key. Any filter that equates the key with a
        literal, including in SQL, then lets Spark prune to that bucket's partition.
        """
        with _catalog_lock:
            if not self.spark.catalog.tableExists(self._name()):
                self._register()
        rows = self.spark.table(self._name())
        return rows.where(col(BUCKET) == bucket_id(self.by, self.buckets))

    def having(self, keys: LookupKeys, heavy: Sequence[int] = ()) -> DataFrame:
        """Return the rows that match `keys`.

        Spark can't split a bucket in a join, so the skewed buckets in `heavy` bypass the bucketed
        join and rely on AQE to broadcast the keys or split the hot key.
        """
        rows = self.rows()
        known_buckets = keys.known_buckets(self.buckets)
        if keys.listed is not None:
            return rows.where(
                col(BUCKET).isin(known_buckets) & col(self.by).isin(keys.listed)
            )
        is_skewed = col(BUCKET).isin(list(heavy))
        unskewed_df = rows.where(~is_skewed) if heavy else rows
        if len(known_buckets) < self.buckets:
            # Dynamic partition pruning needs a filter on the other join side, even a no-op one.
            bucket = bucket_id(self.by, self.buckets).alias(BUCKET)
            key_buckets = (
                keys.values.select(bucket).distinct().where(col(BUCKET) < self.buckets)
            )
            unskewed_df = unskewed_df.join(broadcast(key_buckets), BUCKET, "left_semi")
        matched_df = unskewed_df.join(keys.dealt(self.buckets), self.by, "left_semi")
        hot_keys = keys.values.where(bucket_id(self.by, self.buckets).isin(list(heavy)))
        if not heavy or hot_keys.isEmpty():
            return matched_df
        # Skip the pruning join here, or each skewed bucket would be read by a single task.
        return matched_df.unionByName(
            skew_join(rows.where(is_skewed), hot_keys, [self.by], "left_semi")
        )

    def _name(self) -> str:
        return _catalog_name(self.spark, self.path)

    def _register(self) -> None:
        """Register a table written by another application in the catalog."""
        self.spark.sql(
            f"""CREATE TABLE {self._name()} ({self.schema.toNullable().toDDL()}, {BUCKET} int)
                USING parquet PARTITIONED BY ({BUCKET})
                CLUSTERED BY ({self.by}) INTO {self.buckets} BUCKETS LOCATION :path""",
            {"path": Folder(self.spark, self.path).full_path()},
        )
        try:
            self.spark.catalog.recoverPartitions(self._name())
        except Exception:
            # A table registered without its partitions would read as empty.
            unregister_table(self.spark, self.path)
            raise
