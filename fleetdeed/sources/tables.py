"""Read input tables from a data folder."""

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, raise_error

from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import TABLE_SCHEMAS
from fleetdeed.sources.files import Folder
from fleetdeed.sources.registry_store import registry_store, read_stored_registry
from fleetdeed.sources.snapshots import Snapshot

_REGISTRY_TABLES = {
    "assets": "assets",
    "ownership_records": "records",
    "transfer_requests": "requests",
}
_MASTER_TABLES = ("makes", "dealers", "dealer_customers")


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<table>.parquet` (a file or directory) with its declared schema.

    If the folder contains committed registry snapshots, the three registry tables are read from
    the latest one instead, so jobs see the changes from any merge that wrote to this folder.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        if table in _REGISTRY_TABLES and self._snapshot.version:
            return self._snapshot[_REGISTRY_TABLES[table]]
        path = f"{self.folder}/{table}.parquet"
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)

    def registry(self) -> Registry:
        """Load the assets, ownership records and transfer requests."""
        if self._snapshot.version:
            return read_stored_registry(self._snapshot)
        return Registry.load(*map(self._if_needed, _REGISTRY_TABLES))

    def master(self) -> MasterData:
        """Load the manufacturers, dealers and customer accounts."""
        return MasterData(*map(self._if_needed, _MASTER_TABLES))

    def stamp(self) -> str:
        """Return a short fingerprint that changes whenever the registry or master data changes."""
        folder = Folder(self.spark, self.folder)
        names = (f"{table}.parquet" for table in (*_REGISTRY_TABLES, *_MASTER_TABLES))
        file_stats = [
            (folder.size(name), folder.modified(name))
            for name in names
            if folder.has(name)
        ]
        return sha256(
            repr((folder.uri(), self._snapshot.version, file_stats)).encode()
        ).hexdigest()[:16]

    @cached_property
    def _snapshot(self) -> Snapshot:
        return registry_store(self.spark, self.folder).latest()

    def _if_needed(self, table: str) -> DataFrame:
        """Return the table or, if it is missing, a placeholder that fails only when evaluated."""
        if Folder(self.spark, self.folder).has(f"{table}.parquet"):
            return self[table]
        error_expr = raise_error(lit(f"{self.folder} has no table {table}"))
        schema = f"array<struct<{TABLE_SCHEMAS[table]}>>"
        return self.spark.range(1).select(inline(error_expr.cast(schema)))
