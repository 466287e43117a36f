"""Containers for the master data and registry tables used by most jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetdeed.sources.bucketed import LookupKeys
from fleetdeed.sources.scratch import input_bytes, materialize, stored_bytes

# An input is small if the assets table has over this many bytes (about 100 assets) per input row.
ASSET_BYTES_PER_ROW = 1200


@dataclass(frozen=True)
class MasterData:
    """Manufacturers, dealers and customer accounts. Commands never change them."""

    makes: DataFrame
    dealers: DataFrame
    accounts: DataFrame

    def near(self, df: DataFrame) -> "MasterData":
        """Prune master data to what is needed to validate or enrich `df`, given a normalized `dcn`.

        Both operations outer-join the accounts table, which shuffles all of it even for a single
        row, unless it is small enough to broadcast. If `df` is larger than the accounts table,
        that shuffle is cheaper than another scan of `df`, so pruning is skipped.
        """
        broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
        if stored_bytes(self.accounts) <= max(broadcast_threshold, input_bytes(df)):
            return self
        # Materialize the keys so their size statistics are accurate even if `df` comes from a join.
        customer_numbers = materialize(df.select("dcn").distinct())
        return replace(
            self, accounts=LookupKeys(customer_numbers, "dcn").narrow(self.accounts)
        )


@dataclass(frozen=True)
class Registry:
    """Assets, ownership records and transfer requests: the tables that commands change.

    `generation` counts the merges since the tables were loaded. Requests are identified and
    ordered by the generation that opened them and their `request_no`: the transfer id of a loaded
    request, or the `seq` of the command that opened it.
    """

    assets: DataFrame
    records: DataFrame
    requests: DataFrame
    generation: int = 0

    @classmethod
    def load(
        cls, assets: DataFrame, records: DataFrame, requests: DataFrame
    ) -> "Registry":
        """Create a registry from the raw input tables."""
        null_seq = lit(None).cast("bigint")
        tracked_requests = requests.withColumns(
            {
                "generation": lit(0),
                "request_no": col("transfer_id"),
                "opened_seq": null_seq,
                "closed_seq": null_seq,
            }
        )
        return cls(assets, records, tracked_requests)

    def dwarfs(self, row_count: int) -> bool:
        """Return whether there are so few keys or commands that filtering by key beats a shuffle.

        This only selects a query plan and never affects results, so file size is a sufficient proxy.
        """
        return 0 < row_count * ASSET_BYTES_PER_ROW < stored_bytes(self.assets)


@dataclass(frozen=True)
class Patch:
    """The changes that a batch of commands makes to a stored registry.

    Attributes:
        before: The materialized prior state: the assets, claims and open requests for the commands'
            serial numbers, and the records that the commands target.
        changed: The inserted or updated assets and records, plus those requests and any new ones.
    """

    before: Registry
    changed: Registry
