"""Enrich and mask stored ownership records to build the dealer-facing view."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fleetdeed.functions.records import (
    PUBLISHED_PATHS,
    display_name,
    is_live,
    visible_dcn,
)
from fleetdeed.functions.text import blank_to_null
from fleetdeed.operators.joins import semi_join
from fleetdeed.registry import MasterData
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, METADATA_FIELDS, NAME_FIELDS


def live_records(records: DataFrame) -> DataFrame:
    """Return the searchable records, with their display name as `asset_name`."""
    return (
        records.where(is_live())
        .withColumn("asset_name", display_name())
        .drop(*NAME_FIELDS)
    )


def enrich_records(rows: DataFrame, assets: DataFrame, master: MasterData) -> DataFrame:
    """Add machine, make, dealer and account details to rows that hold a live record.

    No rows are dropped or duplicated. Callers filter before enriching, so that the joins run only
    on the requested records.
    """
    machines = assets.select(*ASSET_KEY, *METADATA_FIELDS)
    # Put the serial number first: sorting is fastest with a high-cardinality leading join key.
    return with_names(
        rows.join(machines, ["serial_number", "make_code"], "left"), master
    )


def with_names(rows: DataFrame, master: MasterData) -> DataFrame:
    """Add the names of each record's account, customer, make and dealer."""
    accounts = master.accounts.select(*ACCOUNT_KEY, "dcn_name", "ccid_name")
    return (
        rows.join(accounts, ["dcn", "dealer_code"], "left")
        .join(master.makes.select("make_code", "make_name"), "make_code", "left")
        .join(
            master.dealers.select("dealer_code", "dealer_name"), "dealer_code", "left"
        )
    )


def prune_dimensions(
    records: DataFrame, assets: DataFrame, master: MasterData
) -> tuple[DataFrame, MasterData]:
    """Filter assets and accounts to those needed to enrich a small, materialized set of records.

    An outer join can't broadcast its preserved side, and would shuffle both tables in full.
    """
    accounts = semi_join(master.accounts, records, ACCOUNT_KEY)
    return semi_join(assets, records, ASSET_KEY), replace(master, accounts=accounts)


def enrich_for_viewer(
    viewer: Column, rows: DataFrame, assets: DataFrame, master: MasterData
) -> DataFrame:
    """Enrich records for the dealer `viewer`, masking other dealers' customer numbers as null."""
    return enrich_records(rows, assets, master).withColumn("dcn", visible_dcn(viewer))


def build_published_records(
    dealer_code: str, records: DataFrame, assets: DataFrame, master: MasterData
) -> DataFrame:
    """Build one dealer's view of all live records, with null for missing, empty and masked text."""
    enriched = enrich_for_viewer(
        lit(dealer_code), live_records(records), assets, master
    )
    text_fields = [name for name in PUBLISHED_PATHS if name != "has_subscription"]
    return enriched.select(
        *(blank_to_null(name).alias(name) for name in text_fields), "has_subscription"
    )
