"""Data quality checks for registry invariants and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fleetdeed.functions.records import is_live, is_pending_transfer, is_owner
from fleetdeed.registry import MasterData
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, RECORD_KEY


def find_invariant_violations(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Find assets with multiple owners or open requests, orphaned claims, or duplicate keys."""
    pending_records = records.where(col("status") == "PENDING").groupBy(*RECORD_KEY)
    claimant_renames = {"to_dealer_code": "dealer_code", "to_dcn": "dcn"}
    open_requests = (
        requests.where(is_pending_transfer())
        .withColumnsRenamed(claimant_renames)
        .groupBy(*RECORD_KEY)
    )
    request_count = col("requests")
    claims = (
        pending_records.agg(count("*").alias("pending"))
        .join(open_requests.agg(count("*").alias("requests")), RECORD_KEY, "full")
        .groupBy(*ASSET_KEY)
        .agg(
            F.sum(request_count).alias("requests"),
            F.sum(when(isnull("pending"), request_count)).alias("lone_requests"),
            F.sum(when(request_count.isNull(), col("pending"))).alias("lone_records"),
        )
    )
    duplicate_keys = (
        records.groupBy(*RECORD_KEY)
        .count()
        .where(col("count") > 1)
        .groupBy(*ASSET_KEY)
        .agg(count("*").alias("repeated_keys"))
    )
    owner_count = col("owners")
    violation_counts = {
        "MULTIPLE_OWNERS": when(owner_count > 1, owner_count),
        "MULTIPLE_OPEN_REQUESTS": when(request_count > 1, request_count),
        "REQUEST_WITHOUT_RECORD": col("lone_requests"),
        "PENDING_WITHOUT_REQUEST": col("lone_records"),
        "REQUEST_WITHOUT_OWNER": when(owner_count.isNull(), request_count),
        "DUPLICATE_KEY": col("repeated_keys"),
    }
    return (
        records.where(is_owner())
        .groupBy(*ASSET_KEY)
        .agg(count_distinct("ccid").alias("owners"))
        .join(claims, ASSET_KEY, "full")
        .join(duplicate_keys, ASSET_KEY, "full")
        .unpivot(
            ASSET_KEY, _alias_columns(violation_counts), "breach", "offender_count"
        )
        .where(col("offender_count") > 0)
    )


def find_broken_references(
    records: DataFrame, assets: DataFrame, master: MasterData
) -> DataFrame:
    """Find live records with a missing reference, a closed account or a customer mismatch."""
    accounts = master.accounts.select(
        *ACCOUNT_KEY, struct("is_active", "ccid").alias("account")
    )
    joined = records.where(is_live()).join(accounts, ACCOUNT_KEY, "left")
    for flag_name, table, join_key in (
        ("has_asset", assets, ASSET_KEY),
        ("has_make", master.makes, ["make_code"]),
        ("has_dealer", master.dealers, ["dealer_code"]),
    ):
        joined = joined.join(
            table.select(*join_key, lit(True).alias(flag_name)), join_key, "left"
        )

    account = col("account")
    checks = {
        "NO_ASSET": isnull("has_asset"),
        "NO_MAKE": isnull("has_make"),
        "NO_DEALER": isnull("has_dealer"),
        "NO_ACCOUNT": account.isNull(),
        "CLOSED_ACCOUNT": ~account.is_active,
        "CUSTOMER_MISMATCH": account.isNotNull()
        & ~account.ccid.eqNullSafe(col("ccid")),
    }
    check_results = joined.unpivot(
        RECORD_KEY, _alias_columns(checks), "problem", "applies"
    )
    return check_results.where("applies").drop("applies")


def find_ambiguous_serials(records: DataFrame) -> DataFrame:
    """Find serials that match multiple assets, either across makes or through case variants."""
    live_records = records.where(is_live()).withColumn(
        "serial_key", lower("serial_number")
    )
    ambiguous_serials = (
        live_records.groupBy("serial_key", "make_code")
        .agg(count_distinct("serial_number").alias("spellings"))
        .groupBy("serial_key")
        .agg(
            F.sum("spellings").alias("asset_count"),
            array_join(sort_array(collect_list("make_code")), ",").alias("make_codes"),
            (F.max("spellings") > 1).alias("has_case_twins"),
        )
        .where(col("asset_count") > 1)
    )
    owner_counts = (
        live_records.where(is_owner())
        .groupBy("serial_key")
        .agg(count_distinct("ccid").alias("n"))
    )
    return ambiguous_serials.join(owner_counts, "serial_key", "left").select(
        *ambiguous_serials.columns, zeroifnull("n").alias("owner_count")
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(label) for label, column in columns.items()]
