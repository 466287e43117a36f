"""Ownership reports: current owners, customer fleets and subscription coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetdeed.functions.fields import parse_model_year
from fleetdeed.functions.records import is_live, is_owner
from fleetdeed.functions.text import cleaned, null_to_blank, trimmed
from fleetdeed.operators.joins import skew_join
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, RECORD_KEY


def get_current_owners(records: DataFrame) -> DataFrame:
    """Return each owned machine's owning customer and an array of the dealers holding that claim.

    If there are several owners, the lowest ccid is chosen and `owner_count` reports how many.
    """
    claims = (
        records.where(is_owner())
        .groupBy(*ASSET_KEY, "ccid")
        .agg(
            sort_array(collect_set("dealer_code")).alias("dealer_codes"),
            bool_or(_has_subscription()).alias("has_subscription"),
        )
    )
    owners = claims.groupBy(*ASSET_KEY).agg(
        min_by(struct("ccid", "dealer_codes", "has_subscription"), "ccid").alias(
            "owner"
        ),
        F.count("*").cast("int").alias("owner_count"),
    )
    return owners.select(
        *ASSET_KEY,
        "owner.ccid",
        "owner_count",
        "owner.dealer_codes",
        "owner.has_subscription",
    )


def with_owner(equipment: DataFrame, records: DataFrame) -> DataFrame:
    """Add the current owner to any table with `make_code`, `serial_number` and `dealer_code`.

    No rows are dropped or duplicated. The added columns are null for a machine without an owner.
    """
    join_keys = {
        "owned_make": trimmed("make_code"),
        "owned_serial": cleaned("serial_number"),
    }
    owners = get_current_owners(records).select(
        col("make_code").alias("owned_make"),
        col("serial_number").alias("owned_serial"),
        struct("ccid", "dealer_codes", "has_subscription").alias("owner"),
    )
    owner = col("owner")
    return skew_join(
        equipment.withColumns(join_keys), owners, list(join_keys), "left"
    ).select(
        *equipment.columns,
        owner.ccid.alias("owner_ccid"),
        array_join(owner.dealer_codes, ",").alias("owner_dealer_codes"),
        owner.has_subscription.alias("has_subscription"),
        array_contains(owner.dealer_codes, col("dealer_code")).alias(
            "owned_through_dealer"
        ),
    )


def with_competing_claim_count(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Add `rivals`, the number of competing owner records, to rows with a record key and `ccid`.

    Counts are pre-aggregated to avoid join fan-out: the machine's owner records, minus those of
    the same customer, minus the claim's own record if it belongs to another customer.
    """
    owner_records = records.where(is_owner())
    per_customer = owner_records.groupBy(*ASSET_KEY, "ccid").agg(
        F.count("*").alias("allies")
    )
    per_machine = per_customer.groupBy(*ASSET_KEY).agg(F.sum("allies").alias("owners"))
    stored_owners = owner_records.select(*RECORD_KEY, col("ccid").alias("stored_ccid"))

    joined = claims.join(stored_owners, RECORD_KEY, "left")
    joined = skew_join(joined, per_customer, [*ASSET_KEY, "ccid"], "left")
    joined = skew_join(joined, per_machine, ASSET_KEY, "left")
    ccid_changed = isnotnull("stored_ccid") & ~col("stored_ccid").eqNullSafe(
        col("ccid")
    )
    competing_count = (
        zeroifnull("owners") - zeroifnull("allies") - ccid_changed.cast("int")
    )
    return joined.select(*claims.columns, competing_count.alias("rivals"))


def summarize_fleets(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Summarize each customer's active machines across all dealers.

    Aggregation runs in stages (machine, make, customer) to limit skew: even a very large fleet
    reaches the final stage as one row per make.
    """
    active = records.where(col("status") == "ACTIVE")
    ownership_type = col("ownership_type")
    machines = active.groupBy("ccid", *ASSET_KEY).agg(
        bool_or(ownership_type == "OWNED").alias("owned"),
        bool_or(ownership_type.isin("RENTAL", "LEASED")).alias("hired"),
    )
    per_make = (
        machines.join(
            assets.select(*ASSET_KEY, parse_model_year().alias("year")),
            ASSET_KEY,
            "left",
        )
        .groupBy("ccid", "make_code")
        .agg(
            F.count("*").alias("machines"),
            count_if("owned").alias("owned"),
            count_if("hired").alias("hired"),
            F.sum("year").alias("year_sum"),
            F.count("year").alias("years"),
        )
    )
    totals = per_make.groupBy("ccid").agg(
        F.sum("machines").alias("asset_count"),
        F.sum("owned").alias("owned_assets"),
        F.sum("hired").alias("hired_assets"),
        min_by("make_code", struct(-col("machines"), "make_code")).alias("main_make"),
        try_divide(F.sum("year_sum"), F.sum("years")).alias("mean_model_year"),
    )
    dealer_counts = active.groupBy("ccid").agg(
        count_distinct("dealer_code").alias("dealer_count")
    )
    return totals.join(dealer_counts, "ccid").select(
        "ccid", "asset_count", "dealer_count", *totals.columns[2:]
    )


def count_records(records: DataFrame) -> DataFrame:
    """Count records and distinct customers per dealer, type and status, as load control totals."""
    return records.groupBy("dealer_code", "ownership_type", "status").agg(
        F.count("*").alias("record_count"),
        count_distinct("ccid").alias("customer_count"),
    )


def compute_subscription_coverage(records: DataFrame) -> DataFrame:
    """Compute the share of live records with a subscription per customer, dealer and network."""
    grain = (
        when(grouping("dealer_code") == 1, "network")
        .when(grouping("ccid") == 1, "dealer")
        .otherwise("customer")
    )
    has_subscription = col("has_subscription")
    counts = {
        "record_count": F.count("*"),
        "covered_count": count_if(has_subscription),
        "uncovered_count": count_if(~has_subscription),
        "unknown_count": count_if(has_subscription.isNull()),
    }
    return (
        records.where(is_live())
        .rollup("dealer_code", "ccid")
        .agg(
            grain.alias("grain"), *(count.alias(name) for name, count in counts.items())
        )
        .select(
            "grain",
            null_to_blank("dealer_code").alias("dealer_code"),
            null_to_blank("ccid").alias("ccid"),
            *counts,
            (col("covered_count") / col("record_count")).alias("coverage"),
        )
    )


def find_renewal_leads(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return owner records without a subscription, with two indicators of lead quality."""
    customer_key = ["dealer_code", "ccid"]
    covered = records.where(is_live() & _has_subscription())
    covered_machines = covered.groupBy(*ASSET_KEY).agg(
        F.count("*").alias("covering_records")
    )
    subscribers = (
        covered.where(is_owner()).groupBy(*customer_key).agg(F.count("*").alias("held"))
    )

    leads = records.where(is_owner() & ~_has_subscription())
    leads = leads.join(accounts.select(*ACCOUNT_KEY, "dcn_name"), ACCOUNT_KEY, "left")
    leads = skew_join(leads, covered_machines, ASSET_KEY, "left")
    return skew_join(leads, subscribers, customer_key, "left").select(
        *RECORD_KEY,
        "ccid",
        "dcn_name",
        isnotnull("covering_records").alias("covered_elsewhere"),
        zeroifnull("held").alias("customer_subscriptions"),
    )


def _has_subscription() -> Column:
    return col("has_subscription").eqNullSafe(True)
