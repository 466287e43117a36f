"""Reports and audits on the stored registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from fleetdeed.operators import audits, matching, owners, sketches, transfers
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.tables import Tables

# Default reference date for request aging, fixed so that reruns are deterministic.
DEFAULT_AS_OF = date(2025, 1, 1)


def current_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer that owns each asset and the dealers that record this ownership."""
    current_owners = owners.get_current_owners(_records(spark, data_dir))
    return current_owners.withColumn("dealer_codes", array_join("dealer_codes", ","))


def customer_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's fleet across dealers: size, terms, top make and average year."""
    tables = Tables(spark, data_dir)
    return owners.summarize_fleets(tables["ownership_records"], tables["assets"])


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of live records with a subscription by customer, by dealer and overall."""
    return owners.compute_subscription_coverage(_records(spark, data_dir))


def subscription_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owned assets without a subscription as leads for their dealers."""
    tables = Tables(spark, data_dir)
    return owners.find_renewal_leads(
        tables["ownership_records"], tables["dealer_customers"]
    )


def transfer_inbox(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each dealer's open outgoing and incoming transfer requests with their age."""
    tables = Tables(spark, data_dir)
    return transfers.build_inbox_aging(
        tables["transfer_requests"],
        tables["ownership_records"],
        tables["dealer_customers"],
        as_of,
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfer requests, approvals and turnaround time per dealer pair."""
    return transfers.summarize_transfer_flows(
        Tables(spark, data_dir)["transfer_requests"]
    )


def audit_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that violate the single-owner and single-open-request invariants."""
    tables = Tables(spark, data_dir)
    return audits.find_invariant_violations(
        tables["ownership_records"], tables["transfer_requests"]
    )


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live records that reference missing, closed or conflicting master data."""
    tables = Tables(spark, data_dir)
    return audits.find_broken_references(
        tables["ownership_records"], tables["assets"], tables.master()
    )


def ambiguous_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers whose lookup returns records for multiple assets."""
    return audits.find_ambiguous_serials(_records(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate customer ids, which would cause spurious ownership conflicts."""
    return matching.group_linked_customers(Tables(spark, data_dir)["dealer_customers"])


def approx_dealer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct assets and customers per dealer from stored, mergeable sketches."""
    reach_sketches = sketches.build_reach_sketches(_records(spark, data_dir))
    return sketches.estimate_reach(
        ResultFolder(spark, output_dir).store("Reach Sketches", reach_sketches)
    )


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-dealer quantiles of the row count returned by a customer number lookup."""
    return sketches.estimate_account_size_quantiles(_records(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["ownership_records"]
