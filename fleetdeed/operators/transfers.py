"""Reports on transfer requests for the requesting and owning dealers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from fleetdeed.functions.records import is_pending_transfer, is_owner
from fleetdeed.functions.text import null_to_blank
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import running
from fleetdeed.schemas import ASSET_KEY

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400
_DEALER_PAIR = ["from_dealer_code", "to_dealer_code"]


def is_decided() -> Column:
    """Return whether the owning dealer has approved or rejected a request."""
    return col("request_state").isin("APPROVED", "REJECTED")


def inbox(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each open request once as SENT, and once as RECEIVED per dealer that can approve it.

    The claimant's customer number is visible only to the claimant's own dealer.
    """
    pending = requests.where(is_pending_transfer())
    approvers = records.where(is_owner()).select(*ASSET_KEY, "dealer_code").distinct()
    sent = pending.withColumns(
        {"side": lit("SENT"), "dealer_code": col("to_dealer_code")}
    )
    received = pending.join(approvers, ASSET_KEY).withColumn("side", lit("RECEIVED"))
    visible_dcn = when(col("dealer_code") == col("to_dealer_code"), col("to_dcn"))
    return sent.unionByName(received).withColumn("to_dcn", visible_dcn)


def build_inbox_aging(
    requests: DataFrame, records: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return the `inbox` with each request's claimant name and age in UTC calendar days."""
    claimants = accounts.select(
        col("dealer_code").alias("to_dealer_code"),
        col("dcn").alias("to_dcn"),
        col("dcn_name").alias("claimant_name"),
    )
    opened_epoch_day = floor(unix_seconds("opened_at") / _SECONDS_PER_DAY)
    return inbox(
        requests.join(claimants, ["to_dealer_code", "to_dcn"], "left"), records
    ).select(
        "transfer_id",
        *ASSET_KEY,
        "side",
        "dealer_code",
        "to_dealer_code",
        "to_dcn",
        "claimant_name",
        (unix_date(lit(as_of)) - opened_epoch_day).cast("int").alias("days_open"),
    )


def summarize_transfer_flows(requests: DataFrame) -> DataFrame:
    """Compute request volume, approval rate and exact median decision time per dealer pair."""
    requests = requests.withColumns(
        {
            "from_dealer_code": null_to_blank("from_dealer_code"),
            "wait": when(
                is_decided(), unix_micros("closed_at") - unix_micros("opened_at")
            ),
        }
    )
    state = col("request_state")
    approved_count = count_if(state == "APPROVED")
    counts = requests.groupBy(*_DEALER_PAIR).agg(
        count("*").alias("request_count"),
        count_if(is_pending_transfer()).alias("open_count"),
        approved_count.alias("approved_count"),
        count_if(state == "REJECTED").alias("rejected_count"),
        count_if(state == "CANCELLED").alias("cancelled_count"),
        try_divide(approved_count, count_if(is_decided())).alias("approval_rate"),
    )
    return counts.join(
        _compute_median_hours(requests.where(isnotnull("wait"))), _DEALER_PAIR, "left"
    )


def _compute_median_hours(decided_requests: DataFrame) -> DataFrame:
    """Compute the median wait by rank, as Spark's built-in median holds a whole group in memory."""
    group_sizes = decided_requests.groupBy(*_DEALER_PAIR).agg(count("*").alias("size"))
    wait_counts = decided_requests.groupBy(*_DEALER_PAIR, "wait").count()
    ranked = running(wait_counts, _DEALER_PAIR, ["wait"], up_to=(F.sum, col("count")))
    cumulative_count = col("up_to")
    midpoint = col("size") / 2
    return (
        skew_join(ranked, group_sizes, _DEALER_PAIR)
        .where(midpoint.between(cumulative_count - col("count"), cumulative_count))
        .groupBy(*_DEALER_PAIR)
        .agg((avg("wait") / _MICROS_PER_HOUR).alias("median_hours"))
    )
