"""Reports on merge results for command senders and registry auditors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from fleetdeed.functions.records import change_kind, is_owner
from fleetdeed.functions.text import concat_matching_labels, first_matching_label
from fleetdeed.operators.merge.effects import get_accepted_upserts, get_record_changes
from fleetdeed.operators.validation import filter_invalid, status_code
from fleetdeed.schemas import (
    ASSET_KEY,
    METADATA_FIELDS,
    NAME_FIELDS,
    RECORD_KEY,
    RECORD_STATE,
)


def outcomes(
    checked: DataFrame, effects: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return exactly one outcome per checked command: its validation error or its replay result."""
    combined = filter_invalid(checked).unionByName(effects, allowMissingColumns=True)
    return combined.select(
        *passthrough_cols,
        "outcome",
        status_code().alias("status_code"),
        "record_status",
        "error_code",
    )


def outcome_counts() -> list[Column]:
    """Return aggregates over `outcomes`: the total, per-outcome and pending claim counts."""
    outcome = col("outcome")
    return [
        count(outcome).alias("processed_rows"),
        count_if(outcome == "OK").alias("ok_rows"),
        count_if(outcome == "FAILED").alias("failed_rows"),
        count_if(outcome == "SKIPPED").alias("skipped_rows"),
        count_if(col("record_status") == "PENDING").alias("pending_rows"),
    ]


def expired_count() -> Column:
    """Return the number of records that a command expired."""
    return size(F.filter("changed_records", lambda record: record.status == "EXPIRED"))


def decided_transfer_id() -> Column:
    """Return the transfer ID of the request a command closed, or null if a command opened it."""
    request = get("closed_requests", 0)
    return when(request.generation == 0, request.request_no)


def explain_applied_rules(effects: DataFrame) -> DataFrame:
    """Report each valid command's applied rule, challenged dealer and expired record count."""
    op = col("op")
    target = get("changed_records", 0)
    rule = first_matching_label(
        {
            "REFUSED": isnotnull("error_code"),
            "TRANSFER_APPROVED": (op == "TRANSFER") & (col("decision") == "APPROVED"),
            "TRANSFER_REJECTED": op == "TRANSFER",
            "CLAIM_WITHDRAWN": (op == "EXPIRE") & (col("previous_status") == "PENDING"),
            "EXPIRED": op == "EXPIRE",
            "COEXISTS": target.ownership_type != "OWNED",
            "CROSS_DEALER": col("record_status") == "PENDING",
            "SAME_DEALER": expired_count() > 0,
            "UNCONTESTED": lit(True),
        }
    )
    wrote_target = isnotnull("record_status")
    return effects.select(
        "seq",
        "op",
        *ASSET_KEY,
        "dealer_code",
        rule.alias("rule"),
        when(wrote_target, change_kind(col("previous_status"))).alias("change_kind"),
        "error_code",
        "challenged_dealer",
        expired_count().alias("expired_records"),
        size("closed_requests").alias("closed_requests"),
    )


def with_ignored_update_count(assets: DataFrame, effects: DataFrame) -> DataFrame:
    """Return each machine's metadata with the number of updates ignored as unauthorized."""
    has_metadata = coalesce(*METADATA_FIELDS).isNotNull()
    ignored_updates = get_accepted_upserts(effects).where(
        has_metadata & ~col("may_edit_asset")
    )
    return assets.join(
        ignored_updates.groupBy(*ASSET_KEY).count(), ASSET_KEY, "left"
    ).select(*ASSET_KEY, *METADATA_FIELDS, zeroifnull("count").alias("ignored_updates"))


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return records inserted or updated from `before` to `after`, with `old` and `new` values."""
    fields = [*RECORD_STATE, *NAME_FIELDS]
    old, new = col("old"), col("new")
    changed_fields = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in fields}
    )
    return (
        after.select(*RECORD_KEY, struct(*fields).alias("new"))
        .join(
            before.select(*RECORD_KEY, struct(*fields).alias("old")), RECORD_KEY, "left"
        )
        .where(changed_fields != "")
        .select(
            *RECORD_KEY,
            when(old.isNull(), "INSERT").otherwise("UPDATE").alias("change_kind"),
            changed_fields.alias("changed_fields"),
            old.status.alias("old_status"),
            new.status.alias("new_status"),
            "old",
            "new",
        )
    )


def build_ownership_periods(records: DataFrame, effects: DataFrame) -> DataFrame:
    """Return each record's continuous ownership periods, starting from the stored `records`.

    The change that ends a period carries the seq that started it, so starts and ends join on a
    unique key without sorting any record's history.
    """
    changes = get_record_changes(effects).withColumnRenamed("owned_since", "from_seq")
    was_owning = col("was_owning")
    period_starts = changes.where(is_owner() & ~was_owning).select(
        *RECORD_KEY, "ccid", "from_seq", col("ts").alias("from_ts")
    )
    stored_owners = records.where(is_owner()).select(*RECORD_KEY, "ccid")
    period_ends = changes.where(was_owning & ~is_owner()).select(
        *RECORD_KEY, "from_seq", col("seq").alias("to_seq"), col("ts").alias("to_ts")
    )
    period_key = {"as_stored": isnull("from_seq"), "start": zeroifnull("from_seq")}
    return (
        period_starts.unionByName(stored_owners, allowMissingColumns=True)
        .withColumns(period_key)
        .join(
            period_ends.withColumns(period_key).drop("from_seq"),
            [*RECORD_KEY, *period_key],
            "left",
        )
        .select(*RECORD_KEY, "ccid", "from_seq", "to_seq", "from_ts", "to_ts")
    )
