"""Dealers' own equipment journals, and how they drift from the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lower,
    split,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StructType

from fleetdeed.functions.records import is_live
from fleetdeed.functions.text import concat_matching_labels, clean_field, trimmed
from fleetdeed.operators.owners import with_competing_claim_count
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, RECORD_KEY, TABLE_SCHEMAS
from fleetdeed.sources.scratch import materialize

COMPARED_FIELDS = ["ownership_type", "model", "model_year"]
UPSERT_MOVEMENTS = ("SALE", "DELIVERY", "CORRECTION")
EXPIRE_MOVEMENT = "RETURN"


def find_incomplete_entries(ledger: DataFrame) -> DataFrame:
    """The entries, as written, that lack a make, a serial or a customer number."""
    return ledger.where(~_has_complete_key()).distinct()


def normalize_entries(ledger: DataFrame) -> DataFrame:
    """The entries that name a whole record key, in the registry's spelling."""
    fields = {name: clean_field(name) for name in (*ASSET_KEY, "dcn", *COMPARED_FIELDS)}
    fields["ownership_type"] = upper(fields["ownership_type"])
    return (
        ledger.where(_has_complete_key())
        .withColumns(
            fields | {"is_held": ~_normalized_movement().eqNullSafe(EXPIRE_MOVEMENT)}
        )
        .select(*RECORD_KEY, "booked_at", "entry_id", "is_held", *COMPARED_FIELDS)
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """The last-booked of `tidy_entries` for each record key. Repeats and arrival don't matter."""
    entry = struct("booked_at", "entry_id", "is_held", *COMPARED_FIELDS)
    latest = entries.groupBy(*RECORD_KEY).agg(F.max(entry).alias("entry"))
    return latest.select(*RECORD_KEY, "entry.*")


def get_current_positions(ledger: DataFrame) -> DataFrame:
    """The machines that dealers believe their customers hold now."""
    held = get_latest_entries(normalize_entries(ledger)).where("is_held")
    return held.select(*RECORD_KEY, "entry_id", *COMPARED_FIELDS)


def get_registered_fields(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Each live record's key and, as `registered`, the fields that journals are compared on."""
    return (
        records.where(is_live())
        .join(assets, ASSET_KEY, "left")
        .select(*RECORD_KEY, struct(*COMPARED_FIELDS).alias("registered"))
    )


def compare_positions(held: DataFrame, registered: DataFrame) -> DataFrame:
    """Pair positions with `registered_fields` by key, adding `verdict` and `differing_fields`."""

    def differs(name: str) -> Column:
        ours = trimmed(name)
        theirs = trimmed(col("registered")[name])
        return ~lower(ours).eqNullSafe(lower(theirs))

    on_both_sides = isnotnull("entry_id") & isnotnull("registered")
    differing = concat_matching_labels(
        {name: on_both_sides & differs(name) for name in COMPARED_FIELDS}
    )
    verdict = (
        when(isnull("registered"), "LEDGER_ONLY")
        .when(isnull("entry_id"), "REGISTRY_ONLY")
        .when(col("differing_fields") != "", "DIFFERS")
        .otherwise("MATCH")
    )
    return (
        held.join(registered, RECORD_KEY, "full")
        .withColumn("differing_fields", differing)
        .withColumn("verdict", verdict)
        .drop("registered")
    )


def reconcile_positions(
    ledger: DataFrame, records: DataFrame, assets: DataFrame
) -> DataFrame:
    """`compare` the journals' positions with the records of the dealers that keep a journal."""
    # Written down, the dealers are seen to be few, and the records aren't shuffled to meet them.
    dealers = materialize(ledger.select("dealer_code").distinct())
    their_records = records.join(dealers, "dealer_code", "left_semi")
    return compare_positions(
        get_current_positions(ledger), get_registered_fields(their_records, assets)
    )


def propose_commands(
    compared: DataFrame, records: DataFrame, accounts: DataFrame
) -> DataFrame:
    """The commands that would bring the registry in line with the journals."""
    verdict = col("verdict")
    differing = split("differing_fields", ",")
    to_send = {
        name: when(
            (verdict == "LEDGER_ONLY") | array_contains(differing, name), col(name)
        )
        for name in COMPARED_FIELDS
    }
    sends_something = coalesce(*COMPARED_FIELDS).isNotNull()
    proposed = (
        compared.withColumns(to_send)
        .where(verdict.isin("LEDGER_ONLY", "REGISTRY_ONLY") | sends_something)
        .withColumn(
            "op", when(verdict == "REGISTRY_ONLY", "EXPIRE").otherwise("UPSERT")
        )
        .join(accounts.select(*ACCOUNT_KEY, "ccid"), ACCOUNT_KEY, "left")
    )
    challenges = col("ownership_type").eqNullSafe("OWNED") & (col("rivals") > 0)
    return with_competing_claim_count(proposed, records).select(
        *RECORD_KEY, "op", *COMPARED_FIELDS, challenges.alias("challenges_owner")
    )


def to_raw_commands(rows: DataFrame, *carried: str) -> DataFrame:
    """Rows with `dealer_code` and some command fields, in all the columns of a raw command."""
    fields = StructType.fromDDL(TABLE_SCHEMAS["commands"]).fields
    schema = StructType(fields + [rows.schema[name] for name in carried])
    return rows.withColumnRenamed("dealer_code", "party_number").to(schema)


def entries_to_commands(ledger: DataFrame) -> DataFrame:
    """Each journal entry as a raw command; an unknown movement has no `op`."""
    adds = _normalized_movement().isin(*UPSERT_MOVEMENTS)
    ends = _normalized_movement() == EXPIRE_MOVEMENT
    op = when(adds, "UPSERT").when(ends, "EXPIRE")
    return to_raw_commands(
        ledger.withColumns({"seq": col("entry_id"), "ts": col("booked_at"), "op": op})
    )


def _normalized_movement() -> Column:
    return upper(trimmed("movement"))


def _has_complete_key() -> Column:
    make, serial, dcn = (clean_field(name).isNotNull() for name in (*ASSET_KEY, "dcn"))
    return make & serial & dcn
