"""Propagate make, dealer and customer name changes to the stored lookup table.

Commands refresh only the rows they touch, while master data changes independently of commands.
This module compares the table's denormalized names with the current master data and rewrites only
the rows that have an outdated name.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from fleetdeed.functions.text import null_to_blank
from fleetdeed.operators.joins import semi_join
from fleetdeed.operators.records import with_names
from fleetdeed.registry import MasterData
from fleetdeed.schemas import ACCOUNT_KEY
from fleetdeed.sources.lookup_table import LookupTable, build_lookup_upserts
from fleetdeed.sources.scratch import materialize, temporary_tables
from fleetdeed.sources.snapshots import Append, SnapshotStore

# Audit table of all name changes, each with the snapshot version that applied it.
NAME_CHANGES_TABLE = "name_changes"

_MAKE_KEY = ["make_code"]
_DEALER_KEY = ["dealer_code"]
_ACCOUNT_NAME_COLUMNS = ["dcn_name", "ccid_name"]


def find_outdated_names(table: LookupTable, master: MasterData) -> DataFrame:
    """Return each stored name that differs from the master data, with its count of `records`.

    `field` is the name's column. Of `make_code`, `dealer_code` and `dcn`, those outside the named
    entity's key are null. The name is '' if it is missing or the entity itself doesn't exist.
    Records are aggregated before the join, so a large fleet costs no more than a single asset.
    """
    compare = partial(_compare_names, table.records("dcn"))
    comparisons = [
        compare(master.makes, _MAKE_KEY, ["make_name"]),
        compare(master.dealers, _DEALER_KEY, ["dealer_name"]),
        compare(master.accounts, ACCOUNT_KEY, _ACCOUNT_NAME_COLUMNS),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), comparisons)
        .where(col("old_name") != col("new_name"))
        .groupBy("field", "make_code", "dealer_code", "dcn", "old_name", "new_name")
        .agg(F.sum("count").alias("records"))
    )


def sync_names(store: SnapshotStore, master: MasterData) -> DataFrame:
    """Update the lookup table's outdated names and return the `find_outdated_names` result.

    Both table copies and the audit log are updated in one commit, skipped if no name is outdated.
    """
    parent = store.latest()
    table = LookupTable(parent)
    outdated = materialize(find_outdated_names(table, master))
    if outdated.isEmpty():
        return outdated
    with temporary_tables(store.spark):
        outdated_rows = materialize(_find_outdated_rows(table, outdated))
        accounts = semi_join(master.accounts, outdated_rows, ACCOUNT_KEY)
        changes = build_lookup_upserts(
            with_names(outdated_rows, replace(master, accounts=accounts))
        )
        audit_log = Append(outdated.withColumn("snapshot", lit(parent.version + 1)))
        store.commit(parent, {**changes, NAME_CHANGES_TABLE: audit_log})
    return outdated


def _compare_names(
    records: DataFrame, source: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    stored = records.groupBy(*key, *fields).count()
    current = source.select(*key, struct(*fields).alias("current"))
    name_pairs = (
        struct(
            lit(field).alias("field"),
            col(field).alias("old_name"),
            null_to_blank(f"current.{field}").alias("new_name"),
        )
        for field in fields
    )
    return stored.join(current, list(key), "left").select(
        *key, "count", inline(array(*name_pairs))
    )


def _find_outdated_rows(table: LookupTable, outdated: DataFrame) -> DataFrame:
    """Return the rows that have an outdated name, with the name columns dropped.

    Account rows are looked up by key. Only a renamed make or dealer requires a full scan.
    """
    fields = {row.field for row in outdated.select("field").distinct().collect()}
    accounts = outdated.where(col("field").isin(_ACCOUNT_NAME_COLUMNS))
    dcn_matches = table.under("dcn", accounts.select(col("dcn").alias("query_key")))
    rows = semi_join(dcn_matches, accounts, ACCOUNT_KEY)
    for field, key in (("make_name", _MAKE_KEY), ("dealer_name", _DEALER_KEY)):
        if field in fields:
            renamed = outdated.where(col("field") == field)
            rows = rows.unionByName(semi_join(table.records(), renamed, key))
    return rows.drop("make_name", "dealer_name", *_ACCOUNT_NAME_COLUMNS).distinct()
