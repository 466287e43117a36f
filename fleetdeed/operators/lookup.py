"""Bulk lookups of serials and customer numbers.

Keys are rows with `key_kind`, `party_number` and `query_key`. Both sides of the join can be skewed:
a placeholder key may be pasted many times, and a national fleet has one customer number. Spark can
split only the left side of a left outer join, so matched and unmatched keys are found separately.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    when,
    zeroifnull,
)

from fleetdeed.functions.records import report_fields, visible_dcn
from fleetdeed.functions.text import null_to_blank
from fleetdeed.operators.history import get_all_known_records, get_live_records_as_of
from fleetdeed.operators.joins import semi_join, anti_join, skew_join
from fleetdeed.operators.key_lists import KEY_KINDS, LIST_KEY, read_keys_with_blanks
from fleetdeed.operators.ordering import number_rows
from fleetdeed.operators.records import enrich_records, prune_dimensions, live_records
from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import RECORD_KEY
from fleetdeed.sources.lookup_table import LookupTable
from fleetdeed.sources.scratch import materialize

# Notes shown on the result row of an unmatched serial or customer number.
NO_SERIAL_NOTE = "NOT IN REGISTRY"
NO_DCN_NOTE = "NO ACTIVE RECORDS"

# Sort order of the result rows within a list.
ROW_ORDER = ["ordinal", "make_code", "serial_number", "dealer_code", "stored_dcn"]

_JOIN_KEY = ["folded_key", "key_kind", "scope"]


def not_found_note(is_dcn: Column) -> Column:
    """Return the note for a key with no matching records."""
    return when(is_dcn, NO_DCN_NOTE).otherwise(NO_SERIAL_NOTE)


def look_up(
    keys: DataFrame,
    registry: Registry,
    master: MasterData,
    kinds: Sequence[str] = KEY_KINDS,
) -> DataFrame:
    """Build the result sheet: each key with its live records' report columns, or a not-found note.

    `kinds` lists the key kinds present in `keys`. The `stored_dcn` column is included for sorting
    by `ROW_ORDER`. It isn't masked, so drop it before exposing the rows to a dealer.
    """
    candidates = _prepare_live_records(registry.records, kinds)
    return _build_result_sheet(
        enrich_records(_join_matched_keys(keys, candidates), registry.assets, master),
        _find_unmatched_keys(keys, candidates),
    )


def look_up_few(
    keys: DataFrame,
    registry: Registry,
    master: MasterData,
    kinds: Sequence[str] = KEY_KINDS,
) -> DataFrame:
    """Like `look_up`, for relatively small key sets. The registry is scanned but not shuffled."""
    candidates = materialize(
        semi_join(
            _prepare_live_records(registry.records, kinds),
            _prepare_query_keys(keys),
            _JOIN_KEY,
        )
    )
    dimensions = prune_dimensions(candidates, registry.assets, master)
    return _build_result_sheet(
        enrich_records(_join_matched_keys(keys, candidates), *dimensions),
        _find_unmatched_keys(keys, candidates),
    )


def look_up_stored(keys: DataFrame, table: LookupTable) -> DataFrame:
    """Like `look_up`, using a single scan of the lookup table pruned to the requested keys."""
    candidates = get_stored_matches(keys, table)
    return _build_result_sheet(
        _join_matched_keys(keys, candidates), _find_unmatched_keys(keys, candidates)
    )


def get_stored_matches(keys: DataFrame, table: LookupTable) -> DataFrame:
    """Materialize the lookup table rows that match any key, once per matching key kind."""
    return materialize(_scan_stored_matches(keys, table))


def get_matched_serials(keys: DataFrame, table: LookupTable) -> DataFrame:
    """Return the `serial_number` of each `get_stored_matches` row without reading its details."""
    return _scan_stored_matches(keys, table).select("serial_number")


def look_up_point_in_time(
    keys: DataFrame, initial_registry: Registry, effects: DataFrame, master: MasterData
) -> DataFrame:
    """Like `look_up`, as of points within a run. `effects` must also have a `list_id` column.

    Each list sees the registry with only the commands of a lower `list_id` applied.
    """
    join_key = [*_JOIN_KEY, "list_id"]
    known_records = _explode_by_key_kind(
        get_all_known_records(initial_registry.records, effects), KEY_KINDS
    )
    queried_records = materialize(
        skew_join(
            _prepare_query_keys(keys).select(join_key).distinct(),
            known_records,
            _JOIN_KEY,
        )
    )
    candidates = materialize(
        get_live_records_as_of(
            queried_records, effects, initial_registry.assets, master, "list_id"
        )
    )
    return _build_result_sheet(
        _join_matched_keys(keys, candidates, join_key),
        _find_unmatched_keys(keys, candidates, join_key),
    )


def assign_sheet_rows(keys: DataFrame, records: DataFrame) -> DataFrame:
    """Number the result rows within each list's sheet, reserving row 1 for the header."""
    candidates = _prepare_live_records(records, KEY_KINDS)
    rows = _join_matched_keys(keys, candidates).unionByName(
        _find_unmatched_keys(keys, candidates), allowMissingColumns=True
    )
    order_by = ["ordinal", *RECORD_KEY]
    return number_rows(
        rows.select(*LIST_KEY, *order_by, "note"), LIST_KEY, order_by
    ).select(
        *LIST_KEY,
        (col("position") + 1).alias("sheet_row"),
        "ordinal",
        *(null_to_blank(name).alias(name) for name in RECORD_KEY if name != "dcn"),
        "note",
    )


def count_lookup_results(cells: DataFrame, records: DataFrame) -> DataFrame:
    """Count each list's keys and record rows, without producing the rows themselves."""
    match_counts = (
        _prepare_live_records(records, KEY_KINDS)
        .groupBy(*_JOIN_KEY)
        .agg(count("*").alias("matches"))
    )
    keys = read_keys_with_blanks(cells)
    joined = skew_join(
        _prepare_query_keys(keys.dropna(subset="query_key")),
        match_counts,
        _JOIN_KEY,
        "left",
    )
    return _aggregate_counts(keys, joined.withColumn("matches", zeroifnull("matches")))


def count_sheet_results(keys: DataFrame, sheet: DataFrame) -> DataFrame:
    """Like `count_lookup_results`, given `read_keys_with_blanks` output and its result sheet."""
    return _aggregate_counts(
        keys, sheet.withColumn("matches", (col("note") == "").cast("int"))
    )


def _scan_stored_matches(keys: DataFrame, table: LookupTable) -> DataFrame:
    def scan_by_kind(kind: str) -> DataFrame:
        kind_keys = keys.where(col("key_kind") == kind)
        candidates = _explode_by_key_kind(table.under(kind, kind_keys), [kind])
        # Serials match across all dealers, so only customer numbers need filtering by dealer.
        return (
            semi_join(candidates, _prepare_query_keys(kind_keys), _JOIN_KEY)
            if kind == "dcn"
            else candidates
        )

    return reduce(DataFrame.unionByName, map(scan_by_kind, KEY_KINDS))


def _aggregate_counts(keys: DataFrame, match_counts: DataFrame) -> DataFrame:
    combined = keys.select(*LIST_KEY, "query_key").unionByName(
        match_counts.select(*LIST_KEY, "matches"), allowMissingColumns=True
    )
    processed_count = count("query_key")
    unmatched_count = count_if(col("matches") == 0)
    return combined.groupBy(*LIST_KEY).agg(
        processed_count.alias("processed_keys"),
        (processed_count - unmatched_count).alias("found_keys"),
        unmatched_count.alias("empty_keys"),
        zeroifnull(F.sum("matches")).alias("record_rows"),
    )


def _join_matched_keys(
    keys: DataFrame, candidates: DataFrame, join_key: Sequence[str] = _JOIN_KEY
) -> DataFrame:
    return skew_join(_prepare_query_keys(keys), candidates, join_key).withColumn(
        "note", lit("")
    )


def _find_unmatched_keys(
    keys: DataFrame, candidates: DataFrame, join_key: Sequence[str] = _JOIN_KEY
) -> DataFrame:
    unmatched = anti_join(_prepare_query_keys(keys), candidates, join_key)
    return unmatched.withColumn("note", not_found_note(col("key_kind") == "dcn"))


def _build_result_sheet(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    dcn_columns = {"stored_dcn": col("dcn"), "dcn": visible_dcn(col("party_number"))}
    rows = matched.withColumns(dcn_columns).unionByName(
        unmatched, allowMissingColumns=True
    )
    return rows.select(
        *LIST_KEY, "ordinal", "query_key", *report_fields(), "note", "stored_dcn"
    )


def _prepare_query_keys(keys: DataFrame) -> DataFrame:
    return _with_join_key(keys, col("query_key"), "party_number")


def _prepare_live_records(records: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return _explode_by_key_kind(live_records(records), kinds)


def _explode_by_key_kind(records: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Explode each record into one row per key kind, with the corresponding join key."""
    exploded = records.withColumn("key_kind", explode(lit(list(kinds))))
    key = when(col("key_kind") == "dcn", col("dcn")).otherwise(col("serial_number"))
    return _with_join_key(exploded, key, "dealer_code")


def _with_join_key(rows: DataFrame, key: Column, dealer_column: str) -> DataFrame:
    """Add the join key columns. Serials match across dealers, customer numbers only within one."""
    scope = when(col("key_kind") == "dcn", col(dealer_column)).otherwise("")
    return rows.withColumns({"folded_key": lower(key), "scope": scope})
