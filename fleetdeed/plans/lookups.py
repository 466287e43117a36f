"""Jobs that process pasted lists of serials and customer numbers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, length, lit

from fleetdeed.functions.records import RECORD_FIELDS
from fleetdeed.operators import key_lists, lookup, matching, sketches
from fleetdeed.registry import MasterData, Registry
from fleetdeed.sources.lookup_table import LookupTable, get_maintained_lookup_table
from fleetdeed.sources.results import ResultFolder, run_concurrently
from fleetdeed.sources.scratch import materialize, materialize_with_metrics, small_tasks
from fleetdeed.sources.tables import Tables

# Result sheet base name and key column header for each key kind.
SHEET_NAMES = {"serial": "Asset Lookup Results", "dcn": "DCN Lookup Results"}
KEY_HEADERS = {"serial": "QuerySerial", "dcn": "QueryDCN"}
# Headers for the report columns and the note column, in output order.
SHEET_HEADERS = [
    "SerialNumber",
    "MakeCode",
    "MakeName",
    "Model",
    "ModelYear",
    "AssetName",
    "DealerCode",
    "DealerName",
    "DCN",
    "DcnName",
    "CCID",
    "CcidName",
    "OwnershipType",
    "Status",
    "Note",
]


def build_lookup_results(
    cells: DataFrame,
    kinds: Sequence[str],
    registry: Registry,
    master: MasterData,
    lookup_table: LookupTable | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized, unsorted `lookup.look_up` rows and their counts per list.

    If `lookup_table` is given, it is read instead of the registry.
    """
    cleaned, metrics = materialize_with_metrics(
        key_lists.read_keys_with_blanks(cells), keys=count("query_key")
    )
    lookup_fn = (
        lookup.look_up_few if registry.dwarfs(metrics["keys"]) else lookup.look_up
    )
    keys = cleaned.dropna(subset="query_key")
    lookup_results = (
        lookup.look_up_stored(keys, lookup_table)
        if lookup_table
        else lookup_fn(keys, registry, master, kinds)
    )
    rows = materialize(lookup_results)
    return rows, lookup.count_sheet_results(cleaned, rows)


def store_tally(results: ResultFolder, tally: DataFrame) -> None:
    """Write the lookup counts and an error for each empty list."""
    results.write(
        "List Errors", key_lists.find_empty_lists(results.store("Lookup Tally", tally))
    )


def run_lookup(
    cells: DataFrame,
    kind: str,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    lookup_table: LookupTable | None = None,
) -> DataFrame:
    """Look up the lists of one kind, "serial" or "dcn", and return the stored result.

    Writes the result sorted by key, counts per list, and an error for each empty list.
    """
    cells, results = _filter_by_kind(cells, kind), ResultFolder(
        cells.sparkSession, output_dir
    )
    rows, counts = build_lookup_results(cells, [kind], registry, master, lookup_table)
    store_sheet = partial(results.store, SHEET_NAMES[kind], _sort_result_rows(rows))
    sheet, _ = run_concurrently(
        results.spark, [store_sheet, partial(store_tally, results, counts)]
    )
    return sheet


def batch_lookup_serial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the ownership records for each pasted serial across all dealers."""
    return _run_from_tables(Tables(spark, data_dir), "serial", output_dir)


def batch_lookup_dcn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up all machines for each pasted customer number, scoped to the requesting dealer."""
    return _run_from_tables(Tables(spark, data_dir), "dcn", output_dir)


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip invisible characters from each pasted cell and flag the cells that had any."""
    return key_lists.build_cleaning_report(Tables(spark, data_dir)["lookup_keys"])


def read_key_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the numbered keys of each pasted list, and write an error for each empty list."""
    cells = Tables(spark, data_dir)["lookup_keys"]
    errors = key_lists.find_empty_lists(key_lists.count_keys(cells))
    ResultFolder(spark, output_dir).write("List Errors", errors)
    return key_lists.read_numbered_keys(cells)


def lookup_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched keys and result sheet rows for each list."""
    tables = Tables(spark, data_dir)
    return lookup.count_lookup_results(
        tables["lookup_keys"], tables["ownership_records"]
    )


def input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lookup result a sheet row number that preserves the input order."""
    tables = Tables(spark, data_dir)
    keys = key_lists.read_keys(tables["lookup_keys"])
    return lookup.assign_sheet_rows(keys, tables["ownership_records"])


def write_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: tuple[str, ...] = ("serial", "serial", "dcn"),
) -> DataFrame:
    """Export lookup results as CSV sheets, then read them back and return control totals.

    One sheet is written for each entry of `kinds`. A repeated kind gets a numbered name, as it
    would in a later run, to avoid overwriting output that may still be in use.
    """
    tables = Tables(spark, data_dir)
    results = ResultFolder(spark, output_dir)

    def export_sheets(kind: str) -> list[DataFrame]:
        cells = _filter_by_kind(tables["lookup_keys"], kind)
        headers = [KEY_HEADERS[kind], *SHEET_HEADERS]
        column_mapping = dict(
            zip(["query_key", *RECORD_FIELDS, "note"], headers, strict=True)
        )
        rows, _ = build_lookup_results(
            cells, [kind], tables.registry(), tables.master()
        )
        sheet = _sort_result_rows(rows).withColumnsRenamed(column_mapping)
        output_names = [
            results.write(SHEET_NAMES[kind], sheet, "csv")
            for _ in range(kinds.count(kind))
        ]
        return [
            results.read(name, sheet.schema, "csv").select(
                lit(name).alias("output_name"),
                "list_id",
                "Note",
                length(concat_ws("", *headers)).alias("chars"),
            )
            for name in output_names
        ]

    with small_tasks(spark):
        exported = run_concurrently(
            spark, [partial(export_sheets, kind) for kind in dict.fromkeys(kinds)]
        )
    return (
        reduce(
            DataFrame.unionByName, (sheet for sheets in exported for sheet in sheets)
        )
        .groupBy("output_name", "list_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("Note") != "").alias("noted_rows"),
            F.sum("chars").alias("total_chars"),
        )
    )


def suggest_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered serials at edit distance 1 from each unmatched serial."""
    tables = Tables(spark, data_dir)
    return matching.find_serials_one_edit_away(
        _read_serial_keys(tables), tables["ownership_records"]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most queried serials and placeholders, for caching or upstream cleanup."""
    return sketches.find_hot_keys(_read_serial_keys(Tables(spark, data_dir)))


def serial_prefilter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check which serials may be registered, using a stored Bloom filter (two bytes per serial)."""
    tables = Tables(spark, data_dir)
    bloom_filter = sketches.build_serial_bloom_filter(tables["ownership_records"])
    stored_filter = ResultFolder(spark, output_dir).store("Serial Filter", bloom_filter)
    return sketches.probe_bloom_filter(
        _read_serial_keys(tables).select("ordinal", "query_key"), stored_filter
    )


def _run_from_tables(tables: Tables, kind: str, output_dir: str | None) -> DataFrame:
    registry = tables.registry()
    master = tables.master()
    lookup_table = get_maintained_lookup_table(tables)
    return run_lookup(
        tables["lookup_keys"], kind, registry, master, output_dir, lookup_table
    )


def _filter_by_kind(cells: DataFrame, kind: str) -> DataFrame:
    if kind not in key_lists.KEY_KINDS:
        raise ValueError(
            f"The kind of key must be one of {key_lists.KEY_KINDS}, not {kind!r}"
        )
    return cells.where(col("key_kind") == kind)


def _read_serial_keys(tables: Tables) -> DataFrame:
    return key_lists.read_keys(_filter_by_kind(tables["lookup_keys"], "serial"))


def _sort_result_rows(rows: DataFrame) -> DataFrame:
    return rows.orderBy("list_id", *lookup.ROW_ORDER).drop("key_kind", "stored_dcn")
