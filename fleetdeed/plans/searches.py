"""Jobs that search the registry from a table of requests or through SQL.

Request-based jobs use the data folder's lookup table if it maintains one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from fleetdeed.functions.records import (
    PUBLISHED_PATHS,
    RECORD_FIELDS,
    flatten_fields,
    nest_fields,
)
from fleetdeed.operators import search, summaries
from fleetdeed.operators.records import build_published_records, enrich_for_viewer
from fleetdeed.operators.search_requests import (
    parse_requests,
    restrict_to_serial_and_dcn,
)
from fleetdeed.operators.sql_functions import (
    DETAIL_JOINS,
    REPORT_COLUMNS,
    register_lookups,
    register_search,
    search_condition,
)
from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import ASSET_KEY
from fleetdeed.settings import HOME_DEALER, READ_ONLY, Settings
from fleetdeed.sources.lookup_table import (
    LookupTable,
    get_maintained_lookup_table,
    get_or_build_lookup_store,
)
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.tables import Tables

# Example arguments for the point lookups: a demo asset and a national rental fleet.
EXAMPLE_SERIAL = " yyy00001 "
EXAMPLE_DCN = "nat0001"


def run_searches(
    requests: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
    form: str | None = None,
    lookup_table: LookupTable | None = None,
) -> DataFrame:
    """Execute a table of search requests, and write the ids and error codes of invalid ones.

    If `form` is "flat" or "filters", only requests of that form are processed. To run a single
    search from arguments, see `operators.search.search_once`.
    """
    parsed = parse_requests(requests, settings)
    parsed = materialize(parsed.where(col("form") == form) if form else parsed)
    invalid = parsed.where(isnotnull("error_code")).select(
        "request_id", "form", "error_code"
    )
    ResultFolder(requests.sparkSession, output_dir).write("Invalid Searches", invalid)
    return search.execute_searches(parsed, registry, master, lookup_table)


def validate_searches(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Return each search request's form, term count and first validation error."""
    parsed = parse_requests(Tables(spark, data_dir)["search_requests"], settings)
    return parsed.select("request_id", "form", "term_count", "error_code")


def batch_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Return sorted results for searches whose terms are flat fields."""
    return _run_searches_by_form(Tables(spark, data_dir), "flat", output_dir, settings)


def search_filters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Return sorted results for searches whose terms are filters with value lists."""
    return _run_searches_by_form(
        Tables(spark, data_dir), "filters", output_dir, settings
    )


def select_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Project `batch_search` results to the requested attributes and write them as nested JSON."""
    tables = Tables(spark, data_dir)
    result_folder = ResultFolder(spark, output_dir)
    matches = _run_searches_by_form(tables, "flat", result_folder.path, settings)
    masked = search.mask_unselected_attributes(matches, tables["search_requests"])
    key_columns = ["request_id", "position"]
    records = masked.select(*key_columns, *nest_fields(RECORD_FIELDS, sparse=True))
    stored = result_folder.store("Trimmed Records", records, "json")
    return stored.select(*key_columns, *flatten_fields(RECORD_FIELDS))


def proxy_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dealer: str = HOME_DEALER,
) -> DataFrame:
    """Execute every request as `dealer`, matching only on serial and customer number.

    Writes one nested JSON record per match, so a whole fleet never has to fit on one line, and
    one response per request with its status, counts and error.
    """
    tables = Tables(spark, data_dir)
    result_folder = ResultFolder(spark, output_dir)
    restricted = restrict_to_serial_and_dcn(tables["search_requests"])
    requests = materialize(parse_requests(restricted, Settings(forced_dealer=dealer)))
    lookup_table = get_maintained_lookup_table(tables)
    matches = materialize(
        search.match_requests(requests, lookup_table or tables["ownership_records"])
    )
    if lookup_table:
        enriched = search.enrich_matches(matches, lookup_table, tables.master())
    else:
        enriched = enrich_for_viewer(
            col("viewer"), matches, tables["assets"], tables.master()
        )
    error_message = when(
        isnotnull("error_code"), "A search needs a serial, a dcn or both."
    )
    outputs = {
        "Replies": search.summarize_matches(requests, matches).withColumn(
            "error", error_message
        ),
        "Records": enriched.select("request_id", *nest_fields(PUBLISHED_PATHS)),
    }
    return result_folder.store_all(outputs, "json")[0].drop("error_code", "error")


def check_ownership(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Build a short ownership summary per requested serial, for review before making changes."""
    tables = Tables(spark, data_dir)
    records = get_maintained_lookup_table(tables) or tables["ownership_records"]
    return summaries.build_ownership_summaries(
        tables["search_requests"], records, tables["dealers"], settings
    )


def assemble_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dealer: str = HOME_DEALER,
) -> DataFrame:
    """Publish all live records as nested JSON for one dealer, then read them back and flatten."""
    tables = Tables(spark, data_dir)
    records = build_published_records(
        dealer, tables["ownership_records"], tables["assets"], tables.master()
    )
    result_folder = ResultFolder(spark, output_dir)
    stored = result_folder.store(
        "Published Records", records.select(*nest_fields(PUBLISHED_PATHS)), "json"
    )
    return stored.select(*flatten_fields(PUBLISHED_PATHS))


def lookup_serial(
    spark: SparkSession,
    data_dir: str,
    serial: str = EXAMPLE_SERIAL,
    dealer: str = HOME_DEALER,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up records by serial number using the SQL table function of the same name.

    Reads only a few pages of the lookup table. If the data folder has no lookup table, the first
    call builds one in the output folder and later calls reuse it.
    """
    register_lookups(
        LookupTable(
            get_or_build_lookup_store(Tables(spark, data_dir), output_dir).latest()
        )
    )
    return spark.sql("SELECT * FROM lookup_serial(?, ?)", [serial, dealer])


def lookup_dcn(
    spark: SparkSession,
    data_dir: str,
    dcn: str = EXAMPLE_DCN,
    dealer: str = HOME_DEALER,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up records by customer number using the SQL table function of the same name.

    Reads that account's rows from the same lookup table as `lookup_serial`.
    """
    register_lookups(
        LookupTable(
            get_or_build_lookup_store(Tables(spark, data_dir), output_dir).latest()
        )
    )
    return spark.sql("SELECT * FROM lookup_dcn(?, ?)", [dcn, dealer])


def sql_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger entry to its dealer's search results for the asset, using SQL."""
    tables = Tables(spark, data_dir)
    register_search(tables.registry(), tables.master())
    entries = (
        tables["dealer_ledger"].select("entry_id", *ASSET_KEY, "dealer_code").distinct()
    )
    return spark.sql(
        f"""
        WITH hits AS (
            SELECT entry.entry_id, found.*
            FROM {{entries}} entry
            JOIN LATERAL
                search_ownership(entry.serial_number, entry.make_code, entry.dealer_code) found
        ),
        answered AS (
            SELECT DISTINCT entry_id
            FROM (SELECT entry_id, serial_number AS serial, make_code AS make FROM {{entries}})
            SEMI JOIN (SELECT DISTINCT serial_number, make_code FROM searchable_records)
                ON {search_condition("serial", "make")}
        )
        SELECT entry_id, true AS is_found, {REPORT_COLUMNS} FROM hits {DETAIL_JOINS}
        UNION ALL
        SELECT entry_id, false, {", ".join(["''"] * len(RECORD_FIELDS))}
        FROM {{entries}} ANTI JOIN answered USING (entry_id)
        """,
        entries=entries,
    )


def _run_searches_by_form(
    tables: Tables, form: str, output_dir: str | None, settings: Settings
) -> DataFrame:
    requests = tables["search_requests"]
    lookup_table = get_maintained_lookup_table(tables)
    registry = tables.registry()
    master = tables.master()
    return run_searches(
        requests, registry, master, output_dir, settings, form, lookup_table
    )
