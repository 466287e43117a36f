"""Expose the read-only lookups as SQL table functions.

    SELECT * FROM lookup_serial('2AB12345', 'D007');
    SELECT * FROM lookup_dcn('0012345', 'D007');

These return the report columns from a single scan of the lookup table, filtered on the key.
For a whole table of machines, `search_ownership` returns each record's base columns, and the
matches can be joined to detail views as needed:

    SELECT f.unit, o.ccid, m.model, a.ccid_name
    FROM fleet f
    JOIN LATERAL search_ownership(f.serial, f.make, f.dealer) o
    LEFT JOIN machine_details m USING (make_code, serial_number)
    LEFT JOIN account_details a USING (account_key);

All are plain SQL, which Spark inlines: literal arguments become filters, and correlated columns
become a join. Prefer an inner join to a left join: only then can Spark split the skewed partition
of a serial that is shared by many records.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, sha2, substring, to_json, unhex

from fleetdeed.functions.records import RECORD_FIELDS
from fleetdeed.functions.text import ZERO_WIDTH_CHARS, WHITESPACE_CHARS
from fleetdeed.operators.records import live_records
from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, METADATA_FIELDS
from fleetdeed.sources.lookup_table import LookupTable

REPORT_COLUMNS = ", ".join(f"coalesce({name}, '') AS {name}" for name in RECORD_FIELDS)
# Enriches `search_ownership` rows with the columns that `REPORT_COLUMNS` needs. Accounts are joined
# first, so that their key isn't carried through the other joins.
DETAIL_JOINS = """
    LEFT JOIN account_details USING (account_key)
    LEFT JOIN machine_details USING (make_code, serial_number)
    LEFT JOIN make_details USING (make_code)
    LEFT JOIN dealer_details USING (dealer_code)"""

_ACCOUNT_KEY_BYTES = 16
_VISIBLE_DCN = "if(dealer_code = acting_dealer, dcn, '') AS dcn"


def register_lookups(table: LookupTable) -> None:
    """Register `lookup_serial` and `lookup_dcn` in the table's session, backed by its snapshot."""
    table.records("serial").createOrReplaceTempView("records_by_serial")
    table.records("dcn").createOrReplaceTempView("records_by_account")
    columns = ", ".join(
        _VISIBLE_DCN if name == "dcn" else name for name in RECORD_FIELDS
    )
    _create_table_function(
        table.snapshot.spark,
        "lookup_serial(asked_serial STRING, acting_dealer STRING)",
        f"SELECT {columns} FROM records_by_serial WHERE serial_key = {_normalize_argument_sql('asked_serial')}",
    )
    _create_table_function(
        table.snapshot.spark,
        "lookup_dcn(asked_dcn STRING, acting_dealer STRING)",
        f"""SELECT {columns} FROM records_by_account
            WHERE dcn_key = {_normalize_argument_sql("asked_dcn")} AND dealer_code = acting_dealer""",
    )


def register_search(registry: Registry, master: MasterData) -> None:
    """Register `search_ownership` and the detail views in the registry's session."""
    # Surrogate key that identifies an account without exposing a customer number that may be masked.
    # A digest doesn't compress, so in hex it would be larger than the rest of a shuffled record.
    digest = unhex(sha2(to_json(array(*ACCOUNT_KEY)), 256))
    account_key = substring(digest, 1, _ACCOUNT_KEY_BYTES).alias("account_key")
    views = {
        "searchable_records": live_records(registry.records).select("*", account_key),
        "machine_details": registry.assets.select(*ASSET_KEY, *METADATA_FIELDS),
        "account_details": master.accounts.select(account_key, "dcn_name", "ccid_name"),
        "make_details": master.makes.select("make_code", "make_name"),
        "dealer_details": master.dealers.select("dealer_code", "dealer_name"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    _create_table_function(
        registry.records.sparkSession,
        "search_ownership(asked_serial STRING, asked_make STRING, acting_dealer STRING)",
        f"""SELECT serial_number, make_code, asset_name, dealer_code, {_VISIBLE_DCN},
                   ccid, ownership_type, status, account_key
            FROM searchable_records
            WHERE {search_condition("asked_serial", "asked_make")}""",
    )


def search_condition(serial: str, make: str) -> str:
    """Return a SQL predicate that matches `searchable_records` on serial and, if given, make."""
    return f"""lower(serial_number) = {_normalize_argument_sql(serial)}
               AND coalesce(lower(make_code) = {_normalize_argument_sql(make)}, true)"""


def _create_table_function(spark: SparkSession, signature: str, query: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE READS SQL DATA "
        f"RETURN {query}"
    )


def _normalize_argument_sql(argument: str) -> str:
    """Return a SQL expression that cleans and lowercases an argument."""
    from_chars = WHITESPACE_CHARS + ZERO_WIDTH_CHARS
    to_chars = " " * len(WHITESPACE_CHARS)
    return (
        f"lower(nullif(trim(translate({argument}, '{from_chars}', '{to_chars}')), ''))"
    )
