"""Key columns, field groups and input table schemas.

Identifiers and years are always strings, because leading zeros are significant.
"""

ASSET_KEY = ["make_code", "serial_number"]
ACCOUNT_KEY = ["dealer_code", "dcn"]
RECORD_KEY = [*ASSET_KEY, *ACCOUNT_KEY]
REQUEST_KEY = ["generation", "request_no"]

RECORD_STATE = ["ccid", "ownership_type", "status"]
METADATA_FIELDS = ["model", "model_year", "product_family_code", "product_family_name"]
NAME_FIELDS = ["base_asset_name", "custom_asset_name"]
IDENTITY_FIELDS = ["serial_number", "make_code", "dealer_make_code", "dcn"]
UPSERT_FIELDS = [*IDENTITY_FIELDS, "ownership_type", *METADATA_FIELDS, *NAME_FIELDS]
NEW_RECORD_FIELDS = ["ownership_type", "model", "model_year"]


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


TABLE_SCHEMAS = {
    "makes": "make_code string, make_name string, strict_serial boolean",
    "dealers": """
        dealer_code string, dealer_name string, entitled_principals array<string>,
        dealer_makes array<struct<dealer_make_code string, make_code string>>""",
    "dealer_customers": f"""
        {_string_fields_ddl(*ACCOUNT_KEY, "dcn_name", "ccid", "ccid_name")}, is_active boolean""",
    "assets": f"""
        {_string_fields_ddl(*ASSET_KEY, *METADATA_FIELDS)}, factory struct<{_string_fields_ddl(*METADATA_FIELDS)}>""",
    "ownership_records": f"""
        {_string_fields_ddl(*RECORD_KEY, "ccid", "ownership_type", "status", *NAME_FIELDS)},
        has_subscription boolean""",
    "transfer_requests": f"""
        transfer_id bigint,
        {_string_fields_ddl(*ASSET_KEY, "from_dealer_code", "to_dealer_code", "to_dcn", "request_state")},
        reason string, opened_at timestamp, closed_at timestamp""",
    "commands": f"""
        seq bigint, ts timestamp, {_string_fields_ddl("op", "principal", "party_number", *UPSERT_FIELDS)},
        {_string_fields_ddl("decision", "reason", "tracking_id")}""",
    "sheet_rows": "sheet_id bigint, row_no int, dealer_code string, cells array<string>",
    "lookup_keys": f"""
        ordinal bigint, list_id bigint, {_string_fields_ddl("key_kind", "party_number", "raw_key")}""",
    "search_requests": f"""
        request_id bigint, ts timestamp,
        {_string_fields_ddl("party_number", "dcn", "serial_number", "asset_name", "make_code")},
        case_sensitive boolean,
        filters array<struct<filter_type string, property_name string,
                             match_values array<string>, is_case_sensitive boolean>>,
        sort_by array<string>, order_by array<string>, response_attributes array<string>""",
    "responses": f"""
        reply_id bigint, call_id bigint, run_no int, ts timestamp,
        {_string_fields_ddl("route", "party_number", "serial_number", "dcn")}, status_code int,
        {_string_fields_ddl("body", "transport_error", "request_tracking_id", "reply_tracking_id")}""",
    "dealer_ledger": f"""
        entry_id bigint, booked_at timestamp,
        {_string_fields_ddl("dealer_code", "movement", *ASSET_KEY, "dcn", "customer_name")},
        {_string_fields_ddl("ownership_type", "model", "model_year")}""",
    "dealer_files": f"""
        file_id bigint, {_string_fields_ddl("dealer_code", "file_name", "key_kind")}, key_column int,
        content binary""",
}
TABLE_SCHEMAS["command_deliveries"] = f"delivery_id bigint, {TABLE_SCHEMAS['commands']}"
