"""Tests for job side outputs: quarantine tables, error lists and summary counts."""

import pytest

from fleetdeed.plans.catalog import JOBS
from fleetdeed.plans.sql import build_statement
from tests.support import assert_same_rows, sql_rows

# Expected values for selected columns of each job's outputs, as queries over the `stated` CTE.
OUTPUTS = {
    ("validate_commands", "checked_commands"): {
        "Valid Commands": """
            SELECT seq, make_code FROM stated WHERE coalesce(skipped_for, failed_for) IS NULL""",
        "Quarantine": """
            SELECT DISTINCT commands.*, coalesce(skipped_for, failed_for) AS error_code
            FROM commands JOIN stated USING (seq) WHERE error_code IS NOT NULL""",
    },
    ("read_key_list", "lookup_tally"): {
        "List Errors": "SELECT list_id, key_kind FROM stated WHERE processed_keys = 0",
    },
    ("batch_lookup_dcn", "lookup_tally"): {
        "Lookup Tally": "FROM stated WHERE key_kind = 'dcn'",
    },
    ("read_command_sheet", "sheet_headers"): {
        "Sheet Errors": "SELECT sheet_id FROM sheet_rows EXCEPT SELECT sheet_id FROM stated",
    },
    ("read_responses", "read_responses"): {
        "Records": "SELECT reply_id, unnest(range(record_count)) + 1 AS position FROM stated",
        "Quarantine": """
            SELECT DISTINCT reply_id, shape, body
            FROM stated JOIN responses USING (reply_id) WHERE record_count IS NULL""",
    },
    ("lookup_from_responses", "lookup_from_responses"): {
        "Lookup Tally": """
            SELECT count(DISTINCT call_id) AS processed_keys,
                   count(DISTINCT call_id) FILTER (outcome = 'found') AS found_keys,
                   count(*) FILTER (outcome = 'empty') AS empty_keys,
                   count(*) FILTER (outcome = 'failed') AS failed_keys,
                   count(*) FILTER (outcome = 'found') AS record_rows
            FROM stated""",
    },
    ("ledger_positions", "ledger_positions"): {
        "Quarantine": r"""
            SELECT DISTINCT * FROM dealer_ledger
            WHERE (trim(make_code, ' ') <> ''
                   AND regexp_matches(serial_number, '[^\s\x{a0}\x{200b}\x{feff}]')
                   AND regexp_matches(dcn, '[^\s\x{a0}\x{200b}\x{feff}]')) IS NOT TRUE""",
    },
    ("reconcile", "reconcile"): {
        "Drift": "FROM stated WHERE verdict <> 'MATCH'",
        "Drift Counts": """
            SELECT dealer_code, verdict, count(*) AS key_count FROM stated GROUP BY ALL""",
    },
}


@pytest.mark.parametrize("job, stated", OUTPUTS)
def test_side_outputs_match_reference_sql(spark, messy_dir, tmp_path, job, stated):
    JOBS[job](spark, messy_dir, str(tmp_path))
    for name, query in OUTPUTS[job, stated].items():
        expected = sql_rows(
            messy_dir, f"WITH stated AS ({build_statement(stated)}) {query}"
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).select(*expected[0]), expected
        )
