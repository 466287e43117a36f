"""Tests for reports on a small, deliberately inconsistent registry, with hand-written results."""

import pytest

from fleetdeed.plans.catalog import JOBS
from tests.small_network import MACHINE, feed, write_network_folder, record, upsert
from tests.support import make_timestamp, collect_sorted_tuples

# SOUND has one owner and one renter. DISPUTED has two owners and two pending transfer requests.
# NOBODYS is missing from the assets table.
SOUND = MACHINE["serial_number"]
DISPUTED = "2AB12346"
NOBODYS = "9ZZ99999"


def make_request(
    transfer_id: int, serial: str, to_dcn: str, state: str, hours: int | None = None
):
    account = {"to_dealer_code": record(to_dcn)["dealer_code"], "to_dcn": to_dcn}
    timestamps = {
        "opened_at": make_timestamp(hours=-49),
        "closed_at": hours and make_timestamp(hours=hours - 49),
    }
    request_fields = {
        "transfer_id": transfer_id,
        "serial_number": serial,
        "request_state": state,
    }
    return (
        MACHINE
        | account
        | timestamps
        | request_fields
        | {"from_dealer_code": "NORTH" if hours else None}
    )


def make_reply(
    reply_id: int,
    call_id: int,
    offset_seconds: int,
    status_code: int | None,
    **overrides,
) -> dict:
    call_fields = {
        "call_id": call_id,
        "run_no": 1,
        "party_number": "NORTH",
        "route": "search",
    }
    reply_fields = {
        "reply_id": reply_id,
        "ts": make_timestamp(seconds=offset_seconds),
        "status_code": status_code,
    }
    return call_fields | reply_fields | overrides


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    accounts = [
        dict(
            dealer_code="NORTH",
            dcn="a",
            ccid="C1",
            is_active=True,
            dcn_name="Acme Plant Ltd",
        ),
        dict(
            dealer_code="NORTH",
            dcn="b",
            ccid="C2",
            is_active=True,
            dcn_name="Bolt Hire",
        ),
        dict(
            dealer_code="SOUTH",
            dcn="c",
            ccid="C3",
            is_active=True,
            dcn_name="Acme Plant Lt",
        ),
        dict(dealer_code="WEST", dcn="d", ccid=None, is_active=False),
    ]
    raw_keys = ["Serial", "2ab1234", "2AB1234", "2AB12354", SOUND, "9ZZ999990"]
    return write_network_folder(
        tmp_path_factory.mktemp("reports"),
        dealer_customers=accounts,
        assets=[
            MACHINE | {"model_year": "2006"},
            MACHINE | {"serial_number": DISPUTED, "model_year": "2009"},
        ],
        ownership_records=[
            record("a"),
            record("b", "RENTAL"),
            record("c", status="EXPIRED"),
            record("a", serial_number=DISPUTED),
            record("b", serial_number=DISPUTED),
            record("c", status="PENDING", serial_number=DISPUTED),
            record("d", status="PENDING", serial_number=NOBODYS),
            record("a", "SOLD", make_code="ZZ9", dealer_code="EAST"),
        ],
        transfer_requests=[
            make_request(1, DISPUTED, "c", "PENDING"),
            make_request(2, DISPUTED, "d", "PENDING"),
            make_request(3, NOBODYS, "c", "PENDING"),
            make_request(4, SOUND, "c", "APPROVED", hours=1),
            make_request(5, SOUND, "c", "REJECTED", hours=4),
            make_request(6, SOUND, "c", "CANCELLED", hours=40),
        ],
        commands=feed(
            upsert("a"),
            upsert("b"),
            upsert("c"),
            upsert("b", None),
            upsert("c", serial_number=DISPUTED),
            upsert("a", None, serial_number=NOBODYS),
        ),
        search_requests=[
            dict(request_id=1, serial_number=DISPUTED.lower()),
            dict(request_id=2, serial_number=SOUND, dcn="A", party_number="NORTH"),
            dict(request_id=3, serial_number=f" {SOUND}", dcn="a"),
            dict(request_id=4, dcn="a"),
        ],
        responses=[
            make_reply(1, 1, 0, 503),
            *[make_reply(2, 1, 30, 200)] * 2,
            make_reply(3, 2, 60, 429),
            make_reply(4, 2, 60, None, transport_error="Timed out"),
            make_reply(5, 2, 61, 429),
            make_reply(6, 2, 200, 400, run_no=2),
        ],
        lookup_keys=[
            dict(
                ordinal=n,
                list_id=1,
                key_kind="serial",
                party_number="NORTH",
                raw_key=key,
            )
            for n, key in enumerate(raw_keys)
        ],
        dealer_ledger=[
            dict(entry_id=1, dealer_code="NORTH", customer_name="ACME-PLANT lt."),
            dict(entry_id=2, dealer_code="NORTH", customer_name="bolt hire", dcn=" "),
            dict(entry_id=3, dealer_code="NORTH", customer_name="Acme Hire"),
            dict(entry_id=4, dealer_code="NORTH", customer_name="Bolt Hire", dcn="a"),
        ],
    )


OWNED_AT_NORTH = "\r\n - North (NORTH)  OWNED / ACTIVE"
EXPECTED_ROWS = {
    "claim_preview": [
        (1, "PATCH", "UNCONTESTED", 0, ""),
        (2, "PATCH", "SAME_DEALER", 1, ""),
        (3, "REACTIVATE", "CROSS_DEALER", 1, "NORTH"),
        (4, "PATCH", "COEXISTS", 0, ""),
        (5, "PATCH", "BLOCKED", 0, ""),
        (6, "INSERT", "INCOMPLETE", 0, ""),
    ],
    "check_ownership": [
        (
            1,
            3,
            f"3 record(s):{OWNED_AT_NORTH * 2}\r\n - South (SOUTH)  OWNED / PENDING",
        ),
        (2, 1, f"1 record(s):{OWNED_AT_NORTH}"),
        (3, 0, f"NOT IN REGISTRY - no ownership records for {SOUND}"),
    ],
    "throttle_peaks": [("NORTH", 6, 2, 4, 3, 3.5)],
    "retry_report": [("NORTH", "search", 2, 3, 6, 1, 1, 1)],
    "transfer_flows": [
        ("", "SOUTH", 2, 2, 0, 0, 0, None, None),
        ("", "WEST", 1, 1, 0, 0, 0, None, None),
        ("NORTH", "SOUTH", 3, 0, 1, 1, 1, 0.5, 2.5),
    ],
    "transfer_inbox": [
        (1, "AA1", DISPUTED, "RECEIVED", "NORTH", "SOUTH", None, "Acme Plant Lt", 3),
        (1, "AA1", DISPUTED, "SENT", "SOUTH", "SOUTH", "c", "Acme Plant Lt", 3),
        (2, "AA1", DISPUTED, "RECEIVED", "NORTH", "WEST", None, None, 3),
        (2, "AA1", DISPUTED, "SENT", "WEST", "WEST", "d", None, 3),
        (3, "AA1", NOBODYS, "SENT", "SOUTH", "SOUTH", "c", "Acme Plant Lt", 3),
    ],
    "customer_fleets": [
        ("C1", 3, 2, 2, 0, "AA1", 2007.5),
        ("C2", 2, 1, 1, 1, "AA1", 2007.5),
    ],
    "audit_invariants": [
        ("AA1", DISPUTED, "MULTIPLE_OPEN_REQUESTS", 2),
        ("AA1", DISPUTED, "MULTIPLE_OWNERS", 2),
        ("AA1", DISPUTED, "REQUEST_WITHOUT_RECORD", 1),
        ("AA1", NOBODYS, "PENDING_WITHOUT_REQUEST", 1),
        ("AA1", NOBODYS, "REQUEST_WITHOUT_OWNER", 1),
        ("AA1", NOBODYS, "REQUEST_WITHOUT_RECORD", 1),
    ],
    "audit_references": [
        ("AA1", NOBODYS, "WEST", "d", "CLOSED_ACCOUNT"),
        ("AA1", NOBODYS, "WEST", "d", "CUSTOMER_MISMATCH"),
        ("AA1", NOBODYS, "WEST", "d", "NO_ASSET"),
        ("ZZ9", SOUND, "EAST", "a", "NO_ACCOUNT"),
        ("ZZ9", SOUND, "EAST", "a", "NO_ASSET"),
        ("ZZ9", SOUND, "EAST", "a", "NO_DEALER"),
        ("ZZ9", SOUND, "EAST", "a", "NO_MAKE"),
    ],
    "suggest_serials": [
        ("2ab1234", "2ab12345", 2, 3),
        ("2ab1234", "2ab12346", 2, 3),
        ("9zz999990", "9zz99999", 1, 1),
    ],
    "match_customer_names": [(1, "NORTH", "a", 0.9), (2, "NORTH", "b", 1.0)],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_returns_expected_rows(spark, data_dir, name):
    report_df = JOBS[name](spark, data_dir)
    assert collect_sorted_tuples(report_df, *report_df.columns) == EXPECTED_ROWS[name]
