"""Test data builders for three dealers and one machine, for tests with explicit expected results."""

from pathlib import Path

from tests.support import Rows, write_data_folder

MACHINE = {"make_code": "AA1", "serial_number": "2AB12345"}

# Accounts b and d belong to the same customer.
ACCOUNTS = {
    "a": ("NORTH", "C1"),
    "b": ("NORTH", "C2"),
    "c": ("SOUTH", "C3"),
    "d": ("WEST", "C2"),
}


def write_network_folder(folder: Path, **tables: Rows) -> str:
    """Write the network's master data and the given tables, and return the data directory."""
    dealers = [
        {
            "dealer_code": code,
            "dealer_name": code.title(),
            "entitled_principals": ["loader"],
        }
        for code in ("NORTH", "SOUTH", "WEST")
    ]
    accounts = [
        {"dealer_code": dealer, "dcn": dcn, "ccid": ccid, "is_active": True}
        for dcn, (dealer, ccid) in ACCOUNTS.items()
    ]
    makes = [{"make_code": "AA1", "make_name": "Alpha", "strict_serial": True}]
    master = {"makes": makes, "dealers": dealers, "dealer_customers": accounts}
    return write_data_folder(folder / "data", **(master | tables))


def write_large_network_folder(
    folder: Path, num_machines: int, records: Rows = (), assets: Rows = ()
) -> str:
    """Write the network with `num_machines` extra machines.

    Ownership is skewed: account a owns a third of them, and small accounts own the rest.
    """
    machines = [MACHINE | {"serial_number": nth_serial(n)} for n in range(num_machines)]
    template = record("a")
    owner_records = [
        template | m | {"dcn": f"K{n // 12}" if n % 3 else "a"}
        for n, m in enumerate(machines)
    ]
    tables = {
        "assets": [*machines, *assets],
        "ownership_records": [*owner_records, *records],
    }
    return write_network_folder(folder, **tables)


def nth_serial(n: int) -> str:
    return f"X{n * 7919 % 10**7:07}"


def record(
    dcn: str, ownership_type: str = "OWNED", status: str = "ACTIVE", **fields
) -> dict:
    dealer, ccid = ACCOUNTS[dcn]
    row = {
        "dealer_code": dealer,
        "dcn": dcn,
        "ccid": ccid,
        "ownership_type": ownership_type,
    }
    return MACHINE | row | {"status": status} | fields


def upsert(dcn: str, ownership_type: str | None = "owned", **fields) -> dict:
    payload = {"ownership_type": ownership_type, "model": "M1", "model_year": "2006"}
    return expire(dcn) | {"op": "UPSERT"} | payload | fields


def expire(dcn: str) -> dict:
    command = {
        "op": "EXPIRE",
        "principal": "loader",
        "party_number": ACCOUNTS[dcn][0],
        "dcn": dcn,
    }
    return MACHINE | command


def decision(dealer: str, outcome: str, reason: str | None = None) -> dict:
    command = {"op": "TRANSFER", "principal": "loader", "party_number": dealer}
    return MACHINE | command | {"decision": outcome, "reason": reason}


def feed(*commands: dict, first_seq: int = 1) -> list[dict]:
    return [command | {"seq": seq} for seq, command in enumerate(commands, first_seq)]
