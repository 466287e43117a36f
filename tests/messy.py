"""Generate small random tables with key collisions and edge cases in every optional field.

All names, serial numbers and responses are synthetic, and malformed values are intentional.
"""

import json
from pathlib import Path
from random import Random

from tests.support import write_data_folder, make_timestamp

DEALERS = ["D000", "D001", "007", "D404"]
DCNS = ["0012", "12", "nat0001", "NAT0001", "K 9"]
CCIDS = ["C1", "C2", "C3", "c1", "Ç4"]
MAKES = ["AA1", "BB2", "bb2", "ZZ9"]
SERIALS = [
    "YYY00001",
    "yyy00001",
    "ABC12345",
    "ABC12346",
    "Ébène-7 🚜",
    "0042",
    "SERIAL1",
    "x",
]
TYPES = ["OWNED", "OWNED", "OWNED", "RENTAL", "LEASED", "SOLD"]
NAMES = [
    None,
    "",
    " ",
    "Spare",
    "spare",
    "Grúa 🚜",
    "Ｚ",
    'a "b", c\\',
    "two\r\nlines",
    "[7]",
    "{x",
]
YEARS = [None, "", "2006", "2019", "0000", "06", "２００６", "2006\n", " 1999"]
COMPANY_NAMES = [
    None,
    "",
    "--",
    "AB",
    "Acme Plant Ltd",
    "ACME-PLANT ltd.",
    "Acme Plants Ltd",
    "Ácme Plant",
]
PROPERTIES = ["dcn", "serialNumber", "assetName", "makeCode"]
PATHS = [
    "metadata",
    "metadata.makeInfo",
    "metadata.model",
    "ownership.ccid",
    "Ownership",
    "",
    None,
]
HEADERS = [
    "Serial",
    " serial_NUMBER",
    "Make",
    "Make Code",
    "Dealer/Make",
    "D.C.N.",
    "Type",
]
HEADERS += [
    "Model",
    "Year",
    "P.F. Code",
    "Custom Name",
    "Result",
    "RESULT",
    "Notes",
    "",
    None,
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "oops",
    "502 bad gateway",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
]
EDGE_CASE_BODIES += ["x" * 400, "1,2", "1],[2"]
EDGE_CASE_BODIES += [
    '{"ownershipRecords":[]} trailing',
    '{"data":{"ownershipRecords":[{',
]


class _MessyRandom(Random):
    def mostly(self, common_values: list, *edge_cases):
        return self.choice(edge_cases if self.random() < 0.08 else common_values)

    def pasted(self, values: list):
        value = self.choice(values) or ""
        padded = f"\N{ZERO WIDTH NO-BREAK SPACE} {value}\N{NO-BREAK SPACE}\r\n"
        malformed = (
            None,
            "",
            "\N{ZERO WIDTH SPACE}\t",
            f"{value}\N{EM SPACE}",
            value[1:],
            value + "9",
        )
        return self.mostly([value] * 6 + [padded, value.swapcase()], *malformed)

    def some(self, values: list, max_size: int):
        return self.mostly([self.choices(values, k=self.randint(0, max_size))], None)

    def time(self):
        return make_timestamp(
            minutes=self.choice([0, 0.5, 1, 5, 10, 11, 20, 59, 60, 61, -600_000])
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)


def write_messy_folder(folder: Path, seed: int = 0) -> str:
    """Write randomly generated tables of dirty data to a data folder."""
    rng = _MessyRandom(seed)
    asset_keys = [{"make_code": m, "serial_number": s} for m in MAKES for s in SERIALS]
    account_keys = [
        {"dealer_code": dealer, "dcn": dcn} for dealer in DEALERS for dcn in DCNS
    ]
    record_keys = rng.sample(
        [asset | account for asset in asset_keys for account in account_keys], 170
    )
    header_only_row = dict(
        ordinal=-1, list_id=-1, key_kind="dcn", party_number="007", raw_key="DCN"
    )
    return write_data_folder(
        folder,
        makes=[
            dict(make_code=m, make_name=m * 2, strict_serial=m == "AA1")
            for m in MAKES[:3]
        ],
        dealers=_make_dealers(),
        dealer_customers=[
            _random_account(rng) | key for key in rng.sample(account_keys, 18)
        ],
        assets=[_random_asset(rng) | key for key in rng.sample(asset_keys, 24)],
        ownership_records=[_random_record(rng) | key for key in record_keys],
        transfer_requests=[
            _random_request(rng, n, rng.choice(record_keys)) for n in range(-3, 45)
        ],
        commands=rng.redelivered(
            [_random_command(rng, n * 2**53 + 1) for n in range(-9, 900)]
        ),
        sheet_rows=[
            row for sheet_id in range(12) for row in _random_sheet(rng, sheet_id)
        ],
        lookup_keys=[
            header_only_row,
            *(_random_cell(rng, ordinal) for ordinal in range(120)),
        ],
        search_requests=[_search(rng, request_id) for request_id in range(300)],
        responses=rng.redelivered(
            [_random_reply(rng, reply_id) for reply_id in range(400)]
        ),
        dealer_ledger=rng.redelivered(
            [_random_entry(rng, entry_id) for entry_id in range(300)]
        ),
        command_deliveries=[
            _random_delivery(rng, delivery_id) for delivery_id in range(500)
        ],
    )


def _random_delivery(rng: _MessyRandom, delivery_id: int) -> dict:
    """Generate a command delivery that may arrive late or reuse an already delivered seq."""
    seq = 2 * delivery_id - rng.choice([0, 0, 0, 0, 2, 3, 41, 600, 601])
    return _random_command(rng, seq) | {"delivery_id": delivery_id}


def _make_dealers() -> list[dict]:
    def build_dealer_makes(*pairs: tuple) -> list[dict]:
        return [
            {"dealer_make_code": dealer_make, "make_code": make}
            for dealer_make, make in pairs
        ]

    d000_makes = build_dealer_makes(
        (None, "AA1"), ("AA", "AA1"), ("AA", "BB2"), ("NN", None), ("ZZ", "ZZ9")
    )
    return [
        dict(dealer_code="D000", dealer_name="Nörth", entitled_principals=[None, "svc"])
        | {"dealer_makes": [None, *d000_makes]},
        dict(dealer_code="D001", entitled_principals=["svc"])
        | {"dealer_makes": build_dealer_makes(("AA", "BB2"))},
        dict(dealer_code="007", dealer_name="", entitled_principals=["svc", "svc"]),
        dict(dealer_code="D999"),
    ]


def _random_account(rng: _MessyRandom) -> dict:
    return {
        "dcn_name": rng.choice(COMPANY_NAMES),
        "ccid": rng.mostly(CCIDS, None),
        "ccid_name": rng.choice(COMPANY_NAMES),
        "is_active": rng.mostly([True], False),
    }


def _metadata(rng: _MessyRandom) -> dict:
    return {
        "model": rng.mostly(
            ["RB170", "rb170 ", "LM805"], None, "", "m" * 66, "🚜" * 65
        ),
        "model_year": rng.mostly(["2006", "2019"], *YEARS),
        "product_family_code": rng.choice([None, "", "ROBR", "LIMA"]),
        "product_family_name": rng.mostly([None, "ROCK BREAKER"], "f" * 51),
    }


def _random_asset(rng: _MessyRandom) -> dict:
    return _metadata(rng) | {
        "factory": rng.choice([None, {}, {"model": ""}, _metadata(rng)])
    }


def _random_names(rng: _MessyRandom) -> dict:
    return {
        "base_asset_name": rng.choice(NAMES),
        "custom_asset_name": rng.choice(NAMES),
    }


def _random_record(rng: _MessyRandom) -> dict:
    return _random_names(rng) | {
        "ccid": rng.choice(CCIDS),
        "ownership_type": rng.choice(TYPES),
        "status": rng.choice(["ACTIVE", "ACTIVE", "PENDING", "EXPIRED"]),
        "has_subscription": rng.choice([True, False, None]),
    }


def _random_request(rng: _MessyRandom, transfer_id: int, key: dict) -> dict:
    return key | {
        "transfer_id": transfer_id,
        "from_dealer_code": rng.choice([None, "", "D000"]),
        "to_dealer_code": key["dealer_code"],
        "to_dcn": rng.mostly([key["dcn"]], "none"),
        "request_state": rng.choice(
            ["PENDING", "PENDING", "APPROVED", "REJECTED", "CANCELLED"]
        ),
        "reason": rng.choice(NAMES),
        "opened_at": rng.time(),
        "closed_at": rng.mostly([rng.time()], None),
    }


def _random_command(rng: _MessyRandom, seq: int) -> dict:
    by_make = {"make_code": rng.mostly(MAKES[:2], " AA1", *MAKES)}
    by_dealer_make = {"dealer_make_code": rng.mostly(["AA"], "NN", "ZZ", "aa")}
    return {
        "seq": seq,
        "ts": rng.mostly([rng.time()], None),
        "op": rng.mostly(
            ["UPSERT", " upsert", "UPSERT", "EXPIRE", "TRANSFER"], None, "DELETE"
        ),
        "principal": rng.mostly(["svc", " svc"], None, "SVC", ""),
        "party_number": rng.mostly(DEALERS[:3], None, " ", "D001 ", "D404", "D999"),
        "serial_number": rng.pasted(SERIALS[:1] * 3 + SERIALS),
        "dcn": rng.pasted(DCNS),
        "ownership_type": rng.mostly([*TYPES, "owned", None], "borrowed"),
        "decision": rng.mostly(["approved", "REJECTED"], None, "maybe"),
        "reason": rng.mostly(["sold on"], None, " "),
        "tracking_id": rng.choice([None, " ", "t1", " t1", "t2"]),
        **rng.mostly([by_make, by_make, by_dealer_make], {}, by_make | by_dealer_make),
        **_metadata(rng),
        **_random_names(rng),
    }


def _random_sheet(rng: _MessyRandom, sheet_id: int) -> list[dict]:
    headers = rng.sample(HEADERS, rng.choice([2, 12, 15, 16]))
    values_by_prefix = {
        "serial": SERIALS,
        "make": MAKES[:2],
        "dealer": [""],
        "d.c.n": DCNS,
        "type": TYPES,
    }
    values_by_prefix |= {"year": ["2006", "2019", ""]}

    def make_cell(header: str | None) -> str | None:
        clean_header = (header or "").strip().lower()
        return rng.pasted(
            next(
                (v for k, v in values_by_prefix.items() if clean_header.startswith(k)),
                NAMES,
            )
        )

    rows = [rng.mostly([headers], None, [])]
    for _ in range(rng.choice([0, 25, 25, 25])):
        cells = list(map(make_cell, headers))
        rows.append(
            rng.mostly([cells], None, [], cells[:3], cells + ["surplus"] * 40, headers)
        )
    sheet = {"sheet_id": sheet_id, "dealer_code": rng.choice(DEALERS[:3])}
    numbered_rows = [
        sheet | {"row_no": n, "cells": cells} for n, cells in enumerate(rows, 1)
    ]
    return numbered_rows[1:] if sheet_id == 5 else numbered_rows


def _random_cell(rng: _MessyRandom, ordinal: int) -> dict:
    kind = rng.mostly(["serial", "dcn"], "name")
    return {
        "ordinal": ordinal,
        "list_id": rng.mostly([1, 2, 3], ordinal),
        "key_kind": kind,
        "party_number": rng.mostly(DEALERS, ""),
        "raw_key": rng.pasted(
            [*(DCNS if kind == "dcn" else SERIALS), f"{kind} no.", "ABC1234"]
        ),
    }


def _search(rng: _MessyRandom, request_id: int) -> dict:
    values = dict(zip(PROPERTIES, (DCNS, SERIALS, NAMES, MAKES)))
    columns = dict(zip(PROPERTIES, ("dcn", "serial_number", "asset_name", "make_code")))

    def make_filter(name: str) -> dict | None:
        search_filter = {
            "filter_type": rng.mostly(["stringEquals"], None, "contains"),
            "property_name": rng.mostly([name], None, name.upper(), "dcn,assetName"),
            "match_values": rng.some([rng.pasted(values[name]) for _ in range(4)], 6),
            "is_case_sensitive": rng.choice([True, False, None]),
        }
        return rng.mostly([search_filter], None)

    flat_properties = rng.sample(PROPERTIES, rng.choice([0, 0, 0, 1, 2, 2, 3]))
    sort_by = rng.choices(PROPERTIES, k=rng.randint(0, 3))
    filters = [
        make_filter(name)
        for name in rng.choices(PROPERTIES, k=rng.mostly([1, 2], 0, 3))
    ]
    return {
        "request_id": request_id,
        "ts": rng.time(),
        "party_number": rng.mostly(DEALERS, None, "", " D000"),
        "case_sensitive": rng.choice([True, False, None]),
        "filters": rng.mostly([filters], None),
        "sort_by": rng.mostly([sort_by], None, [None], ["model"], PROPERTIES),
        "order_by": rng.mostly(
            [rng.some(["ASC", "DESC"], len(sort_by))], ["asc"], [None]
        ),
        "response_attributes": rng.some(PATHS, 2),
        **{columns[name]: rng.pasted(values[name]) for name in flat_properties},
    }


def _random_nested_record(rng: _MessyRandom):
    def maybe_corrupt(value):
        return rng.mostly(
            [value], None, [value], {"code": value}, 2006, 1.25, True, "text"
        )

    association = {
        "dealerCode": maybe_corrupt(rng.choice(DEALERS[:2])),
        "dcn": maybe_corrupt(rng.choice(["0012", ""])),
        "dcnRelationStatus": maybe_corrupt({"code": "ACTIVE"}),
        "dcnHasSubscription": maybe_corrupt(True),
    }
    metadata = {
        "serialNumber": maybe_corrupt(rng.choice(SERIALS)),
        "makeInfo": maybe_corrupt({"code": "AA1", "Name": "wrong case"}),
        "assetName": maybe_corrupt(rng.choice(NAMES)),
    }
    return maybe_corrupt(
        {
            "metadata": maybe_corrupt(metadata),
            "ownership": maybe_corrupt(
                {"dealerAssociation": maybe_corrupt(association)}
            ),
        }
    )


def _random_reply(rng: _MessyRandom, reply_id: int) -> dict:
    records = {
        "ownershipRecords": [
            _random_nested_record(rng) for _ in range(rng.randint(0, 3))
        ]
    }
    error_values = ["400.217", "", " ", None, 429, "long " * 80]
    error = {"code": rng.choice(error_values), "description": rng.choice(error_values)}
    payloads = [{"data": records}] * 4 + [
        records,
        records | {"data": {"ownershipRecords": "[]"}},
    ]
    payloads += [error, {"error": error, "code": "outer"}, error | {"error": "text"}]
    payloads += [
        {"data": {"status": rng.choice(["ACTIVE", "", 7])}},
        {"status": "ACTIVE"},
    ]
    body = json.dumps(rng.choice(payloads), indent=rng.choice([None, 1]))
    return {
        "reply_id": reply_id,
        "call_id": rng.randrange(50),
        "run_no": rng.choice([1, 1, 2, 3]),
        "ts": rng.time(),
        "route": rng.choice(["search", "search", "search", "ownership", "expire"]),
        "party_number": rng.mostly(["D000"], "D001", ""),
        "serial_number": rng.choice([None, "", "0042"]),
        "dcn": rng.choice([None, "0012"]),
        "status_code": rng.choice(
            [200] * 9 + [201, 204, 299, 300, 400, 429, 503, None, None]
        ),
        "body": rng.choice([body, body, body, rng.choice(EDGE_CASE_BODIES)]),
        "transport_error": rng.choice(
            [None, "", "Timed OUT", "bad serial 4290", "no route"]
        ),
        "request_tracking_id": rng.choice(["t1", "t2", "T1", "t3"]),
        "reply_tracking_id": rng.choice([None, "", "echo"]),
    }


def _random_entry(rng: _MessyRandom, entry_id: int) -> dict:
    return _metadata(rng) | {
        "entry_id": entry_id,
        "booked_at": rng.mostly([rng.time()], None),
        "dealer_code": rng.choice(DEALERS[:3]) if entry_id else "D999",
        "movement": rng.mostly(
            ["SALE", " delivery", "CORRECTION", "return "], None, "SCRAP"
        ),
        "make_code": (
            rng.mostly(MAKES[:2], None, " ", "AA1 ", "aa1") if entry_id else None
        ),
        "serial_number": rng.pasted(SERIALS),
        "dcn": rng.pasted([*DCNS, ""]),
        "customer_name": rng.choice(
            [*COMPANY_NAMES, "Acme Plant Ltd Co", "Acme Plant L"]
        ),
        "ownership_type": rng.choice([*TYPES, "owned ", None]),
    }
