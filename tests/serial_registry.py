"""A brute-force, sequential reference implementation used to verify the Spark merge.

It shares no code with the library: it keeps whole rows, and scans a machine's rows for every rule.
"""

from collections import defaultdict
from itertools import count

from fleetdeed.plans.sql import build_statement
from tests.support import connect_duckdb, sql_rows

METADATA = ("model", "model_year", "product_family_code", "product_family_name")
NAMES = ("base_asset_name", "custom_asset_name")
RECORD_KEY = ("make_code", "serial_number", "dealer_code", "dcn")
RECORD_VALUES = ("ccid", "ownership_type", "status", *NAMES, "has_subscription")

SHEETS_AS_COMMANDS = f"""
    SELECT row_number() OVER (ORDER BY sheet_id, row_no) AS seq, 'UPSERT' AS op,
           dealer_code AS party_number, sheet_id || ' ' || row_no AS tracking_id, *
    FROM ({build_statement("read_command_sheet")})"""
JOURNAL_AS_COMMANDS = """
    SELECT entry_id AS seq, dealer_code AS party_number, *,
           CASE WHEN upper(trim(movement, ' ')) IN ('SALE', 'DELIVERY', 'CORRECTION') THEN 'UPSERT'
                WHEN upper(trim(movement, ' ')) = 'RETURN' THEN 'EXPIRE' END AS op
    FROM dealer_ledger"""
FIRST_DELIVERIES = """
    FROM command_deliveries QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY seq)"""


def checked_commands(data_dir: str, feed_query: str | None = None) -> list[dict]:
    """Validate the commands table, or the rows of `feed_query`, in SQL.

    Sheets and journals have no principal, so they skip the entitlement check.
    """
    connection = connect_duckdb(data_dir)
    query = build_statement("checked_commands")
    if feed_query:
        feed = f"(FROM commands LIMIT 0) UNION ALL BY NAME ({feed_query})"
        connection.sql(
            f"CREATE TABLE feed AS {feed}; CREATE OR REPLACE VIEW commands AS FROM feed"
        )
    if feed_query in (SHEETS_AS_COMMANDS, JOURNAL_AS_COMMANDS):
        query = query.replace("WHEN e.principal IS NULL", "WHEN false")
    return connection.sql(f"{query} ORDER BY seq").to_arrow_table().to_pylist()


def _machine(row: dict) -> tuple:
    return row["make_code"], row["serial_number"]


def _is_active_owner(record: dict | None) -> bool:
    return bool(record) and (record["status"], record["ownership_type"]) == (
        "ACTIVE",
        "OWNED",
    )


class SequentialRegistry:
    def __init__(self, data_dir: str):
        self._assets = {_machine(row): row for row in sql_rows(data_dir, "FROM assets")}
        self._records = defaultdict(dict)
        self._requests = defaultdict(list)
        self._ignored = defaultdict(int)
        self._open_periods = {}
        self.periods = []
        for row in sql_rows(data_dir, "FROM ownership_records"):
            self._records[_machine(row)][row["dealer_code"], row["dcn"]] = row
        for row in sql_rows(data_dir, "FROM transfer_requests ORDER BY transfer_id"):
            self._requests[_machine(row)].append(
                row | {"opened_seq": None, "closed_seq": None}
            )
        for machine in self._records:
            self._follow_owners(machine, None, None)

    def records(self) -> list[dict]:
        return [row for rows in self._records.values() for row in rows.values()]

    def requests(self) -> list[dict]:
        return [row for rows in self._requests.values() for row in rows]

    def assets(self) -> list[dict]:
        return [
            row
            | {
                name: value
                for name, value in (row["factory"] or {}).items()
                if value is not None
            }
            | {"ignored_updates": self._ignored[machine]}
            for machine, row in self._assets.items()
        ]

    def inbox(self) -> list[dict]:
        rows = []
        for request in self.requests():
            if request["request_state"] == "PENDING":
                claimant = request["to_dealer_code"]
                approvers = {owner["dealer_code"] for owner in self._owners(request)}
                for side, dealer in [
                    ("SENT", claimant),
                    *(("RECEIVED", d) for d in approvers),
                ]:
                    dcn = request["to_dcn"] if dealer == claimant else None
                    rows.append(
                        request | {"side": side, "dealer_code": dealer, "to_dcn": dcn}
                    )
        return rows

    def apply(self, commands: list[dict]) -> list[dict]:
        """Apply the commands in order and return each with the outcome fields the jobs report."""
        return [self._apply_one(command) for command in commands]

    def retry(self, commands: list[dict]) -> list[dict]:
        """Apply the commands, then retry valid ones that failed until a round makes no progress."""
        failed = [
            row for row in self.apply(commands) if row["valid"] and row["error_code"]
        ]
        report = {
            row["seq"]: {"seq": row["seq"], "first_error_code": row["error_code"]}
            for row in failed
        }
        to_retry = failed
        for attempt in count(2):
            results = self.apply(to_retry)
            for row in results:
                report[row["seq"]]["ok_round"] = None if row["error_code"] else attempt
                report[row["seq"]]["last_error_code"] = row["error_code"]
            to_retry = [row for row in results if row["error_code"]]
            if len(to_retry) == len(results):
                return list(report.values())

    def _apply_one(self, command: dict) -> dict:
        validation_error = command["skipped_for"] or command["failed_for"]
        result = {
            "valid": not validation_error,
            "error_code": validation_error,
            "cancelled_requests": 0,
        }
        result |= dict.fromkeys(("record_status", "previous_status", "transfer_id"))
        records = self._records[_machine(command)]
        live_records = [row for row in records.values() if row["status"] != "EXPIRED"]
        if not validation_error:
            handlers = {
                "UPSERT": self._upsert,
                "EXPIRE": self._expire,
                "TRANSFER": self._decide,
            }
            result |= handlers[command["op"]](command, records)
            self._follow_owners(_machine(command), command["seq"], command["ts"])

        expired_count = sum(row["status"] == "EXPIRED" for row in live_records)
        result |= {"expired_rivals": expired_count, "expired_records": expired_count}
        if command["skipped_for"]:
            result |= {"outcome": "SKIPPED", "status_code": None}
        elif result["error_code"]:
            forbidden = result["error_code"] in ("403.113", "NOT_OWNER")
            result |= {"outcome": "FAILED", "status_code": 403 if forbidden else 400}
        else:
            result |= {
                "outcome": "OK",
                "status_code": 200 if command["op"] == "UPSERT" else 204,
            }
        return command | result

    def _owners(self, row: dict) -> list[dict]:
        return [
            record
            for record in self._records[_machine(row)].values()
            if _is_active_owner(record)
        ]

    def _waiting(self, row: dict) -> list[dict]:
        return [
            r for r in self._requests[_machine(row)] if r["request_state"] == "PENDING"
        ]

    def _upsert(self, command: dict, records: dict) -> dict:
        dealer = command["dealer_code"]
        machine = _machine(command)
        target = records.get((dealer, command["dcn"]))
        required_values = (
            command[name] for name in ("ownership_type", "model", "model_year")
        )
        if target is None and None in required_values:
            return {"error_code": "NEW_RECORD_FIELDS"}
        ownership_type = command["ownership_type"] or target["ownership_type"]
        is_pending = target is not None and target["status"] == "PENDING"
        if self._waiting(command) and (
            is_pending or (ownership_type == "OWNED" and not _is_active_owner(target))
        ):
            return {"error_code": "400.218"}

        if target is None:
            target = {name: command[name] for name in RECORD_KEY}
            target |= dict.fromkeys(RECORD_VALUES)
            records[dealer, command["dcn"]] = target
        other_owners = [row for row in self._owners(command) if row is not target]
        conflicts = [
            row
            for row in other_owners
            if ownership_type == "OWNED" and row["ccid"] != command["ccid"]
        ]
        target.update(
            ccid=command["ccid"], ownership_type=ownership_type, status="ACTIVE"
        )
        target.update({name: command[name] for name in NAMES if command[name]})
        if any(row["dealer_code"] != dealer for row in conflicts):
            target["status"] = "PENDING"
            request = dict(
                zip(RECORD_KEY, machine), to_dealer_code=dealer, to_dcn=command["dcn"]
            )
            request |= dict.fromkeys(("transfer_id", "reason", "closed_seq"))
            request |= {"opened_seq": command["seq"], "request_state": "PENDING"}
            self._requests[machine].append(request)
        else:
            for row in conflicts:
                row["status"] = "EXPIRED"

        default_asset = dict(zip(RECORD_KEY, machine)) | dict.fromkeys(
            (*METADATA, "factory")
        )
        asset = self._assets.setdefault(machine, default_asset)
        metadata_updates = {name: command[name] for name in METADATA if command[name]}
        owning_dealers = [row["dealer_code"] for row in self._owners(command)]
        if not owning_dealers or dealer in owning_dealers:
            asset.update(metadata_updates)
        elif metadata_updates:
            self._ignored[machine] += 1
        return {"record_status": target["status"]}

    def _expire(self, command: dict, records: dict) -> dict:
        account = command["dealer_code"], command["dcn"]
        previous_status = records[account]["status"] if account in records else None
        if previous_status in (None, "EXPIRED"):
            return {"error_code": "NOT_FOUND", "previous_status": previous_status}
        records[account]["status"] = "EXPIRED"
        cancelled_count = 0
        for request in self._waiting(command):
            if (
                previous_status == "PENDING"
                and (request["to_dealer_code"], request["to_dcn"]) == account
            ):
                request.update(request_state="CANCELLED", closed_seq=command["seq"])
                cancelled_count += 1
        return {
            "previous_status": previous_status,
            "cancelled_requests": cancelled_count,
        }

    def _decide(self, command: dict, records: dict) -> dict:
        if not self._waiting(command):
            return {"error_code": "NO_PENDING_TRANSFER"}
        owners = self._owners(command)
        decision = command["decision"]
        if all(row["dealer_code"] != command["dealer_code"] for row in owners):
            return {"error_code": "NOT_OWNER"}
        request = self._waiting(command)[0]
        request.update(
            request_state=decision, reason=command["reason"], closed_seq=command["seq"]
        )
        claimant = records.get((request["to_dealer_code"], request["to_dcn"]))
        if claimant and claimant["status"] == "PENDING":
            claimant["status"] = "ACTIVE" if decision == "APPROVED" else "EXPIRED"
            for row in owners:
                if decision == "APPROVED" and row["ccid"] != claimant["ccid"]:
                    row["status"] = "EXPIRED"
        return {"transfer_id": request["transfer_id"]}

    def _follow_owners(self, machine: tuple, seq: int | None, ts) -> None:
        for record in self._records[machine].values():
            key = tuple(record[name] for name in RECORD_KEY)
            if _is_active_owner(record) and key not in self._open_periods:
                period = dict(
                    zip(RECORD_KEY, key), ccid=record["ccid"], from_seq=seq, to_seq=None
                )
                self._open_periods[key] = period | {"from_ts": ts, "to_ts": None}
                self.periods.append(self._open_periods[key])
            elif not _is_active_owner(record) and key in self._open_periods:
                self._open_periods.pop(key).update(to_seq=seq, to_ts=ts)
