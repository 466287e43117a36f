"""Ownership rules that define how a command changes a single machine's state.

Only state that can affect later commands is tracked here: each record's customer, type and status,
and the queue of open transfer requests. Names, metadata and reasons are merged by Spark afterwards.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from fleetdeed.error_codes import TRANSFER_PENDING


class Event(NamedTuple):
    """A command or, when `op` is RECORD or REQUEST, an initial state row."""

    op: str
    seq: int | None
    generation: int | None
    dealer_code: str
    dcn: str | None
    ccid: str | None
    ownership_type: str | None
    status: str | None
    decision: str | None
    can_create: bool | None


class Record(NamedTuple):
    """An ownership record. `owned_since` is the seq that started its latest ownership period."""

    dealer_code: str
    dcn: str
    ccid: str
    ownership_type: str
    status: str
    owned_since: int | None = None
    was_owning: bool = False

    @property
    def owning(self) -> bool:
        return self.status == "ACTIVE" and self.ownership_type == "OWNED"


class TransferRequest(NamedTuple):
    """An open transfer request, with the account of its claimant."""

    generation: int
    request_no: int
    dealer_code: str
    dcn: str


class CommandResult(NamedTuple):
    """The result of applying a command. If `error_code` is set, no state changed.

    `changed_records` starts with the command's target record, or the claimant's for a transfer.
    """

    error_code: str | None = None
    previous_status: str | None = None
    record_status: str | None = None
    may_edit_asset: bool | None = None
    challenged_dealer: str | None = None
    changed_records: tuple[Record, ...] = ()
    closed_requests: tuple[TransferRequest, ...] = ()


def _account_key(row: Event | Record | TransferRequest) -> tuple[str, str]:
    return row.dealer_code, row.dcn


class MachineState:
    """One machine's records and open requests, updated as commands are applied."""

    def __init__(self) -> None:
        self._records: dict[tuple[str, str], Record] = {}
        self._requests: list[TransferRequest] = []
        # Index of owner records: dealer code -> customer (ccid) -> customer numbers (dcn).
        self._owners: dict[str, dict[str, set[str]]] = {}

    def take(self, event: Event) -> CommandResult | None:
        """Apply a command and return its result, or load an initial state row and return None.

        Requests must be loaded oldest first.
        """
        match event.op:
            case "UPSERT":
                return self._upsert(event)
            case "EXPIRE":
                return self._expire(event)
            case "TRANSFER":
                return self._decide(event)
            case "RECORD":
                values = event.ccid, event.ownership_type, event.status, event.seq
                self._put(Record(*_account_key(event), *values))
            case "REQUEST":
                self._requests.append(
                    TransferRequest(event.generation, event.seq, *_account_key(event))
                )
        return None

    def claims(self) -> list[tuple[list[Record], list[TransferRequest]]]:
        """Return the state that affects other accounts' commands: owners, then pending claims."""
        records = sorted(
            record._replace(was_owning=False) for record in self._records.values()
        )
        pending = [
            r._replace(owned_since=None) for r in records if r.status == "PENDING"
        ]
        return [([r for r in records if r.owning], []), (pending, list(self._requests))]

    def _upsert(self, command: Event) -> CommandResult:
        target = self._records.get(_account_key(command))
        previous_status = target.status if target else None
        if not target and not command.can_create:
            return CommandResult("NEW_RECORD_FIELDS")
        ownership_type = command.ownership_type or target.ownership_type
        is_claim = ownership_type == "OWNED" and not (target and target.owning)
        if self._requests and (is_claim or previous_status == "PENDING"):
            return CommandResult(TRANSFER_PENDING, previous_status)

        record = Record(*_account_key(command), command.ccid, ownership_type, "ACTIVE")
        challenged_dealer, expired_owners = None, ()
        if ownership_type == "OWNED":
            other_dealers = sorted(self._owners.keys() - {command.dealer_code})
            if conflicting_owner := next(self._rivals(record, other_dealers), None):
                challenged_dealer = conflicting_owner.dealer_code
                self._requests.append(
                    TransferRequest(
                        command.generation, command.seq, *_account_key(command)
                    )
                )
            else:
                expired_owners = self._displace_rivals(record, command)
        status = "ACTIVE" if challenged_dealer is None else "PENDING"
        changed = (self._set_status(record, status, command), *expired_owners)
        may_edit_asset = not self._owners or command.dealer_code in self._owners
        return CommandResult(
            None, previous_status, status, may_edit_asset, challenged_dealer, changed
        )

    def _expire(self, command: Event) -> CommandResult:
        account = _account_key(command)
        target = self._records.get(account)
        previous_status = target.status if target else None
        if previous_status not in ("ACTIVE", "PENDING"):
            return CommandResult("NOT_FOUND", previous_status)
        withdrawn = ()
        if previous_status == "PENDING":
            withdrawn = tuple(r for r in self._requests if _account_key(r) == account)
            self._requests = [r for r in self._requests if _account_key(r) != account]
        changed = (self._set_status(target, "EXPIRED", command),)
        return CommandResult(
            previous_status=previous_status,
            changed_records=changed,
            closed_requests=withdrawn,
        )

    def _decide(self, command: Event) -> CommandResult:
        if not self._requests:
            return CommandResult("NO_PENDING_TRANSFER")
        if command.dealer_code not in self._owners:
            return CommandResult("NOT_OWNER")
        request = self._requests.pop(0)
        claimant = self._records.get(_account_key(request))
        if not claimant or claimant.status != "PENDING":
            changed = ()
        elif command.decision == "APPROVED":
            expired_owners = self._displace_rivals(claimant, command)
            changed = (self._set_status(claimant, "ACTIVE", command), *expired_owners)
        else:
            changed = (self._set_status(claimant, "EXPIRED", command),)
        return CommandResult(changed_records=changed, closed_requests=(request,))

    def _rivals(self, claimant: Record, dealers: Iterable[str]) -> Iterator[Record]:
        """Yield conflicting owner records, whose account and customer differ from the claimant's.

        The same customer may own a machine through multiple dealers.
        """
        for dealer in dealers:
            for ccid, dcns in self._owners[dealer].items():
                if ccid != claimant.ccid:
                    accounts = ((dealer, dcn) for dcn in dcns)
                    yield from (
                        self._records[a]
                        for a in accounts
                        if a != _account_key(claimant)
                    )

    def _displace_rivals(self, claimant: Record, command: Event) -> tuple[Record, ...]:
        conflicting_owners = sorted(self._rivals(claimant, self._owners))
        return tuple(
            self._set_status(owner, "EXPIRED", command) for owner in conflicting_owners
        )

    def _set_status(self, record: Record, status: str, command: Event) -> Record:
        old = self._records.get(_account_key(record))
        values = *_account_key(record), record.ccid, record.ownership_type, status
        if old and old.owning:
            new = Record(*values, owned_since=old.owned_since, was_owning=True)
        else:
            becomes_owner = status == "ACTIVE" and record.ownership_type == "OWNED"
            new = Record(*values, owned_since=command.seq if becomes_owner else None)
        self._put(new)
        return new

    def _put(self, record: Record) -> None:
        old = self._records.get(_account_key(record))
        if old and old.owning:
            customers = self._owners[old.dealer_code]
            customers[old.ccid].remove(old.dcn)
            if not customers[old.ccid]:
                del customers[old.ccid]
            if not customers:
                del self._owners[old.dealer_code]
        self._records[_account_key(record)] = record
        if record.owning:
            customers = self._owners.setdefault(record.dealer_code, {})
            customers.setdefault(record.ccid, set()).add(record.dcn)
