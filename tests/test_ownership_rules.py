"""Example-based and property-based tests for the ownership rules."""

from hypothesis import given
from hypothesis import strategies as st

from fleetdeed.operators.merge.rules import Event, MachineState
from fleetdeed.plans import merges
from tests.small_network import (
    ACCOUNTS,
    MACHINE,
    decision,
    expire,
    feed,
    write_network_folder,
    record,
    upsert,
)
from tests.support import collect_sorted_tuples

HISTORY = [
    (upsert("a", model=None), "REFUSED", "NEW_RECORD_FIELDS", None, 0),
    (upsert("a"), "UNCONTESTED", None, "INSERT", 0),
    (upsert("c", "leased"), "COEXISTS", None, "INSERT", 0),
    (upsert("b"), "SAME_DEALER", None, "INSERT", 1),
    (upsert("d"), "UNCONTESTED", None, "INSERT", 0),
    (upsert("c"), "CROSS_DEALER", None, "PATCH", 0),
    (upsert("c"), "REFUSED", "400.218", None, 0),
    (decision("SOUTH", "approved"), "REFUSED", "NOT_OWNER", None, 0),
    (decision("NORTH", "REJECTED", "still ours"), "TRANSFER_REJECTED", None, None, 1),
    (upsert("a"), "CROSS_DEALER", None, "REACTIVATE", 0),
    (expire("a"), "CLAIM_WITHDRAWN", None, None, 1),
    (decision("NORTH", "APPROVED"), "REFUSED", "NO_PENDING_TRANSFER", None, 0),
    (
        upsert("c", None, model=None, model_year=None),
        "CROSS_DEALER",
        None,
        "REACTIVATE",
        0,
    ),
    (decision("WEST", "APPROVED"), "TRANSFER_APPROVED", None, None, 2),
    (expire("c"), "EXPIRED", None, None, 1),
    (expire("c"), "REFUSED", "NOT_FOUND", None, 0),
]


def test_command_history_exercises_every_rule(spark, tmp_path):
    data_dir = write_network_folder(
        tmp_path, commands=feed(*(step[0] for step in HISTORY))[::-1]
    )

    explained_df = merges.explain_commands(spark, data_dir)
    assert collect_sorted_tuples(
        explained_df, "seq", "rule", "error_code", "change_kind", "expired_records"
    ) == [(seq, *step[1:]) for seq, step in enumerate(HISTORY, 1)]
    history_df = merges.ownership_history(spark, data_dir)
    assert collect_sorted_tuples(history_df, "from_seq", "to_seq", "dcn") == [
        (2, 4, "a"),
        (4, 14, "b"),
        (5, 14, "d"),
        (14, 15, "c"),
    ]
    audit_trail_df = merges.transfer_audit_trail(spark, data_dir)
    assert collect_sorted_tuples(
        audit_trail_df, "opened_seq", "closed_seq", "request_state", "reason"
    ) == [
        (6, 9, "REJECTED", "still ours"),
        (10, 11, "CANCELLED", None),
        (13, 14, "APPROVED", None),
    ]


def test_only_owner_can_update_metadata_and_factory_values_take_precedence(
    spark, tmp_path
):
    data_dir = write_network_folder(
        tmp_path,
        assets=[MACHINE | {"model": "old", "factory": {"model_year": "1999"}}],
        ownership_records=[record("a")],
        commands=feed(
            upsert("a", model="owner's"), upsert("c", "rental", model="renter's")
        ),
    )
    assets_df = merges.guard_metadata(spark, data_dir)
    assert collect_sorted_tuples(
        assets_df, "model", "model_year", "ignored_updates"
    ) == [("owner's", "1999", 1)]


STEPS = st.tuples(
    st.sampled_from(["UPSERT", "UPSERT", "EXPIRE", "TRANSFER"]),
    st.sampled_from(list(ACCOUNTS)),
    st.sampled_from(["OWNED", "OWNED", "LEASED", None]),
    st.sampled_from(["APPROVED", "REJECTED"]),
)


@given(st.lists(STEPS, max_size=60))
def test_any_event_sequence_preserves_ownership_and_transfer_invariants(steps):
    state = MachineState()
    for seq, (op, dcn, ownership_type, transfer_decision) in enumerate(steps):
        dealer, ccid = ACCOUNTS[dcn]
        claims_before = state.claims()
        result = state.take(
            Event(
                op,
                seq,
                1,
                dealer,
                dcn,
                ccid,
                ownership_type,
                None,
                transfer_decision,
                bool(ownership_type),
            )
        )

        (owners, _), (pending, requests) = state.claims()
        assert len({owner.ccid for owner in owners}) <= 1
        assert len(requests) <= 1
        assert [claim.dcn for claim in pending] == [request.dcn for request in requests]
        if result.error_code:
            assert state.claims() == claims_before
            assert not result.changed_records
