"""Incrementally maintain a per-dealer drift scorecard from journal entries arriving in any order.

The store holds four tables: `scorecard`; `positions`, the latest entry and verdict per record key
(returns are retained so a late entry can't reopen a position); `registered`, the registry fields
being compared; and `live_records`, a count per dealer. The last two are written by the first
batch. Later batches read only the rows for their own serials and apply deltas to the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators.joins import semi_join
from fleetdeed.operators.ledger import (
    compare_positions,
    get_latest_entries,
    get_registered_fields,
    normalize_entries,
)
from fleetdeed.registry import Registry
from fleetdeed.schemas import RECORD_KEY
from fleetdeed.sources.registry_store import BUCKET_KEY
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Replace, Snapshot, SnapshotStore, Upsert
from fleetdeed.streaming.feeds import follow

_VERDICT_BY_COUNT_COLUMN = {
    "match_count": "MATCH",
    "differs_count": "DIFFERS",
    "ledger_only_count": "LEDGER_ONLY",
}


def follow_drift(
    entries: DataFrame,
    store: SnapshotStore,
    registry: Registry,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that scores journal entries against a static registry."""
    return follow(
        entries,
        store,
        lambda batch_df: load_entries(store, batch_df, registry),
        interval,
    )


def load_entries(
    store: SnapshotStore, ledger: DataFrame, registry: Registry
) -> Snapshot:
    """Upsert positions and update the scorecard from a batch of journal entries."""
    parent = store.latest()
    entries = normalize_entries(ledger)
    counts = ledger.select("dealer_code").distinct()
    changes = {}
    if parent.version:
        registered = parent.near("registered", entries)
        previous_positions = materialize(
            semi_join(parent.near("positions", entries), entries, RECORD_KEY)
        )
        entries = entries.unionByName(previous_positions.drop("verdict"))
        for partial_counts in (
            parent["scorecard"],
            _signed_verdict_counts(previous_positions, -1),
        ):
            counts = counts.unionByName(partial_counts, allowMissingColumns=True)
        live_counts = parent["live_records"]
    else:
        registered = materialize(
            get_registered_fields(registry.records, registry.assets)
        )
        live_counts = registered.groupBy("dealer_code").count()
        changes["registered"] = Replace(registered, RECORD_KEY, BUCKET_KEY)
        changes["live_records"] = Replace(live_counts)

    positions = materialize(_classify_latest_entries(entries, registered))
    counts = counts.unionByName(
        _signed_verdict_counts(positions, 1), allowMissingColumns=True
    )
    changes["positions"] = Upsert(positions, RECORD_KEY, BUCKET_KEY)
    changes["scorecard"] = Replace(_build_scorecard(counts, live_counts))
    return store.commit(parent, changes)


def _classify_latest_entries(entries: DataFrame, registered: DataFrame) -> DataFrame:
    """Return the latest entry per key with its verdict, which is null for return entries."""
    comparison = compare_positions(
        get_latest_entries(entries), semi_join(registered, entries, RECORD_KEY)
    )
    verdict = when(col("is_held"), col("verdict")).alias("verdict")
    return comparison.select(*entries.columns, verdict)


def _signed_verdict_counts(positions: DataFrame, sign: int) -> DataFrame:
    count_exprs = (
        when(col("verdict") == verdict, sign).alias(name)
        for name, verdict in _VERDICT_BY_COUNT_COLUMN.items()
    )
    return positions.select("dealer_code", *count_exprs)


def _build_scorecard(counts: DataFrame, live_counts: DataFrame) -> DataFrame:
    live_count = zeroifnull("count")
    match_count = col("match_count")
    total_count = live_count + col("ledger_only_count")
    return (
        counts.groupBy("dealer_code")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _VERDICT_BY_COUNT_COLUMN)
        )
        .join(live_counts, "dealer_code", "left")
        .select(
            "dealer_code",
            *_VERDICT_BY_COUNT_COLUMN,
            (live_count - match_count - col("differs_count")).alias(
                "registry_only_count"
            ),
            try_divide(total_count - match_count, total_count).alias("drift_rate"),
        )
    )
