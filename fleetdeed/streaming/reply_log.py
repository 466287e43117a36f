"""Derive failure counts, receipts and a record mirror from a remote registry's call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators import mirror, traffic
from fleetdeed.operators.joins import semi_join
from fleetdeed.schemas import RECORD_KEY
from fleetdeed.sources.scratch import materialize, temporary_tables
from fleetdeed.sources.snapshots import Append, Snapshot, SnapshotStore, Upsert
from fleetdeed.streaming.feeds import follow, filter_new_rows

_SLOT_KEY = ["tracking_id", "slot"]


def follow_failures(
    replies: DataFrame, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `hours` table of attempt and failure counts per dealer and hour."""
    return follow(replies, store, lambda batch: load_failures(store, batch), interval)


def load_failures(store: SnapshotStore, replies: DataFrame) -> Snapshot:
    """Add new replies to the hourly counts by event time, no matter how late they arrive.

    A watermark would drop late replies, and without one Spark's streaming state grows unbounded.
    The counts are therefore kept in the stored table, and a batch rewrites only the affected hours.
    """
    parent = store.latest()
    replies, high_water = filter_new_rows(replies, "reply_id", parent, "seen")
    key = ["party_number", "hour_start"]
    hourly_counts = traffic.count_hourly_failures(replies)
    if "hours" in parent:
        sum_exprs = [
            F.sum(name).alias(name) for name in hourly_counts.columns if name not in key
        ]
        stored_counts = semi_join(
            parent.near("hours", hourly_counts), hourly_counts, key
        )
        hourly_counts = (
            hourly_counts.unionByName(stored_counts).groupBy(*key).agg(*sum_exprs)
        )
    changes = {
        "hours": Upsert(hourly_counts, key, by="hour_start"),
        "seen": Append(replies.select("reply_id")),
    }
    return store.commit(parent, changes, high_water=high_water)


def load_mirror(store: SnapshotStore, replies: DataFrame) -> Snapshot:
    """Upsert the records in new replies into the `mirror` table. Load order does not matter."""
    parent = store.latest()
    replies, high_water = filter_new_rows(replies, "reply_id", parent, "seen")
    with temporary_tables(store.spark):
        records = mirror.extract_observations(replies)
        if "mirror" in parent:
            records = materialize(records)
            records = records.unionByName(
                semi_join(parent.near("mirror", records), records, RECORD_KEY)
            )
        changes = {
            "mirror": Upsert(
                mirror.merge_observations(records), RECORD_KEY, by="serial_number"
            ),
            "seen": Append(replies.select("reply_id")),
        }
        return store.commit(parent, changes, high_water=high_water)


def follow_receipts(
    commands: DataFrame,
    replies: DataFrame,
    store: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `receipts` table, marking each sent command accepted, failed or unanswered."""
    events = traffic.get_sent_writes(commands).unionByName(
        traffic.get_write_replies(replies), allowMissingColumns=True
    )
    return follow(events, store, lambda batch: _load_receipts(store, batch), interval)


def _load_receipts(store: SnapshotStore, events: DataFrame) -> Snapshot:
    """Match the batch's commands to replies, and rematch earlier ones its replies may answer.

    All three tables are stored by time slot, so a batch touches only the slots near its events.
    """
    parent = store.latest()
    events = events.withColumn("slot", traffic.time_bucket_start())
    sent = events.where(isnotnull("seq")).drop("reply_id", "status_code")
    replies = events.where(isnull("seq")).drop("seq")
    changes = {
        "sent": Upsert(sent, ["slot", "seq"], by="slot"),
        "answers": Upsert(replies, ["slot", "reply_id"], by="slot"),
    }
    if parent.version:
        sent = materialize(
            sent.unionByName(_read_nearby_slots(parent, "sent", replies, -1))
        )
        replies = replies.unionByName(_read_nearby_slots(parent, "answers", sent, 1))
    receipts = traffic.match_write_replies(sent.drop("slot"), replies.drop("slot"))
    changes["receipts"] = Upsert(receipts, ["slot", "seq"], by="slot")
    return store.commit(parent, changes)


def _read_nearby_slots(
    parent: Snapshot, table: str, events: DataFrame, offset: int
) -> DataFrame:
    """Read stored rows with an event's tracking ID, from its time slot or the one at `offset`."""
    slots = explode(
        array(traffic.time_bucket_start(), traffic.time_bucket_start(offset))
    )
    join_keys = events.select("tracking_id", slots.alias("slot"))
    return semi_join(parent.near(table, join_keys), join_keys, _SLOT_KEY)
