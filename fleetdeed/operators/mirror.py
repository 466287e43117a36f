"""A local mirror of a remote registry's records, built from its search replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, struct

from fleetdeed.functions.records import RECORD_FIELDS
from fleetdeed.operators.replies import flatten_reply_records
from fleetdeed.schemas import RECORD_KEY

MIRROR_COLUMNS = [*RECORD_FIELDS, "first_seen", "last_seen", "sighting_count"]


def extract_observations(replies: DataFrame) -> DataFrame:
    """Convert each reply record with a complete key to a mirror row with `sighting_count` 1."""
    has_complete_key = least(*map(length, RECORD_KEY)) > 0
    tracking_columns = {
        "first_seen": col("ts"),
        "sighting_count": lit(1).cast("bigint"),
    }
    records = flatten_reply_records(replies, "ts").where(has_complete_key)
    return records.withColumns(tracking_columns).withColumnRenamed("ts", "last_seen")


def merge_observations(observations: DataFrame) -> DataFrame:
    """Merge to one row per record key, keeping the latest values by event time, not load order."""
    value_columns = [name for name in RECORD_FIELDS if name not in RECORD_KEY]
    return (
        observations.groupBy(*RECORD_KEY)
        .agg(
            F.max(struct("last_seen", "reply_id", "position", *value_columns)).alias(
                "latest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.sum("sighting_count").alias("sighting_count"),
        )
        .select(*RECORD_KEY, "latest.*", "first_seen", "sighting_count")
    )
