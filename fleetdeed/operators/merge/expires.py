"""Fast path for feeds that contain only EXPIRE commands and need no ordered replay.

Such a feed never reactivates a record, so only the first command for each record can succeed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from fleetdeed.functions.records import is_live, is_pending_transfer, is_owner
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.merge.tasks import COMMAND_RESULT_TYPES
from fleetdeed.registry import Registry
from fleetdeed.schemas import ACCOUNT_KEY, RECORD_KEY, REQUEST_KEY


def evaluate_expires(registry: Registry, commands: DataFrame) -> DataFrame:
    """Add the `CommandResult` fields to each command, matching the ownership rules' output."""
    expired_record = struct(
        *ACCOUNT_KEY, "ccid", "ownership_type", lit("EXPIRED"), lit(None), is_owner()
    )
    claimant_renames = {"to_dealer_code": "dealer_code", "to_dcn": "dcn"}
    request_queues = (
        registry.requests.where(is_pending_transfer())
        .withColumnsRenamed(claimant_renames)
        .groupBy(*RECORD_KEY)
        .agg(
            sort_array(collect_list(struct(*REQUEST_KEY, *ACCOUNT_KEY))).alias("queue")
        )
    )
    targets = (
        commands.groupBy(*RECORD_KEY)
        .agg(F.min("seq").alias("first_seq"))
        .join(
            registry.records.select(
                *RECORD_KEY, "status", expired_record.alias("expired")
            ),
            RECORD_KEY,
        )
        .join(request_queues, RECORD_KEY, "left")
    )

    succeeds = is_live() & (col("seq") == col("first_seq"))
    withdrawn_requests = when(succeeds & (col("status") == "PENDING"), col("queue"))
    values = {
        "error_code": when(succeeds, None).otherwise("NOT_FOUND"),
        "previous_status": when(succeeds, col("status")).when(
            isnotnull("status"), "EXPIRED"
        ),
        "changed_records": when(succeeds, array("expired")).otherwise(array()),
        "closed_requests": coalesce(withdrawn_requests, array()),
    }
    result_cols = (
        lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in COMMAND_RESULT_TYPES.items()
    )
    return skew_join(commands, targets, RECORD_KEY, "left").select(
        *commands.columns, *result_cols
    )
