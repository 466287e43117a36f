"""Apply replay effects to produce the updated registry tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from fleetdeed.registry import Registry
from fleetdeed.schemas import (
    ASSET_KEY,
    METADATA_FIELDS,
    NAME_FIELDS,
    RECORD_KEY,
    RECORD_STATE,
    REQUEST_KEY,
)


def merge(
    registry: Registry, effects: DataFrame, only_changed: bool = False
) -> Registry:
    """Merge effects into a registry or its working set. Rows are never deleted.

    With `only_changed`, unchanged machines and records are omitted from the result.
    """
    fields = RECORD_STATE + NAME_FIELDS
    assets = _upsert_fields(
        registry.assets,
        get_asset_updates(effects),
        ASSET_KEY,
        METADATA_FIELDS,
        only_changed,
    )
    return Registry(
        apply_manufacturer_overrides(assets),
        _upsert_fields(
            registry.records,
            get_record_changes(effects),
            RECORD_KEY,
            fields,
            only_changed,
        ),
        _merge_requests(registry.requests, effects, registry.generation + 1),
        registry.generation + 1,
    )


def get_accepted_upserts(effects: DataFrame) -> DataFrame:
    """Return the effects of successful upserts."""
    return effects.where((col("op") == "UPSERT") & (col("outcome") == "OK"))


def get_record_changes(effects: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per command and changed record, with name fields only on upsert targets."""
    exploded = effects.select(
        "*", posexplode("changed_records").alias("place", "record")
    )
    is_target = (col("op") == "UPSERT") & (col("place") == 0)
    name_cols = (when(is_target, col(name)).alias(name) for name in NAME_FIELDS)
    return exploded.select(
        "seq", "ts", *passthrough_cols, *ASSET_KEY, "record.*", *name_cols
    )


def get_asset_updates(effects: DataFrame) -> DataFrame:
    """Return accepted upserts, nulling out metadata that the dealer is not allowed to edit."""
    allowed_updates = {
        name: when(col("may_edit_asset"), col(name)) for name in METADATA_FIELDS
    }
    return get_accepted_upserts(effects).withColumns(allowed_updates)


def apply_manufacturer_overrides(assets: DataFrame) -> DataFrame:
    """Override dealer-entered metadata with the manufacturer's non-null values."""
    factory = col("factory")
    return assets.withColumns(
        {name: coalesce(factory[name], name) for name in METADATA_FIELDS}
    )


def last_supplied(name: str) -> Column:
    """Return an aggregate for the column's latest non-null value, ordered by `seq`."""
    return max_by(name, when(isnotnull(name), col("seq"))).alias(name)


def _upsert_fields(
    target: DataFrame,
    updates: DataFrame,
    key_cols: list[str],
    fields: list[str],
    only_changed: bool,
) -> DataFrame:
    """Upsert rows by key, field by field. Nulls keep the existing value; new keys are inserted."""
    # Put the serial number first: sorting is fastest with a high-cardinality leading column.
    key_cols = sorted(key_cols, key=lambda name: name != "serial_number")
    patches = updates.groupBy(*key_cols).agg(
        struct(*map(last_supplied, fields)).alias("patch")
    )
    new_values = {name: coalesce(col("patch")[name], name) for name in fields}
    if only_changed:
        change_conditions = (
            ~value.eqNullSafe(col(name)) for name, value in new_values.items()
        )
        joined = target.withColumn("is_stored", lit(True)).join(
            patches, key_cols, "right"
        )
        joined = joined.where(reduce(or_, change_conditions, isnull("is_stored")))
    else:
        joined = target.join(patches, key_cols, "full")
    return joined.withColumns(new_values).select(*target.columns)


def _get_closed_requests(effects: DataFrame) -> DataFrame:
    closing_command = struct("op", "decision", "reason", "seq", "ts").alias("closer")
    return effects.select(inline("closed_requests"), closing_command).select(
        *REQUEST_KEY, "closer"
    )


def _merge_requests(
    requests: DataFrame, effects: DataFrame, generation: int
) -> DataFrame:
    new_requests = effects.where(col("record_status") == "PENDING").select(
        lit(generation).alias("generation"),
        col("seq").alias("request_no"),
        col("seq").alias("opened_seq"),
        col("ts").alias("opened_at"),
        *ASSET_KEY,
        col("challenged_dealer").alias("from_dealer_code"),
        col("dealer_code").alias("to_dealer_code"),
        col("dcn").alias("to_dcn"),
        lit("PENDING").alias("request_state"),
    )
    closing_command = col("closer")
    is_decided = closing_command.op == "TRANSFER"
    is_closed = closing_command.isNotNull()
    updates = {
        "request_state": when(is_decided, closing_command.decision).when(
            is_closed, "CANCELLED"
        ),
        "reason": when(is_decided, closing_command.reason),
        "closed_seq": when(is_closed, closing_command.seq),
        "closed_at": when(is_closed, closing_command.ts),
    }
    return (
        requests.unionByName(new_requests, allowMissingColumns=True)
        .join(_get_closed_requests(effects), REQUEST_KEY, "left")
        .withColumns(
            {name: update.otherwise(col(name)) for name, update in updates.items()}
        )
        .select(*requests.columns)
    )
