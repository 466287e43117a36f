"""Point-in-time views of the registry during a run, without storing a snapshot for each.

Every query and command has a logical timestamp, its *moment*, such as its file number. A query sees
only the commands with an earlier moment. Changes and the queries on the changed keys are sorted
into one timeline and split into evenly sized blocks, so a frequently queried and updated asset
doesn't cause task skew.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from fleetdeed.operators.joins import semi_join, skew_join
from fleetdeed.operators.merge.effects import (
    get_asset_updates,
    get_record_changes,
    apply_manufacturer_overrides,
)
from fleetdeed.operators.ordering import running
from fleetdeed.operators.records import enrich_records, prune_dimensions, live_records
from fleetdeed.registry import MasterData
from fleetdeed.schemas import (
    ASSET_KEY,
    METADATA_FIELDS,
    NAME_FIELDS,
    RECORD_KEY,
    RECORD_STATE,
)
from fleetdeed.sources.results import run_concurrently
from fleetdeed.sources.scratch import input_bytes, materialize


def get_all_known_records(records: DataFrame, effects: DataFrame) -> DataFrame:
    """Union the pre-run records with the keys the run inserted, whose other fields are null."""
    inserts = effects.where(isnotnull("record_status") & isnull("previous_status"))
    return records.unionByName(inserts.select(RECORD_KEY), allowMissingColumns=True)


def get_live_records_as_of(
    queried_records: DataFrame,
    effects: DataFrame,
    assets: DataFrame,
    master: MasterData,
    moment: str,
) -> DataFrame:
    """Return the queried records that were live at their `moment`, enriched as of that time.

    `queried_records` must be materialized rows from `get_all_known_records`. `effects` must also
    have the column named by `moment`, increasing with `seq`.
    """
    manufacturer_data = semi_join(assets, effects, ASSET_KEY).select(
        *ASSET_KEY, "factory"
    )
    asset_changes = apply_manufacturer_overrides(
        get_asset_updates(effects).join(manufacturer_data, ASSET_KEY, "left")
    )
    record_changes = get_record_changes(effects, moment)
    patch_jobs = (
        partial(
            changed_by_then,
            queried_records,
            record_changes,
            RECORD_KEY,
            RECORD_STATE + NAME_FIELDS,
            moment,
        ),
        partial(
            changed_by_then,
            queried_records,
            asset_changes,
            ASSET_KEY,
            METADATA_FIELDS,
            moment,
        ),
    )
    record_patches, asset_patches = run_concurrently(
        queried_records.sparkSession, patch_jobs
    )
    if input_bytes(queried_records) < input_bytes(assets):
        assets, master = prune_dimensions(queried_records, assets, master)
    records = live_records(
        _apply_patches(queried_records, record_patches, [*RECORD_KEY, moment])
    )
    return _apply_patches(
        enrich_records(records, assets, master), asset_patches, [*ASSET_KEY, moment]
    )


def changed_by_then(
    rows: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
    moment: str,
) -> DataFrame:
    """Materialize an as-of `patch` per key and `moment` in `rows`, for keys that have changes.

    The patch holds each field's latest value, in `seq` order, among changes with an earlier moment.
    A null field in a change preserves the previous value.
    """
    queries = semi_join(rows.select(*key, moment), changes, key).distinct()
    updates = changes.select(*key, moment, "seq", *fields)
    timeline = queries.unionByName(updates, allowMissingColumns=True)
    seq = col("seq")
    latest_value_aggs = {
        f"_{name}": (F.max, when(seq.isNotNull() & isnotnull(name), struct(seq, name)))
        for name in fields
    }
    patch = struct(*(col(f"_{name}")[name].alias(name) for name in fields)).alias(
        "patch"
    )
    query_results = running(
        timeline, key, [moment, seq.asc_nulls_first()], **latest_value_aggs
    ).where(seq.isNull())
    return materialize(query_results.select(*key, moment, patch))


def _apply_patches(rows: DataFrame, patches: DataFrame, on: Sequence[str]) -> DataFrame:
    fields = patches.schema["patch"].dataType.names
    patched_columns = {name: coalesce(col("patch")[name], name) for name in fields}
    return (
        skew_join(rows, patches, on, "left")
        .withColumns(patched_columns)
        .select(*rows.columns)
    )
