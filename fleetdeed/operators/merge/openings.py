"""Select the stored rows that form each machine's initial state for a replay.

A command can depend only on its target record and on the machine's *claims*: its owner records,
pending records and open requests. All other records are excluded from the replay.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
)

from fleetdeed.functions.records import is_pending_transfer, is_owner
from fleetdeed.operators.joins import semi_join
from fleetdeed.registry import Registry
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, RECORD_KEY, RECORD_STATE
from fleetdeed.sources.results import run_concurrently
from fleetdeed.sources.scratch import materialize

# Load order of initial state rows; a later row overwrites an earlier one for the same account.
# OWNING and WAITING are also the indexes of the two components of `MachineState.claims`.
ADDRESSED, OWNING, WAITING = -1, 0, 1


def is_claim() -> Column:
    """Return whether a record is a current or pending owner of its machine."""
    return is_owner() | (col("status") == "PENDING")


def get_working_set(registry: Registry, commands: DataFrame) -> Registry:
    """Return the registry rows that valid commands can read or change, scanning each table once."""
    # Claims match any command for their machine; other records match only on their own account.
    wildcard = array().cast("array<string>")
    account = array(*ACCOUNT_KEY)
    keyed_records = registry.records.withColumn(
        "asker", when(is_claim(), wildcard).otherwise(account)
    )
    keyed_commands = commands.withColumn("asker", explode(array(wildcard, account)))
    return Registry(
        semi_join(registry.assets, commands, ASSET_KEY),
        semi_join(keyed_records, keyed_commands, [*ASSET_KEY, "asker"]).select(
            *registry.records.columns
        ),
        semi_join(registry.requests.where(is_pending_transfer()), commands, ASSET_KEY),
        registry.generation,
    )


def summarize_command_serials(commands: DataFrame) -> DataFrame:
    """Return each serial's `commands` count and a 64-bit mask of target records (`addressed`)."""
    return commands.groupBy("serial_number").agg(
        count("*").alias("commands"), bit_or(_record_bit()).alias("addressed")
    )


def prefilter_registry(candidates: Registry, serials: DataFrame) -> Registry:
    """Filter candidate rows down to the working set plus a few false positives.

    `candidates` holds the stored rows for `serials`, the output of `summarize_command_serials`.
    Unlike `get_working_set`, this joins on serial alone, so rows are filtered within their buckets.
    """
    masks = serials.select(col("serial_number").alias("named"), "addressed")
    may_be_needed = is_claim() | (col("addressed").bitwiseAND(_record_bit()) != 0)
    serial_matches = col("serial_number") == col("named")
    records = candidates.records.join(
        masks, serial_matches & may_be_needed, "left_semi"
    )
    return replace(
        candidates,
        records=records,
        requests=candidates.requests.where(is_pending_transfer()),
    )


def drop_false_positives(prefiltered: Registry, commands: DataFrame) -> Registry:
    """Drop records matched only by hash collision from materialized `prefilter_registry` output."""
    records = prefiltered.records
    is_claim_record = is_claim().eqNullSafe(True)
    key_cols = sorted(RECORD_KEY, key=lambda name: name != "serial_number")
    targets = records.where(~is_claim_record).join(
        commands.select(key_cols).distinct(), key_cols, "left_semi"
    )
    return replace(
        prefiltered, records=records.where(is_claim_record).unionByName(targets)
    )


def materialize_registry(registry: Registry) -> Registry:
    """Materialize a registry subset so that it can be reused without rescanning the source."""
    tables = registry.assets, registry.records, registry.requests
    writes = [partial(materialize, df) for df in tables]
    return Registry(
        *run_concurrently(registry.records.sparkSession, writes), registry.generation
    )


def to_state_events(
    records: DataFrame,
    requests: DataFrame,
    key_cols: Sequence[str],
    owned_since: Column | None = None,
) -> DataFrame:
    """Convert records and requests (carrying the claimant's account) to initial state events."""
    load_order = when(is_owner(), OWNING).when(is_claim(), WAITING).otherwise(ADDRESSED)
    record_events = records.select(
        *key_cols,
        load_order.alias("load_order"),
        lit("RECORD").alias("op"),
        lit(owned_since).cast("bigint").alias("seq"),
        *ACCOUNT_KEY,
        *RECORD_STATE,
    )
    request_events = requests.select(
        *key_cols,
        lit(WAITING).alias("load_order"),
        lit("REQUEST").alias("op"),
        col("request_no").alias("seq"),
        "generation",
        *ACCOUNT_KEY,
    )
    return record_events.unionByName(request_events, allowMissingColumns=True)


def build_initial_states(working: Registry) -> DataFrame:
    """Build the initial state of each machine's first segment from a working set."""
    claimant_renames = {"to_dealer_code": "dealer_code", "to_dcn": "dcn"}
    requests = working.requests.where(is_pending_transfer()).withColumnsRenamed(
        claimant_renames
    )
    return to_state_events(working.records, requests, ASSET_KEY).withColumn(
        "segment", lit(0)
    )


def _record_bit() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(*RECORD_KEY), 64)
    )
