"""Jobs that process dealers' equipment journals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetdeed.operators import ledger, matching, owners
from fleetdeed.operators.ordering import with_sequence_id
from fleetdeed.schemas import RECORD_KEY
from fleetdeed.sources.results import ResultFolder, run_concurrently
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.tables import Tables


def ledger_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the journals' current machine holdings and quarantine entries with incomplete keys."""
    entries = Tables(spark, data_dir)["dealer_ledger"]
    ResultFolder(spark, output_dir).write(
        "Quarantine", ledger.find_incomplete_entries(entries)
    )
    return ledger.get_current_positions(entries)


def reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile journals with the registry by key, and write the drift and counts per dealer."""
    reconciled = _reconcile_tables(Tables(spark, data_dir))
    reconciled = materialize(
        reconciled.select(*RECORD_KEY, "verdict", "differing_fields")
    )
    drift = reconciled.where(col("verdict") != "MATCH")
    counts = reconciled.groupBy("dealer_code", "verdict").agg(
        count("*").alias("key_count")
    )
    results = ResultFolder(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(results.write, "Drift", drift, per="dealer_code"),
            partial(results.write, "Drift Counts", counts),
        ],
    )
    return reconciled


def reconcile_proposals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose commands that would resolve the drift, and write them per dealer for approval.

    The output is a command feed missing only `principal`. Expires are ordered first for each
    machine, so a record that is about to expire does not block a claim.
    """
    tables = Tables(spark, data_dir)
    drift = materialize(_reconcile_tables(tables).where(col("verdict") != "MATCH"))
    proposals = materialize(
        ledger.propose_commands(
            drift, tables["ownership_records"], tables["dealer_customers"]
        )
    )
    feed = ledger.to_raw_commands(
        with_sequence_id(proposals, ["op", *RECORD_KEY]), "challenges_owner"
    )
    ResultFolder(spark, output_dir).write("Proposals", feed, per="party_number")
    return proposals


def enrich_with_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine's current owner and subscription status for each journal entry."""
    tables = Tables(spark, data_dir)
    entries = tables["dealer_ledger"]
    enriched = owners.with_owner(entries, tables["ownership_records"])
    return enriched.drop(*(name for name in entries.columns if name != "entry_id"))


def match_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match journal entries that have no customer number to accounts by name."""
    tables = Tables(spark, data_dir)
    return matching.fuzzy_match_accounts(
        tables["dealer_ledger"], tables["dealer_customers"]
    )


def _reconcile_tables(tables: Tables) -> DataFrame:
    return ledger.reconcile_positions(
        tables["dealer_ledger"], tables["ownership_records"], tables["assets"]
    )
