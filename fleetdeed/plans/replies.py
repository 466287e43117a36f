"""Jobs that process the log of responses captured from a remote registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetdeed.operators import replies, traffic
from fleetdeed.operators.mirror import MIRROR_COLUMNS
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import SnapshotStore
from fleetdeed.sources.tables import Tables
from fleetdeed.streaming.reply_log import load_mirror

_CALL_ORDER = ["call_id", "position"]


def read_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each search response's shape, write its records and quarantine unparseable bodies."""
    parsed = materialize(
        replies.parse_search_replies(_read_response_log(spark, data_dir))
    )
    ResultFolder(spark, output_dir).store_all(
        {
            "Records": parsed.where("position > 0").drop(
                "shape", "record_count", "body"
            ),
            "Quarantine": parsed.where("record_count IS NULL").select(
                "reply_id", "shape", "body"
            ),
        }
    )
    return parsed.where("position <= 1").select("reply_id", "shape", "record_count")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested search response records, including malformed ones, into report columns."""
    return replies.flatten_reply_records(_read_response_log(spark, data_dir))


def normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize responses to a common envelope: success flag, tracking id and structured error."""
    return replies.build_envelopes(_read_response_log(spark, data_dir))


def response_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response as a one-line message for display in a sheet."""
    return replies.build_messages(_read_response_log(spark, data_dir))


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed calls and whether each is retryable."""
    return replies.failures(_read_response_log(spark, data_dir))


def lookup_from_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the first run's result sheet, distinguishing found, empty and failed lookups."""
    first_run = _read_response_log(spark, data_dir).where(col("run_no") == 1)
    rows = materialize(replies.get_lookup_runs(first_run).drop("run_no"))
    stored = ResultFolder(spark, output_dir).store_all(
        {
            "Lookup Results": rows.orderBy(*_CALL_ORDER),
            "Lookup Tally": replies.count_lookup_outcomes(rows),
        }
    )
    return stored[0]


def rerun_failed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rerun results over failed lookups in the result sheet, and write the keys to retry."""
    response_log = _read_response_log(spark, data_dir)
    merged = replies.select_best_runs(
        materialize(replies.get_lookup_runs(response_log))
    )
    stored = ResultFolder(spark, output_dir).store_all(
        {
            "Lookup Results": merged.orderBy(*_CALL_ORDER),
            "Rerun Keys": replies.get_keys_to_rerun(merged, response_log),
        }
    )
    return stored[0]


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and exhausted retries per dealer and route."""
    return traffic.count_retry_outcomes(_read_response_log(spark, data_dir))


def throttle_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls per minute at which each dealer is throttled, to rate-limit bulk runs."""
    return traffic.compute_throttling_loads(_read_response_log(spark, data_dir))


def mirror_from_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a mirror table of all records seen in responses, loading first runs, then reruns.

    The load is incremental: later runs on the same output folder add only new responses.
    """
    response_log = _read_response_log(spark, data_dir)
    store = SnapshotStore(spark, f"{ResultFolder(spark, output_dir).path}/mirror")
    is_first_run = col("run_no") == 1
    load_mirror(store, response_log.where(is_first_run))
    return load_mirror(store, response_log.where(~is_first_run))["mirror"].select(
        *MIRROR_COLUMNS
    )


def _read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["responses"]
