"""Propensity models for record subscriptions and transfer request approvals.

Each `predict_*` function returns a `prediction`, a `baseline` score to compare it against, and the
ground `truth` as 0 or 1 where known.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, when

from fleetdeed.functions.fields import parse_model_year
from fleetdeed.functions.records import is_live
from fleetdeed.functions.text import null_to_blank
from fleetdeed.models import evidence
from fleetdeed.models.evidence import Contexts, Moments, build_context
from fleetdeed.operators.transfers import is_decided
from fleetdeed.schemas import ASSET_KEY, RECORD_KEY

YEARS_PER_VINTAGE = 4

# Each model's feature columns and their smoothing weights. Customers and deciding dealers behave
# consistently, so a few examples are already informative and need less smoothing.
SUBSCRIPTION_WEIGHTS = {"ownership_type": 20, "vintage": 20, "make_code": 30, "ccid": 8}
APPROVAL_WEIGHTS = {"deciding_dealer": 4, "vintage": 20}


def train_subscription(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Learn subscription rates by ownership type, machine age, make and customer."""
    examples = _build_subscription_examples(records, assets)
    return evidence.compute_moments(examples, _build_contexts(SUBSCRIPTION_WEIGHTS))


def predict_subscription(
    records: DataFrame, assets: DataFrame, model: DataFrame
) -> DataFrame:
    """Score each live record in the training set, leaving out its own label."""
    examples = _build_subscription_examples(records, assets)
    return evidence.with_evidence(
        examples, model, _build_contexts(SUBSCRIPTION_WEIGHTS)
    ).select(
        *RECORD_KEY,
        col("label").alias("truth"),
        evidence.predict_probability(SUBSCRIPTION_WEIGHTS).alias("prediction"),
        Moments.of("ownership_type").mean().alias("baseline"),
    )


def train_approval(
    requests: DataFrame, assets: DataFrame, cutoff: datetime
) -> DataFrame:
    """Learn approval rates by deciding dealer and machine age from decisions before `cutoff`."""
    closed_requests = requests.where(
        (col("opened_at") < cutoff) & (col("closed_at") < cutoff)
    )
    examples = _build_approval_examples(closed_requests, assets).withColumnRenamed(
        "truth", "label"
    )
    return evidence.compute_moments(examples, _build_contexts(APPROVAL_WEIGHTS))


def predict_approval(
    requests: DataFrame, assets: DataFrame, cutoff: datetime, model: DataFrame
) -> DataFrame:
    """Score each request opened at or after `cutoff`."""
    examples = _build_approval_examples(
        requests.where(col("opened_at") >= cutoff), assets
    )
    holdout = examples.withColumn("label", lit(None).cast("int"))
    return evidence.with_evidence(
        holdout, model, _build_contexts(APPROVAL_WEIGHTS)
    ).select(
        "transfer_id",
        "truth",
        evidence.predict_probability(APPROVAL_WEIGHTS).alias("prediction"),
        Moments.of("deciding_dealer").mean(0.5, 2).alias("baseline"),
    )


def _build_contexts(weights: dict[str, int]) -> Contexts:
    return {name: build_context(name) for name in weights}


def _with_vintage(df: DataFrame, assets: DataFrame) -> DataFrame:
    vintage = floor(parse_model_year() / YEARS_PER_VINTAGE).alias("vintage")
    return df.join(assets.select(*ASSET_KEY, vintage), ASSET_KEY, "left")


def _build_subscription_examples(records: DataFrame, assets: DataFrame) -> DataFrame:
    live_records = records.where(is_live()).withColumn(
        "label", col("has_subscription").cast("int")
    )
    return _with_vintage(live_records, assets)


def _build_approval_examples(requests: DataFrame, assets: DataFrame) -> DataFrame:
    is_approved = when(is_decided(), (col("request_state") == "APPROVED").cast("int"))
    columns = {
        "truth": is_approved,
        "deciding_dealer": null_to_blank("from_dealer_code"),
    }
    return _with_vintage(requests.withColumns(columns), assets)
