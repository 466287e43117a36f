"""Rank callers and machines whose writes suggest a runaway loop or an ownership dispute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from fleetdeed.functions.records import is_owner
from fleetdeed.functions.text import null_to_blank
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import number_rows
from fleetdeed.registry import Registry
from fleetdeed.schemas import ASSET_KEY, RECORD_KEY
from fleetdeed.sources.scratch import materialize

# claims: upserts of type OWNED.
# contested_claims: claims on a machine that the registry shows as owned at another dealer.
# expires: expire commands.
# rejections: REJECTED transfer decisions; for a machine, also its stored rejected requests.
# reversals: pairs of an upsert and an expire that one caller sent for the same record.
# repeats: commands after the first of each type that one caller sent for the same record.
SIGNALS = (
    "claims",
    "contested_claims",
    "expires",
    "rejections",
    "reversals",
    "repeats",
)

# A signal is flagged when it is at least this many standard deviations above its expected count.
ANOMALY_THRESHOLD = 4.0


def rank_anomalies(commands: DataFrame, registry: Registry) -> DataFrame:
    """Score and rank every caller and every machine in normalised commands with resolved makes.

    A caller's rates are compared with network-wide rates, so high volume alone isn't flagged. A
    machine's counts are compared with those of other machines. `score` is the subject's highest
    z-score, and `signal` names the signal that produced it.
    """
    activity = materialize(_aggregate_activity(commands, registry.records))
    totals = [F.sum(name).alias(name) for name in ("command_count", *SIGNALS)]
    callers = activity.groupBy(null_to_blank("principal").alias("subject")).agg(*totals)

    rejected_requests = registry.requests.where(col("request_state") == "REJECTED")
    machines = (
        activity.dropna(subset=ASSET_KEY)
        .groupBy(*ASSET_KEY)
        .agg(*totals)
        .join(rejected_requests.groupBy(*ASSET_KEY).count(), ASSET_KEY, "left")
        .withColumn("rejections", col("rejections") + zeroifnull("count"))
        .withColumnRenamed("serial_number", "subject")
    )
    subjects = _with_anomaly_score(
        callers, "caller", _compute_rate_scores(activity)
    ).unionByName(
        _with_anomaly_score(machines, "machine", _compute_count_scores(machines)),
        allowMissingColumns=True,
    )
    order_by = [desc("score"), "subject", "make_code"]
    return number_rows(
        subjects.drop("count"), ["subject_kind"], order_by, "rank"
    ).select(
        "subject_kind",
        "rank",
        "subject",
        "make_code",
        "score",
        "signal",
        (col("score") >= ANOMALY_THRESHOLD).alias("is_flagged"),
        "command_count",
        *SIGNALS,
    )


def _aggregate_activity(commands: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate signal counts by caller and record key."""
    is_upsert, is_expire, is_transfer = (
        col("op") == op for op in ("UPSERT", "EXPIRE", "TRANSFER")
    )
    repeats = sum(
        greatest(count_if(is_op) - 1, lit(0))
        for is_op in (is_upsert, is_expire, is_transfer)
    )
    counts = commands.groupBy("principal", *RECORD_KEY).agg(
        count("*").alias("command_count"),
        count_if(is_upsert & (col("ownership_type") == "OWNED")).alias("claims"),
        count_if(is_expire).alias("expires"),
        count_if(is_transfer & (col("decision") == "REJECTED")).alias("rejections"),
        least(count_if(is_upsert), count_if(is_expire)).alias("reversals"),
        repeats.alias("repeats"),
    )
    owning_dealers = (
        records.where(is_owner())
        .groupBy(*ASSET_KEY)
        .agg(
            F.min("dealer_code").alias("least"), F.max("dealer_code").alias("greatest")
        )
    )
    dealer = col("dealer_code")
    is_owned_elsewhere = (col("least") != dealer) | (col("greatest") != dealer)
    return (
        skew_join(counts, owning_dealers, ASSET_KEY, "left")
        .withColumn(
            "contested_claims", when(is_owned_elsewhere, col("claims")).otherwise(0)
        )
        .select("principal", *ASSET_KEY, "command_count", *SIGNALS)
    )


def _compute_rate_scores(activity: DataFrame) -> dict[str, Column]:
    rates = (try_divide(F.sum(name), F.sum("command_count")) for name in SIGNALS)
    scores = {}
    for name, rate in zip(SIGNALS, activity.agg(*map(zeroifnull, rates)).first()):
        expected = col("command_count") * rate
        scores[name] = _z_score(name, expected, expected * (1 - rate))
    return scores


def _compute_count_scores(machines: DataFrame) -> dict[str, Column]:
    moments = machines.agg(
        *(array(avg(name), var_pop(name)) for name in SIGNALS)
    ).first()
    return {
        name: _z_score(name, lit(mean), lit(variance))
        for name, (mean, variance) in zip(SIGNALS, moments)
    }


def _z_score(name: str, expected: Column, variance: Column) -> Column:
    """Compute a z-score, adding 1 to the variance so that a single rare event isn't flagged."""
    return (col(name) - expected) / sqrt(variance + 1)


def _with_anomaly_score(
    subjects: DataFrame, kind: str, scores: Mapping[str, Column]
) -> DataFrame:
    top_signal = greatest(
        *(
            struct(F.round(score, 6).alias("score"), lit(name).alias("signal"))
            for name, score in scores.items()
        )
    )
    return subjects.withColumns(
        {
            "subject_kind": lit(kind),
            "score": top_signal.score,
            "signal": top_signal.signal,
        }
    )
