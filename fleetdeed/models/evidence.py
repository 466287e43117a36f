"""Aggregate label statistics per context and combine them into predictions.

Examples have a `label` column, which is null when unknown. Contexts map a name to a string column,
which is null for rows that the context does not apply to.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    from_json,
    isnotnull,
    lit,
    log,
    row_number,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from fleetdeed.functions.text import as_column

Contexts = Mapping[str, Column]

OVERALL = "overall"
_CONTEXT_KEY = ["context", "value"]


def build_context(*parts: Column | str) -> Column:
    """Concatenate columns into one context value, which is null if any input is null."""
    return concat(*(concat(as_column(part).cast("string"), lit("|")) for part in parts))


def count_votes(examples: DataFrame, contexts: Contexts) -> DataFrame:
    """Fit a model of string labels: the total vote count and top two labels per context value.

    The top two are enough to determine the most frequent label after leaving out any one vote.
    """
    votes = (
        _unpivot_contexts(examples, contexts).groupBy(*_CONTEXT_KEY, "label").count()
    )
    rank = row_number().over(
        Window.partitionBy(*_CONTEXT_KEY).orderBy(desc("count"), "label")
    )
    top_labels = collect_list(when(col("place") <= 2, struct("count", "label")))
    evidence = struct(F.sum("count").alias("votes"), top_labels.alias("leaders"))
    return (
        votes.withColumn("place", rank)
        .groupBy(*_CONTEXT_KEY)
        .agg(evidence.alias("evidence"))
    )


def compute_moments(examples: DataFrame, contexts: Contexts) -> DataFrame:
    """Fit a model of integer labels: their count, sum and sum of squares per context value."""
    label = col("label").cast("double")
    evidence = struct(
        count("*").alias("size"),
        F.sum(label).alias("sum"),
        F.sum(label * label).alias("squares"),
    )
    return (
        _unpivot_contexts(examples, contexts)
        .groupBy(*_CONTEXT_KEY)
        .agg(evidence.alias("evidence"))
    )


def with_evidence(df: DataFrame, model: DataFrame, contexts: Contexts) -> DataFrame:
    """Join the model's per-context and overall evidence to each row."""
    for name, value in contexts.items():
        lookup = model.where(col("context") == name)
        lookup = lookup.select(
            col("value").alias("_value"),
            col("evidence").alias(_evidence_column_name(name)),
        )
        df = df.withColumn("_value", value).join(lookup, "_value", "left")
    overall = model.where(col("context") == OVERALL).select(to_json("evidence")).first()
    overall_json = lit(overall[0] if overall else None).cast("string")
    evidence = from_json(overall_json, model.schema["evidence"].dataType)
    return df.withColumn(_evidence_column_name(OVERALL), evidence)


def commonest_label(name: str) -> Column:
    """Return a context's most frequent label, excluding the row's own vote.

    Ties go to the smallest label.
    """
    prediction = _get_top_prediction(col(_evidence_column_name(name)), lit(0))
    return when(prediction.doubt < 1, prediction.label)


def predict_label(context_names: Sequence[str]) -> Column:
    """Predict the `commonest_label` of the most confident context. Ties go to the earlier context.

    A row falls back on its own label only if it is the only labelled row in the table.
    """
    return array_min(
        transform(_evidence_array(context_names), _get_top_prediction)
    ).label


class Moments(NamedTuple):
    """The count, sum and sum of squares of a context's labels, excluding the row's own label."""

    size: Column
    sum: Column
    squares: Column

    @classmethod
    def of(cls, evidence: Column | str) -> "Moments":
        """Build leave-one-out moments from an evidence column or a context name."""
        evidence = (
            col(_evidence_column_name(evidence))
            if isinstance(evidence, str)
            else evidence
        )
        label = zeroifnull("label")
        row_moments = {
            "size": isnotnull("label").cast("int"),
            "sum": label,
            "squares": label * label,
        }
        return cls(
            *(
                zeroifnull(evidence[field] - value)
                for field, value in row_moments.items()
            )
        )

    def mean(self, prior: Column | float = 0.0, weight: float = 0.0) -> Column:
        """Return the mean, smoothed towards `prior` with a pseudocount of `weight`."""
        return try_divide(self.sum + prior * weight, self.size + weight)

    def scatter(self) -> Column:
        """Return the sum of squared deviations from the mean."""
        return self.squares - self.sum * self.mean()


def predict_mean(context_names: Sequence[str]) -> Column:
    """Predict the mean label of the lowest-variance context, penalising small samples."""
    overall = Moments.of(OVERALL)
    prior_variance = try_divide(overall.scatter(), overall.size)

    def build_candidate(evidence: Column) -> Column:
        moments = Moments.of(evidence)
        variance = ((moments.scatter() + prior_variance) / moments.size).alias(
            "variance"
        )
        return when(moments.size > 0, struct(variance, moments.mean().alias("mean")))

    return coalesce(
        array_min(transform(_evidence_array(context_names), build_candidate))["mean"],
        "label",
    )


def predict_probability(weights: Mapping[str, float]) -> Column:
    """Predict the probability of label 1 by adding each context's effect to the overall log-odds.

    A context's weight is the pseudocount used to smooth its rate towards the base rate.
    """

    def log_odds(probability: Column) -> Column:
        return -log(1 / probability - 1)

    base_rate = Moments.of(OVERALL).mean(0.5, 2)
    rates = (
        Moments.of(name).mean(base_rate, weight) for name, weight in weights.items()
    )
    return 1 / (
        1 + exp((len(weights) - 1) * log_odds(base_rate) - sum(map(log_odds, rates)))
    )


def _evidence_column_name(name: str) -> str:
    return f"evidence_{name}"


def _unpivot_contexts(examples: DataFrame, contexts: Contexts) -> DataFrame:
    values = [
        value.alias(name) for name, value in {**contexts, OVERALL: lit("")}.items()
    ]
    return examples.unpivot("label", values, *_CONTEXT_KEY).dropna()


def _evidence_array(context_names: Sequence[str]) -> Column:
    return array(*map(_evidence_column_name, [*context_names, OVERALL]))


def _get_top_prediction(evidence: Column, place: Column) -> Column:
    """Return a context's top label and its uncertainty (`doubt`), 1 if no other row supports it."""
    other_votes = evidence.votes - isnotnull("label").cast("int")

    def score_candidate(candidate: Column) -> Column:
        votes = candidate["count"] - candidate.label.eqNullSafe(col("label")).cast(
            "int"
        )
        uncertainty = 1 - votes / (other_votes + 1)
        return struct(
            uncertainty.alias("doubt"),
            place.alias("place"),
            candidate.label.alias("label"),
        )

    return array_min(transform(evidence.leaders, score_candidate))
