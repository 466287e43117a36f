"""Predict a machine's make, product family and year from its serial number and model name.

Each `predict_*` function returns a `prediction`, a `baseline` prediction to compare it against,
and the ground `truth` where known.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
)

from fleetdeed.functions.fields import parse_model_year
from fleetdeed.functions.text import blank_to_null, cleaned, trimmed
from fleetdeed.models import evidence
from fleetdeed.models.evidence import OVERALL, Contexts, build_context
from fleetdeed.operators.joins import anti_join, skew_join
from fleetdeed.schemas import ASSET_KEY


def train_make(assets: DataFrame) -> DataFrame:
    """Train a make classifier on series codes and serial number layouts."""
    return evidence.count_votes(
        assets.withColumn("label", col("make_code")), _make_contexts()
    )


def predict_make(ledger: DataFrame, assets: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the make of each journal entry with an unregistered serial, from the serial alone."""
    join_key = {"serial_key": lower("serial_number")}
    entries = ledger.select(
        "entry_id",
        cleaned("serial_number").alias("serial_number"),
        trimmed("make_code").alias("make_code"),
    ).dropna(subset="serial_number")
    unregistered = anti_join(
        entries.withColumns(join_key), assets.withColumns(join_key), [*join_key]
    )
    known_makes = assets.select("make_code", col("make_code").alias("truth")).distinct()
    examples = skew_join(unregistered.distinct(), known_makes, ["make_code"], "left")
    examples = examples.withColumn("label", lit(None).cast("string"))
    return _classify(
        examples, model, _make_contexts(), "series", "entry_id", "serial_number"
    )


def train_family(assets: DataFrame) -> DataFrame:
    """Train a product family classifier on model names and series codes."""
    return evidence.count_votes(
        _build_labelled_examples(assets, _family_code()), _family_contexts()
    )


def predict_family(assets: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each machine's family. Machines with a known family must be in the training set."""
    return _classify(
        _build_labelled_examples(assets, _family_code()),
        model,
        _family_contexts(),
        "model",
        *ASSET_KEY,
    )


def train_year(assets: DataFrame) -> DataFrame:
    """Train a year estimator on the counters and year codes in serial numbers."""
    return evidence.compute_moments(
        _build_labelled_examples(assets, parse_model_year()), _year_contexts()
    )


def predict_year(assets: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each machine's year. Machines with a known year must be in the training set."""
    examples = _build_labelled_examples(assets, parse_model_year())
    contexts = _year_contexts()
    # The median keeps one counter per distinct year, of which there are under 10,000.
    median = examples.agg(F.median("label")).first()[0]
    return evidence.with_evidence(examples, model, contexts).select(
        *ASSET_KEY,
        "truth",
        F.round(evidence.predict_mean([*contexts])).cast("int").alias("prediction"),
        lit(median).cast("double").alias("baseline"),
    )


def _family_code() -> Column:
    return blank_to_null("product_family_code")


def _build_labelled_examples(assets: DataFrame, label: Column) -> DataFrame:
    return assets.select(
        *ASSET_KEY, "model", label.alias("label"), label.alias("truth")
    )


def _classify(
    examples: DataFrame,
    model: DataFrame,
    contexts: Contexts,
    baseline_context: str,
    *key_cols: str
) -> DataFrame:
    baseline = coalesce(*map(evidence.commonest_label, (baseline_context, OVERALL)))
    return evidence.with_evidence(examples, model, contexts).select(
        *key_cols,
        "truth",
        evidence.predict_label([*contexts]).alias("prediction"),
        baseline.alias("baseline"),
    )


def _serial_substring(start: int, length: int) -> Column:
    """Extract a substring of the lower-cased serial number.

    Manufacturers put the series at the start and year codes at fixed positions.
    """
    return substring(lower("serial_number"), start, length)


def _serial_layout() -> Column:
    """Mask the serial number's letters and digits, preserving only its length and separators."""
    return regexp_replace("serial_number", "[A-Za-z0-9]", "x")


def _make_contexts() -> Contexts:
    return {
        "subseries": build_context(_serial_substring(1, 3), _serial_layout()),
        "laid_out_series": build_context(_serial_substring(1, 2), _serial_layout()),
        "series": build_context(_serial_substring(1, 2)),
        "initial": build_context(_serial_substring(1, 1), _serial_layout()),
        "layout": build_context(_serial_layout()),
    }


def _family_contexts() -> Contexts:
    return {
        "model": build_context("model"),
        "model_line": build_context(
            blank_to_null(regexp_extract(lower("model"), r"^\D*", 0))
        ),
        "subseries": build_context("make_code", _serial_substring(1, 3)),
        "series": build_context("make_code", _serial_substring(1, 2)),
        "make": build_context("make_code"),
    }


def _year_contexts() -> Contexts:
    counter = blank_to_null(regexp_extract("serial_number", r"(\d{4,})(?!.*\d{4})", 1))
    counter_bucket = build_context(F.length(counter), substring(counter, 1, 2))
    return {
        "batch_code": build_context(_serial_layout(), _serial_substring(3, 1)),
        "make_batch_code": build_context("make_code", _serial_substring(3, 1)),
        "year_code": build_context(_serial_layout(), _serial_substring(7, 1)),
        "counter": counter_bucket,
        "make_counter": build_context("make_code", counter_bucket),
        "model": build_context("make_code", "model"),
    }
