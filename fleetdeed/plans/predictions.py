"""Jobs that train a model, save it, predict from the saved copy and evaluate the predictions."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fleetdeed.models import machines, propensities
from fleetdeed.models.quality import evaluate_predictions
from fleetdeed.schemas import ASSET_KEY, RECORD_KEY
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.tables import Tables

# Default timestamp for splitting transfer requests into training and scoring sets.
DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def predict_make(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the make of each unregistered serial in the journals, since inserts require one."""
    tables = Tables(spark, data_dir)
    model = machines.train_make(tables["assets"])
    predict = partial(machines.predict_make, tables["dealer_ledger"], tables["assets"])
    return _run_prediction(model, predict, "accuracy", output_dir).select(
        "entry_id", "serial_number", col("prediction").alias("predicted_make")
    )


def predict_product_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each machine's product family, to impute missing values and check existing ones."""
    assets = Tables(spark, data_dir)["assets"]
    model = machines.train_family(assets)
    predict = partial(machines.predict_family, assets)
    return _select_machine_predictions(
        _run_prediction(model, predict, "accuracy", output_dir), "predicted_family_code"
    )


def estimate_model_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each machine's model year, which is required to create a record."""
    assets = Tables(spark, data_dir)["assets"]
    model = machines.train_year(assets)
    predict = partial(machines.predict_year, assets)
    predictions = _run_prediction(model, predict, "mean_absolute_error", output_dir)
    return _select_machine_predictions(predictions, "estimated_year")


def subscription_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each live record's subscription propensity, to rank leads and impute missing values."""
    tables = Tables(spark, data_dir)
    inputs = tables["ownership_records"], tables["assets"]
    model = propensities.train_subscription(*inputs)
    predict = partial(propensities.predict_subscription, *inputs)
    return _run_prediction(model, predict, "mean_squared_error", output_dir).select(
        *RECORD_KEY,
        col("truth").cast("boolean").alias("has_subscription"),
        col("prediction").alias("score"),
    )


def predict_transfer_approval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the approval probability of each recent transfer request, to prioritize follow-up."""
    tables = Tables(spark, data_dir)
    inputs = tables["transfer_requests"], tables["assets"], cutoff
    model = propensities.train_approval(*inputs)
    predict = partial(propensities.predict_approval, *inputs)
    return _run_prediction(model, predict, "mean_squared_error", output_dir).select(
        "transfer_id", col("prediction").alias("score")
    )


def _run_prediction(
    model: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    metric: str,
    output_dir: str | None,
) -> DataFrame:
    results = ResultFolder(model.sparkSession, output_dir)
    stored_model = results.store("Model", model, per="context")
    predictions = results.store("Predictions", predict(stored_model))
    results.write("Quality", evaluate_predictions(predictions, metric))
    return predictions


def _select_machine_predictions(predictions: DataFrame, name: str) -> DataFrame:
    return predictions.select(
        *ASSET_KEY,
        isnotnull("truth").alias("is_labelled"),
        col("prediction").alias(name),
    )
