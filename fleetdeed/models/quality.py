"""Evaluate model and baseline predictions against the ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

METRICS = {
    "accuracy": lambda prediction, truth: prediction.eqNullSafe(truth).cast("int"),
    "mean_absolute_error": lambda prediction, truth: F.abs(prediction - truth),
    "mean_squared_error": lambda prediction, truth: (prediction - truth) ** 2,
}


def evaluate_predictions(predictions: DataFrame, metric: str) -> DataFrame:
    """Return one row with the metric for the model and baseline, over rows with ground truth."""
    metric_fn, truth = METRICS[metric], col("truth")
    return predictions.where(truth.isNotNull()).agg(
        lit(metric).alias("metric"),
        count("*").alias("measured_rows"),
        avg(metric_fn(col("prediction"), truth)).alias("model"),
        avg(metric_fn(col("baseline"), truth)).alias("baseline"),
    )
