"""Model run results, evaluation metrics and metric logging."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide, zeroifnull

from playmart.functions.columns import ColumnOrName, as_column
from playmart.operators.frames import literal_rows
from playmart.operators.ranking import number_rows
from playmart.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

# A metric is None when it is undefined for the data.
Metrics = dict[str, float | None]

MODEL_METRICS = TableSpec(
    "model_metrics", {"model": "string", "metric": "string", "value": "double"}
)


class ModelRun(NamedTuple):
    """A model's predictions and evaluation metrics."""

    predictions: DataFrame
    metrics: Metrics


def record_metrics(warehouse: Warehouse, model_name: str, run: ModelRun) -> None:
    """Log a run's metrics and append them to the metrics table."""
    log.info("%s: %s", model_name, run.metrics)
    rows = [(model_name, metric, value) for metric, value in run.metrics.items()]
    warehouse[MODEL_METRICS].append(
        literal_rows(warehouse.spark, rows, MODEL_METRICS.ddl)
    )


def mean_absolute_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    return avg(F.abs(as_column(predicted) - as_column(actual)))


def roc_metrics(predictions: DataFrame, label_col: str) -> Metrics:
    """Return the exact ROC AUC of `probability`, with ties counting as half, and the row count of each class."""
    positives = col("positives")
    negatives = col("negatives")
    class_counts = count_if(label_col).alias("positives"), count_if(
        ~col(label_col)
    ).alias("negatives")
    curve = number_rows(
        predictions.groupBy("probability").agg(*class_counts),
        ["probability"],
        "step",
        cumulate="negatives",
    )
    concordant_pairs = F.sum(positives * (col("running_sum") - negatives / 2))
    return (
        curve.agg(
            try_divide(
                try_divide(concordant_pairs, F.sum(positives)), F.sum(negatives)
            ).alias("area_under_roc"),
            zeroifnull(F.sum(positives)).alias("positives"),
            zeroifnull(F.sum(negatives)).alias("negatives"),
        )
        .first()
        .asDict()
    )
