"""The common result type for models: predictions and their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from playmart.functions.columns import ColumnOrName, as_column
from playmart.reporting import report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with their held-out `metrics`; a metric is None if it cannot be computed."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def report_evaluation(
    model: str, predictions: DataFrame, metrics: dict
) -> EvaluationResult:
    """Report a model's metrics and bundle them with its predictions."""
    report(
        log,
        f"{model}: "
        + ", ".join(f"{name} = {value}" for name, value in metrics.items()),
    )
    return EvaluationResult(predictions, metrics)


def mean_absolute_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return a mean absolute error aggregate that ignores rows where either value is null."""
    return avg(F.abs(as_column(predicted) - as_column(actual)))
