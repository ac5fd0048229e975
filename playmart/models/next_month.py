"""Predict which users will upgrade or churn next month.

Both models are logistic regressions trained on the month before the scoring month. Those labels
are known by the end of the scoring month, so later events never leak into a prediction. The
following month supplies only the actual outcomes, used to compute the area under the ROC curve.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    exp,
    isnotnull,
    last_day,
    lit,
    log,
    log1p,
    when,
)

from playmart.analytics.audience import SUBMIT_UPGRADE_PAGE, UPGRADE_PAGE
from playmart.functions.clock import epoch_millis, utc_date
from playmart.models.evaluation import EvaluationResult, report_evaluation
from playmart.scratch import checkpoint_with_metrics
from playmart.star.plays import deduplicate_events, is_play

_TRAINING, _SCORED, _HELD_OUT = -1, 0, 1
_REGULARISATION = 0.02


def upgrade_propensity(events: DataFrame, month: date) -> EvaluationResult:
    """Predict next month's upgrade probability for users seen only on the free tier in `month`.

    The features are the user's play count and number of upgrade page views.
    """
    page, level = col("page"), col("level")
    users = (
        deduplicate_events(
            _get_three_month_events(events, month), "user_id", "month", page, level
        )
        .groupBy("user_id", "month")
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(page == UPGRADE_PAGE).alias("upgrade_views"),
            bool_or(page == SUBMIT_UPGRADE_PAGE).alias("submits"),
            (bool_or(level == "free") & ~bool_or(level == "paid")).alias("is_free"),
        )
        .withColumn("upgraded", _in_next_month(col("submits")))
        .filter("is_free")
        .drop("submits", "is_free")
    )
    return _train_and_score(users, "upgraded", [log1p("upgrade_views"), log1p("plays")])


def churn_risk(events: DataFrame, month: date) -> EvaluationResult:
    """Predict the probability that each user active in `month` has no events the next month.

    The features are based on the number of active days and the days of inactivity at month end.
    """
    last_seen = F.max("day")
    users = (
        _get_three_month_events(events, month)
        .withColumn("day", utc_date("ts"))
        .groupBy("user_id", "month")
        .agg(
            count_distinct("day").cast("int").alias("active_days"),
            datediff(last_day(last_seen), last_seen).alias("idle_days"),
        )
        .withColumn("churned", ~_in_next_month(lit(True)))
    )
    active_days = col("active_days")
    idle_days = col("idle_days")
    # Inactivity is a stronger churn signal for users who used to visit frequently.
    visits_missed = idle_days * active_days / (32 - idle_days)
    features = [idle_days, log(active_days), log1p(visits_missed)]
    return _train_and_score(users, "churned", features)


def _get_three_month_events(events: DataFrame, month: date) -> DataFrame:
    """Return user events in `month` and its adjacent months, with the offset in column `month`."""

    def month_start(offset: int) -> int:
        year, month_index = divmod(12 * month.year + month.month - 1 + offset, 12)
        return epoch_millis(date(year, month_index + 1, 1))

    ts = col("ts")
    split = when(ts < month_start(_SCORED), _TRAINING).when(
        ts < month_start(_HELD_OUT), _SCORED
    )
    in_range = (ts >= month_start(_TRAINING)) & (ts < month_start(_HELD_OUT + 1))
    user_events = events.filter(isnotnull("user_id") & in_range)
    return user_events.withColumn("month", split.otherwise(_HELD_OUT))


def _in_next_month(flag: Column) -> Column:
    """Return whether the user has a row for the following month in which `flag` is true."""
    next_month_window = (
        Window.partitionBy("user_id").orderBy("month").rangeBetween(1, 1)
    )
    return F.max(flag).over(next_month_window).eqNullSafe(True)


def _train_and_score(
    users: DataFrame, label_col: str, features: Sequence[Column]
) -> EvaluationResult:
    month = col("month")
    label = col(label_col).cast("double")
    users, positive_rates = checkpoint_with_metrics(
        users.filter(month != _HELD_OUT),
        training=avg(when(month == _TRAINING, label)),
        scored=avg(when(month == _SCORED, label)),
    )
    if _has_both_classes(positive_rates["training"]):
        probability = _fit_logistic_regression(
            users.filter(month == _TRAINING), label, features
        )
    else:
        probability = lit(positive_rates["training"] or 0.0)
    scored = (
        users.filter(month == _SCORED)
        .drop("month")
        .withColumn("probability", probability)
    )
    auc = None
    if _has_both_classes(positive_rates["scored"]):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(scored.withColumn("label", label))
    return report_evaluation(f"{label_col} next month", scored, {"area_under_roc": auc})


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1


def _fit_logistic_regression(
    training: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit the model and return its probability as a column expression, so scoring needs no UDF."""
    vectors = array_to_vector(array(*features))
    labelled = training.select(vectors.alias("features"), label.alias("label"))
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-5).fit(labelled)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
