"""Churn and upgrade propensity models for the four weeks starting at a cutoff date.

Both are logistic regressions on a user's activity before the cutoff. Training uses earlier
cutoffs, far enough back that their labels are fully observed before the scoring cutoff.
"""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    exp,
    expr,
    inline,
    lit,
    struct,
)

from tunehouse.events import (
    FREE_LEVEL,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_paid,
    user_events,
)
from tunehouse.functions.epoch import DAY_MS, midnight_ms, period_index
from tunehouse.models import registry
from tunehouse.session import run_concurrently
from tunehouse.storage import Warehouse
from tunehouse.storage.scratch import materialize_with_metrics

HORIZON_DAYS = 28
RECENT_DAYS = 28

_MIN_EXAMPLES_PER_OUTCOME = 10


@dataclass(frozen=True)
class PredictionTask:
    """A binary classification task. ``audience`` and ``outcome`` are SQL predicates on snapshot columns.

    ``baseline`` is the single column whose user ranking the model is benchmarked against.
    ``history_days`` is the lookback window for the long-term ``usual_*`` features.
    """

    name: str
    audience: str
    outcome: str
    features: Sequence[str]
    baseline: str
    history_days: int = 84


CHURN = PredictionTask(
    name="churn",
    audience="recent_days > 0",
    outcome="later_days = 0",
    features=("days_idle", "recent_activity", "usual_activity"),
    baseline="days_idle",
)

UPGRADE = PredictionTask(
    name="upgrade",
    audience="recent_free_days > 0 AND recent_paid_days = 0",
    outcome="later_submits > 0",
    features=("days_idle", "usual_activity", "usual_views", "usual_submits"),
    baseline="earlier_views",
)


@dataclass(frozen=True)
class Activity:
    """The event log aggregated to one row per user and day, with the set of days it covers."""

    user_days: DataFrame
    covered_days: frozenset[int]

    @classmethod
    def of(cls, events: DataFrame) -> "Activity":
        """Aggregate the events in a single pass; training and scoring read only the aggregate."""
        user_days = (
            user_events(events)
            .groupBy("user_id", period_index("ms", DAY_MS).alias("day"))
            .agg(
                F.max("ms").alias("last_ms"),
                count_if(col("level") == FREE_LEVEL).alias("free_events"),
                count_if(is_paid()).alias("paid_events"),
                count_if(col("page") == UPGRADE_PAGE).alias("views"),
                count_if(col("page") == SUBMIT_UPGRADE_PAGE).alias("submits"),
            )
        )
        user_days, metrics = materialize_with_metrics(
            user_days, days=collect_set("day")
        )
        return cls(user_days, frozenset(metrics["days"]))

    def snapshots(self, task: PredictionTask, cutoff_days: Sequence[int]) -> DataFrame:
        """Build point-in-time features and the ``outcome`` label for the task's audience at each cutoff."""
        # Normalize the usual_* features to four weeks of data so they stay comparable at cutoffs with less history.
        cutoff_structs = []
        for cutoff in cutoff_days:
            num_covered_days = len(
                self.covered_days.intersection(
                    range(cutoff - task.history_days, cutoff)
                )
            )
            cutoff_structs.append(
                struct(
                    lit(cutoff).alias("cutoff"),
                    lit(RECENT_DAYS / max(num_covered_days, 1)).alias("scale"),
                )
            )
        is_recent, in_history = (
            f"cutoff - day BETWEEN 1 AND {days}"
            for days in (RECENT_DAYS, task.history_days)
        )
        in_horizon = f"day - cutoff BETWEEN 0 AND {HORIZON_DAYS - 1}"
        agg_exprs = [
            f"count_if({is_recent}) AS recent_days",
            f"count_if({is_recent} AND free_events > 0) AS recent_free_days",
            f"count_if({is_recent} AND paid_events > 0) AS recent_paid_days",
            f"cutoff - max(IF({is_recent}, last_ms, NULL)) / {DAY_MS} AS days_idle",
            f"log1p(count_if({is_recent})) AS recent_activity",
            f"log1p(scale * count_if({in_history})) AS usual_activity",
            f"log1p(scale * sum(IF({in_history}, views, 0))) AS usual_views",
            f"log1p(scale * sum(IF({in_history}, submits, 0))) AS usual_submits",
            "sum(IF(day < cutoff, views, 0)) AS earlier_views",
            f"count_if({in_horizon}) AS later_days",
            f"sum(IF({in_horizon}, submits, 0)) AS later_submits",
        ]
        return (
            self.user_days.select("*", inline(array(*cutoff_structs)))
            .groupBy("user_id", "cutoff", "scale")
            .agg(*map(expr, agg_exprs))
            .filter(task.audience)
            .selectExpr(
                "user_id",
                *task.features,
                f"double({task.baseline}) AS baseline",
                f"{task.outcome} AS outcome",
            )
        )


def train(
    warehouse: Warehouse,
    task: PredictionTask,
    activity: Activity,
    cutoff: datetime.date,
    num_cutoffs: int = 5,
) -> None:
    """Fit the task's model on data from before ``cutoff`` and save its parameters.

    The training set has one example per audience user at each of the last ``num_cutoffs`` weekly cutoffs
    with observed labels. If either class has too few examples, the model falls back to the smoothed base rate.
    """
    lags = range(HORIZON_DAYS, HORIZON_DAYS + 7 * num_cutoffs, 7)
    snapshots = activity.snapshots(
        task, [midnight_ms(cutoff) // DAY_MS - lag for lag in lags]
    )
    examples, class_counts = materialize_with_metrics(
        snapshots, yes=count_if("outcome"), no=count_if(~col("outcome"))
    )
    parameters = {
        "intercept": math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1)),
        "weights": {},
    }
    if min(class_counts.values()) >= _MIN_EXAMPLES_PER_OUTCOME:
        features = array_to_vector(array(*task.features)).alias("features")
        training_data = examples.select(
            features, col("outcome").cast("double").alias("label")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training_data)
        weights = dict(zip(task.features, model.coefficients.tolist()))
        parameters = {"intercept": model.intercept, "weights": weights}
    registry.save_parameters(warehouse, task.name, parameters)


def score(
    warehouse: Warehouse,
    task: PredictionTask,
    activity: Activity,
    cutoff: datetime.date,
) -> DataFrame:
    """Return the saved model's ``probability`` per audience user, with ``baseline`` and the ``outcome`` to date."""
    parameters = registry.load_parameters(warehouse, task.name)
    terms = [col(name) * weight for name, weight in parameters["weights"].items()]
    log_odds = sum(terms, lit(parameters["intercept"]))
    audience = activity.snapshots(task, [midnight_ms(cutoff) // DAY_MS])
    return audience.select(
        "user_id",
        "outcome",
        (1 / (1 + exp(-log_odds))).alias("probability"),
        "baseline",
    )


def evaluate(
    warehouse: Warehouse, task: PredictionTask, predictions: DataFrame
) -> dict:
    """Report the mean predicted probability, the observed positive rate, and the model and baseline ROC AUC."""

    def compute_roc_auc(score_col: str) -> float:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        return evaluator.evaluate(
            predictions.withColumn("label", col("outcome").cast("double"))
        )

    agg_exprs = (
        "count(*) AS users",
        "avg(double(outcome)) AS outcome_share",
        "avg(probability) AS mean_probability",
    )
    metrics = predictions.selectExpr(*agg_exprs).first().asDict()
    if metrics["outcome_share"] not in (None, 0, 1):
        metrics["model_auc"], metrics["baseline_auc"] = run_concurrently(
            warehouse.spark,
            [
                lambda: compute_roc_auc("probability"),
                lambda: compute_roc_auc("baseline"),
            ],
        )
    return registry.report_quality(warehouse, task.name, metrics)
