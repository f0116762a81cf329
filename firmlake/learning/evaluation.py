"""Train/holdout split by company, and evaluation metrics for the holdout set."""

import warnings
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.sources.layouts import COMPANY_KEY
from firmlake.storage.warehouse import REPORTS, SERVING, Warehouse

# Hold out 20% of companies, selected by key so that all rows of a company are in the same split.
HELD_OUT = f"right({COMPANY_KEY}, 1) IN ('0', '5') AS held_out"

_SCORE_BINS = 10_000

_log = logging.getLogger(__name__)

# Training runs to convergence; this is only a safety limit for fits that never converge.
MAX_ITERATIONS = 500


def accuracy(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """Compute accuracy and the majority-class baseline on labelled held-out rows."""
    label_counts = (
        predictions.filter(f"held_out AND {label} IS NOT NULL")
        .groupBy(label)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"count_if({label} = {predicted}) AS hits"),
        )
    )
    return label_counts.selectExpr(
        "coalesce(sum(rows), 0) AS held_out_rows",
        "sum(hits) / sum(rows) AS accuracy",
        "max(rows) / sum(rows) AS majority_share",
    )


def ranking_quality(predictions: DataFrame, label: str, score: str) -> DataFrame:
    """Compute ROC AUC, mean score and positive label rate on held-out rows.

    Scores lie between 0 and 1 and are binned first, so the AUC is computed from a bounded table.
    """
    bins = (
        predictions.filter("held_out")
        .groupBy(F.expr(f"floor({score} * {_SCORE_BINS}) AS bin"))
        .agg(
            F.expr(f"double(count_if({label})) AS positives"),
            F.expr(f"double(count_if(NOT {label})) AS negatives"),
            F.expr(f"sum({score}) AS scores"),
        )
        .selectExpr(
            "*", "sum(negatives) OVER (ORDER BY bin) - negatives / 2 AS outranked"
        )
    )
    return bins.selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS held_out_rows",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS roc_auc",
        "sum(scores) / sum(positives + negatives) AS mean_score",
        "sum(positives) / sum(positives + negatives) AS true_share",
    )


def store_with_metrics(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write predictions to a serving table and holdout metrics to a report of the same name."""
    stored_df = warehouse.table(SERVING, name).replace(predictions).read()
    metrics_df = evaluate(stored_df)
    report = warehouse.table(REPORTS, name).replace(
        metrics_df, notes={column: F.max(column) for column in metrics_df.columns}
    )
    _log.info("held-out quality of %s: %s", name, report.notes)
    return stored_df


def warn_unless_converged(model_name: str, iterations: int) -> None:
    """Warn if training stopped at the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"{model_name} has not converged after {iterations} iterations",
            stacklevel=2,
        )
