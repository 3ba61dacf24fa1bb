"""Exact evaluation metrics, computed as global or per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from orecart.functions.numbers import harmonic_mean, ratio_or_zero
from orecart.operators.ranking import with_prefix_sum

REGRESSION_METRICS = ("mse", "rmse", "mae", "r2", "rmspe")


def regression_metrics(
    label_col: str,
    prediction_col: str,
    metric_names: Sequence[str] = REGRESSION_METRICS,
) -> list[Column]:
    """Return aggregate expressions for regression metrics, ignoring rows with a null label or prediction.

    ``r2`` is null if all labels are equal. ``rmspe``, the root mean squared relative error, skips zero labels.
    """
    actual = when(col(prediction_col).isNotNull(), col(label_col))
    error = col(label_col) - col(prediction_col)
    relative_error = try_divide(error, actual)
    mse = avg(error * error)
    metrics = {
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
        "rmspe": sqrt(avg(relative_error * relative_error)),
    }
    return [metrics[name].alias(name) for name in metric_names]


def binary_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for 0/1 predictions.

    The last three are reported for class 0 (``*_negative``) and weighted by class size (``*_weighted``). Weighted F1
    is the harmonic mean of weighted precision and weighted recall. Ratios with a zero denominator are 0.
    """
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = df.groupBy(*by).agg(
        *[
            count_if(
                (col(label_col) == actual) & (col(prediction_col) == predicted)
            ).alias(name)
            for name, (actual, predicted) in cells.items()
        ]
    )
    tn, fp, fn, tp = map(col, cells)
    total = tn + fp + fn + tp
    accuracy = ratio_or_zero(tn + tp, total)
    precision = ratio_or_zero(tn, tn + fn)
    recall = ratio_or_zero(tn, tn + fp)
    weighted_precision = ratio_or_zero(
        (tn + fp) * precision + (fn + tp) * ratio_or_zero(tp, tp + fp), total
    )
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "precision_negative": precision,
            "recall_negative": recall,
            "f1_negative": harmonic_mean(precision, recall),
            "precision_weighted": weighted_precision,
            "recall_weighted": accuracy,
            "f1_weighted": harmonic_mean(weighted_precision, accuracy),
        }
    )


def area_under_roc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` from scores and 0/1 labels, without binning.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting half.
    It is null if either class is empty. Counting the negatives below each score avoids generating the pairs.
    """
    score_counts = df.groupBy(*by, score_col).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    cumulative_counts = with_prefix_sum(
        score_counts, "negatives_below", col("negatives"), [score_col], by
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    n_positive = zeroifnull(F.sum("positives"))
    n_negative = zeroifnull(F.sum("negatives"))
    return cumulative_counts.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
    )
