"""Model evaluation metrics, each computed in a single aggregation over the scored rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from tallyhouse.functions.labels import flag
from tallyhouse.functions.numbers import safe_ratio

# Machine epsilon, used as the percentage error's denominator when the actual value is zero.
EPSILON = 2.0**-52

# Binary confusion matrix cells, keyed by (actual, predicted).
CONFUSION_CELLS = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (0, 0): "true_negatives",
}
CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def regression_metrics(
    actual_col: str, predicted_col: str, prefix: str = ""
) -> list[Column]:
    """Return ``r2``, ``rmse`` and ``mape_pct`` expressions for a global or grouped aggregation.

    ``r2`` is null if all actual values are equal. A single mispredicted zero makes ``mape_pct``
    extremely large.
    """
    actual = col(actual_col).cast("double")
    error = actual - col(predicted_col)
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - safe_ratio(mse, var_pop(actual)))
    relative_error = F.abs(error) / greatest(F.abs(actual), lit(EPSILON))
    return [
        r2.alias(f"{prefix}r2"),
        sqrt(mse).alias(f"{prefix}rmse"),
        (avg(relative_error) * 100).alias(f"{prefix}mape_pct"),
    ]


def with_actual_range(scored_df: DataFrame, actual_col: str) -> DataFrame:
    """Add ``min_actual`` and ``max_actual``, the endpoints of a scatter plot's identity line."""
    bounds = struct(
        F.min(actual_col).alias("min_actual"), F.max(actual_col).alias("max_actual")
    )
    with_bounds_df = scored_df.withColumn("_ends", scored_df.agg(bounds).scalar())
    return with_bounds_df.select(*scored_df.columns, "_ends.*")


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability of class 1 exceeds 0.5, otherwise 0."""
    return flag(probability > 0.5)


def confusion_counts(
    scored_df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return one row of ``test_rows``, ``positive_rows``, confusion counts and ``accuracy``."""
    actual = col(actual_col)
    predicted = col(predicted_col)
    return scored_df.agg(
        count("*").alias("test_rows"),
        count_if(actual == 1).alias("positive_rows"),
        *(
            count_if((actual == true_class) & (predicted == pred_class)).alias(cell)
            for (true_class, pred_class), cell in CONFUSION_CELLS.items()
        ),
        safe_ratio(count_if(actual == predicted), count("*")).alias("accuracy"),
    )


def confusion_matrix(
    counts_df: DataFrame, labels: Mapping[int, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot :func:`confusion_counts` to a row per actual and predicted label, including zeros."""
    cells = [
        struct(
            lit(labels[true_class]).alias("actual_label"),
            lit(labels[pred_class]).alias("predicted_label"),
            col(cell).alias("row_count"),
        )
        for (true_class, pred_class), cell in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*group_cols, inline(array(cells)))


def classification_report(
    counts_df: DataFrame, labels: Mapping[int, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return per-class and average precision, recall, F1 and support from :func:`confusion_counts`.

    A score with a zero denominator is reported as 0.
    """

    def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(safe_ratio(numerator, denominator), lit(0.0))

    def build_row(label: str, scores: list[Column], support: Column) -> Column:
        score_cols = [score.alias(name) for score, name in zip(scores, CLASS_METRICS)]
        return struct(
            lit(label).alias("class_label"), *score_cols, support.alias("support")
        )

    cells = {pair: col(name) for pair, name in CONFUSION_CELLS.items()}
    support, scores = {}, {}
    for positive, negative in ((0, 1), (1, 0)):
        true_positives = cells[positive, positive]
        predicted_positives = true_positives + cells[negative, positive]
        support[positive] = true_positives + cells[positive, negative]
        scores[positive] = [
            ratio_or_zero(true_positives, predicted_positives),
            ratio_or_zero(true_positives, support[positive]),
            ratio_or_zero(true_positives * 2, predicted_positives + support[positive]),
        ]

    total_support = support[0] + support[1]
    score_pairs = list(zip(scores[0], scores[1]))
    report_rows = [
        build_row(labels[0], scores[0], support[0]),
        build_row(labels[1], scores[1], support[1]),
        build_row("macro avg", [(a + b) / 2 for a, b in score_pairs], total_support),
        build_row(
            "weighted avg",
            [
                ratio_or_zero(a * support[0] + b * support[1], total_support)
                for a, b in score_pairs
            ],
            total_support,
        ),
    ]
    return counts_df.select(*group_cols, inline(array(report_rows)))
