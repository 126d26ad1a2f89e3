"""Least squares and logistic regression.

Features must be non-null numeric columns, and class labels must be 0 or 1. A model fitted without
usable training data predicts null for every row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit

from tallyhouse.functions.labels import flag
from tallyhouse.operators.combine import create_literal_df
from tallyhouse.session import estimate_num_tasks

LOGISTIC_MAX_ITERATIONS = 1000
_LOGISTIC_ROWS_PER_TASK = 5_000_000


def one_hot_encode(
    df: DataFrame, column: str, levels: Sequence[str], prefix: str
) -> DataFrame:
    """Add a 0/1 indicator column for each level except the first, which is the baseline."""
    return df.withColumns(
        {
            f"{prefix}_{level.lower()}": flag(col(column) == level)
            for level in levels[1:]
        }
    )


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, scored with native column expressions."""

    intercept: float | None
    coefficients: Mapping[str, float | None]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``."""
        return df.withColumn(output_col, self._prediction())

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` and its unscaled ``coefficient``, with the intercept last."""
        rows = [*self.coefficients.items(), ("intercept", self.intercept)]
        return create_literal_df(spark, rows, "feature string, coefficient double")

    def _prediction(self) -> Column:
        terms = (
            col(feature) * lit(value) for feature, value in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept).cast("double"))


class LogisticModel(LinearModel):
    """A model that is linear in the log odds. It predicts the probability of class 1."""

    def _prediction(self) -> Column:
        return 1 / (1 + exp(-super()._prediction()))


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, computing the means and then the covariances.

    Unlike MLlib's solver this centres the features, so it stays accurate for large-offset features
    such as the year, and for constant or collinear features. ``train_df`` is scanned twice, so it
    should be materialized.
    """
    columns = [*features, label_col]
    row_count, means, is_non_constant = train_df.agg(
        count("*"),
        array([avg(col(name).cast("double")) for name in columns]),
        array([F.min(name) < F.max(name) for name in features]),
    ).first()
    if not row_count:
        return LinearModel(None, dict.fromkeys(features))

    # Use one sum per pair: covar_pop buffers four values each, too many for Spark's code generation.
    centred = [col(name).cast("double") - mean for name, mean in zip(columns, means)]
    products_df = train_df.agg(
        *(F.sum(a * b) for a, b in combinations_with_replacement(centred, 2))
    )
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = np.array(products_df.first()) / row_count
    covariance = upper + np.triu(upper, 1).T
    active = np.flatnonzero(is_non_constant)
    stddev = np.sqrt(covariance[active, active])
    correlation = covariance[np.ix_(active, active)] / np.outer(stddev, stddev)
    slopes = np.zeros(len(features))
    slopes[active] = (
        np.linalg.lstsq(correlation, covariance[active, -1] / stddev, 1e-11)[0] / stddev
    )
    return LinearModel(
        float(means[-1] - slopes @ means[:-1]), dict(zip(features, slopes.tolist()))
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str, weight_col: str
) -> LogisticModel:
    """Fit logistic regression to convergence on unscaled features. Both classes must be present.

    Minimises the weighted sum of log losses plus half the sum of the squared coefficients.
    """
    row_count, total_weight, has_both_classes = train_df.agg(
        count("*"), F.sum(weight_col), F.min(label_col) < F.max(label_col)
    ).first()
    if not has_both_classes:
        return LogisticModel(None, dict.fromkeys(features))
    # Every iteration scans all rows, so it is worth rebalancing the partitions first.
    num_partitions = estimate_num_tasks(
        train_df.sparkSession, row_count, _LOGISTIC_ROWS_PER_TASK
    )
    repartitioned_df = train_df.select(*features, label_col, weight_col).repartition(
        num_partitions
    )
    model = LogisticRegression(
        labelCol=label_col,
        weightCol=weight_col,
        # MLlib averages the losses while our objective sums them, so scale the penalty to match.
        regParam=1 / total_weight,
        standardization=False,
        maxIter=LOGISTIC_MAX_ITERATIONS,
        tol=1e-10,
    ).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            repartitioned_df
        )
    )
    return LogisticModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
