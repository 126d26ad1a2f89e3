"""Deterministic random forest training: the same rows always produce the same trees.

MLlib stores a bootstrap count and a node id for every row and tree, which adds kilobytes to a row
of a few numbers. It is therefore used only for small tables. For larger ones, ``histogram_trees``
trains the same kind of forest with its own random sampling.

Features must be non-null numeric columns, and class labels must be 0 or 1. Training data is read
several times, so it should be materialized.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, rint, struct

from tallyhouse.functions.numbers import content_hash
from tallyhouse.operators.histogram_trees import (
    HistogramForest,
    fit_histogram_forest,
    compute_quantile_thresholds,
)
from tallyhouse.operators.ordering import add_occurrence_number
from tallyhouse.operators.splits import SEED
from tallyhouse.sources.scratch import materialize, temporary_tables

# Maximum number of rows to train on with MLlib.
MLLIB_ROWS = 250_000

# Sample size for computing bin thresholds. As in MLlib, max_bins squared is used if it is larger.
_THRESHOLD_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each feature has ``max_bins`` - 1 candidate thresholds."""

    max_depth: int
    trees: int = 200
    seed: int = SEED
    max_bins: int = 32


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. ``model`` is None if the training data was empty.

    The trees predict residuals from a ``baseline`` within the label range. With very few rows, a
    tree may get an empty bootstrap sample and predict 0, which safely falls back to the baseline.
    """

    features: Sequence[str]
    model: RandomForestRegressionModel | HistogramForest | None = None
    baseline: float = 0.0

    @property
    def depth(self) -> int | None:
        """The maximum depth across all trees."""
        return max(tree.depth for tree in self.model.trees) if self.model else None

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the prediction (class 1 probability for a classifier), or null without a model."""
        if self.model is None:
            return df.withColumn(name, lit(None).cast("double"))
        if isinstance(self.model, HistogramForest):
            return df.withColumn(
                name, self.model.prediction(self.features) + self.baseline
            )
        prediction = col("prediction") + self.baseline
        assembled = df.select(
            struct("*").alias("row"), _assemble_features(self.features)
        )
        return self.model.transform(assembled).select("row.*", prediction.alias(name))


def fit_forest_regressor(
    train_df: DataFrame, features: Sequence[str], label: str, settings: ForestSettings
) -> Forest:
    """Fit a random forest regressor on all rows, considering every feature at each split."""
    with temporary_tables(train_df.sparkSession):
        rows = train_df.select(*features, label)
        count, mean = rows.agg(F.count("*"), rint(avg(label))).first()
        if not count:
            return Forest(features)
        trainer = _select_trainer(rows, count, settings.seed)
        model = trainer(features, col(label) - mean, lit(1), "all", settings)
        return Forest(features, model, mean)


def fit_forest_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    settings: ForestSettings,
    max_rows: int | None = None,
) -> Forest:
    """Fit a binary random forest classifier, considering sqrt(n) of the n features at each split.

    The trees split on label variance, which for two classes is half the Gini impurity, so each leaf
    predicts its proportion of class 1. MLlib's own classifier would merge sibling leaves with the
    same majority class, reporting both 60% and 90% as 75%.

    Trains on all rows unless ``max_rows`` limits it to a random sample of about that size.
    """
    with temporary_tables(train_df.sparkSession):
        rows = train_df.select(*features, label, weight)
        count, midpoint = rows.agg(
            F.count("*"), (F.min(label) + F.max(label)) / 2
        ).first()
        if not count:
            return Forest(features)
        # Single-precision weights sum exactly, regardless of task completion order.
        weights = col(weight).cast("float")
        trainer = _select_trainer(rows, count, settings.seed, max_rows)
        model = trainer(features, col(label) - midpoint, weights, "sqrt", settings)
        return Forest(features, model, midpoint)


def _select_trainer(
    rows: DataFrame, count: int, seed: int, max_rows: int | None = None
) -> Callable:
    """Return the training function suited to the row count, bound to the training data.

    Each occurrence of a row gets a pseudorandom ``_draw`` derived only from its content. Training
    on a large, unsampled table needs the draws only to compute bin thresholds, so it does not
    materialize a second copy of the rows.
    """
    numbered = add_occurrence_number(rows, "_copy")
    should_sample = max_rows is not None and count > max_rows
    if should_sample or count <= MLLIB_ROWS:
        # Materialize before adding the draws, which would use more disk than the rows themselves.
        numbered = materialize(numbered, compact=True)
    drawn = numbered.withColumn("_draw", content_hash(numbered.columns, seed))
    if should_sample:
        rows = drawn = drawn.filter(col("_draw") % count < max_rows)
        count = max_rows
    if count <= MLLIB_ROWS:
        return partial(_train_with_mllib, drawn, count)
    return partial(_train_with_histograms, rows, drawn, count)


def _train_with_histograms(
    rows: DataFrame,
    drawn: DataFrame,
    count: int,
    features: Sequence[str],
    label: Column,
    weight: Column,
    features_per_split: str,
    settings: ForestSettings,
) -> HistogramForest:
    in_sample = col("_draw") % count < max(_THRESHOLD_SAMPLE_ROWS, settings.max_bins**2)
    sample_columns = (
        materialize(drawn.filter(in_sample).select(*features)).toArrow().columns
    )
    thresholds = [
        compute_quantile_thresholds(column.to_numpy(), settings.max_bins)
        for column in sample_columns
    ]
    subset_size = (
        len(features)
        if features_per_split == "all"
        else math.ceil(math.sqrt(len(features)))
    )
    examples = rows.select(*features, label, weight)
    return fit_histogram_forest(
        examples,
        thresholds,
        settings.trees,
        settings.max_depth,
        subset_size,
        settings.seed,
    )


def _train_with_mllib(
    rows: DataFrame,
    count: int,
    features: Sequence[str],
    label: Column,
    weight: Column,
    features_per_split: str,
    settings: ForestSettings,
) -> RandomForestRegressionModel:
    examples = _repartition_deterministically(rows, count).select(
        _assemble_features(features), label, weight
    )
    return RandomForestRegressor(
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=features_per_split,
        seed=settings.seed,
        cacheNodeIds=True,
    ).fit(examples.toDF("features", "label", "weight"))


def _with_random_draws(rows: DataFrame, seed: int) -> DataFrame:
    """Materialize the rows and give each occurrence a content-based pseudorandom ``_draw``.

    The draws are not materialized because they would use more disk than the rows themselves.
    """
    numbered = materialize(add_occurrence_number(rows, "_copy"), compact=True)
    return numbered.withColumn("_draw", content_hash(numbered.columns, seed))


def _repartition_deterministically(rows: DataFrame, count: int) -> DataFrame:
    """Fix the partitioning and row order so that reruns produce the same trees.

    MLlib seeds the bootstrap per partition. Each task also sends a histogram for every tree node,
    so small datasets should use few partitions.
    """
    n_partitions = math.ceil(math.sqrt(count) / 64)
    # Sorting also speeds up training: similar adjacent rows follow the same path through a tree.
    return rows.repartition(n_partitions, "_draw").sortWithinPartitions(rows.columns)


def _assemble_features(features: Sequence[str]) -> Column:
    values = array(*(col(feature).cast("double") for feature in features))
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(values).alias("features", metadata=metadata)
