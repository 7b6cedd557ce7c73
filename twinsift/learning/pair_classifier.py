"""Pair classifier that separates true duplicates from false positives using column agreement.

Twins and colleagues share most tokens but differ in the few columns that identify a person. As in
Fellegi and Sunter (1969), each column's agreement has its own weight, fitted here by logistic
regression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from twinsift.operators.duplicate_graph import SET_PAIR_COLUMNS, DuplicateGraph
from twinsift.operators.pairs import (
    BOTH_PRESENT_AND_DIFFERENT,
    BOTH_PRESENT_AND_EQUAL,
    ONE_MISSING,
    with_token_score,
)
from twinsift.operators.relational import create_literal_df

DIFFERS_BEYOND_TYPO = BOTH_PRESENT_AND_DIFFERENT + " AND levenshtein({0}, {1}, 2) < 0"
COMPARISONS = (
    BOTH_PRESENT_AND_EQUAL,
    BOTH_PRESENT_AND_DIFFERENT,
    DIFFERS_BEYOND_TYPO,
    ONE_MISSING,
)
REGULARISATION = 0.01
MAX_ITERATIONS = 30


def build_agreement_features() -> Column:
    """Build the ``agreement`` features from ``token_score`` and per-column ``values`` comparisons."""
    flags = ", ".join(
        f"double({comparison.format('low', 'high')})" for comparison in COMPARISONS
    )
    column_flags = f"zip_with(low_values, high_values, (low, high) -> array({flags}))"
    return expr(
        f"concat(array(coalesce(token_score, 0D)), flatten({column_flags})) AS agreement"
    )


def fit_classifier(train_df: DataFrame, column_count: int) -> LogisticRegressionModel:
    """Fit on pairs with ``is_match`` labels and ``agreement`` features for ``column_count`` columns.

    One low-weight synthetic example per class acts as a prior, so a model can be fitted even when
    the training set is empty or contains only one class.
    """
    zero_features = [0.0] * (1 + column_count * len(COMPARISONS))
    prior_df = create_literal_df(
        train_df.sparkSession,
        [(zero_features, label, 0.5) for label in (0.0, 1.0)],
        "agreement array<double>, label double, weight double",
    )
    examples_df = train_df.selectExpr(
        "agreement", "double(is_match) AS label", "1D AS weight"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    return estimator.fit(_with_feature_vector(examples_df.unionByName(prior_df)))


def with_match_probability(
    pairs_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Replace the ``agreement`` column with the predicted ``match_probability``."""
    probability = vector_to_array(col("probability"))[1].alias("match_probability")
    scored_df = model.transform(_with_feature_vector(pairs_df))
    return scored_df.select(*pairs_df.drop("agreement").columns, probability)


def rescore_pairs(
    index_df: DataFrame, min_score: float, model: LogisticRegressionModel
) -> DataFrame:
    """Predict ``match_probability`` for each pair in a value index scoring at least ``min_score``."""
    graph = DuplicateGraph.of_index(index_df, min_score, keep_apart=["values"])
    pairs_df = with_token_score(graph.set_pairs(), index_df, "values")
    features_df = pairs_df.select(*SET_PAIR_COLUMNS, build_agreement_features())
    return graph.record_pairs(with_match_probability(features_df, model))


def compute_holdout_error(
    labelled_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Compute holdout mean squared error for the model and for a training match rate baseline."""
    scored_df = with_match_probability(labelled_df, model).selectExpr(
        "*", "int(is_match) AS label"
    )
    summary_df = scored_df.selectExpr(
        "count_if(is_held_out) AS held_out_pairs",
        "avg(pow(match_probability - label, 2)) FILTER (WHERE is_held_out) AS model_error",
        "avg(label) FILTER (WHERE is_held_out) AS actual",
        "avg(label) FILTER (WHERE NOT is_held_out) AS guess",
    )
    baseline_expr = (
        "actual * pow(1 - guess, 2) + (1 - actual) * pow(guess, 2) AS baseline_error"
    )
    return summary_df.selectExpr("held_out_pairs", "model_error", baseline_expr)


def _with_feature_vector(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumn("features", array_to_vector(col("agreement")))
