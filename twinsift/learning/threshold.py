"""Select the duplicate threshold that maximises F1 on labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_last, expr

from twinsift.operators.pairs import get_latest_verdicts, with_token_score
from twinsift.operators.relational import fill_missing_counts, create_literal_df
from twinsift.reports.thresholds import CONFUSION

# Splitting on low_id keeps all pairs with the same low_id in the same split.
HOLDOUT_MODULUS = 5


def build_labelled_pairs(
    index_df: DataFrame, reviews_df: DataFrame, *columns: str
) -> DataFrame:
    """Return reviewed pairs of indexed records with ``token_score``, ``is_held_out`` and the
    requested record columns."""
    pairs_df = with_token_score(get_latest_verdicts(reviews_df), index_df, *columns)
    return pairs_df.withColumn("is_held_out", col("low_id") % HOLDOUT_MODULUS == 0)


def find_best_threshold(train_df: DataFrame, default: float) -> float:
    """Return the score threshold with the best F1, breaking ties by the higher score.

    The cumulative sums run over distinct scores. With six decimal places there are at most about a
    million of those, regardless of the number of pairs.
    """
    score_counts_df = train_df.groupBy("token_score").agg(
        count_if("is_match").alias("matches"), count("*").alias("pairs")
    )
    cumulative_window = Window.orderBy(desc_nulls_last("token_score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    f1 = (2 * F.sum("matches").over(cumulative_window)) / (
        F.sum("pairs").over(cumulative_window) + F.sum("matches").over(total_window)
    )
    scored_df = score_counts_df.withColumn("f1", f1).filter("token_score IS NOT NULL")
    best_row = scored_df.orderBy(desc("f1"), desc("token_score")).first()
    return default if best_row is None else best_row.token_score


def evaluate_threshold(labelled_df: DataFrame, threshold: float) -> DataFrame:
    """Compute confusion counts and F1 at ``threshold`` for the training and held-out splits."""
    threshold_sql = f"{threshold!r}D"
    metric_names = ("true_positives", "false_positives", "false_negatives")
    counts_df = labelled_df.groupBy(
        expr("if(is_held_out, 'held_out', 'train') AS split_name")
    ).agg(
        count("*").alias("pair_count"),
        *[
            expr(CONFUSION[name].format(threshold=threshold_sql)).alias(name)
            for name in metric_names
        ],
    )
    splits_df = create_literal_df(
        labelled_df.sparkSession, [("train",), ("held_out",)], "split_name string"
    )
    f1_sql = "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives)"
    return fill_missing_counts(splits_df, counts_df).selectExpr(
        "split_name",
        f"{threshold_sql} AS threshold",
        "pair_count",
        *metric_names,
        f"coalesce({f1_sql}, 0) AS f1",
    )
