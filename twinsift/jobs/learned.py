"""Jobs that train, save and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from twinsift.functions.text import tokens
from twinsift.learning.pair_classifier import (
    build_agreement_features,
    fit_classifier,
    compute_holdout_error,
    rescore_pairs,
    with_match_probability,
)
from twinsift.learning.text_embedding import TextEmbeddingModel
from twinsift.learning.threshold import (
    find_best_threshold,
    build_labelled_pairs,
    evaluate_threshold,
)
from twinsift.operators.candidate_lists import CANDIDATE_COLUMNS
from twinsift.operators.cell_tree import NUM_PROBES
from twinsift.operators.pairs import PAIR_KEY, build_value_index
from twinsift.operators.records import build_record_texts, build_token_index
from twinsift.operators.relational import never_broadcast
from twinsift.plans.candidates import Search
from twinsift.plans.detect import detect
from twinsift.plans.thresholds import store_thresholds
from twinsift.registry import PROVIDER, SIMILARITY_THRESHOLD
from twinsift.runtime import make_unique_path, materialize, spread
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse


def learned_record_embedding(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Fit an embedding model on the provider texts, save it, and use it to embed those texts."""
    texts_df = spread(
        build_record_texts(TableFolder(spark, data_dir).tables([PROVIDER]))
    )
    model_table = Lakehouse.target(spark, catalog).analysis("provider_text_embedding")
    TextEmbeddingModel.fit(texts_df).save(model_table)
    return texts_df.select(
        col("record_id").alias(PROVIDER.key),
        size(tokens("combined_data")).alias("token_count"),
        TextEmbeddingModel.load(model_table)
        .encode(col("combined_data"))
        .alias("embedding"),
    )


def learned_embedding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect provider duplicates with learned embeddings and approximate nearest neighbor search.

    Runs the same pipeline as detection with a language model, without requiring one.
    """
    folder = TableFolder(spark, data_dir)
    model = TextEmbeddingModel.fit(
        spread(build_record_texts(folder.tables([PROVIDER])))
    )
    lakehouse = folder.as_bronze([PROVIDER])
    detect(lakehouse, [PROVIDER], Search(model.as_embedding(NUM_PROBES)))
    return lakehouse.candidates(PROVIDER.name).read().select(*CANDIDATE_COLUMNS)


def learned_match_threshold(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Fit the provider threshold on labelled pairs, save it, and evaluate it on the holdout set.

    A threshold of 0 would flag every provider as a duplicate, so it is reported but not saved.
    """
    folder = TableFolder(spark, data_dir)
    labelled_df = build_labelled_pairs(
        build_token_index(folder.tables([PROVIDER])), folder.read("match_reviews")
    )
    labelled_df = materialize(
        labelled_df.select("token_score", "is_match", "is_held_out")
    )
    threshold = find_best_threshold(
        labelled_df.filter("NOT is_held_out"), default=PROVIDER.threshold
    )
    if threshold > 0:
        store_thresholds(Lakehouse.target(spark, catalog), {PROVIDER.name: threshold})
    return evaluate_threshold(labelled_df, threshold)


def learned_pair_classifier(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Train a match classifier and use it to rescore the similar pairs and the holdout set."""
    folder = TableFolder(spark, data_dir)
    providers_df = folder.read(PROVIDER.name)
    index_df = build_value_index(PROVIDER, providers_df)
    labelled_df = build_labelled_pairs(index_df, folder.read("match_reviews"), "values")
    labelled_df = materialize(
        labelled_df.select(
            *PAIR_KEY, "is_match", "is_held_out", build_agreement_features()
        )
    )

    train_df = labelled_df.filter("NOT is_held_out")
    model = fit_classifier(train_df, len(PROVIDER.compared(providers_df.columns)))
    model_path = make_unique_path(spark, "pair-classifier")
    model.save(model_path)
    metrics_df = compute_holdout_error(labelled_df, model).withColumn(
        "model_path", lit(model_path)
    )
    Lakehouse.target(spark, catalog).analysis("pair_classifier_quality").overwrite(
        metrics_df
    )

    holdout_df = with_match_probability(
        labelled_df.filter("is_held_out"), model
    ).selectExpr(*PAIR_KEY, "is_match AS held_out_label", "match_probability")
    rescored_df = rescore_pairs(index_df, SIMILARITY_THRESHOLD, model)
    non_holdout_df = rescored_df.join(
        never_broadcast(holdout_df), list(PAIR_KEY), "left_anti"
    )
    return holdout_df.unionByName(non_holdout_df, allowMissingColumns=True)
