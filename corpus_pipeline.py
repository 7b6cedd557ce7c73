"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, mask PII, pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where the directory ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns. Null text is treated as empty and stays null, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from twinsift.llm import jobs
from twinsift.llm.decontamination import decontaminate
from twinsift.llm.pii import pseudonymize
from twinsift.llm.simhash import drop_near_duplicates
from twinsift.runtime import make_unique_path
from twinsift.sources.folder import TableFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier; identical texts get the same decision."""
    return jobs.train_quality_classifier(spark, sf_dir).accepted(
        docs, jobs.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group; fully identical rows are kept once."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; rows sharing an id are dropped together."""
    return decontaminate(docs, TableFolder(spark, sf_dir).read("benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in every row and recompute ``n_chars`` if the column is present."""
    pseudonymized_df = pseudonymize(docs, jobs.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of power-of-two length and return their manifest."""
    return jobs.build_sequence_manifest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sequence manifest.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back by the next stage, so losing an executor recomputes at most the current stage.
    """
    checkpoint_dir = make_unique_path(spark, "corpus")
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
