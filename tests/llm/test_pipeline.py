"""Tests for the corpus pipeline stages, individually and end to end, and the predefined jobs."""

import zlib

import pytest

import corpus_pipeline
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from twinsift.llm import jobs
from twinsift.sources.folder import TableFolder

# A synthetic card number with a valid Luhn checksum.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return TableFolder(spark, str(sample_dir.parent / "sf0.01"))


def test_each_stage_handles_its_target_row(spark, tables):
    high_quality_df = tables.read("documents").join(
        tables.read("labels").filter("quality = 1"), "doc_id"
    )
    words = (
        high_quality_df.filter("lang = 'en' AND n_chars > 9000")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    texts = [" ".join(words[offset::4]) for offset in range(4)]
    # Synthetic rows: clean text, low-quality text, a near duplicate, a benchmark leak and PII.
    rows = [
        (1, texts[0]),
        (2, texts[1].replace(" ", "### ")),
        (3, texts[0].replace(" ", "\n", 5)),
        (4, f"{texts[2]} {tables.read('benchmark').first().text}"),
        (5, f"{texts[3]} {CARD_NUMBER} 10.0.0.1"),
    ]
    docs = create_corpus_df(spark, rows).selectExpr("*", "length(text) AS n_chars")
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, tables.root)
        assert result_df.dtypes == docs.dtypes
        rows = sorted(result_df.collect())
        ids_per_stage.append([row.doc_id for row in rows])
        docs = spark.createDataFrame(rows, result_df.schema)
    assert ids_per_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert CARD_NUMBER not in rows[1].text and rows[1].n_chars == len(rows[1].text)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_output_is_subset_of_input(spark, sample_dir, name, rows):
    docs = create_corpus_df(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(sample_dir)).collect()
    assert set(result) <= set(docs.collect()) and bool(result) == bool(rows)


def test_full_pipeline_packs_most_documents_without_duplicates(spark, tables):
    manifest_df = corpus_pipeline.run(spark, tables.root)
    packed_df = tables.read("documents").join(manifest_df, "doc_id", "left_semi")
    assert 0.6 * tables.read("documents").count() < packed_df.count()
    assert packed_df.count() == packed_df.select("text").distinct().count()
    assert (
        packed_df.join(tables.read("labels"), "doc_id").filter("quality = 0").count()
        <= 2
    )
    token_counts = manifest_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(doc_tokens == total for _, doc_tokens, total in token_counts)


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.92)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables, tmp_path, job, label, accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = dict(tables.read("labels").select("doc_id", label).collect())
    corrupted_labels = [
        (doc_id, value ^ is_held_out(doc_id)) for doc_id, value in true_labels.items()
    ]
    spark.createDataFrame(corrupted_labels, ["doc_id", label]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(tables.path("documents"))
    rows = job(spark, str(tmp_path)).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in eval_rows
    ) >= accuracy * len(eval_rows)


def test_language_model_trains_on_all_but_held_out_documents(spark, tables):
    rows = jobs.language_model_scores(spark, tables.root).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
