"""Tests that verbatim and edited benchmark items are detected and clean documents are kept."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    VOCABULARY,
    replace_random_words,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from twinsift.llm import decontamination
from twinsift.llm.decontamination import (
    align,
    find_benchmark_matches,
    build_contamination_report,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(500 + item_id, 15 + 5 * item_id) for item_id in range(8)
}
BENCHMARK_ITEMS[8] = " ".join(
    VOCABULARY[rank] for rank in (0, 1, 2, 0, 3, 1, 0, 4, 2, 1, 0, 0, 3, 2, 4, 1)
)
LEAKS = {
    100: (0, BENCHMARK_ITEMS[0]),
    101: (1, BENCHMARK_ITEMS[1].replace("k", "K").replace(" ", ",\n")),
    102: (5, replace_random_words(BENCHMARK_ITEMS[5], 1, 10)),
    103: (
        6,
        " ".join(
            w if i % 3 else f"{w} indeed"
            for i, w in enumerate(BENCHMARK_ITEMS[6].split())
        ),
    ),
    104: (
        4,
        " ".join(word for i, word in enumerate(BENCHMARK_ITEMS[4].split()) if i % 5),
    ),
    105: (7, " ".join(BENCHMARK_ITEMS[7].split()[10:24])),
    106: (8, BENCHMARK_ITEMS[8]),
}


def smith_waterman(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = matrix[i - 1, j - 1] + (2 if item_word == passage_word else -1)
            gap = max(matrix[i - 1, j], matrix[i, j - 1]) - 1
            matrix[i, j] = max(0, diagonal, gap)
    return matrix.max()


def make_contaminated_rows():
    return [
        (doc_id, f"{generate_text(doc_id, 60)} {leak} {generate_text(doc_id + 50, 40)}")
        for doc_id, (_, leak) in LEAKS.items()
    ]


@pytest.fixture
def benchmark(spark):
    edge_cases = [
        (20, None),
        (21, ""),
        (22, "one"),
        (None, generate_text(77, 20)),
        (0, BENCHMARK_ITEMS[0]),
    ]
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS.items(), *edge_cases], "item_id bigint, text string"
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    assert align(np.array(item), np.array(passage))[0] == smith_waterman(item, passage)


@pytest.mark.parametrize("bytes_per_pass", [decontamination.ITEM_BYTES_PER_PASS, 1500])
def test_leak_scores_match_full_alignment(
    spark, benchmark, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    matches = find_benchmark_matches(
        create_corpus_df(spark, make_edge_case_rows() + make_contaminated_rows()),
        benchmark,
    ).collect()
    expected = []
    for doc_id, text in make_contaminated_rows():
        item = BENCHMARK_ITEMS[LEAKS[doc_id][0]].split()
        score = smith_waterman(item, text.lower().replace(",", "").split()) / (
            2 * len(item)
        )
        expected.append((doc_id, LEAKS[doc_id][0], score))
    assert sorted(tuple(row)[:3] for row in matches) == expected
    assert [row.end_word for row in matches if row.doc_id == 100] == [75]


def test_detects_item_leaked_into_most_documents(spark, benchmark):
    rows = [
        (n, f"{generate_text(n, 10)} {BENCHMARK_ITEMS[2] if n % 4 else ''}")
        for n in range(200)
    ]
    docs = create_corpus_df(spark, rows)
    clean_df = decontamination.decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 200, 4))


@pytest.mark.parametrize("bytes_per_pass", [decontamination.ITEM_BYTES_PER_PASS, 5000])
def test_shared_item_template_causes_no_false_positives(
    spark, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    template = " ".join(f"instruction{i}" for i in range(14))
    items = [
        (item_id, f"{template} {generate_text(700 + item_id, 25)}")
        for item_id in range(30)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 150)} {template}") for doc_id in range(20)
    ]
    rows += [
        (20, f"{generate_text(20, 50)} {items[3][1]}"),
        (21, replace_random_words(generate_text(705, 25), 1, 2)),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    matches_df = find_benchmark_matches(
        create_corpus_df(spark, rows), benchmark_df
    ).select("doc_id", "item_id")
    assert sorted(matches_df.collect()) == [(20, 3), (21, 5)]


def test_detects_shared_passage_covering_most_of_each_item(spark):
    items = [
        (item_id, f"{BENCHMARK_ITEMS[7]} {generate_text(700 + item_id, 8)}")
        for item_id in range(30)
    ]
    docs = create_corpus_df(
        spark,
        [
            (1, generate_text(1, 500)),
            (
                2,
                f"{generate_text(2, 50)} {replace_random_words(BENCHMARK_ITEMS[7], 1, 8)}",
            ),
        ],
    )
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    assert [
        row.doc_id
        for row in decontamination.decontaminate(docs, benchmark_df).collect()
    ] == [1]


def test_report_has_one_row_per_input_row(spark, benchmark):
    rows = make_edge_case_rows() + make_contaminated_rows()
    report = build_contamination_report(
        create_corpus_df(spark, rows), benchmark
    ).collect()
    assert len(report) == len(rows)
    best_matches = {row.doc_id: row.item_id for row in report if row.contaminated}
    assert best_matches == {doc_id: item_id for doc_id, (item_id, _) in LEAKS.items()}
    assert {tuple(row)[2:] for row in report if not row.contaminated} == {
        (0, None, 0.0)
    }


def test_empty_inputs_return_no_matches(spark, benchmark):
    assert (
        build_contamination_report(create_corpus_df(spark, []), benchmark).count() == 0
    )
    assert (
        find_benchmark_matches(
            create_corpus_df(spark, make_contaminated_rows()), benchmark.limit(0)
        ).count()
        == 0
    )
