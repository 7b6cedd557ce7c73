"""Test that large-table search paths keep shuffle volume low and match small-table results."""

import random

import pytest

from tests.support.compare import assert_same_rows
from tests.support.directory import Ranking
from tests.support.frames import (
    generate_clustered_vectors,
    generate_overlapping_sets,
    create_dense_index,
    collect_candidate_rows,
    create_set_index,
)
from twinsift.operators import (
    key_filter,
    neighbourhood,
    set_join,
    set_search,
    vector_search,
)
from twinsift.operators.candidate_lists import (
    select_first_copies,
    expand_candidates_to_copies,
    rank_candidates,
    filter_searchable,
    with_owner_columns,
)
from twinsift.operators.cell_tree import (
    with_nearest_cell,
    search_all_cells,
    search_cells,
    explode_probed_cells,
)
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.reports.estimates import (
    run_exact_and_approximate_search,
    sample_for_recall,
)
from twinsift.runtime import materialize


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the number of shuffle bytes it wrote."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    return action(), get_total_shuffle_write() - bytes_before


def generate_mostly_distinct_sets(count, size=20):
    """Generate random sets, of which a few have a near duplicate and one has many exact duplicates."""
    rng = random.Random(count)
    sets = {
        key: {1000 * n + rng.randrange(300) for n in range(size)}
        for key in range(count)
    }
    sets |= {-key: sets[key] | {-1} for key in range(1, 21)}
    return sets | {count + key: sets[1] for key in range(9)}


def test_prefilter_shuffles_compressed_postings(spark, monkeypatch):
    monkeypatch.setattr(set_join, "SIEVED_POSTINGS_PER_TASK", 2_000)
    nodes_df = DuplicateGraph.of_index(
        create_set_index(spark, generate_mostly_distinct_sets(9_000, 10)), 0.9
    ).sets

    def collect_prefiltered_ids():
        return sorted(set_join._prefilter_nodes(nodes_df).select("record_id").collect())

    packed_result, packed_bytes = measure_shuffle_bytes(spark, collect_prefiltered_ids)
    monkeypatch.setattr(set_join, "MAX_PARCEL_TASKS", 0)
    unpacked_result, unpacked_bytes = measure_shuffle_bytes(
        spark, collect_prefiltered_ids
    )
    assert packed_result == unpacked_result and len(unpacked_result) >= 40
    assert packed_bytes < 0.75 * unpacked_bytes


def measure_filtered_shuffle_ratio(spark, monkeypatch, build_df):
    """Return the ratio of shuffle bytes with and without key filtering, asserting equal results."""
    expected, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: build_df().collect()
    )
    monkeypatch.setattr(key_filter, "FILTERED_FROM", 0)
    actual, filtered_bytes = measure_shuffle_bytes(spark, lambda: build_df().collect())
    assert actual and sorted(actual, key=repr) == sorted(expected, key=repr)
    return filtered_bytes / baseline_bytes


@pytest.mark.parametrize("words", [1, 2**19], ids=["crowded", "roomy"])
def test_split_by_group_size_keeps_groups_intact(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(400).selectExpr(
        "id", "nullif(if(id < 90, id % 30, id DIV 2), 0) AS key"
    )
    small_group_rows, other_rows = (
        split_df.collect()
        for split_df in key_filter.split_by_group_size(df, ["key"], 2)
    )
    assert sorted(row.id for row in small_group_rows + other_rows) == list(range(400))
    assert small_group_rows and min(row.id for row in small_group_rows) >= 90
    assert not {row.key for row in small_group_rows} & {row.key for row in other_rows}


def test_counting_duplicates_does_not_shuffle_unique_sets(spark, monkeypatch):
    index_df = create_set_index(spark, generate_mostly_distinct_sets(6_000))

    def build_sets():
        return DuplicateGraph.of_index(index_df, 0.9).sets.drop("node")

    assert measure_filtered_shuffle_ratio(spark, monkeypatch, build_sets) < 0.5


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_row_numbering_does_not_shuffle_vectors_with_few_duplicates(spark, monkeypatch):
    index_df = create_dense_index(
        spark, generate_clustered_vectors(seed=3, dimensions=128)
    )

    def build_candidates():
        return vector_search.find_nearest_neighbors(index_df, 3)

    assert measure_filtered_shuffle_ratio(spark, monkeypatch, build_candidates) < 0.8


def test_flagging_does_not_shuffle_records_without_duplicates(shuffling):
    graph = DuplicateGraph.of_index(
        create_set_index(shuffling, generate_mostly_distinct_sets(3_000)), 0.95
    )

    def collect_records_with_duplicates():
        return (
            graph.duplicates()
            .filter("duplicates > 0")
            .select(*graph.records.columns)
            .collect()
        )

    expected, baseline_bytes = measure_shuffle_bytes(
        shuffling, collect_records_with_duplicates
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        shuffling, lambda: graph.flagged()[graph.records.columns].collect()
    )
    assert len(actual) == 49 and sorted(actual) == sorted(expected)
    assert shuffle_bytes < 0.9 * baseline_bytes


def test_sets_are_not_indexed_by_singleton_tokens(spark, monkeypatch):
    sets = generate_mostly_distinct_sets(12_000, 12)
    sets = {
        key: tokens | {10**6 * n + key for n in range(1, 7)}
        for key, tokens in sets.items()
    }
    nodes_df = DuplicateGraph.of_index(create_set_index(spark, sets), 0.95).sets
    assert (
        measure_filtered_shuffle_ratio(
            spark,
            monkeypatch,
            lambda: neighbourhood.find_approximate_neighbours(nodes_df, 3),
        )
        < 0.9
    )


def test_top_k_row_numbering_shuffles_only_sets_with_many_duplicates(
    spark, monkeypatch
):
    index_df = create_set_index(spark, generate_mostly_distinct_sets(1_000))
    bytes_per_call = []

    def spy_as_nodes(*args):
        nodes_df, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: set_join.as_nodes(*args)
        )
        bytes_per_call.append(shuffle_bytes)
        return nodes_df

    monkeypatch.setattr(set_search, "as_nodes", spy_as_nodes)
    measure_filtered_shuffle_ratio(
        spark, monkeypatch, lambda: set_search.find_top_k_candidates(index_df, 3, 0.95)
    )
    assert bytes_per_call[1] < bytes_per_call[0] / 10


def test_small_groups_are_scored_without_similarity_join(spark, monkeypatch):
    sets = generate_mostly_distinct_sets(3_000)
    group_by_key = {key: abs(key) // 3 for key in sets} | {5: None, -5: None}
    for key, tokens in generate_overlapping_sets(seed=4).items():
        sets[key + 10**5], group_by_key[key + 10**5] = tokens, -1 - max(key % 40, 10)
    index_df = create_set_index(spark, sets, owner=group_by_key)
    index_df = index_df.union(index_df.filter("record_id % 50 = 0"))

    def build_candidates():
        return set_search.find_nearest_sets(index_df, 3, 0.7, within=["owner"])

    assert measure_filtered_shuffle_ratio(spark, monkeypatch, build_candidates) < 0.5


@pytest.mark.parametrize(
    ("tile_rows", "share"), [(1_000, 0.7), (70, 0.9)], ids=["whole", "tiled"]
)
def test_vector_is_shuffled_to_its_nearest_cell_once(
    spark, monkeypatch, tile_rows, share
):
    monkeypatch.setattr("twinsift.operators.cell_tree.SEARCH_TILE_ROWS", tile_rows)
    cells_expr = "array_distinct(array(record_id % 5, if(record_id % 7 = 0, 0, record_id % 5))) AS cells"
    index_df = create_dense_index(
        spark, generate_clustered_vectors(seed=3, dimensions=128)
    ).selectExpr("*", cells_expr)
    baseline_df = search_cells(
        explode_probed_cells(index_df), with_nearest_cell(index_df), 3
    )
    expected, baseline_bytes = measure_shuffle_bytes(spark, baseline_df.collect)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, search_all_cells(index_df, 3).collect
    )
    assert sorted(actual) == sorted(expected)
    assert shuffle_bytes < share * baseline_bytes


def create_wide_df(spark):
    """Create rows with a long string value, keyed 1 to 1,999; keys 1 to 19 and null appear twice."""
    columns = "int(nullif(id % 2000, 0)) AS `its id`", "sha2(string(id), 512) AS note"
    return spark.range(2_020).selectExpr(*columns)


def test_focused_search_does_not_shuffle_other_cells(shuffling, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTERED_FROM", 0)
    vectors = dict(
        list(generate_clustered_vectors(seed=3, dimensions=128).items())[50:]
    )
    index_df = create_dense_index(shuffling, vectors).selectExpr(
        "*", "array(record_id % 30) AS cells"
    )
    focus_id = min(vectors)

    def collect_candidates():
        focus_df = index_df.filter(f"record_id = {focus_id}")
        return collect_candidate_rows(
            vector_search.find_approximate_neighbors(index_df, 3, focus=focus_df)
        )

    actual, shuffle_bytes = measure_shuffle_bytes(shuffling, collect_candidates)
    cell_ranking = Ranking.of_vectors(
        {key: vector for key, vector in vectors.items() if key % 30 == focus_id % 30}
    )
    assert_same_rows(
        *(
            [row for row in rows if row[0] == focus_id]
            for rows in (actual, cell_ranking.lists())
        )
    )
    assert shuffle_bytes < 8 * 128 * len(vectors) / 2


def test_mutual_candidate_pairs_are_joined_once(shuffling):
    sets = {key: set(range(40 * key, 40 * key + 40)) for key in range(1, 1_001)}
    sets |= {-key: tokens | {-key} for key, tokens in sets.items()}
    nodes_df = DuplicateGraph.of_index(create_set_index(shuffling, sets), 0.98).sets
    links_df = set_join.find_similar_sets(nodes_df).select("record_id", "other_id")
    actual, shuffle_bytes = measure_shuffle_bytes(shuffling, links_df.collect)
    assert sorted(actual) == [(key, -key) for key in sorted(sets)]
    assert shuffle_bytes < 2.3 * 8 * 40 * len(sets)


def test_self_search_shuffles_table_once(spark):
    vectors = generate_clustered_vectors(seed=3, dimensions=128)
    index_df = create_dense_index(spark, vectors)
    links_df = vector_search.exact_links(index_df, index_df, 3, floor=0.95)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_candidate_rows(rank_candidates(links_df, 3))
    )
    assert_same_rows(actual, Ranking.of_vectors(vectors).lists(3, 0.95))
    assert shuffle_bytes < 1.3 * 8 * 128 * len(vectors)


def test_expanding_candidates_shuffles_only_large_duplicate_groups(shuffling):
    records_df = filter_searchable(
        create_set_index(shuffling, generate_mostly_distinct_sets(3_000))
    )
    first_copies_df = materialize(select_first_copies(records_df, 1))
    columns = "entity_name", "record_id", "-record_id AS other_id", "1D AS search_score"
    candidates_df = expand_candidates_to_copies(
        records_df, first_copies_df, first_copies_df.selectExpr(*columns), 1
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        shuffling, lambda: collect_candidate_rows(candidates_df)
    )
    assert sorted(actual) == [
        (key, 1, -min(key, 3_000), 1) for key in range(-20, 3_009)
    ]
    assert shuffle_bytes < 3_000


def test_adding_owner_columns_does_not_shuffle_records_without_candidates(shuffling):
    records_df = shuffling.range(20_000).selectExpr(
        "'thing' AS entity_name", "id AS record_id"
    )
    index_df = records_df.selectExpr("*", "nullif(record_id DIV 3, 0) AS owner")
    links_df = records_df.filter("record_id < 9").selectExpr(
        "*", "9L AS other_id", "1D AS search_score"
    )

    def collect_enriched_candidates():
        return with_owner_columns(
            rank_candidates(links_df, 3), index_df, "owner"
        ).collect()

    actual, shuffle_bytes = measure_shuffle_bytes(
        shuffling, collect_enriched_candidates
    )
    assert {row.original_id: row.owner for row in actual} == {
        n: n // 3 or None for n in range(9)
    }
    assert len(actual) == 9 and shuffle_bytes < 20_000


def test_recall_is_measured_without_shuffling_vectors(shuffling, monkeypatch):
    monkeypatch.setattr(vector_search, "SEARCH_TILE_ROWS", 100)
    vectors = generate_clustered_vectors(seed=3, count=1_500, dimensions=128)
    index_df = materialize(create_dense_index(shuffling, vectors))
    sample_df = sample_for_recall(index_df, 50)
    rows, shuffle_bytes = measure_shuffle_bytes(
        shuffling, run_exact_and_approximate_search(index_df, sample_df).collect
    )
    sampled_ids = {row.record_id for row in sample_df.collect()}
    expected = [
        row for row in Ranking.of_vectors(vectors).lists(3) if row[0] in sampled_ids
    ]
    for search_type in ("exact", "approximate"):
        assert_same_rows(
            [row[1:-1] for row in rows if row.search == search_type], expected
        )
    assert shuffle_bytes < 8 * 128 * len(vectors) / 20
