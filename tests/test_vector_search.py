"""Test vector search against a brute-force baseline, with single-cell and multi-cell indexes."""

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tests.support.directory import Ranking
from tests.support.frames import (
    generate_clustered_vectors,
    create_dense_index,
    collect_candidate_rows,
)
from twinsift.functions.arrays import to_vector_array
from twinsift.functions.text import SCORE_SCALE
from twinsift.operators import (
    cell_screen,
    cell_tree,
    tiles,
    vector_cells,
    vector_search,
)
from twinsift.operators.candidate_lists import rank_candidates
from twinsift.operators.cell_tree import (
    CellTree,
    with_nearest_cell,
    explode_probed_cells,
)
from twinsift.operators.metrics import COSINE, INVERSE_L2
from twinsift.operators.vector_cells import default_cell_count, train_cells
from twinsift.plans.vectors import detect_vector_duplicates
from twinsift.registry import Entity

VECTORS = generate_clustered_vectors(seed=1)
RANKING = Ranking.of_vectors(VECTORS)
TEST_ENTITY = Entity("thing", "id")


@pytest.fixture(params=["one_cell", "many_cells"])
def regime(request, monkeypatch):
    monkeypatch.setattr(
        tiles, "SEARCH_TILE_ROWS", 200 if request.param == "one_cell" else 120
    )
    monkeypatch.setattr(tiles, "SCREENED_QUERIES", 3)
    if request.param == "many_cells":
        monkeypatch.setattr(vector_search, "EXACT_CELL_VECTORS", 60)


@pytest.mark.parametrize("floor", [-1.0, 0.97])
def test_cosine_search_matches_brute_force(spark, regime, floor):
    candidates = vector_search.find_nearest_neighbors(
        create_dense_index(spark, VECTORS), 3, floor=floor
    )
    assert_same_rows(collect_candidate_rows(candidates), RANKING.lists(3, floor))


def test_l2_search_handles_zero_and_large_vectors(spark, regime):
    large_vector = [1e9 + i for i in range(24)]
    vectors = dict(
        sorted((VECTORS | {-1: [0.0] * 24, -2: large_vector, -3: large_vector}).items())
    )
    matrix = np.array(list(vectors.values()))
    baseline = Ranking(
        vectors, lambda key: 1 / (1 + ((matrix - vectors[key]) ** 2).sum(axis=1))
    )
    candidates = vector_search.find_nearest_neighbors(
        create_dense_index(spark, vectors), 4, INVERSE_L2
    )
    assert_same_rows(collect_candidate_rows(candidates), baseline.lists(4))


@pytest.mark.parametrize("threshold", [0.6, 0.95, 1.0])
def test_returns_each_similar_pair_once(spark, regime, threshold):
    pairs = vector_search.find_similar_pairs(
        create_dense_index(spark, VECTORS), threshold
    )
    assert_same_rows(pairs.drop("entity_name").collect(), RANKING.pairs(threshold))


def test_probing_every_cell_is_exact(spark):
    candidates = vector_search.find_approximate_neighbors(
        create_dense_index(spark, VECTORS), 3, probes=1000
    )
    assert_same_rows(collect_candidate_rows(candidates), RANKING.lists())


def assert_high_recall(candidates, vectors):
    actual = set(collect_candidate_rows(candidates))
    assert len(actual) == 3 * len(vectors)
    assert len(actual & set(Ranking.of_vectors(vectors).lists())) > 0.9 * len(actual)


@pytest.mark.parametrize("top_cells", [1000, 20], ids=["one_level", "two_levels"])
def test_later_searches_reuse_persisted_centroids(spark, house, monkeypatch, top_cells):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 8)
    monkeypatch.setattr(cell_tree, "TOP_CELLS", top_cells)
    assert_high_recall(
        detect_vector_duplicates(
            house, TEST_ENTITY, create_dense_index(spark, VECTORS)
        ),
        VECTORS,
    )
    centroid_table = house.index("thing_vectors").companion("cells")
    assert len(CellTree.from_frame(centroid_table.read()).levels) == (top_cells == 20)

    monkeypatch.delattr(CellTree, "learn")
    upserts = {
        key: [value + 0.01 for value in VECTORS[key - 1]] for key in range(7, 601, 9)
    }
    updated_vectors = {
        key: vector for key, vector in VECTORS.items() if key % 10
    } | upserts
    refreshed = detect_vector_duplicates(
        house, TEST_ENTITY, create_dense_index(spark, updated_vectors)
    )
    assert_high_recall(refreshed, updated_vectors)
    rerun = detect_vector_duplicates(
        house, TEST_ENTITY, create_dense_index(spark, updated_vectors)
    )
    assert sorted(rerun.inputFiles()) == sorted(refreshed.inputFiles())


def test_returns_full_top_k_after_empty_index_grows_and_shrinks(
    spark, house, monkeypatch
):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 8)
    detect_vector_duplicates(house, TEST_ENTITY, create_dense_index(spark, {}))
    for vectors in (VECTORS, dict(list(VECTORS.items())[-5:])):
        assert_high_recall(
            detect_vector_duplicates(
                house, TEST_ENTITY, create_dense_index(spark, vectors)
            ),
            vectors,
        )


def test_comparisons_per_vector_stay_constant_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 20)

    def comparisons_per_vector(count):
        points = np.random.default_rng(count).normal(size=(count, 16))
        index = create_dense_index(spark, dict(enumerate(points.tolist())))
        assigned = CellTree.learn(index).locate(index, probes=4)
        return (
            explode_probed_cells(assigned)
            .join(with_nearest_cell(assigned).select("cell"), "cell")
            .count()
            / count
        )

    assert comparisons_per_vector(6000) < 1.2 * comparisons_per_vector(600)


def test_train_cells_rejects_excessive_cell_count(spark):
    with pytest.raises(ValueError, match="too many"):
        train_cells(create_dense_index(spark, VECTORS), default_cell_count(10**12))


def test_cells_do_not_depend_on_partitioning(spark, monkeypatch):
    index = create_dense_index(spark, VECTORS)
    expected = train_cells(index.coalesce(1), 20)
    monkeypatch.setattr(vector_cells, "MANY_SEEDS", 10)
    actual = train_cells(index.repartition(7), 20)
    assert np.array_equal(expected.means, actual.means) and np.array_equal(
        expected.sizes, actual.sizes
    )


@pytest.mark.parametrize("floor", [-1.0, 0.3])
def test_exact_search_does_not_replicate_vectors_per_candidate_cell(
    spark, monkeypatch, floor
):
    monkeypatch.setattr(vector_search, "EXACT_CELL_VECTORS", 30)
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 24)).tolist()))
    original_tile, shuffled_counts = tiles.tile, []

    def tile_spy(left, right, *args):
        shuffled_counts.append(left.count() + right.count())
        return original_tile(left, right, *args)

    monkeypatch.setattr(tiles, "tile", tile_spy)
    candidates = vector_search.find_nearest_neighbors(
        create_dense_index(spark, vectors), 3, floor=floor
    )
    assert_same_rows(
        collect_candidate_rows(candidates), Ranking.of_vectors(vectors).lists(3, floor)
    )
    assert sum(shuffled_counts) == 2 * len(vectors)


@pytest.mark.parametrize("shuffled_visits", [-1, 1000], ids=["in_place", "shuffled"])
def test_cell_probes_do_not_match_across_entities(spark, monkeypatch, shuffled_visits):
    monkeypatch.setattr(vector_search, "EXACT_CELL_VECTORS", 120)
    monkeypatch.setattr(vector_search, "SHUFFLED_VISITS", shuffled_visits)
    index = create_dense_index(spark, VECTORS)
    combined_index = index.union(index.selectExpr("'other'", "record_id", "features"))
    expected = [
        (name, *pair) for name in ("thing", "other") for pair in RANKING.pairs(0.6)
    ]
    assert_same_rows(
        vector_search.find_similar_pairs(combined_index, 0.6).collect(), expected
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_small_tree_levels_are_traversed_without_shuffle(
    spark, monkeypatch, capsys, key_type
):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 8)
    monkeypatch.setattr(cell_tree, "TOP_CELLS", 20)
    index = create_dense_index(spark, VECTORS)
    index = index.withColumn("record_id", index["record_id"].cast(key_type))
    tree = CellTree.learn(index)
    broadcast_df = tree.locate(index, 4).select("record_id", "cells")
    broadcast_df.explain()
    assert tree.levels and "Exchange" not in capsys.readouterr().out
    monkeypatch.setattr(cell_tree, "MAX_BROADCAST_VALUES", 0)
    shuffled_df = tree.locate(index, 4).select("record_id", "cells")
    assert sorted(broadcast_df.collect()) == sorted(shuffled_df.collect())


@pytest.fixture
def whole_vectors(monkeypatch):
    """Record the number of full vectors that each search shuffles into tiles."""
    original_tile, shuffled_counts = tiles.tile, []

    def tile_spy(left, right, *args):
        shuffled_counts.extend(
            side.count() for side in (left, right) if "features" in side.columns
        )
        return original_tile(left, right, *args)

    monkeypatch.setattr(tiles, "tile", tile_spy)
    return shuffled_counts


@pytest.mark.parametrize(("key_type", "tile_rows"), [("bigint", 1000), ("string", 30)])
def test_cell_prefilter_preserves_results_and_shuffles_fewer_vectors(
    spark, monkeypatch, whole_vectors, key_type, tile_rows
):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 20)
    monkeypatch.setattr(tiles, "SEARCH_TILE_ROWS", tile_rows)
    index = create_dense_index(spark, VECTORS)
    index = index.union(index.filter("record_id % 9 = 0"))
    index = index.withColumn("record_id", index["record_id"].cast(key_type))
    expected = collect_candidate_rows(
        vector_search.find_approximate_neighbors(index, 3)
    )
    unfiltered_count = sum(whole_vectors)
    monkeypatch.setattr(cell_screen, "SCREENED_FROM", 0)
    actual = collect_candidate_rows(vector_search.find_approximate_neighbors(index, 3))
    assert sorted(actual) == sorted(expected)
    assert sum(whole_vectors) - unfiltered_count < unfiltered_count / 3


@pytest.mark.parametrize("floor", [-1.0, 0.9])
def test_exact_search_with_few_queries_does_not_shuffle_targets(
    spark, monkeypatch, whole_vectors, floor
):
    monkeypatch.setattr(vector_search, "SEARCH_TILE_ROWS", 100)
    index = create_dense_index(spark, VECTORS)
    combined_index = index.union(
        index.selectExpr("'other'", "record_id + 1000", "features")
    )
    links = vector_search.exact_links(
        index.filter("record_id < 50"), combined_index, 3, floor=floor
    )
    expected = [row for row in RANKING.lists(3, floor) if row[0] < 50]
    assert_same_rows(collect_candidate_rows(rank_candidates(links, 3)), expected)
    assert not whole_vectors


def test_unprobed_cells_are_not_shuffled(spark, monkeypatch, whole_vectors):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 8)
    index = create_dense_index(spark, VECTORS)
    links = vector_search.approximate_links(
        index.filter("record_id < 2"), index, 3, probes=4
    )
    assert rank_candidates(links, 3).count() == 6
    assert sum(whole_vectors) < len(VECTORS) / 2


@pytest.mark.parametrize(("key_type", "top_cells"), [("bigint", 1000), ("string", 20)])
def test_broadcast_approximate_search_matches_shuffled_search(
    spark, monkeypatch, whole_vectors, key_type, top_cells
):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 8)
    monkeypatch.setattr(cell_tree, "TOP_CELLS", top_cells)
    index = create_dense_index(spark, VECTORS)
    negated = create_dense_index(
        spark, {key: [-x for x in VECTORS[key]] for key in range(0, 600, 40)}
    )
    index = index.union(negated).union(
        index.selectExpr("'other'", "record_id + 1000", "features")
    )
    index = index.withColumn("record_id", index["record_id"].cast(key_type)).coalesce(1)

    def run_search():
        links = vector_search.approximate_links(
            index.filter("record_id LIKE '%1'"), index, 3, 4
        )
        return sorted(rank_candidates(links, 3).collect())

    broadcast_rows = run_search()
    assert len(broadcast_rows) == 3 * 120 and not whole_vectors
    monkeypatch.setattr(vector_search, "BROADCAST_QUERIES", 0)
    assert run_search() == broadcast_rows and whole_vectors


def test_queries_above_broadcast_limit_shuffle_only_probed_cells(
    spark, monkeypatch, whole_vectors
):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 8)
    monkeypatch.setattr(vector_search, "BROADCAST_QUERIES", 1)
    index = create_dense_index(spark, VECTORS)
    links = vector_search.approximate_links(
        index.filter("record_id < 2"), index, 3, probes=4
    )
    assert rank_candidates(links, 3).count() == 6
    assert 0 < sum(whole_vectors) < len(VECTORS) / 2


def test_search_with_focus_prefilters_both_directions(
    spark, monkeypatch, whole_vectors
):
    monkeypatch.setattr(cell_tree, "CELL_VECTORS", 20)
    index = create_dense_index(spark, VECTORS)
    index = index.union(index.filter("record_id % 9 = 0"))
    focus = index.filter("record_id % 4 > 0")
    expected = collect_candidate_rows(
        vector_search.find_approximate_neighbors(index, 3, focus=focus)
    )
    unfiltered_count = sum(whole_vectors)
    monkeypatch.setattr(cell_screen, "SCREENED_FROM", 0)
    actual = collect_candidate_rows(
        vector_search.find_approximate_neighbors(index, 3, focus=focus)
    )
    assert sorted(actual) == sorted(expected)
    assert sum(whole_vectors) - unfiltered_count < unfiltered_count / 3


def test_self_join_batches_vectors_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "EXACT_CELL_VECTORS", 60)
    monkeypatch.setattr(vector_search, "SHUFFLED_VISITS", -1)
    original_in_parcels = vector_search._in_parcels
    calls = []

    def in_parcels_spy(vectors, vector_count):
        calls.append(vector_count)
        return original_in_parcels(vectors, vector_count)

    monkeypatch.setattr(vector_search, "_in_parcels", in_parcels_spy)
    candidates = vector_search.find_nearest_neighbors(
        create_dense_index(spark, VECTORS), 3, floor=0.9
    )
    assert_same_rows(collect_candidate_rows(candidates), RANKING.lists(3, 0.9))
    assert len(calls) == 1


def test_heavily_overlapping_cells_use_single_self_join(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "EXACT_CELL_VECTORS", 120)
    original_paired = vector_search.parcels.paired
    self_join_flags = []

    def paired_spy(left, right, *args):
        self_join_flags.append(left is right)
        return original_paired(left, right, *args)

    monkeypatch.setattr(vector_search.parcels, "paired", paired_spy)
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 24)).tolist()))
    index = create_dense_index(spark, vectors)
    combined_index = index.union(
        index.selectExpr("'other'", "record_id + 1000", "features")
    )
    actual = collect_candidate_rows(
        vector_search.find_nearest_neighbors(combined_index, 3).filter(
            "entity_name = 'thing'"
        )
    )
    assert_same_rows(actual, Ranking.of_vectors(vectors).lists(3))
    assert self_join_flags == [True]


@pytest.mark.parametrize("metric", [COSINE, INVERSE_L2], ids=["cosine", "distance"])
@pytest.mark.parametrize("noise", [1e-3, 1], ids=["close", "far"])
def test_mutual_prefilter_keeps_vectors_exactly_at_min_score(metric, noise):
    points, offsets = np.random.default_rng(5).normal(size=(2, 700, 24))
    sides = [to_vector_array(points), to_vector_array(points + noise * offsets)]
    scores = np.floor(metric.scorer(sides[1])(sides[0]) + 0.5) / SCORE_SCALE
    best_scores = [scores.max(axis=1), scores.max(axis=0)]
    assert all(mask.all() for mask in metric.mutual_screen(sides, best_scores))
    unrelated_sides = [sides[0], to_vector_array(offsets)]
    assert not any(
        mask.any() for mask in metric.mutual_screen(unrelated_sides, np.ones((2, 700)))
    )
