"""Test token-set searches against brute force, lowering limits to exercise large-table paths."""

import math
import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows
from tests.support.directory import Ranking, find_connected_components, cosine, grouped
from tests.support.expected import compute_idf, add_cluster_sizes
from tests.support.frames import (
    generate_overlapping_sets,
    collect_candidate_rows,
    create_set_index,
)
from tests.support.tolerances import assert_candidate_lists_close
from twinsift.operators import (
    block_search,
    crowds,
    neighbourhood,
    set_join,
    set_search,
    sieve,
    tiles,
    token_order,
)
from twinsift.operators.candidate_lists import rank_candidates
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.families import SetFamilies
from twinsift.reports.duplicates import measure_cluster_cohesion

SETS = generate_overlapping_sets(seed=1)
RANKING = Ranking.of_sets(SETS)


@pytest.fixture(params=["roomy", "crowded"])
def regime(request, monkeypatch):
    """In ``crowded`` mode, force bucket pruning, splitting and salting with a poor token order."""
    if request.param == "crowded":
        for limit in ("CROWDED_PAIRS", "PAIRS_PER_CORE", "PAIRS_PER_TASK"):
            monkeypatch.setattr(set_join, limit, 0)
        monkeypatch.setattr(set_join, "PAIRS_PER_POSTING", 1)
        monkeypatch.setattr(set_join, "MAX_SPLITS", 2)
        monkeypatch.setattr(token_order, "CENSUS_RECORDS", 50)
        monkeypatch.setattr(token_order, "MAX_BROADCAST_TOKENS", 20)
        monkeypatch.setattr(tiles, "JOIN_TILE_ROWS", 16)
        monkeypatch.setattr(crowds, "DENSE_PAIRS_PER_SET", math.inf)


@pytest.fixture(params=["by_the_join", "in_tiles"])
def dense_buckets(request, monkeypatch):
    """Select whether dense buckets are scored by the join or in tiles."""
    use_tiles = request.param == "in_tiles"
    monkeypatch.setattr(crowds, "DENSE_PAIRS_PER_SET", 0 if use_tiles else math.inf)
    monkeypatch.setattr(crowds, "BUNDLE_TILE_ROWS", 20)
    monkeypatch.setattr(set_join, "DENSE_FROM", 6)


@pytest.mark.parametrize("floor", [0.7, 0.9])
def test_pairs_match_brute_force(spark, regime, floor):
    pairs_df = DuplicateGraph.of_index(create_set_index(spark, SETS), floor).pairs()
    assert_same_rows(pairs_df.collect(), RANKING.pairs(floor))


def test_nearest_sets_break_ties_by_key(spark, regime):
    candidates_df = set_search.find_nearest_sets(create_set_index(spark, SETS), 3, 0.8)
    assert_same_rows(collect_candidate_rows(candidates_df), RANKING.lists(3, 0.8))


def test_weighted_search_matches_idf_reference(spark, regime):
    candidates_df = set_search.find_nearest_weighted_sets(
        create_set_index(spark, SETS), 2, 0.7
    )
    assert_same_rows(
        collect_candidate_rows(candidates_df),
        Ranking.of_sets(SETS, compute_idf(SETS)[1].get).lists(2, 0.7),
    )


def test_finds_best_matches_for_queries_from_another_table(spark, regime):
    queries = generate_overlapping_sets(seed=2, count=100)
    candidates_df = set_search.find_best_matches(
        create_set_index(spark, queries), create_set_index(spark, SETS), 2, 0.85
    )
    expected = []
    for key, tokens in queries.items():
        ranked = sorted(
            (-(cosine(tokens, other_tokens) or 0), other_id)
            for other_id, other_tokens in SETS.items()
        )
        expected += [
            (key, i + 1, other_id, -neg_score)
            for i, (neg_score, other_id) in enumerate(ranked[:2])
            if -neg_score >= 0.85
        ]
    assert_same_rows(collect_candidate_rows(candidates_df), expected)


def generate_near_duplicate_sets(count):
    """Generate near duplicates whose differing tokens recur, so no two sets are interchangeable."""
    rng = random.Random(7)
    return {key: {*range(60), *rng.sample(range(100, 140), 5)} for key in range(count)}


def assert_graph_matches_reference(spark, sets, threshold):
    graph = DuplicateGraph.of_index(create_set_index(spark, sets), threshold)
    ranking = Ranking.of_sets(sets)
    neighbours = {key: dict(ranking.best(key, floor=threshold)) for key in sorted(sets)}
    expected_duplicates = []
    expected_survivors = []
    survivor_ids = set()
    for key, scores in neighbours.items():
        duplicate_of = min(
            (other_id for other_id in scores if other_id < key), default=None
        )
        expected_duplicates.append(
            (key, min(5, len(scores)), duplicate_of, scores.get(duplicate_of))
        )
        expected_survivors.append(
            (key, min(survivor_ids.intersection(scores), default=key))
        )
        survivor_ids.add(expected_survivors[-1][1])
    actual_df = graph.duplicates(5).select(
        "record_id", "duplicates", "duplicate_of", "search_score"
    )
    assert_same_rows(actual_df.collect(), expected_duplicates)
    actual_df = graph.clusters().select("record_id", "cluster_id", "cluster_size")
    assert_same_rows(
        actual_df.collect(),
        add_cluster_sizes(find_connected_components(sets, neighbours.get)),
    )
    actual_df = graph.greedy_survivors().select("record_id", "survivor_id")
    assert_same_rows(actual_df.collect(), expected_survivors)


def test_graph_matches_reference(spark, regime):
    assert_graph_matches_reference(spark, SETS, 0.88)


@pytest.mark.parametrize("dense_buckets", ["in_tiles"], indirect=True)
@pytest.mark.parametrize(
    ("sets", "floor"), [(SETS, 0.88), (generate_near_duplicate_sets(200), 0.95)]
)
def test_graph_matches_reference_when_dense_buckets_are_pruned_in_tiles(
    spark, dense_buckets, sets, floor
):
    assert_graph_matches_reference(spark, sets, floor)


@pytest.mark.parametrize("dense_buckets", ["in_tiles"], indirect=True)
def test_dense_buckets_order_composite_keys_with_nulls_first(spark, dense_buckets):
    sets = generate_near_duplicate_sets(90)
    key_expr = "struct(if(record_id % 3 = 0, NULL, timestamp(-record_id)) AS at, record_id AS id)"
    index_df = create_set_index(spark, sets).selectExpr(
        "entity_name", f"{key_expr} AS record_id", "features"
    )
    actual_df = DuplicateGraph.of_index(index_df, 0.95).duplicates()
    ranking, expected = Ranking.of_sets(sets), []
    for record_id in sets:
        candidate_ids = [record_id, *dict(ranking.best(record_id, floor=0.95))]
        first_id = min(
            candidate_ids,
            key=lambda other_id: (1, -other_id) if other_id % 3 else (0, other_id),
        )
        expected.append((record_id, None if first_id == record_id else first_id))
    assert_same_rows(
        actual_df.select("record_id.id", "duplicate_of.id").collect(), expected
    )


@pytest.mark.parametrize("threshold", [0.9, 0.95, 0.97])
def test_cluster_cohesion_for_directly_and_transitively_linked_families(
    spark, dense_buckets, threshold
):
    sets = SETS | {max(SETS) + 1: set(range(30, 42))}
    best_matches = Ranking.of_sets(sets).best
    neighbours = {key: dict(best_matches(key, floor=threshold)) for key in sets}
    clusters = grouped(
        (cluster_id, key)
        for key, cluster_id in find_connected_components(sets, neighbours.get).items()
    )
    expected = []
    for cluster_id, keys in clusters.items():
        if len(keys) > 1:
            min_score = min(cosine(sets[a], sets[b]) for a, b in combinations(keys, 2))
            link_count = sum(len(neighbours[key]) for key in keys) // 2
            central_id = max(keys, key=lambda key: (len(neighbours[key]), -key))
            expected.append(
                (
                    cluster_id,
                    len(keys),
                    link_count,
                    min_score,
                    bool(min_score < threshold),
                    central_id,
                )
            )
    actual_df = measure_cluster_cohesion(create_set_index(spark, sets), threshold).drop(
        "entity_name"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_includes_pair_whose_score_rounds_up_to_threshold(spark):
    index_df = create_set_index(spark, {1: {1, 2, 3}, 2: {2, 3, 4}})
    assert DuplicateGraph.of_index(index_df, 0.666667).pairs().collect() == [
        (1, 2, 0.666667)
    ]


def test_near_duplicates_produce_few_links_per_record(spark):
    sets = {key: {*range(30), 1000 + key} for key in range(3000)}
    graph = DuplicateGraph.of_index(create_set_index(spark, sets), 0.95)
    assert graph.links(partners=3).count() <= 4 * len(sets)
    assert SetFamilies.of(graph).links().count() == 1
    assert graph.clusters().select(
        "cluster_id", "cluster_size"
    ).distinct().collect() == [(0, 3000)]


def test_focus_restricts_search_to_neighbouring_records(spark):
    sets = {key: {*range(10), 100 + key // 4, 1000 + key // 2} for key in range(400)}
    index_df = create_set_index(spark, sets)
    graph = DuplicateGraph.of_index(
        index_df, 0.92, focus=index_df.filter("record_id = 9")
    )
    assert sorted(row.record_id for row in graph.records.collect()) == [8, 9, 10, 11]


def test_bucket_splitting_reduces_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    sets = {key: {100 * n + rng.randrange(12) for n in range(8)} for key in range(6000)}
    nodes_df = DuplicateGraph.of_index(create_set_index(spark, sets), 0.87).sets

    def estimate_candidate_pairs():
        postings_df = set_join.build_balanced_postings(nodes_df, None).rows
        return (
            set_join.estimate_bucket_load(postings_df)
            .selectExpr("sum(pairs)")
            .first()[0]
        )

    unsplit_pair_count = estimate_candidate_pairs()
    monkeypatch.setattr(set_join, "PAIRS_PER_CORE", 0)
    assert estimate_candidate_pairs() < unsplit_pair_count / 5


@pytest.mark.parametrize("settle_first", [False, True])
def test_block_search_is_exhaustive_when_blocks_are_tiled(
    spark, monkeypatch, settle_first
):
    if settle_first:
        monkeypatch.setattr(block_search, "SCORES_PER_RECORD", 0)
        monkeypatch.setattr(block_search, "SCORES_PER_CORE", 0)
    monkeypatch.setattr(tiles, "SEARCH_TILE_ROWS", 60)
    monkeypatch.setattr(block_search, "RECORDS_PER_BIN", 50)
    block_by_key = {
        key: None if key % 11 == 0 else 0 if key % 2 else key % 37 for key in SETS
    }
    candidates_df = block_search.find_nearest_in_blocks(
        create_set_index(spark, SETS, area=block_by_key), "area", 3
    )
    keys_by_block = grouped(
        (block, key) for key, block in block_by_key.items() if block is not None
    )
    rankings = [
        Ranking.of_sets({key: SETS[key] for key in keys})
        for keys in keys_by_block.values()
    ]
    assert_same_rows(
        collect_candidate_rows(candidates_df),
        [row for ranking in rankings for row in ranking.lists()],
    )


def test_top_k_keeps_recall_when_table_spans_many_windows(spark, monkeypatch):
    monkeypatch.setattr(neighbourhood, "WINDOW_ROWS", 64)
    monkeypatch.setattr(neighbourhood, "SETS_PER_SQUARED_RANGE", 15)
    rng = random.Random(4)
    # Tokens model a serial number, a day and a few categories; a third of the sets differ only by serial.
    sets = {}
    for key in range(4000):
        categories = {
            10 * n + (rng.randrange(2) if key % 3 and n < 2 else 0) for n in range(6)
        }
        day = {100 + rng.randrange(300)} if key % 3 else set()
        sets[key] = categories | day | ({1000 + key} if key % 500 else set())
    candidates_df = set_search.find_top_k_candidates(
        create_set_index(spark, sets), 3, 0.95
    )
    actual = collect_candidate_rows(candidates_df)
    expected = Ranking.of_sets(sets).lists()
    assert_candidate_lists_close(
        actual, expected, lambda a, b: cosine(sets[a], sets[b]), 0.95, 0.95, 0.01
    )


@pytest.mark.parametrize("count", [1, 2, 9])
def test_top_k_returns_candidates_when_no_tokens_are_shared(spark, count):
    candidates_df = set_search.find_top_k_candidates(
        create_set_index(spark, {key: {key} for key in range(count)}), 3, 0.95
    )
    rows = collect_candidate_rows(candidates_df)
    assert len(rows) == count * min(3, count - 1)
    assert all(row.search_score == 0 for row in rows)


def assert_top_k_recall(spark, sets, recall):
    actual = collect_candidate_rows(
        set_search.find_top_k_candidates(create_set_index(spark, sets), 3, 0.95)
    )
    expected = Ranking.of_sets(sets).lists()
    assert any(0.75 <= score < 0.95 for *_, score in expected)
    assert_candidate_lists_close(
        actual, expected, lambda a, b: cosine(sets[a], sets[b]), 0.95, recall, 0.1
    )


@pytest.mark.parametrize("size", [40, 400])
def test_top_k_matches_large_sets_whose_rarest_tokens_differ(spark, monkeypatch, size):
    monkeypatch.setattr(neighbourhood, "WINDOW_ROWS", 16)
    rng, sets = random.Random(size), {}
    for pair_id in range(60):
        shared_tokens = set(rng.sample(range(20 * size), size * 4 // 5))
        for key in (pair_id, 100 + pair_id):
            sets[key] = shared_tokens | {
                -size * key - offset for offset in range(1, size // 5 + 1)
            }
    assert_top_k_recall(spark, sets, recall=1)


def test_top_k_finds_matches_when_posting_lists_far_exceed_window_size(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhood, "WINDOW_ROWS", 32)
    rng, sets = random.Random(5), {}
    for key in range(0, 3000, 4):
        shared_tokens = {10 * column + rng.randrange(10) for column in range(10)}
        sets |= {
            member_id: shared_tokens | {1000 + member_id, 9000 + member_id}
            for member_id in range(key, key + 4)
        }
    assert_top_k_recall(spark, sets, recall=0.99)


def test_top_k_includes_weak_matches_that_share_only_later_tokens(spark, monkeypatch):
    monkeypatch.setattr(neighbourhood, "WINDOW_ROWS", 16)
    # Each set has three unique tokens, six shared with three neighbours, and one frequent token they lack.
    sets = {}
    for key in range(240):
        member, group = divmod(key, 60)
        unique_tokens = {10_000 + 3 * key + n for n in range(3)}
        sets[key] = unique_tokens | {100 + 6 * group + n for n in range(6)} | {member}
    expected = Ranking.of_sets(sets).lists()
    assert {score for *_, score in expected} == {0.6}
    assert_same_rows(
        collect_candidate_rows(
            set_search.find_top_k_candidates(create_set_index(spark, sets), 3, 0.95)
        ),
        expected,
    )


def test_top_k_is_independent_of_partitioning_and_batch_size(spark):
    rng, results = random.Random(6), []
    sets = {key: set(rng.sample(range(4000), 9)) | {key % 7} for key in range(1500)}
    for num_partitions, batch_size in ((2, 10_000), (8, 37)):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        index_df = create_set_index(session, sets).repartition(num_partitions)
        results.append(
            sorted(
                collect_candidate_rows(
                    set_search.find_top_k_candidates(index_df, 3, 0.95)
                )
            )
        )
    assert results[0] == results[1]


def test_link_count_grows_linearly_for_near_duplicates_with_recurring_differences(
    spark,
):
    def verify_and_count_links(count):
        sets = generate_near_duplicate_sets(count)
        nodes_df = DuplicateGraph.of_index(create_set_index(spark, sets), 0.9).sets
        top_links_df = crowds.find_top_links(nodes_df, 3)
        assert_same_rows(
            collect_candidate_rows(rank_candidates(top_links_df, 3)),
            Ranking.of_sets(sets).lists(3, 0.9),
        )
        link_totals = (
            crowds.find_aggregated_links(nodes_df)
            .selectExpr("count(*)", "sum(other_copies)")
            .first()
        )
        assert link_totals[1] == count * (count - 1)
        return (
            top_links_df.count(),
            link_totals[0],
            crowds.find_lowest_key_links(nodes_df, 3).count(),
        )

    assert all(
        large_count < 2.5 * small_count
        for small_count, large_count in zip(
            verify_and_count_links(300), verify_and_count_links(600)
        )
    )


@pytest.mark.parametrize("floor", [0.9, 0.95])
def test_large_sets_without_rare_tokens_produce_few_postings(spark, monkeypatch, floor):
    for limit in ("CROWDED_PAIRS", "PAIRS_PER_CORE"):
        monkeypatch.setattr(set_join, limit, 0)
    monkeypatch.setattr(set_join, "PAIRS_PER_POSTING", 1)
    rng, sets = random.Random(8), {}
    for key in range(0, 600, 3):
        tokens = rng.sample(range(400), rng.randint(10, 160))
        num_dropped = int(len(tokens) * (1 - floor**2))
        num_replaced = int(len(tokens) * (1 - floor))
        sets[key], sets[key + 1] = set(tokens), set(tokens[num_dropped:])
        sets[key + 2] = {*tokens[num_replaced:], *rng.sample(range(400), num_replaced)}
    graph = DuplicateGraph.of_index(create_set_index(spark, sets), floor)
    assert (
        set_join.build_balanced_postings(graph.sets, 3).rows.count()
        < sum(map(len, sets.values())) / 2
    )
    assert_same_rows(graph.pairs().collect(), Ranking.of_sets(sets).pairs(floor))


def test_unmatched_sets_in_dense_buckets_skip_tiled_search(spark, monkeypatch):
    rng = random.Random(9)
    sets = {
        key: {100 * n + rng.randrange(12) for n in range(12)} for key in range(1500)
    }
    sets |= {-key: {*range(2000, 2030), 3000 + key} for key in range(1, 101)}
    original_search_tiles = tiles.search_tiles
    tiled_ids = set()

    def spy_search_tiles(queries_df, *args):
        tiled_ids.update(row.record_id for row in queries_df.collect())
        return original_search_tiles(queries_df, *args)

    monkeypatch.setattr(tiles, "search_tiles", spy_search_tiles)
    candidates_df = set_search.find_nearest_sets(create_set_index(spark, sets), 3, 0.9)
    assert_same_rows(
        collect_candidate_rows(candidates_df), Ranking.of_sets(sets).lists(3, 0.9)
    )
    assert tiled_ids == set(range(-100, 0))


def test_approximate_neighbours_are_unique_and_independent_of_batching(
    spark, monkeypatch
):
    rng = random.Random(10)
    sets = {key: set(rng.sample(range(300), 9)) for key in range(1500)}
    nodes_df = DuplicateGraph.of_index(create_set_index(spark, sets), 0.95).sets
    single_batch_links = sorted(
        neighbourhood.find_approximate_neighbours(nodes_df, 3).collect()
    )
    assert len(set(single_batch_links)) == len(single_batch_links) == 3 * len(sets)
    monkeypatch.setattr(neighbourhood, "SETS_PER_WAVE", 1000)
    assert (
        sorted(neighbourhood.find_approximate_neighbours(nodes_df, 3).collect())
        == single_batch_links
    )


def test_unmatched_sets_are_filtered_before_join(spark):
    rng = random.Random(11)
    sets = {
        key: {100 * n + rng.randrange(40) for n in range(10)} for key in range(21_000)
    }
    sets |= {-key: sets[key] | {5000} for key in range(1, 51)}
    graph = DuplicateGraph.of_index(create_set_index(spark, sets), 0.9)
    indexed_nodes_df = (
        set_join.build_balanced_postings(graph.sets, None)
        .rows.select("node")
        .distinct()
    )
    assert 100 <= indexed_nodes_df.count() < 200
    assert_same_rows(
        graph.pairs().collect(), [(-key, key, 0.953463) for key in range(1, 51)]
    )


@pytest.mark.parametrize(
    ("floor", "task_postings", "longest"), [(0.7, 10**6, 96), (0.88, 30, 12)]
)
def test_prefilter_preserves_all_pairs(
    spark, monkeypatch, floor, task_postings, longest
):
    monkeypatch.setattr(set_join, "SIEVED_FROM", 1)
    monkeypatch.setattr(set_join, "MAX_SPLITS", 2)
    monkeypatch.setattr(set_join, "SIEVED_POSTINGS_PER_TASK", task_postings)
    monkeypatch.setattr(set_join, "MAX_SIEVED_TOKENS", longest)
    pairs_df = DuplicateGraph.of_index(create_set_index(spark, SETS), floor).pairs()
    assert_same_rows(pairs_df.collect(), RANKING.pairs(floor))


@pytest.mark.parametrize("pairs_per_move", [0, 1, 8])
@pytest.mark.parametrize("floor", [0.5, 0.75, 0.9, 1.0])
def test_in_task_bucket_split_retains_all_matching_nodes(
    monkeypatch, floor, pairs_per_move
):
    monkeypatch.setattr(sieve, "PAIRS_PER_MOVE", pairs_per_move)
    monkeypatch.setattr(sieve, "PAIRS_AT_ONCE", 50)
    rng = random.Random(12)
    codes_by_node = [
        sorted(rng.sample(range(-12, 12), rng.randrange(11))) for _ in range(500)
    ]
    shared_fields = {
        "bucket": 0,
        "matched": 1,
        "bound": floor - token_order.ROUNDING_MARGIN,
    }
    rows = [
        {"node": node, "mass": len(codes) + 1, "codes": codes} | shared_fields
        for node, codes in enumerate(codes_by_node)
    ]
    (retained_batch,) = sieve.partnered(pa.Table.from_pylist(rows).to_batches())
    pairs = Ranking.of_sets(
        {node: {100, *codes} for node, codes in enumerate(codes_by_node)}
    ).pairs(floor)
    assert {key for pair in pairs for key in pair[:2]} <= set(
        retained_batch["node"].to_pylist()
    )


def test_dictionary_encoding_common_tokens_preserves_approximate_neighbours(
    spark, monkeypatch
):
    rng = random.Random(13)
    sets = {key: {*rng.sample(range(200), 9), 1000 + key} for key in range(600)}
    nodes_df = DuplicateGraph.of_index(create_set_index(spark, sets), 0.95).sets
    encoded_rows = nodes_df.select(
        neighbourhood._build_token_encoder(nodes_df, len(sets))("tokens")
    ).collect()
    assert {
        (len(encoded.hashes), len(set(encoded.codes))) for (encoded,) in encoded_rows
    } == {(1, 9)}
    links_with_encoding = sorted(
        neighbourhood.find_approximate_neighbours(nodes_df, 3).collect()
    )
    monkeypatch.setattr(neighbourhood, "MAX_CODES", 0)
    assert (
        sorted(neighbourhood.find_approximate_neighbours(nodes_df, 3).collect())
        == links_with_encoding
    )


def test_large_sets_are_shuffled_in_full_only_for_likely_matches(spark, monkeypatch):
    rng, shuffled_row_counts = random.Random(14), []
    sets = {key: set(rng.sample(range(3000), 500)) for key in range(1, 41)}
    sets |= {-key: set(sorted(sets[key])[45:]) for key in (1, 2)}

    def spy_never_broadcast(df):
        if {"tokens", "other_tokens"} & set(df.columns):
            shuffled_row_counts.append(df.count())
        return df.hint("merge")

    monkeypatch.setattr(set_join, "never_broadcast", spy_never_broadcast)
    pairs_df = DuplicateGraph.of_index(create_set_index(spark, sets), 0.95).pairs()
    assert_same_rows(pairs_df.collect(), Ranking.of_sets(sets).pairs(0.95))
    assert shuffled_row_counts == [4, 4]
